"""Jobs that write tables, nested results, invariants and plan shapes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowstats.operators import daily as D
from flowstats.operators import pairs as PR
from flowstats.operators import parse
from flowstats.plans import ingest, stored, traffic
from helpers import duckdb_rows, log_frame, rows_of, tables_from

def flat(profiles):
    return rows_of(profiles.select("src", F.inline("days"), "avg_bytes"))


def test_source_daily_profile_flattened_equals_daily_totals(spark, odd_tables):
    profile = traffic.source_daily_profile(spark, odd_tables)
    daily = traffic.daily_bytes_by_source(spark, odd_tables)
    means = traffic.avg_daily_bytes_by_source(spark, odd_tables)
    want = rows_of(daily.join(means, "src").select("src", "day", "total_bytes", "avg_bytes"))
    assert flat(profile) == want
    for row in profile.collect():
        days = [e["day"] for e in row["days"]]
        assert days == sorted(days) and len(days) == len(set(days))


MERGE_SQL = """
WITH entries AS (
  SELECT src, e.day AS day, e.total_bytes AS total_bytes FROM (
    SELECT src, unnest(days) AS e FROM (SELECT DISTINCT ON (batch_id, src) * FROM daily_profiles))
  WHERE e.day IS NOT NULL AND e.total_bytes IS NOT NULL
), merged AS (SELECT src, day, CAST(sum(total_bytes) AS BIGINT) AS total_bytes FROM entries GROUP BY src, day)
SELECT m.src, m.day, m.total_bytes, a.avg_bytes FROM merged m JOIN (
  SELECT src, CAST((sum(total_bytes) - sum(total_bytes) % count(*)) // count(*) AS BIGINT) AS avg_bytes
  FROM merged GROUP BY src) a ON a.src = m.src
"""


def test_merge_daily_profiles_flattened_matches_sql(spark, odd_tables):
    assert flat(stored.merge_daily_profiles(spark, odd_tables)) == duckdb_rows(odd_tables, MERGE_SQL)


def test_merge_daily_profiles_ignores_batch_order_and_grouping(spark, odd_tables):
    profiles = spark.read.parquet(f"{odd_tables}/daily_profiles.parquet")
    whole = D.merge_daily_profiles(D.profile_entries(profiles))
    parts = [D.profile_entries(profiles.where(F.col("batch_id") % 3 == i)) for i in range(3)]
    split = D.merge_daily_profiles(parts[2], parts[0], parts[1])
    assert flat(whole) == flat(split)


def test_upsert_daily_profiles_equals_merge_plus_log(spark, odd_tables):
    got = flat(stored.upsert_daily_profiles(spark, odd_tables))
    entries = D.profile_entries(spark.read.parquet(f"{odd_tables}/daily_profiles.parquet"))
    want = flat(D.merge_daily_profiles(entries, traffic.daily(spark, odd_tables)))
    assert got == want


def test_repair_daily_profiles_against_python(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/daily_profiles.parquet").collect()
    want = {}
    for r in rows:
        sums = defaultdict(int)
        for e in r["days"] or []:
            if e is not None and e["day"] is not None and e["total_bytes"] is not None:
                sums[e["day"]] += e["total_bytes"]
        days = sorted(sums.items())
        total = sum(v for _, v in days)
        avg = None if not days else int(total / len(days)) if abs(total) < 2**52 else None
        old = [(e["day"], e["total_bytes"]) if e is not None else None for e in (r["days"] or [])]
        changed = r["avg_bytes"] is None or r["avg_bytes"] != avg or old != days
        want[(r["batch_id"], r["src"])] = (days, avg, changed)
    got = {}
    for r in stored.repair_daily_profiles(spark, odd_tables).collect():
        got[(r["batch_id"], r["src"])] = (
            [(e["day"], e["total_bytes"]) for e in r["days"]], r["avg_bytes"], r["changed"]
        )
    assert got == want


def test_run_ingest_flow_log_replaces_on_rerun(spark, small_tables, scratch):
    first = ingest.run_ingest_flow_log(spark, small_tables, scratch)
    second = ingest.run_ingest_flow_log(spark, small_tables, scratch)
    assert first.counts == second.counts
    flows = spark.read.parquet(first.flows_path)
    assert flows.count() == first.counts["ok"]
    assert rows_of(flows.select(*ingest.FLOW_COLUMNS)) == rows_of(ingest.ingest_flow_log(spark, small_tables))
    audit = dict(Counter({r["status"]: r["n_lines"] for r in parse.audit_flow_log(
        spark.read.parquet(f"{small_tables}/flow_log.parquet")).collect()}))
    assert first.counts == audit
    quarantine = spark.read.parquet(first.quarantine_path)
    assert quarantine.count() == sum(n for s, n in audit.items() if s != "ok")


def test_run_ingest_flow_records_replaces_on_rerun(spark, odd_tables, scratch):
    first = ingest.run_ingest_flow_records(spark, odd_tables, scratch)
    ingest.run_ingest_flow_records(spark, odd_tables, scratch)
    flows = spark.read.parquet(first.flows_path).select(
        "flow_id", "sensor", "src", "dst", "bytes", "epoch_s", "day"
    )
    assert rows_of(flows) == rows_of(ingest.ingest_flow_records(spark, odd_tables))
    assert sum(first.counts.values()) == spark.read.parquet(f"{odd_tables}/flow_records.parquet").count()


def test_upserts_apply_a_batch_once(spark, small_tables, scratch):
    target = os.path.join(scratch, "profiles")
    path = stored.run_upsert_daily_profiles(spark, small_tables, target, "log-1")
    again = stored.run_upsert_daily_profiles(spark, small_tables, target, "log-1")
    assert again == path
    assert flat(stored.read_snapshot(spark, path)) == flat(stored.upsert_daily_profiles(spark, small_tables))
    counters = os.path.join(scratch, "counters")
    cpath = stored.run_upsert_pair_counters(spark, small_tables, counters, "log-1")
    assert stored.run_upsert_pair_counters(spark, small_tables, counters, "log-1") == cpath
    assert rows_of(stored.read_snapshot(spark, cpath)) == rows_of(stored.upsert_pair_counters(spark, small_tables))
    # A second, different batch is folded in on top of the first.
    twice = stored.run_upsert_pair_counters(spark, small_tables, counters, "log-2")
    doubled = PR.merge_pair_traffic(
        stored.read_snapshot(spark, cpath), traffic.pair_traffic(spark, small_tables)
    )
    assert rows_of(stored.read_snapshot(spark, twice)) == rows_of(doubled)


def test_upserts_rewrite_only_parts_that_a_batch_touches(spark, small_tables, scratch):
    target = os.path.join(scratch, "counters")
    first = stored.run_upsert_pair_counters(spark, small_tables, target, "log-1")
    before = rows_of(stored.read_snapshot(spark, first))
    line = "10.9.9.9,10.8.8.8,6,1,2,3,40,.A..SF,1767225600,1.0,0,1"
    tables = tables_from(spark, os.path.join(scratch, "t"), flow_log=log_frame(spark, [line]),
                         pair_counters=spark.read.parquet(f"{small_tables}/pair_counters.parquet"))
    second = stored.run_upsert_pair_counters(spark, tables, target, "log-2")
    versions = Counter(r.version for r in spark.read.parquet(second).collect())
    assert versions[2] in (1, 2) and versions[1] > 50  # two pairs in 64 parts; the other files stay in place
    added = Counter({("10.9.9.9", "10.8.8.8", 40, 0): 1, ("10.8.8.8", "10.9.9.9", 0, 40): 1})
    assert rows_of(stored.read_snapshot(spark, second)) == before + added
    assert rows_of(stored.read_snapshot(spark, first)) == before


def test_totals_agree_across_summaries(spark, odd_tables):
    from flowstats.plans import quality

    rows = {r["measure"]: (r["total_bytes"], r["lines"]) for r in quality.reconcile_traffic_totals(spark, odd_tables).collect()}
    assert len({rows[m][0] for m in quality.TIMED_MEASURES}) == 1
    assert len({rows[m][0] for m in quality.PAIR_MEASURES}) == 1


def test_reconcile_fails_when_summaries_disagree(spark, scratch, monkeypatch):
    from flowstats.plans import quality

    tables = tables_from(spark, os.path.join(scratch, "t"), flow_log=log_frame(
        spark, ["a,b,x,x,x,x,5,x,1460073600,x,x,x", "b,a,x,x,x,x,7,x,1460073600,x,x,x"]))
    broken = PR.total_bytes_by_source
    monkeypatch.setattr(PR, "total_bytes_by_source", lambda e: broken(e).withColumn("total_bytes", F.lit(1)))
    with pytest.raises(Exception, match="disagree"):
        quality.reconcile_traffic_totals(spark, tables).collect()


def test_reconcile_sums_both_sides_of_pairs_in_one_pass(spark, scratch):
    from flowstats.plans import quality

    lines = ["a,b,x,x,x,x,5,x,1460073600,x,x,x", "a,a,x,x,x,x,-2,x,1460073600,x,x,x", "b,a,x,x,x,x,7,no time", "", None, "a,b"]
    log = log_frame(spark, lines)
    want = {**dict.fromkeys(quality.TIMED_MEASURES, (6, 4)), **dict.fromkeys(quality.PAIR_MEASURES, (20, 6))}
    found = quality.reconcile_traffic_totals(spark, tables_from(spark, os.path.join(scratch, "twice"), flow_log=log.unionByName(log)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(host") == 1
    assert {r["measure"]: (r["total_bytes"], r["lines"]) for r in found.collect()} == want
    unusable = tables_from(spark, os.path.join(scratch, "unusable"), flow_log=log.where("line is null or line = ''"))
    assert {(r["total_bytes"], r["lines"]) for r in quality.reconcile_traffic_totals(spark, unusable).collect()} == {(0, 0)}


def test_sent_mirrors_received(spark, odd_tables):
    traffic_rows = {(r["host"], r["peer"]): (r["sent_bytes"], r["recv_bytes"]) for r in traffic.pair_traffic(spark, odd_tables).collect()}
    for (h, p), (s, r) in traffic_rows.items():
        assert traffic_rows[(p, h)] == (r, s)


def test_results_do_not_depend_on_session_zone(spark, odd_tables):
    base = rows_of(traffic.daily_bytes_by_source(spark, odd_tables))
    zoned = rows_of(traffic.flow_days_in_zone(spark, odd_tables))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert rows_of(traffic.daily_bytes_by_source(spark, odd_tables)) == base
        assert rows_of(traffic.flow_days_in_zone(spark, odd_tables)) == zoned
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_empty_log_gives_empty_results(spark, scratch):
    tables = tables_from(spark, os.path.join(scratch, "t"), flow_log=log_frame(spark, []).limit(0))
    for job in (traffic.daily_bytes_by_source, traffic.pair_traffic, traffic.top_sources_per_day):
        assert job(spark, tables).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_shuffle_once(spark, small_tables):
    pair = traffic.pair_traffic(spark, small_tables)
    pair.collect()
    text = pair._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("Exchange hashpartitioning") == 1
    top = traffic.top_sources_per_day(spark, small_tables)
    assert "WindowGroupLimit" in _plan(top)
    scan = spark.read.parquet(f"{small_tables}/flow_log.parquet")
    parsed = parse.parse_timed_flows(scan)
    assert "ReadSchema: struct<log_file:string,byte_offset:bigint,line:string>" in _plan(parsed)


def test_odd_rows_parse_identically_to_sql(spark, odd_tables):
    from flowstats.plans import traffic_sql

    got = rows_of(parse.classify_lines(spark.read.parquet(f"{odd_tables}/flow_log.parquet")).select(
        "log_file", "byte_offset", "line", "src", "dst", "bytes", "status", "epoch_s"))
    sql = (
        "SELECT log_file, byte_offset, line, src, dst, "
        "CASE WHEN status IN ('ok', 'bad_width', 'bad_time') THEN bytes END, status, "
        "CASE WHEN status = 'ok' THEN epoch_s END FROM (" + traffic_sql.CLASSIFIED_LINES + ")"
    )
    assert got == duckdb_rows(odd_tables, sql)


def test_record_filters_reach_the_parquet_scan(spark, small_tables):
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        ingest.ingest_flow_records(spark, small_tables).explain("formatted")
    plan = text.getvalue()
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for column in ("src", "dst", "bytes", "epoch_s"):
        assert f"IsNotNull({column})" in pushed
    assert "received_at" not in plan[plan.index("ReadSchema"):].split("\n")[0]


def test_jobs_over_the_ingested_table_prune_days(spark, small_tables, scratch):
    import contextlib
    import datetime as dt
    import io

    from flowstats.sources.tables import read_ingested_flows

    run = ingest.run_ingest_flow_log(spark, small_tables, scratch)
    first, last = dt.date(2025, 12, 20), dt.date(2025, 12, 31)
    flows = read_ingested_flows(spark, run.flows_path, first, last)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        D.daily_bytes_by_source(flows).explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in text.getvalue()
    raw = traffic.daily_bytes_by_source(spark, small_tables).where(F.col("day").between(first, last))
    assert rows_of(D.daily_bytes_by_source(flows)) == rows_of(raw)


def test_merge_accepts_profiles_and_entries(spark, odd_tables):
    profiles = spark.read.parquet(f"{odd_tables}/daily_profiles.parquet")
    log_profile = traffic.source_daily_profile(spark, odd_tables)
    from_profiles = D.merge_daily_profiles(profiles, log_profile)
    from_entries = D.merge_daily_profiles(D.profile_entries(profiles), traffic.daily(spark, odd_tables))
    assert flat(from_profiles) == flat(from_entries)


def test_results_do_not_depend_on_partitioning(spark, odd_tables):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                rows_of(traffic.top_sources_per_day(spark, odd_tables)),
                rows_of(traffic.pair_traffic(spark, odd_tables)),
                flat(traffic.source_daily_profile(spark, odd_tables)),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_command_line_table_jobs(spark, small_tables, scratch):
    from flowstats.__main__ import main

    run = main(["ingest-log", "--tables", small_tables, "--out", os.path.join(scratch, "ingest")])
    assert run["counts"]["ok"] == ingest.ingest_flow_log(spark, small_tables).count()
    records = main(["ingest-records", "--tables", small_tables, "--out", os.path.join(scratch, "records")])
    assert sum(records["counts"].values()) == spark.read.parquet(f"{small_tables}/flow_records.parquet").count()
    repaired = main(["repair-profiles", "--tables", small_tables, "--out", os.path.join(scratch, "repaired")])
    assert spark.read.parquet(repaired["path"]).count() == stored.repair_daily_profiles(spark, small_tables).count()
    target = os.path.join(scratch, "counters")
    first = main(["upsert-counters", "--tables", small_tables, "--out", target, "--batch", "b1"])
    again = main(["upsert-counters", "--tables", small_tables, "--out", target, "--batch", "b1"])
    assert first == again
    with pytest.raises(SystemExit):
        main(["upsert-profiles", "--tables", small_tables, "--out", target])


def test_files_delivered_again_count_once(spark, scratch):
    good, other = "a,b,x,x,x,x,5,x,1460073600,x,x,x", "b,a,x,x,x,x,7,x,1460073600,x,x,x"
    log = log_frame(spark, [good, good, other], "first.csv")
    again = log.selectExpr("'again.csv' as log_file", "byte_offset", "line", "landed_at + interval 1 day as landed_at")
    longer = log_frame(spark, [good, good, other, good], "longer.csv")
    tables = tables_from(spark, os.path.join(scratch, "tables"), flow_log=log.unionByName(again).unionByName(again).unionByName(longer))
    flows = ingest.ingest_flow_log_deduplicated(spark, tables).collect()
    assert sorted(r["log_file"] for r in flows) == ["first.csv"] * 3 + ["longer.csv"] * 4
    pairs = {(r["host"], r["peer"]): (r["sent_bytes"], r["recv_bytes"]) for r in traffic.pair_traffic_deduplicated(spark, tables).collect()}
    assert pairs == {("a", "b"): (25, 14), ("b", "a"): (14, 25)}


def test_upsert_goes_on_after_a_snapshot_that_was_never_recorded(spark, small_tables, scratch):
    target = os.path.join(scratch, "counters")
    spark.range(1).write.parquet(f"{target}/snapshots/1")
    path = stored.run_upsert_pair_counters(spark, small_tables, target, "one")
    assert path.endswith("/2") and stored.latest_snapshot_path(spark, target) == path
    assert stored.run_upsert_pair_counters(spark, small_tables, target, "one") == path


def test_intermediate_tables_are_removed_with_their_block(spark, small_tables, scratch):
    from flowstats.plans import analytics
    from flowstats.sources import sinks

    earlier = sinks.new_state_path(spark, "earlier")
    spark.range(3).write.parquet(earlier)
    first = analytics.host_components(spark, small_tables)
    folder, out = f"{sinks.shared_state_dir(spark)}/flowstats/host-labels", f"{scratch}/components"
    before = sinks.names_in(spark, folder)
    with sinks.temporary_state(spark):
        analytics.host_components(spark, small_tables).write.parquet(out)
        assert len(sinks.names_in(spark, folder)) > len(before)
    assert sorted(sinks.names_in(spark, folder)) == sorted(before)
    assert spark.read.parquet(earlier).count() == 3
    assert rows_of(spark.read.parquet(out)) == rows_of(first)
