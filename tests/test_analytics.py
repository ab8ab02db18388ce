"""Graph, sketch and model jobs checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowstats.operators import graph as G
from flowstats.operators import models as M
from flowstats.plans import analytics, analytics_sql, traffic
from helpers import duckdb_rows, rows_of


@pytest.mark.parametrize("job,sql", [
    (analytics.hosts_within_hops, analytics_sql.HOSTS_WITHIN_HOPS),
    (analytics.host_components, analytics_sql.HOST_COMPONENTS),
], ids=["hosts_within_hops", "host_components"])
def test_graph_queries_match_sql(spark, odd_tables, job, sql):
    assert rows_of(job(spark, odd_tables)) == duckdb_rows(odd_tables, sql)


def _pagerank_numpy(edges, d=0.85):
    hosts = sorted({h for s, t, _ in edges for h in (s, t)})
    idx = {h: i for i, h in enumerate(hosts)}
    n = len(hosts)
    weight = defaultdict(int)
    for s, t, b in edges:
        if s != t:
            weight[(s, t)] += b
    weight = {k: v for k, v in weight.items() if v > 0}
    out = defaultdict(int)
    for (s, _), w in weight.items():
        out[s] += w
    m = np.zeros((n, n))
    for (s, t), w in weight.items():
        m[idx[t], idx[s]] += w / out[s]
    dangling = np.array([0.0 if h in out else 1.0 for h in hosts])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - d) / n + d * (m @ r + dangling @ r / n)
        if np.abs(nxt - r).max() < 1e-16:
            break
        r = nxt
    return {h: r[idx[h]] for h in hosts}


def test_host_rank_matches_power_iteration(spark, small_tables):
    edges = [tuple(r) for r in traffic.pair_flows(spark, small_tables).select("src", "dst", "bytes").collect()]
    want = _pagerank_numpy(edges)
    got = {r["host"]: r["rank"] for r in analytics.host_rank_by_bytes(spark, small_tables).collect()}
    assert set(got) == set(want)
    assert max(abs(got[h] - want[h]) / want[h] for h in want) < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_host_rank_with_dangling_hosts_and_self_loops(spark):
    # A chain into a sink, a self-loop host and a zero-byte link.
    edges = [("a", "b", 10), ("b", "c", 5), ("c", "c", 7), ("d", "d", 3), ("a", "c", 0), ("e", "a", -4)]
    df = spark.createDataFrame(edges, "src string, dst string, bytes bigint")
    got = {r["host"]: r["rank"] for r in G.host_rank(df).collect()}
    want = _pagerank_numpy(edges)
    assert max(abs(got[h] - want[h]) / want[h] for h in want) < 1e-6


def test_components_of_a_long_chain(spark):
    # A path over 300 hosts whose names are in no order, so that labels must travel past greater and smaller
    # ones, links pointing either way, and an isolated self-loop.
    path = [f"h{i:03d}" for i in np.random.default_rng(4).permutation(300)]
    chain = [(a, b, 1) if i % 3 else (b, a, 1) for i, (a, b) in enumerate(zip(path, path[1:]))] + [("zz", "zz", 1)]
    df = spark.createDataFrame(chain, "src string, dst string, bytes bigint")
    got = {r["host"]: r["component"] for r in G.connected_components(df).collect()}
    assert got == {h: "h000" for h in path} | {"zz": "zz"}


def test_distinct_estimates_within_bounds(spark, odd_tables):
    edges = traffic.pair_flows(spark, odd_tables)
    exact = {r["src"]: r["n"] for r in edges.groupBy("src").agg(F.countDistinct("dst").alias("n")).collect()}
    got = {r["src"]: r["peers_est"] for r in analytics.approx_distinct_peers_per_source(spark, odd_tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= max(1, 0.05 * exact[s]) for s in exact)
    flows = traffic.timed_flows(spark, odd_tables)
    exact_days = {r["day"]: r["n"] for r in flows.groupBy("day").agg(F.countDistinct("src").alias("n")).collect()}
    got_days = {r["day"]: r["sources_est"] for r in analytics.approx_distinct_sources_per_day(spark, odd_tables).collect()}
    assert set(got_days) == set(exact_days)
    assert all(abs(got_days[d] - exact_days[d]) <= max(1, 0.05 * exact_days[d]) for d in exact_days)


def test_quantiles_within_rank_bounds(spark, odd_tables):
    values = defaultdict(list)
    for r in traffic.pair_flows(spark, odd_tables).select("src", "bytes").collect():
        values[r["src"]].append(r["bytes"])
    rows = analytics.approx_flow_bytes_quantiles_by_source(spark, odd_tables).collect()
    assert len(rows) == len(values)
    for row in rows:
        v = sorted(values[row["src"]])
        n = len(v)
        assert row["n_flows"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("keys,job,share", [
    (["src"], analytics.approx_heavy_hitter_sources, 0.01),
    (["src", "dst"], analytics.approx_heavy_hitter_pairs, 0.001),
])
def test_heavy_hitters_bounds(spark, odd_tables, keys, job, share):
    sums = defaultdict(int)
    for r in traffic.pair_flows(spark, odd_tables).where("bytes > 0").collect():
        sums[tuple(r[k] for k in keys)] += r["bytes"]
    total = sum(sums.values())
    got = {tuple(r[k] for k in keys): r["est_bytes"] for r in job(spark, odd_tables).collect()}
    for key, s in sums.items():
        if s >= share * total:
            assert key in got
        if s < 0.9 * share * total:
            assert key not in got
    assert all(abs(got[k] - sums[k]) <= 0.1 * share * total for k in got)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "src string, day date, total_bytes bigint")


def test_forecast_is_the_faded_median_of_all_days(spark):
    start = dt.date(2026, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), 100 + i * 7 % 40) for i in range(60) if i % 5 != 3]
    rows += [("rare", start + dt.timedelta(days=59), 10**9), ("s", dt.date(2031, 5, 1), 3)]  # the last: a wrong clock
    got = M.forecast_daily_bytes(_daily(spark, rows), horizon=3, until=dt.date(2026, 3, 4)).collect()
    known = {d: b for s, d, b in rows[:-2]}
    days = sorted((known.get(start + dt.timedelta(days=i), 0), 0.5 ** ((59 - i) / 14)) for i in range(60))
    below = np.cumsum([w for _, w in days])
    want = days[int(np.argmax(below >= below[-1] / 2))][0]
    assert want > 0
    assert sorted((r["src"], r["day"], r["forecast_bytes"]) for r in got) == [
        (s, start + dt.timedelta(days=59 + h), b) for s, b in (("rare", 0), ("s", want)) for h in (1, 2, 3)]


def test_forecast_beats_baselines_on_held_out_week(spark, odd_tables):
    daily = traffic.daily(spark, odd_tables).where(F.col("day") >= dt.date(2025, 12, 10))
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    history = daily.where(F.col("day") <= cut)
    actual = {(r["src"], r["day"]): r["total_bytes"] for r in daily.where(F.col("day") > cut).collect()}
    sources = {r["src"] for r in history.select("src").distinct().collect()}
    days = [cut + dt.timedelta(days=h) for h in range(1, 8)]
    forecast = {(r["src"], r["day"]): r["forecast_bytes"] for r in M.forecast_daily_bytes(history, 7).collect()}

    def errors(pred):
        pairs = [(max(pred.get((s, d), 0), 0), max(actual.get((s, d), 0), 0)) for s in sources for d in days]
        return np.mean([abs(p - a) for p, a in pairs]), np.mean([abs(np.log1p(p) - np.log1p(a)) for p, a in pairs])

    mae, log_mae = errors(forecast)
    zero_mae, zero_log_mae = errors({})
    assert mae < zero_mae and log_mae < zero_log_mae


def test_anomaly_scores_match_brute_force(spark):
    rows = [("a", dt.date(2026, 1, d), v) for d, v in zip(range(1, 8), [10, 12, 11, 13, 900, 12, 0])]
    rows += [("b", dt.date(2026, 1, 1), 5), ("b", dt.date(2026, 1, 2), 5)]
    values = np.log1p([max(v, 0) for _, _, v in rows[:7]])
    days = [d for _, d, _ in rows[:7]]
    past = {(r["src"], r["day"]): r["score"] for r in M.day_anomaly_scores(_daily(spark, rows)).collect()}
    others = {
        (r["src"], r["day"]): r["score"]
        for r in M.day_anomaly_scores(_daily(spark, rows), against="others").collect()
    }
    for i, day in enumerate(days):
        earlier, rest = values[:i], np.delete(values, i)
        if i >= 3:
            assert past[("a", day)] == pytest.approx((values[i] - earlier.mean()) / earlier.std(ddof=1), rel=1e-9)
        else:
            assert past[("a", day)] is None
        assert others[("a", day)] == pytest.approx((values[i] - rest.mean()) / rest.std(ddof=1), rel=1e-9)
    assert past[("a", dt.date(2026, 1, 5))] > 10
    assert past[("b", dt.date(2026, 1, 2))] is None and others[("b", dt.date(2026, 1, 1))] is None


def test_jumps_from_steady_levels_score_alike(spark):
    days = [dt.date(2026, 1, d) for d in range(1, 10)]
    rows = [(f"s{level}", d, level * (3 if i == 8 else 1)) for level in (1000, 10**6, 10**11) for i, d in enumerate(days)]
    for against in ("past", "others"):
        scores = {r["src"]: r["score"] for r in M.day_anomaly_scores(_daily(spark, rows), against=against).collect()
                  if r["day"] == days[-1]}
        assert min(scores.values()) > 10
        assert max(scores.values()) == pytest.approx(min(scores.values()), rel=1e-2)


def test_clusters_recover_planted_groups(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    daily, traffic_rows = [], []
    for g, (level, active, peers) in enumerate([(10, 20, 2), (100000, 20, 40), (1000, 3, 5)]):
        for j in range(8):
            src = f"g{g}-{j}"
            daily += [(src, d, level + j) for d in days[:active]]
            traffic_rows += [(src, f"p{k}", level, level // 2) for k in range(peers)]
    tr = spark.createDataFrame(traffic_rows, "host string, peer string, sent_bytes bigint, recv_bytes bigint")
    features = M.source_features(_daily(spark, daily), tr)
    got = {r["src"]: r["cluster"] for r in M.cluster_sources(features, k=3).collect()}
    labels = [{got[f"g{g}-{j}"] for j in range(8)} for g in range(3)]
    assert all(len(s) == 1 for s in labels)
    assert len(set.union(*labels)) == 3


def test_landing_delays_within_rank_bounds(spark, odd_tables):
    from flowstats.plans import quality

    delays = defaultdict(list)
    for r in traffic.timed_flows(spark, odd_tables).select("log_file", "epoch_s").collect():
        delays[r["log_file"]].append(r["epoch_s"])
    landed = {r["log_file"]: r["landed_at"] for r in spark.read.parquet(f"{odd_tables}/flow_log.parquet").select("log_file", "landed_at").distinct().collect()}
    rows = quality.landing_delay_by_file(spark, odd_tables).collect()
    assert len(rows) == len(delays)
    for row in rows:
        stamp = int(landed[row["log_file"]].replace(tzinfo=dt.timezone.utc).timestamp()) if landed[row["log_file"]].tzinfo is None else int(landed[row["log_file"]].timestamp())
        v = sorted(stamp - e for e in delays[row["log_file"]])
        n = len(v)
        assert row["ok_lines"] == n and row["max_delay_s"] == v[-1]
        for q, got in ((0.5, row["p50_delay_s"]), (0.99, row["p99_delay_s"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_frequent_items_bounds_when_pruning(spark):
    from flowstats.operators import approx as A

    rng = np.random.default_rng(11)
    rows = [(f"light{int(i)}", int(w)) for i, w in zip(rng.integers(0, 3000, 20000), rng.integers(1, 50, 20000))]
    rows += [("heavy-a", 40000), ("heavy-b", 25000), ("heavy-c", 9000)] * 5
    df = spark.createDataFrame(rows, "src string, bytes bigint").repartition(4)
    truth = defaultdict(int)
    for key, w in rows:
        truth[key] += w
    total = sum(truth.values())
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        counters, got_total = A.frequent_items(df, ["src"], "bytes", 0.01)
        got = {r["src"]: r["est"] for r in counters.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    bound = total / 101
    assert got_total == total
    assert len(got) <= 100
    for key, est in got.items():
        assert truth[key] - bound <= est <= truth[key]
    for key, w in truth.items():
        if w > bound:
            assert key in got


def test_graph_jobs_split_a_hub_and_stay_exact(spark, monkeypatch):
    # Forty links per partition make this small graph partition like a large one.
    monkeypatch.setattr(G, "LINKS_PER_PARTITION", 40)
    # A hub linked to 300 leaves (most of all links), plus a chain and a pair.
    edges = [("hub", f"leaf{i:03d}", 1 + i % 7) for i in range(300)]
    edges += [(f"leaf{i:03d}", "hub", 2) for i in range(0, 300, 3)]
    edges += [("c0", "c1", 5), ("c1", "c2", 5), ("c2", "c3", 5), ("x", "y", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, bytes bigint")
    links, keys = G._salted(df.select("src", "dst"), "src", "dst")
    buckets = {r["src"]: r["n"] for r in keys.groupBy("src").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert buckets["hub"] > 1 and buckets["c0"] == 1
    per_partition = links.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
    assert links.rdd.getNumPartitions() > 1 and per_partition < 100
    want = _pagerank_numpy(edges)
    got = {r["host"]: r["rank"] for r in G.host_rank(df).collect()}
    assert max(abs(got[h] - want[h]) / want[h] for h in want) < 1e-6
    comps = {r["host"]: r["component"] for r in G.connected_components(df).collect()}
    assert {comps["hub"], comps["leaf299"]} == {"hub"} and comps["c3"] == "c0" and comps["y"] == "x"
    hops = {r["host"]: r["hops"] for r in G.hosts_within_hops(df, "leaf000", 2).collect()}
    assert hops["leaf000"] == 0 and hops["hub"] == 1 and hops["leaf299"] == 2 and "c0" not in hops


def test_distinct_peer_estimate_for_a_hot_source(spark):
    from flowstats.operators import approx as A

    # One source talks to 20000 peers (many repeats), others to a handful.
    rows = [("hot", f"p{i % 20000}", 1) for i in range(60000)]
    rows += [(f"s{j}", f"p{k}", 1) for j in range(50) for k in range(j % 7 + 1)]
    df = spark.createDataFrame(rows, "src string, dst string, bytes bigint").repartition(6)
    got = {r["src"]: r["peers_est"] for r in A.approx_distinct_peers_per_source(df).collect()}
    assert abs(got["hot"] - 20000) <= 0.05 * 20000
    assert all(abs(got[f"s{j}"] - (j % 7 + 1)) <= 1 for j in range(50))
    odd = spark.createDataFrame([("a", ""), ("a", None), ("a", "x"), ("b", None), (None, "y")], "src string, dst string")
    assert {tuple(r) for r in A.approx_distinct_peers_per_source(odd).collect()} == {("a", 2), ("b", 0), (None, 1)}


def test_quantiles_for_a_hot_source(spark):
    from flowstats.operators import approx as A

    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.lognormal(8, 2, 60000)]
    rows = [("hot", "d", v) for v in values] + [("cold", "d", 7)]
    df = spark.createDataFrame(rows, "src string, dst string, bytes bigint").repartition(6)
    got = {r["src"]: r for r in A.approx_flow_bytes_quantiles(df).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = got["hot"][name]
        ranks = [i + 1 for i, x in enumerate(ordered) if x == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    assert (got["cold"]["n_flows"], got["cold"]["p50"], got["cold"]["p99"]) == (1, 7, 7)
