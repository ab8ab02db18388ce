"""Streaming jobs over small landing folders built by the tests, with restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time
from collections import Counter

from pyspark.sql import functions as F

from flowstats.functions import parsing as P
from flowstats.operators import daily as D
from flowstats.operators import pairs as PR
from flowstats.operators import parse
from flowstats.streaming import streams as S
from helpers import log_frame, rows_of


def _line(src, dst, nbytes, epoch):
    return f"{src},{dst},6,1,2,3,{nbytes},.A..SF,{epoch},1.0,0,1"


def _land(spark, folder, index, df):
    """Write ``df`` as one Parquet file in ``folder``, newer than any before it."""
    staging = f"{folder}-staging-{index}"
    df.coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{index:04d}.parquet")
    shutil.copyfile(part, target)
    stamp = time.time() + index
    os.utime(target, (stamp, stamp))


DAY = 86400
T0 = 1767225600  # 2026-01-01T00:00:00Z

# Three delivered files; the last holds a line from four days before the
# newest time already seen, which the watermarked job must drop.
FILES = [
    [_line("a", "b", 10, T0 + 100), _line("b", "a", 5, T0 + 200), "not,a,flow"],
    [_line("a", "b", 7, T0 + 3 * DAY), _line("a", "a", 1, T0 + 3 * DAY + 5), ""],
    [_line("c", "a", 2, T0 + 3 * DAY - 4 * DAY + 10), _line("a", "c", 4, T0 + 5 * DAY)],
]


def _all_lines(spark):
    frames = [log_frame(spark, lines, f"f{i}.csv") for i, lines in enumerate(FILES)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _run_waves(spark, scratch, start, output):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    for waves in ([0, 1], [2]):
        for i in waves:
            _land(spark, landing, i, log_frame(spark, FILES[i], f"f{i}.csv"))
        query = start(S.flow_log_stream(spark, landing), output, checkpoint)
        query.awaitTermination()
    return checkpoint


def test_daily_bytes_stream_survives_restart(spark, scratch):
    out = os.path.join(scratch, "daily")
    _run_waves(spark, scratch, S.start_daily_bytes_by_source, out)
    got = rows_of(S.current_table(spark, out, ["src", "day"]).select("src", "day", "total_bytes"))
    want = rows_of(D.daily_bytes_by_source(parse.with_day(parse.parse_timed_flows(_all_lines(spark)))))
    assert got == want


def test_pair_and_audit_streams_equal_batch(spark, scratch):
    pairs_out = os.path.join(scratch, "pairs")
    _run_waves(spark, os.path.join(scratch, "p"), S.start_pair_traffic, pairs_out)
    got = rows_of(S.current_table(spark, pairs_out, ["host", "peer"]).select("host", "peer", "sent_bytes", "recv_bytes"))
    assert got == rows_of(PR.pair_traffic(parse.parse_pair_flows(_all_lines(spark))))
    audit_out = os.path.join(scratch, "audit")
    _run_waves(spark, os.path.join(scratch, "a"), S.start_audit_flow_log, audit_out)
    got = rows_of(S.current_table(spark, audit_out, ["status"]).select("status", "n_lines"))
    assert got == rows_of(parse.audit_flow_log(_all_lines(spark)))


def test_watermark_drops_lines_of_closed_days(spark, scratch):
    out = os.path.join(scratch, "closed")
    checkpoint = _run_waves(spark, scratch, S.start_daily_bytes_with_watermark, out)
    got = rows_of(S.daily_bytes_with_watermark(spark, out, checkpoint))
    def day(t):
        return dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY)

    # Watermark before file 2: T0 + 3 days + 5 s - 2 days; the line of
    # T0 - 1 day + 10 s belongs to a day that ended at T0, so it is dropped.
    want = Counter({
        ("a", day(T0), 10): 1, ("b", day(T0), 5): 1,
        ("a", day(T0 + 3 * DAY), 8): 1, ("a", day(T0 + 5 * DAY), 4): 1,
    })
    assert got == want
    closed = rows_of(spark.read.parquet(out).select("src", "day", "total_bytes"))
    assert closed == Counter({("a", day(T0), 10): 1, ("b", day(T0), 5): 1})
    landing = os.path.join(scratch, "landing")
    assert S.dropped_late_lines(spark, landing, out, checkpoint) == 1


def test_ingest_stream_writes_each_line_once(spark, scratch):
    out = os.path.join(scratch, "ingest")
    _run_waves(spark, scratch, S.start_ingest_flow_log, out)
    flows = S.read_batches(spark, f"{out}/flows").select("log_file", "byte_offset", "src", "dst", "bytes", "epoch_s", "day")
    batch = parse.with_day(parse.parse_timed_flows(_all_lines(spark)))
    assert rows_of(flows) == rows_of(batch.select("log_file", "byte_offset", "src", "dst", "bytes", "epoch_s", "day"))
    quarantine = S.read_batches(spark, f"{out}/quarantine")
    assert sorted(r["status"] for r in quarantine.collect()) == ["empty", "too_short"]


def test_records_stream_drops_copies_resent_later(spark, scratch):
    schema = S.FLOW_RECORDS_SCHEMA
    def row(fid, src, nbytes, epoch):
        return (fid, "sensor-01", src, "d", 6, 1, 2, 3, nbytes, epoch, dt.datetime(2026, 1, 2))

    waves = [
        [row(1, "a", 10, 1767225600.5), row(2, None, 5, 1767225600.0)],
        [row(1, "a", 10, 1767225600.5), row(3, "c", 7, float("nan"))],
        [row(4, "d", 1, 0.0), row(1, "a", 10, 1767225600.5)],
    ]
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    for i, rows in enumerate(waves):
        _land(spark, landing, i, spark.createDataFrame(rows, schema))
        query = S.start_ingest_flow_records(S.flow_records_stream(spark, landing), out, checkpoint)
        query.awaitTermination()
    flows = S.read_batches(spark, f"{out}/flows").select("flow_id", "src", "bytes", "epoch_s", "day")
    assert sorted(tuple(r) for r in flows.collect()) == [
        (1, "a", 10, 1767225600, dt.date(2026, 1, 1)), (4, "d", 1, 0, dt.date(1970, 1, 1)),
    ]
    reasons = sorted(r["reason"] for r in S.read_batches(spark, f"{out}/quarantine").collect())
    assert reasons == ["bad_time", "missing_src"]


def test_compacted_changelog_reads_the_same(spark, scratch):
    out = os.path.join(scratch, "daily")
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    keys = ["src", "day"]
    for i in range(3):
        _land(spark, landing, i, log_frame(spark, FILES[i], f"f{i}.csv"))
        S.start_daily_bytes_by_source(S.flow_log_stream(spark, landing), out, checkpoint).awaitTermination()
        if i == 1:
            assert S.compact_changelog(spark, out, keys) is not None
            assert S.compact_changelog(spark, out, keys) is None
    got = rows_of(S.current_table(spark, out, keys).select("src", "day", "total_bytes"))
    want = rows_of(D.daily_bytes_by_source(parse.with_day(parse.parse_timed_flows(_all_lines(spark)))))
    assert got == want
    assert S.compact_changelog(spark, out, keys) is not None
    assert rows_of(S.current_table(spark, out, keys).select("src", "day", "total_bytes")) == want


def test_ranking_stream_with_compaction_every_batch(spark, scratch):
    from flowstats.operators import ranking as R

    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    for i in range(3):
        _land(spark, landing, i, log_frame(spark, FILES[i], f"f{i}.csv"))
        S.start_top_sources_per_day(
            S.flow_log_stream(spark, landing), out, checkpoint, k=1, compact_every=1
        ).awaitTermination()
    got = rows_of(spark.read.parquet(f"{out}/ranking").select("day", "rank", "src", "total_bytes"))
    daily = D.daily_bytes_by_source(parse.with_day(parse.parse_timed_flows(_all_lines(spark))))
    assert got == rows_of(R.top_sources_per_day(daily, 1))
    assert os.path.isdir(os.path.join(out, "totals", "_base"))


def test_text_landing_folder_feeds_the_aggregates(spark, scratch):
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    os.makedirs(landing)
    for i, lines in enumerate(FILES):
        path = os.path.join(landing, f"flows-{i}.csv")
        with open(path, "w", encoding="utf-8") as text:
            text.write("\n".join(lines) + "\n")
        stamp = time.time() + i
        os.utime(path, (stamp, stamp))
        S.start_daily_bytes_by_source(S.text_log_stream(spark, landing), out, checkpoint).awaitTermination()
    got = rows_of(S.current_table(spark, out, ["src", "day"]).select("src", "day", "total_bytes"))
    want = rows_of(D.daily_bytes_by_source(parse.with_day(parse.parse_timed_flows(_all_lines(spark)))))
    assert got == want


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    for i in range(2):
        _land(spark, landing, i, log_frame(spark, FILES[i], f"f{i}.csv"))
    S.start_ingest_flow_log(S.flow_log_stream(spark, landing), out, checkpoint).awaitTermination()
    commits = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    # Forget that the last batch committed, as if the job died after writing it:
    # on restart Spark runs that batch again with the same input.
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        marker = os.path.join(checkpoint, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    query = S.start_ingest_flow_log(
        S.flow_log_stream(spark, landing), out, checkpoint, trigger={"processingTime": "0 seconds"}
    )
    query.processAllAvailable()
    query.stop()
    # The batch ran and committed again ...
    assert os.path.exists(os.path.join(checkpoint, "commits", str(commits[-1])))
    # ... and replaced what it had written, so each line is there once.
    flows = S.read_batches(spark, f"{out}/flows").select("log_file", "byte_offset")
    assert flows.count() == flows.distinct().count() == 4


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    _land(spark, landing, 0, log_frame(spark, FILES[0], "f0.csv"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = S.start_daily_bytes_by_source(S.flow_log_stream(spark, landing), out, checkpoint, state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = spark.read.format("statestore").load(checkpoint)
    assert state.select(F.spark_partition_id()).distinct().count() <= 3


def test_text_lines_end_at_newlines_only(spark, scratch):
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    os.makedirs(landing)
    with open(os.path.join(landing, "flows.csv"), "w", encoding="utf-8", newline="") as text:
        text.write(_line("a", "b", 3, T0) + "\r\n" + _line("a\rx", "b", 4, T0) + "\n")
    S.start_daily_bytes_by_source(S.text_log_stream(spark, landing), out, checkpoint).awaitTermination()
    got = {(r.src, r.total_bytes) for r in S.current_table(spark, out, ["src", "day"]).collect()}
    assert got == {("a", 3), ("a\rx", 4)}


def test_watermark_keeps_early_days_of_the_first_file(spark, scratch):
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    first = [_line("old", "b", 1, -DAY), _line("oldest", "b", 2, P.MIN_EPOCH_S), _line("a", "b", 3, -10 * DAY)]
    for i, lines in enumerate([first, [_line("late", "b", 4, -5 * DAY), _line("a", "b", 5, 0)]]):
        _land(spark, landing, i, log_frame(spark, lines, f"f{i}.csv"))
        S.start_daily_bytes_with_watermark(S.flow_log_stream(spark, landing), out, checkpoint).awaitTermination()
    got = {(r.src, r.day, r.total_bytes) for r in S.daily_bytes_with_watermark(spark, out, checkpoint).collect()}
    assert got == {("old", dt.date(1969, 12, 31), 1), ("oldest", dt.date(1900, 1, 1), 2), ("a", dt.date(1969, 12, 22), 3), ("a", dt.date(1970, 1, 1), 5)}


def test_watermark_is_taken_file_by_file_within_a_micro_batch(spark, scratch):
    landing, checkpoint, out = (os.path.join(scratch, n) for n in ("landing", "checkpoint", "out"))
    for i, lines in enumerate(FILES):
        _land(spark, landing, i, log_frame(spark, lines, f"f{i}.csv"))
    query = S.start_daily_bytes_with_watermark(
        S.flow_log_stream(spark, landing, bytes_per_trigger=1 << 20), out, checkpoint)
    query.awaitTermination()
    assert os.listdir(os.path.join(checkpoint, "commits")).count("0") == 1
    assert "1" not in os.listdir(os.path.join(checkpoint, "commits"))
    got = {(r.src, (r.day - dt.date(2026, 1, 1)).days, r.total_bytes) for r in S.daily_bytes_with_watermark(spark, out, checkpoint).collect()}
    assert got == {("a", 0, 10), ("b", 0, 5), ("a", 3, 8), ("a", 5, 4)}
    assert S.dropped_late_lines(spark, landing, out, checkpoint) == 1
