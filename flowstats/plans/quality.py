"""Data-quality views of the log: status counts, quarantine, and a totals gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from flowstats.functions import parsing as P
from flowstats.operators import daily as D
from flowstats.operators import pairs as PR
from flowstats.operators import parse
from flowstats.operators import records as REC
from flowstats.sources.tables import read_flow_log, read_flow_records


def audit_flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of log lines per validity status; the counts add up to the log's lines."""
    return parse.audit_flow_log(read_flow_log(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line the daily job cannot use, unchanged, with its status."""
    return parse.quarantine_malformed_lines(read_flow_log(spark, tables_dir))


def audit_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of typed export records per validity reason, re-sent copies included."""
    return REC.audit_flow_records(read_flow_records(spark, tables_dir))


def redelivered_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files whose content repeats an earlier delivery under another name.

    Each file gets an order-free fingerprint, the XOR of a 64-bit hash of
    every ``(byte_offset, line)``, plus its line count; files sharing both are
    copies.  Output: ``(log_file, landed_at, n_lines, flow_bytes,
    first_delivery, first_landed_at)``, ``flow_bytes`` being what the daily jobs
    count twice, for every delivery after the first (by landing time,
    then name).  Only one row per file crosses the second shuffle.
    """
    per_file = parse.classify_lines(read_flow_log(spark, tables_dir)).groupBy("log_file").agg(
        F.bit_xor(F.xxhash64("byte_offset", "line")).alias("_print"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("status") == P.OK, F.col("bytes"))), F.lit(0)).alias("flow_bytes"),
        F.min("landed_at").alias("landed_at"),
    )
    first = F.min_by(F.struct("log_file", "landed_at"), F.struct("landed_at", "log_file"))
    originals = per_file.groupBy("_print", "n_lines").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("_copies")
    ).where(F.col("_copies") > 1)
    return (
        per_file.join(originals, ["_print", "n_lines"])
        .where(F.col("log_file") != F.col("_first.log_file"))
        .select(
            "log_file", "landed_at", "n_lines", "flow_bytes",
            F.col("_first.log_file").alias("first_delivery"),
            F.col("_first.landed_at").alias("first_landed_at"),
        )
    )


def landing_delay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered log file, how long after their flow time its ok lines landed.

    Delay is ``landed_at`` minus the flow time, in seconds.  Output:
    ``(log_file, landed_at, ok_lines, p50_delay_s, p99_delay_s,
    max_delay_s)``; the percentiles are approximate (Greenwald-Khanna, rank
    error at most 1/10000 of the file's lines), the maximum exact.
    """
    lines = parse.classify_lines(read_flow_log(spark, tables_dir)).where(F.col("status") == P.OK)
    delay = F.unix_seconds(F.col("landed_at")) - F.col("epoch_s")
    q = F.percentile_approx(delay, [0.5, 0.99], 10000)
    return lines.groupBy("log_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("ok_lines"),
        q.alias("_q"),
        F.max(delay).alias("max_delay_s"),
    ).select(
        "log_file", "landed_at", "ok_lines",
        F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s"), "max_delay_s",
    )


def feed_quality_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC landing day: files and lines delivered, and how many each job can use.

    The sensor is the first component of the delivered file's path.
    ``ok_lines`` feed the daily jobs; ``pair_only_lines`` (bad width or time)
    feed only the pair jobs; ``unusable_lines`` feed neither.  ``ok_share``
    is ok lines over all lines.  One scan, one shuffle on (sensor, day) plus
    the distinct count of files.
    """
    classified = parse.classify_lines(read_flow_log(spark, tables_dir))
    status = F.col("status")
    return (
        classified.select(
            F.substring_index("log_file", "/", 1).alias("sensor"),
            P.unix_day(F.unix_seconds("landed_at")).alias("landed_day"),
            "log_file", "status",
        )
        .groupBy("sensor", "landed_day")
        .agg(
            F.countDistinct("log_file").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(status == P.OK, 1)).alias("ok_lines"),
            F.count(F.when(status.isin(P.BAD_WIDTH, P.BAD_TIME), 1)).alias("pair_only_lines"),
            F.count(F.when(~status.isin(*P.PAIR_USABLE), 1)).alias("unusable_lines"),
        )
        .withColumn("ok_share", F.col("ok_lines") / F.col("lines"))
    )


# Measures of the totals gate, in two groups that must each agree.
TIMED_MEASURES = ("by_source_day", "by_day", "ok_lines")
PAIR_MEASURES = ("by_pair", "by_source", "sent_side", "recv_side", "pair_lines")


def reconcile_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes accounted for by every traffic summary, failing if a group disagrees.

    The daily measures (per source and day, per day, raw ok lines) must agree,
    as must the pair measures (per pair, per source, both sides of the two-way
    counters, raw pair-usable lines).  The log is scanned once and reduced to
    ``(status, src, dst, day)`` sums and line counts; that table, far smaller
    than the log, is persisted and every summary operator runs over it (all
    measures are sums, so pre-summed rows give the same totals).  Evaluating
    the result raises when a group disagrees.
    """
    ok_flag = F.col("status") == P.OK
    base = (
        parse.classify_lines(read_flow_log(spark, tables_dir))
        .where(F.col("status").isin(*P.PAIR_USABLE))
        .select("status", "src", "dst", F.when(ok_flag, P.unix_day(F.col("epoch_s"))).alias("day"), "bytes")
        .groupBy("status", "src", "dst", "day")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_lines"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ok = base.where(ok_flag)
    edges = base
    daily = D.daily_bytes_by_source(ok)

    def measures(df: DataFrame, **columns: str) -> DataFrame:
        """A row for each named measure, its column summed; one pass over ``df`` gives them all."""
        sums = df.agg(*[F.sum(column).alias(name) for name, column in columns.items()])
        return sums.unpivot([], list(columns), "measure", "total_bytes")

    # One pass gives the bytes and counts of the raw lines, and fills the persisted table.
    raw = base.agg(
        F.sum(F.when(ok_flag, F.col("bytes"))).alias("ok_lines"), F.sum("bytes").alias("pair_lines"),
        F.sum(F.when(ok_flag, F.col("n_lines"))).alias("ok"), F.sum("n_lines").alias("pair"),
    ).first()
    raw_bytes = [F.lit(raw[name]).cast("bigint").alias(name) for name in ("ok_lines", "pair_lines")]
    table = (
        measures(spark.range(0, 1, 1, 1).select(*raw_bytes), ok_lines="ok_lines", pair_lines="pair_lines")
        .unionByName(measures(daily, by_source_day="total_bytes"))
        .unionByName(measures(D.total_bytes_by_day(daily), by_day="total_bytes"))
        .unionByName(measures(PR.bytes_by_pair(edges), by_pair="total_bytes"))
        .unionByName(measures(PR.total_bytes_by_source(edges), by_source="total_bytes"))
        .unionByName(measures(PR.pair_traffic(edges), sent_side="sent_bytes", recv_side="recv_bytes"))
    )
    group = F.when(F.col("measure").isin(*TIMED_MEASURES), F.lit("timed")).otherwise(F.lit("pair"))
    n_lines = F.when(F.col("measure").isin(*TIMED_MEASURES), F.lit(raw["ok"] or 0)).otherwise(
        F.lit(raw["pair"] or 0)
    )
    # Eight rows in all, so a window over the two groups is free.
    w = Window.partitionBy("_group")
    low = F.min(F.coalesce(F.col("total_bytes"), F.lit(0))).over(w)
    high = F.max(F.coalesce(F.col("total_bytes"), F.lit(0))).over(w)
    checked = table.withColumn("_group", group).withColumn(
        "_agree",
        F.when(low == high, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("traffic totals disagree in group "), F.col("_group")))
        ),
    )
    return checked.where(F.col("_agree")).select(
        "measure", F.coalesce(F.col("total_bytes"), F.lit(0)).alias("total_bytes"),
        n_lines.cast("bigint").alias("lines"),
    )
