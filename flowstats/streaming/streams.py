"""Incremental versions of the log and export jobs on Structured Streaming.

Collectors deliver the log as files into a landing folder, one Parquet file
per delivered log file with the ``flow_log`` columns; the typed export lands
the same way with the ``flow_records`` columns.  Each ``start_*`` function
starts a streaming query that reads new files as they land, keeps its
progress and state in a checkpoint folder, and writes its result:

* tables of rows (ingest) are written per micro-batch into partitions keyed
  by the batch id, overwritten dynamically, so a batch replayed after a
  failure replaces its own output instead of adding to it;
* running aggregates are written as a *changelog*: every micro-batch writes
  the keys it updated with their new values (update output mode), and the
  current table is the latest value of every key (``current_table``).  Only
  touched keys are written per batch, however large the table grows.

Stopping a query and starting it again with the same checkpoint resumes
after the last committed batch, so no line is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.functions import parsing as P
from flowstats.operators import pairs as PR
from flowstats.operators import parse
from flowstats.operators import records as REC

FLOW_LOG_SCHEMA = "log_file string, byte_offset bigint, line string, landed_at timestamp"
FLOW_RECORDS_SCHEMA = (
    "flow_id bigint, sensor string, src string, dst string, proto int, src_port int, "
    "dst_port int, packets bigint, bytes bigint, epoch_s double, received_at timestamp"
)
BATCH = "batch_id"


def _batch_limit(files_per_trigger: int, bytes_per_trigger: int | None) -> dict:
    """What a micro-batch reads at most: so many bytes of files if given, else so many files."""
    if bytes_per_trigger:
        return {"maxBytesPerTrigger": bytes_per_trigger}
    return {"maxFilesPerTrigger": files_per_trigger}


def flow_log_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The landing folder of the log as a stream, oldest file first.

    Every micro-batch has a fixed cost, so a job that has many small files to catch
    up with should set ``bytes_per_trigger``, which replaces the number of files.
    """
    return (
        spark.readStream.schema(FLOW_LOG_SCHEMA)
        .options(**_batch_limit(files_per_trigger, bytes_per_trigger))
        .parquet(landing_dir)
    )


def text_log_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of raw comma-separated log files as a stream of lines.

    For collectors that deliver the text itself.  Columns match the table
    form: ``log_file`` and ``landed_at`` come from each file's metadata;
    ``byte_offset`` is NULL, since Spark's text source has no line positions,
    so use it with the aggregate jobs rather than the ingest job.
    """
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("lineSep", "\n")
        .load(landing_dir)
        .select(
            F.col("_metadata.file_path").alias("log_file"),
            F.lit(None).cast("bigint").alias("byte_offset"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )


def flow_records_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The landing folder of the typed export as a stream, oldest file first (see ``flow_log_stream``)."""
    return (
        spark.readStream.schema(FLOW_RECORDS_SCHEMA)
        .options(**_batch_limit(files_per_trigger, bytes_per_trigger))
        .parquet(landing_dir)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: Sequence[str] = ()) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, BATCH)
        .parquet(path)
    )


def _latest_base(spark: SparkSession, path: str):
    """Folder and last batch id of the newest compacted base of a changelog, if any."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_base")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None, None
    done = [
        status.getPath() for status in fs.listStatus(base)
        if status.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    if not done:
        return None, None
    newest = max(done, key=lambda p: int(p.getName().split("=")[1]))
    return newest.toString(), int(newest.getName().split("=")[1])


def current_table(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of a changelog table: the latest written value of each key.

    When the changelog has been compacted, the newest base snapshot is read
    with only the batches written after it (pruned by batch id), so the cost
    follows the recent changes, not the whole history.
    """
    log = spark.read.parquet(path)
    base_path, upto = _latest_base(spark, path)
    if base_path is not None:
        log = spark.read.parquet(base_path).withColumn(BATCH, F.lit(upto).cast("bigint")).unionByName(
            log.where(F.col(BATCH) > upto)
        )
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> str | None:
    """Write the current rows as a base snapshot covering every batch written so far.

    The snapshot goes to ``<path>/_base/upto=<last batch>`` (a folder Spark's
    readers of ``path`` skip); ``current_table`` then reads it plus later
    batches only.  Nothing is deleted: older batch partitions can be removed
    by the table's owner once a base covers them.  Returns the snapshot
    folder, or None when there is nothing new to compact.
    """
    log = spark.read.parquet(path)
    last = log.agg(F.max(BATCH)).first()[0]
    _, upto = _latest_base(spark, path)
    if last is None or (upto is not None and last <= upto):
        return None
    target = f"{path.rstrip('/')}/_base/upto={int(last)}"
    current = current_table(spark, path, keys)
    current.write.mode("overwrite").parquet(target)
    return target

def _start(
    df: DataFrame, checkpoint_dir: str, name: str, write_batch, trigger: dict | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; ``state_partitions`` applies to it alone.

    A stateful query keeps its number of state partitions for life (it is
    stored in the checkpoint), so it is chosen here, at the first start,
    rather than inherited from whatever the session happens to use.
    """
    writer = (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
    )
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with _query_conf(df.sparkSession, settings):
        return writer.start()


def start_ingest_flow_log(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Ingest landed log files into ``flows`` (by day) and ``quarantine`` under ``output_dir``.

    Each line is classified once per micro-batch; ok lines, late ones
    included, go to the typed table and the others to the quarantine with
    their status.  Read both with ``read_batches``.
    """
    base = output_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = parse.classify_lines(batch).persist()
        flows = parse.with_day(classified.where(F.col("status") == P.OK))
        _write_batch(
            flows.select("log_file", "byte_offset", "src", "dst", "bytes", "epoch_s", "day"),
            f"{base}/flows", batch_id, ["day"],
        )
        _write_batch(
            classified.where(F.col("status") != P.OK).select("log_file", "byte_offset", "line", "status"),
            f"{base}/quarantine", batch_id,
        )
        classified.unpersist()

    return _start(lines, checkpoint_dir, "ingest_flow_log", write, trigger, state_partitions)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written per micro-batch, without the batch id."""
    return spark.read.parquet(path).drop(BATCH)


def start_ingest_flow_records(
    records: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    resend_horizon: str | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Ingest landed export files: valid records once per ``flow_id``, invalid ones quarantined.

    Re-sent copies are dropped against every ``flow_id`` seen before, kept in
    the query's state across batches and restarts.  ``resend_horizon`` (for
    example ``"30 days"``) bounds that state with a watermark on
    ``received_at`` for feeds that re-send only within a known delay.
    """
    base = output_dir.rstrip("/")
    tagged = records.withColumn("reason", REC.record_reason(records))
    if resend_horizon:
        unique = tagged.withWatermark("received_at", resend_horizon).dropDuplicatesWithinWatermark(["flow_id"])
    else:
        unique = tagged.dropDuplicates(["flow_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where(F.col("reason") == REC.OK)
        seconds = REC.truncated_epoch(F.col("epoch_s"))
        flows = valid.select(
            "flow_id", "sensor", "src", "dst", "bytes", seconds.alias("epoch_s")
        ).withColumn("day", P.unix_day(F.col("epoch_s")))
        _write_batch(flows, f"{base}/flows", batch_id, ["day"])
        _write_batch(batch.where(F.col("reason") != REC.OK), f"{base}/quarantine", batch_id)
        batch.unpersist()

    return _start(unique, checkpoint_dir, "ingest_flow_records", write, trigger, state_partitions)


def _changelog(
    df: DataFrame, table_dir: str, checkpoint_dir: str, name: str, trigger, partitions=(),
    state_partitions: int | None = None,
):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id, partitions)

    return _start(df, checkpoint_dir, name, write, trigger, state_partitions)


def start_daily_bytes_by_source(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``(src, day, total_bytes)`` current as log files land; late lines add to their day."""
    flows = parse.with_day(parse.parse_timed_flows(lines))
    totals = flows.groupBy("src", "day").agg(F.sum("bytes").alias("total_bytes"))
    return _changelog(
        totals, table_dir, checkpoint_dir, "daily_bytes_by_source", trigger, ["day"], state_partitions
    )


def start_pair_traffic(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``(host, peer, sent_bytes, recv_bytes)`` current as log files land."""
    traffic = PR.pair_traffic(parse.parse_pair_flows(lines))
    return _changelog(traffic, table_dir, checkpoint_dir, "pair_traffic", trigger, (), state_partitions)


def start_audit_flow_log(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep line counts per validity status current as log files land."""
    counts = parse.audit_flow_log(lines)
    return _changelog(counts, table_dir, checkpoint_dir, "audit_flow_log", trigger, (), state_partitions)


def start_top_sources_per_day(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, k: int = 10, trigger: dict | None = None,
    compact_every: int = 50, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the ``k`` heaviest senders of each day current as log files land.

    Daily totals are kept as a changelog partitioned by day under
    ``<output>/totals``.  After each micro-batch the ranking of every day the
    batch touched is recomputed from the current totals of that day only (the
    day partitions prune the changelog) and replaces that day's ranking under
    ``<output>/ranking``.  Every ``compact_every`` batches the totals are
    compacted, so each refresh reads a base snapshot plus recent batches.
    """
    base = output_dir.rstrip("/")
    flows = parse.with_day(parse.parse_timed_flows(lines))
    totals = flows.groupBy("src", "day").agg(F.sum("bytes").alias("total_bytes"))
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch, f"{base}/totals", batch_id, ["day"])
        touched = [r["day"] for r in batch.select("day").distinct().collect()]
        if touched:
            current = current_table(spark, f"{base}/totals", ["src", "day"]).where(F.col("day").isin(touched))
            w = Window.partitionBy("day").orderBy(F.desc("total_bytes"), F.asc("src"))
            ranking = (
                current.withColumn("rank", F.row_number().over(w).cast("bigint"))
                .where(F.col("rank") <= k)
                .select("day", "rank", "src", "total_bytes")
            )
            (
                ranking.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("day").parquet(f"{base}/ranking")
            )
        batch.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_changelog(spark, f"{base}/totals", ["src", "day"])

    return _start(totals, checkpoint_dir, "top_sources_per_day", write, trigger, state_partitions)


@contextmanager
def _query_conf(spark: SparkSession, settings: dict):
    """Set SQL options while a query starts; the query keeps them, the session gets its old values back."""
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


CLOSED_DAYS_SCHEMA = "src string, day date, total_bytes bigint, n_lines bigint"
OPEN_DAYS_SCHEMA = f"{CLOSED_DAYS_SCHEMA}, newest bigint, {BATCH} bigint"


def _seconds_of(spark: SparkSession, interval: str) -> int:
    """The length of an interval such as ``"2 days"``; in UTC every day has 24 hours."""
    with _query_conf(spark, {"spark.sql.session.timeZone": "UTC"}):
        return spark.sql(f"SELECT unix_seconds(TIMESTAMP'1970-01-01 00:00:00' + INTERVAL {interval})").first()[0]


def _open_days(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    return spark.read.schema(OPEN_DAYS_SCHEMA).parquet(f"{checkpoint_dir.rstrip('/')}/open_days")


def start_daily_bytes_with_watermark(
    lines: DataFrame, closed_dir: str, checkpoint_dir: str, delay: str = "2 days",
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Daily bytes per source, each day emitted once it closes; later lines are dropped.

    Files count in the order of ``landed_at`` and ``log_file``.  The watermark of a
    file is the greatest flow time in the files before it minus ``delay``; a line
    whose UTC day ended at or before it is dropped as late.  It is taken file by
    file, so the result does not depend on how many files a micro-batch reads.  A
    day is written to ``closed_dir`` when the watermark passes its end.  Days still
    open are kept with the checkpoint, one small table for each micro-batch that the
    next one starts from; read the full result with ``daily_bytes_with_watermark``.
    """
    delay_s = _seconds_of(lines.sparkSession, delay)
    day_end = (F.unix_date("day").cast("bigint") + 1) * P.SECONDS_PER_DAY

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flows = parse.with_day(parse.classify_lines(batch).where(F.col("status") == P.OK))
        sums = [F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("n_lines"), F.max("epoch_s").alias("newest")]
        landed = flows.groupBy(F.struct("landed_at", "log_file").alias("file"), "src", "day").agg(*sums).persist()
        before, newest = None, None
        if batch_id > 0:
            before = _open_days(spark, checkpoint_dir).where(F.col(BATCH) == batch_id - 1).drop(BATCH)
            newest = before.agg(F.max("newest")).first()[0]  # the newest line's own day is always open
        # One row for each file of the micro-batch.
        earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(F.lit(newest).cast("bigint"), F.max("_newest").over(earlier))
        files = landed.groupBy("file").agg(F.max("newest").alias("_newest")).select("file", (seen - delay_s).alias("_watermark"))
        kept = landed.join(files, "file").where(F.col("_watermark").isNull() | (day_end > F.col("_watermark")))
        days = kept.select("src", "day", "total_bytes", "n_lines", "newest")
        if before is not None:
            days = days.unionByName(before)
        days = days.groupBy("src", "day").agg(
            *[F.sum(c).alias(c) for c in ("total_bytes", "n_lines")], F.max("newest").alias("newest")).persist()
        closed = day_end <= F.lit(days.agg(F.max("newest")).first()[0]).cast("bigint") - delay_s
        _write_batch(days.where(closed).drop("newest"), closed_dir, batch_id)
        _write_batch(days.where(~closed), f"{checkpoint_dir.rstrip('/')}/open_days", batch_id)
        days.unpersist()
        landed.unpersist()

    return _start(lines, checkpoint_dir, "daily_bytes_with_watermark", write, trigger, state_partitions)


def open_days_in_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """``(src, day, total_bytes, n_lines)`` of days not yet closed, as the last micro-batch left them."""
    days = _open_days(spark, checkpoint_dir)
    last = days.agg(F.max(BATCH)).first()[0]
    return days.where(F.col(BATCH) == F.lit(last)).select("src", "day", "total_bytes", "n_lines")


def daily_bytes_with_watermark(spark: SparkSession, closed_dir: str, checkpoint_dir: str) -> DataFrame:
    """Every ``(src, day)`` with kept lines: the days already emitted plus those still open."""
    closed = spark.read.schema(CLOSED_DAYS_SCHEMA).parquet(closed_dir).drop(BATCH)
    return closed.unionByName(open_days_in_state(spark, checkpoint_dir)).select("src", "day", "total_bytes")


def dropped_late_lines(spark: SparkSession, landing_dir: str, closed_dir: str, checkpoint_dir: str) -> int:
    """Ok lines the watermarked query dropped as late, once it has read every landed file.

    Every ok line is either counted in a day's ``n_lines`` (emitted or still
    open) or was dropped, so the difference is exact.
    """
    landed = parse.parse_timed_flows(spark.read.schema(FLOW_LOG_SCHEMA).parquet(landing_dir)).count()
    closed = spark.read.schema(CLOSED_DAYS_SCHEMA).parquet(closed_dir).select("n_lines")
    kept = closed.unionByName(open_days_in_state(spark, checkpoint_dir).select("n_lines")).agg(F.sum("n_lines")).first()[0]
    return landed - int(kept or 0)


