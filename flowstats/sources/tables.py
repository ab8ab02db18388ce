"""Readers for the flow tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``:

``flow_log``
    the raw text log as delivered: ``log_file``, ``byte_offset``, ``line``,
    ``landed_at``; one row per line.
``flow_records``
    the typed export of a second collector.
``daily_profiles``
    per-source daily series stored by earlier batch runs.
``pair_counters``
    sent/received counters per ordered pair stored by the same runs.

Only the columns a job selects are read: Parquet column pruning and filter
pushdown apply to everything built on these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FLOW_LOG = "flow_log"
FLOW_RECORDS = "flow_records"
DAILY_PROFILES = "daily_profiles"
PAIR_COUNTERS = "pair_counters"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOW_LOG)


def read_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOW_RECORDS)


def read_daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DAILY_PROFILES)


def read_pair_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIR_COUNTERS)


def read_ingested_flows(
    spark: SparkSession, flows_path: str, first_day=None, last_day=None,
) -> DataFrame:
    """Typed flows written by an ingest job, optionally limited to a range of days.

    The table is partitioned by ``day``, so a day range prunes whole
    partitions before any file is opened; every daily and pair operator
    accepts the result directly, without parsing text again.  A batch-id
    column left by the streaming ingest is dropped.
    """
    flows = spark.read.parquet(flows_path)
    if first_day is not None:
        flows = flows.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        flows = flows.where(F.col("day") <= F.lit(last_day))
    return flows.drop("batch_id")


def read_log_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read delivered log files into the table form, with exact byte offsets.

    Each file is read whole (``binaryFile``), split on ``\\n`` (a ``\\r``
    before it stays on the line), and every line gets the byte offset at
    which it starts: a running sum of the UTF-8 lengths of the lines before
    it, plus their newlines, per file.  A file is one row and its lines one
    window partition, so one task handles one file; Spark caps a binary row at
    2 GB, so larger files must be read with ``read_text_log``.  The text must
    be valid UTF-8 for offsets to be exact.  ``landed_at`` is the file's
    modification time.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(path)
    )
    text = F.decode(F.col("content"), "UTF-8")
    # A final newline ends the last line; it does not start an empty one.
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    lines = files.select(
        F.col("path").alias("log_file"),
        F.col("modificationTime").alias("landed_at"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"),
        (F.length(text) > 0).alias("_nonempty"),
    ).where(F.col("_nonempty"))
    w = Window.partitionBy("log_file").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("line") + 1).over(w), F.lit(0)).cast("bigint")
    return lines.select("log_file", offset.alias("byte_offset"), "line", "landed_at")


def read_text_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered comma-separated log files as ``(log_file, byte_offset, line, landed_at)``.

    Spark's text reader splits large files across tasks, but it does not
    expose positions within a file, so ``byte_offset`` is NULL here; use
    ``read_log_files`` when offsets matter.  Lines are split on ``\\n`` only,
    so a ``\\r`` before it stays on the line, as in the table form;
    ``landed_at`` is the file's modification time.
    """
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
