"""Ingest the text log and the typed export into clean flow tables.

``ingest_*`` return the clean table as a DataFrame.  ``run_ingest_*`` write
it, partitioned by day, next to a quarantine table of rejected input and a
small table of counts per status or reason.  Every write replaces its target,
so rerunning a job on the same input gives the same tables, not a second
copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.functions import parsing as P
from flowstats.operators import parse
from flowstats.operators import records as REC
from flowstats.sources.tables import read_flow_log, read_flow_records

FLOW_COLUMNS = ("log_file", "byte_offset", "src", "dst", "bytes", "epoch_s", "day")


def ingest_flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flows of the log's ok lines, with their UTC day."""
    flows = parse.with_day(parse.parse_timed_flows(read_flow_log(spark, tables_dir)))
    return flows.select(*FLOW_COLUMNS)


def ingest_flow_log_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flows of the log's ok lines, with files that were delivered again counted once."""
    log = parse.delivered_once(read_flow_log(spark, tables_dir))
    return parse.with_day(parse.parse_timed_flows(log)).select(*FLOW_COLUMNS)


def ingest_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the typed export, one per flow_id, with their UTC day."""
    return REC.valid_flow_records(read_flow_records(spark, tables_dir))


@dataclass(frozen=True)
class IngestRun:
    """Folders an ingest job wrote and its counts per status or reason."""

    flows_path: str
    quarantine_path: str
    counts_path: str
    counts: dict[str, int]


def _write_counts(spark: SparkSession, counts: DataFrame, path: str) -> dict[str, int]:
    counts.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).collect()
    return {row[0]: int(row[1]) for row in written}


def _write_by_day(flows: DataFrame, path: str) -> None:
    """Write flows partitioned by day, rebalanced first so that files follow the size of each day."""
    flows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def run_ingest_flow_log(
    spark: SparkSession, tables_dir: str, output_dir: str, deduplicate: bool = False,
) -> IngestRun:
    """Write ``flows`` (partitioned by day), ``quarantine`` and ``line_counts`` under ``output_dir``.

    The quarantine keeps each rejected line unchanged with its status.  Line
    counts per status come from the written tables, so they describe exactly
    what was stored.  With ``deduplicate``, files that were delivered again are
    left out of all three.
    """
    base = output_dir.rstrip("/")
    flows_path, quarantine_path, counts_path = f"{base}/flows", f"{base}/quarantine", f"{base}/line_counts"
    log = read_flow_log(spark, tables_dir)
    if deduplicate:
        log = parse.delivered_once(log)
    _write_by_day(parse.with_day(parse.parse_timed_flows(log)).select(*FLOW_COLUMNS), flows_path)
    parse.quarantine_malformed_lines(log).write.mode("overwrite").parquet(quarantine_path)
    ok_lines = spark.read.parquet(flows_path).count()
    counts = (
        spark.read.parquet(quarantine_path)
        .groupBy("status").agg(F.count(F.lit(1)).alias("n_lines"))
        .unionByName(spark.createDataFrame([(P.OK, ok_lines)], "status string, n_lines bigint"))
        .where(F.col("n_lines") > 0)
    )
    return IngestRun(flows_path, quarantine_path, counts_path, _write_counts(spark, counts, counts_path))


def run_ingest_flow_records(spark: SparkSession, tables_dir: str, output_dir: str) -> IngestRun:
    """Write ``flows`` (partitioned by day), ``quarantine`` and ``reason_counts`` under ``output_dir``."""
    base = output_dir.rstrip("/")
    flows_path, quarantine_path, counts_path = f"{base}/flows", f"{base}/quarantine", f"{base}/reason_counts"
    records = read_flow_records(spark, tables_dir)
    _write_by_day(REC.valid_flow_records(records), flows_path)
    REC.invalid_flow_records(records).write.mode("overwrite").parquet(quarantine_path)
    counts = REC.audit_flow_records(records)
    return IngestRun(flows_path, quarantine_path, counts_path, _write_counts(spark, counts, counts_path))
