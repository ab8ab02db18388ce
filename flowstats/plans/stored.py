"""Jobs over the summaries stored by earlier batch runs, alone or with new data.

Stored daily profiles and pair counters are merged, repaired, validated and
folded together with the current log or the typed export.  ``run_upsert_*``
maintain a stored table in place of a full recomputation: its rows are dealt into
parts by their keys, each run rewrites only the parts that a batch touches, and
the batch is recorded so that running it again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import daily as D
from flowstats.operators import pairs as PR
from flowstats.operators import ranking as R
from flowstats.operators import records as REC
from flowstats.operators import stored as ST
from flowstats.plans import traffic as T
from flowstats.sources import sinks
from flowstats.sources.tables import (
    read_daily_profiles,
    read_flow_records,
    read_pair_counters,
)


def merge_daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per source over all stored batches, means recomputed."""
    return D.merge_daily_profiles(D.profile_entries(read_daily_profiles(spark, tables_dir)))


def merge_pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair counters summed over all batches per ordered pair."""
    return PR.merge_pair_traffic(read_pair_counters(spark, tables_dir))


def repair_daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles cleaned row by row, with the rows that changed flagged."""
    return ST.repair_daily_profiles(read_daily_profiles(spark, tables_dir))


def run_repair_daily_profiles(spark: SparkSession, tables_dir: str, output_dir: str) -> str:
    """Write the repaired profile table, replacing any earlier repair at ``output_dir``."""
    repair_daily_profiles(spark, tables_dir).write.mode("overwrite").parquet(output_dir)
    return output_dir


def pair_counter_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counter rows whose mirror row is missing or disagrees within the batch."""
    return ST.pair_counter_violations(read_pair_counters(spark, tables_dir))


def _log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok log flows as ``(src, day, total_bytes)`` entries, one per flow.

    Merged with stored entries before any aggregation, so stored and new
    bytes are summed per source and day in a single shuffle.
    """
    return T.timed_flows(spark, tables_dir).select("src", "day", F.col("bytes").alias("total_bytes"))


def upsert_daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles with the current log folded in: one profile per source."""
    stored = D.profile_entries(read_daily_profiles(spark, tables_dir))
    return D.merge_daily_profiles(stored, _log_entries(spark, tables_dir))


def upsert_pair_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair counters with the current log's pair traffic added."""
    new = PR.pair_traffic(T.pair_flows(spark, tables_dir))
    return PR.merge_pair_traffic(read_pair_counters(spark, tables_dir), new)


def top_sources_by_avg_merged(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Sources ranked by mean daily bytes over the stored profiles and the current log."""
    entries = D.profile_entries(read_daily_profiles(spark, tables_dir)).unionByName(
        _log_entries(spark, tables_dir)
    )
    daily = entries.groupBy("src", "day").agg(F.sum("total_bytes").alias("total_bytes"))
    return R.top_sources_by_avg(D.avg_daily_bytes_by_source(daily), k)


def daily_bytes_by_source_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per source and day over the text log and the typed export together."""
    log = T.timed_flows(spark, tables_dir).select("src", "day", "bytes")
    records = REC.valid_flow_records(read_flow_records(spark, tables_dir)).select("src", "day", "bytes")
    return D.daily_bytes_by_source(log.unionByName(records))


def pair_traffic_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each way per ordered host pair, from the typed export."""
    return PR.pair_traffic(REC.usable_record_edges(read_flow_records(spark, tables_dir)))


# Maintained tables


def _applied_batches(spark: SparkSession, target_dir: str) -> DataFrame | None:
    path = f"{target_dir.rstrip('/')}/batches"
    return spark.read.parquet(path) if sinks.path_exists(spark, path) else None


#: Rows of a maintained table in a part, when it is made.
PART_ROWS = 1_000_000
LEAST_PARTS = 64


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a maintained table as they were in the snapshot at ``path``."""
    base = path.rsplit("/snapshots/", 1)[0]
    return _read_parts(spark, base, spark.read.parquet(path).collect())


def _read_parts(spark: SparkSession, base: str, listed: list) -> DataFrame:
    return spark.read.parquet(*[f"{base}/parts/version={row.version}/part={row.part}" for row in listed])


def _upsert(
    spark: SparkSession, target_dir: str, batch_id: str, initial: DataFrame, changes: DataFrame, keys: list[str], fold,
) -> str:
    """Apply ``fold(current, changes) -> new`` to the latest snapshot unless ``batch_id`` is recorded.

    A snapshot is a list of the table's parts, under ``<target>/snapshots/<n>``,
    with the version that each was last written in, under
    ``<target>/parts/version=<n>``; only parts that share a hash of ``keys`` with
    ``changes`` are read and written again.  The applied batches are in
    ``<target>/batches``; a new snapshot is written completely before its batch
    is recorded, so a failed run leaves the previous snapshot current.  A run
    passes over the folders of a snapshot that was never recorded.
    """
    base = target_dir.rstrip("/")
    batches = _applied_batches(spark, base)
    if batches is not None and batches.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return latest_snapshot_path(spark, base)
    sinks.shared_state_dir(spark)
    changes = changes.checkpoint()
    if batches is None:
        version, current, untouched = 1, initial, []
        parts = max(LEAST_PARTS, -(-initial.count() // PART_ROWS))
    else:
        listed = spark.read.parquet(latest_snapshot_path(spark, base)).collect()  # one row for each part
        version, parts = int(batches.agg(F.max("version")).first()[0]) + 1, listed[0].parts
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    if batches is not None:
        touched = {row.part for row in changes.select(part.alias("part")).distinct().collect()}
        untouched = [row for row in listed if row.part not in touched]
        # Part -1 has no rows, but a schema.
        current = _read_parts(spark, base, [row for row in listed if row.part in touched or row.part == -1])
    while any(sinks.path_exists(spark, f"{base}/{kind}{version}") for kind in ("snapshots/", "parts/version=")):
        version += 1
    new, written = fold(current, changes), f"{base}/parts/version={version}"
    new.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(written)
    if batches is None:
        new.limit(0).write.parquet(f"{written}/part=-1")
    path = f"{base}/snapshots/{version}"
    made = [(number, version, parts) for number in _part_numbers(spark, written)]
    kept = [(row.part, row.version, row.parts) for row in untouched]
    spark.createDataFrame(kept + made, "part int, version bigint, parts bigint").coalesce(1).write.parquet(path)
    record = spark.createDataFrame(
        [(batch_id, version, dt.datetime.now(dt.timezone.utc))],
        "batch_id string, version bigint, applied_at timestamp",
    )
    record.write.mode("append").parquet(f"{base}/batches")
    return path


def _part_numbers(spark: SparkSession, written: str) -> list[int]:
    """The parts that a version wrote, from the names of its folders."""
    return [int(name.split("=")[1]) for name in sinks.names_in(spark, written) if name.startswith("part=")]


def latest_snapshot_path(spark: SparkSession, target_dir: str) -> str:
    """Where the current snapshot of a maintained table is listed."""
    base = target_dir.rstrip("/")
    batches = _applied_batches(spark, base)
    if batches is None:
        raise FileNotFoundError(f"no maintained table at {target_dir}")
    return f"{base}/snapshots/{int(batches.agg(F.max('version')).first()[0])}"


def run_upsert_daily_profiles(
    spark: SparkSession, tables_dir: str, target_dir: str, batch_id: str,
) -> str:
    """Fold the log of ``tables_dir`` into the profile table at ``target_dir``.

    Only sources present in the new batch are rebuilt (their stored entries
    plus the new daily totals); others that share a part with them are copied.
    The first run seeds the table from the stored batch profiles.  Returns the
    snapshot's path, for :func:`read_snapshot`.
    """
    initial = D.merge_daily_profiles(D.profile_entries(read_daily_profiles(spark, tables_dir)))

    def fold(current: DataFrame, new_daily: DataFrame) -> DataFrame:
        touched = new_daily.select("src").distinct()
        kept = current.join(touched, "src", "left_anti")
        old_entries = D.profile_entries(current.join(touched, "src", "left_semi"))
        rebuilt = D.merge_daily_profiles(old_entries, new_daily)
        return kept.unionByName(rebuilt)

    return _upsert(spark, target_dir, batch_id, initial, T.daily(spark, tables_dir), ["src"], fold)


def run_upsert_pair_counters(
    spark: SparkSession, tables_dir: str, target_dir: str, batch_id: str,
) -> str:
    """Fold the log of ``tables_dir`` into the pair counter table at ``target_dir``.

    Touched pairs are updated and new pairs inserted; the first run seeds the
    table from the stored batch counters.  Returns the snapshot's path, for
    :func:`read_snapshot`.
    """
    new = PR.pair_traffic(T.pair_flows(spark, tables_dir))
    initial = PR.merge_pair_traffic(read_pair_counters(spark, tables_dir))
    return _upsert(spark, target_dir, batch_id, initial, new, ["host", "peer"], PR.merge_pair_traffic)
