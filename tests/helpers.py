"""Helpers for tests: build a log from text lines and compare result sets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def log_frame(spark, lines, log_file="test.csv"):
    """A ``flow_log`` DataFrame holding ``lines`` as one delivered file."""
    rows, offset = [], 0
    for line in lines:
        rows.append((log_file, offset, line))
        offset += len(line.encode("utf-8")) + 1 if line is not None else 1
    return spark.createDataFrame(
        rows, "log_file string, byte_offset bigint, line string"
    ).selectExpr("*", "TIMESTAMP'2026-01-24 00:00:00' AS landed_at")


def tables_from(spark, folder, **frames):
    """Write DataFrames as ``<name>.parquet`` tables under ``folder``; returns ``folder``."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.7g}")
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    return value


def rows_of(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str, tables=("flow_log", "flow_records", "daily_profiles", "pair_counters")) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(norm(tuple(r)) for r in con.execute(sql).fetchall())
