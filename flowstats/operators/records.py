"""Validation of the typed flow export.

The export carries NULL fields, NaN or out-of-range times and re-sent copies
of whole records (same ``flow_id``).  A valid record has ``src``, ``dst`` and
``bytes`` set and a finite time whose truncation lies in the years
1900-9999; each ``flow_id`` counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.functions import parsing as P

RESENT = "resent"
MISSING_SRC = "missing_src"
MISSING_DST = "missing_dst"
MISSING_BYTES = "missing_bytes"
BAD_TIME = "bad_time"
OK = "ok"


def truncated_epoch(epoch: Column) -> Column:
    """A DOUBLE time truncated toward zero, or NULL when NULL, NaN, infinite or out of range."""
    finite = epoch.isNotNull() & ~F.isnan(epoch) & (F.abs(epoch) != F.lit(float("inf")))
    seconds = F.when(finite, epoch.try_cast("bigint"))
    return F.when(seconds.between(P.MIN_EPOCH_S, P.MAX_EPOCH_S), seconds)


def record_reason(records: DataFrame) -> Column:
    """Content reason of one record: the first failing check, or ``ok``."""
    return (
        F.when(F.col("src").isNull(), F.lit(MISSING_SRC))
        .when(F.col("dst").isNull(), F.lit(MISSING_DST))
        .when(F.col("bytes").isNull(), F.lit(MISSING_BYTES))
        .when(truncated_epoch(F.col("epoch_s")).isNull(), F.lit(BAD_TIME))
        .otherwise(F.lit(OK))
    )


def audit_flow_records(records: DataFrame) -> DataFrame:
    """Rows per validity reason, ``(reason, n_rows)``; re-sent copies count as ``resent``.

    Copies of a ``flow_id`` are identical, so one aggregate per ``flow_id``
    (partial, then final) yields its copy count and its content reason.
    """
    per_flow = records.groupBy("flow_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(record_reason(records)).alias("_reason"),
    )
    counted = per_flow.select(
        F.inline(
            F.array(
                F.struct(F.col("_reason").alias("reason"), F.lit(1).cast("bigint").alias("n")),
                F.struct(F.lit(RESENT).alias("reason"), (F.col("_copies") - 1).alias("n")),
            )
        )
    )
    return (
        counted.groupBy("reason").agg(F.sum("n").alias("n_rows")).where(F.col("n_rows") > 0)
    )


def valid_flow_records(records: DataFrame) -> DataFrame:
    """Clean flows of the export, one per ``flow_id``.

    Columns ``flow_id, sensor, src, dst, bytes, epoch_s, day``; text is kept as
    stored and ``epoch_s`` is truncated toward zero.
    """
    seconds = truncated_epoch(F.col("epoch_s"))
    # The plain NULL checks come first so that Parquet can skip on them.
    valid = records.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("bytes").isNotNull()
        & F.col("epoch_s").isNotNull() & seconds.isNotNull()
    )
    return (
        valid.select("flow_id", "sensor", "src", "dst", "bytes", seconds.alias("epoch_s"))
        .dropDuplicates(["flow_id"])
        .withColumn("day", P.unix_day(F.col("epoch_s")))
    )


def invalid_flow_records(records: DataFrame) -> DataFrame:
    """Records that are not valid, with their content reason (re-sent copies are not listed)."""
    return (
        records.withColumn("reason", record_reason(records))
        .where(F.col("reason") != OK)
        .dropDuplicates(["flow_id"])
    )


def usable_record_edges(records: DataFrame) -> DataFrame:
    """``(src, dst, bytes)`` of records with all three set, one per ``flow_id``; time is ignored."""
    usable = records.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("bytes").isNotNull()
    )
    return usable.select("flow_id", "src", "dst", "bytes").dropDuplicates(["flow_id"]).drop("flow_id")


def service_inventory(records: DataFrame) -> DataFrame:
    """The services that hosts offer, with their clients, flows, bytes each way and when they were seen.

    The end with the lower port number is the server, the destination if both are
    equal.  Each ``flow_id`` counts once; records without addresses, ports or
    bytes are left out.  Flows are added up for each client first, so that the
    clients of a busy server are counted by many tasks.
    """
    needed = ["src", "dst", "bytes", "src_port", "dst_port"]
    once = records.dropna(subset=needed).select("flow_id", "proto", *needed, "received_at").dropDuplicates(["flow_id"])
    sends = F.col("src_port") < F.col("dst_port")
    ends = once.select(
        F.when(sends, F.col("src")).otherwise(F.col("dst")).alias("server"),
        F.when(sends, F.col("dst")).otherwise(F.col("src")).alias("client"),
        "proto", F.least("src_port", "dst_port").alias("port"), "received_at",
        F.when(sends, F.col("bytes")).otherwise(0).alias("sent"), F.when(sends, 0).otherwise(F.col("bytes")).alias("recv"))
    service = ["server", "proto", "port"]
    by_client = ends.groupBy(*service, "client").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("sent").alias("sent"), F.sum("recv").alias("recv"),
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return by_client.groupBy(*service).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("flows").alias("flows"), F.sum("sent").alias("sent_bytes"),
        F.sum("recv").alias("recv_bytes"), F.min("first").alias("first_received"), F.max("last").alias("last_received"))
