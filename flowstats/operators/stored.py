"""Checks and repairs of the summaries that earlier batch runs stored.

Stored profiles from an older release have unordered days and means computed
in 32 bits; stored pair counters must mirror each other within a batch.
Repairs work row by row with array expressions and need no shuffle beyond
removing delivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.operators.daily import div


def repaired_days(days_col: str = "days"):
    """A profile row's entries cleaned: NULL entries dropped, equal days added, sorted by day."""
    clean = F.filter(
        F.col(days_col), lambda e: e.isNotNull() & e["day"].isNotNull() & e["total_bytes"].isNotNull()
    )
    distinct_days = F.array_distinct(F.transform(clean, lambda e: e["day"]))
    summed = F.transform(
        distinct_days,
        lambda d: F.struct(
            d.alias("day"),
            F.aggregate(
                F.filter(clean, lambda e: e["day"] == d),
                F.lit(0).cast("bigint"),
                lambda acc, e: acc + e["total_bytes"],
            ).alias("total_bytes"),
        ),
    )
    return F.array_sort(summed)


def repair_daily_profiles(profiles: DataFrame) -> DataFrame:
    """One clean row per ``(batch_id, src)``, with a ``changed`` flag.

    ``days`` is sorted with NULL entries dropped and equal days added;
    ``avg_bytes`` is recomputed in 64 bits (NULL when no entry remains).
    ``changed`` is true when the stored mean was NULL or different, or the
    stored days differ in content or order.
    """
    rows = profiles.dropDuplicates(["batch_id", "src"])
    fixed = rows.select(
        "batch_id", "src", repaired_days().alias("days"),
        F.col("days").alias("_old_days"), F.col("avg_bytes").alias("_old_avg"), "computed_at",
    )
    total = F.aggregate("days", F.lit(0).cast("bigint"), lambda acc, e: acc + e["total_bytes"])
    n = F.size("days")
    avg = F.when(n > 0, div(total, n.cast("bigint")))
    fixed = fixed.withColumn("avg_bytes", avg)
    changed = (
        F.col("_old_avg").isNull()
        | ~F.col("_old_avg").eqNullSafe(F.col("avg_bytes"))
        | ~F.col("_old_days").eqNullSafe(F.col("days"))
    )
    return fixed.select(
        "batch_id", "src", "days", "avg_bytes", "computed_at", changed.alias("changed")
    )


def pair_counter_violations(counters: DataFrame) -> DataFrame:
    """Stored counter rows whose mirror row is missing or disagrees within its batch.

    The mirror of ``(b, h, p, s, r)`` is ``(b, p, h)``; it must have
    ``recv_bytes = s`` and ``sent_bytes = r``.  A self-loop is its own mirror.
    Distinct versions of a row are each checked; a row passes when any version
    of its mirror agrees.  The self-join is on the full pair key, so a hot
    host does not concentrate rows.
    """
    rows = counters.select("batch_id", "host", "peer", "sent_bytes", "recv_bytes").distinct()
    mirrors = rows.select(
        F.col("batch_id").alias("_b"), F.col("peer").alias("_h"), F.col("host").alias("_p"),
        F.col("sent_bytes").alias("mirror_sent"), F.col("recv_bytes").alias("mirror_recv"),
    )
    joined = rows.join(
        mirrors,
        (rows.batch_id == mirrors._b) & (rows.host == mirrors._h) & (rows.peer == mirrors._p),
        "left",
    )
    agrees = (F.col("mirror_recv") == F.col("sent_bytes")) & (F.col("mirror_sent") == F.col("recv_bytes"))
    keys = ["batch_id", "host", "peer", "sent_bytes", "recv_bytes"]
    checked = joined.groupBy(*keys).agg(
        F.max(F.coalesce(agrees, F.lit(False))).alias("_ok"),
        F.min("mirror_sent").alias("mirror_sent"),
        F.min("mirror_recv").alias("mirror_recv"),
    )
    return checked.where(~F.col("_ok")).select(*keys, "mirror_sent", "mirror_recv")
