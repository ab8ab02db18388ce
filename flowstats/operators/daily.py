"""Per-source daily series: totals, means, merged profiles and day-over-day views.

``daily`` below means a table ``(src, day, total_bytes)`` with one row per
source and active day, as returned by ``daily_bytes_by_source``.  Everything
that needs per-source state (profiles, windows) starts from ``daily`` rather
than from raw flows: raw flows are first reduced with a map-side partial
aggregate, so a source that sends a third of all flows still reaches the
second shuffle as one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.operators.parse import with_day


def div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero, in 64 bits (``-7 div 2`` is ``-3``)."""
    return F.call_function("div", a, b)


def daily_bytes_by_source(flows: DataFrame, zone: str | None = None) -> DataFrame:
    """Bytes per source and day, ``(src, day, total_bytes)``; idle days have no row.

    ``flows`` needs ``src``, ``bytes`` and either ``day`` or ``epoch_s``.
    Nothing is deduplicated and negative byte counts are summed.
    """
    if "day" not in flows.columns:
        flows = with_day(flows, zone)
    return flows.groupBy("src", "day").agg(F.sum("bytes").alias("total_bytes"))


def avg_daily_bytes_by_source(daily: DataFrame) -> DataFrame:
    """Mean bytes per active day, ``(src, active_days, avg_bytes)``.

    The mean is the sum of the daily totals div the number of active days, so
    idle days do not dilute it; it is not the mean flow size.
    """
    active_days = F.count(F.lit(1))
    return daily.groupBy("src").agg(
        active_days.alias("active_days"),
        div(F.sum("total_bytes"), active_days).alias("avg_bytes"),
    )


def source_daily_profile(daily: DataFrame) -> DataFrame:
    """One row per source with its daily series in date order and its mean.

    ``days`` is ``array<struct<day, total_bytes>>``; its length is bounded by
    the number of days the source was active, never by its number of flows.
    """
    entries = F.sort_array(F.collect_list(F.struct("day", "total_bytes")))
    return daily.groupBy("src").agg(
        entries.alias("days"),
        div(F.sum("total_bytes"), F.count(F.lit(1))).alias("avg_bytes"),
    )


def total_bytes_by_day(daily: DataFrame) -> DataFrame:
    """Bytes sent by all sources per day, ``(day, total_bytes)``."""
    return daily.groupBy("day").agg(F.sum("total_bytes").alias("total_bytes"))


def profile_entries(profiles: DataFrame) -> DataFrame:
    """Flatten stored profiles to ``(src, day, total_bytes)`` entries.

    Rows repeating a ``(batch_id, src)`` are delivered copies and count once.
    Entries with a NULL day or NULL total are ignored; the stored mean and
    entry order play no part.
    """
    distinct_rows = profiles.dropDuplicates(["batch_id", "src"]) if "batch_id" in profiles.columns else profiles
    return (
        distinct_rows.select("src", F.inline("days"))
        .where(F.col("day").isNotNull() & F.col("total_bytes").isNotNull())
        .select("src", "day", "total_bytes")
    )


def merge_daily_profiles(*inputs: DataFrame) -> DataFrame:
    """Merge daily series from several batches into one profile per source.

    Each argument is either a profile table (``src`` and ``days``, as stored
    or as returned by ``source_daily_profile``) or ``(src, day, total_bytes)``
    entries such as ``daily_bytes_by_source``.  Matching days add up; stored
    means are ignored and recomputed from the merged series.
    """
    entries = [profile_entries(df) if "days" in df.columns else df for df in inputs]
    merged = entries[0].select("src", "day", "total_bytes")
    for other in entries[1:]:
        merged = merged.unionByName(other.select("src", "day", "total_bytes"))
    daily = merged.groupBy("src", "day").agg(F.sum("total_bytes").alias("total_bytes"))
    return source_daily_profile(daily)


def tagged_source_summary(daily: DataFrame) -> DataFrame:
    """Daily totals (tag ``Total``) and per-source means (tag ``AVG``, NULL day) in one table."""
    totals = daily.select(
        F.lit("Total").alias("tag"), "src", "day", F.col("total_bytes").alias("bytes")
    )
    means = avg_daily_bytes_by_source(daily).select(
        F.lit("AVG").alias("tag"), "src", F.lit(None).cast("date").alias("day"),
        F.col("avg_bytes").alias("bytes"),
    )
    return totals.unionByName(means)


def _by_source_in_day_order() -> Window:
    return Window.partitionBy("src").orderBy("day")


def source_daily_change(daily: DataFrame) -> DataFrame:
    """Change in daily bytes since each source's previous active day.

    Idle days are skipped, not read as zero; a source's first day has NULL
    ``prev_day``, ``prev_total`` and ``change``.
    """
    w = _by_source_in_day_order()
    prev_total = F.lag("total_bytes").over(w)
    return daily.select(
        "src", "day", "total_bytes",
        F.lag("day").over(w).alias("prev_day"),
        prev_total.alias("prev_total"),
        (F.col("total_bytes") - prev_total).alias("change"),
    )


def cumulative_bytes_by_source(daily: DataFrame) -> DataFrame:
    """Running total of each source's bytes, day by day."""
    w = _by_source_in_day_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "src", "day", "total_bytes", F.sum("total_bytes").over(w).alias("cumulative_bytes")
    )


def rolling_week_bytes_by_source(daily: DataFrame, days: int = 7) -> DataFrame:
    """Bytes and active days of each source over the ``days`` calendar days ending on each active day."""
    w = (
        Window.partitionBy("src")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "src", "day", "total_bytes",
        F.sum("total_bytes").over(w).alias("week_bytes"),
        F.count(F.lit(1)).over(w).alias("week_days"),
    )


def source_daily_trend(daily: DataFrame) -> DataFrame:
    """Least-squares slope of daily bytes over day number, per source with two or more active days.

    ``regr_slope`` is an ordinary partial aggregate, so the fit needs no
    collection of a source's series.
    """
    x = F.unix_date("day").cast("double")
    y = F.col("total_bytes").cast("double")
    return (
        daily.groupBy("src")
        .agg(F.count(F.lit(1)).alias("active_days"), F.regr_slope(y, x).alias("slope"))
        .where(F.col("active_days") >= 2)
    )


def first_seen_sources(daily: DataFrame) -> DataFrame:
    """When each source first appeared and how much it has sent since.

    ``(src, first_day, last_day, active_days, total_bytes)`` from the daily
    totals; one partial aggregate per source, so a busy source costs one row
    per task.
    """
    return daily.groupBy("src").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("total_bytes").alias("total_bytes"),
    )
