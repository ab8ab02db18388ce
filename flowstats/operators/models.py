"""Per-source models of daily traffic: trend forecasts, anomaly scores and clusters.

All three start from the daily table ``(src, day, total_bytes)``, which holds
one row for each active day of a source however many flows it sent.
Clustering uses Spark ML's k-means on a handful of per-source features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Smallest spread of a source's daily traffic, as a relative change, that scores are measured in.
LEAST_SPREAD = 0.05


def forecast_daily_bytes(daily: DataFrame, horizon: int = 7, half_life: float = 14.0, until: dt.date | None = None) -> DataFrame:
    """Forecast each source's bytes for the ``horizon`` days after the log's last day.

    Daily bytes are heavy-tailed and most sources are idle on most days, so
    the forecast is a robust level: the weighted median of all days of the
    log, idle days counting as zero, where a day weighs half as much as one
    ``half_life`` days later.  Days after ``until`` (when the log was last
    delivered) come from wrong clocks and are left out.  Output:
    ``(src, day, horizon, forecast_bytes, active_days)``.
    """
    past = daily if until is None else daily.where(F.col("day") <= F.lit(until))
    first_day, last_day = past.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "src string, day date, horizon int, forecast_bytes bigint, active_days int"
        )
    fade = 0.5 ** (1 / half_life)
    all_days = (1 - fade ** ((last_day - first_day).days + 1)) / (1 - fade)
    weight = F.pow(F.lit(fade), F.date_diff(F.lit(last_day), "day"))
    from_the_top = Window.partitionBy("src").orderBy(F.desc("total_bytes"), F.desc("day"))
    level = past.withColumn("_above", F.sum(weight).over(from_the_top)).groupBy("src").agg(
        F.max(F.when(F.col("_above") > all_days / 2, F.col("total_bytes"))).alias("_level"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )
    steps = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        "src",
        F.date_add(F.lit(last_day), F.col("horizon")).alias("day"),
        "horizon",
        F.greatest("_level", F.lit(0)).cast("bigint").alias("forecast_bytes"),
        "active_days",
    )


def day_anomaly_scores(daily: DataFrame, min_history: int = 3, against: str = "past") -> DataFrame:
    """How unusual each source-day is against that source's own history.

    The score is a z-score of ``log1p(total_bytes)``: the day is compared
    with the mean and sample standard deviation of the source's earlier
    active days (``against="past"``, so a day can be scored once it ends) or
    of all its other active days (``against="others"``).  A spread below
    ``LEAST_SPREAD`` counts as that much, so a jump from a steady level scores
    high and equal relative changes score alike at every level.  Scores are
    NULL with fewer than ``min_history`` comparison days.  Output:
    ``(src, day, total_bytes, baseline_bytes, score)``, ``baseline_bytes``
    being the typical day (``expm1`` of the comparison mean).
    """
    v = F.log1p(F.greatest(F.col("total_bytes").cast("double"), F.lit(0.0)))
    if against == "past":
        w = Window.partitionBy("src").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    elif against == "others":
        w = Window.partitionBy("src")
    else:
        raise ValueError(f"against must be 'past' or 'others', not {against!r}")
    scored = daily.select(
        "src", "day", "total_bytes", v.alias("_v"), F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(v).over(w).alias("_mean"), F.stddev_samp(v).over(w).alias("_std"))
    value, n, mean, std = (F.col(c) for c in ("_v", "_n", "_mean", "_std"))
    if against == "others":  # take the day itself out of the mean and the squared deviations
        rest = F.try_divide(n * mean - value, n - 1)
        squares = std * std * (n - 1) - (value - mean) * (value - rest)
        n, mean, std = n - 1, rest, F.sqrt(F.greatest(F.try_divide(squares, n - 2), F.lit(0.0)))
    return scored.select(
        "src", "day", "total_bytes",
        F.when(n >= 1, F.round(F.expm1(mean)).cast("bigint")).alias("baseline_bytes"),
        F.when(n >= min_history, (value - mean) / F.greatest(std, F.lit(LEAST_SPREAD))).alias("score"),
    )


def source_features(daily: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per-source features describing traffic level, regularity and peer mix.

    ``daily`` is ``(src, day, total_bytes)``; ``traffic`` is ``pair_traffic``.
    Features: log mean daily bytes, share of the log's days that are active,
    log number of peers, share of bytes exchanged with the heaviest peer, and
    log ratio of received to sent bytes.
    """
    span = daily.agg(F.countDistinct("day")).first()[0] or 1
    level = daily.groupBy("src").agg(
        F.log1p(F.greatest(F.avg("total_bytes"), F.lit(0.0))).alias("log_daily_bytes"),
        (F.count(F.lit(1)) / F.lit(float(span))).alias("active_share"),
    )
    exchanged = F.greatest(F.col("sent_bytes") + F.col("recv_bytes"), F.lit(0)).cast("double")
    mix = traffic.groupBy(F.col("host").alias("src")).agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_peers"),
        (F.max(exchanged) / F.greatest(F.sum(exchanged), F.lit(1.0))).alias("top_peer_share"),
        (F.log1p(F.greatest(F.sum("recv_bytes"), F.lit(0)).cast("double"))
         - F.log1p(F.greatest(F.sum("sent_bytes"), F.lit(0)).cast("double"))).alias("log_recv_over_sent"),
    )
    return level.join(mix, "src")


FEATURES = ["log_daily_bytes", "active_share", "log_peers", "top_peer_share", "log_recv_over_sent"]


def cluster_sources(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of sources over standardised features, ``(src, cluster, *features)``.

    Centres move until they stay in place.  ``features`` is read many times and
    should be stored.
    """
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=100_000).fit(scaled)
    return model.transform(scaled).select("src", F.col("cluster").cast("int").alias("cluster"), *FEATURES)
