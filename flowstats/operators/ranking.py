"""Top-k views: heaviest senders per day, by mean, heaviest pairs and peers.

Per-group rankings use ``row_number`` with a rank filter, which Spark plans as
a partial ``WindowGroupLimit`` before the shuffle: each scan task keeps only
its local top k per group, so a day or a host with millions of candidates
moves k rows per task, not all of them.  Global top-k uses ``orderBy`` +
``limit``, planned as ``TakeOrderedAndProject``.  Ties always go to the
smaller text in byte order, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def top_sources_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest senders of each day, ``(day, rank, src, total_bytes)``."""
    ranked = _top_per_group(daily, "day", [F.desc("total_bytes"), F.asc("src")], k)
    return ranked.select("day", "rank", "src", "total_bytes")


def top_sources_per_day_with_share(daily: DataFrame, k: int = 10) -> DataFrame:
    """Top senders per day with their share of the day's total traffic.

    Day totals come from a separate partial aggregate over ``daily`` and are
    joined to the top rows only (``k`` per day), so no window ever holds a
    whole day.
    """
    top = top_sources_per_day(daily, k)
    day_totals = daily.groupBy("day").agg(F.sum("total_bytes").alias("_day_total"))
    share = F.when(F.col("_day_total") != 0, F.col("total_bytes") / F.col("_day_total"))
    return top.join(day_totals, "day").select(
        "day", "rank", "src", "total_bytes", share.cast("double").alias("share")
    )


def top_sources_by_avg(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sources with the highest mean bytes per active day."""
    return means.orderBy(F.desc("avg_bytes"), F.asc("src")).limit(k)


def top_pairs_by_bytes(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed pairs with the most bytes, ``(rank, src, dst, total_bytes)``."""
    top = pairs.orderBy(F.desc("total_bytes"), F.asc("src"), F.asc("dst")).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is free.
    w = Window.orderBy(F.desc("total_bytes"), F.asc("src"), F.asc("dst"))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "src", "dst", "total_bytes"
    )


def top_peers_per_host(traffic: DataFrame, k: int = 3) -> DataFrame:
    """Each host's ``k`` heaviest peers by bytes exchanged both ways."""
    exchanged = F.col("sent_bytes") + F.col("recv_bytes")
    ranked = _top_per_group(traffic, "host", [exchanged.desc(), F.asc("peer")], k)
    return ranked.select("host", "rank", "peer", "sent_bytes", "recv_bytes")
