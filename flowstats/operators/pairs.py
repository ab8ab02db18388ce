"""Traffic between hosts: directed pair totals, two-way counters and host totals.

``edges`` below means a table with ``src``, ``dst`` and ``bytes`` columns, one
row per flow, as returned by ``parse_pair_flows``.  Every operator here is one
shuffle on its output key, preceded by a map-side partial aggregate, so a hot
gateway host is combined inside each scan task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.operators.parse import mirror_flows


def bytes_by_pair(edges: DataFrame) -> DataFrame:
    """Bytes per directed pair, ``(src, dst, total_bytes)``; a self-loop is a pair."""
    return edges.groupBy("src", "dst").agg(F.sum("bytes").alias("total_bytes"))


def daily_bytes_by_pair(flows: DataFrame) -> DataFrame:
    """Bytes per directed pair and day, ``(src, dst, day, total_bytes)``."""
    return flows.groupBy("src", "dst", "day").agg(F.sum("bytes").alias("total_bytes"))


def total_bytes_by_source(edges: DataFrame) -> DataFrame:
    """Bytes per source over all destinations, labelled with its greatest destination.

    ``sample_dst`` is the greatest destination in byte order, a deterministic
    label; ``bytes_by_pair`` gives the true per-pair totals.
    """
    return edges.groupBy("src").agg(
        F.max("dst").alias("sample_dst"), F.sum("bytes").alias("total_bytes")
    )


def _sent_recv(mirrored: DataFrame, *keys: str) -> DataFrame:
    sent = F.col("direction") == "sent"
    return mirrored.groupBy(*keys).agg(
        F.sum(F.when(sent, F.col("bytes")).otherwise(F.lit(0))).alias("sent_bytes"),
        F.sum(F.when(~sent, F.col("bytes")).otherwise(F.lit(0))).alias("recv_bytes"),
    )


def pair_traffic(edges: DataFrame) -> DataFrame:
    """Bytes each way per ordered host pair, ``(host, peer, sent_bytes, recv_bytes)``.

    Both ``(a, b)`` and ``(b, a)`` appear; a missing direction is 0 and a
    self-loop is one row counted on both sides.  One scan and one shuffle.
    """
    mirrored = mirror_flows(edges.select("src", "dst", "bytes"))
    return _sent_recv(mirrored, "host", "peer")


def host_daily_traffic(flows: DataFrame) -> DataFrame:
    """Bytes each host sent and received per day, ``(host, day, sent_bytes, recv_bytes)``."""
    mirrored = mirror_flows(flows.select("src", "dst", "bytes", "day"))
    return _sent_recv(mirrored, "host", "day")


def merge_pair_traffic(*counters: DataFrame) -> DataFrame:
    """Add up sent/received counters of several batches per ordered pair.

    Rows repeating a ``(batch_id, host, peer)`` within one input are delivered
    copies and count once.
    """
    merged = None
    for table in counters:
        if "batch_id" in table.columns:
            table = table.dropDuplicates(["batch_id", "host", "peer"])
        table = table.select("host", "peer", "sent_bytes", "recv_bytes")
        merged = table if merged is None else merged.unionByName(table)
    return merged.groupBy("host", "peer").agg(
        F.sum("sent_bytes").alias("sent_bytes"), F.sum("recv_bytes").alias("recv_bytes")
    )


def host_traffic_totals(traffic: DataFrame) -> DataFrame:
    """Per host: bytes sent, bytes received and number of distinct peers.

    ``traffic`` is the output of ``pair_traffic``, which already holds one row
    per distinct ordered pair, so peers is a plain count.
    """
    return traffic.groupBy("host").agg(
        F.sum("sent_bytes").alias("sent_bytes"),
        F.sum("recv_bytes").alias("recv_bytes"),
        F.count(F.lit(1)).alias("peers"),
    )


def bidirectional_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct hosts with at least one flow each way.

    Each flow is keyed by its unordered pair ``(host_a < host_b)`` so both
    directions meet in one group without a join.
    """
    different = edges.where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    forward = F.col("src") == F.col("host_a")
    keyed = different.select(
        a.alias("host_a"), F.greatest("src", "dst").alias("host_b"), "src", "bytes"
    )
    return (
        keyed.groupBy("host_a", "host_b")
        .agg(
            F.sum(F.when(forward, F.col("bytes"))).alias("bytes_a_to_b"),
            F.sum(F.when(~forward, F.col("bytes"))).alias("bytes_b_to_a"),
            F.count(F.when(forward, F.lit(1))).alias("_n_ab"),
            F.count(F.when(~forward, F.lit(1))).alias("_n_ba"),
        )
        .where((F.col("_n_ab") > 0) & (F.col("_n_ba") > 0))
        .drop("_n_ab", "_n_ba")
    )
