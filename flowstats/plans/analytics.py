"""Graph, sketch and model jobs over the text flow log.

Graph jobs use the pair-usable lines as directed edges; sketch jobs trade
exactness for bounded memory at scale; model jobs describe each source's
daily traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import approx as A
from flowstats.operators import graph as G
from flowstats.operators import models as M
from flowstats.operators import pairs as PR
from flowstats.plans import traffic as T
from flowstats.sources.sinks import shared_state_dir
from flowstats.sources.tables import read_flow_log

# The NAT gateway of the monitored network, the default start of a trace.
GATEWAY = "172.16.0.1"


def host_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of hosts, named by their smallest host."""
    return G.connected_components(T.pair_flows(spark, tables_dir))


def hosts_within_hops(spark: SparkSession, tables_dir: str, start: str = GATEWAY, max_hops: int = 3) -> DataFrame:
    """Hosts reachable from ``start`` through at most ``max_hops`` directed traffic hops."""
    return G.hosts_within_hops(T.pair_flows(spark, tables_dir), start, max_hops)


def host_rank_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of hosts over links weighted by bytes."""
    return G.host_rank(T.pair_flows(spark, tables_dir))


def approx_distinct_peers_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct destinations per source."""
    return A.approx_distinct_peers_per_source(T.pair_flows(spark, tables_dir))


def approx_distinct_sources_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active sources per day."""
    return A.approx_distinct_sources_per_day(T.timed_flows(spark, tables_dir))


def approx_flow_bytes_quantiles_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile flow size per source."""
    return A.approx_flow_bytes_quantiles(T.pair_flows(spark, tables_dir))


def approx_heavy_hitter_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources sending at least 1% of all positive bytes."""
    return A.heavy_hitters(T.pair_flows(spark, tables_dir), ["src"], 0.01, 0.001)


def approx_heavy_hitter_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pairs carrying at least 0.1% of all positive bytes."""
    return A.heavy_hitters(T.pair_flows(spark, tables_dir), ["src", "dst"], 0.001, 0.0001)


def forecast_source_daily_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's bytes forecast for the seven days after the log ends (robust recent level)."""
    landed = F.date_from_unix_date(F.floor(F.unix_seconds(F.max("landed_at")) / 86400).cast("int"))
    last_landing = read_flow_log(spark, tables_dir).agg(landed).first()[0]
    return M.forecast_daily_bytes(T.daily(spark, tables_dir), until=last_landing)


def source_day_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each source-day is against the source's own other days."""
    return M.day_anomaly_scores(T.daily(spark, tables_dir))


def source_traffic_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Sources grouped by traffic level, regularity and peer mix."""
    features = M.source_features(T.daily(spark, tables_dir), PR.pair_traffic(T.pair_flows(spark, tables_dir)))
    shared_state_dir(spark)
    return M.cluster_sources(features.checkpoint(), k)


