"""Traffic analytics over the text flow log.

Each function takes a Spark session and a tables folder (see
``flowstats.sources.tables``) and returns a lazy DataFrame.  The daily views
use the log's *ok* lines (valid width, bytes and time); the pair views use
every line with a source, a destination and integer bytes, whatever its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowstats.operators import daily as D
from flowstats.operators import pairs as PR
from flowstats.operators import parse
from flowstats.operators import ranking as R
from flowstats.sources.tables import read_flow_log

SAO_PAULO = "America/Sao_Paulo"


def timed_flows(spark: SparkSession, tables_dir: str, on_malformed: str = "drop") -> DataFrame:
    """Ok lines of the log as ``(log_file, byte_offset, src, dst, bytes, epoch_s, day)``, day in UTC."""
    return parse.with_day(parse.parse_timed_flows(read_flow_log(spark, tables_dir), on_malformed))


def pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-usable lines of the log as ``(log_file, byte_offset, src, dst, bytes)``."""
    return parse.parse_pair_flows(read_flow_log(spark, tables_dir))


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals ``(src, day, total_bytes)`` of the log's ok lines, the base of the daily views."""
    return D.daily_bytes_by_source(timed_flows(spark, tables_dir))


# Parsing and calendar views


def parse_timed_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed timed flows of the log's ok lines."""
    return parse.parse_timed_flows(read_flow_log(spark, tables_dir))


def parse_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of the log's pair-usable lines, time ignored."""
    return pair_flows(spark, tables_dir)


def flow_days_in_zone(spark: SparkSession, tables_dir: str, zone: str = SAO_PAULO) -> DataFrame:
    """Calendar day of each ok flow in a chosen time zone."""
    flows = parse.parse_timed_flows(read_flow_log(spark, tables_dir))
    return parse.with_day(flows, zone).select("log_file", "byte_offset", "epoch_s", "day")


def mirror_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair-usable flow as sent by its source and as received by its destination."""
    return parse.mirror_flows(pair_flows(spark, tables_dir)).select(
        "log_file", "byte_offset", "direction", "host", "peer", "bytes"
    )


# Daily series per source


def daily_bytes_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per source and active day."""
    return daily(spark, tables_dir)


def avg_daily_bytes_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bytes per active day of each source."""
    return D.avg_daily_bytes_by_source(daily(spark, tables_dir))


def source_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's daily series, in date order, and its mean."""
    return D.source_daily_profile(daily(spark, tables_dir))


def total_bytes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent by all sources per day."""
    return D.total_bytes_by_day(daily(spark, tables_dir))


def tagged_source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals and per-source means in one tagged table."""
    return D.tagged_source_summary(daily(spark, tables_dir))


def source_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each source's daily bytes since its previous active day."""
    return D.source_daily_change(daily(spark, tables_dir))


def cumulative_bytes_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each source's bytes, day by day."""
    return D.cumulative_bytes_by_source(daily(spark, tables_dir))


def rolling_week_bytes_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's bytes over the seven calendar days ending on each active day."""
    return D.rolling_week_bytes_by_source(daily(spark, tables_dir))


def source_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each source's daily bytes, in bytes per day."""
    return D.source_daily_trend(daily(spark, tables_dir))


def first_seen_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's first and last active day, active days and bytes sent."""
    return D.first_seen_sources(daily(spark, tables_dir))


# Rankings


def top_sources_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The heaviest senders of each day."""
    return R.top_sources_per_day(daily(spark, tables_dir), k)


def top_sources_per_day_with_share(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The heaviest senders of each day with their share of the day's bytes."""
    return R.top_sources_per_day_with_share(daily(spark, tables_dir), k)


def top_sources_by_avg(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The sources with the highest mean bytes per active day."""
    return R.top_sources_by_avg(D.avg_daily_bytes_by_source(daily(spark, tables_dir)), k)


def top_pairs_by_bytes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The directed pairs that carried the most bytes."""
    return R.top_pairs_by_bytes(PR.bytes_by_pair(pair_flows(spark, tables_dir)), k)


def top_peers_per_host(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each host's heaviest peers by bytes exchanged both ways."""
    return R.top_peers_per_host(PR.pair_traffic(pair_flows(spark, tables_dir)), k)


# Pairs and hosts


def bytes_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per directed source-destination pair."""
    return PR.bytes_by_pair(pair_flows(spark, tables_dir))


def total_bytes_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per source over all destinations, with a sample destination."""
    return PR.total_bytes_by_source(pair_flows(spark, tables_dir))


def pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each way per ordered host pair."""
    return PR.pair_traffic(pair_flows(spark, tables_dir))


def pair_traffic_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each way per ordered host pair, with log files that were delivered again counted once."""
    return PR.pair_traffic(parse.parse_pair_flows(parse.delivered_once(read_flow_log(spark, tables_dir))))


def host_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: bytes sent, bytes received and distinct peers."""
    return PR.host_traffic_totals(PR.pair_traffic(pair_flows(spark, tables_dir)))


def bidirectional_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct hosts with traffic both ways."""
    return PR.bidirectional_pairs(pair_flows(spark, tables_dir))


def host_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each host sent and received per day, over ok lines."""
    return PR.host_daily_traffic(timed_flows(spark, tables_dir))


def daily_bytes_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per directed pair and day, over ok lines."""
    return PR.daily_bytes_by_pair(timed_flows(spark, tables_dir))
