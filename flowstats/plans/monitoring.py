"""Jobs for those who bill, share and watch the network: bills, corrections, exports and investigations."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.functions import addresses
from flowstats.operators import billing, contacts, graph, links, parse, records
from flowstats.plans import traffic as T
from flowstats.sources.tables import read_flow_log, read_flow_records

#: The environment variable with the secret that pseudonyms are made with.
SECRET_VARIABLE = "FLOWSTATS_PSEUDONYM_SECRET"
_SESSION_SECRET = secrets.token_bytes(32)

#: When the monitored network's NAT gateway is assumed compromised: 2026-01-05 00:00 UTC.
COMPROMISED_AT = 1767571200


def monthly_burst_bill_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's monthly traffic and its busiest five minutes once the busiest 5% are left out."""
    return billing.monthly_burst_bill(parse.parse_timed_flows(parse.delivered_once(read_flow_log(spark, tables_dir))))


def daily_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-days whose total changed after the daily report came out."""
    log = read_flow_log(spark, tables_dir)
    flows = parse.with_day(parse.parse_timed_flows(log)).select("log_file", "src", "day", "bytes")
    return billing.daily_corrections(flows.join(parse.first_deliveries(log), "log_file"))


def pseudonymised_flow_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Typed flows with pseudonyms for addresses, made with ``secret``.

    Without one it is taken from ``FLOWSTATS_PSEUDONYM_SECRET``; if that is unset
    too, a random one is used that lasts as long as this process, so that
    pseudonyms can't be linked to those of other exports.
    """
    given = secret or os.environ.get(SECRET_VARIABLE)
    pads = addresses.secret_pads(spark, given.encode("utf-8") if given else _SESSION_SECRET)
    flows = parse.parse_timed_flows(read_flow_log(spark, tables_dir))
    hidden = {end: addresses.pseudonym(F.col(end), pads) for end in ("src", "dst")}
    return flows.withColumns(hidden).select("log_file", "byte_offset", "src", "dst", "bytes", "epoch_s")


def traffic_between_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent from each network to each other one, and within it."""
    networks = [addresses.network_of(F.col(end)).alias(f"{end}_network") for end in ("src", "dst")]
    return T.pair_flows(spark, tables_dir).groupBy(*networks).agg(F.sum("bytes").alias("total_bytes"))


def contact_regularity_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly spaced the contacts of each pair are, to find machines that call home at a steady beat."""
    return contacts.contact_regularity(parse.parse_timed_flows(read_flow_log(spark, tables_dir)))


def host_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows between two hosts as conversations that end after half an hour of silence."""
    return contacts.host_conversations(parse.parse_timed_flows(read_flow_log(spark, tables_dir)))


def peak_hourly_peers_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most hosts each source contacted within any hour, to catch machines that scan the network."""
    return contacts.peak_peers(parse.parse_timed_flows(read_flow_log(spark, tables_dir)))


def exposure_timeline(spark: SparkSession, tables_dir: str, start: str = "172.16.0.1", since: int = COMPROMISED_AT) -> DataFrame:
    """When each host was first exposed to a compromised one, directly or through others, and by whom."""
    return graph.exposure_timeline(parse.parse_timed_flows(read_flow_log(spark, tables_dir)), start, since)


def service_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services that hosts offer, with their clients and traffic."""
    return records.service_inventory(read_flow_records(spark, tables_dir))


def flow_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve fields of the log's flows with their types: ports, flags, duration and interface too."""
    return links.parse_flow_details(read_flow_log(spark, tables_dir))


def link_load_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each interface carried in each minute, with flows spread over their duration, to plan capacity."""
    return links.link_load(links.parse_flow_details(parse.delivered_once(read_flow_log(spark, tables_dir))))


def unanswered_connections_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources whose connections nobody answered, to find scans and servers that are down."""
    return links.unanswered_connections(links.parse_flow_details(parse.delivered_once(read_flow_log(spark, tables_dir))))
