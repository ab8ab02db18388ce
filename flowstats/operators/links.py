"""What only the further fields of a log line can tell: the load of links, and connections that were never made.

The daily and pair jobs use four fields of a line.  Here all twelve are read, by
their place, so that ports, flags, duration and interface are known too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.functions import parsing as P

TCP = 6
#: TCP flags from the lowest bit up: finish, synchronise, reset, push, acknowledge, urgent.
FLAGS = "FSRPAU"
SYN, ACK = 1 << FLAGS.index("S"), 1 << FLAGS.index("A")

MINUTE = 60
LONGEST_FLOW = 86_400


def tcp_flags(field: Column) -> Column:
    """Flags written as letters among dots (``.AP.SF``) or as a number up to 255, as a number; else NULL."""
    letters = sum((F.when(field.contains(letter), 1 << bit).otherwise(0) for bit, letter in enumerate(FLAGS)), F.lit(0))
    number = F.when(field.rlike(r"^[0-9]{1,3}\z"), field.try_cast("int"))
    return F.when(field.rlike(rf"^[.{FLAGS}]{{6}}\z"), letters).when(number <= 255, number)


def parse_flow_details(lines: DataFrame) -> DataFrame:
    """Every field of the log lines that have twelve, with its type.

    Returns ``log_file``, ``byte_offset``, ``src``, ``dst``, ``protocol``,
    ``src_port``, ``dst_port``, ``packets``, ``bytes``, ``flags`` (see
    :func:`tcp_flags`), ``epoch_s``, ``duration_ms``, ``tos`` and ``interface``.
    Empty fields count, so a line without flags or interface is read rightly.
    Lines need both addresses, whole bytes and a valid time; any other field that
    can't be read is NULL.
    """
    at = ["src", "dst", "protocol", "src_port", "dst_port", "packets", "bytes", "flags", "time", "duration", "tos", "interface"]
    fields = F.col("_fields")
    text = {name: F.get(fields, i) for i, name in enumerate(at)}
    numbers = [P.integer_token(text[name]).alias(name) for name in ("protocol", "src_port", "dst_port", "packets", "bytes", "tos", "interface")]
    seconds = F.when(text["duration"].rlike(r"^[0-9]{1,12}(\.[0-9]*)?\z"), text["duration"].try_cast("decimal(18,3)"))

    def read(rows: DataFrame, *found: Column) -> DataFrame:
        # A one-row generator keeps filters above it, so that each field is read once.  Several small
        # ones are compiled to methods that the JVM optimises; one for all fields would be too large.
        return rows.select("*", F.inline(F.array(F.struct(*found))))

    split = lines.select("log_file", "byte_offset", P.line_fields(F.col("line")).alias("_fields"))
    counted = read(split, F.size(fields).alias("_width"), *numbers).where((F.col("_width") == len(at)) & F.col("bytes").isNotNull())
    timed = read(counted, text["src"].alias("src"), text["dst"].alias("dst"), P.truncated_seconds(text["time"]).alias("epoch_s")).where(
        (F.col("src") != "") & (F.col("dst") != "") & F.col("epoch_s").between(P.MIN_EPOCH_S, P.MAX_EPOCH_S))
    return read(timed, tcp_flags(text["flags"]).alias("flags"), (seconds * 1000).cast("bigint").alias("duration_ms")).select(
        "log_file", "byte_offset", "src", "dst", "protocol", "src_port", "dst_port", "packets", "bytes", "flags", "epoch_s",
        "duration_ms", "tos", "interface")


def link_load(flows: DataFrame, slot_s: int = MINUTE, longest_s: int = LONGEST_FLOW) -> DataFrame:
    """Bytes that each link carried in each slot of time: ``(sensor, interface, slot_start, bytes)``.

    A link is an interface of a sensor, which is the first part of the log file's
    path.  A flow's bytes are spread evenly over its duration.  All slots that it
    fills get the same whole number, and its last slot what is left, so that no
    byte is lost.  Flows without a duration, or with one longer than collectors
    let a flow last (``longest_s``), count where they start.  Slots that sum up to
    no bytes are left out.

    However long a flow lasts, it gives three rows: its first slot, the start of
    the slots that it fills, and its last one.  What fills further slots is a
    running sum of these.
    """
    link, slot, start = ["sensor", "interface"], slot_s * 1000, F.col("epoch_s") * 1000
    lasts = F.when(F.col("duration_ms").between(1, longest_s * 1000), F.col("duration_ms")).otherwise(1)
    timed = flows.select(
        F.substring_index("log_file", "/", 1).alias("sensor"), "interface", "bytes", lasts.alias("lasts"),
        (start - F.pmod(start, F.lit(slot))).alias("first"),
        (start + lasts - 1 - F.pmod(start + lasts - 1, F.lit(slot))).alias("last"),
        F.least(F.lit(slot) - F.pmod(start, F.lit(slot)), lasts).alias("in_first"), F.least(F.lit(slot), lasts).alias("in_each"))

    def within(ms: str) -> Column:  # bytes * ms / lasts would not always fit 64 bits
        return F.expr(f"(bytes div lasts) * {ms} + ((bytes % lasts) * {ms}) div lasts")

    shared = timed.select(
        *link, "bytes", "first", "last", within("in_first").alias("at_first"), within("in_each").alias("filling"),
        F.expr(f"(last - first) div {slot} - 1").alias("filled"))

    def change(at: Column, once: Column, standing: Column) -> Column:
        return F.struct(at.alias("at"), once.alias("once"), standing.alias("standing"))

    none = F.lit(0).cast("bigint")
    rest = F.col("bytes") - F.col("at_first") - F.col("filled") * F.col("filling")
    spread = F.array(change(F.col("first"), F.col("at_first"), none), change(F.col("first") + slot, none, F.col("filling")),
                     change(F.col("last"), rest, -F.col("filling")))
    at_once = F.array(change(F.col("first"), F.col("bytes"), none))
    changes = shared.select(*link, F.inline(F.when(F.col("first") == F.col("last"), at_once).otherwise(spread))).groupBy(
        *link, "at").agg(F.sum("once").alias("once"), F.sum("standing").alias("standing"))
    in_order = Window.partitionBy(*link).orderBy("at")
    running = changes.select(
        *link, "at", "once", F.sum("standing").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("standing"),
        F.lead("at").over(in_order).alias("next"))
    slots = F.when(F.col("standing") != 0, F.sequence(F.col("at"), F.col("next") - slot, F.lit(slot))).otherwise(F.array("at"))
    carried = F.col("standing") + F.when(F.col("slot") == F.col("at"), F.col("once")).otherwise(0)
    return running.withColumn("slot", F.explode(slots)).select(
        *link, F.expr("slot div 1000").alias("slot_start"), carried.alias("bytes")).where("bytes <> 0")


def unanswered_connections(flows: DataFrame) -> DataFrame:
    """Sources whose TCP connections were never made: ``(src, attempts, unanswered, hosts, services)``.

    A source that opens a connection acknowledges the answer, so a flow that
    asks for one without any acknowledgement got none.  ``attempts`` are all flows
    that ask for a connection, and ``hosts`` and ``services`` (ports of hosts) are
    those that left one unanswered.  Many of them point to a scan, a few to a
    server that is down.  Sources that were always answered are left out.
    """
    asked = flows.where((F.col("protocol") == TCP) & (F.col("flags").bitwiseAND(SYN) != 0))
    by_service = asked.groupBy("src", "dst", "dst_port").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("flags").bitwiseAND(ACK) == 0).alias("unanswered"))
    by_host = by_service.groupBy("src", "dst").agg(
        F.sum("attempts").alias("attempts"), F.sum("unanswered").alias("unanswered"), F.count_if(F.col("unanswered") > 0).alias("services"))
    return by_host.groupBy("src").agg(
        F.sum("attempts").alias("attempts"), F.sum("unanswered").alias("unanswered"), F.count_if(F.col("unanswered") > 0).alias("hosts"),
        F.sum("services").alias("services")).where("unanswered > 0")
