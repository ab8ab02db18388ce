"""Who talks to whom and when: steady beats, conversations and scans.

Flows are first reduced to one row for each pair (or source) and second, which
bounds what the busiest pair brings to a task by the seconds that the log spans,
not by its flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONVERSATION_SILENCE = 1800
HOUR = 3600
#: Length of the periods that ``peak_peers`` cuts time into, in windows: longer ones copy fewer flows, shorter ones spread a busy source more.
PERIOD_WINDOWS = 6


def contact_regularity(flows: DataFrame, least_gaps: int = 10) -> DataFrame:
    """How evenly spaced each directed pair's contacts are: ``(src, dst, gaps, median_gap, spread)``.

    ``spread`` is the median distance of a gap from the median gap; 0 is a steady
    beat.  Of an even number of values the lower middle one is the median.  Pairs
    with fewer than ``least_gaps`` gaps are left out.
    """
    pair = Window.partitionBy("src", "dst")
    gaps = flows.select("src", "dst", "epoch_s").distinct().select(
        "src", "dst", (F.col("epoch_s") - F.lag("epoch_s").over(pair.orderBy("epoch_s"))).alias("gap")).where("gap is not null")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap) OVER (PARTITION BY src, dst)").cast("bigint")
    spread = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY abs(gap - median_gap))").cast("bigint")
    return gaps.withColumn("median_gap", median).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("gaps"), F.first("median_gap").alias("median_gap"), spread.alias("spread")
    ).where(F.col("gaps") >= least_gaps)


def host_conversations(flows: DataFrame, silence: int = CONVERSATION_SILENCE) -> DataFrame:
    """Flows between two hosts joined into conversations, which end after more than ``silence`` seconds without any.

    Returns ``host_a``, ``host_b`` (the smaller first), ``started``, ``ended``,
    ``flows``, ``a_to_b_bytes`` and ``b_to_a_bytes``; a host's flows to itself
    count both ways.
    """
    hosts = ["host_a", "host_b"]
    seconds = flows.groupBy(F.least("src", "dst").alias("host_a"), F.greatest("src", "dst").alias("host_b"), "epoch_s").agg(
        F.count(F.lit(1)).alias("flows"), F.sum(F.when(F.col("src") <= F.col("dst"), F.col("bytes")).otherwise(0)).alias("there"),
        F.sum(F.when(F.col("src") >= F.col("dst"), F.col("bytes")).otherwise(0)).alias("back"))
    in_order = Window.partitionBy(*hosts).orderBy("epoch_s")
    before = F.lag("epoch_s").over(in_order)
    opens = F.when(before.isNull() | (F.col("epoch_s") - before > silence), F.col("epoch_s"))
    started = F.last("opens", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return seconds.withColumn("opens", opens).withColumn("started", started).groupBy(*hosts, "started").agg(
        F.max("epoch_s").alias("ended"), F.sum("flows").alias("flows"), F.sum("there").alias("a_to_b_bytes"),
        F.sum("back").alias("b_to_a_bytes"))


def peak_peers(flows: DataFrame, seconds: int = HOUR) -> DataFrame:
    """The most different hosts each source contacted within ``seconds``, and when: ``(src, peak_peers, window_start)``.

    A peer counts in every window that starts within ``seconds`` before one of its
    flows.  Where these stretches touch they are joined, so that the number that
    began by a second, less those that ended before it, is the number of peers.  Only
    windows that start with a flow are looked at; the earliest of equal ones wins.

    Time is cut into periods, so that the busiest source is spread over many tasks and
    a single shuffle by source and period serves every later step.  Windows that start
    late in a period reach into the next one, whose first flows are copied for them.
    """
    at = F.col("epoch_s")
    earliest = at - (seconds - 1)  # the first window with this flow

    def period(when):
        return when - F.pmod(when, F.lit(PERIOD_WINDOWS * seconds))

    contacts = flows.select("src", "dst", "epoch_s").distinct()
    contacts = contacts.withColumn("period", F.explode(F.array_distinct(F.array(period(earliest), period(at)))))
    in_order = Window.partitionBy("src", "period", "dst").orderBy("epoch_s")
    opens = F.coalesce(at - F.lag(at).over(in_order) > seconds, F.lit(True))
    closes = F.coalesce(F.lead(at).over(in_order) - at > seconds, F.lit(True))
    changes = contacts.repartition("src", "period").select(
        "src", "period", "epoch_s", opens.alias("opens"), closes.alias("closes"))

    def change(when, began, ended, starts: bool):
        return F.struct(when.alias("at"), began.alias("began"), ended.alias("ended"), F.lit(starts).alias("starts"))

    events = F.array_compact(F.array(
        F.when(F.col("period") == period(at), change(at, F.lit(0), F.col("closes").cast("int"), True)),
        F.when(F.col("opens"), change(earliest, F.lit(1), F.lit(0), False))))
    by_time = Window.partitionBy("src", "period").orderBy("at")
    began = F.sum("began").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ended = F.sum("ended").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    best = F.max(F.struct(F.col("peers"), (-F.col("at")).alias("early")))
    return changes.select("src", "period", F.inline(events)).withColumn("peers", began - F.coalesce(ended, F.lit(0))).where(
        "starts").groupBy("src").agg(best.alias("best")).select(
        "src", F.col("best.peers").alias("peak_peers"), (-F.col("best.early")).alias("window_start"))
