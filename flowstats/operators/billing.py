"""Bills by the burst rule, and corrections of published daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.functions import parsing as P

SLOT_SECONDS = 300
_SLOTS_PER_DAY = P.SECONDS_PER_DAY // SLOT_SECONDS


def monthly_burst_bill(flows: DataFrame, free_share: int = 20) -> DataFrame:
    """``(src, month, total_bytes, billed_slot_bytes)``: the month's busiest slot once the busiest of every ``free_share`` are left out.

    The month is cut into slots of five minutes.  Most slots of most sources are
    idle and count as 0 without being made: the wanted rank falls on a busy slot,
    on an idle one, or on one of the slots below 0, which idle ones push back.
    A source has at most 8,928 slots in a month, so its list is bounded.
    """
    slot = F.floor(F.col("epoch_s") / SLOT_SECONDS)
    slots = flows.groupBy("src", slot.alias("slot")).agg(F.sum("bytes").alias("bytes"))
    day = F.date_from_unix_date(F.floor(F.col("slot") / _SLOTS_PER_DAY).cast("int"))
    months = slots.groupBy("src", F.trunc(day, "month").alias("month")).agg(
        F.sum("bytes").alias("total_bytes"), F.sort_array(F.collect_list("bytes"), asc=False).alias("busiest"))
    every = F.dayofmonth(F.last_day("month")) * _SLOTS_PER_DAY
    place = F.floor(every / free_share).cast("int")
    idle = every - F.size("busiest")
    busy, pushed_back = F.get("busiest", place), F.get("busiest", place - idle)
    billed = F.when(busy > 0, busy).when((place >= idle) & (pushed_back < 0), pushed_back).otherwise(0)
    return months.select("src", "month", "total_bytes", billed.alias("billed_slot_bytes"))


def daily_corrections(flows: DataFrame, published_after_days: int = 2) -> DataFrame:
    """Source-days whose total changed after publication: ``(src, day, published_bytes, total_bytes)``.

    ``flows`` has ``src``, ``day``, ``bytes`` and ``file_landed_at``.  A day is
    published ``published_after_days`` days after it ends, from the files that
    have landed by then; ``published_bytes`` is NULL if none had a line of it,
    which is a change even if the total is 0.  Both sums come from one pass.
    """
    publication = (F.unix_date("day") + 1 + published_after_days).cast("bigint") * (P.SECONDS_PER_DAY * 1_000_000)
    in_time = F.unix_micros("file_landed_at") <= publication
    totals = flows.groupBy("src", "day").agg(
        F.sum(F.when(in_time, F.col("bytes"))).alias("published_bytes"), F.sum("bytes").alias("total_bytes"))
    return totals.where(~F.col("published_bytes").eqNullSafe(F.col("total_bytes")))
