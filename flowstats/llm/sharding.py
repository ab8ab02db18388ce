"""Shards that all hold the same mixture of sources.

Within each source, rows are shuffled by a seeded hash and ranked.  A row's rank
as a fraction of its source says where it goes in the whole: sorted by that
fraction, every stretch of rows holds each source in proportion, and shards are
equal cuts of this order.  Ranks come from sorts over all tasks, so neither a hot
source nor a shard is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import numbered, stored

_ADDED = ("shard", "slot")
_STEPS = 1 << 30


def with_shards(rows: DataFrame, shards: int, identity: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0 to ``shards - 1``, and ``slot``, a row's place from 0 in its shard.

    Shards differ by at most one row in size, and by a few rows in what they
    hold of a source.  A null source is a source like any other.  Equal seeds
    give equal shards whatever the order of ``rows``; rows with equal identities
    are told apart by a hash of all their columns.  Columns called ``shard`` or
    ``slot`` are replaced.  With fewer rows than shards, some shards are empty.

    Rows are sorted twice, so give only the columns that are needed, or join the
    rest by identity.
    """
    kept = [F.col(c) for c in rows.columns if c.lower() not in _ADDED]
    drawn = stored(rows.select(
        F.struct(*kept).alias("row"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), identity).alias("draw"), F.xxhash64(*kept).alias("tie")), "shard-rows")
    ranked = numbered(drawn, ["stratum"], ["draw", "tie"], "shard-ranks")
    # Each source starts at its own offset, so that sources of a row or two don't all meet in the middle.
    offset = (F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(_STEPS)) + 0.5) / _STEPS
    spread = stored(ranked.select(
        "row", "stratum", "tie", ((F.col("position") + offset) / F.col("group_rows")).alias("fraction")), "shard-fractions")
    placed = numbered(spread, [], ["fraction", "stratum", "tie"], "shard-order")
    shard = F.floor(F.col("position") * shards / F.col("group_rows"))
    return placed.select("row.*", shard.cast("int").alias("shard"), (
        F.col("position") - F.ceil(shard * F.col("group_rows") / shards)).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows as Parquet, one folder for each shard; files read by name hold its rows by ``slot``."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
