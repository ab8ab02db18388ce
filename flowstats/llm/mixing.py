"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it on average.
Among all rates that give each source its target number of words, those closest
to taking every word once (in relative entropy) are exponentially tilted: the
rate is ``exp(dual of its source)``.  The duals solve a convex problem, and
Newton steps find them, each a distributed pass over the sources' totals, since
documents enter only through the words of their source.

Rates are rounded to whole copies within each source from the longest documents
to the shortest, each size making good the words that the sizes above it left
over, so a source misses its target by about its shortest document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.common import free_name, stored

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2
_TOLERANCE = 1e-12
#: Documents of one source and size that one task puts in order; more are dealt into buckets.
BUCKET_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE_OF_ALL,
                   most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` of every source in ``sizes(source, size)``.

    Sources in the order of their names (null last) get the weights in turn.
    A target stops at ``most`` times its source's size; what is over goes to
    the others by weight, until no target is above.  In the end the sources at
    their limit are those with the least size for their weight, so one ordering
    by size over weight finds them.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    numbered = _numbered(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = stored(numbered.select("source", "source_size", weight.cast("double").alias("weight")), "mix-weights")
    everything = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    words, free_weight = float(everything[0] or 0) * share, everything[1] or 0.0
    limit = most * F.col("source_size")
    level = words / free_weight if free_weight else 0.0
    while True:  # raise the words for each unit of weight until the free sources take what the full ones can't
        full = weighted.where(limit <= level * F.col("weight")).agg(F.sum(limit), F.sum("weight")).first()
        left = free_weight - (full[1] or 0.0)
        higher = (words - (full[0] or 0.0)) / left if left > 0 else level
        if higher <= level * (1 + _TOLERANCE):
            break
        level = higher
    return weighted.select(
        "source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def _numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows from 0 in a global order, sorted in parallel: places within ranges, plus the ranges before."""
    part = free_name(rows.columns, "part")
    ranged = stored(rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "mix-ranges")
    counts = {r[0]: r[1] for r in ranged.groupBy(part).count().collect()}  # one number for each partition
    before, starts = 0, []
    for p in range(max(counts, default=-1) + 1):
        starts.append(before)
        before += counts.get(p, 0)
    start = F.element_at(F.array(*map(F.lit, starts or [0])), F.col(part) + 1)
    within = F.row_number().over(Window.partitionBy(part).orderBy(*order)) - 1
    return ranged.withColumn(name, (start + within).cast("bigint")).drop(part)


def tilted_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate`` to ``(source, source_size, target)`` by Newton steps on the dual.

    The dual of a source with S words and target T is ``S exp(x) - T x``; a
    step moves x by ``T / (S exp(x)) - 1``.  A source without words or target
    has rate 0.
    """
    solvable = (F.col("source_size") > 0) & (F.col("target") > 0)
    duals = stored(targets.withColumn("x", F.when(solvable, F.lit(1.0))), "mix-duals")
    while True:
        step = F.col("target") / (F.col("source_size") * F.exp("x")) - 1
        for _ in range(4):
            duals = duals.withColumn("x", F.col("x") + step)
        duals = stored(duals.withColumn("off", F.abs(step)), "mix-duals")
        if (duals.agg(F.max("off")).first()[0] or 0.0) <= 1e-9:
            return duals.select("source", "source_size", "target", F.coalesce(F.exp("x"), F.lit(0.0)).alias("rate"))


def _extra_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size get one copy more than the rate's whole part."""
    sizes = sizes.sort_values("size", ascending=False)
    chosen, owed = [], 0.0
    for size, count, part in zip(sizes["size"], sizes["n_docs"], sizes["part"]):
        owed += part * size * count
        extra = min(count, max(0, round(owed / size))) if size and part else 0
        owed -= extra * size
        chosen.append(extra)
    return sizes.assign(extra=chosen)[["source", "size", "n_docs", "extra"]]


def mix_documents(docs: DataFrame, identity: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(identity, size, source_size, target, taken, copies)`` of every document; ``taken`` counts repeats.

    The same documents always give the same mix: which of equally long ones get
    the extra copy depends on a hash of their identity.  Null texts have size 0.
    Repeated rows count as documents of their own.
    """
    sized = stored(docs.select(F.col(identity).alias("id"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size")), "mix-sizes")
    rates = stored(tilted_rates(source_targets(sized)), "mix-rates")
    groups = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n_docs"))
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    by_source = rates.select(F.col("source").alias("of_source"), "source_size", "target", F.round("rate", 9).alias("rate"))
    parted = groups.join(by_source, same_source).select("source", "size", "n_docs", (F.col("rate") % 1).alias("part"))
    # A source has at most as many sizes as the square root of twice its words.
    extra = stored(parted.groupBy("source").applyInPandas(
        _extra_copies, "source string, size bigint, n_docs bigint, extra bigint"), "mix-extra")
    extra = extra.select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), "n_docs", "extra")
    buckets = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / BUCKET_ROWS))
    dealt = stored(
        sized.join(extra, same_source & (F.col("size") == F.col("of_size")))
        .select("id", "source", "size", "n_docs", "extra", F.pmod(F.xxhash64("id"), buckets).alias("bucket")),
        "mix-dealt")
    keys = ["source", "size", "bucket"]
    filled = dealt.groupBy(*keys, "n_docs", "extra").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("source", "size").orderBy("bucket"))
    quotas = stored(filled.withColumn("upto", upto).select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.col("bucket").alias("of_bucket"),
        F.expr("upto * extra div n_docs - (upto - rows) * extra div n_docs").alias("quota")), "mix-quotas")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id", F.lit(1)), "id"))
    copies = (F.floor("rate") + (F.col("place") <= F.col("quota")).cast("bigint")).cast("bigint")
    return (
        dealt.withColumn("place", place)
        .join(quotas, same_source & (F.col("size") == F.col("of_size")) & (F.col("bucket") == F.col("of_bucket")))
        .drop("of_source").join(by_source, same_source)
        .select(F.col("id").alias(identity), "size", "source_size", "target",
                (copies * F.col("size")).alias("taken"), copies.alias("copies"))
    )


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, all columns kept.

    Rows without ``doc_id`` can't be told apart and are taken once.
    """
    own, copies = free_name(docs.columns, "mix_id"), free_name(docs.columns, "copies")
    taken = mix_documents(docs).groupBy("doc_id").agg(F.max("copies").alias(copies)).withColumnRenamed("doc_id", own)
    repeated = (
        docs.join(stored(taken.where(F.col(copies) > 0), "mix-copies"), F.col("doc_id") == F.col(own))
        .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
    )
    return repeated.unionByName(docs.where(F.col("doc_id").isNull()))
