"""Approximate and heavy-hitter summaries with stated error bounds.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna
summaries, both Spark built-in aggregates that merge partial sketches per
task, so a hot source costs one sketch per task, not one row per flow.  A
HyperLogLog sketch of few values is a short list of them, so millions of quiet
sources cost a few bytes each.
Heavy hitters come from a mergeable Misra-Gries summary built in one pass:
each task keeps a bounded number of weighted counters (pandas over Arrow
batches), so the shuffle carries that many rows per task however many
distinct keys there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.sources.sinks import shared_state_dir

# A full sketch has 2**SKETCH_LOG2 registers; its relative standard deviation is below 1%.
SKETCH_LOG2 = 14
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str) -> Column:
    """Estimated number of distinct values, nulls left out; hashed first because sketches skip empty strings."""
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LOG2)).cast("bigint")


def approx_distinct_peers_per_source(edges: DataFrame) -> DataFrame:
    """Estimated number of distinct destinations per source, ``(src, peers_est)``."""
    return edges.groupBy("src").agg(_distinct_estimate("dst").alias("peers_est"))


def approx_distinct_sources_per_day(flows: DataFrame) -> DataFrame:
    """Estimated number of distinct active sources per day, ``(day, sources_est)``."""
    return flows.groupBy("day").agg(_distinct_estimate("src").alias("sources_est"))


def approx_flow_bytes_quantiles(edges: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of flow bytes per source, ``(src, n_flows, p50, p90, p99)``."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_flows"), q.alias("_q")).select(
        "src", "n_flows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def _prune(counts, k: int):
    """Misra-Gries reduction: keep at most ``k`` counters, all lowered by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    lowered = counts - cut
    return lowered[lowered > 0]


def frequent_items(df: DataFrame, keys: list[str], weight: str, error_share: float) -> tuple[DataFrame, int]:
    """Weighted frequent items in one pass: ``(keys..., est)`` and the total weight.

    A mergeable Misra-Gries summary with ``k = ceil(1 / error_share)``
    counters: each task adds the exact sums of every Arrow batch to its
    counters and prunes them back to ``k``, so it emits at most ``k`` rows; the
    summaries are added up by key in one small shuffle and pruned once more.
    Every estimate is at most the true weight and at least the true weight
    minus ``total / (k + 1)``, whatever the order or skew of the input.  Keys
    absent from the result weigh less than that bound.
    """
    import math

    import pandas as pd

    k = math.ceil(1.0 / error_share)
    key_types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{key_types}, est bigint, is_total boolean"

    def summarize(batches):
        counts, total = None, 0
        for batch in batches:
            total += int(batch[weight].sum())
            sums = batch.groupby(keys, dropna=False)[weight].sum()
            counts = sums if counts is None else counts.add(sums, fill_value=0)
            counts = _prune(counts, k)
        if counts is not None and len(counts):
            out = counts.astype("int64").rename("est").reset_index()
            out["is_total"] = False
            yield out
        marker = {c: [None] for c in keys}
        yield pd.DataFrame({**marker, "est": [total], "is_total": [True]})

    summaries = df.select(*keys, weight).mapInPandas(summarize, schema)
    merged = summaries.groupBy(*keys, "is_total").agg(F.sum("est").alias("est"))
    shared_state_dir(df.sparkSession)
    merged = merged.checkpoint(eager=True)
    total = merged.where("is_total").agg(F.sum("est")).first()[0] or 0
    counters = merged.where(~F.col("is_total")).select(*keys, "est")
    # The (k+1)-th largest merged counter, if any, is subtracted from all.
    top = counters.orderBy(F.desc("est")).limit(k + 1)
    size, smallest = top.agg(F.count(F.lit(1)), F.min("est")).first()
    cut = smallest if size > k else 0
    pruned = counters.select(*keys, (F.col("est") - F.lit(cut)).alias("est")).where(F.col("est") > 0)
    return pruned, int(total)


def heavy_hitters(edges: DataFrame, keys: list[str], share: float, max_error: float) -> DataFrame:
    """Keys carrying at least ``share`` of all positive bytes, from a one-pass summary.

    Only flows with positive bytes count.  The summary's error bound is set
    to half of ``max_error`` (a share of the total), and keys are reported
    when their estimate reaches ``share`` minus that bound: every key at or
    above ``share`` is reported, none below ``share - max_error``, and each
    estimate is within ``max_error`` of the truth.  Output: ``(keys..., est_bytes)``.
    """
    bound = max_error / 2
    counters, total = frequent_items(edges.where(F.col("bytes") > 0), keys, "bytes", bound)
    threshold = (share - bound) * total
    return counters.where(F.col("est") >= F.lit(threshold)).select(*keys, F.col("est").alias("est_bytes"))
