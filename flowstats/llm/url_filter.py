"""Allow and block lists for URLs.

A rule names a host and the start of a path, and fits that host and all its
subdomains.  The listed (host, path) pairs are put in a blocked Bloom filter:
each pair sets a few bits of a single 64-bit word, so a test reads one word.
Every (parent host, path start) of a URL that could be listed is tested; only
possible hits go on to an exact hash join with the list, which removes the
filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import free_name, stored

#: Bits of the filter for each listed pair.
BITS_PER_RULE = 16
#: Words of the largest filter (32 MB).  A list too long for it lets more false positives through to the join.
MOST_WORDS = 1 << 22
_BITS_SET = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return masks


def _words(hashes: np.ndarray, n_words: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(n_words)


def bloom_filter(rules: DataFrame) -> np.ndarray:
    """The filter's words, gathered by a sum over the list: at most ``MOST_WORDS``, whatever the list's length."""
    n_words = min(MOST_WORDS, max(1, rules.count() * BITS_PER_RULE // 64))

    def fill(batches):
        filled = np.zeros(n_words, np.uint64)
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            np.bitwise_or.at(filled, _words(hashes, n_words), _masks(hashes))
        used = np.flatnonzero(filled)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(filled[used].view(np.int64))], ["word", "bits"])

    parts = rules.select(F.xxhash64("host", "path")).mapInArrow(fill, "word bigint, bits bigint")
    words = parts.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(n_words, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``.  Of the
    rules that fit a URL, the longest decides, by host and path together; among
    equally long ones, that with the longer host.  URLs that no rule fits have
    a null rule and the verdict ``otherwise``.  A null URL, or one without
    ``://``, has an empty host and path.  Columns of ``pages`` that have the
    names of added ones are replaced.  Of repeated rules, the smallest verdict
    in alphabetical order counts.
    """
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    # As many as path starts have lengths, which no list makes longer than its longest path.
    lengths = [r[0] for r in rules.select(F.length("path").alias("n")).distinct().collect() if r[0] is not None]
    shared = pages.sparkSession.sparkContext.broadcast(bloom_filter(rules))

    @F.arrow_udf("array<boolean>")
    def possible(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        masks = _masks(flat)
        hits = shared.value[_words(flat, len(shared.value))] & masks == masks
        offsets = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hits))

    addressed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length("path") >= n, F.substr("path", F.lit(1), F.lit(n))) for n in sorted(lengths)])
    tests = F.flatten(F.transform(parents, lambda host: F.transform(
        F.array_compact(starts), lambda path: F.struct(host.alias("host"), path.alias("path")))))
    tested = (
        addressed.select("host", "path").distinct().withColumn("tests", tests)
        .withColumn("possible", possible(F.transform("tests", lambda t: F.xxhash64(t["host"], t["path"]))))
        .select("host", "path", F.explode(F.filter("tests", lambda t, i: F.get("possible", i))).alias("hit"))
    )
    listed = rules.select(F.struct("host", "path").alias("hit"), F.concat("host", "path").alias("rule"), "verdict")
    rank = F.struct(F.length("rule"), F.length("hit.host"))
    decided = tested.join(listed, "hit").groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), rank).alias("decision"))
    decision = free_name(addressed.columns, "decision")
    decided = stored(decided.withColumnRenamed("decision", decision), "url-decisions")
    return addressed.join(decided, ["host", "path"], "left").select(
        *[c for c in addressed.columns if c.lower() not in ("rule", "verdict")],
        F.col(f"{decision}.rule").alias("rule"),
        F.coalesce(F.col(f"{decision}.verdict"), F.lit(otherwise)).alias("verdict"),
    )
