"""Near-duplicate texts by SimHash fingerprints compared through pivot distances.

A fingerprint has 64 bits, each set if more than half of the hashes of the
text's word shingles have it set.  Texts are linked if their fingerprints
differ in at most ``max_bits`` bits, and a component is what links reach.

Equal fingerprints are one node.  Two fingerprints within ``max_bits`` agree on
all but ``max_bits`` of any blocks the 64 bits are cut into, so each is filed
once for every choice of agreeing blocks, and only fingerprints filed together
can be linked.  Within such a group every fingerprint has a row in a table of
Hamming distances to reference fingerprints (pivots).  By the triangle
inequality the distances of two linked fingerprints to any pivot differ by at
most ``max_bits``; pairs that differ by more at some pivot are discarded, and
the survivors are verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import free_name, pair_slices, stored
from flowstats.llm.components import connected_components, spanning_links

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Rows of a group that one task compares; larger groups are cut into slices.
GROUP_ROWS = 4_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text: ASCII letters in lower case, words between ASCII white space."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
        np.uint64, len(words) - size + 1,
    )
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * set_bits > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint_function(shingle_words: int):
    """A function from a text column (null: empty) to its fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(t.as_py() or "", shingle_words) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprint


def fingerprint_hex(fingerprint) -> F.Column:
    """16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of the agreeing blocks: the bits are cut into ``max_bits + 2`` blocks, two of which agree."""
    n = max_bits + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links_in_group(prints: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs ``(i, j)`` with ``i`` in ``left`` and ``j`` in ``right`` whose fingerprints are within ``max_bits``."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    right = right[np.argsort(table[right, 0], kind="stable")]
    near_from = np.searchsorted(table[right, 0], table[left, 0] - max_bits, "left")
    near_to = np.searchsorted(table[right, 0], table[left, 0] + max_bits, "right")
    found = []
    for i, a, b in zip(left, near_from, near_to):
        others = right[a:b]
        others = others[np.abs(table[others] - table[i]).max(axis=1, initial=0) <= max_bits]
        others = others[np.bitwise_count(prints[others] ^ prints[i]) <= max_bits]
        others = others[others != i]
        if len(others):
            found.append(np.stack([np.full(len(others), i), others], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def _group_links(max_bits: int):
    """Links within groups of rows sorted by group; a forest per group, which reaches as far as all its links."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            table = np.concatenate(rows)
            changes = np.flatnonzero((table[1:, :4] != table[:-1, :4]).any(axis=1)) + 1
            edges = []
            bounds = np.concatenate([[0], changes, [len(table)]])
            pairs = np.flatnonzero(np.diff(bounds) > 1)
            for a, b in zip(bounds[pairs], bounds[pairs + 1]):
                group = table[a:b]
                prints = group[:, 5].view(np.uint64)
                left = np.flatnonzero(group[:, 4] == group[0, 2])
                right = np.flatnonzero(group[:, 4] == group[0, 3])
                found = links_in_group(prints, left, right, max_bits)
                if len(found):
                    edges.append(group[:, 5][spanning_links(found, len(group))])
            if edges:
                both = np.concatenate(edges)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            last = rows[-1, :4]
            of_last = int(np.argmax((rows[:, :4] == last).all(axis=1)))
            if of_last or (waiting and (waiting[0][0, :4] != last).any()):
                if waiting or of_last:
                    yield from close([*waiting, rows[:of_last]])
                waiting = []
            waiting.append(rows[of_last:])
        if waiting:
            yield from close(waiting)

    return links


def fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, component)`` of distinct fingerprints, the component named by its smallest fingerprint."""
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(max_bits)])
    filed = stored(
        prints.select(F.posexplode(masks).alias("choice", "mask"), "fingerprint")
        .select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("agreed"), "fingerprint"),
        "simhash-filed",
    )
    columns = ["choice", "agreed", "left_slice", "right_slice"]
    groups = pair_slices(filed, ["choice", "agreed"], "fingerprint", GROUP_ROWS)
    links = (
        groups.select(*columns, "slice", "fingerprint")
        .repartition(*columns).sortWithinPartitions(*columns)
        .mapInArrow(_group_links(max_bits), "a bigint, b bigint")
    )
    return connected_components(links)


def with_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text", identity: str = "doc_id",
    fingerprint: str = "fingerprint", component: str = "component_id",
) -> DataFrame:
    """Identity, fingerprint and component of every row of ``docs``.

    The component is named by the smallest identity in it.  A null text counts
    as empty; texts without words have fingerprint zero and are linked like any
    others.  Repeated rows stay and share a component; rows without identity
    stay and never name one.
    """
    prints = stored(
        docs.select(F.col(identity).alias("id"), fingerprint_function(shingle_words)(F.col(text)).alias("fingerprint")),
        "simhash-fingerprints",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    reached = stored(fingerprint_components(distinct, max_bits), "simhash-components").select(
        F.col("node").alias("fingerprint"), "component")
    joined = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("name"))
    named = stored(joined.join(names, "component").select("fingerprint", "name"), "simhash-names")
    return prints.join(named, "fingerprint", "left").select(
        F.col("id").alias(identity), fingerprint_hex(F.col("fingerprint")).alias(fingerprint),
        F.col("name").alias(component),
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: one row of each component stays, that of its smallest ``doc_id``.

    All columns of ``docs`` are returned.  Rows that share a ``doc_id`` but not
    their text are documents of their own.  Rows without ``doc_id`` stay.
    """
    own = free_name(docs.columns, "own_text")
    named = docs.where(F.col("doc_id").isNotNull()).withColumn(own, F.xxhash64("text"))
    found = with_near_copies(named.select(F.struct("doc_id", own).alias("id"), "text"), shingle_words, max_bits, identity="id")
    names = found.where(F.col("id") == F.col("component_id")).select("id.*")
    chosen = named.join(names, ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own]).drop(own)
    return chosen.unionByName(docs.where(F.col("doc_id").isNull()))
