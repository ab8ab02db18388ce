"""Exact substring deduplication: remove every long string that occurs more than once.

Suffixes are compared by hashes of their first ``length`` bytes, which are sorted
in blocks.  A difference cover picks the suffixes that are compared first, as in
blockwise construction of suffix arrays, but only tells which of them tie:

1. *Cover sample.* Of each text, only the suffixes at positions whose remainder
   is in a difference cover are taken.  For any two positions of a repeated
   string there is a small common shift after which both are in the sample, so
   both lie before sampled suffixes whose prefixes tie.  The sample's prefixes
   are ranked: is a prefix unique or does it tie with another?
2. *Long ties.* Where suffixes are left, a second sample ranks prefixes longer
   than ``length``.  One that ties settles every string inside it: all are
   repeats, and only the first of its places still stands for them.
3. *Blocks.* A suffix that the sampled ones settle is never sorted.  The others
   are dealt into buckets and sorted one bucket at a time by the order of their
   ``length``-byte prefixes; neighbours that tie there are repeats.

Nothing is lost by leaving out the later places of a long tie: each of their
strings also stands at an earlier place, and the earliest is always kept.

Prefixes are compared by rolling hashes, so a suffix costs a few bytes however
long the ties are, and buckets have a bounded size because their number follows
the input.  Texts never leave their rows for sorting; they are read again where
a string is to be removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import stored, stored_in_buckets, whole_text

#: Bytes of text hashed at once, and suffixes in a bucket on average.
CHUNK_BYTES = 4 << 20
BUCKET_SUFFIXES = 2_000_000
_MIX = np.random.default_rng(7).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BLOB = "bucket bigint, chunk string, places binary, prefixes binary, names array<string>"
_RUNS = "name string, runs array<int>, later array<int>"


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """A period and remainders of which every difference is one between two remainders (Colbourn and Ling)."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.concatenate([[0], np.cumsum(steps)])


def _cover(longest: int) -> tuple[int, np.ndarray]:
    """The largest cover with a period of ``longest`` at most, or the smallest there is."""
    r = 0
    while difference_cover(r + 1)[0] <= longest:
        r += 1
    return difference_cover(r)


def _pack(places: np.ndarray) -> bytes:
    """Ascending places as steps, low bytes first: the high bytes are zeros side by side and compress well."""
    steps = np.diff(places, prepend=0).astype(np.uint32)
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    steps = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1).T.copy()
    return np.cumsum(steps.view(np.uint32).ravel(), dtype=np.int64)


class _Powers:
    """Powers of a base and of its inverse, modulo 2**64, up to the length asked for."""

    def __init__(self, base: int):
        self.base, self.known = base, (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known[0]) < n:
            self.known = tuple(
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, b, np.uint64))])
                for b in (self.base, pow(self.base, -1, 1 << 64)))
        return self.known


_POWERS = tuple(map(_Powers, _BASES))


def prefix_hashes(data: np.ndarray, places: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Rolling hashes of the ``length`` bytes from each of ``places``."""
    up, down = _POWERS[which].upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_MIX[which][data] * up[:len(data)], out=sums[1:])
    hashes = (sums[places + length] - sums[places]) * down[places]
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _deal(places_of, length: int, n_buckets: int, short: bool):
    """Deal suffixes into buckets: for each chunk of texts and bucket, their places and prefix hashes.

    ``places_of(size, *runs)`` gives the places of a text to take, from its size
    and the further columns.  A further row
    for each chunk names its texts and their places.  ``short`` keeps 32 bits of
    a hash beside the bucket.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0

        def close(names, starts, found) -> pa.RecordBatch:
            places = np.concatenate([p for p, _, _ in found])
            first = np.concatenate([h for _, h, _ in found])
            buckets = np.concatenate([b for _, _, b in found])
            order = np.argsort(buckets, kind="stable")
            bounds = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
            chunk = f"{part}-{number}-{names[0]}"
            rows = [(n_buckets + number % n_buckets, chunk, np.array(starts, np.int64).tobytes(), b"", names)]
            for b in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[b]:bounds[b + 1]]
                kept = (first[own] >> np.uint64(32)).astype(np.uint32) if short else first[own]
                rows.append((int(b), chunk, _pack(places[own]), kept.tobytes(), None))
            kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.list_(pa.string()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "chunk", "places", "prefixes", "names"])

        names, starts, found, at = [], [], [], 0
        for batch in batches:
            for i, (name, text) in enumerate(zip(batch.column(0), batch.column(1))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                places = places_of(len(data), *(runs[i].values.to_numpy() for runs in batch.columns[2:]))
                if not len(places):
                    continue
                hashes = prefix_hashes(data, places, length)
                second = hashes if short else prefix_hashes(data, places, length, 1)
                names.append(name.as_py())
                starts.append(at)
                found.append((places + at, hashes, (second & np.uint64(0xFFFFFFFF)).astype(np.int64) % n_buckets))
                at += len(data)
                if at >= CHUNK_BYTES:
                    yield close(names, starts, found)
                    names, starts, found, at, number = [], [], [], 0, number + 1
        if names:
            yield close(names, starts, found)

    return deal


def _sort_bucket(short: bool):
    """Sort the suffixes of one bucket by prefix and pass on the places of those that tie with another.

    ``prefixes`` then holds the places that have an equal before them, in the
    order of chunks and places, which is the same in every bucket.
    """
    kind = np.uint32 if short else np.uint64

    def sort(bucket: pa.Table) -> pa.Table:
        if bucket["names"][0].is_valid:
            return bucket
        bucket = bucket.sort_by("chunk")
        own = [np.frombuffer(x.as_buffer(), kind) for x in bucket["prefixes"]]
        prefixes = np.concatenate(own)
        order = np.argsort(prefixes, kind="stable")
        ordered = prefixes[order]
        ties = ordered[1:] == ordered[:-1]
        later = np.zeros(len(order), bool)
        later[order[1:][ties]] = True
        tied = later.copy()
        tied[order[:-1][ties]] = True
        kept, at = ([], []), 0
        for packed, size in zip(bucket["places"], map(len, own)):
            places = _unpack(packed)
            kept[0].append(_pack(places[tied[at:at + size]]))
            kept[1].append(b"" if short else _pack(places[later[at:at + size]]))
            at += size
        return pa.table([bucket["bucket"], bucket["chunk"], *(pa.array(k, pa.binary()) for k in kept), bucket["names"]],
                        bucket.schema.names)

    return sort


def _join_runs(places: np.ndarray, before: int, after: int) -> np.ndarray:
    """Ascending places, each widened by ``before`` and ``after``, as a flat list of first and last places."""
    if not len(places):
        return np.empty(0, np.int32)
    breaks = np.flatnonzero(np.diff(places) > before + after)
    firsts = np.maximum(places[np.append(0, breaks + 1)] - before, 0)
    lasts = places[np.append(breaks, len(places) - 1)] + after
    return np.stack([firsts, lasts], axis=1).ravel().astype(np.int32)


def _runs_of_texts(before: int, after: int, after_later: int):
    """Give the tied places of a chunk back to its texts, each widened by ``before`` and ``after`` and joined to runs."""

    def runs(chunk: pa.Table) -> pa.Table:
        named = [names.is_valid for names in chunk["names"]]
        head = named.index(True)
        names = chunk["names"][head].as_py()
        starts = np.frombuffer(chunk["places"][head].as_buffer(), np.int64)

        def by_text(column: str) -> list[np.ndarray]:
            parts = [_unpack(p) for p, is_head in zip(chunk[column], named) if not is_head]
            places = np.sort(np.concatenate([np.empty(0, np.int64), *parts]))
            return [own - start for own, start in zip(np.split(places, np.searchsorted(places, starts[1:])), starts)]

        found = [(name, _join_runs(tied, before, after), _join_runs(later, 0, after_later))
                 for name, tied, later in zip(names, by_text("places"), by_text("prefixes")) if len(tied)]
        kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)],
                        ["name", "runs", "later"])

    return runs


def _tied_runs(texts: DataFrame, places_of, length: int, n_suffixes: float, short: bool, before: int, after: int,
               after_later: int = 0) -> DataFrame:
    dealt = texts.mapInArrow(_deal(places_of, length, 1 + int(n_suffixes / BUCKET_SUFFIXES), short), _BLOB)
    tied = dealt.groupBy("bucket").applyInArrow(_sort_bucket(short), _BLOB)
    runs = tied.groupBy("chunk").applyInArrow(_runs_of_texts(before, after, after_later), _RUNS)
    return runs.groupBy("name").agg(F.first("runs").alias("runs"), F.first("later").alias("later"))


def _sample(first: int, end: int, period: int, cover: np.ndarray) -> np.ndarray:
    """The places from ``first`` up to ``end`` whose remainder is in the cover."""
    places = (np.arange(first - first % period, end, period)[:, None] + cover).ravel()
    return places[(places >= first) & (places < end)]


def _width(runs: str) -> Column:
    """How many places a list of runs takes in."""
    return F.expr(f"aggregate(transform({runs}, (at, i) -> if(i % 2 = 0, -at, at)), 0L, (n, at) -> n + at)")


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Where the texts of ``texts(name, text)`` hold strings that occur elsewhere.

    ``name`` is the same for equal texts only; of equal ones, one is enough.
    Returns ``(name, text, runs)`` for texts that hold any, with runs as a flat
    list of first and last places in bytes (end exclusive); runs can overlap.
    """
    period, cover = _cover(length // 2)
    long_period, long_cover = _cover(length // 4)
    sampled_length, long_length = length - period + 1, length + long_period - 1
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def sampled(size: int) -> np.ndarray:
        return _sample(0, size - sampled_length + 1 if size >= length else 0, period, cover)

    def long_sampled(size: int, runs: np.ndarray) -> np.ndarray:
        return np.concatenate([_sample(a, min(b, size - long_length + 1), long_period, long_cover)
                               for a, b in runs.reshape(-1, 2).tolist()])

    def unsettled(size: int, runs: np.ndarray, later: np.ndarray) -> np.ndarray:
        places = np.concatenate([np.arange(a, min(b, size - length + 1)) for a, b in runs.reshape(-1, 2).tolist()])
        return places[np.searchsorted(later, places, side="right") % 2 == 0]

    ranks = stored(_tied_runs(texts.select("name", F.col("text").cast("binary")), sampled, sampled_length,
                              total * len(cover) / period, True, period - 1, 1).drop("later"), "cover-ranks")
    compared = stored_in_buckets(
        texts.groupBy("name").agg(F.first(F.col("text").cast("binary")).alias("text")).join(ranks, "name"),
        "name", "unsettled-texts")
    left = ranks.agg(F.sum(_width("runs"))).first()[0] or 0
    long_ties = stored(_tied_runs(compared, long_sampled, long_length, left * len(long_cover) / long_period, False,
                                  0, long_length, long_period), "long-ties")
    left -= long_ties.agg(F.sum(_width("later"))).first()[0] or 0
    settled = compared.join(long_ties.select("name", "later"), "name", "left").select(
        "name", "text", "runs", F.coalesce("later", F.array().cast("array<int>")))
    repeats = _tied_runs(settled, unsettled, length, max(left, 0), False, 0, length).drop("later")
    found = repeats.union(long_ties.select("name", "runs")).groupBy("name").agg(
        F.flatten(F.collect_list("runs")).alias("runs"))
    return compared.select("name", "text").join(found, "name")


def without_repeats(docs: DataFrame, length: int = 400, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the strings of ``length`` bytes that also start anywhere else.

    Returns ``identity``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_sha256`` of the remaining bytes for every row.
    Strings are judged on the input, overlaps count, and no string runs on from
    one text into another.  Null texts are empty; texts shorter than ``length``
    stay whole; of repeated rows and other equal texts nothing is left if they
    are long enough.
    """
    content = whole_text(text)
    named = docs.select(F.col(identity).alias("id"), F.sha2(content.cast("binary"), 256).alias("name"),
                        F.octet_length(content).cast("bigint").alias("n_bytes"), content.alias("text"))
    rows = stored(named.drop("text"), "text-names")
    copies = stored(rows.groupBy("name").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")),
                    "text-copies")
    repeats = repeated_runs(named.where(F.col("n_bytes") >= length).select("name", "text"), length)

    @F.arrow_udf("struct<n_removed bigint, n_spans bigint, kept string>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = []
        for value, spans in zip(texts, runs):
            data, pairs = memoryview(value.as_buffer()), []
            for start, end in sorted(spans.values.to_numpy().reshape(-1, 2).tolist()):
                if pairs and start <= pairs[-1][1]:
                    pairs[-1][1] = max(end, pairs[-1][1])
                else:
                    pairs.append([start, end])
            digest, at = hashlib.sha256(), 0
            for start, end in pairs:
                digest.update(data[at:start])
                at = end
            digest.update(data[at:])
            results.append({"n_removed": sum(b - a for a, b in pairs), "n_spans": len(pairs), "kept": digest.hexdigest()})
        return pa.array(results, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string())]))

    parts = stored(repeats.select("name", cut("text", "runs").alias("cut")), "cut-texts")
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return rows.join(copies, "name").join(parts, "name", "left").select(
        F.col("id").alias(identity), "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("cut.n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("cut.n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(gone, hashlib.sha256().hexdigest()).otherwise(F.coalesce("cut.kept", "name")).alias("kept_sha256"),
    )
