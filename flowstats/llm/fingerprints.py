"""Document fingerprints that don't depend on order and can be updated: a homomorphic multiset hash.

A text is a multiset of pieces: its paragraphs, cut at sentence ends and after
``PIECE`` characters.  Each piece is hashed to a wide vector of +1 and -1, and
the fingerprint is the sum of these vectors modulo 2**32 in every component, more
than the pieces of any text, so that no component changes its sign.
Pieces can be inserted or deleted by adding or subtracting their vectors, and
equal multisets have equal fingerprints.  As the vectors of different pieces are
nearly orthogonal, the product of two fingerprints also tells how much the texts
share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import stored, whole_text

#: Components of a fingerprint, and characters of a piece at most.
WIDTH = 256
PIECE = 32
#: Documents of a stretch on average, and stretches at most: from 4 billion documents on, they get longer.
STRETCH_ROWS = 4_000
MOST_STRETCHES = 1_000_000
_PIECES = re.compile(rf"[^\n.!?]{{1,{PIECE}}}[\n.!?]*|[\n.!?]+")


def pieces_of(text: str) -> list[str]:
    return _PIECES.findall(text)


def vector_sum(pieces: list[str]) -> np.ndarray:
    """The sum of the pieces' vectors modulo 2**32."""
    total = np.zeros(WIDTH, np.int64)
    for at in range(0, len(pieces), 4096):
        part = pieces[at:at + 4096]
        digests = b"".join([hashlib.blake2b(p.encode("utf-8"), digest_size=WIDTH // 8).digest() for p in part])
        ones = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(len(part), -1), axis=1).sum(axis=0, dtype=np.int64)
        total += 2 * ones - len(part)
    return total.astype(np.uint32)


def fingerprint(text: str) -> np.ndarray:
    return vector_sum(pieces_of(text))


def updated(mark: np.ndarray, deleted: list[str], inserted: list[str]) -> np.ndarray:
    """The fingerprint after some pieces have been taken out and others put in."""
    return mark - vector_sum(deleted) + vector_sum(inserted)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """The share of pieces that two texts have in common, estimated from their fingerprints; 1 if these are equal."""
    if (one == two).all():
        return 1.0
    a, b = (x.view(np.int32).astype(np.float64) for x in (one, two))
    return float(np.clip(2 * (a @ b) / (a @ a + b @ b), 0.0, 1.0))


def shown(mark: np.ndarray) -> str:
    """A fingerprint as lowercase hex, eight digits for each component."""
    return mark.astype(">u4").tobytes().hex()


def _with_tail_of(text: str, following: str) -> str:
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by stretch and in order, each stretch with a guest at its end, the first row after it."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

    def row(before, after) -> tuple:
        (identity, text, pieces, mark), (_, following, _, next_mark) = before, after
        edited = _with_tail_of(text, following)
        new = pieces_of(edited)
        same = next((i for i, (a, b) in enumerate(zip(pieces, new)) if a != b), min(len(pieces), len(new)))
        edited_mark = updated(mark, pieces[same:], new[same:])
        return (identity, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), shown(mark), shown(edited_mark),
                likeness(mark, edited_mark), likeness(mark, next_mark))

    waiting, rows = None, []
    for batch in batches:
        for guest, identity, text in zip(*(batch.column(c) for c in ("guest", "id", "text"))):
            if guest.as_py() and waiting is None:
                continue
            content = text.as_py()
            pieces = pieces_of(content)
            here = (identity.as_py(), content, pieces, vector_sum(pieces))
            if waiting is not None:
                rows.append(row(waiting, here))
            waiting = None if guest.as_py() else here
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _stretch_numbers(ids: pa.Array, cuts: np.ndarray) -> np.ndarray:
    """Numbers of stretches between ascending cuts, from 1; ids that are null are in stretch 0."""
    places = np.searchsorted(cuts, ids.fill_null(0).to_numpy(zero_copy_only=False), "left") + 1
    return np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, places).astype(np.int32)


def _stretch(cuts: np.ndarray):
    @F.arrow_udf("int")
    def stretch(ids: pa.Array) -> pa.Array:
        return pa.array(_stretch_numbers(ids, cuts))

    return stretch


def _cuts(ids: DataFrame, n_stretches: int) -> np.ndarray:
    """Ids that cut ``ids(id)`` into about so many stretches of equal size: first coarse ones, then each again."""
    parts = int(n_stretches ** 0.5) + 1
    quantiles = F.percentile_approx("id", [i / parts for i in range(1, parts)] or [1.0], 100 * parts).alias("cuts")
    coarse = np.unique(np.array(ids.agg(quantiles).first()[0] or [], np.int64))
    fine = ids.groupBy(_stretch(coarse)("id").alias("stretch")).agg(quantiles).toArrow()["cuts"].combine_chunks()
    return np.union1d(coarse, fine.flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def compare_with_next(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, and a version whose last third is taken from the next document's start.

    Documents follow one another by descending identity, those without one last
    and equal ones by a hash of their text; after the last comes the first.
    Null texts are empty.  Returns one row for each document: ``identity``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and
    the likeness of the fingerprint to the edited text's (``near_edited``) and to
    the next document's (``near_next``).
    """
    rows = docs.select(F.col(identity).alias("id"), whole_text(text).alias("text"))
    ids = stored(rows.select("id"), "fingerprint-ids")
    cuts = _cuts(ids, min(MOST_STRETCHES, ids.count() // STRETCH_ROWS + 1))

    # The first document of each stretch is a guest at the end of the one before it: one id for each stretch.
    firsts = ids.groupBy(_stretch(cuts)("id").alias("stretch")).agg(F.max("id").alias("id")).toArrow().sort_by("stretch")
    used, first_ids = firsts["stretch"].to_numpy(), firsts["id"].fill_null(0).to_numpy()
    hosts = np.roll(used, -1)

    @F.arrow_udf("array<struct<stretch int, guest boolean>>")
    def places(values: pa.Array) -> pa.Array:
        own = _stretch_numbers(values, cuts)
        at = np.searchsorted(used, own)
        first = (own == 0) | (values.fill_null(0).to_numpy(zero_copy_only=False) == first_ids[at])
        ends = np.cumsum(1 + first)
        stretches, guest = np.repeat(own, 1 + first), np.zeros(len(own) + first.sum(), bool)
        guest[ends[first] - 1] = True
        stretches[guest] = hosts[at[first]]
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays([stretches, guest], ["stretch", "guest"]))

    placed = rows.select("id", "text", F.explode(places("id")).alias("at")).select("at.stretch", "at.guest", "id", "text")
    ordered = placed.repartition("stretch").sortWithinPartitions(
        "stretch", "guest", F.col("id").desc_nulls_last(), F.xxhash64("text"))
    return ordered.mapInArrow(
        _compare_neighbours,
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").withColumnRenamed("id", identity)
