"""Near and exact copies of texts and vectors against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import xxhash

from flowstats.llm import embedding_copies, fingerprints, repeated_substrings, simhash
from flowstats.llm.components import connected_components


def components(n: int, links) -> list[int]:
    up = list(range(n))

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        up[high] = low
    return [top(i) for i in range(n)]


def smallest_ids(ids, groups) -> list:
    names = {}
    for identity, group in zip(ids, groups):
        if identity is not None:
            names[group] = min(names.get(group, identity), identity)
    return [names.get(g) for g in groups]


def test_components_of_a_shuffled_chain_and_a_hub(spark):
    order = np.random.default_rng(1).permutation(400).tolist()
    links = [*zip(order, order[1:]), *[(1000, 1001 + i) for i in range(300)], (5000, 5000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(400)} | {i: 1000 for i in range(1000, 1301)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_all_within_two_bits(docs, no_docs, monkeypatch):
    rows = docs.collect()
    prints = [brute_fingerprint(r.text) for r in rows]
    close = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 2]
    names = smallest_ids([r.doc_id for r in rows], components(len(rows), close))
    want = Counter((r.doc_id, f"{p:016x}", n) for r, p, n in zip(rows, prints, names))
    for limit in (4000, 3):  # also with groups cut into slices
        monkeypatch.setattr(simhash, "GROUP_ROWS", limit)
        assert Counter(map(tuple, simhash.with_near_copies(docs).collect())) == want
    assert simhash.with_near_copies(no_docs).count() == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({n for n in names if n is not None})


def test_fingerprints_near_each_other_are_found_at_every_bit(spark):
    base = 0x0123456789ABCDEF
    prints = [base, *[base ^ 1 << i ^ 1 << (i * 7 + 3) % 64 for i in range(64)]]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in {*prints}]
    found = simhash.fingerprint_components(spark.createDataFrame(signed, "fingerprint bigint"), 2).collect()
    assert len(found) == len(signed) and len({r.component for r in found}) == 1


def brute_repeats(rows, length: int) -> Counter:
    data = [(r.text or "").encode() for r in rows]
    strings = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if strings[d[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        want[r.doc_id, len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    return want


def test_repeated_strings_are_removed(docs, no_docs):
    short = docs.where("coalesce(length(text), 0) < 5000")
    for length in (400, 60):
        found = repeated_substrings.without_repeats(short, length)
        assert Counter(map(tuple, found.collect())) == brute_repeats(short.collect(), length)
    assert repeated_substrings.without_repeats(no_docs).count() == 0


def test_passages_shared_by_chains_of_texts_are_removed(spark, monkeypatch):
    monkeypatch.setattr(repeated_substrings, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(repeated_substrings, "BUCKET_SUFFIXES", 500)
    rng = np.random.default_rng(5)
    pool = "".join(map(chr, rng.integers(97, 123, 3_000)))
    texts = []
    for i in range(60):  # stretches of one text, overlapping at any offset, between letters of their own
        cuts = [(a, a + n) for a, n in zip(rng.integers(0, 2_900, 3), rng.integers(30, 900, 3))]
        texts.append("".join("".join(map(chr, rng.integers(65, 91, 40))) + pool[a:b] for a, b in cuts))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for length in (400, 90):
        found = repeated_substrings.without_repeats(table, length)
        assert Counter(map(tuple, found.collect())) == brute_repeats(table.collect(), length)


def test_difference_covers_have_every_difference():
    for r in range(5):
        period, cover = repeated_substrings.difference_cover(r)
        assert {int(d) % period for d in (cover[:, None] - cover).ravel()} == set(range(period))


def test_embedding_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(size=16) * 0.28).tolist() for c in centres for _ in range(12)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [rows[3], (200, vectors[3], 1), (201, None, 1), (202, [0.0] * 16, 1), (203, [float("nan")] * 16, 1),
             (204, [None] + [1.0] * 15, 1), (205, vectors[3], None), (206, [], 0), (None, vectors[3], 1)]
    # Vectors of other lengths, also one of its own, are compared among themselves.
    rows += [(300 + i, (v[:4] if i % 2 else v[:9]), 1) for i, v in enumerate(vectors[:20])] + [(400, [1.0], 1), (401, vectors[1][:4], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    rows = table.collect()
    usable = [i for i, r in enumerate(rows) if r.label is not None and r.embedding and any(r.embedding)
              and all(x is not None and math.isfinite(x) for x in r.embedding)]
    units = np.zeros((len(rows), 16))
    for i in usable:
        units[i, :len(rows[i].embedding)] = rows[i].embedding
        units[i] /= np.linalg.norm(units[i])
    alike = [[a.label == b.label and len(a.embedding or []) == len(b.embedding or []) for a in rows] for b in rows]
    near = (units @ units.T >= 0.93) & np.array(alike)
    np.fill_diagonal(near, False)
    assert 50 < near.sum() < 2000
    names = smallest_ids([r.vec_id for r in rows], components(len(rows), zip(*np.nonzero(near))))
    want = Counter((r.vec_id, int(n), c, None if r.vec_id is None else r.vec_id == c)
                   for r, n, c in zip(rows, near.sum(axis=0), names))
    for cell, group in ((4000, 4000), (10, 7)):  # also with many cells, and cells cut into slices
        monkeypatch.setattr(embedding_copies, "CELL_VECTORS", cell)
        monkeypatch.setattr(embedding_copies, "GROUP_ROWS", group)
        assert Counter(map(tuple, embedding_copies.near_copies(table).collect())) == want
    assert embedding_copies.near_copies(table.limit(0)).count() == 0


def test_embeddings_are_compared_in_waves_that_leave_no_shuffle_files(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) + 2).tolist(), 1) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").localCheckpoint()
    want = Counter(map(tuple, embedding_copies.near_copies(table).collect()))
    monkeypatch.setattr(embedding_copies, "CELL_VECTORS", 30)
    monkeypatch.setattr(embedding_copies, "GROUP_ROWS", 40)
    monkeypatch.setattr(embedding_copies, "WAVE_COMPONENTS", 1)
    folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in folder.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    found = embedding_copies.near_copies(table)
    assert not shuffle_files() - before
    assert Counter(map(tuple, found.collect())) == want


def test_fingerprints_can_be_updated_in_any_order():
    one, two = ["first line.\n", "second line.\n", "third"], ["third", "first line.\n"]
    whole = fingerprints.vector_sum(one)
    assert (whole == fingerprints.vector_sum(one[::-1])).all()
    assert (fingerprints.updated(whole, ["second line.\n"], []) == fingerprints.vector_sum(two)).all()
    assert fingerprints.likeness(whole, whole) == 1.0


def test_likeness_of_texts_that_repeat_one_line():
    text, other = "the same short line again\n" * 40_000, "".join(f"line {i} of another text\n" for i in range(20_000))
    n = len(text) // 3
    edited = text[:-n] + other[:n]
    found = fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(edited))
    assert abs(found - 0.92) < 0.02


def test_fingerprints_of_documents_and_their_edits(docs, no_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH_ROWS", 6)
    ordered = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(ordered.collect(), key=lambda r: -r.doc_id)
    found = {r.doc_id: r for r in fingerprints.compare_with_next(ordered).collect()}
    assert len(found) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, n = row.text or "", len(row.text or "") // 3
        edited = text[:len(text) - n] + (after.text or "")[:n]
        got = found[row.doc_id]
        assert got.n_chars == len(text) and got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got.fingerprint == fingerprints.shown(fingerprints.fingerprint(text))
        assert got.edited_fingerprint == fingerprints.shown(fingerprints.fingerprint(edited))
        if len(text) > 500 and text != after.text:
            assert 0.4 < got.near_edited < 0.95 and got.near_next < 0.35
    assert fingerprints.compare_with_next(docs).count() == docs.count()
    assert fingerprints.compare_with_next(no_docs).count() == 0


def test_stretches_of_documents_are_of_like_size(spark):
    ids = spark.range(20_000).selectExpr("cast(pow(id, 2.5) as bigint) as id")
    cuts = fingerprints._cuts(ids, 100)
    sizes = np.bincount(np.searchsorted(cuts, np.array([r.id for r in ids.collect()]), "left"))
    assert 90 <= len(cuts) <= 150 and sizes.max() <= 400
    nameless = spark.createDataFrame([(None, "one. two. three."), (None, "four"), (None, None)], "doc_id bigint, text string")
    assert sorted(r.n_chars for r in fingerprints.compare_with_next(nameless).collect()) == [0, 4, 16]
