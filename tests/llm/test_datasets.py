"""Shards and manifests of whole datasets."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowstats.llm import manifest, sharding


def test_shards_hold_equal_rows_and_equal_mixtures(spark):
    sources = ["hot"] * 400 + ["b"] * 90 + [None] * 50 + [f"rare{i}" for i in range(60)]
    rows = spark.createDataFrame([(i, s, i % 5, "x") for i, s in enumerate(sources)], "doc_id bigint, source string, slot int, draw string")
    got = sharding.with_shards(rows, 7, seed=3).collect()
    assert sorted(r.doc_id for r in got) == list(range(600)) and got[0].draw == "x"
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    assert set(by_shard) == set(range(7))
    for shard in by_shard.values():
        assert len(shard) in (85, 86) and sorted(r.slot for r in shard) == list(range(len(shard)))
        mixture = Counter(r.source for r in shard)
        assert abs(mixture["hot"] - 400 / 7) < 3 and abs(mixture["b"] - 90 / 7) < 3 and abs(mixture[None] - 50 / 7) < 3
        assert 3 <= sum(n for s, n in mixture.items() if s and s.startswith("rare")) <= 15
    again = sharding.with_shards(rows.repartition(3, "slot"), 7, seed=3)
    assert {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in got}
    assert {(r.doc_id, r.shard) for r in sharding.with_shards(rows, 7, seed=4).collect()} != {(r.doc_id, r.shard) for r in got}


def test_shards_of_few_odd_or_no_rows(docs, no_docs):
    assert sharding.with_shards(no_docs, 40).columns == [*docs.columns, "shard", "slot"]
    assert sharding.with_shards(no_docs, 40).count() == 0
    got = sharding.with_shards(docs, 1000).collect()
    assert len(got) == docs.count() == len({r.shard for r in got}) and {r.slot for r in got} == {0}


def test_written_shards_read_back_in_order(spark, docs, tmp_path):
    sharded = sharding.with_shards(docs, 4)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(4):
        read = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}"))
        assert [r.slot for r in read.collect()] == list(range(read.count()))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the digests before and after it, level by level."""
    proofs, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + fanout, len(leaves))) for i in range(0, len(leaves), fanout)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(([leaves[k] for k in run if k < i], [leaves[k] for k in run if k > i]))
        leaves, below = [hashed(*[leaves[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_trees_built_in_memory(spark, fanout):
    groups = ["en"] * 23 + ["de"] * 8 + [None] * 3 + ["é", "z", "en"]
    rows = [(97 * i % 101, g, None if i % 5 == 0 else "text é" * i) for i, g in enumerate(groups)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    now = table.withColumn("now", F.when(F.col("doc_id") % 4 == 0, "other").otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verified(now, ["doc_id", "text"], ["doc_id", "now"], fanout=fanout).withColumn(
        "digest", manifest.proof_digest(F.col("proof"))).collect()}
    assert len(got) == len(rows)

    def leaf(identity, text):
        return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (identity, text)])

    by_group = defaultdict(list)
    for identity, group, text in sorted(rows):
        by_group[group].append((identity, leaf(identity, text)))
    order = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree_of([d for _, d in by_group[g]], fanout) for g in order]
    root, upper = tree_of([t[0] for t in trees], fanout)
    for group, (subroot, proofs), above in zip(order, trees, upper):
        for (identity, digest), proof in zip(by_group[group], proofs):
            row = got[identity]
            assert (row.leaf, row.subroot, row.root) == (digest, subroot, root)
            assert row.digest == hashed(*[d for before, after in proof + above for d in before + after])
            assert row.verified == (identity % 4 != 0 or row.leaf == leaf(identity, "other"))
            assert row.verified == (row.folded_root == root)


def test_manifest_of_odd_or_no_rows(docs, no_docs):
    columns = ["doc_id", "text", "size"]
    got = manifest.verified(docs, columns, columns, group="source").collect()
    assert len(got) == docs.count() and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.verified(no_docs, columns, columns, group="source").count() == 0
    alone = manifest.verified(docs.where("doc_id = 3"), columns, columns, group="source").first()
    assert alone.root == alone.subroot == alone.leaf and alone.proof == []
