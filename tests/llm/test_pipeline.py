"""The jobs over whole tables, and the corpus pipeline, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from flowstats.llm import queries
from flowstats.llm.common import stored
from flowstats.sources import sinks

LANGUAGES = ["en", "fr", None]
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    """Documents in two made-up languages, one in a third of all rows, with repeated, null, empty and long texts."""
    folder = str(tmp_path_factory.mktemp("tables"))
    odd = docs.select("doc_id", "text", F.when(F.col("doc_id") % 3 == 0, "en").when(F.col("doc_id") % 3 == 1, "fr").alias("lang"), "source",
                      F.length("text").cast("bigint").alias("n_chars"), F.lit(1).alias("copies"), F.lit("x").alias("language"))
    again = odd.where("doc_id = 5").withColumn("text", F.concat(F.lit("other words of the same number. "), "text"))
    odd.unionByName(again).write.parquet(f"{folder}/documents.parquet")
    hosts = ["http://a.net", "ftp://x.example.net/en/1", "http://EXAMPLE.com/de/?q", "x", None, "http://b.org/fr/#x", "http://b.org?/fr/", "http://net/",
             "://example.com/de/", "http://example.net/e", "http://myexample.com/de/x"]
    spark.createDataFrame([(i, u, "h") for i, u in enumerate(hosts)], "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def kept_tables(spark) -> int:
    root = f"{sinks.shared_state_dir(spark)}/flowstats"
    return sum(len(sinks.names_in(spark, f"{root}/{purpose}")) for purpose in sinks.names_in(spark, root))


def test_pipeline_on_odd_documents(spark, tables, docs, monkeypatch):
    kept = spark.read.parquet(f"{tables}/documents.parquet")
    before = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, tables), "test-stage")
        assert kept.columns == before, name
        if name == "SimHash near-dedup":
            rows = kept.where("doc_id is not null")
            assert rows.count() == rows.select("doc_id", "text").distinct().count()
            assert rows.where("doc_id = 5").count() == 2  # one number, but two different documents
    tables_before = kept_tables(spark)
    result = corpus_pipeline.run(spark, tables)
    assert kept_tables(spark) == tables_before + len(corpus_pipeline.STAGES)
    assert result.count() == kept.count() > 20 and result.where("not round_trip").count() <= result.count()


def test_pipeline_on_empty_and_unlabelled_documents(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, rows in (("empty", docs.limit(0)), ("unlabelled", docs.withColumn("lang", F.lit(None).cast("string")))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        assert corpus_pipeline.run(spark, str(tmp_path / name)).count() == 0


def test_digests_of_pieces(spark, tables, tokenizers_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers_dir}/piece_bpe_32k.model")
    want = Counter()
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = model.encode(row.text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        want[row.doc_id, len(ids), *digests] += 1
    assert Counter(map(tuple, queries.piece_encoded_documents(spark, tables).collect())) == want


def test_limit_of_tokens_and_sizes_of_shards(spark, tables):
    texts = Counter((r.doc_id, len((r.text or "").encode())) for r in spark.read.parquet(f"{tables}/documents.parquet").collect())
    counted = queries.document_token_counts(spark, tables).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in counted) == texts
    assert all(r.over_limit == (r.n_tokens > 512) for r in counted) and len({r.over_limit for r in counted}) == 2
    shards = queries.document_shards(spark, tables).collect()
    assert Counter((r.doc_id, r["size"] - 16) for r in shards) == texts
    assert {r.text_crc32 for r in shards if r.doc_id == 10} == {zlib.crc32(r.text.encode()) for r in spark.read.parquet(
        f"{tables}/documents.parquet").where("doc_id = 10").collect()}


def test_urls_are_judged_as_a_plain_search_does(spark, tables):
    for row in queries.judged_urls(spark, tables).collect():
        url = spark.read.parquet(f"{tables}/pages.parquet").where(F.col("page_id") == row.page_id).first().url
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        ends = [i for i in map(rest.find, "/?#") if i >= 0]
        host = rest[:min(ends, default=len(rest))].lower()
        path = rest[len(host):].split("?")[0].split("#")[0]
        fitting = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fitting, key=len, default=None)
        assert tuple(row)[1:] == (host, path, rule, RULES.get(rule, "allow"))
