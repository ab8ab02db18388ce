"""Jobs over the tables of a folder: each operator applied to its whole table.

Every job takes ``(spark, tables_dir)`` and returns one row for each row of the
table, with digests in place of long texts so that results stay small.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm import (
    embedding_copies, fingerprints, language_id, mixing, piece_encoding, repeated_substrings, secrets, sharding,
    simhash, token_counts, url_filter,
)
from flowstats.llm.common import whole_text
from flowstats.sources.tables import read_table

#: Texts with more tokens than this don't fit the training window.
TOKEN_LIMIT = 512
#: Shards of the documents, and what each takes besides its text, in bytes.
SHARDS = 40
ROW_BYTES = 16


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, tables_dir).select("doc_id", "text")
    encoded = piece_encoding.encode_documents(docs, model).drop("text")
    return piece_encoding.decode_documents(encoded, model).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        piece_encoding.ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the training window."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.octet_length(whole_text()).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_copies_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and its component at two bits or fewer."""
    return simhash.with_near_copies(documents(spark, tables_dir), shingle_words=3, max_bits=2)


#: Listed hosts and path starts, with what to do with their pages.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open secrets of each document by kind with a digest of their spans, and the spans of all secrets."""
    found = secrets.with_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with sources weighing 5, 2, 1 in turn takes of each document."""
    return mixing.mix_documents(documents(spark, tables_dir))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document when strings of 400 bytes that occur elsewhere are removed."""
    return repeated_substrings.without_repeats(documents(spark, tables_dir), length=400)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models learned from the labels of those not held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    models = language_id.fit_models(language_id.training_rows(docs))
    return language_id.with_language(docs.select("doc_id", "text"), models).select(
        "doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.accepted")


def near_copies_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each vector among those of its label at a cosine of 0.93 or more."""
    return embedding_copies.near_copies(read_table(spark, tables_dir, "embeddings"), threshold=0.93)


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and their likeness."""
    return fingerprints.compare_with_next(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document; all shards hold the same mixture of sources and as many rows, give or take one."""
    docs = documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(whole_text()) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(whole_text()).alias("text_crc32"))
    return sharding.with_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
