"""From raw documents to token ids for training, in five stages.

Each stage works on what the one before it kept and is written as Parquet, so a
failure costs one stage at most.  Tables that a stage needed on the way are removed
once it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm import language_id, mixing, piece_encoding, secrets, simhash
from flowstats.llm.queries import documents, tokenizer_file
from flowstats.sources.sinks import new_state_path, temporary_state


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    return language_id.in_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new text."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_encoding.encode_documents(docs.select("doc_id", "lang", "source", "text"), model)
    return piece_encoding.decode_documents(encoded, model).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
        F.col("decoded_text").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_state_path(spark, name.lower().replace(" ", "-"))
        with temporary_state(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
