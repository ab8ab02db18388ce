"""Encoding, decoding and counting against the tokenizers' own libraries."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from flowstats.llm import piece_encoding, token_counts

LETTERS = [*"aabcdeenst  ▁\n\t\r\x1c\x85\xa0éüß²Ⅷ中你0123.,!|'\"()-_<>\U0001f600\x00", "'s", "'ll", "<|endoftext|>", "the", " of"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(LETTERS, k=rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def piece_path(tokenizers_dir):
    return f"{tokenizers_dir}/piece_bpe_32k.model"


def test_pieces_equal_the_library(piece_path):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    encoder = piece_encoding.PieceEncoder(piece_encoding.load_vocabulary(piece_path))
    for text in random_texts(4000):
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_decoding_equals_the_library(piece_path):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    encoder = piece_encoding.PieceEncoder(piece_encoding.load_vocabulary(piece_path))
    rng = random.Random(6)
    ids = [[rng.randrange(3, rng.choice([259, 32000])) for _ in range(rng.randrange(9))] for _ in range(3000)]
    assert encoder.decode_batch(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in ids]


def test_documents_round_trip(docs, no_docs, piece_path):
    decoded = piece_encoding.decode_documents(piece_encoding.encode_documents(docs, piece_path), piece_path)
    assert decoded.where("coalesce(text, '') <> decoded_text").count() == 0
    assert piece_encoding.encode_documents(no_docs, piece_path).count() == 0


def test_counts_equal_the_library_for_any_chunks(tokenizers_dir, monkeypatch):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    transducer = token_counts.CountingTransducer(token_counts.load_merges(path))
    for i, text in enumerate(random_texts(4000)):
        monkeypatch.setattr(token_counts, "CHUNK", (1, 3, 7, 1 << 18)[i % 4])
        assert transducer.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_long_words_equal_the_library(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    transducer = token_counts.CountingTransducer(token_counts.load_merges(path))
    rng = random.Random(7)
    words = ["".join(rng.choices("aaeinrstTHEé中", k=rng.choice([101, 150, 3000]))) for _ in range(200)]
    for word in [*words, "a" * 100_000, "the" * 50_000]:
        assert transducer.count(word) == len(library.encode(word, add_special_tokens=False).ids), word[:99]


def test_words_of_the_vocabulary_are_compiled_before_any_text(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    compiled = token_counts.load_merges(path)["transitions"]
    assert len(compiled) > 40_000 and compiled[" the"] == 1
    for word in random.Random(1).sample(sorted(compiled), 2000):
        assert compiled[word] == len(library.encode(word, add_special_tokens=False).ids), word


@pytest.mark.parametrize("chunk", [1 << 18, 50])
def test_counts_of_documents(docs, no_docs, tokenizers_dir, monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)  # chunks of long texts are read by different tasks
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    docs = docs.selectExpr("*", "7 as at", "8 as n_tokens")
    counted = token_counts.with_token_counts(docs, path)
    rows = counted.collect()
    assert counted.columns == docs.columns and sorted(map(str, (r.text for r in rows))) == sorted(map(str, (r.text for r in docs.collect())))
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows)
    assert token_counts.with_token_counts(no_docs, path).count() == 0
