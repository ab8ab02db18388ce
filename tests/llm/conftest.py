"""Small made-up documents with odd rows: nulls, empty and long texts, repeated rows, clashing columns."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ["ba", "den", "ri", "sol", "um", "tek", "ala", "mor", "ix", "é"]


def made_up_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    plain = [made_up_text(i, 5 + 7 * i) for i in range(30)]
    long_one = made_up_text(99, 20_000)
    near = plain[20].replace("ba", "Ba", 1)
    shared = plain[25] + "\n" + plain[29][200:900] + "\n" + plain[3]
    return [*plain, plain[7], plain[25], plain[25], near, shared, long_one, "", "", None, " \t\n", "x", "語 中 ￿ \U0001f600 \x00"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "abc"[i % 3] if i % 7 else None, 1, "own") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[4], "a", 1, "own")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, spans string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
