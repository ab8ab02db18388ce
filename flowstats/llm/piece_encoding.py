"""SentencePiece encoding and decoding with a byte-pair (merge) model.

The merge procedure of such a model joins the best-scored neighbours again and
again.  Its result is found here without running it over the text:

* an Aho-Corasick automaton finds every vocabulary piece in the text;
* from left to right, the longest piece is taken that is compatible with the
  piece before it; two pieces are compatible if merging their joined text from
  scratch gives the same two pieces;
* where no piece fits, the last one is taken back and a shorter one tried; a
  bit field holds the positions from which no encoding was found, so none is
  tried twice.

An encoding in which all neighbours are compatible is the one that merging
gives, so the ids are exactly those of the sentencepiece library.

No piece joins a letter to a non-letter or runs on into a new word (checked
when the model is loaded), so words are encoded on their own and frequent ones
remembered.
"""

from __future__ import annotations

import codecs
import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm.common import made_once, merge_ranked

SPACE = "▁"
#: Encoded words (and checked neighbours) that a task remembers.
REMEMBERED = 700_000
_LONGEST_REMEMBERED = 64

codecs.register_error("replace-each-byte", lambda e: ("�", e.start + 1))


def load_vocabulary(path: str) -> dict:
    """The pieces, scores and special ids of a model file, as plain values."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    return {
        "pieces": [model.id_to_piece(i) for i in ids],
        "scores": [model.get_score(i) for i in ids],
        "bytes": [i for i in ids if model.is_byte(i)],
        "special": special,
        "unknown": model.unk_id(),
    }


class _Words(dict):
    """Encodes a word when it is first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes texts with one vocabulary; made once in each Python worker."""

    def __init__(self, vocabulary: dict):
        pieces, not_text = vocabulary["pieces"], {*vocabulary["bytes"], *vocabulary["special"]}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in not_text}
        best_first = sorted(self.ids, key=lambda p: -vocabulary["scores"][self.ids[p]])
        self.ranks = {p: i for i, p in enumerate(best_first)}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in vocabulary["bytes"]}
        # A word with the spaces before it, or a run of other characters with theirs.
        numerals = "".join(sorted({c for c in "".join(self.ids) if c.isnumeric() and not c.isdecimal() and not c.isalpha()}))
        self.segments = re.compile(
            rf"{SPACE}*[^\W\d_{numerals}]+|{SPACE}*(?:[^\w{SPACE}]+|[\d_{numerals}]+)+|{SPACE}+"
        )
        crossing = next((p for p in self.ids if not self.segments.fullmatch(p)), None)
        if crossing is not None:
            raise ValueError(f"words can't be encoded one by one with this model: it has the piece {crossing!r}")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.words = _Words(self.encode_word)
        shown = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in vocabulary["special"]:
            shown[i] = " ⁇ ".encode() if i == vocabulary["unknown"] else b""
        for value, i in self.byte_ids.items():
            shown[i] = bytes([value])
        self.shown = pa.array(shown, pa.binary())
        self.starts_word = np.array([p.startswith(SPACE) for p in pieces])

    def compatible(self, left: str, right: str) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            known = self.neighbours[left, right] = merge_ranked(list(left + right), self.ranks) == [x for x in (left, right) if x]
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word, by backtracking over the pieces found in it."""
        if word in self.ids and self.compatible("", word):
            return (self.ids[word],)
        fitting: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            fitting[end - len(piece) + 1].append(piece)
        for found, character in zip(fitting, word):
            if character not in self.ids:
                found.insert(0, character)  # written as its bytes
        taken: list[str] = []
        untried = [len(fitting[0])]
        position, failed = 0, 0
        while position < len(word):
            last = taken[-1] if taken else ""
            choice = untried[-1] - 1
            while choice >= 0:
                piece = fitting[position][choice]
                if not failed >> (position + len(piece)) & 1 and self.fits(last, piece):
                    break
                choice -= 1
            if choice >= 0:
                untried[-1] = choice
                taken.append(piece)
                position += len(piece)
                untried.append(len(fitting[position]) if position < len(word) else 0)
            else:
                failed |= 1 << position
                untried.pop()
                position -= len(taken.pop())
        return tuple(chain.from_iterable(map(self.ids_of, taken)))

    def fits(self, last: str, piece: str) -> bool:
        if piece not in self.ids:
            return True
        return self.compatible("" if last not in self.ids else last, piece)

    def ids_of(self, piece: str) -> tuple[int, ...]:
        if piece in self.ids:
            return (self.ids[piece],)
        return tuple(self.byte_ids[b] for b in piece.encode())

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        words = self.segments.findall(SPACE + text.replace(" ", SPACE))
        return np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32)

    def forget_surplus(self) -> None:
        for memory in (self.words, self.neighbours):
            if len(memory) > REMEMBERED:
                memory.clear()

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        offsets, parts, total = [0], [], 0
        for text in texts:
            ids = self.encode(text.as_py() or "")
            self.forget_surplus()
            total += len(ids)
            parts.append(ids)
            offsets.append(total)
        values = np.concatenate(parts) if parts else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; bytes that are no UTF-8 become U+FFFD each."""
        flat = ids.flatten()
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        shown = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.shown.take(flat))
        joined = pc.binary_join(shown, b"")
        firsts = np.zeros(len(lengths), bool)
        filled = lengths > 0
        firsts[filled] = self.starts_word[flat.to_numpy(zero_copy_only=False)[offsets[:-1][filled]]]
        # The space before the first word was put there by the encoder.
        texts = [raw.as_py()[first:] for raw, first in zip(joined, firsts.astype(int))]
        return pa.array([t.decode("utf-8", "replace-each-byte") for t in texts], pa.string())


def piece_functions(spark: SparkSession, model_path: str):
    """``(encode, decode)``: functions from a text column to ids, and back.

    The model file is read once, where the job is started; its vocabulary (a
    few MB, whatever the corpus) is broadcast.
    """
    shared = spark.sparkContext.broadcast(load_vocabulary(model_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return made_once(shared, PieceEncoder).encode_batch(texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return made_once(shared, PieceEncoder).decode_batch(ids)

    return encode, decode


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text in column ``ids``; a null or empty text has none."""
    encode, _ = piece_functions(docs.sparkSession, model_path)
    return docs.withColumn(ids, encode(F.col(text)))


def decode_documents(docs: DataFrame, model_path: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Add the text of each list of ids in column ``text``; null gives the empty text."""
    _, decode = piece_functions(docs.sparkSession, model_path)
    return docs.withColumn(text, decode(F.col(ids)))


def ids_digest(ids: str) -> Column:
    """SHA-256 of the decimal ids joined by commas, in lowercase hex."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
