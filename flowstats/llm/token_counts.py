"""Token counts of whole texts with a compiled finite-state tokenizer.

A byte-level byte-pair tokenizer cuts a text into words and merges each word on
its own.  Seen as a transducer, it is in the same state between any two words, and
a transition reads a whole word and emits as many tokens as merging leaves of it.
The transitions of all words in the vocabulary are compiled before any text is
read; those of other words are added when they first come up.

Long texts are cut into chunks that any task may read.  What stands before a chunk
is unknown there, so a chunk becomes a map from the state before it to the state
after it: the text up to the first place where a word surely ends, the tokens from
there to the last such place, and the text after it.  Neighbouring maps are
composed in pairs, then pairs of pairs, until one is left for the text.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import free_name, made_once, merge_ranked, stored

#: White space as the tokenizer defines it (Unicode's White_Space property).
_WHITE = r"\t-\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
#: How a byte-level tokenizer cuts a text into words.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _WHITE + r"\p{L}\p{N}]+"
    r"|[" + _WHITE + r"]+(?![^" + _WHITE + r"])|[" + _WHITE + r"]+"
)
#: A place where a word has surely ended, whatever stands around it.
_SURE_END = regex.compile(r"(?<=[^" + _WHITE + r"])(?=[" + _WHITE + r"])")
#: Characters of a text that are read at once.
CHUNK = 1 << 18
#: Transitions that a task keeps compiled.
COMPILED = 1_000_000
_LONGEST_COMPILED = 64


class ChunkMap(NamedTuple):
    """What a chunk does to the machine: ``emitted`` is None if no word surely ends in it."""

    head: str
    emitted: int | None
    tail: str


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def load_merges(path: str) -> dict:
    """Merge ranks and special strings of a ``tokenizer.json`` with a byte-level model."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
    if before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError(f"{path} cuts words in a way that is not supported")
    added = spec.get("added_tokens", [])
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or regex.search(f"[{_WHITE}]", t["content"]) for t in added):
        raise ValueError(f"{path} has special strings that take in the text around them")
    pairs = (m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"])
    merges = {"ranks": {pair: i for i, pair in enumerate(pairs)}, "special": [t["content"] for t in added], "transitions": {}}
    transducer, of_letter = CountingTransducer(merges), {letter: b for b, letter in byte_alphabet().items()}
    for entry in spec["model"]["vocab"]:
        word = bytes(map(of_letter.__getitem__, entry)).decode("utf-8", "ignore") if of_letter.keys() >= set(entry) else ""
        if word and _WORD.fullmatch(word):
            transducer.compile_transition(word)
    return merges | {"transitions": transducer.transitions}


class CountingTransducer:
    """Counts the tokens of texts; made once in each Python worker."""

    def __init__(self, merges: dict):
        self.ranks = merges["ranks"]
        longest_first = sorted(merges["special"], key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.alphabet = byte_alphabet()
        self.compiled: dict[str, int] = merges["transitions"]
        self.transitions = dict(self.compiled)

    def compile_transition(self, word: str) -> int:
        """The number of tokens that merging leaves of one word."""
        parts = [self.alphabet[b] for b in word.encode("utf-8")]
        parts = merge_ranked(parts, self.ranks, " ")
        if len(word) <= _LONGEST_COMPILED:
            self.transitions[word] = len(parts)
        return len(parts)

    def emitted(self, text: str) -> int:
        """Tokens emitted on ``text``, read from between two words to between two words."""
        sections = [text]
        total = 0
        if self.special and self.special.search(text):
            sections = self.special.split(text)
            total = len(sections) - 1
        known = self.transitions
        for section in sections:
            for word in _WORD.findall(section):
                tokens = known.get(word)
                total += self.compile_transition(word) if tokens is None else tokens
        if len(known) > COMPILED:
            self.transitions = dict(self.compiled)
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _SURE_END.search(chunk)
        if first is None:
            return ChunkMap(chunk, None, "")
        last, at = first.start(), len(chunk)
        while at > last:  # the last sure end, searched for backwards
            at = max(last, at - 256)
            last = max((m.start() for m in _SURE_END.finditer(chunk, at)), default=last)
        return ChunkMap(chunk[:first.start()], self.emitted(chunk[first.start():last]), chunk[last:])

    def compose(self, one: ChunkMap, two: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read one after the other."""
        if one.emitted is None:
            return ChunkMap(one.head + two.head, two.emitted, two.tail)
        between = one.tail + two.head
        if two.emitted is None:
            return ChunkMap(one.head, one.emitted, between)
        return ChunkMap(one.head, one.emitted + self.emitted(between) + two.emitted, two.tail)

    def count(self, text: str) -> int:
        """The tokens of a whole text."""
        if len(text) <= CHUNK:
            return self.emitted(text)
        return self.total([self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)])

    def total(self, maps: list[ChunkMap]) -> int:
        """The tokens of a whole text from the maps of its chunks."""
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs):]
        whole = maps[0]
        if whole.emitted is None:
            return self.emitted(whole.head)
        return self.emitted(whole.head) + whole.emitted + self.emitted(whole.tail)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null text has none.

    No begin, end or padding tokens are counted.  A special string inside a text
    counts as one token, as the tokenizer's own library reads it.  A column called
    ``n_tokens`` is replaced.  The tokenizer file is read once, where the job is
    started; its merges (a few MB, whatever the corpus) are broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_merges(tokenizer_path))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        count_text = made_once(shared, CountingTransducer).count
        return pa.array([count_text(t.as_py() or "") for t in texts], pa.int64())

    @F.arrow_udf("struct<head: string, emitted: bigint, tail: string>")
    def chunk_map(chunks: pa.Array) -> pa.Array:
        maps = [made_once(shared, CountingTransducer).chunk_map(c.as_py()) for c in chunks]
        return pa.array([m._asdict() for m in maps], pa.struct([("head", pa.string()), ("emitted", pa.int64()), ("tail", pa.string())]))

    @F.arrow_udf("bigint")
    def total(texts: pa.Array) -> pa.Array:
        return pa.array([made_once(shared, CountingTransducer).total([ChunkMap(**m) for m in maps.as_py()]) for maps in texts], pa.int64())

    row, at, chunk = (free_name(docs.columns, name) for name in ("text_row", "at", "chunk"))
    is_long = F.coalesce(F.length(text) > CHUNK, F.lit(False))
    counted = docs.where(~is_long).withColumn(n_tokens, count(F.col(text)))
    long_texts = stored(docs.where(is_long).withColumn(row, F.monotonically_increasing_id()), "long-texts")
    if long_texts.isEmpty():
        return counted
    starts = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / CHUNK))
    chunks = long_texts.select(row, text, F.explode(starts).alias(at)).select(
        row, at, F.substring(F.col(text), F.col(at) * CHUNK + 1, F.lit(CHUNK)).alias(chunk))
    maps = chunks.repartition(row, at).select(row, F.struct(F.col(at).alias("at"), chunk_map(chunk).alias("map")).alias("part"))
    totals = maps.groupBy(row).agg(F.array_sort(F.collect_list("part"))["map"].alias("maps")).select(row, total("maps").alias("_tokens"))
    whole = long_texts.drop(n_tokens).join(totals, row).withColumnRenamed("_tokens", n_tokens)
    return counted.unionByName(whole.drop(row))
