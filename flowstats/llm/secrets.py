"""Secrets in texts, also inside encoded and compressed parts.

Each text is scanned as it stands.  Then a worklist unwraps it: percent-escapes
and Unicode escapes are decoded over the whole text, one step and all the way
down, and each character of such a layer knows which characters of the original
text it came from.  Runs of base64, also wrapped over lines, are decoded to bytes.
Whatever these hold is unwrapped in turn, decompressed and decoded until nothing
new comes up, and its secrets are given the span of the run.

Decoding makes texts shorter, but decompressing can make them thousands of times
longer.  What is packed is therefore read in overlapping blocks, one at a time,
and packed data that was seen before is skipped, so that cycles end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowstats.llm.common import free_name

KINDS = ("assign", "access", "hex")
_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: Access keys, hexadecimal runs and encoded secrets all stand in long runs without a space.
_LONG_RUN = re.compile(r"(?<!\S)\S{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The rest of a base64 run on the next line, which it fills or ends with padding.
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]++(?:={1,2}|(?=[ \t]*(?:[\r\n]|\Z))))")
#: Bytes of unpacked data that are read at once, and that the next block repeats.
BLOCK = 1 << 22
OVERLAP = 1 << 19
_ESCAPES = (re.compile(r"(?:%[0-9A-Fa-f]{2})+"), re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+"))

_FOUND = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("n_assign", "n_access", "n_hex")],
    *[T.StructField(name, T.StringType()) for name in ("base_spans", "spans")],
])


class Layer(NamedTuple):
    """A text with its escapes decoded; ``starts`` and ``ends`` give each character's span in the original (None: the same place)."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def scan(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of the secrets that stand openly in ``text``, in order."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    for run in _LONG_RUN.finditer(text):
        if "AKIA" in run[0]:
            found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text, *run.span()) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, *run.span())]
    return sorted(found)


def _unescaped(layer: Layer, escapes: re.Pattern) -> Layer | None:
    """The layer with its escapes decoded, if it has any."""
    parts, origins, at = [], [], 0

    def keep(a: int, b: int) -> None:
        places = np.arange(a, b)
        parts.append(layer.text[a:b])
        origins.append((places, places + 1))

    for m in escapes.finditer(layer.text):
        keep(at, m.start())
        if m[0][0] == "%":
            shown = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")
        else:
            shown = re.sub(r"\\[ux]([0-9A-Fa-f]+)", lambda e: chr(int(e[1], 16)), m[0])
            shown = shown.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        # One escape for each character where they match in number, else the whole run.
        width = len(m[0]) // len(shown) if shown and len(m[0]) % len(shown) == 0 else 0
        steps = np.arange(len(shown))
        starts = m.start() + steps * width
        parts.append(shown)
        origins.append((starts, starts + width if width else np.full(len(shown), m.end())))
        at = m.end()
    if not parts:
        return None
    keep(at, len(layer.text))
    starts, ends = (np.concatenate(x).astype(np.int64) for x in zip(*origins))
    if layer.starts is not None:
        starts, ends = layer.starts[starts], layer.ends[ends - 1]
    return Layer("".join(parts), starts, ends)


_HEX_DIGITS = frozenset("0123456789abcdefABCDEF")


def _escape_at_end(letters: list[str]) -> int:
    """Length of the escape that ``letters``, which end in a hexadecimal digit, end in; 0 if there is none."""
    if letters[-3:-2] == ["%"] and letters[-2] in _HEX_DIGITS:
        return 3
    if letters[-4:-2] == ["\\", "x"] and letters[-2] in _HEX_DIGITS:
        return 4
    return 6 if letters[-6:-4] == ["\\", "u"] and _HEX_DIGITS.issuperset(letters[-4:]) else 0


def _all_unescaped(text: str) -> Layer:
    """The text with its escapes decoded, and those that decoding completes, in one pass.

    Every step makes the text shorter, so deep nesting takes no longer than a long text.
    """
    letters, starts, ends = [], [], []
    for i, letter in enumerate(text):
        letters.append(letter)
        starts.append(i)
        ends.append(i + 1)
        while letters[-1] in _HEX_DIGITS and (size := _escape_at_end(letters)):
            code = int("".join(letters[2 - (size == 3) - size:]), 16)
            del letters[-size:], starts[1 - size:], ends[-size:-1]
            letters.append(chr(code + 0xDC00 if size == 3 and code > 127 else code))
    # Escaped bytes beyond ASCII stand as lone surrogates until here; neighbours can be one character.
    layer = Layer("".join(letters), np.array(starts, np.int64), np.array(ends, np.int64))
    parts, first, last, at = [], [], [], 0
    for run in re.finditer("[\ud800-\udfff]+", layer.text):
        if "\udc80" <= min(run[0]) and max(run[0]) <= "\udcff":
            shown = run[0].encode("ascii", "surrogateescape").decode("utf-8", "replace")
        else:
            shown = run[0].encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
        parts += [layer.text[at:run.start()], shown]
        cuts = np.concatenate([np.arange(at, run.start()), np.linspace(run.start(), run.end(), len(shown) + 1).astype(np.int64)])
        first.append(cuts[:-1])
        last.append(cuts[1:] - 1)
        at = run.end()
    if parts:
        rest = np.arange(at, len(layer.text))
        layer = Layer("".join([*parts, layer.text[at:]]), layer.starts[np.concatenate([*first, rest])], layer.ends[np.concatenate([*last, rest])])
    return layer


def layers_of(text: str) -> list[Layer]:
    """The text as it is, with each kind of escape decoded once, and with all of them decoded to the end."""
    layers = [Layer(text)]
    for sign, escapes in zip(("%", "\\"), _ESCAPES):
        if sign in text and (decoded := _unescaped(layers[0], escapes)):
            layers.append(decoded)
    if len(layers) > 1:
        last = layers[-1].text
        if len(layers) > 2 or any(escapes.search(last) for escapes in _ESCAPES):
            layers.append(_all_unescaped(text))
    return layers


def _is_packed(data: bytes) -> bool:
    zlib_header = data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0
    return zlib_header or data[:2] == b"\x1f\x8b" or data[:4] == b"\x28\xb5\x2f\xfd"


def _unpacked(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """What gzip, zlib or Zstandard data holds, as far as it can be read, in blocks."""
    data = next(blocks, b"")
    while _is_packed(data):
        if data[:1] == b"\x28":
            stream, step = zstandard.ZstdDecompressor().decompressobj(), 256  # its output can't be limited, only its input
        else:
            stream, step = zlib.decompressobj(47), BLOCK
        while not stream.eof:
            if not data and not (data := next(blocks, b"")):
                return
            try:
                if step == BLOCK:
                    found, data = stream.decompress(data, BLOCK), b""
                    data = stream.unconsumed_tail
                else:
                    found, data = stream.decompress(data[:step]), data[step:]
            except (zlib.error, zstandard.ZstdError):
                return
            if found:
                yield found
        data = stream.unused_data + data or next(blocks, b"")


def _read(blocks: Iterator[bytes], seen: set[bytes]) -> Iterator[str]:
    """The text of some data, unpacked as often as it is packed, in blocks that overlap."""
    first = next(blocks, b"")
    while _is_packed(first):
        mark = hashlib.blake2b(first, digest_size=16).digest()
        if mark in seen:
            return
        seen.add(mark)
        taken: list[bytes] | None = []

        def tried(rest: Iterator[bytes] = blocks) -> Iterator[bytes]:
            for block in rest:
                if taken is not None:
                    taken.append(block)
                yield block

        inner = _unpacked(chain([first], tried()))
        head = next(inner, b"")
        if not head:  # it only looked packed
            blocks = chain(taken, blocks)
            break
        taken = None
        more = next(inner, b"")
        first, blocks = head, chain([more], inner) if more else iter(())
    kept = b""
    for block in chain([first], blocks):
        data = kept + block
        yield data.decode("utf-8", "replace")
        # The next block starts with a word, or in a very long one at a whole group of base64.
        at = max(len(data) - OVERLAP, 0)
        word = re.compile(rb"\s").search(data, at)
        begins = max(data.rfind(b" ", 0, at), data.rfind(b"\n", 0, at)) + 1
        kept = data[word.end():] if word else data[at - (at - begins) % 4:]


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run; a last character that is too little for a byte is left out."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:-1] if len(body) % 4 == 1 else body
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _encoded(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and bytes of the base64 runs in ``text``.

    Lines of equal length, the last one maybe shorter, can be one wrapped run or
    a run each, so they are given both ways.
    """
    wrapped_to = 0
    for long_run in _LONG_RUN.finditer(text):
        for m in _BASE64.finditer(text, *long_run.span()):
            yield *m.span(), _decoded(m[0])
            if m.start() < wrapped_to:
                continue
            lines, end = [m[0]], m.end()
            while len(lines[-1]) == len(m[0]) and lines[-1][-1] != "=" and (more := _NEXT_LINE.match(text, end)):
                if len(more[1]) > len(m[0]):
                    break
                lines.append(more[1])
                end = more.end()
                if len(more[1]) == len(m[0]):
                    wrapped_to = end
            if len(lines) > 1:
                yield m.start(), end, _decoded("".join(lines))


def _kinds_inside(data: bytes) -> set[int]:
    """Numbers of the kinds of secrets in ``data``, however often it is encoded or compressed."""
    kinds: set[int] = set()
    seen: set[bytes] = set()
    reading = [_read(iter([data]), seen)]
    while reading and len(kinds) < len(KINDS):
        text = next(reading[-1], None)
        if text is None:
            reading.pop()
            continue
        if len(text) > OVERLAP:  # long unpacked texts often repeat themselves
            mark = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()
            if mark in seen:
                continue
            seen.add(mark)
        layers = [layer.text for layer in layers_of(text)]
        kinds.update(kind for layer in layers for _, kind, _ in scan(layer))
        runs = {inner for layer in layers for _, _, inner in _encoded(layer)}
        reading += [_read(iter([inner]), seen) for inner in runs]
    return kinds


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The open secrets of a text, and all secrets, each as ``(start, number of the kind, end)`` in order."""
    base = scan(text)
    found = set(base)
    inside: dict[bytes, set[int]] = {}
    for layer in layers_of(text):
        for start, kind, end in base if layer.starts is None else scan(layer.text):
            start, end = layer.span(start, end)
            found.add((start, kind, end))
        for start, end, data in _encoded(layer.text):
            if data not in inside:
                inside[data] = _kinds_inside(data)
            if inside[data]:
                start, end = layer.span(start, end)
                found.update((start, kind, end) for kind in inside[data])
    return base, sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@F.arrow_udf(_FOUND)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Of each text (null: empty): open secrets by kind, their spans, and the spans of all secrets.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by
    start and kind and joined by commas.
    """
    rows = []
    for text in texts:
        base, every = find_secrets(text.as_py() or "")
        kinds = [kind for _, kind, _ in base]
        rows.append((*map(kinds.count, range(3)), _listed(base), _listed(every)))
    types = [*[pa.int64()] * 3, *[pa.string()] * 2]
    return pa.StructArray.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], _FOUND.names)


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Each text with its secrets, open or encoded, replaced by ``[secret]``; a null text stays null."""
    results = []
    for value in texts:
        text = value.as_py()
        if text:
            parts, at = [], 0
            for start, _, end in find_secrets(text)[1]:
                if end > at:
                    if start >= at:
                        parts += [text[at:start], "[secret]"]
                    at = end
            text = "".join([*parts, text[at:]])
        results.append(text)
    return pa.array(results, pa.string())


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :func:`secret_spans` to ``docs``, in place of columns with the same names."""
    found = free_name(docs.columns, "found")
    return docs.withColumn(found, secret_spans(F.col(text))).select(
        *[c for c in docs.columns if c.lower() not in _FOUND.names], f"{found}.*")


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced."""
    return docs.withColumn(text, redacted(F.col(text)))
