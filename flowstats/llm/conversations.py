"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong side.

A repaired conversation is empty, or an optional system message and then pairs of
a user's and an assistant's turn.  Turns are kept, given another role, deleted or
inserted at a price each, and the cheapest repair is wanted.

Its price follows from going over the turns from last to first with a vector of
costs, one for each role that the last kept turn can have had.  Long
conversations are cut into chunks that all start at once, from a guessed vector.
Only differences within a vector matter for the choice of edits, so a chunk is
right as soon as its guess differs from the vector that really arrives by a
constant; other chunks are gone over again, only as far back as the vectors
still differ, until nothing changes.  With these costs in place, edits are read
off from first to last in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowstats.llm.common import numbered, stored

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  #: prices; a turn that is cut off costs extra unless deleted
CHUNK = 20_000  #: turns of a conversation that one step goes over

#: The role of the last turn so far: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NONE: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # whose turn it is
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: A turn as one character: its role's initial (``-`` for any other role), in upper case if cut off, or ``x`` if it has to go.
SYMBOLS = "suaSUA-+x"


def _edits_of(symbol: str, last: int) -> list[tuple[str, int, int]]:
    """``(edit, price, last role after it)`` of what can be done with a turn; ``Delete`` sorts first."""
    found = [("D", DELETE, last)]
    if symbol != "x":
        extra = CUT_OFF if symbol in "SUA+" else 0
        role = symbol.lower()
        if role == _NEXT[last] or (role == "s" and last == NONE):
            found.append(("K", extra, _AFTER[role]))
        found.append(("R", RELABEL + extra, _AFTER[_NEXT[last]]))
    return found


def _with_insertions(costs: list[float]) -> tuple[int, ...]:
    """Costs from each last role on, if turns can also be inserted first."""
    for _ in range(2):
        costs = [min(costs[last], INSERT + costs[_AFTER[_NEXT[last]]]) for last in range(4)]
    return tuple(costs)


def _tables() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]]]:
    """All cost vectors, less their minimum, that can come up, and for each of them and each symbol the next one and the constant."""
    end = _with_insertions([0, float("inf"), float("inf"), 0])
    vectors, steps, constants = [end], [], []
    for vector in vectors:  # grows
        steps.append([])
        constants.append([])
        for symbol in SYMBOLS:
            before = _with_insertions([min(price + vector[after] for _, price, after in _edits_of(symbol, last)) for last in range(4)])
            least = min(before)
            before = tuple(c - least for c in before)
            if before not in vectors:
                vectors.append(before)
            steps[-1].append(vectors.index(before))
            constants[-1].append(least)
    return vectors, steps, constants


VECTORS, _STEPS, _CONSTANTS = _tables()


def _choices() -> dict[tuple[int, int, int], tuple[str, int, int]]:
    """For the vector behind a turn, its symbol and the last role: the cheapest edits, least in ASCII, their price and the role then.

    The role that an edit gives follows it in lower case.
    """
    found = {}
    for v, vector in enumerate(VECTORS):
        for s, symbol in enumerate(SYMBOLS):
            here = [c + _CONSTANTS[v][s] for c in VECTORS[_STEPS[v][s]]]
            for start in range(4):
                edits, last = "", start
                while edits[-2:-1] == "I" or not edits:
                    options = [(edit, after, price + vector[after]) for edit, price, after in _edits_of(symbol, last)]
                    options.append(("I", _AFTER[_NEXT[last]], INSERT + here[_AFTER[_NEXT[last]]]))
                    edit, after = min((edit, after) for edit, after, cost in options if cost == here[last])
                    edits += edit + (_NEXT[last] if edit in "IR" else "")
                    last = after
                found[v, s, start] = edits, here[start] - vector[last], last
    return found


_CHOICES = _choices()
_AT_END = {NONE: "", SYSTEM: "IuIa", USER: "Ia", ASSISTANT: ""}


def costs_back(turns: str, arriving: int, known: bytes | None = None) -> bytes:
    """The number of the cost vector before each turn and, last, the ``arriving`` one behind them all.

    With the numbers ``known`` from another arriving vector, the turns are gone
    over only until both agree.
    """
    found = bytearray(known or bytes(len(turns) + 1))
    found[-1] = vector = arriving
    for i in range(len(turns) - 1, -1, -1):
        vector = _STEPS[vector][SYMBOLS.index(turns[i])]
        if known and known[i] == vector:
            break
        found[i] = vector
    return bytes(found)


def edits_on(turns: str, vectors: bytes, last: int) -> tuple[list[str], int, int]:
    """The edits for each turn, insertions before it included, their price and the last role then."""
    found, total = [], 0
    for symbol, vector in zip(turns, vectors[1:]):
        edits, price, last = _CHOICES[vector, SYMBOLS.index(symbol), last]
        found.append(edits)
        total += price
    return found, total, last


def _settled(chunks: DataFrame, towards: int, sweep: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """Sweep chunks from the guess in ``arriving``, then again those that another value arrives at, until none is left.

    ``sweep`` sets ``leaving``, which arrives at the chunk ``towards`` further on.
    """
    swept = stored(sweep(chunks), purpose)
    alone, joined = swept.where("chunks = 1"), swept.where("chunks > 1")
    while True:
        sent = joined.select(
            F.col("key").alias("_key"), (F.col("chunk") + towards).alias("_to"), F.col("leaving").alias("_sent"))
        met = joined.join(sent, (F.col("key") == F.col("_key")) & (F.col("chunk") == F.col("_to")), "left")
        wrong = F.coalesce(F.col("_sent") != F.col("arriving"), F.lit(False))
        if met.where(wrong).isEmpty():
            return alone.unionByName(joined)
        again = sweep(met.where(wrong).withColumn("arriving", F.col("_sent")).select(*joined.columns))
        joined = stored(met.where(~wrong).select(*joined.columns).unionByName(again), purpose)


@F.arrow_udf(T.BinaryType())
def _costs_back(turns: pa.Array, arriving: pa.Array, known: pa.Array) -> pa.Array:
    return pa.array([costs_back(*x) for x in zip(turns.to_pylist(), arriving.to_pylist(), known.to_pylist())], pa.binary())


@F.arrow_udf(T.StructType([
    T.StructField("edits", T.ArrayType(T.StringType())), T.StructField("cost", T.LongType()), T.StructField("last", T.IntegerType())]))
def _edits_on(turns: pa.Array, vectors: pa.Array, last: pa.Array) -> pa.Array:
    found = [edits_on(*x) for x in zip(turns.to_pylist(), vectors.to_pylist(), last.to_pylist())]
    kinds = (pa.list_(pa.string()), pa.int64(), pa.int32())
    return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["edits", "cost", "last"])


def _key(conversation: str) -> Column:
    """A null conversation is one like any other, so conversations are known by a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit(""))


def with_faults(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns of each conversation in order, with what is wrong with each.

    Returns ``key`` (of the conversation), ``position`` from 0, ``turn``,
    ``role``, ``text`` and ``fault``: ``blank`` without visible characters,
    ``duplicate`` if role and text came before, ``truncated`` if the last visible
    character is none of ``.!?``, and else null.  Turns are ordered by number,
    null first, then by role and text; null roles and texts are read as a space.
    """
    rows = stored(turns.select(
        _key(conversation).alias("key"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")), "conversation-turns")
    ordered = numbered(rows, ["key"], ["turn", "role", "text"], "conversation-order")
    seen = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    firsts = ordered.groupBy("key", seen.alias("_seen")).agg(F.min("position").alias("position")).select(
        "key", "position", F.lit(True).alias("_first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return stored(ordered.join(firsts, ["key", "position"], "left").select(
        "key", "position", "group_rows", "turn", "role", "text", fault.alias("fault")), "conversation-faults")


def find_edits(faulty: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits of the conversations of :func:`with_faults`, one row for each chunk of turns.

    Returns ``key``, ``chunk``, ``roles`` (the initials, ``-`` for others),
    ``cost`` and ``edits``, a text for each turn in the order of steps: ``D`` deletes the turn,
    ``K`` keeps it, ``Ru`` and ``Ra`` give it to the user or the assistant, ``Iu``
    and ``Ia`` insert an empty one.  Of equally cheap repairs, the one whose
    capitals are least in ASCII is taken.
    """
    first = F.substring("role", 1, 1)
    initial = F.when(first.isin("s", "u", "a"), first)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.coalesce(F.upper(initial), F.lit("+"))).otherwise(F.coalesce(initial, F.lit("-")))
    listed = F.array_sort(F.collect_list(F.struct("position", symbol.alias("symbol"), F.coalesce(initial, F.lit("-")).alias("role"))))
    chunks = faulty.groupBy("key", F.floor(F.col("position") / chunk).alias("chunk")).agg(
        listed.alias("listed"), F.ceil(F.first("group_rows") / chunk).alias("chunks")).select(
        "key", "chunk", "chunks", F.array_join("listed.symbol", "").alias("turns"), F.array_join("listed.role", "").alias("roles"))

    def back(rows: DataFrame) -> DataFrame:
        return rows.withColumn("vectors", _costs_back("turns", "arriving", "vectors")).withColumn(
            "leaving", F.conv(F.hex(F.substring("vectors", 1, 1)), 16, 10).cast("int"))

    def forth(rows: DataFrame) -> DataFrame:
        return rows.withColumn("found", _edits_on("turns", "vectors", "arriving")).withColumn("leaving", F.col("found.last"))

    # The vector behind the last turn of all is number 0, and any other chunk starts from it as a guess.
    costed = _settled(chunks.withColumns({"arriving": F.lit(0), "vectors": F.lit(None).cast("binary")}), -1, back, "conversation-costs")
    start = F.when(F.col("chunk") == 0, NONE).otherwise(ASSISTANT)
    traced = _settled(costed.withColumn("arriving", start), 1, forth, "conversation-edits")
    ends = F.col("chunk") == F.col("chunks") - 1
    inserted = F.when(ends, F.element_at(F.create_map(*[F.lit(x) for pair in _AT_END.items() for x in pair]), F.col("leaving"))).otherwise("")
    edits = F.col("found.edits")
    closed = F.concat(F.slice(edits, 1, F.length("turns") - 1), F.array(F.concat(F.element_at(edits, -1), inserted)))
    return traced.select(
        "key", "chunk", "roles", (F.col("found.cost") + F.lit(INSERT) * F.regexp_count(inserted, F.lit("I"))).alias("cost"), closed.alias("edits"))


def repaired(faulty: DataFrame, edits: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The turns of the repaired conversations: ``key``, ``position``, ``step``, ``role`` and ``text``.

    They are ordered by ``position``, that of the turn they come from or are
    inserted at, and ``step``.
    """
    of_turn = edits.select("key", F.posexplode("edits").alias("_at", "_edits"), "chunk").select(
        "key", (F.col("chunk") * chunk + F.col("_at")).alias("position"), "_edits")
    steps = F.regexp_extract_all("_edits", F.lit("[IKR][ua]?"), F.lit(0))
    named = F.when(F.endswith("_step", F.lit("u")), "user").when(F.endswith("_step", F.lit("a")), "assistant").otherwise(F.col("role"))
    return faulty.join(of_turn, ["key", "position"]).select(
        "key", "position", "role", "text", F.posexplode(steps).alias("step", "_step")).select(
        "key", "position", "step", named.alias("role"), F.when(F.startswith("_step", F.lit("I")), "").otherwise(F.col("text")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``key`` and ``repaired_sha256`` of each conversation of :func:`repaired`: of its ``role:text`` lines.

    One digest can only be taken in order, so a conversation passes through one
    task, but turn by turn.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text"))):
                if key != at:
                    if at is not None:
                        done.append((at, running.hexdigest()))
                    at, running = key, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode("utf-8"))
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "repaired_sha256"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([running.hexdigest()])], ["key", "repaired_sha256"])

    return turns.repartition("key").sortWithinPartitions("key", "position", "step").select(
        "key", "role", "text").mapInArrow(digest, "key string, repaired_sha256 string")


def audited(conversations: DataFrame, turns: DataFrame, conversation: str = "conv_id", chunk: int = CHUNK) -> DataFrame:
    """Faults and the cheapest repair of each of the ``conversations``, also of those without ``turns``.

    Returns the conversation, ``gaps`` (numbers missing between its first and last
    turn), the number of ``blank``, ``duplicate``, ``truncated`` turns and of
    ``illegal`` neighbours, the repair's ``cost``, its steps by their initials
    (``audit``), and the digest of the repaired turns.
    """
    faulty = with_faults(turns, conversation)
    edits = stored(find_edits(faulty, chunk), "conversation-repairs")
    kinds = ("blank", "duplicate", "truncated")
    counted = faulty.groupBy("key").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in kinds])
    in_order = Window.partitionBy("key").orderBy("chunk")
    roles = F.concat(F.coalesce(F.lag(F.right("roles", F.lit(1))).over(in_order), F.lit("")), "roles")
    by_chunk = edits.select("key", "cost", F.struct("chunk", F.regexp_replace(F.array_join("edits", ""), "[ua]", "").alias("steps")).alias("part"),
                            (F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).alias("illegal"))
    found = by_chunk.groupBy("key").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(F.array_sort(F.collect_list("part"))["steps"], "").alias("audit"))
    every = conversations.select(conversation, _key(conversation).alias("key")).distinct()
    whole = every.join(counted, "key", "left").join(found, "key", "left").join(digests(repaired(faulty, edits, chunk)), "key", "left")
    numbers = ("gaps", *kinds, "illegal", "cost")
    return whole.select(conversation, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
