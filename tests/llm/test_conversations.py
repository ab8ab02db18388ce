"""Repairs of conversations, against a search over all edits.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from flowstats.llm import conversations

NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, list]:
    """Cost, steps and kept or inserted turns of the best repair, by a search from the cheapest edits on."""
    seen, waiting = set(), [(0, "", 0, "", ())]
    while True:
        cost, steps, i, last, kept = heapq.heappop(waiting)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, steps, list(kept)
        turn = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, steps + "I", i, turn, (*kept, (turn, -1))))
        if i == len(turns):
            continue
        role, fault = turns[i]
        heapq.heappush(waiting, (cost + 2, steps + "D", i + 1, last, kept))
        if fault in (None, "truncated"):
            extra = 5 if fault else 0
            heapq.heappush(waiting, (cost + 1 + extra, steps + "R", i + 1, turn, (*kept, (turn, i))))
            if role[:1] == turn or (role[:1] == "s" and last == ""):
                heapq.heappush(waiting, (cost + extra, steps + "K", i + 1, role[:1], (*kept, ("", i))))


def expected(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    rows = [(n, " " if role is None else role, " " if text is None else text) for n, role, text in turns]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = {n for n, *_ in rows if n is not None}
    roles = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, steps, kept = cheapest([(role, fault) for (_, role, _), fault in zip(rows, faults)])
    text = "\n".join(f"{NAMES.get(turn) or rows[i][1]}:{rows[i][2] if i >= 0 else ''}" for turn, i in kept)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, steps, hashlib.sha256(text.encode()).hexdigest())


def results(spark, talks: dict, chunk: int) -> dict:
    rows = [(talk, *turn, "x") for talk, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string")
    every = spark.createDataFrame([(talk,) for talk in talks], "conv_id bigint")
    return {r[0]: tuple(r)[1:] for r in conversations.audited(every, turns, chunk=chunk).collect()}


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(5)
    talks = {None: [(0, "user", "Hi."), (1, "assistant", "Hello.")], 1: []}
    for talk in range(2, 30):
        roles = ["user"] if talk % 4 == 0 else ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
        talks[talk] = [(rng.choice([n, n, n + 1, None]), rng.choice(roles), rng.choice([f"Made up {n}.", f"Made up {n}", "Same!", "", " \t", None]))
                       for n in range(rng.randint(1, 25))]
    want = {talk: expected(turns) for talk, turns in talks.items()}
    assert results(spark, talks, conversations.CHUNK) == want
    assert results(spark, talks, 4) == want  # chunks that start from a guess, one after another


def test_a_long_conversation_of_one_side(spark):
    turns = [(n, "user", f"Made up {n}.") for n in range(3000)]
    assert results(spark, {7: turns}, 500) == {7: expected(turns)}


def test_no_conversations(spark):
    assert results(spark, {}, 10) == {}


def test_chunks_gone_over_again_stop_where_vectors_agree():
    rng = random.Random(2)
    turns = "".join(rng.choices(conversations.SYMBOLS, k=300))
    for arriving in range(len(conversations.VECTORS)):
        fresh = conversations.costs_back(turns, arriving)
        assert conversations.costs_back(turns, arriving, conversations.costs_back(turns, 0)) == fresh
