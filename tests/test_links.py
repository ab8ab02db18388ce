"""Exact times, all fields of a line, link load and unanswered connections on small made-up lines."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from flowstats.functions import parsing
from flowstats.operators import links
from helpers import log_frame

FLOWS = "log_file string, interface bigint, bytes bigint, epoch_s bigint, duration_ms bigint"


def test_scientific_times_are_truncated_exactly(spark):
    rng = random.Random(1)
    texts = ["1.76532480025E9", "17653248009999999999999999999999999999999e-31", "9223372036854775807e0", "9223372036854775808e0",
             "-9223372036854775808e0", "-0.9e0", "0e99", "1e-400", "1e19", ".5e1", "+12.5E+1", "00012e1"]
    for _ in range(200):
        whole = "".join(rng.choices("0123456789", k=rng.randint(1, 25)))
        part = "".join(rng.choices("0123456789", k=rng.randint(0, 30)))
        texts.append(f"{rng.choice(['', '-', '+'])}{whole}.{part}e{rng.randint(-30, 20)}")

    def truncated(text: str) -> int | None:
        with localcontext() as context:
            context.prec = 500
            value = int(Decimal(text))
        return value if -2 ** 63 <= value < 2 ** 63 else None

    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parsing.truncated_seconds(F.col("t"))).collect()
    assert {t: n for t, n in got} == {t: truncated(t) for t in texts}


def test_details_read_fields_by_place(spark):
    lines = [
        "10.0.0.1,10.0.0.2,6,5000,443,3,900,.AP.SF,1765324800.999,1.5,8,12\r",
        "10.0.0.1,10.0.0.2,17,5000,53,1,80,,1765324801,0,0,",  # no flags, and an empty last field
        "10.0.0.1,10.0.0.2,1,,,1,64,,1765324802,x,0,7",  # no ports, and a duration that isn't one
        "10.0.0.1,10.0.0.2,6,1,2,1,64,18,1765324803,2,0,7",  # numeric flags
        "10.0.0.1,10.0.0.2,6,1,2,1,64,999,1765324803,2,0,7",
        "10.0.0.1,,6,1,2,1,64,18,1765324803,2,0,7", "10.0.0.1,10.0.0.2,6,1,2,1,5K,18,1765324803,2,0,7",
        "10.0.0.1,10.0.0.2,6,1,2,1,64,18,NaN,2,0,7", "sa,da,pr,sp,dp,pkt,byt,flg,ts,td,tos,in", "", None, "a,b",
    ]
    got = links.parse_flow_details(log_frame(spark, lines)).drop("log_file", "byte_offset", "src", "dst").collect()
    assert [tuple(row) for row in got] == [
        (6, 5000, 443, 3, 900, 1 + 2 + 8 + 16, 1765324800, 1500, 8, 12),
        (17, 5000, 53, 1, 80, None, 1765324801, 0, 0, None),
        (1, None, None, 1, 64, None, 1765324802, None, 0, 7),
        (6, 1, 2, 1, 64, 18, 1765324803, 2000, 0, 7),
        (6, 1, 2, 1, 64, None, 1765324803, 2000, 0, 7),
    ]


def load_of(spark, rows, **options) -> dict:
    found = links.link_load(spark.createDataFrame(rows, FLOWS), **options).collect()
    assert len({row[:3] for row in found}) == len(found)
    return {tuple(row[:3]): row[3] for row in found}


def test_load_is_spread_evenly_and_loses_no_byte(spark):
    rng = random.Random(2)
    rows = [(f"s{rng.randint(1, 2)}/a.csv", rng.choice([1, 2, None]), rng.choice([rng.randint(-50, 10 ** 6), 2 ** 55 + 7]) if i % 40 == 0
             else rng.randint(0, 10 ** 6), rng.randint(-400, 4000), rng.choice([0, 1, 900, 60_000, rng.randint(1, 900_000), None]))
            for i in range(300)]
    rows += rows[:5]
    want = defaultdict(int)
    for log_file, interface, sent, start, duration in rows:
        begin, end = start * 1000, start * 1000 + max(duration or 0, 1)
        slots = range(begin // 60_000, (end - 1) // 60_000 + 1)
        left = sent
        for slot in slots:
            ms = min(end, (slot + 1) * 60_000) - max(begin, slot * 60_000)
            share = left if slot == slots[-1] else abs(sent) * ms // (end - begin) * (1 if sent >= 0 else -1)
            want[log_file[:2], interface, slot * 60] += share
            left -= share
    got = load_of(spark, rows)
    assert got == {key: carried for key, carried in want.items() if carried}
    assert sum(got.values()) == sum(row[2] for row in rows)


def test_load_of_long_and_endless_flows(spark):
    day = load_of(spark, [("s/a", 1, 1440 * 7, 0, 86_400_000)])
    assert day == {("s", 1, 60 * minute): 7 for minute in range(1440)}
    assert load_of(spark, [("s/a", 1, 100, 30, 10 ** 15)]) == {("s", 1, 0): 100}
    assert load_of(spark, [("s/a", 1, 100, 30, 60_000)], slot_s=30) == {("s", 1, 30): 50, ("s", 1, 60): 50}
    assert load_of(spark, []) == {}


def test_unanswered_connections_count_hosts_and_services(spark):
    syn, both = links.SYN, links.SYN | links.ACK
    rows = [("scan", f"h{i % 3}", 6, i % 5, syn) for i in range(30)] + [("scan", "h9", 6, 443, both)]
    rows += [("fine", "h1", 6, 443, both), ("udp", "h1", 17, 53, syn), ("none", "h1", 6, 443, None), ("late", "h1", 6, 443, links.ACK),
             ("no port", "h1", 6, None, syn), ("no port", "h1", 6, None, both)]
    flows = spark.createDataFrame(rows, "src string, dst string, protocol bigint, dst_port bigint, flags int")
    assert {tuple(row) for row in links.unanswered_connections(flows).collect()} == {("scan", 31, 30, 3, 15), ("no port", 2, 1, 1, 1)}
