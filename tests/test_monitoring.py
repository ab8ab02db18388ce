"""Bills, corrections, pseudonyms, networks and investigations on small made-up flows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import ipaddress
import random

from pyspark.sql import functions as F

from flowstats.functions import addresses
from flowstats.operators import billing, contacts, graph, parse
from flowstats.plans import monitoring
from helpers import log_frame, rows_of, tables_from

FLOWS = "src string, dst string, bytes bigint, epoch_s bigint"


def seconds(*when: int) -> int:
    return int(dt.datetime(*when, tzinfo=dt.timezone.utc).timestamp())


def test_burst_bill_ranks_idle_and_negative_slots(spark):
    rows, want = [], {}

    def source(name: str, start: int, slot_bytes: list[int], n_slots: int) -> None:
        rows.extend((name, "x", b, start + 300 * i) for i, b in enumerate(slot_bytes))
        slots = sorted(slot_bytes + [0] * (n_slots - len(slot_bytes)), reverse=True)
        month = dt.datetime.fromtimestamp(start, dt.timezone.utc).date().replace(day=1)
        want[name, month] = (sum(slot_bytes), slots[n_slots // 20])

    source("quiet", seconds(2026, 1, 1), [10] * 446, 8928)  # all its busy slots are free
    source("just over", seconds(2026, 1, 1), list(range(1, 448)), 8928)
    source("february", seconds(2026, 2, 1), [7] * 500, 8064)
    source("busy and negative", seconds(2026, 1, 1), [5] * 400 + [-3] * 8528, 8928)  # no idle slot
    source("all negative but few", seconds(2026, 1, 1), [-3] * 8500 + [4] * 10, 8928)
    source("nearly all negative", seconds(2026, 1, 1), [-(i % 5) - 1 for i in range(8700)], 8928)
    source("long ago", seconds(1969, 12, 1), [9] * 8928, 8928)
    rows += [("month end", "x", 1, seconds(2026, 1, 31, 23, 59, 59)), ("month end", "x", 2, seconds(2026, 2, 1))]
    want["month end", dt.date(2026, 1, 1)], want["month end", dt.date(2026, 2, 1)] = (1, 0), (2, 0)
    got = billing.monthly_burst_bill(spark.createDataFrame(rows, FLOWS)).collect()
    assert {(r.src, r.month): (r.total_bytes, r.billed_slot_bytes) for r in got} == want


def test_corrections_tell_null_from_zero(spark):
    day, last = dt.date(2025, 12, 10), dt.datetime(2025, 12, 13, tzinfo=dt.timezone.utc)
    late = last + dt.timedelta(microseconds=1)
    rows = [("in time", day, 5, last), ("zero, late", day, 0, late), ("more", day, 5, last), ("more", day, 6, late),
            ("evens out", day, 5, last), ("evens out", day, 6, late), ("evens out", day, -6, late)]
    flows = spark.createDataFrame(rows, "src string, day date, bytes bigint, file_landed_at timestamp")
    assert rows_of(billing.daily_corrections(flows)) == {("zero, late", day, None, 0): 1, ("more", day, 5, 11): 1}


def test_only_files_with_equal_lines_are_one_delivery(spark):
    def file(name: str, lines: list[str], hour: int):
        return log_frame(spark, lines, name).withColumn("landed_at", F.lit(dt.datetime(2026, 1, 1, hour)))

    log = file("b", ["x", "y"], 2).unionByName(file("a", ["x", "y"], 3)).unionByName(file("c", ["y", "x"], 4)).unionByName(
        file("e", ["z"], 5)).unionByName(file("d", ["z"], 5)).unionByName(file("f", ["x"], 1))
    assert {r.log_file for r in parse.first_deliveries(log).collect()} == {"b", "c", "d", "f"}
    assert {r.log_file for r in parse.first_deliveries(log.unionByName(log.where("log_file = 'a'"))).collect()} == {"b", "c", "d", "f"}


def test_pseudonyms_are_keyed_and_the_secret_stays_out_of_plans(spark, tmp_path):
    secret = "made up for this test"
    hosts = ["10.0.0.1", "10.0.0.1 ", "FE80::1", "fe80::1", "é"]
    line = "{},{},tcp,1,2,3,40,flags,1765324800.5,1,0,eth0"
    lines = [line.format(a, b) for a in hosts for b in hosts]
    tables = tables_from(spark, str(tmp_path), flow_log=log_frame(spark, lines))
    exported = monitoring.pseudonymised_flow_log(spark, tables, secret)
    rows = exported.orderBy("byte_offset").collect()
    mark = {h: hmac.new(secret.encode(), h.encode(), hashlib.sha256).hexdigest() for h in hosts}
    assert [(r.src, r.dst) for r in rows] == [(mark[a], mark[b]) for a in hosts for b in hosts]
    plan = exported._jdf.queryExecution().toString()
    key = secret.encode().ljust(64, b"\0")
    for shown in (key, bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)):
        assert shown[:8].hex() not in plan.lower() and shown[:8].decode("latin-1") not in plan
    other = monitoring.pseudonymised_flow_log(spark, tables, "x" * 100).select("src").distinct().collect()
    long_key = hmac.new(b"x" * 100, b"10.0.0.1", hashlib.sha256).hexdigest()
    assert long_key in {r.src for r in other} and not {r.src for r in other} & set(mark.values())
    assert rows_of(monitoring.pseudonymised_flow_log(spark, tables)) == rows_of(monitoring.pseudonymised_flow_log(spark, tables))


def spellings(address: ipaddress.IPv6Address, rng: random.Random) -> list[str]:
    groups = address.exploded.split(":")
    short = [g.lstrip("0") or "0" for g in groups]
    tail = str(ipaddress.IPv4Address(int(address) & 0xFFFFFFFF))
    found = [address.exploded, address.compressed, ":".join(short), address.exploded.upper(), ":".join([*short[:6], tail])]
    zeros = [(i, k) for i in range(8) for k in range(i + 1, 9) if set(short[i:k]) == {"0"}]
    for i, k in rng.sample(zeros, min(4, len(zeros))):
        found.append(":".join(short[:i]) + "::" + ":".join(short[k:]))
        if k <= 6:
            found.append(":".join(short[:i]) + "::" + ":".join([*short[k:6], tail]))
    return [*found, f"  {found[0]} "]


def test_every_spelling_of_an_address_gives_its_network(spark):
    rng = random.Random(4)
    want = {" 10.0.1.255": "10.0.1.0/24", "255.255.255.255": "255.255.255.0/24", "0.0.0.0": "0.0.0.0/24"}
    for _ in range(150):
        value = sum(rng.choice([0, 0, 1, 0x53, 0xDB8, 0xFFFF, 0x0A0B]) << 16 * i for i in range(8))
        address = ipaddress.IPv6Address(value)
        network = ":".join(f"{value >> 16 * i & 0xFFFF:x}" for i in range(7, 3, -1)) + "::/64"
        want |= {text: network for text in spellings(address, rng)}
    others = ["", " ", "host", "1.2.3", "1.2.3.4.5", "01.2.3.4", "256.1.1.1", "1.2.3.4\n", "\t1.2.3.4", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9",
              "1::2::3", ":::", "1:2:3:4:5:6:7::8", "::1%eth0", "12345::", "g::", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "::1.2.3", "::01.2.3.4",
              "1.2.3.4::", "::1.2.3.4:5", "1:2:3:4:5:6:7:1.2.3.4", "::/64", ":", "1::2 3"]
    want |= dict.fromkeys(others, "other")
    for text in others:
        bare = text.strip(" ")
        assert "%" in bare or not _is_address(bare), text
    got = spark.createDataFrame([(t,) for t in want], "address string").select("address", addresses.network_of(F.col("address")).alias("network"))
    assert {r.address: r.network for r in got.collect()} == want


def _is_address(text: str) -> bool:
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def test_exposure_follows_chains_in_time_and_splits_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_PARTITION", 50)
    rng = random.Random(6)
    hosts = [f"h{i}" for i in range(60)]
    flows = [("h0", rng.choice(hosts), 1, rng.randrange(200)) for _ in range(150)]  # a hub
    flows += [(rng.choice(hosts), rng.choice(hosts), 1, rng.randrange(200)) for _ in range(60)]
    flows += [(f"c{i}", f"c{i + 1}", 1, 300 + i) for i in range(12)] + [("h1", "c0", 1, 299), ("c3", "too soon", 1, 302), ("c3", "h0", 1, 900)]
    exposed, changed = {"h0": (50, None)}, True
    while changed:
        changed = False
        for src, dst, _, at in flows:
            if src in exposed and at > exposed[src][0] and dst != "h0" and src != dst and (at, src) < exposed.get(dst, (10**9, "")):
                exposed[dst], changed = (at, src), True
    assert len(exposed) > 40 and "c12" in exposed and "too soon" not in exposed
    got = graph.exposure_timeline(spark.createDataFrame(flows * 2, FLOWS), "h0", 50).collect()
    assert {r.host: (r.exposed_at, r.exposed_by) for r in got} == exposed and len(got) == len(exposed)
    alone = graph.exposure_timeline(spark.createDataFrame([], FLOWS), "h0", 50).collect()
    assert [tuple(r) for r in alone] == [("h0", 50, None)]


def test_conversations_scans_and_beats_at_their_limits(spark):
    beat = [("bot", "c2", 1, 60 * i) for i in range(11)] * 2
    talk = [("b", "a", 5, 0), ("a", "b", 1, 1800), ("a", "b", 1, 3601), ("a", "a", 2, 7)]
    scan = [("scan", "x", 1, 0), ("scan", "y", 1, 3599), ("scan", "z", 1, 3600), ("scan", "x", 1, 3600), ("scan", "x", 1, 7200), ("scan", "w", 1, 7198)]
    flows = spark.createDataFrame(beat + talk + scan, FLOWS)
    assert rows_of(contacts.contact_regularity(flows)) == {("bot", "c2", 10, 60, 0): 1}
    found = rows_of(contacts.host_conversations(flows.where("src in ('a', 'b')")))
    assert found == {("a", "b", 0, 1800, 2, 1, 5): 1, ("a", "b", 3601, 3601, 1, 1, 0): 1, ("a", "a", 7, 7, 1, 2, 2): 1}
    peaks = {r.src: (r.peak_peers, r.window_start) for r in contacts.peak_peers(flows).collect()}
    assert peaks["scan"] == (4, 3599) and peaks["bot"] == (1, 0)


def test_peak_peers_at_the_ends_of_periods(spark):
    rng, limit = random.Random(8), 10
    ends = [0, 60, 120, -60, 6000]  # periods of 60 seconds begin here
    flows = [(rng.choice(["a", "b", None]), rng.choice(["a", "b", "c", "d", None]), 1, rng.choice(ends) + rng.randrange(-25, 25)) for _ in range(120)]
    flows += [("gap", "x", 1, 59), ("gap", "x", 1, 69), ("gap", "y", 1, 68), ("next", "x", 1, 59), ("next", "y", 1, 60)]
    want = {}
    for src in {f[0] for f in flows}:
        own = {(dst, at) for s, dst, _, at in flows if s == src}
        peers = {start: len({dst for dst, at in own if start <= at < start + limit}) for _, start in own}
        want[src] = (max(peers.values()), min(t for t, n in peers.items() if n == max(peers.values())))
    found = contacts.peak_peers(spark.createDataFrame(flows * 2, FLOWS), limit)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # distinct contacts, periods of sources, and the best of them
    assert {r.src: (r.peak_peers, r.window_start) for r in found.collect()} == want
    assert contacts.peak_peers(spark.createDataFrame([], FLOWS)).count() == 0
