"""Report layouts, malformed-line statuses and report writing, on small hand-made logs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowstats.operators import daily as D
from flowstats.operators import parse
from flowstats.sources import sinks
from helpers import log_frame

# Both layouts, an empty field, fractional and scientific times, an idle day,
# a truncated mean, one- and two-way pairs, a self-loop, a ranking tie, and
# addresses where one is a prefix of another.
CORE = [
    "10.0.0.1,10.0.0.2,x,x,x,x,100,x,1460073600.25,x,x,x",
    "10.0.0.1,10.0.0.2,x,x,x,x,50,,1460159999.999,x,x,x",
    "10.0.0.1,10.0.0.10,x,x,x,x,25,1460332800,x,x,x",
    "10.0.0.2,10.0.0.1,x,x,x,x,150,x,1.4600736E9,x,x,x",
    "10.0.0.10,10.0.0.10,x,x,x,x,7,x,1460160000,x,x,x",
]


def report_lines(report):
    return [f"{r['key']}\t{r['value']}" for r in report.collect()]


def daily_of(spark, lines):
    flows = parse.with_day(parse.parse_timed_flows(log_frame(spark, lines)))
    return D.daily_bytes_by_source(flows)


def edges_of(spark, lines):
    return parse.parse_pair_flows(log_frame(spark, lines))


# Deliberately malformed lines, made up for this test.
STATUS_CASES = [
    (",,,", "empty", None, None),
    ("", "empty", None, None),
    (None, "empty", None, None),
    ("a,b,x", "too_short", None, None),
    ("a,b,x,x,x,x,5", "too_short", None, None),
    ("a,b,x,x,x,x,5,x", "bad_width", 5, None),
    ("a,b,x,x,x,x,5,x,1460073600,x,x,x,x", "bad_width", 5, None),
    ("a,b,x,x,x,x,5.0,x,1460073600,x,x,x", "bad_bytes", None, None),
    ("a,b,x,x,x,x, 5,x,1460073600,x,x,x", "bad_bytes", None, None),
    ("a,b,x,x,x,x,5\r,x,1460073600,x,x,x", "bad_bytes", None, None),
    ("a,b,x,x,x,x,5,x,1460073600\r,x,x,x", "bad_time", 5, None),
    ("a,b,x,x,x,x,5,x,1460073599.99999999999999999999999999999999E0,x,x,x", "ok", 5, 1460073599),
    ("a,b,x,x,x,x,9223372036854775808,x,1460073600,x,x,x", "bad_bytes", None, None),
    ("﻿sa,da,x,x,x,x,bytes,x,time,x,x,x", "bad_bytes", None, None),
    ("a,b,x,x,x,x,5,x,noon,x,x,x", "bad_time", 5, None),
    ("a,b,x,x,x,x,5,x,NaN,x,x,x", "bad_time", 5, None),
    ("a,b,x,x,x,x,5,x,1e300,x,x,x", "bad_time", 5, None),
    ("a,b,x,x,x,x,5,x,253402214400,x,x,x", "bad_time", 5, None),
    ("a,b,x,x,x,x,-5,x,1460073600,x,x,x", "ok", -5, 1460073600),
    ("a,b,,x,x,x,5,9,1460073600,x,x,x", "ok", 9, 1460073600),
    ("a,b,x,x,x,x,5,9,1460073600,x,x,", "ok", 5, 9),
    ("a,b,x,x,x,x,+5,x,1765324800.999,x,x,x\r", "ok", 5, 1765324800),
    ("a,b,x,x,x,x,5,x,1.76532480025E9,x,x,x", "ok", 5, 1765324800),
    ("a,b,x,x,x,x,5,x,-1.5,x,x,x", "ok", 5, -1),
    ("a,b,x,x,x,x,5,x,253402214399.9,x,x,x", "ok", 5, 253402214399),
    ("a,2001:470::1,x,x,x,x,5,x,1460073600,x,x,x", "ok", 5, 1460073600),
]


def test_line_statuses(spark):
    lines = [case[0] for case in STATUS_CASES]
    got = parse.classify_lines(log_frame(spark, lines)).orderBy("byte_offset").collect()
    assert [(r["status"], r["bytes"], r["epoch_s"]) for r in got] == [c[1:] for c in STATUS_CASES]


class open_part_files:
    """Concatenate a text output's part files in name order."""

    def __init__(self, folder):
        self.folder = sinks.local_path(folder)

    def __enter__(self):
        names = sorted(n for n in os.listdir(self.folder) if n.startswith("part-"))
        return "".join(open(os.path.join(self.folder, n), encoding="utf-8").read() for n in names)

    def __exit__(self, *exc):
        return False


def test_tagged_summary_and_rankings_on_core(spark):
    from flowstats.operators import ranking as R

    daily = daily_of(spark, CORE)
    top1 = R.top_sources_per_day(daily, 1).orderBy("day").collect()
    assert [(str(r["day"]), r["src"]) for r in top1] == [
        ("2016-04-08", "10.0.0.1"), ("2016-04-09", "10.0.0.10"), ("2016-04-11", "10.0.0.1"),
    ]
    top2 = R.top_sources_by_avg(D.avg_daily_bytes_by_source(daily), 2).collect()
    assert [(r["src"], r["avg_bytes"]) for r in top2] == [("10.0.0.2", 150), ("10.0.0.1", 87)]
    by_day = D.total_bytes_by_day(daily).orderBy("day").collect()
    assert [r["total_bytes"] for r in by_day] == [300, 7, 25]
    tagged = D.tagged_source_summary(daily)
    assert tagged.where(F.col("tag") == "AVG").count() == 3


def test_log_files_read_with_exact_byte_offsets(spark, scratch):
    from flowstats.sources.tables import read_log_files

    folder = os.path.join(scratch, "delivered")
    os.makedirs(os.path.join(folder, "sensor-01"))
    # Made-up delivered files: CRLF ends, a non-ASCII address, a blank line,
    # a last line without a newline, and an empty file.
    contents = {
        "sensor-01/a.csv": ("﻿sa,da,pr\r\n" + "\r\n".join(CORE) + "\r\n\r\n").encode("utf-8"),
        "b.csv": ("héte,b,x,x,x,x,5,x,1460073600,x,x,x\n\n" + CORE[0]).encode("utf-8"),
        "c.csv": b"",
    }
    want = set()
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(data)
        start = 0
        for piece in data.split(b"\n")[: -1 if data.endswith(b"\n") else None]:
            if data:
                want.add((name, start, piece.decode("utf-8")))
            start += len(piece) + 1
    rows = read_log_files(spark, folder).collect()
    got = {(r["log_file"].split("delivered/", 1)[1], r["byte_offset"], r["line"]) for r in rows}
    assert got == want and len(rows) == len(want)
    statuses = sorted(r["status"] for r in parse.audit_flow_log(read_log_files(spark, folder)).collect())
    assert statuses == ["empty", "ok", "too_short"]


def test_command_line_reads_delivered_files(spark, scratch):
    from flowstats.__main__ import main

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "data.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(CORE) + "\n")
    daily = main(["daily-report", "--log-files", folder, "--out", os.path.join(scratch, "daily")])
    assert daily["lines"] == 3 and daily["left_out"] == {}
    with open_part_files(os.path.join(scratch, "daily")) as text:
        assert text.splitlines() == [
            "10.0.0.1\t08/04/2016,150,11/04/2016,25, media87",
            "10.0.0.10\t09/04/2016,7, media7",
            "10.0.0.2\t08/04/2016,150, media150",
        ]
    main(["pair-traffic-report", "--log-files", folder, "--out", os.path.join(scratch, "pairs")])
    with open_part_files(os.path.join(scratch, "pairs")) as text:
        assert text.splitlines()[0] == "10.0.0.10:10.0.0.1\tsended,0,recv,25"
