"""Command line for the jobs that write their results.

    python -m flowstats daily-report --tables DIR --out DIR [--overwrite] [--strict]
    python -m flowstats daily-report --log-files DIR --out DIR    (delivered CSV files)
    python -m flowstats source-total-report --tables DIR --out DIR
    python -m flowstats pair-traffic-report --tables DIR --out DIR
    python -m flowstats pair-total-report --tables DIR --out DIR
    python -m flowstats ingest-log --tables DIR --out DIR
    python -m flowstats ingest-records --tables DIR --out DIR
    python -m flowstats repair-profiles --tables DIR --out DIR
    python -m flowstats upsert-profiles --tables DIR --out TABLE_DIR --batch ID
    python -m flowstats upsert-counters --tables DIR --out TABLE_DIR --batch ID

On a cluster, submit the same module file with the package shipped as
``--py-files``: ``spark-submit --py-files flowstats.zip flowstats/__main__.py
daily-report ...``.  The session comes from ``SparkSession.builder.getOrCreate()``,
so master, memory and ``spark.checkpoint.dir`` are set the usual way
(spark-submit options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from flowstats.operators import daily as D
from flowstats.operators import pairs as PR
from flowstats.operators import parse
from flowstats.operators import reports as REP
from flowstats.plans import ingest, reports, stored
from flowstats.sources.tables import read_text_log

REPORTS = {
    "source-total-report": reports.source_total_report,
    "pair-traffic-report": reports.pair_traffic_report,
    "pair-total-report": reports.pair_total_report,
    "legacy-daily-report": reports.daily_profile_report_legacy,
}

# The same reports built from delivered text files instead of tables.
FILE_REPORTS = {
    "source-total-report": lambda lines: REP.source_total_report(
        PR.total_bytes_by_source(parse.parse_pair_flows(lines))),
    "pair-traffic-report": lambda lines: REP.pair_traffic_report(
        PR.pair_traffic(parse.parse_pair_flows(lines))),
    "pair-total-report": lambda lines: REP.pair_total_report(
        PR.bytes_by_pair(parse.parse_pair_flows(lines))),
    "legacy-daily-report": lambda lines: REP.legacy_daily_profile_report(
        D.daily_bytes_by_source(parse.with_day(parse.parse_timed_flows(lines)))),
}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="flowstats")
    parser.add_argument("job", choices=[
        "daily-report", *REPORTS, "ingest-log", "ingest-records", "repair-profiles",
        "upsert-profiles", "upsert-counters",
    ])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet datasets")
    source.add_argument("--log-files", help="folder of delivered comma-separated log files (reports only)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing report folder")
    parser.add_argument("--strict", action="store_true", help="daily report: fail on any malformed line")
    parser.add_argument("--batch", help="upserts: id of the batch being folded in")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"flowstats {args.job}").getOrCreate()
    mode = "overwrite" if args.overwrite else "errorifexists"
    lines = read_text_log(spark, args.log_files) if args.log_files else None
    if lines is not None and args.job != "daily-report" and args.job not in FILE_REPORTS:
        parser.error(f"{args.job} reads tables; use --tables")
    if args.job == "daily-report":
        run = reports.run_daily_profile_report(spark, args.tables, args.out, mode, strict=args.strict, lines=lines)
        result = {"path": run.path, "lines": run.lines, "left_out": run.left_out}
    elif args.job in REPORTS:
        report = FILE_REPORTS[args.job](lines) if lines is not None else REPORTS[args.job](spark, args.tables)
        result = {"path": reports.run_report(report, args.out, mode)}
    elif args.job == "ingest-log":
        result = ingest.run_ingest_flow_log(spark, args.tables, args.out).__dict__
    elif args.job == "ingest-records":
        result = ingest.run_ingest_flow_records(spark, args.tables, args.out).__dict__
    elif args.job == "repair-profiles":
        result = {"path": stored.run_repair_daily_profiles(spark, args.tables, args.out)}
    else:
        if not args.batch:
            parser.error("--batch is required for upserts")
        run = stored.run_upsert_daily_profiles if args.job == "upsert-profiles" else stored.run_upsert_pair_counters
        result = {"snapshot": run(spark, args.tables, args.out, args.batch)}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
