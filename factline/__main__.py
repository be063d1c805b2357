"""Command line for the fact job, for ``spark-submit`` or ``python -m factline``.

    python -m factline land    --source DIR --base BASE [--stamp yyyyMMdd_HHmmss]
    python -m factline run     --base BASE --output ROOT --audit ROOT [--snapshot PATH] [--run-id ID]
    python -m factline backfill --base BASE --output ROOT --audit ROOT [--max-runs N]

``land`` reads ``customers``, ``order_headers`` and ``order_items`` (CSV with a
header, files or folders named after the tables) from ``--source`` and lands
them as one new snapshot; ``run`` runs the job on the latest (or a given)
snapshot; ``backfill`` runs every snapshot not done yet, oldest first.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from factline.contracts import ORDER_CONTRACTS
from factline.plans.fact_job import backfill, run_latest_snapshot
from factline.session import build_session
from factline.sources.csv import read_csv_text
from factline.sources.filesystem import FileSystem
from factline.sources.snapshots import land_snapshot


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factline", description="Order fact job")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land three CSV tables as a new snapshot")
    land.add_argument("--source", required=True)
    land.add_argument("--base", required=True)
    land.add_argument("--stamp")
    run = sub.add_parser("run", help="run the job on the latest or a given snapshot")
    backfill_cmd = sub.add_parser("backfill", help="run every snapshot not done yet")
    for p in (run, backfill_cmd):
        p.add_argument("--base", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--audit", required=True)
    run.add_argument("--snapshot")
    run.add_argument("--run-id")
    backfill_cmd.add_argument("--max-runs", type=int)
    return parser


def _source_path(spark: SparkSession, source: str, name: str) -> str:
    fs = FileSystem(spark)
    for candidate in (f"{source}/{name}", f"{source}/{name}.csv"):
        if fs.has_data(candidate):
            return candidate
    return f"{source}/{name}"


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = spark or build_session("factline")
    if args.command == "land":
        tables = {c.name: read_csv_text(spark, _source_path(spark, args.source, c.name)) for c in ORDER_CONTRACTS}
        result = {"snapshot": land_snapshot(spark, tables, args.base, args.stamp)}
    elif args.command == "run":
        r = run_latest_snapshot(spark, args.base, args.output, args.audit,
                                run_id=args.run_id, snapshot=args.snapshot)
        result = {"run_id": r.run_id, "snapshot": r.snapshot, "rows": r.metrics.output_row_count}
    else:
        runs = backfill(spark, args.base, args.output, args.audit, max_runs=args.max_runs)
        result = {"runs": [r.run_id for r in runs]}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
