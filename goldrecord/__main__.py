"""Command line: run the daily job, replay the history, or write any report.

    python -m goldrecord daily  --tables DIR --store DIR --feed erp|catalog|web|all --date yyyyMMdd
                                [--files DIR]
    python -m goldrecord deliveries --files DIR --tables DIR --store DIR
    python -m goldrecord replay --tables DIR --store DIR [--dates-per-job N]
    python -m goldrecord report NAME --tables DIR --out DIR

`--tables` is the folder of stored tables (feeds, master, column contract). With `--files`,
the daily job reads the feeds from delivered files `<feed>-<yyyyMMdd>.csv` of that folder.
The store is the folder of published master snapshots; while it is empty the
stored master table is the starting point. The session is taken from
`spark-submit` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from goldrecord.plans import (
    analytics,
    assortment,
    daily,
    formats,
    history,
    measures,
    quality,
    rebuilds,
    reconciliation,
    storage,
)
from goldrecord.plans.common import Tables
from goldrecord.plans.deliveries import apply_deliveries
from goldrecord.sources.snapshots import SnapshotStore

REPORT_MODULES = (formats, daily, history, storage, quality, analytics, reconciliation, rebuilds, measures,
                  assortment)


def _report(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="goldrecord")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="apply one feed (or all) of one date and publish")
    d.add_argument("--tables", required=True)
    d.add_argument("--store", required=True)
    d.add_argument("--feed", required=True)
    d.add_argument("--date", required=True)
    d.add_argument("--files", help="folder of delivered CSV files")
    v = sub.add_parser("deliveries", help="apply every delivered CSV file of a folder and publish once")
    v.add_argument("--files", required=True)
    v.add_argument("--tables", required=True)
    v.add_argument("--store", required=True)
    r = sub.add_parser("replay", help="replay every dated file, one snapshot per date")
    r.add_argument("--tables", required=True)
    r.add_argument("--store", required=True)
    r.add_argument("--dates-per-job", type=int, default=64)
    o = sub.add_parser("report", help="write one job's result as Parquet")
    o.add_argument("name")
    o.add_argument("--tables", required=True)
    o.add_argument("--out", required=True)
    args = p.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"goldrecord-{args.command}").getOrCreate()
    t = Tables(spark, args.tables)
    if args.command == "daily":
        feeds = list(t.contract.order) if args.feed == "all" else [t.contract.feed(args.feed).name]
        store = SnapshotStore(spark, args.store)
        tables = daily.delivered_files(spark, args.files, args.date, feeds) if args.files \
            else {f: t.feed(f) for f in feeds}
        report = daily.run_date(spark, store, t.contract, tables, args.date, feeds, initial=t.master())
        print(f"applied {report.applied}, missing {report.missing}, version {report.version}")
    elif args.command == "deliveries":
        for report in apply_deliveries(spark, args.files, SnapshotStore(spark, args.store), t.contract, t.master()):
            print(f"{report.date}: applied {report.applied}, missing {report.missing}, version {report.version}")
    elif args.command == "replay":
        store = SnapshotStore(spark, args.store)
        replay = history.HistoryReplay(spark, t.contract, {f: t.feed(f) for f in t.contract.order},
                                       store, dates_per_job=args.dates_per_job)
        print(f"last applied date {replay.run(t.master())}")
    else:
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
