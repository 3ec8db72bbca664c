"""Bringing the master up to date from a folder of delivered CSV files, one per feed and date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from goldrecord.operators.normalise import check_contract
from goldrecord.plans.daily import RunReport
from goldrecord.plans.history import rebuild_master
from goldrecord.sources.feeds import list_delivered, read_delivered
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.spec import Contract

log = logging.getLogger(__name__)


def apply_deliveries(spark: SparkSession, files: str, store: SnapshotStore, contract: Contract,
                     initial: DataFrame) -> list[RunReport]:
    """Apply every file of the folder `files`, oldest date first, and publish the master once.

    Starts from the newest snapshot of `store`, or from `initial` while it is empty. Within a
    date the contract's feed order holds. Returns per date which feeds were applied and which
    had no file; those are skipped. Unknown feeds, missing contract columns and unreadable
    files stop the job before anything is published.
    """
    found = list_delivered(spark, files)
    for f in found:
        contract.feed(f.feed)
    dates = sorted({f.date for f in found})
    reports = {d: RunReport(d) for d in dates}
    for date in dates:
        present = {f.feed for f in found if f.date == date and f.header}
        for feed in contract.order:
            (reports[date].applied if feed in present else reports[date].missing).append(feed)
        for feed in reports[date].missing:
            log.warning("feed %s has no file for %s; skipped", feed, date)
    tables = {}
    for feed in contract.order:
        own = [f for f in found if f.feed == feed and f.header]
        for f in own:
            missing = [c for c in contract.feed(feed).read if c not in f.header]
            if missing:
                raise ValueError(f"{f.path} lacks contract columns {missing}")
        rows = read_delivered(spark, own)
        if rows is not None:
            check_contract(rows, contract.feed(feed))
            tables[feed] = rows
    if tables:
        current = store.read() if store.exists() else initial
        version = store.publish(rebuild_master(current, tables, contract), kind="deliveries",
                                missing={d: r.missing for d, r in reports.items() if r.missing})
        for r in reports.values():
            r.version = version
    return list(reports.values())
