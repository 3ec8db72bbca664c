"""Applying feed files to the product master and publishing snapshots.

The daily job takes one feed (or all feeds) and one date: it reads that date's
rows, normalises them, keeps one row per key, and applies them to the newest
master snapshot in one join: unknown keys are inserted with a stable document
id, known keys follow the feed's column rules, all other documents stay as they
are. Inserts and updates are published together, as one new snapshot version.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.functions.fields import pack_fields
from goldrecord.operators.merge import apply_steps, matched_records, new_records, survivorship
from goldrecord.operators.normalise import align_master
from goldrecord.plans.common import (
    DATE_COLUMN,
    DEFAULT_DATE,
    Tables,
    batch_of,
    master_output,
    steps_of,
)
from goldrecord.session import work_folder
from goldrecord.sources.feeds import read_dated_csv, rows_of_date
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.spec import Contract

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """What a run applied and what it skipped for lack of a file."""

    date: str
    applied: list[str] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)
    version: int | None = None


def feeds_with_rows(spark: SparkSession, feed_tables: Mapping[str, DataFrame], date: str,
                    feeds: Sequence[str]) -> list[str]:
    """Which feeds have a file (any row) for the date, found in one small job.

    Feeds without a table have none.
    """
    probes = [rows_of_date(feed_tables[f], date).select(F.lit(f).alias("feed")).limit(1)
              for f in feeds if f in feed_tables]
    if not probes:
        return []
    u = probes[0]
    for p in probes[1:]:
        u = u.unionByName(p)
    found = {r[0] for r in u.collect()}
    return [f for f in feeds if f in found]


def delivered_files(spark: SparkSession, folder: str, date: str,
                    feeds: Sequence[str]) -> dict[str, DataFrame]:
    """The delivered CSV files `<folder>/<feed>-<date>.csv` as feed tables; missing ones are left out."""
    found = {f: read_dated_csv(spark, f"{folder.rstrip('/')}/{f}", date) for f in feeds}
    return {f: rows.withColumn(DATE_COLUMN, F.lit(date)) for f, rows in found.items() if rows is not None}


def empty_master(spark: SparkSession, contract: Contract) -> DataFrame:
    cols = ["_id", *contract.master.columns]
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))


def insert_all(batch: DataFrame, contract: Contract) -> DataFrame:
    """A first master from one deduped batch: every row inserted, no rule applied."""
    key = contract.master.key
    return batch.select(F.md5(F.col(key)).alias("_id"),
                        *[F.col(f"`{c}`") for c in contract.master.columns])


def next_master(spark: SparkSession, contract: Contract, master: DataFrame | None,
                feed_tables: Mapping[str, DataFrame], date: str,
                feeds: Sequence[str] | None = None) -> tuple[DataFrame | None, RunReport]:
    """The master after applying the given feeds' files of one date, in feed order.

    Returns None as the frame when no feed has a file for the date.
    """
    feeds = [f for f in contract.order if f in (feeds or contract.order)]
    report = RunReport(date=date)
    present = feeds_with_rows(spark, feed_tables, date, feeds)
    report.applied = present
    report.missing = [f for f in feeds if f not in present]
    for f in report.missing:
        log.warning("feed %s has no file for %s; skipped", f, date)
    if not present:
        return None, report
    steps = {f: steps_of(rows_of_date(feed_tables[f], date)) for f in present}
    if master is None:
        if len(present) == 1:
            b = batch_of(contract, present[0], rows_of_date(feed_tables[present[0]], date))
            return insert_all(b, contract), report
        master = empty_master(spark, contract)
    return apply_steps(master, steps, contract), report


def run_date(spark: SparkSession, store: SnapshotStore, contract: Contract,
             feed_tables: Mapping[str, DataFrame], date: str,
             feeds: Sequence[str] | None = None, initial: DataFrame | None = None) -> RunReport:
    """Apply one date's files to the newest snapshot and publish the result once.

    `initial` is the master to start from while the store is still empty.
    With no file for the date nothing is published.
    """
    current = store.read() if store.exists() else initial
    result, report = next_master(spark, contract, current, feed_tables, date, feeds)
    if result is not None:
        report.version = store.publish(result, date=date, feeds=report.applied,
                                       missing=report.missing)
    return report


def _run_and_publish(spark: SparkSession, folder: str, job: str, feeds: Sequence[str],
                     date: str, start_empty: bool = False,
                     order: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, folder, order)
    store = SnapshotStore(spark, work_folder(spark, job))
    initial = None if start_empty else t.master()
    tables = {f: t.feed(f) for f in feeds}
    report = run_date(spark, store, t.contract, tables, date, feeds, initial=initial)
    result = store.read() if report.version is not None else initial
    if result is None:
        result = empty_master(spark, t.contract)
    return master_output(result, t.contract)


def feed_daily_run(spark: SparkSession, folder: str, feed: str = "erp",
                   date: str = DEFAULT_DATE) -> DataFrame:
    """One feed's file of one date applied to the stored master, published as a new snapshot.

    `feed` may be 'all', which applies every feed of the date in feed order.
    """
    t = Tables(spark, folder)
    feeds = list(t.contract.order) if feed == "all" else [t.contract.feed(feed).name]
    return _run_and_publish(spark, folder, f"daily-{feed}-{date}", feeds, date)


def consolidate_feeds(spark: SparkSession, folder: str, date: str = DEFAULT_DATE,
                      order: Sequence[str] | None = None) -> DataFrame:
    """All feeds of one date applied in `order` (erp, catalog, web) and published once."""
    feeds = list(Tables(spark, folder, order).contract.order)
    return _run_and_publish(spark, folder, f"consolidate-{date}", feeds, date, order=order)


def feed_upsert(spark: SparkSession, folder: str, feed: str = "web",
                date: str = DEFAULT_DATE) -> DataFrame:
    """The master after one feed's file of one date, computed and not published.

    New keys are inserted as the feed sends them, matched documents follow the
    feed's column rules, every other document stays as stored; one full outer
    join of the master with the file's one-row-per-key batch. With no file for
    the date the master is returned unchanged.
    """
    t = Tables(spark, folder)
    spec = t.contract.feed(feed)
    rows = rows_of_date(t.feed(spec.name), date)
    master = align_master(t.master(), t.contract.master)
    return master_output(apply_steps(master, {spec.name: steps_of(rows)}, t.contract), t.contract)


def bootstrap_load(spark: SparkSession, folder: str, date: str = DEFAULT_DATE,
                   store: SnapshotStore | None = None) -> DataFrame:
    """The first master, made from the first ERP file when `store` (default: a new one) is empty."""
    t = Tables(spark, folder)
    store = store or SnapshotStore(spark, work_folder(spark, "bootstrap"))
    if store.exists():
        raise RuntimeError("a master snapshot exists already; bootstrap only starts a store")
    run_date(spark, store, t.contract, {"erp": t.feed("erp")}, date, ["erp"])
    result = store.read()
    if result is None:
        result = empty_master(spark, t.contract)
    return pack_fields(result, keep=["_id", t.contract.master.key])


def _erp_batch(t: Tables, date: str) -> DataFrame:
    return batch_of(t.contract, "erp", rows_of_date(t.feed("erp"), date))


def master_append(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Products the master lacks, from one ERP file, added with stable ids; new snapshot."""
    t = Tables(spark, folder)
    master = align_master(t.master(), t.contract.master)
    added = insert_all(new_records(_erp_batch(t, date), master), t.contract)
    extras = [c for c in master.columns if c not in added.columns]
    added = added.select("*", *[F.lit(None).cast("string").alias(c) for c in extras])
    store = SnapshotStore(spark, work_folder(spark, "append"))
    store.publish(master.unionByName(added), date=date, kind="append")
    return master_output(store.read(), t.contract)


def survivorship_rows(t: Tables, feed: str, date: str) -> DataFrame:
    """Matched documents after one feed's rules, as full rows."""
    batch = batch_of(t.contract, feed, rows_of_date(t.feed(feed), date))
    master = align_master(t.master(), t.contract.master)
    return survivorship(matched_records(batch, master), t.contract, feed)


def _survivorship(spark, folder, feed, date):
    t = Tables(spark, folder)
    return pack_fields(survivorship_rows(t, feed, date), keep=["_id", t.contract.master.key])


def erp_survivorship(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Master documents matched by one ERP file, after the ERP ownership rules."""
    return _survivorship(spark, folder, "erp", date)


def catalog_survivorship(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Master documents matched by one catalogue file, after the catalogue rules."""
    return _survivorship(spark, folder, "catalog", date)


def web_survivorship(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Master documents matched by one web file, after the web rules."""
    return _survivorship(spark, folder, "web", date)


def master_replace_by_id(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Stored documents replaced by their updated rows (same _id); new snapshot."""
    t = Tables(spark, folder)
    master = align_master(t.master(), t.contract.master)
    updated = survivorship_rows(t, "erp", date)
    ids = updated.select(F.col("_id").alias("__uid"))
    kept = master.join(ids, master["_id"] == ids["__uid"], "left_anti")
    store = SnapshotStore(spark, work_folder(spark, "replace"))
    store.publish(kept.unionByName(updated.select(*master.columns)), date=date, kind="replace")
    return master_output(store.read(), t.contract)


def new_records_job(spark: SparkSession, folder: str, feed: str = "web",
                    date: str = DEFAULT_DATE) -> DataFrame:
    """Feed rows of one date whose product code the master lacks; repeats kept."""
    t = Tables(spark, folder)
    batch = batch_of(t.contract, feed, rows_of_date(t.feed(feed), date), dedupe=False)
    return pack_fields(new_records(batch, t.master()), keep=[t.contract.master.key])


def matched_records_job(spark: SparkSession, folder: str, feed: str = "web",
                        date: str = DEFAULT_DATE) -> DataFrame:
    """Every pair of a feed row of one date and a master document with the same code."""
    t = Tables(spark, folder)
    ms = t.contract.master
    batch = batch_of(t.contract, feed, rows_of_date(t.feed(feed), date), dedupe=False)
    master = align_master(t.master(), ms)
    pairs = matched_records(batch, master)
    old_names = [c for c in master.columns if c != "_id"]

    def as_map(side, names):
        kv = []
        for c in names:
            kv += [F.lit(c), F.coalesce(F.col(side)[c], F.lit(""))]
        return F.create_map(*kv)

    return pairs.select(F.col("old")["_id"].alias("_id"), F.col("old")[ms.key].alias(ms.key),
                        as_map("new", ms.columns).alias("new"),
                        as_map("old", old_names).alias("old"))


def _compared(t: Tables, date: str, feeds: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The master after the feeds' files of one date, each document beside its stored values; and the compared columns."""
    master = align_master(t.master(), t.contract.master)
    after = apply_steps(master, {f: steps_of(rows_of_date(t.feed(f), date)) for f in feeds}, t.contract, before=True)
    return after, [c for c in master.columns if c != "_id"]


def _differs(c: str) -> str:
    return f"{sql.text(sql.ident(c))} <> {sql.text(sql.field('__before', c))}"


def snapshot_diff(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Each document classified as inserted, updated or unchanged by one date's consolidation."""
    t = Tables(spark, folder)
    after, cols = _compared(t, date, t.contract.order)
    diffs = " + ".join(f"CAST({_differs(c)} AS INT)" for c in cols)
    return after.selectExpr(
        "_id", t.contract.master.key, "__before IS NULL AS added",
        f"CASE WHEN __before IS NULL THEN 0 ELSE {diffs} END AS changed_columns").selectExpr(
        "_id", t.contract.master.key,
        "CASE WHEN added THEN 'inserted' WHEN changed_columns > 0 THEN 'updated' ELSE 'unchanged' END AS change", "changed_columns")


def column_change_audit(spark: SparkSession, folder: str, feed: str = "erp",
                        date: str = DEFAULT_DATE) -> DataFrame:
    """Every document column one feed run changed, with old and new values."""
    t = Tables(spark, folder)
    after, cols = _compared(t, date, [feed])
    cells = ", ".join(
        f"CASE WHEN {_differs(c)} THEN named_struct('column_name', {sql.lit(c)}, 'old_value', {sql.text(sql.field('__before', c))}, "
        f"'new_value', {sql.text(sql.ident(c))}) END" for c in cols)
    return after.where("__before IS NOT NULL").selectExpr(
        "_id", t.contract.master.key, f"inline(filter(array({cells}), x -> x IS NOT NULL))")
