"""Rebuilt masters and what sets them apart: one document per product, a file taken back, lost values, late files.

All of them build on the same per-key summaries of the feed files as the history replay.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.operators.merge import (
    FEED_SLOTS,
    apply_summary,
    date_order,
    feed_steps,
    step_summaries,
)
from goldrecord.operators.normalise import align_master
from goldrecord.plans.common import (
    DATE_COLUMN,
    LOADED_COLUMN,
    Tables,
    master_output,
    steps_of,
    union_all,
)
from goldrecord.plans.history import dated_states, rebuild_master
from goldrecord.plans.quality import canonical_code, late_file_report
from goldrecord.products import CONTRACT_TABLE
from goldrecord.session import work_folder
from goldrecord.sources.feeds import rows_of_date
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.spec import Contract

log = logging.getLogger(__name__)

# Names that depend on the feed that created the document, whatever feed owns them.
NAME_COLUMNS = ("desnombreproducto", "desnombreproductowebredes")


def with_canonical_codes(df: DataFrame, key: str) -> DataFrame:
    """Codes without outer white space and leading zeros; NULL becomes ''."""
    return df.withColumn(key, F.coalesce(canonical_code(key), F.lit("")))


def merge_documents(master: DataFrame, key: str = "codsap") -> tuple[DataFrame, DataFrame]:
    """One document per key, and which documents went into which (`_id`, `merged_into`, key).

    The document with the smallest `_id` stays. Where it has no real value it takes the first
    one among the others, by ascending `_id`. Only repeated keys are aggregated.
    """
    groups = master.groupBy(key).agg(F.count("*").alias("__n"), F.min("_id").alias("merged_into")).where("__n > 1")
    repeated = master.join(groups, key)
    others = [c for c in master.columns if c not in ("_id", key)]
    body = ", ".join(f"{sql.lit(c)}, {sql.ident(c)}" for c in ["_id", *others])
    merged = repeated.groupBy(key).agg(F.expr(f"min_by(named_struct({body}), _id)").alias("__own"), *[
        F.expr(f"min_by({sql.ident(c)}, _id) FILTER (WHERE {sql.is_real(sql.ident(c))})").alias(c) for c in others])
    merged = merged.selectExpr(key, "__own._id AS _id", *[
        sql.alias(f"coalesce({sql.ident(c)}, {sql.field('__own', c)})", c) for c in others])
    single = master.join(groups, key, "left_anti")
    return single.unionByName(merged), repeated.where("_id <> merged_into").select("_id", "merged_into", key)


def golden_master_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The master replayed with canonical codes: one document per product, however its code was written.

    Published as a snapshot, with the list of merged documents in a table beside it.
    """
    t = Tables(spark, folder)
    key = t.contract.master.key
    root = work_folder(spark, "golden")
    master, merges = merge_documents(with_canonical_codes(align_master(t.master(), t.contract.master), key), key)
    SnapshotStore(spark, f"{root}/merged_documents").publish(merges, kind="merged_documents")
    store = SnapshotStore(spark, f"{root}/master")
    feeds = {f: with_canonical_codes(t.feed(f), key) for f in t.contract.order}
    store.publish(rebuild_master(master, feeds, t.contract), kind="golden")
    log.info("documents merged into others are listed in %s/merged_documents", root)
    return master_output(store.read(), t.contract)


def file_steps(feed_tables: Mapping[str, DataFrame], contract: Contract) -> DataFrame:
    """The steps of all feeds, each file with an order value of its own: its date, then its feed's rank."""
    return feed_steps({f: steps_of(table, date_order() * FEED_SLOTS + contract.order.index(f))
                       for f, table in feed_tables.items()}, contract)


def feed_name(contract: Contract, rank: Column) -> Column:
    return F.get(F.array(*map(F.lit, contract.order)), rank.cast("int"))


def lost_values(master: DataFrame, feed_tables: Mapping[str, DataFrame], contract: Contract) -> DataFrame:
    """Values of the final master that a file replaced with a blank and that no later file filled again.

    Every document's state after each file that touched it is compared with the state before.
    Of a cell's changes between real and blank only the last one counts.
    """
    daily = step_summaries(file_steps(feed_tables, contract), contract, by=["__order"])
    states = dated_states(master, daily, contract)
    key = contract.master.key
    cols = [c for c in states.columns if c not in ("_id", key, "__order")]
    body = ", ".join(f"{sql.lit(c)}, {sql.ident(c)}" for c in cols)
    before = states.selectExpr(
        "*", f"lag(named_struct({body})) OVER (PARTITION BY _id ORDER BY __order ASC NULLS FIRST) AS __before")
    changes = ", ".join(
        f"CASE WHEN {sql.is_real(sql.field('__before', c))} <> {sql.is_real(sql.ident(c))} THEN "
        f"named_struct('column_name', {sql.lit(c)}, 'lost', "
        f"CASE WHEN {sql.is_blank(sql.ident(c))} THEN {sql.field('__before', c)} END) END" for c in cols)
    cells = before.where("__before IS NOT NULL").selectExpr(
        "_id", key, "__order", f"inline(filter(array({changes}), x -> x IS NOT NULL))")
    last = cells.groupBy("_id", key, "column_name").agg(F.max(F.struct("__order", "lost")).alias("x")).where("x.lost IS NOT NULL")
    return last.select("_id", key, "column_name", F.col("x.lost").alias("lost_value"),
                       feed_name(contract, F.col("x.__order") % FEED_SLOTS).alias("erased_by"),
                       F.expr(f"CAST(x.__order DIV {FEED_SLOTS} AS STRING)").alias("erased_on"))


def erased_values(spark: SparkSession, folder: str) -> DataFrame:
    """Master values that a feed wiped out with a blank, with the lost value and the file that did it."""
    t = Tables(spark, folder)
    return lost_values(t.master(), {f: t.feed(f) for f in t.contract.order}, t.contract)


def keep_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose key, NULL read as '', is in `keys` (column `__held`), or is not with `left_anti`."""
    return df.join(keys, F.coalesce(df[key], F.lit("")) == keys["__held"], how)


def differing_values(one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Documents of `one` beside those of `other` by `_id`: both `_id`s, and the cells whose values differ.

    `cells` lists `column_name` and both values under `names`. NULL equals ''.
    """
    cols = [c for c in one.columns if c != "_id"]
    a, b = (df.selectExpr(f"_id AS __{side}", "named_struct(" + ", ".join(
        f"{sql.lit(c)}, {sql.text(sql.ident(c))}" for c in cols) + f") AS {side}") for df, side in ((one, "one"), (other, "other")))
    cells = ", ".join(
        f"CASE WHEN {sql.field('one', c)} <> {sql.field('other', c)} THEN named_struct('column_name', {sql.lit(c)}, "
        f"'{names[0]}', {sql.field('one', c)}, '{names[1]}', {sql.field('other', c)}) END" for c in cols)
    return a.join(b, F.col("__one") == F.col("__other"), "left").selectExpr(
        "__one", "__other", "one", f"filter(array({cells}), x -> x IS NOT NULL) AS cells")


def withdraw_file(store: SnapshotStore, initial: DataFrame, feed_tables: Mapping[str, DataFrame],
                  contract: Contract, feed: str, date: str) -> DataFrame | None:
    """Publish the newest snapshot as if one feed's file of one date had never arrived.

    `store` holds the master that all files of `feed_tables` made from `initial`. Only products
    that the file holds are computed again; all other documents are taken over. Returns the
    documents that differ, or None if there is no such file.
    """
    key = contract.master.key
    keys = rows_of_date(feed_tables[feed], date).select(F.coalesce(key, F.lit("")).alias("__held")).distinct()
    if keys.isEmpty():
        log.warning("feed %s has no file for %s; nothing to withdraw", feed, date)
        return None
    left = dict(feed_tables) | {feed: feed_tables[feed].where(F.col(DATE_COLUMN) != date)}
    corrected = rebuild_master(keep_keys(initial, keys, key), {f: keep_keys(t, keys, key) for f, t in left.items()}, contract)
    before = store.latest()
    current = store.read(before)
    version = store.publish(keep_keys(current, keys, key, "left_anti").unionByName(corrected.select(*current.columns)),
                            withdrawn=f"{feed}-{date}")
    pairs = differing_values(keep_keys(current, keys, key), keep_keys(store.read(version), keys, key), ("current", "corrected"))

    def side(name: str) -> Column:
        return F.map_from_entries(F.transform("cells", lambda x: F.struct(x["column_name"], x[name]))).alias(name)

    # A removed document has nothing to compare with, so its cells are empty.
    return pairs.where("__other IS NULL OR size(cells) > 0").select(
        F.col("__one").alias("_id"), F.col(f"one.{key}").alias(key),
        F.when(F.col("__other").isNull(), "removed").otherwise("changed").alias("change"), side("current"), side("corrected"))


def feed_file_withdrawal(spark: SparkSession, folder: str, feed: str = "erp", date: str = "20261028") -> DataFrame:
    """Documents of the current master that change when one feed file is taken back; the corrected master is published."""
    t = Tables(spark, folder)
    feeds = {f: t.feed(f) for f in t.contract.order}
    store = SnapshotStore(spark, work_folder(spark, "withdrawal"))
    store.publish(rebuild_master(t.master(), feeds, t.contract), kind="replay")
    changed = withdraw_file(store, t.master(), feeds, t.contract, feed, date)
    if changed is None:
        return spark.createDataFrame([], f"_id string, {t.contract.master.key} string, change string, "
                                         "current map<string,string>, corrected map<string,string>")
    return changed


def landing_ranks(feed_tables: Mapping[str, DataFrame], contract: Contract) -> DataFrame:
    """Files in the order in which they landed: `__order` as in `file_steps`, and `__landed`, counted from 1.

    Ties go by feed, then by date. There is one row per file, so one window holds them all.
    """
    files = union_all([table.groupBy((date_order() * FEED_SLOTS + contract.order.index(f)).alias("__order")).agg(
        F.min(LOADED_COLUMN).alias("__at")) for f, table in feed_tables.items()])
    order = Window.orderBy("__at", F.col("__order") % FEED_SLOTS, "__order")
    return files.select("__order", F.row_number().over(order).cast("long").alias("__landed"))


def late_file_replay_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per late file, final master values that depend on whether files are applied by date or as they land.

    The rows of the late files' products are reduced to steps once. Both orders are summaries
    of the same steps.
    """
    t = Tables(spark, folder)
    contract, key = t.contract, t.contract.master.key
    feeds = {f: t.feed(f) for f in contract.order}
    late = F.broadcast(late_file_report(spark, folder).select("feed", DATE_COLUMN))
    held = union_all([table.select(F.lit(f).alias("feed"), DATE_COLUMN, F.coalesce(key, F.lit("")).alias("__held"))
                      for f, table in feeds.items()]).join(late, ["feed", DATE_COLUMN]).distinct()
    keys = held.select("__held").distinct()
    master = keep_keys(align_master(t.master(), contract.master), keys, key)
    steps = file_steps({f: keep_keys(table, keys, key) for f, table in feeds.items()}, contract)
    landed = steps.join(F.broadcast(landing_ranks(feeds, contract)), "__order").drop("__order").withColumnRenamed("__landed", "__order")
    by_date, by_landing = (apply_summary(master, step_summaries(s, contract), contract) for s in (steps, landed))
    cells = differing_values(by_date, by_landing, ("replay_value", "stream_value")) \
        .select(F.col("__one").alias("_id"), F.col(f"one.{key}").alias(key), F.inline("cells"))
    listed = t.table(CONTRACT_TABLE).select("feed", "column_name").unionByName(spark.createDataFrame(
        [(f, c) for f in contract.order for c in NAME_COLUMNS], "feed string, column_name string"))
    return held.join(cells, held["__held"] == cells[key]).join(F.broadcast(listed.distinct()), ["feed", "column_name"], "left_semi") \
        .select("feed", DATE_COLUMN, "_id", key, "column_name", "replay_value", "stream_value")
