"""Replaying the dated feed history into the master.

Two forms give the same master:

* `HistoryReplay` publishes a snapshot after every date, oldest first. Every
  date's per-key summaries are computed up front in one aggregation and
  staged by date; a chunk of dates is then applied in one job that writes the
  master as of each of its dates, and each date is committed in order. The
  run records each applied date in the snapshot log and resumes after the
  last complete one when restarted.
* `rebuild_master` computes the master after any prefix of dates in one pass
  over all steps (see `operators.merge`), without intermediate snapshots. The
  as-of, provenance and count reports use it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.operators.merge import (
    FEED_SLOTS,
    apply_steps,
    apply_summary,
    feed_steps,
    step_position_sql,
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
from goldrecord.session import work_folder
from goldrecord.sources.snapshots import CURRENT, SnapshotStore
from goldrecord.spec import Contract

log = logging.getLogger(__name__)

# Date up to which the as-of report rebuilds the master by default.
DEFAULT_AS_OF = "20261001"


def _rows(feed_tables: Mapping[str, DataFrame], until: str | None = None):
    rows = {}
    for f, t in feed_tables.items():
        if until is not None:
            t = t.where(F.col(DATE_COLUMN) <= F.lit(until))
        rows[f] = steps_of(t)
    return rows


def rebuild_master(master: DataFrame, feed_tables: Mapping[str, DataFrame], contract: Contract,
                   until: str | None = None, provenance=()) -> DataFrame:
    """The master after every dated file up to `until` (all by default), in one pass."""
    return apply_steps(align_master(master, contract.master), _rows(feed_tables, until),
                       contract, provenance=provenance)


def running_summaries(daily: DataFrame) -> DataFrame:
    """Per-(date, key) summaries accumulated over dates: each row covers all dates up to its own.

    Windows are per key, and a key has at most one row per date, so each
    window holds at most as many rows as there are dates.
    """
    w = Window.partitionBy("__ekey").orderBy("__order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = []
    for c in daily.columns:
        if c in ("__ekey", "__order"):
            running.append(F.col(c))
        elif c.endswith("__n"):
            running.append(F.sum(c).over(w).alias(c))
        elif c.endswith("__first_pos") or c.endswith("__first") or "__fillreal__" in c:
            running.append(F.min(c).over(w).alias(c))
        else:
            running.append(F.max(c).over(w).alias(c))
    return daily.select(*running)


def dated_states(master: DataFrame, daily: DataFrame, contract: Contract) -> DataFrame:
    """Every document's state after each date that touched it, plus its stored state.

    Rows carry `__order`: the date, or NULL for the state before any date of
    `daily` (absent for documents inserted by one of those dates).
    """
    master = align_master(master, contract.master)
    states = apply_summary(master, running_summaries(daily), contract, carry=["__order"])
    stored = master.withColumn("__order", F.lit(None).cast(states.schema["__order"].dataType))
    return states.where(F.col("__order").isNotNull()).unionByName(stored)


def validity_spans(states: DataFrame) -> DataFrame:
    """States with `__from` (their date) and `__until` (the document's next state's date)."""
    order = Window.partitionBy("_id").orderBy(F.col("__order").asc_nulls_first())
    return (states.withColumn("__until", F.lead("__order").over(order).cast("long"))
            .withColumn("__from", F.col("__order").cast("long")).drop("__order"))


def dated_spans(master: DataFrame, daily: DataFrame, contract: Contract) -> DataFrame:
    """The states of `dated_states` with their `validity_spans`, without a shuffle of whole states.

    All documents of a key change on the same dates, so the summaries tell how long each state is valid.
    """
    master = align_master(master, contract.master)
    dates = Window.partitionBy("__ekey").orderBy("__order")
    summary = running_summaries(daily).withColumn("__until", F.lead("__order").over(dates))
    states = apply_summary(master, summary, contract, carry=["__order", "__until"]) \
        .where(F.col("__order").isNotNull()).withColumnRenamed("__order", "__from")
    first = daily.groupBy("__ekey").agg(F.min("__order").alias("__until"))
    stored = master.join(first, F.col(contract.master.key) == F.col("__ekey"), "left") \
        .withColumn("__from", F.lit(None).cast("long")).drop("__ekey")
    return states.unionByName(stored)


class HistoryReplay:
    """A resumable replay of all feed files into a snapshot store, oldest date first.

    Dates are applied in chunks: one job computes, from the last committed
    snapshot, every state each document takes during the chunk with the dates
    it is valid for, and writes them once; then each date's snapshot (the
    states valid on that date) is committed in date order with the date in
    the log.
    A restarted run continues after the last committed date; dates of a chunk
    that was stopped before its commit are applied again from the previous
    complete snapshot.
    With `changes`, each state is stored with the names of the columns that it
    changed, so that `change_feed` need not compare the states again.
    """

    def __init__(self, spark: SparkSession, contract: Contract,
                 feed_tables: Mapping[str, DataFrame], store: SnapshotStore,
                 dates_per_job: int = 64, changes: bool = False):
        self.spark = spark
        self.contract = contract
        self.feed_tables = feed_tables
        self.store = store
        self.dates_per_job = dates_per_job
        self.changes = changes
        self.stage_store = SnapshotStore(spark, store.root + "/_staged_steps")

    def _files(self) -> dict[str, list[int]]:
        """Rows and landing time of every dated file, which tell new and resent files."""
        out = {}
        for feed, table in self.feed_tables.items():
            found = table.groupBy(DATE_COLUMN).agg(F.count("*"), F.max(F.unix_micros(LOADED_COLUMN)))
            out |= {f"{date}/{feed}": [rows, landed] for date, rows, landed in found.collect()}
        return out

    def _stage(self) -> int:
        """The version that holds the per-(date, key) summaries of all files as they are now.

        They are written once and reused until a file is added or sent again.
        """
        files = self._files()
        if self.stage_store.metadata().get("files") == files:
            return self.stage_store.latest()
        steps = feed_steps(_rows(self.feed_tables), self.contract)
        summary = step_summaries(steps, self.contract, by=["__order"])
        # Sorted by date within each file, so a chunk's date filter skips row groups by their
        # statistics; no folder per date, so the file count does not grow with the dates.
        return self.stage_store.publish(summary.sortWithinPartitions("__order"), kind="staged_steps", files=files)

    def dates(self) -> list[int]:
        staged = self.stage_store.read(self._stage())
        return [r[0] for r in staged.select("__order").distinct().orderBy("__order").collect()]

    def _last_replayed(self, stage: int | None = None) -> int | None:
        """The newest version that a replay committed.

        With `stage`, the newest one whose files, up to its date, are those of that stage.
        Versions that other jobs published in between do not count.
        """
        def until(version: int, date: str) -> dict:
            files = self.stage_store.metadata(version)["files"]
            return {f: v for f, v in files.items() if int(f.split("/")[0]) <= int(date)}

        for version in reversed(self.store.versions()):
            meta = self.store.metadata(version)
            if "stage" in meta and (stage is None or until(meta["stage"], meta["as_of"]) == until(stage, meta["as_of"])):
                return version
        return None

    def last_applied(self) -> int | None:
        version = self._last_replayed()
        return int(self.store.metadata(version)["as_of"]) if version is not None else None

    def run(self, initial: DataFrame, stop_after: int | None = None) -> int | None:
        """Apply the remaining dates; stop after `stop_after` of them when given.

        A file that is new or was sent again for an applied date takes the replay back to
        the snapshot before that date. Returns the last applied date.
        """
        stage = self._stage()
        staged = self.stage_store.read(stage)
        base = self._last_replayed(stage)
        done = int(self.store.metadata(base)["as_of"]) if base is not None else None
        todo = [d for d in self.dates() if done is None or d > done]
        if not todo and base is not None and base != self.store.latest():
            self.store.publish(self.store.read(base), as_of=str(done), stage=stage)
        if stop_after is not None:
            todo = todo[:stop_after]
        for i in range(0, len(todo), self.dates_per_job):
            chunk = todo[i:i + self.dates_per_job]
            current = self.store.read(base) if base is not None else initial
            daily = staged.where(F.col("__order").between(chunk[0], chunk[-1]))
            if self.changes:
                states = dated_states(current, daily, self.contract)
                # In the order of the validity spans, so both share one shuffle.
                spans = validity_spans(changes_from_previous(
                    states, [c for c in states.columns if c not in ("_id", "__order")]))
            else:
                spans = dated_spans(current, daily, self.contract)
            base = self.store.publish_spans(spans, chunk, stage=stage)[-1]
            log.info("replay applied %s to %s", chunk[0], chunk[-1])
        return self.last_applied()


def history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The current master rebuilt by applying every dated file, oldest date first."""
    t = Tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "history"))
    replay = HistoryReplay(spark, t.contract, {f: t.feed(f) for f in t.contract.order}, store)
    replay.run(t.master())
    return master_output(store.read() if store.exists() else t.master(), t.contract)


def replay_restart(spark: SparkSession, folder: str, first_run_dates: int | None = None) -> DataFrame:
    """The replay run as a job that is stopped and restarted, ending with the same master.

    The first run stops after `first_run_dates` dates (half of them by
    default); a second run, built from nothing but the store, resumes.
    """
    t = Tables(spark, folder)
    root = work_folder(spark, "restartable")
    tables = {f: t.feed(f) for f in t.contract.order}
    first = HistoryReplay(spark, t.contract, tables, SnapshotStore(spark, root))
    n = len(first.dates())
    first.run(t.master(), stop_after=first_run_dates if first_run_dates is not None else n // 2)
    again = HistoryReplay(spark, t.contract, tables, SnapshotStore(spark, root))
    again.run(t.master())
    store = SnapshotStore(spark, root)
    return master_output(store.read() if store.exists() else t.master(), t.contract)


def master_as_of_date(spark: SparkSession, folder: str, date: str = DEFAULT_AS_OF) -> DataFrame:
    """The master as it stood at the end of a feed date, rebuilt in one pass."""
    t = Tables(spark, folder)
    tables = {f: t.feed(f) for f in t.contract.order}
    return master_output(rebuild_master(t.master(), tables, t.contract, until=date), t.contract)


def _feed_of_pos(contract: Contract, pos: str) -> str:
    whens = " ".join(f"WHEN {i} THEN {sql.lit(f)}" for i, f in enumerate(contract.order))
    return f"CASE CAST({pos} % {FEED_SLOTS} AS INT) {whens} END"


def _date_of_pos(pos: str) -> str:
    return f"CAST(CAST({pos} DIV {FEED_SLOTS} AS BIGINT) AS STRING)"


def product_name_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of the rebuilt master, the feed and date that last wrote its name."""
    t = Tables(spark, folder)
    c = "desnombreproducto"
    tables = {f: t.feed(f) for f in t.contract.order}
    final = rebuild_master(t.master(), tables, t.contract, provenance=[c])
    pos = sql.ident(f"__wpos__{c}")
    return final.selectExpr(
        "_id", t.contract.master.key, sql.ident(c),
        f"CASE WHEN {pos} IS NULL THEN 'snapshot' ELSE {_feed_of_pos(t.contract, pos)} END "
        "AS name_source",
        f"CASE WHEN {pos} IS NOT NULL THEN {_date_of_pos(pos)} END AS name_date")


def replay_insert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and date of the replay: products created, documents updated, batch keys."""
    t = Tables(spark, folder)
    key = t.contract.master.key
    # Keys are counted per file, so only key and date are read.
    steps = union_all([steps_of(t.feed(f)).selectExpr(
        f"coalesce({sql.ident(key)}, '') AS __key", f"{step_position_sql(t.contract, f)} AS __pos") for f in t.contract.order]).distinct()
    stored = t.master().groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__docs"))
    first = steps.groupBy("__key").agg(F.min("__pos").alias("__first"))
    j = steps.join(first, "__key").join(stored, "__key", "left")
    new_here = F.col("__docs").isNull() & (F.col("__pos") == F.col("__first"))
    docs_before = F.when(F.col("__docs").isNotNull(), F.col("__docs")) \
        .when(F.col("__pos") > F.col("__first"), F.lit(1)).otherwise(F.lit(0))
    agg = j.groupBy("__pos").agg(
        F.sum(new_here.cast("long")).alias("inserted"),
        F.sum(docs_before.cast("long")).alias("updated"),
        F.count(F.lit(1)).alias("batch_keys"))
    return agg.selectExpr(f"{_feed_of_pos(t.contract, '__pos')} AS feed",
                          f"{_date_of_pos('__pos')} AS feed_date",
                          "inserted", "updated", "batch_keys")


def changes_from_previous(df: DataFrame, cols: list[str], partition: str = "_id",
                          order: str = "__order") -> DataFrame:
    """Adds `__first` (no earlier row in the partition) and `__changed`, the sorted names of
    `cols` whose value (NULL read as '') differs from the previous row's.

    Rows are packed into one struct before the window, which then computes one
    offset value per row however wide the rows are. A struct built within the
    window would be shuffled beside the columns that it copies.
    """
    w = f"OVER (PARTITION BY {sql.ident(partition)} ORDER BY {sql.ident(order)} ASC NULLS FIRST)"
    packed = df.select(partition, order, F.struct("*").alias("__row"))
    # Both window columns stay as they are, so later windows over them need no further shuffle.
    with_prev = packed.selectExpr("*", f"lag(__row) {w} AS __prev").selectExpr(
        *[sql.ident(c) if c in (partition, order) else f"__row.{sql.ident(c)}" for c in df.columns], "__prev")
    diffs = ", ".join(
        f"CASE WHEN {sql.text(sql.ident(c))} <> {sql.text('__prev.' + sql.ident(c))} "
        f"THEN {sql.lit(c)} END" for c in cols)
    return with_prev.selectExpr(
        "*", "__prev IS NULL AS __first",
        f"array_sort(filter(array({diffs}), x -> x IS NOT NULL)) AS __changed").drop("__prev")


def master_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's versions over the feed dates, with validity and changed columns.

    The per-(date, key) summaries are accumulated over dates, which gives each
    document's state after every date that touched it in one pass. Dates that
    change nothing make no version; each window holds one document's dates.
    """
    t = Tables(spark, folder)
    contract = t.contract
    steps = feed_steps(_rows({f: t.feed(f) for f in contract.order}), contract)
    daily = step_summaries(steps, contract, by=["__order"])
    master = align_master(t.master(), contract.master)
    with_start = dated_states(master, daily, contract)
    cols = [c for c in master.columns if c != "_id"]
    marked = changes_from_previous(with_start, cols)
    kept = marked.where(F.col("__first") | (F.size("__changed") > 0)) \
        .select("_id", contract.master.key, "__order", "__first", "__changed")
    order = Window.partitionBy("_id").orderBy(F.col("__order").asc_nulls_first())
    valid_from = F.col("__order").cast("string")
    return kept.select(
        "_id", contract.master.key,
        (F.row_number().over(order) - 1).cast("int").alias("version"),
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(order).alias("valid_to"),
        F.when(F.col("__first"), F.array().cast("array<string>"))
        .otherwise(F.col("__changed")).alias("changed_columns"))


def change_feed(store: SnapshotStore, contract: Contract) -> DataFrame:
    """Per committed version of a replay store: documents inserted or changed, and which columns.

    Read from the published row versions: within each written folder, a
    document's states are ordered by the date they became valid, and each
    state that starts on a committed date is compared with the state before
    it, unless the replay stored its changes. States a date touched without
    changing any value (NULL equal to '') are left out. Windows are per
    document, so each holds at most one state per date.
    """
    spark = store.spark
    parts = []
    for path, commits in store.span_batches().items():
        spans = spark.read.parquet(path)
        versions = spark.createDataFrame(
            [(int(d), v, d) for v, d in commits], "__from long, version int, as_of string")
        if "__changed" not in spans.columns:
            cols = [c for c in spans.columns if c not in ("_id", "__from", "__until", CURRENT)]
            spans = changes_from_previous(spans, cols, order="__from")
        marked = spans.select(
            "_id", contract.master.key, "__from",
            # No earlier state of the document in this folder: it was inserted.
            F.when(F.col("__first"), F.lit("inserted")).otherwise(F.lit("updated"))
            .alias("change"), F.col("__changed").alias("changed_columns"))
        changed = marked.where(F.col("__from").isNotNull()
                               & ((F.col("change") == "inserted")
                                  | (F.size("changed_columns") > 0)))
        # One row per committed date: bounded by the number of dates, so broadcast.
        parts.append(changed.join(F.broadcast(versions), "__from").select(
            "version", "as_of", "_id", contract.master.key, "change",
            F.when(F.col("change") == "inserted", F.array().cast("array<string>"))
            .otherwise(F.col("changed_columns")).alias("changed_columns")))
    if not parts:
        return spark.createDataFrame(
            [], f"version int, as_of string, _id string, {contract.master.key} string, "
                "change string, changed_columns array<string>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The replay's change feed: per snapshot version, inserted and changed documents.

    Runs the history replay into a fresh store, then reads the change of each
    committed version from the row versions the replay published.
    """
    t = Tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "change-feed"))
    replay = HistoryReplay(spark, t.contract, {f: t.feed(f) for f in t.contract.order}, store, changes=True)
    replay.run(t.master())
    return change_feed(store, t.contract)


# Reference SQL (DuckDB dialect) for the replay counts: steps are files ordered by
# date, then erp, catalog, web; keys are compared exactly with NULL read as ''. A key
# is inserted by its first step unless the stored master has it; a step updates every
# document that exists for its keys before it runs.
REPLAY_INSERT_COUNTS_SQL = """
WITH steps AS (
  SELECT DISTINCT 'erp' AS feed, feed_date || '0' AS pos, feed_date, coalesce(codsap, '') AS k
  FROM erp_feed
  UNION ALL SELECT DISTINCT 'catalog', feed_date || '1', feed_date, coalesce(codsap, '')
  FROM catalog_feed
  UNION ALL SELECT DISTINCT 'web', feed_date || '2', feed_date, coalesce(codsap, '')
  FROM web_feed
), firsts AS (SELECT k, min(pos) AS first_pos FROM steps GROUP BY k),
docs AS (SELECT codsap AS k, count(*) AS n FROM master_products GROUP BY codsap)
SELECT s.feed, s.feed_date,
       count(*) FILTER (WHERE d.n IS NULL AND s.pos = f.first_pos) AS inserted,
       sum(CASE WHEN d.n IS NOT NULL THEN d.n WHEN s.pos > f.first_pos THEN 1 ELSE 0 END)
         AS updated,
       count(*) AS batch_keys
FROM steps s JOIN firsts f ON s.k = f.k LEFT JOIN docs d ON s.k = d.k
GROUP BY s.feed, s.feed_date
"""

