"""Keeping the master current from feed files read as streams.

The three feed tables are read as file streams and unioned. Every micro-batch
is applied in `foreachBatch`: its files (one per feed and date) are ordered by
landing time, the earliest `loaded_at` of their rows, ties in feed order, and
applied to the newest snapshot in one join; the result is published as the
next snapshot together with the micro-batch id. A micro-batch whose id is
already published is skipped, so a restart from the checkpoint after a crash
neither repeats nor skips a file.

A dated file can come in several parts, and parts or whole files can come after
files that landed later. Then the products they hold are computed again from all
files received so far, so the result never depends on how the files were split
into micro-batches. Landed files must stay where they are for that.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.operators.merge import FEED_SLOTS, apply_steps, date_order
from goldrecord.operators.normalise import align_master
from goldrecord.plans.common import DATE_COLUMN, LOADED_COLUMN, Tables, master_output, union_all
from goldrecord.plans.rebuilds import keep_keys, landing_ranks
from goldrecord.products import FEED_TABLES
from goldrecord.session import work_folder
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.spec import Contract

log = logging.getLogger(__name__)


def landing_pattern(folder: str, feed: str) -> str:
    """A feed's files: a whole table in one file, a folder of part files, or files per landed date.

    Their footers give the schema.
    """
    return f"{folder.rstrip('/')}/{FEED_TABLES[feed]}*.parquet"


def feed_streams(spark: SparkSession, folder: str, t: Tables,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed tables as one stream, each row tagged with its feed in `__feed`."""
    parts = []
    for f in t.contract.order:
        pattern = landing_pattern(folder, f)
        reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        s = reader.parquet(pattern)
        parts.append(s.withColumn("__feed", F.lit(f)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def apply_received(current: DataFrame, initial: DataFrame, received: Mapping[str, DataFrame], new: set[tuple[str, str]],
                   contract: Contract) -> DataFrame:
    """`current` with the products of the `new` files (feed, date) computed again from all `received` rows.

    Other documents stay as they are. Files are applied in landing order.
    """
    key = contract.master.key
    keys = union_all([received[f].where(F.col(DATE_COLUMN).isin([d for g, d in new if g == f]))
                      .select(F.coalesce(key, F.lit("")).alias("__held")) for f in sorted({f for f, _ in new})]).distinct()
    # One row per file received.
    ranks = F.broadcast(landing_ranks(received, contract).withColumnRenamed("__order", "__file"))
    rows = {}
    for f, table in received.items():
        own = keep_keys(table, keys, key).withColumn("__file", date_order() * FEED_SLOTS + contract.order.index(f))
        rows[f] = own.join(ranks, "__file").withColumnRenamed("__landed", "__order")
    again = apply_steps(keep_keys(initial, keys, key), rows, contract)
    return keep_keys(current, keys, key, "left_anti").unionByName(again)


def apply_micro_batch(batch: DataFrame, epoch: int, store: SnapshotStore, contract: Contract,
                      initial: DataFrame, stream: str, landed_tables: Mapping[str, DataFrame]) -> None:
    """Apply one micro-batch's files in landing order and publish the snapshot once.

    Epochs count from 0 in every checkpoint, so they are compared only with those that the
    same `stream` (the id in its checkpoint) has published. `landed_tables` holds all files that
    have landed so far, this batch's and earlier ones among them.
    """
    published = (store.metadata(v) for v in reversed(store.versions()))
    last = next((m for m in published if m.get("stream") == stream), {})
    if last.get("epoch", -1) >= epoch:
        log.info("micro-batch %d already published; skipped", epoch)
        return
    # One narrow pass finds each file's landing time; it has one row per file
    # of the micro-batch, so it is collected and joined back as a broadcast.
    # The apply pass then reads only each feed's contract columns.
    files = batch.groupBy("__feed", DATE_COLUMN).agg(
        F.unix_micros(F.min(LOADED_COLUMN)).alias("landed")).collect()
    if not files:
        return
    initial = align_master(initial, contract.master)
    current = store.read() if store.exists() else initial
    before = last.get("files", {})
    now = {f"{r['__feed']}/{r[DATE_COLUMN]}": r["landed"] for r in files}
    seen = before | {f: min(at, before.get(f, at)) for f, at in now.items()}
    if before and (now.keys() & before.keys() or min(now.values()) <= max(before.values())):
        received = {}
        for f in contract.order:
            dates = [d for g, d in (name.split("/") for name in seen) if g == f]
            if dates:
                received[f] = landed_tables[f].where(F.col(DATE_COLUMN).isin(dates))
        new = {(r["__feed"], r[DATE_COLUMN]) for r in files}
        store.publish(apply_received(current, initial, received, new, contract), epoch=epoch, stream=stream, files=seen)
        return
    # Files that landed at the same time go by feed, then by date.
    files.sort(key=lambda r: (r["landed"], contract.order.index(r["__feed"]), r[DATE_COLUMN]))
    landing = batch.sparkSession.createDataFrame(
        [(r["__feed"], r[DATE_COLUMN], i) for i, r in enumerate(files)],
        f"__feed string, {DATE_COLUMN} string, __order long")
    present = {r["__feed"] for r in files}
    rows = {}
    for f in contract.order:
        if f in present:
            spec = contract.feed(f)
            part = batch.where(F.col("__feed") == f).join(F.broadcast(landing),
                                                          ["__feed", DATE_COLUMN])
            rows[f] = part.select(*[F.col(f"`{c}`") for c in spec.read], DATE_COLUMN, "__order")
    store.publish(apply_steps(current, rows, contract), epoch=epoch, stream=stream, files=seen)


def run_stream(spark: SparkSession, folder: str, store: SnapshotStore, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every feed file that has landed, then stop (an available-now trigger)."""
    t = Tables(spark, folder)
    contract = t.contract
    initial = t.master()
    stream = feed_streams(spark, folder, t, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        own_id = spark.read.text(f"{checkpoint}/metadata").first()[0]
        landed = {f: spark.read.parquet(landing_pattern(folder, f)) for f in contract.order}
        apply_micro_batch(batch, epoch, store, contract, initial, own_id, landed)

    query = (stream.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The master after upserting every landed feed file, read as streams, in landing order."""
    t = Tables(spark, folder)
    root = work_folder(spark, "stream")
    store = SnapshotStore(spark, f"{root}/master")
    run_stream(spark, folder, store, f"{root}/checkpoint")
    return master_output(store.read() if store.exists() else t.master(), t.contract)
