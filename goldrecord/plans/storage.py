"""Jobs at the edges: reading feeds and masters, exporting documents, warehouse loads."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions.fields import pack_fields
from goldrecord.operators.normalise import align_master
from goldrecord.plans.common import DATE_COLUMN, DEFAULT_DATE, Tables, master_output, raw_columns, union_all
from goldrecord.products import MASTER_TABLE, WAREHOUSE_TABLES
from goldrecord.session import work_folder
from goldrecord.sources.documents import read_documents, read_master, write_documents
from goldrecord.sources.feeds import is_missing_path, read_feed_csv, rows_of_date
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.sources.warehouse import bulk_load, declare_widths, latest_rows, upsert_rows, upsert_table

log = logging.getLogger(__name__)


def master_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored master document as one table, absent fields as NULL."""
    t = Tables(spark, folder)
    stored = read_master(spark, f"{folder.rstrip('/')}/{MASTER_TABLE}.parquet")
    return master_output(stored, t.contract)


def master_document_export(spark: SparkSession, folder: str) -> DataFrame:
    """The master written as JSON lines to a fresh folder and read back unchanged."""
    t = Tables(spark, folder)
    master = align_master(t.master(), t.contract.master)
    path = work_folder(spark, "documents")
    write_documents(master, path)
    back = read_documents(spark, path, columns=master.columns)
    return pack_fields(back, keep=["_id", t.contract.master.key])


def dated_feed_ingest(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """One date's ERP file as stored, raw columns only; a missing file gives no rows."""
    t = Tables(spark, folder)
    erp = t.feed("erp")
    rows = rows_of_date(erp, date).select(*raw_columns(erp))
    if rows.isEmpty():
        log.warning("no erp file for %s; skipped", date)
    return pack_fields(rows, keep=["codsap"])


def scan_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """A delivered feed CSV file read with every column as text, bound by header name."""
    return read_feed_csv(spark, path)


def _erp_batch_raw(t: Tables, date: str) -> DataFrame:
    erp = t.feed("erp")
    return rows_of_date(erp, date).select(*raw_columns(erp))


def warehouse_bulk_load(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The ERP load table overwritten with one date's raw file, staged as gzip CSV."""
    t = Tables(spark, folder)
    root = work_folder(spark, "warehouse")
    table = SnapshotStore(spark, f"{root}/erp_load")
    loaded = bulk_load(spark, _erp_batch_raw(t, date), f"{root}/stage-{date}", load_table=table)
    return pack_fields(loaded, keep=["codsap"])


def stored_warehouse(t: Tables, feed: str) -> DataFrame | None:
    """The stored warehouse table of a feed, or None if there is none yet."""
    if feed not in WAREHOUSE_TABLES:
        return None
    try:
        return t.table(WAREHOUSE_TABLES[feed])
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None


def warehouse_upsert(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """One date's raw ERP file loaded, then upserted by key into the ERP warehouse table.

    A warehouse table that does not exist yet counts as empty.
    """
    t = Tables(spark, folder)
    root = work_folder(spark, "warehouse")
    batch = _erp_batch_raw(t, date)
    load = SnapshotStore(spark, f"{root}/erp_load")
    bulk_load(spark, batch, f"{root}/stage-{date}", load_table=load)
    target = SnapshotStore(spark, f"{root}/erp_target")
    stored = stored_warehouse(t, "erp")
    # The upsert takes the batch itself, not its CSV read-back, so a key that
    # CSV cannot tell from NULL ('' versus NULL) keeps matching as stored.
    result = upsert_table(target, batch, initial=stored)
    return pack_fields(result, keep=["codsap"])


def upsert_feed_tables(t: Tables, store: SnapshotStore) -> int:
    """Upsert all dated files into one warehouse table per feed and commit the tables together.

    They start from the stored warehouse tables, so a repeated run gives the same rows. Each table's
    columns are declared wide enough for all their values and for their width hints.
    """
    tables = {}
    for feed in t.contract.order:
        rows = t.feed(feed)
        batch = latest_rows(rows, DATE_COLUMN).select(*raw_columns(rows))
        tables[feed] = declare_widths(upsert_rows(stored_warehouse(t, feed), batch), t.contract.feed(feed).width_hints)
    return store.publish_tables(tables, kind="warehouse")


def warehouse_feed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The three warehouse tables, one per feed, after upserting every dated file; raw rows, repeats kept."""
    t = Tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "warehouse-feeds"))
    version = upsert_feed_tables(t, store)
    return union_all([pack_fields(store.read(version, feed), keep=["codsap"]).select(
        F.lit(feed).alias("feed"), "codsap", "fields") for feed in t.contract.order])
