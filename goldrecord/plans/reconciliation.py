"""Reconciling what each dated file delivered with what the replay did with it.

One row per feed file (feed and date): the raw rows read, how many the
validation sets aside and why, and what applying the file in the history
replay did to the master (keys in the batch, products created, documents
updated). Operations teams read it to see at a glance whether a file that
was mostly quarantined still changed many documents, or whether a large file
changed nothing. A second report compares the warehouse table with the master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.plans.common import DATE_COLUMN, LOADED_COLUMN, Tables, union_all
from goldrecord.plans.history import replay_insert_counts
from goldrecord.plans.quality import present_width_hints, quarantine_reasons
from goldrecord.products import WAREHOUSE_TABLES


def file_validation_counts(t: Tables) -> DataFrame:
    """Per feed and date: rows read, rows quarantined (any reason), rows per reason, landing."""
    parts = []
    for f in t.contract.order:
        df = t.feed(f)
        checked = quarantine_reasons(df, present_width_hints(t, f, df))
        reasons = F.col("__reasons")
        parts.append(checked.groupBy(DATE_COLUMN).agg(
            F.min(LOADED_COLUMN).alias("landed_at"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.size(reasons) > 0).alias("rows_quarantined"),
            F.count_if(F.array_contains(reasons, "blank_key")).alias("blank_key_rows"),
            F.count_if(F.array_contains(reasons, "over_width")).alias("over_width_rows"),
        ).select(F.lit(f).alias("feed"), "*"))
    return union_all(parts)


def feed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per dated file: rows read and quarantined beside the keys the replay inserted and updated.

    Both sides are per-file aggregates (a few rows per file), so the final
    join is between two small tables whatever the size of the feeds.
    """
    t = Tables(spark, folder)
    files = file_validation_counts(t)
    replay = replay_insert_counts(spark, folder)
    j = files.join(replay, ["feed", DATE_COLUMN], "full")
    return j.select(
        "feed", DATE_COLUMN, "landed_at",
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
        F.coalesce("blank_key_rows", F.lit(0)).alias("blank_key_rows"),
        F.coalesce("over_width_rows", F.lit(0)).alias("over_width_rows"),
        F.coalesce("batch_keys", F.lit(0)).alias("batch_keys"),
        F.coalesce("inserted", F.lit(0)).alias("keys_inserted"),
        F.coalesce("updated", F.lit(0)).alias("documents_updated"))


def warehouse_master_drift(spark: SparkSession, folder: str) -> DataFrame:
    """ERP attributes on which a warehouse row and a master document of the same code disagree; NULL equals ''."""
    t = Tables(spark, folder)
    key = t.contract.master.key
    cols = [c for c in t.contract.feed("erp").read if c != key]

    def packed(df: DataFrame, name: str, extra: str = "") -> DataFrame:
        body = ", ".join(f"{sql.lit(c)}, {sql.text(sql.ident(c)) if c in df.columns else sql.lit('')}" for c in cols)
        return df.selectExpr(key, *([extra] if extra else []), f"named_struct({body}) AS {name}")

    pairs = packed(t.table(WAREHOUSE_TABLES["erp"]), "warehouse").join(packed(t.master(), "master", "_id"), key)
    cells = ", ".join(
        f"CASE WHEN {sql.field('warehouse', c)} <> {sql.field('master', c)} THEN named_struct('column_name', {sql.lit(c)}, "
        f"'warehouse_value', {sql.field('warehouse', c)}, 'master_value', {sql.field('master', c)}) END" for c in cols)
    return pairs.selectExpr(key, "_id", f"inline(filter(array({cells}), x -> x IS NOT NULL))")
