"""Warehouse tables: bulk load through a compressed CSV stage, whole-row upsert.

Load and target tables are versioned like the master (see `snapshots`), so a
reader never sees a half-written table and the upsert publishes in one atomic
commit. A JDBC table can be the destination of a bulk load as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from goldrecord.operators.normalise import add_width_hints
from goldrecord.sources.feeds import read_feed_csv, write_feed_csv
from goldrecord.sources.snapshots import SnapshotStore

#: Width of a text column that has no hint and no longer value.
DEFAULT_WIDTH = 256


def stage_csv(df: DataFrame, stage_path: str) -> None:
    """Stage rows as gzip-compressed CSV part files in a fresh folder."""
    write_feed_csv(df, stage_path, compression="gzip")


def bulk_load(spark: SparkSession, batch: DataFrame, stage_path: str,
              load_table: SnapshotStore | None = None, jdbc_url: str | None = None,
              jdbc_table: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Replace the load table's contents with the batch, loaded from the CSV stage.

    Returns the loaded rows as read from the stage. Column names and order
    come from the batch; every value is text.
    """
    columns = batch.columns
    stage_csv(batch, stage_path)
    staged = read_feed_csv(spark, stage_path).select(*[F.col(f"`{c}`") for c in columns]) \
        if _has_parts(spark, stage_path) else batch.limit(0)
    if jdbc_url is not None:
        types = column_types(batch)
        (staged.write.option("createTableColumnTypes", types) if types else staged.write).jdbc(jdbc_url, jdbc_table, mode="overwrite",
            properties=jdbc_properties or {})
    if load_table is not None:
        load_table.publish(staged, kind="bulk_load")
        return load_table.read()
    return staged


def declare_widths(df: DataFrame, hints: dict[str, int], default: int = DEFAULT_WIDTH) -> DataFrame:
    """Give every text column a `maxlength` that holds all its values: its hint (or `default`) at least.

    The widths are stored with the table and read back with it; no value is changed.
    """
    columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    longest = df.agg(*(F.max(F.length(F.col(f"`{c}`"))).alias(c) for c in columns)).first()
    return add_width_hints(df, {c: max(hints.get(c, default), longest[c] or 0) for c in columns})


def column_types(df: DataFrame) -> str:
    """The columns with a declared width as a `createTableColumnTypes` option for a JDBC load."""
    return ", ".join(f"`{f.name}` VARCHAR({f.metadata['maxlength']})" for f in df.schema if "maxlength" in f.metadata)


def latest_rows(rows: DataFrame, date_column: str, key: str = "codsap") -> DataFrame:
    """What is left of a feed's files after upserting them by date: each key's rows of its last date.

    Rows without a key are never replaced, so those of every date stay.
    """
    last = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.max(date_column).alias("__last"))
    # Keys are dealt with their dates, so a key sent in every file is spread.
    kept = rows.join(last, (rows[key] == last["__key"]) & (rows[date_column] == last["__last"]), "left_semi")
    return kept.unionByName(rows.where(F.col(key).isNull()))


def _has_parts(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return any(st.getPath().getName().startswith("part-") for st in fs.listStatus(p))


def upsert_rows(target: DataFrame | None, batch: DataFrame, key: str = "codsap") -> DataFrame:
    """Whole-row upsert by key.

    Target rows whose key is NULL or absent from the batch stay; every batch
    row is added, repeats included. A key with several stored rows gets
    exactly its batch rows, never their product with the stored ones. Batch
    columns are matched to the target's by name; a missing target is empty.
    """
    if target is None:
        return batch
    cols = target.columns
    aligned = batch.select(*[(F.col(f"`{c}`") if c in batch.columns
                              else F.lit(None).cast(target.schema[c].dataType)).alias(c)
                             for c in cols])
    keys = batch.select(F.col(key).alias("__bkey")).where(F.col("__bkey").isNotNull()).distinct()
    kept = target.join(keys, target[key] == keys["__bkey"], "left_anti")
    return kept.unionByName(aligned)


def upsert_table(store: SnapshotStore, batch: DataFrame, key: str = "codsap",
                 initial: DataFrame | None = None) -> DataFrame:
    """Upsert into a versioned table and publish the result in one commit.

    `initial` holds the table's rows while the store is still empty.
    """
    result = upsert_rows(store.read() if store.exists() else initial, batch, key)
    store.publish(result, kind="upsert")
    return store.read()
