"""Snapshots, CSV and JSON round trips, warehouse loads and the upsert case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldrecord.plans.common import Tables
from goldrecord.sources.documents import read_documents, write_documents
from goldrecord.sources.feeds import read_dated_csv, read_feed_csv, write_feed_csv
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.sources.warehouse import bulk_load, upsert_rows


def test_uncommitted_versions_stay_invisible(spark, scratch):
    store = SnapshotStore(spark, scratch + "/s")
    assert store.read() is None
    v1 = store.publish(spark.range(3), note="first")
    # A writer stopped before its commit leaves a folder nobody reads.
    spark.range(10).write.parquet(store.version_path(v1 + 1))
    assert store.read().count() == 3
    v3 = store.publish(spark.range(5))
    assert v3 == v1 + 2
    assert store.read().count() == 5
    assert store.read(v1).count() == 3
    assert store.metadata(v1)["note"] == "first"


def test_csv_keeps_quotes_newlines_spaces_and_leading_zeros(spark, scratch):
    # Made-up feed values with the awkward characters a delivered file can hold.
    rows = [("000123", ' a, "quoted"\nline ', "Crème fine "), ("0", "", None)]
    df = spark.createDataFrame(rows, "codsap string, desc string, name string")
    write_feed_csv(df.coalesce(1), scratch + "/f-20260901.csv")
    back = read_feed_csv(spark, scratch + "/f-20260901.csv")
    assert back.columns == ["codsap", "desc", "name"]
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == ("0", None, None) or got[0] == ("0", "", None)
    assert got[1] == rows[0]


def test_a_missing_dated_file_is_reported_not_raised(spark, scratch):
    assert read_dated_csv(spark, scratch + "/erp", "20260931") is None


def test_documents_round_trip_and_omit_nulls(spark, folder, scratch):
    m = Tables(spark, folder).master()
    write_documents(m, scratch + "/docs")
    text = spark.read.text(scratch + "/docs")
    assert text.count() == m.count()
    assert text.where(F.col("value").contains(":null")).isEmpty()
    back = read_documents(spark, scratch + "/docs", columns=m.columns)
    assert back.exceptAll(m).isEmpty() and m.exceptAll(back).isEmpty()


def test_warehouse_upsert_replaces_keys_and_keeps_null_keys(spark):
    target = spark.createDataFrame(
        [("1", "a"), ("2", "b"), ("3", "c"), ("3", "d"), (None, "n")], "codsap string, v string")
    batch = spark.createDataFrame(
        [("2", "B", "x"), ("3", "C", "x"), ("4", "D", "x"), (None, "N", "x")],
        "codsap string, v string, extra string")
    got = sorted(upsert_rows(target, batch).collect(), key=repr)
    want = [("1", "a"), ("2", "B"), ("3", "C"), ("4", "D"), (None, "n"), (None, "N")]
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)
    assert sorted(tuple(r) for r in upsert_rows(None, batch.drop("extra")).collect()
                  if r[0]) == [("2", "B"), ("3", "C"), ("4", "D")]


def test_bulk_load_replaces_the_load_table(spark, scratch):
    table = SnapshotStore(spark, scratch + "/load")
    first = spark.createDataFrame([("1", "x")], "codsap string, v string")
    bulk_load(spark, first, scratch + "/stage1", load_table=table)
    second = spark.createDataFrame([("2", 'say "hi"\nbye')], "codsap string, v string")
    loaded = bulk_load(spark, second, scratch + "/stage2", load_table=table)
    assert [tuple(r) for r in loaded.collect()] == [("2", 'say "hi"\nbye')]
    staged = spark.sparkContext.wholeTextFiles(scratch + "/stage2").keys().collect()
    assert any(k.endswith(".csv.gz") for k in staged)
