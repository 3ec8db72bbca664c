"""The one-date jobs on tables with repeated keys and NULLs, against a plain-Python fold."""

from __future__ import annotations

import os
import shutil

import pytest

from goldrecord.operators.merge import new_records
from goldrecord.plans import daily, storage
from goldrecord.plans.common import DEFAULT_DATE, Tables, batch_of, raw_columns
from goldrecord.products import WAREHOUSE_TABLES
from goldrecord.sources.feeds import rows_of_date, write_feed_csv
from goldrecord.sources.snapshots import SnapshotStore
from tests.conftest import data_dir
from tests.fold import apply_step, normalised_row

FEEDS = ("erp", "catalog", "web")


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def docs(tables):
    return [r.asDict() for r in tables.master().collect()]


def batch(tables, feed):
    """One normalised row per key of the date's file: the greatest tuple of read columns."""
    spec, best = tables.contract.feed(feed), {}
    for r in rows_of_date(tables.feed(feed), DEFAULT_DATE).collect():
        row = normalised_row(tables.contract, feed, r.asDict())
        best[row["codsap"]] = max(best.get(row["codsap"], row), row, key=lambda x: tuple(x[c] for c in spec.read))
    return list(best.values())


def after(tables, docs, feed):
    extras = [c for c in docs[0] if c != "_id" and c not in tables.contract.master.columns]
    return apply_step(docs, feed, batch(tables, feed), tables.contract, extras)


def packed(df):
    return sorted((r["_id"], r["codsap"], tuple(sorted(r["fields"].items()))) for r in df.collect())


def expected(rows):
    return sorted((d["_id"], d["codsap"], tuple(sorted((c, v) for c, v in d.items() if c not in ("_id", "codsap"))))
                  for d in rows)


@pytest.mark.parametrize("feed", FEEDS)
def test_survivorship_changes_matched_documents_only_by_the_rules(spark, odd, tables, docs, feed):
    keys, ids = {r["codsap"] for r in batch(tables, feed)}, {d["_id"] for d in docs}
    want = [d for d in after(tables, docs, feed) if d["codsap"] in keys and d["_id"] in ids]
    assert want
    assert packed(getattr(daily, f"{feed}_survivorship")(spark, odd)) == expected(want)


def test_append_and_replace_publish_the_whole_master(spark, odd, tables, docs):
    ids = {d["_id"] for d in docs}
    now = after(tables, docs, "erp")
    assert packed(daily.master_append(spark, odd)) == expected(docs + [d for d in now if d["_id"] not in ids])
    assert packed(daily.master_replace_by_id(spark, odd)) == expected([d for d in now if d["_id"] in ids])
    assert packed(storage.master_scan(spark, odd)) == expected(docs)


def test_new_and_matched_rows_keep_repeats(spark, odd, tables, docs):
    rows = [normalised_row(tables.contract, "web", r.asDict())
            for r in rows_of_date(tables.feed("web"), DEFAULT_DATE).collect()]
    some = tables.master().where("hash(codsap) % 2 = 0")
    known = {r.codsap for r in some.collect()}
    found = new_records(batch_of(tables.contract, "web", rows_of_date(tables.feed("web"), DEFAULT_DATE), dedupe=False), some)
    cols = tables.contract.master.columns
    want = sorted(tuple(r[c] for c in cols) for r in rows if r["codsap"] not in known)
    assert want and sorted(tuple(r[c] for c in cols) for r in found.collect()) == want
    pairs = sorted((d["_id"], r["codsap"], r["desnombreproducto"]) for r in rows for d in docs if d["codsap"] == r["codsap"])
    got = daily.matched_records_job(spark, odd).collect()
    assert pairs and sorted((r["_id"], r["codsap"], r["new"]["desnombreproducto"]) for r in got) == pairs


def test_bootstrap_fills_an_empty_store_and_refuses_another(spark, odd, tables, scratch):
    store = SnapshotStore(spark, scratch + "/master")
    got = daily.bootstrap_load(spark, odd, store=store)
    assert sorted(r.codsap for r in got.collect()) == sorted(r["codsap"] for r in batch(tables, "erp"))
    with pytest.raises(RuntimeError, match="exists already"):
        daily.bootstrap_load(spark, odd, store=store)


def test_a_delivered_file_gives_the_same_master_as_the_table(spark, odd, tables, scratch):
    erp = tables.feed("erp")
    write_feed_csv(rows_of_date(erp, DEFAULT_DATE).select(*raw_columns(erp)), f"{scratch}/erp-{DEFAULT_DATE}.csv")
    files = daily.delivered_files(spark, scratch, DEFAULT_DATE, ["erp", "web"])
    store = SnapshotStore(spark, scratch + "/master")
    report = daily.run_date(spark, store, tables.contract, files, DEFAULT_DATE, ["erp", "web"], initial=tables.master())
    assert (report.applied, report.missing) == (["erp"], ["web"])
    want = daily.feed_upsert(spark, odd, "erp")
    assert packed(daily.master_output(store.read(), tables.contract)) == packed(want)


def test_a_missing_warehouse_table_counts_as_empty(spark, odd, tables, scratch):
    folder = os.path.join(scratch, "tables")
    shutil.copytree(odd, folder, ignore=shutil.ignore_patterns(f"{WAREHOUSE_TABLES['erp']}.parquet"))
    got = storage.warehouse_upsert(spark, folder).collect()
    want = rows_of_date(tables.feed("erp"), DEFAULT_DATE).collect()
    assert sorted(map(repr, (r.codsap for r in got))) == sorted(map(repr, (r.codsap for r in want)))
