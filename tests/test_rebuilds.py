"""Rebuilt masters, delivered files and warehouse tables against a plain-Python replay of the tables with odd rows."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from goldrecord.plans import deliveries, measures, rebuilds, reconciliation, storage
from goldrecord.plans.common import DATE_COLUMN, Tables, master_output, raw_columns
from goldrecord.plans.quality import late_file_report
from goldrecord.products import CONTRACT_TABLE, WAREHOUSE_TABLES
from goldrecord.sources.feeds import list_delivered
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.sources.warehouse import column_types
from tests.conftest import data_dir
from tests.fold import BLANK, file_batches, replay
from tests.test_daily import expected, packed


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def docs(tables):
    return [r.asDict() for r in tables.master().collect()]


@pytest.fixture(scope="module")
def files(tables):
    return file_batches(tables)


def canonical(code: str | None) -> str:
    code = (code or "").strip()
    return code.lstrip("0") or code[:1]


def test_one_document_per_product_however_its_code_is_written(spark, odd, tables, docs):
    merged = {}
    for d in sorted(docs, key=lambda d: d["_id"]):
        d = {**d, "codsap": canonical(d["codsap"])}
        own = merged.setdefault(d["codsap"], d)
        own |= {c: d[c] for c in d if (own[c] or "") in BLANK and (d[c] or "") not in BLANK}
    batches, _ = file_batches(tables, canonical)
    want = replay(list(merged.values()), batches, tables.contract)
    got = packed(rebuilds.golden_master_rebuild(spark, odd))
    assert len(merged) < len(docs) and len({r[1] for r in got}) == len(got)
    assert got == expected(want)


def test_spaced_and_padded_codes_merge_into_the_first_document(spark):
    rows = [("b", "007", "NA", "x"), ("a", " 7 ", "", None), ("c", "7", "v", "y"), ("d", "8", None, "z"), ("e", "000", "q", "NA")]
    master = spark.createDataFrame(rows, "_id string, codsap string, one string, two string")
    found, merges = rebuilds.merge_documents(rebuilds.with_canonical_codes(master, "codsap"))
    assert sorted(tuple(r) for r in found.select("_id", "codsap", "one", "two").collect()) == [
        ("a", "7", "v", "x"), ("d", "8", None, "z"), ("e", "0", "q", "NA")]
    assert sorted(tuple(r) for r in merges.collect()) == [("b", "a", "7"), ("c", "a", "7")]


def test_erased_values_are_the_last_ones_that_a_file_blanked(spark, odd, tables, docs, files):
    last, erased = {}, {}
    for d in docs:
        last |= {(d["_id"], c): v for c, v in d.items() if (v or "") not in BLANK}

    def seen(file, d):
        for c, v in d.items():
            cell = d["_id"], c
            if (v or "") not in BLANK:
                last[cell] = v
                erased.pop(cell, None)
            elif cell in last and cell not in erased:
                erased[cell] = last[cell], *file

    final = {d["_id"]: d["codsap"] for d in replay(docs, files[0], tables.contract, seen=seen)}
    got = sorted(tuple(r) for r in rebuilds.erased_values(spark, odd).collect())
    assert got and got == sorted((i, final[i], c, *x) for (i, c), x in erased.items())


@pytest.mark.parametrize("feed, date", [("erp", "20261028"), ("catalog", "20260901")])
def test_a_withdrawn_file_leaves_the_master_as_without_it(spark, tables, docs, files, scratch, feed, date):
    feeds = {f: tables.feed(f) for f in tables.contract.order}
    store = SnapshotStore(spark, f"{scratch}/master")
    first = store.publish(rebuilds.rebuild_master(tables.master(), feeds, tables.contract))
    found = rebuilds.withdraw_file(store, tables.master(), feeds, tables.contract, feed, date).collect()
    now = {d["_id"]: d for d in replay(docs, files[0], tables.contract)}
    without = {d["_id"]: d for d in replay(docs, {k: v for k, v in files[0].items() if k != (feed, date)}, tables.contract)}
    want = []
    for i, d in now.items():
        e = without.get(i)
        cells = [c for c in d if e and (d[c] or "") != (e[c] or "")]
        if not e or cells:
            want.append((i, d["codsap"], "changed" if e else "removed", {c: d[c] or "" for c in cells}, {c: e[c] or "" for c in cells}))
    assert sorted(map(repr, map(tuple, found))) != [] and {r[0]: tuple(r) for r in found} == {w[0]: w for w in want}
    assert packed(master_output(store.read(), tables.contract)) == expected(list(without.values()))
    assert store.read(first).count() == len(now)
    assert rebuilds.withdraw_file(store, tables.master(), feeds, tables.contract, feed, "20200101") is None


def test_late_files_list_the_values_that_depend_on_the_order(spark, odd, tables, docs, files):
    batches, landed = files
    rank = tables.contract.order.index
    by_landing = sorted(batches, key=lambda f: (landed[f], rank(f[0]), f[1]))
    now = {d["_id"]: d for d in replay(docs, batches, tables.contract)}
    then = {d["_id"]: d for d in replay(docs, batches, tables.contract, order=by_landing)}
    listed = {(r.feed, r.column_name) for r in tables.table(CONTRACT_TABLE).collect()}
    want = []
    for r in late_file_report(spark, odd).collect():
        keys = {x["codsap"] for x in batches[r.feed, r.feed_date]}
        want += [(r.feed, r.feed_date, i, d["codsap"], c, d[c] or "", then[i][c] or "") for i, d in now.items() if d["codsap"] in keys
                 for c in d if (d[c] or "") != (then[i][c] or "") and ((r.feed, c) in listed or c in rebuilds.NAME_COLUMNS)]
    got = sorted(tuple(r) for r in rebuilds.late_file_replay_impact(spark, odd).collect())
    assert got and got == sorted(want)


def deliver(tables, folder: str, names: list[tuple[str, str]]) -> None:
    """Write files as the systems deliver them; every second one has its columns in reverse."""
    os.makedirs(folder)
    for i, (feed, date) in enumerate(names):
        table = tables.feed(feed)
        cols = raw_columns(table)[::-1 if i % 2 else 1]
        with open(f"{folder}/{feed}-{date}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerow(cols)
            writer.writerows([r[c] for c in cols] for r in table.where(F.col(DATE_COLUMN) == date).collect())


def test_delivered_files_give_the_master_of_the_tables(spark, tables, docs, files, scratch, contract):
    names = sorted(files[0], key=lambda f: f[1])[:12]
    deliver(tables, f"{scratch}/in", names)
    with open(f"{scratch}/in/readme.txt", "w") as f:
        f.write("no feed")
    store = SnapshotStore(spark, f"{scratch}/master")
    reports = deliveries.apply_deliveries(spark, f"{scratch}/in", store, tables.contract, tables.master())
    assert {(f, r.date) for r in reports for f in r.applied} == set(names)
    assert any(r.missing for r in reports) and all(r.version == store.latest() for r in reports)
    want = replay(docs, {n: files[0][n] for n in names}, tables.contract)
    assert packed(master_output(store.read(), tables.contract)) == expected(want)


def test_faulty_deliveries_stop_the_job_before_it_publishes(spark, tables, scratch):
    store = SnapshotStore(spark, f"{scratch}/master")
    for name, text, error in (("erp-20260901.csv", "codsap\n1\n", "lacks contract columns"), ("sales-20260901.csv", "a\n1\n", "unknown feed")):
        folder = f"{scratch}/{name}-in"
        os.makedirs(folder)
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
        with pytest.raises(ValueError, match=error):
            deliveries.apply_deliveries(spark, folder, store, tables.contract, tables.master())
    os.makedirs(f"{scratch}/none")
    assert deliveries.apply_deliveries(spark, f"{scratch}/none", store, tables.contract, tables.master()) == []
    assert not store.exists()
    with pytest.raises(Exception, match="does not exist"):
        list_delivered(spark, f"{scratch}/nowhere")


def test_warehouse_tables_hold_the_last_rows_of_each_code_and_declare_their_widths(spark, odd, tables, scratch):
    want = Counter()
    for feed in tables.contract.order:
        table, rows, dated = tables.feed(feed), [], {}
        cols = raw_columns(table)
        if feed in WAREHOUSE_TABLES:
            stored = tables.table(WAREHOUSE_TABLES[feed])
            cols, rows = stored.columns, [r.asDict() for r in stored.collect()]
        for r in table.collect():
            dated.setdefault(r[DATE_COLUMN], []).append({c: r[c] for c in cols})
        for _, batch in sorted(dated.items()):
            keys = {r["codsap"] for r in batch} - {None}
            rows = [r for r in rows if r["codsap"] not in keys] + batch
        want.update((feed, r["codsap"], tuple(sorted((c, v) for c, v in r.items() if c != "codsap"))) for r in rows)
    got = storage.warehouse_feed_tables(spark, odd).collect()
    assert Counter((r.feed, r.codsap, tuple(sorted(r.fields.items()))) for r in got) == want
    store = SnapshotStore(spark, f"{scratch}/tables")
    version = storage.upsert_feed_tables(tables, store)
    assert store.versions() == [version] and store.metadata()["tables"] == sorted(tables.contract.order)
    for feed in tables.contract.order:
        table = store.read(table=feed)
        widths = {f.name: f.metadata["maxlength"] for f in table.schema}
        hints = tables.contract.feed(feed).width_hints
        assert all(widths[c] >= n for c, n in hints.items() if c in widths)
        assert table.where(" OR ".join(f"length(`{c}`) > {n}" for c, n in widths.items())).isEmpty()
        assert f"`codsap` VARCHAR({widths['codsap']})" in column_types(table)
    again = storage.upsert_feed_tables(tables, store)
    assert all(store.read(again, f).exceptAll(store.read(version, f)).isEmpty() for f in tables.contract.order)


def test_measures_of_every_unit(spark, odd, docs):
    cases = [("12", "CM", 12.0), (" 1,5\n", " cm", 1.5), ("1.234", "mm", 0.1234), ("0", "MM", 0.0), ("1.234,5", "CM", None), ("", "CM", None),
             ("-1", "CM", None), ("5.", "CM", None), ("٣", "CM", None), ("5", "IN", None), ("5", None, None), (None, "CM", None)]
    df = spark.createDataFrame([(i, v, u) for i, (v, u, _) in enumerate(cases)], "i int, v string, u string")
    got = {r.i: r.m for r in df.select("i", measures.measure("v", "u", measures.LENGTHS).alias("m")).collect()}
    assert [got[i] for i in range(len(cases))] == pytest.approx([c[2] for c in cases])
    for units, unit, value in ((measures.WEIGHTS, "Kg", 1500.0), (measures.WEIGHTS, "g", 1.5), (measures.VOLUMES, "l", 1500.0),
                               (measures.VOLUMES, "ccm", 1.5), (measures.VOLUMES, "CM3", 1.5)):
        row = spark.createDataFrame([("1,5", unit)], "v string, u string")
        assert row.select(measures.measure("v", "u", units)).first()[0] == value
    found = {r._id: r.length_cm for r in measures.product_measures(spark, odd).collect()}
    for d in docs:
        text, unit = (d["largo"] or "").strip(), (d["unidadlongitud"] or "").strip().upper()
        known = re.fullmatch(r"[0-9]+([.,][0-9]+)?", text) and unit in ("CM", "MM")
        assert found[d["_id"]] == (pytest.approx(float(text.replace(",", ".")) / (10 if unit == "MM" else 1)) if known else None)


def test_drift_lists_every_differing_cell_of_each_pair(spark, odd, tables, docs):
    cols = [c for c in tables.contract.feed("erp").read if c != "codsap"]
    by_key = {}
    for d in docs:
        by_key.setdefault(d["codsap"], []).append(d)
    want = Counter((r["codsap"], d["_id"], c, r[c] or "", d[c] or "") for r in tables.table(WAREHOUSE_TABLES["erp"]).collect()
                   for d in by_key.get(r["codsap"], ()) for c in cols if (r[c] or "") != (d[c] or ""))
    assert want and Counter(tuple(r) for r in reconciliation.warehouse_master_drift(spark, odd).collect()) == want
