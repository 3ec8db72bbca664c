"""Pages, retirements, family fills and recovered codes against plain Python on tables with odd rows."""

from __future__ import annotations

import pytest

from goldrecord.plans import assortment, daily
from goldrecord.plans.common import Tables
from tests.conftest import data_dir
from tests.fold import BLANK, file_batches, replay
from tests.test_daily import after, expected, packed
from tests.test_rebuilds import canonical


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def docs(tables):
    return [r.asDict() for r in tables.master().collect()]


def real(v):
    return None if (v or "") in BLANK else v


def test_pages_nest_the_web_content(spark, odd, tables, docs):
    web = [c for c in tables.contract.feed("web").read if c != "codsap"]
    pages = [d for d in docs if any(real(d[c]) for c in web)]
    group = {d["_id"]: real(d["desdefaultvariant"]) or d["codsap"] for d in pages}

    def listed(d, n, *columns):
        rows = [tuple(real(d[f"{c}{i:03d}"]) for c in columns) for i in range(1, n + 1)]
        return [r for r in rows if any(r)]

    want = {}
    for d in pages:
        variants = {e["codsap"] for e in pages if group[e["_id"]] == group[d["_id"]]} - {"", d["codsap"]}
        want[d["_id"]] = (d["codsap"], real(d["desnombreproducto"]), real(d["desnombrecategoriawebredes"]), real(d["deswebredes"]),
                          [x for x, in listed(d, 4, "desimagen")], listed(d, 3, "destitulodescubremas", "desdescubremas"),
                          listed(d, 4, "destitulotip", "destip"), listed(d, 4, "destitulopaso", "despaso"),
                          listed(d, 5, "deslinkvideoId", "destextovideo", "desnombrearchivovideo"), sorted(variants))
    got = {r[0]: tuple([tuple(x) if isinstance(x, tuple) else x for x in v] if isinstance(v, list) else v for v in r[1:])
           for r in assortment.product_page_export(spark, odd).collect()}
    assert got == want and any(v[-1] for v in want.values())


def test_retired_products_leave_and_variants_share_a_new_default(spark, odd, tables, docs):
    now = replay(docs, file_batches(tables)[0], tables.contract)
    gone = {d["codsap"] for d in now if real(d["peticionborrado"])} - {""}
    left = [d for d in now if d["codsap"] not in gone]
    for code in {d["desdefaultvariant"] for d in left} & gone:
        own = [d for d in left if d["desdefaultvariant"] == code]
        for d in own:
            d["desdefaultvariant"] = min({e["codsap"] for e in own} - {""}, default="")
    assert gone and packed(assortment.product_retirement_run(spark, odd)) == expected(left)


def family_fills(docs, columns):
    out = []
    members = [d for d in docs if real(d["codcuc"]) and d["codsap"]]
    for d in members:
        for c in columns:
            if real(d[c]):
                continue
            held = {(e["codsap"], e[c]) for e in members if e["codcuc"] == d["codcuc"] and e["codsap"] != d["codsap"] and real(e[c])}
            if len({v for _, v in held}) == 1 and len(held) > 1:
                out.append((d["_id"], d["codsap"], c, next(iter(held))[1], len(held)))
    return sorted(out)


def test_families_fill_blanks_that_they_agree_on(spark, odd, tables, docs):
    columns = list(tables.contract.master.columns)
    got = sorted(tuple(r) for r in assortment.family_attribute_fill(spark, odd).collect())
    assert got == family_fills(docs, columns)
    # Made-up families: repeated codes, a value that only the blank's own code contradicts, and ties.
    rows = [("1", "a", "f", None), ("2", "b", "f", "x"), ("3", "c", "f", "x"), ("4", "a", "f", "y"), ("5", "d", "f", "NA"),
            ("6", "a", "g", ""), ("7", "b", "g", "x"), ("8", "c", "g", "x"), ("9", "a", "g", "x"), ("10", "b", "g", None),
            ("11", "a", "h", None), ("12", "b", "h", "x"), ("13", "b", "h", "x"), ("14", "", "h", "x"), ("15", "c", "NA", "x")]
    made = spark.createDataFrame(rows, "_id string, codsap string, codcuc string, colour string")
    want = family_fills([dict(zip(made.columns, r, strict=True)) for r in rows], ["colour"])
    assert want and sorted(tuple(r) for r in assortment.family_fills(made, ["colour"]).collect()) == want


def test_rows_without_a_code_get_that_of_the_only_product_with_their_barcode(spark, odd, tables, docs):
    erp = tables.feed("erp").collect()
    owners, rows = {}, {}
    for r in [*erp, *tables.master().collect()]:
        if canonical(r["codsap"]):
            owners.setdefault(r["codean13"], set()).add(canonical(r["codsap"]))
    for r in erp:
        if not canonical(r["codsap"]) and real(r["codean13"]):
            rows[r["feed_date"], r["codean13"]] = rows.get((r["feed_date"], r["codean13"]), 0) + 1
    want = sorted((d, e, n, len(own), next(iter(own)) if len(own) == 1 else "") for (d, e), n in rows.items()
                  for own in [owners.get(e, set())])
    assert want and sorted((*tuple(r)[:4], r[4] or "") for r in assortment.keyless_row_recovery(spark, odd).collect()) == want


def test_a_run_is_compared_with_the_stored_master(spark, odd, tables, docs):
    stored = {d["_id"]: d for d in docs}
    now = after(tables, docs, "erp")
    changed = sorted((d["_id"], d["codsap"], c, stored[d["_id"]][c] or "", d[c] or "") for d in now if d["_id"] in stored
                     for c in d if (d[c] or "") != (stored[d["_id"]][c] or ""))
    assert changed and sorted(tuple(r) for r in daily.column_change_audit(spark, odd).collect()) == changed
    for feed in ("catalog", "web"):
        now = after(tables, now, feed)
    want = []
    for d in now:
        old = stored.get(d["_id"])
        n = sum((d[c] or "") != (old[c] or "") for c in d) if old else 0
        want.append((d["_id"], d["codsap"], "updated" if n else "unchanged" if old else "inserted", n))
    assert sorted(tuple(r) for r in daily.snapshot_diff(spark, odd).collect()) == sorted(want)
