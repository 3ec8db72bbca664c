"""The merge: one join for many steps equals applying the steps one by one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from goldrecord.operators.merge import apply_steps
from goldrecord.plans.common import steps_of
from goldrecord.plans.daily import empty_master
from tests.fold import apply_step, normalised_row


def feed_frame(spark, contract, feed, rows, date):
    """Raw feed rows (dicts of a few columns, others NULL) of one dated file."""
    spec = contract.feed(feed)
    cols = list(spec.read) + ["feed_date"]
    data = [tuple(r.get(c) for c in spec.read) + (date,) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols))


def run_steps(spark, contract, master, plan):
    steps = {}
    for feed, date, rows in plan:
        s = steps_of(feed_frame(spark, contract, feed, rows, date))
        steps[feed] = s if feed not in steps else steps[feed].unionByName(s)
    return apply_steps(master, steps, contract)


FOUR_STEPS = [
    ("erp", "20260901", [
        {"codsap": "001", "desproductosap": "Labial", "desgrupoarticulo": "G1"},
        {"codsap": "002", "desproductosap": "NA", "desgrupoarticulo": "G1"},
        {"codsap": "003"}]),
    ("catalog", "20260902", [
        {"codsap": "001", "destallamedidacatalogo": "Caja. Medidas: 3 cm"},
        {"codsap": "004", "destallamedidacatalogo": "Talla M"}]),
    ("web", "20260903", [
        {"codsap": "001", "desnombreproductowebredes": "Labial Pro",
         "deslinkvideo001": "https://youtu.be/abcDEF123_-"},
        {"codsap": "002"},
        {"codsap": "004", "desnombreproductowebredes": "NA"},
        {"codsap": "005", "desnombreproductowebredes": "NA"},
        {"codsap": "006", "desnombreproductowebredes": "Crema Web"}]),
    ("erp", "20260904", [
        {"codsap": "001", "desproductosap": "Labial v2", "desgrupoarticulo": "G2"},
        {"codsap": "002", "desproductosap": "Perfume"},
        {"codsap": "003", "desproductosap": "NA", "desgrupoarticulo": "G3"},
        {"codsap": "006", "desproductosap": "Crema", "desgrupoarticulo": "G1"}]),
]

EXPECTED = {
    # codsap: (id, desnombreproducto, desgrupoarticulo, tallaprevia,
    #          desnombreproductowebredes, deslinkvideoId001)
    "001": ("G2 - 001 - Labial v2", "Labial Pro", "G2", "Medidas: 3 cm", "", "abcDEF123_-"),
    "002": (" - 002 - Perfume", "Perfume", "", "", "", ""),
    "003": ("G3 - 003 - NA", "NA", "G3", "", "", ""),
    "004": ("", "", "", "Talla M", "", ""),
    "005": ("", "NA", "", "", "NA", ""),
    "006": ("G1 - 006 - Crema", "Crema Web", "G1", "", "Crema Web", ""),
}
SHOWN = ["id", "desnombreproducto", "desgrupoarticulo", "tallaprevia",
         "desnombreproductowebredes", "deslinkvideoId001"]


def test_four_step_merge_in_one_join(spark, contract):
    out = run_steps(spark, contract, empty_master(spark, contract), FOUR_STEPS)
    got = {r["codsap"]: tuple(r[c] for c in SHOWN) for r in out.collect()}
    assert got == EXPECTED


def test_four_step_merge_step_by_step(spark, contract):
    master = empty_master(spark, contract)
    for step in FOUR_STEPS:
        master = run_steps(spark, contract, master, [step])
    got = {r["codsap"]: tuple(r[c] for c in SHOWN) for r in master.collect()}
    assert got == EXPECTED


def _doc_rows(df):
    return sorted((tuple(sorted(r.asDict().items())) for r in df.collect()))


def test_random_histories_match_the_fold(spark, contract):
    rng = random.Random(7)
    names = ["", "NA", "na", " ", "Rojo", "Azul", None]
    extras = ("usuarioedicion",)
    docs = []
    for k in ["k1", "k2", "k2", "k3", ""]:
        d = {c: rng.choice(["", None, "x"]) for c in contract.master.columns}
        d["codsap"] = k
        d["desnombreproducto"] = rng.choice(names)
        d["_id"] = f"id{len(docs)}"
        d["usuarioedicion"] = rng.choice([None, "ana"])
        docs.append(d)
    plan = []
    for day in range(1, 7):
        for feed in contract.order:
            if rng.random() < 0.3:
                continue
            rows = []
            for k in rng.sample(["k1", "k2", "k3", "k4", "k5", ""], 3):
                v = {"codsap": k}
                if feed == "erp":
                    v["desproductosap"] = rng.choice(names)
                    v["desgrupoarticulo"] = rng.choice(["G1", None])
                elif feed == "web":
                    v["desnombreproductowebredes"] = rng.choice(names)
                    v["deswebredes"] = rng.choice(["t", None])
                else:
                    v["destallamedidacatalogo"] = rng.choice(["a Medidas 1", None])
                rows.append(v)
            plan.append((feed, f"202609{day:02d}", rows))

    cols = ["_id", *contract.master.columns, *extras]
    master = spark.createDataFrame([tuple(d.get(c) for c in cols) for d in docs],
                                   ", ".join(f"`{c}` string" for c in cols))
    expected = [dict(d) for d in docs]
    for feed, _, rows in plan:
        expected = apply_step(expected, feed,
                              [normalised_row(contract, feed, r) for r in rows], contract, extras)
    got = run_steps(spark, contract, master, plan)
    want = spark.createDataFrame([tuple(d.get(c) for c in cols) for d in expected],
                                 ", ".join(f"`{c}` string" for c in cols))
    assert _doc_rows(got.select(*cols)) == _doc_rows(want)
    assert got.where(F.col("_id").isNull()).count() == 0


def _packed(df):
    return sorted((r["_id"], r["codsap"], tuple(sorted(r["fields"].items()))) for r in df.collect())


def test_upsert_equals_the_published_daily_run(spark, folder):
    from goldrecord.plans.daily import feed_daily_run, feed_upsert
    for feed in ("erp", "catalog", "web"):
        assert _packed(feed_upsert(spark, folder, feed)) == \
            _packed(feed_daily_run(spark, folder, feed))


def test_upsert_without_a_file_keeps_the_master(spark, folder):
    from goldrecord.plans.common import Tables, master_output
    from goldrecord.plans.daily import feed_upsert
    t = Tables(spark, folder)
    assert _packed(feed_upsert(spark, folder, "web", date="19990101")) == \
        _packed(master_output(t.master(), t.contract))


def test_snapshot_diff_matches_a_python_comparison(spark, folder):
    from goldrecord.plans.common import Tables
    from goldrecord.plans.daily import consolidate_feeds, snapshot_diff
    t = Tables(spark, folder)
    before = {r["_id"]: r.asDict() for r in t.master().collect()}
    after = {r["_id"]: (r["codsap"], r["fields"]) for r in consolidate_feeds(spark, folder).collect()}
    cols = [c for c in t.master().columns if c != "_id"]
    want = {}
    for i, (code, fields) in after.items():
        if i not in before:
            want[i] = (code, "inserted", 0)
            continue
        now = {"codsap": code, **fields}
        n = sum((before[i][c] or "") != (now.get(c) or "") for c in cols)
        want[i] = (code, "updated" if n else "unchanged", n)
    assert set(before) <= set(after)
    got = {r["_id"]: (r["codsap"], r["change"], r["changed_columns"])
           for r in snapshot_diff(spark, folder).collect()}
    assert got == want
    assert any(c == "updated" for _, c, _ in want.values())
