"""Contract projection, NULL filling, widening, width hints and batch dedupe."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldrecord.operators.normalise import (
    MissingContractColumns,
    add_width_hints,
    normalise_feed,
    null_to_empty,
    project_contract,
    widen,
)
from goldrecord.plans import formats
from goldrecord.plans.common import Tables


def test_projection_fails_on_a_missing_column_whatever_its_case(spark, folder, contract):
    cat = Tables(spark, folder).feed("catalog")
    spec = contract.feed("catalog")
    assert project_contract(cat, spec).columns == list(spec.read)
    renamed = cat.withColumnRenamed("destallamedidacatalogo", "DESTALLAMEDIDACATALOGO")
    with pytest.raises(MissingContractColumns):
        project_contract(renamed, spec)


def test_null_to_empty_is_idempotent_and_keeps_other_types(spark, folder):
    web = Tables(spark, folder).feed("web")
    once = null_to_empty(web)
    twice = null_to_empty(once)
    assert once.schema == twice.schema
    assert once.exceptAll(twice).isEmpty()
    assert once.schema["loaded_at"].dataType == web.schema["loaded_at"].dataType
    text = [c for c, t in once.dtypes if t == "string"]
    assert once.where(" OR ".join(f"`{c}` IS NULL" for c in text)).isEmpty()
    assert once.count() == web.count()


def test_widening_is_idempotent_and_fills_every_master_column(spark, folder, contract):
    m = Tables(spark, folder).master().drop("deslinkvideo005")
    once = widen(m, contract.master)
    twice = widen(once, contract.master)
    assert once.columns[: len(contract.master.columns) + 1] == ["_id", *contract.master.columns]
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.where(F.col("deslinkvideo005") != "").isEmpty()


def test_normalised_rows_have_master_shape_and_no_nulls(spark, folder, contract):
    for feed in contract.order:
        raw = Tables(spark, folder).feed(feed)
        rows = normalise_feed(raw, contract.feed(feed), contract.master)
        assert rows.columns == list(contract.master.columns)
        assert rows.count() == raw.count()
        assert rows.where(" OR ".join(f"`{c}` IS NULL" for c in rows.columns)).isEmpty()
    web = normalise_feed(Tables(spark, folder).feed("web"), contract.feed("web"), contract.master)
    assert web.where(F.col("despaso001") != "").isEmpty()


def test_dedupe_keeps_the_greatest_tuple_whatever_the_input_order(spark, contract):
    spec = contract.feed("catalog")
    cols = list(spec.read) + ["feed_date"]
    base = {c: None for c in cols}
    rows = []
    # Made-up catalogue lines: one key twice with differing values, one exact repeat.
    for key, name in [("001", "b"), ("001", "a"), ("002", "x"), ("002", "x"), (None, "n")]:
        r = dict(base, codsap=key, desnombreelementocatalogo=name, feed_date="20260901")
        rows.append(tuple(r[c] for c in cols))
    ddl = ", ".join(f"`{c}` string" for c in cols)
    out = {}
    for data in (rows, list(reversed(rows))):
        df = spark.createDataFrame(data, ddl).repartition(3)
        got = normalise_feed(df, spec, contract.master, dedupe_by=["feed_date"])
        out[len(out)] = sorted((r.codsap, r.desnombreelementocatalogo) for r in got.collect())
    assert out[0] == out[1] == [("", "n"), ("001", "b"), ("002", "x")]


def test_width_hints_survive_a_parquet_round_trip(spark, folder, contract, scratch):
    web = Tables(spark, folder).feed("web")
    hinted = formats.column_width_hints(spark, folder)
    hints = contract.feed("web").width_hints
    assert hinted.exceptAll(web).isEmpty()
    hinted.write.parquet(scratch + "/w")
    back = spark.read.parquet(scratch + "/w")
    for f in back.schema.fields:
        if f.name in hints:
            assert f.metadata.get("maxlength") == 1500
        else:
            assert "maxlength" not in f.metadata
    missing = add_width_hints(web.drop("despaso004"), hints)
    assert "despaso004" not in missing.columns
