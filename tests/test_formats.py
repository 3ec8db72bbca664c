"""The format jobs and the dated ingest on odd rows, against plain Python, column order included."""

from __future__ import annotations

from collections import Counter

import pytest

from goldrecord.functions import unpack_fields
from goldrecord.plans import daily, formats, storage
from goldrecord.plans.common import DATE_COLUMN, DEFAULT_DATE, Tables, raw_columns
from goldrecord.sources.feeds import rows_of_date
from tests.conftest import data_dir
from tests.fold import apply_step, normalised_row
from tests.test_daily import batch, expected, packed

DERIVED = {
    "erp": ["id", "desnombreproducto"],
    "catalog": ["tallaprevia"],
    "web": ["desnombreproducto", *(f"deslinkvideoId{i:03d}" for i in range(1, 6))],
}
# Derived columns that copy another one, NULL included.
COPIES = {("erp", "desnombreproducto"): "desproductosap", ("web", "desnombreproducto"): "desnombreproductowebredes"}


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.mark.parametrize("feed", DERIVED)
def test_formats_keep_the_contract_and_derive_columns_in_order(spark, odd, tables, feed):
    read = list(tables.contract.feed(feed).read)
    got = getattr(formats, f"{feed}_format")(spark, odd)
    if feed == "erp":  # its many read columns come as one map
        assert got.columns == ["codsap", *DERIVED[feed], "fields"]
        assert all(sorted(r.fields) == sorted(read[1:]) for r in got.collect())
        got = unpack_fields(got, read[1:]).select(*read, *DERIVED[feed])
    assert got.columns == read + DERIVED[feed]
    want = Counter()
    for r in tables.feed(feed).collect():
        row = normalised_row(tables.contract, feed, r.asDict())
        derived = [r[COPIES[feed, c]] if (feed, c) in COPIES else row[c] for c in DERIVED[feed]]
        want[tuple([*(r[c] for c in read), *derived])] += 1
    assert Counter(tuple(r) for r in got.collect()) == want


def test_dated_ingest_gives_one_file_or_nothing(spark, odd, tables):
    erp = tables.feed("erp")
    cols = [c for c in raw_columns(erp) if c != "codsap"]
    want = Counter((r["codsap"], tuple(sorted((c, r[c]) for c in cols))) for r in erp.collect() if r[DATE_COLUMN] == DEFAULT_DATE)
    got = Counter((r.codsap, tuple(sorted(r.fields.items()))) for r in storage.dated_feed_ingest(spark, odd).collect())
    assert want and got == want
    assert storage.dated_feed_ingest(spark, odd, date="20200101").count() == 0


def test_feeds_are_consolidated_in_the_given_order(spark, odd, tables):
    order = ["web", "erp", "catalog"]
    docs = [r.asDict() for r in tables.master().collect()]
    extras = [c for c in docs[0] if c != "_id" and c not in tables.contract.master.columns]
    for feed in order:
        if not rows_of_date(tables.feed(feed), DEFAULT_DATE).isEmpty():
            docs = apply_step(docs, feed, batch(tables, feed), tables.contract, extras)
    assert packed(daily.consolidate_feeds(spark, odd, order=order)) == expected(docs)
