"""Plan shapes: one join per merge, no Python in the merge, filters and columns pushed to scans."""

from __future__ import annotations

import re

from goldrecord.operators.merge import apply_steps
from goldrecord.operators.normalise import align_master
from goldrecord.plans import formats
from goldrecord.plans.common import Tables, steps_of
from goldrecord.sources.feeds import rows_of_date


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _merge_of_one_date(spark, folder, date="20260901"):
    t = Tables(spark, folder)
    rows = {f: steps_of(rows_of_date(t.feed(f), date)) for f in t.contract.order}
    return apply_steps(align_master(t.master(), t.contract.master), rows, t.contract)


def test_all_feeds_of_a_date_merge_in_one_join_without_python(spark, folder):
    df = _merge_of_one_date(spark, folder)
    joins = [line for line in _optimized(df).splitlines() if "Join" in line]
    assert len(joins) == 1 and "FullOuter" in joins[0]
    assert "EvalPython" not in _physical(df)


def test_the_date_filter_reaches_the_feed_scans(spark, folder):
    phys = _physical(_merge_of_one_date(spark, folder))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", phys)
    assert sum("EqualTo(feed_date,20260901)" in p for p in pushed) == 3


def test_a_three_column_report_reads_three_columns(spark, folder):
    phys = _physical(formats.composite_label(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", phys)
    assert len(schemas) == 1
    assert sorted(re.findall(r"(\w+):string", schemas[0])) == [
        "codsap", "desgrupoarticulo", "desproductosap"]
