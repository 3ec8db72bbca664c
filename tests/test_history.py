"""History replay: published snapshots, closed form and a plain-Python fold agree."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from goldrecord.plans.common import Tables
from goldrecord.plans.history import HistoryReplay, rebuild_master
from goldrecord.sources.snapshots import SnapshotStore
from tests.conftest import data_dir
from tests.fold import apply_step, normalised_row


def _fold_history(t: Tables):
    """The replay as a plain fold over collected rows: the brute-force answer."""
    contract = t.contract
    master = t.master()
    cols = master.columns
    docs = [r.asDict() for r in master.collect()]
    extras = [c for c in cols if c not in contract.master.columns and c != "_id"]
    files = defaultdict(dict)
    for f in contract.order:
        spec = contract.feed(f)
        for r in t.feed(f).collect():
            d = r.asDict()
            row = normalised_row(contract, f, d)
            key = row["codsap"]
            tup = tuple(row[c] for c in spec.read)
            best = files[(d["feed_date"], contract.order.index(f))].get(key)
            if best is None or tup > best[0]:
                files[(d["feed_date"], contract.order.index(f))][key] = (tup, row)
    for (date, rank) in sorted(files):
        rows = [v[1] for v in files[(date, rank)].values()]
        docs = apply_step(docs, contract.order[rank], rows, contract, extras)
    return docs, cols


def _rows(df, cols):
    return sorted(tuple((c, r[c]) for c in cols) for r in df.select(*cols).collect())


def test_replay_matches_fold_and_closed_form(spark, folder, scratch):
    t = Tables(spark, folder)
    expected, cols = _fold_history(t)
    want = sorted(tuple((c, d.get(c)) for c in cols) for d in expected)

    store = SnapshotStore(spark, scratch + "/master")
    replay = HistoryReplay(spark, t.contract, {f: t.feed(f) for f in t.contract.order}, store,
                           dates_per_job=20)
    replay.run(t.master())
    assert _rows(store.read(), cols) == want

    closed = rebuild_master(t.master(), {f: t.feed(f) for f in t.contract.order}, t.contract)
    assert _rows(closed, cols) == want


def test_restart_resumes_without_repeating(spark, folder, scratch):
    t = Tables(spark, folder)
    tables = {f: t.feed(f) for f in t.contract.order}
    root = scratch + "/restart"
    first = HistoryReplay(spark, t.contract, tables, SnapshotStore(spark, root), dates_per_job=7)
    dates = first.dates()
    first.run(t.master(), stop_after=10)
    assert first.last_applied() == dates[9]
    again = HistoryReplay(spark, t.contract, tables, SnapshotStore(spark, root), dates_per_job=7)
    again.run(t.master())
    store = SnapshotStore(spark, root)
    logged = [store.metadata(v)["as_of"] for v in store.versions()]
    assert logged == [str(d) for d in dates]
    closed = rebuild_master(t.master(), tables, t.contract)
    cols = closed.columns
    assert _rows(store.read(), cols) == _rows(closed, cols)


def test_each_dated_snapshot_equals_the_as_of_master(spark, folder, scratch):
    t = Tables(spark, folder)
    tables = {f: t.feed(f) for f in t.contract.order}
    store = SnapshotStore(spark, scratch + "/dated")
    replay = HistoryReplay(spark, t.contract, tables, store, dates_per_job=64)
    replay.run(t.master())
    versions = store.versions()
    for v in (versions[0], versions[len(versions) // 2]):
        date = store.metadata(v)["as_of"]
        closed = rebuild_master(t.master(), tables, t.contract, until=date)
        cols = closed.columns
        assert _rows(store.read(v), cols) == _rows(closed, cols)
    assert store.read(versions[0]).where(F.col("_id").isNull()).count() == 0


def test_change_feed_agrees_with_the_version_history(spark, folder):
    from goldrecord.plans.history import master_change_feed, master_version_history
    feed = master_change_feed(spark, folder)
    versions = master_version_history(spark, folder)
    # Each version after the first, and each inserted version 0, is one change.
    want = versions.where((F.col("version") > 0) | F.col("valid_from").isNotNull()).select(
        "_id", "codsap", F.col("valid_from").alias("as_of"),
        F.when(F.col("version") == 0, "inserted").otherwise("updated").alias("change"),
        "changed_columns")
    got = feed.select("_id", "codsap", "as_of", "change", "changed_columns")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # Versions count up with the dates they commit.
    pairs = feed.select("version", "as_of").distinct().orderBy("as_of").collect()
    assert [r.version for r in pairs] == sorted(r.version for r in pairs)


def test_change_feed_is_the_same_across_replay_chunks(spark, folder, scratch):
    from goldrecord.plans.history import change_feed, master_change_feed
    t = Tables(spark, folder)
    store = SnapshotStore(spark, scratch + "/chunked")
    HistoryReplay(spark, t.contract, {f: t.feed(f) for f in t.contract.order}, store,
                  dates_per_job=7).run(t.master())
    cols = ["as_of", "_id", "codsap", "change", "changed_columns"]
    chunked = change_feed(store, t.contract).select(*cols)
    whole = master_change_feed(spark, folder).select(*cols)
    assert sorted(map(tuple, chunked.collect())) == sorted(map(tuple, whole.collect()))


def test_change_feed_reads_stored_changes_without_comparing_states_again(spark, folder):
    from goldrecord.plans.history import master_change_feed
    plan = master_change_feed(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_changes_are_found_with_one_shuffle_and_no_copy_of_the_row_in_it(spark):
    from goldrecord.plans.history import changes_from_previous, validity_spans
    states = spark.range(4).selectExpr("CAST(id % 2 AS STRING) AS _id", "id AS __order", "CAST(id AS STRING) AS name")
    spans = validity_spans(changes_from_previous(states, ["name"]))
    assert spans._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert {(r["_id"], r["__from"], r["__until"], r["__first"], *r["__changed"]) for r in spans.collect()} == {
        ("0", 0, 2, True, "name"), ("1", 1, 3, True, "name"), ("0", 2, None, False, "name"), ("1", 3, None, False, "name")}


def test_validity_dates_come_from_the_summaries(spark, folder):
    from goldrecord.operators.merge import feed_steps, step_summaries
    from goldrecord.plans.common import steps_of
    from goldrecord.plans.history import dated_spans, dated_states, validity_spans
    t = Tables(spark, folder)
    steps = feed_steps({f: steps_of(t.feed(f)) for f in t.contract.order}, t.contract)
    daily = step_summaries(steps, t.contract, by=["__order"])
    got = dated_spans(t.master(), daily, t.contract)
    want = validity_spans(dated_states(t.master(), daily, t.contract)).select(got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    # Whole states are not shuffled once more by document.
    assert "hashpartitioning(_id" not in got._jdf.queryExecution().executedPlan().toString()


def test_a_stop_inside_a_chunk_resumes_from_the_last_committed_date(spark, folder, scratch):
    t = Tables(spark, folder)
    tables = {f: t.feed(f) for f in t.contract.order}
    root = scratch + "/stopped"
    store = SnapshotStore(spark, root)
    first = HistoryReplay(spark, t.contract, tables, store, dates_per_job=7)
    dates = first.dates()
    commits = []
    real_commit = store.commit

    def failing_commit(version, **meta):
        # Stands in for a job killed after three of a chunk's seven commits.
        if len(commits) == 3:
            raise RuntimeError("stopped")
        commits.append(version)
        real_commit(version, **meta)

    store.commit = failing_commit
    with pytest.raises(RuntimeError, match="stopped"):
        first.run(t.master())
    assert first.last_applied() == dates[2]
    again = HistoryReplay(spark, t.contract, tables, SnapshotStore(spark, root), dates_per_job=7)
    again.run(t.master())
    done = SnapshotStore(spark, root)
    logged = [done.metadata(v)["as_of"] for v in done.versions()]
    assert logged == [str(d) for d in dates]
    closed = rebuild_master(t.master(), tables, t.contract)
    cols = closed.columns
    assert _rows(done.read(), cols) == _rows(closed, cols)


def test_reading_the_newest_master_skips_closed_states(spark, folder, contract, scratch):
    t = Tables(spark, folder)
    store = SnapshotStore(spark, scratch + "/layout")
    HistoryReplay(spark, contract, {f: t.feed(f) for f in contract.order}, store).run(t.master(), stop_after=5)
    plan = store.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(__current" in plan and "PushedFilters: []" in plan
    assert store.read().columns == store.read(store.versions()[0]).columns


def test_new_dates_and_a_late_file_are_taken_up_by_the_next_run(spark, contract, scratch):
    t = Tables(spark, data_dir("odd"))
    feeds = {f: t.feed(f) for f in contract.order}
    dates = sorted(r[0] for r in feeds["erp"].select("feed_date").distinct().collect())[:6]
    store = SnapshotStore(spark, scratch + "/growing")
    # First without the third date's file and the last two dates, then with all of them.
    for held in ([*dates[:2], dates[3]], dates):
        some = {f: df.where(F.col("feed_date").isin(held)) for f, df in feeds.items()}
        HistoryReplay(spark, contract, some, store, dates_per_job=3).run(t.master())
    want = rebuild_master(t.master(), some, contract)
    got = store.read().select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
