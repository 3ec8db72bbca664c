"""The streaming upsert equals the one-pass merge of all files in landing order."""

from __future__ import annotations

import datetime as dt
import os
import time
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldrecord.operators.merge import apply_steps
from goldrecord.operators.normalise import align_master
from goldrecord.plans.common import Tables, master_output
from goldrecord.products import CONTRACT_TABLE, FEED_TABLES, MASTER_TABLE
from goldrecord.sources.snapshots import SnapshotStore
from goldrecord.streaming.feed_stream import run_stream
from tests.conftest import data_dir
from tests.fold import file_batches, replay
from tests.test_daily import expected, packed


def _landing_ordered(t: Tables):
    rows = {}
    for f in t.contract.order:
        df = t.feed(f)
        landing = df.groupBy("feed_date").agg(F.unix_micros(F.min("loaded_at")).alias("__order"))
        rows[f] = df.join(landing, "feed_date")
    return apply_steps(align_master(t.master(), t.contract.master), rows, t.contract)


def test_stream_equals_landing_order_merge_and_restarts_cleanly(spark, folder, scratch):
    t = Tables(spark, folder)
    store = SnapshotStore(spark, scratch + "/master")
    run_stream(spark, folder, store, scratch + "/checkpoint")
    first = store.latest()
    want = _landing_ordered(t)
    cols = want.columns
    got = store.read().select(*cols)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # A restart from the checkpoint finds nothing new and publishes nothing.
    run_stream(spark, folder, store, scratch + "/checkpoint")
    assert store.latest() == first


def test_micro_batch_boundaries_do_not_change_the_result(spark, folder, scratch):
    # The stored tables split into one file per feed and date, written in the
    # order the files landed, as a landing folder would receive them.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name in (MASTER_TABLE, CONTRACT_TABLE):
        pq.write_table(pq.read_table(os.path.join(folder, f"{name}.parquet")),
                       os.path.join(landing, f"{name}.parquet"))
    files = []
    for f, table in FEED_TABLES.items():
        data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
        for d in pc.unique(data["feed_date"]).to_pylist():
            part = data.filter(pc.equal(data["feed_date"], d))
            files.append((pc.min(part["loaded_at"]).as_py(), f, d, table, part))
    for _, f, d, table, part in sorted(files, key=lambda x: (x[0], list(FEED_TABLES).index(x[1]))):
        pq.write_table(part, os.path.join(landing, f"{table}-{d}.parquet"))
        time.sleep(0.01)
    store = SnapshotStore(spark, scratch + "/master")
    run_stream(spark, landing, store, scratch + "/checkpoint", max_files_per_trigger=50)
    assert store.latest() > 1
    want = _landing_ordered(Tables(spark, folder))
    got = store.read().select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("same_time", [False, True])
def test_files_in_parts_and_out_of_order_give_the_batch_result(spark, scratch, same_time):
    odd = data_dir("odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name in (MASTER_TABLE, CONTRACT_TABLE):
        pq.write_table(pq.read_table(os.path.join(odd, f"{name}.parquet")), os.path.join(landing, f"{name}.parquet"))
    at = 0
    for f, table in FEED_TABLES.items():
        data = pq.read_table(os.path.join(odd, f"{table}.parquet"))
        dates = sorted(pc.unique(data["feed_date"]).to_pylist())[:8]
        # Newest dates first, and every file in two parts that do not follow each other.
        for half in (0, 1):
            for d in reversed(dates):
                part = data.filter(pc.equal(data["feed_date"], d))
                part = part.take(list(range(half, part.num_rows, 2)))
                if same_time:
                    times = pa.array([dt.datetime(2026, 9, 1, tzinfo=dt.UTC)] * part.num_rows, part.schema.field("loaded_at").type)
                    part = part.set_column(part.schema.get_field_index("loaded_at"), part.schema.field("loaded_at"), times)
                if part.num_rows:
                    path = os.path.join(landing, f"{table}-{half}-{d}.parquet")
                    pq.write_table(part, path)
                    os.utime(path, (at := at + 10, at))
    store = SnapshotStore(spark, scratch + "/master")
    run_stream(spark, landing, store, scratch + "/checkpoint", max_files_per_trigger=6)
    assert len(store.versions()) > 2
    t = Tables(spark, odd)
    landed = {f: spark.read.parquet(os.path.join(landing, f"{table}-*.parquet")) for f, table in FEED_TABLES.items()}
    tables = SimpleNamespace(contract=t.contract, feed=landed.get)
    batches, times = file_batches(tables)
    order = sorted(batches, key=lambda x: (times[x], t.contract.order.index(x[0]), x[1]))
    want = replay([r.asDict() for r in t.master().collect()], batches, t.contract, order=order)
    assert packed(master_output(store.read(), t.contract)) == expected(want)
