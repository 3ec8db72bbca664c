"""How quality filters work together: what each removes in every order of applying them.

Each document gets a mask with one bit per filter that it fails. Documents are counted by
mask, and every figure of every order is a sum of these counts.

One filter removes repeated texts. To find them without moving all texts, each task counts
hashes in a counting Bloom filter. The merged counters clear every text that is surely the
only one of its kind; the others are grouped by their full text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import NON_SPACE, slices, words_of
from goldrecord.llm.frames import documents, runs_of, stored
from goldrecord.llm.host_rules import CAPITALS, within_text
from goldrecord.session import read_table

#: Filters by letter: short, repetitive, capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = np.array([chr(b) in "#$%&*|" for b in range(256)])

#: Counters per segment. All counters of a text lie in one segment, so one lookup tests them.
SEGMENT = 1 << 15
#: Counters that each text raises, and counters in all per text.
RAISED, ROOM = 4, 8
#: 64 MB of merged counters at most. With more than 67 million texts they clear fewer texts, and more are grouped.
MOST_SEGMENTS = 1 << 14
#: Counters that a task holds before it passes them on.
HELD = 1 << 22


def text_failures(docs: DataFrame) -> DataFrame:
    """Replace `text` by `failed`, the mask of the filters A to D; other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                n = part.num_rows
                words = words_of(part.column(column), NON_SPACE, lower=False)
                size = np.bincount(words.row, minlength=n)
                _, first = np.unique(within_text(words.hash, words.row), return_index=True)
                distinct = np.bincount(words.row[first], minlength=n)
                capitals, points, symbols = (np.diff(np.concatenate([[0], np.cumsum(flag, dtype=np.int64)])[words.offsets])
                                             for flag in (CAPITALS[words.data], words.data & 0xC0 != 0x80, SYMBOLS[words.data]))
                failed = np.stack([size < 50, 100 * distinct < 65 * size, 100 * capitals > 5 * points, symbols > 0])
                mask = (failed * (1 << np.arange(4))[:, None]).sum(axis=0).astype(np.int32)
                yield part.set_column(column, "failed", pa.array(mask))

    schema = ", ".join("failed int" if f.name == "text" else f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, schema)


def counters(key: Column, segments: int) -> tuple[Column, list[Column]]:
    """The segment of a text's hash, and its counters there."""
    spread = F.xxhash64(key)
    return F.pmod(key, F.lit(segments)).cast("int"), [
        F.shiftrightunsigned(spread, 15 * i).bitwiseAND(F.lit(SEGMENT - 1)).cast("int") for i in range(RAISED)]


def repeated_counters(keys: DataFrame, segments: int) -> DataFrame:
    """The merged counting Bloom filter of the column `key`: `segment`, and `bits` of the counters raised twice or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            segment, *slots = (np.asarray(c).astype(np.int64) for c in batch.columns)
            held += [segment * SEGMENT + s for s in slots]
            size += RAISED * batch.num_rows
            if size > HELD:
                yield passed_on(held)
                held, size = [], 0
        if held:
            yield passed_on(held)

    def passed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        counter, times = np.unique(np.concatenate(held), return_counts=True)
        segment = counter // SEGMENT
        bounds = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
        slot = (counter % SEGMENT * 2 + (times > 1)).astype(np.uint16)
        return pa.record_batch([pa.array(segment[bounds[:-1]].astype(np.int32)),
                                pa.array([slot[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                               ["segment", "raised"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, 1):
            total = np.zeros(SEGMENT, np.int64)
            for raised in group["raised"]:
                slot = np.frombuffer(raised.as_buffer(), np.uint16)
                total[slot >> 1] += 1 + (slot & 1)
            bits = np.packbits(total > 1, bitorder="little").view(np.int64)
            if bits.any():
                yield pa.record_batch([pa.array([group["segment"][0].as_py()], pa.int32()), pa.array([bits])], ["segment", "bits"])

    segment, slots = counters(F.col("key"), segments)
    return keys.select(segment.alias("segment"), *(s.alias(f"slot{i}") for i, s in enumerate(slots))) \
        .mapInArrow(count, "segment int, raised binary").repartition("segment").sortWithinPartitions("segment") \
        .mapInArrow(merge, "segment int, bits array<bigint>")


def repeated_texts(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`keys` with `possible` (its text may occur twice), and the `first_id` of each such text with its `key`.

    `docs` has `doc_id`, `text` and `key` (a hash of the text), `keys` the same without the text.
    """
    needed = max(1, ROOM * keys.count() // SEGMENT)
    segments = min(1 << (needed - 1).bit_length(), MOST_SEGMENTS)
    # Bounded by MOST_SEGMENTS rows of 4 KB.
    repeated = F.broadcast(stored(repeated_counters(keys, segments), "counters").withColumnRenamed("segment", "__segment"))

    def test(rows: DataFrame, how: str) -> tuple[DataFrame, Column]:
        segment, slots = counters(rows["key"], segments)
        possible = F.lit(True)
        for s in slots:
            possible &= F.getbit(F.get("bits", F.shiftright(s, 6)), s.bitwiseAND(63)) == 1
        return rows.join(repeated, segment == F.col("__segment"), how), F.coalesce(possible, F.lit(False))

    tested, possible = test(docs, "inner")
    firsts = tested.where(possible).groupBy("text").agg(F.min("doc_id").alias("first_id")) \
        .select("first_id", F.xxhash64("text").alias("first_key")).where("first_id is not null")
    tested, possible = test(keys, "left")
    return tested.select(*keys.columns, possible.alias("possible")), firsts


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by `part` and `failed` (the mask of all filters): `documents`, `good` and `toxic` ones."""
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    masks = stored(text_failures(texts), "failures")
    tested, firsts = repeated_texts(texts, masks)
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    # Ids are joined, not texts, so copies of one text stay spread.
    marked = tested.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("key") == F.col("first_key")), "left") \
        .join(known, F.col("doc_id") == F.col("label_id"), "left")
    copy = F.col("possible") & F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return marked.groupBy("part", (F.col("failed") + F.when(copy, COPY).otherwise(0)).alias("failed")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter does at each step of every order of the filters, by `part`.

    A document fails A with under 50 words, B if under 65 % of its words are distinct, C if
    over 5 % of its characters are capitals A to Z, D if it holds one of `#$%&*|`, and E if a
    document with a smaller id has the same text. Words are parted by white space. Texts that
    are null count as empty, and a null part as ''. Rows that share an id are no copies of
    each other, and a row without an id is no copy. Of repeated labels any that says good or
    toxic counts.

    Returns `part`, `filter_order`, `step`, and of the documents: `kept` after the step,
    `removed` by it, `redundant` (fail its filter, but were removed before), `unique_fails`
    (fail no other filter), `good_lost` and `toxic_lost` among the removed, and `shapley`, the
    filter's removals added up over all orders.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": 1 << FILTERS.index(f),
              "before": sum(1 << FILTERS.index(x) for x in order[:i])}
             for order in permutations(FILTERS) for i, f in enumerate(order)]
    each = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    orders = len(steps) // len(FILTERS)
    counts = mask_counts(docs, labels, part).select("*", F.inline(each))
    fails, open_yet = F.expr("failed & bit <> 0"), F.expr("failed & before = 0")

    def total(column: str | Column, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column) if isinstance(column, str) else column).otherwise(0))

    return counts.groupBy("part", "filter_order", "step").agg(
        total("documents", open_yet & ~fails).alias("kept"), total("documents", open_yet & fails).alias("removed"),
        total("documents", ~open_yet & fails).alias("redundant"),
        total("documents", F.expr("failed = bit")).alias("unique_fails"),
        total("good", open_yet & fails).alias("good_lost"), total("toxic", open_yet & fails).alias("toxic_lost"),
        # Each failed filter comes first among them in an equal share of the orders.
        total(F.expr(f"documents * ({orders} div bit_count(failed))"), fails).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of all documents by their source."""
    return audit_filters(documents(spark, folder), read_table(spark, folder, "labels"))
