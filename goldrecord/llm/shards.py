"""Sharding by minimax contiguous partition.

Rows with equal texts form one group that no cut divides. Groups are ordered by the
hash of their text, and each shard is a run of that order. The cuts are those of the
smallest possible largest shard.

A capacity is feasible if shards filled one after another, each as far as it goes,
take everything. Binary search finds the smallest one. It runs on a summary of the
order: bytes per range of hashes. A range that is not split yet gives a lower and an
upper bound for each cut. Wherever the bounds leave capacities undecided, Spark counts
the ranges in question again in finer steps. The summary stays at some ten thousand
rows for any number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.frames import documents, stored, utf8_bytes

#: Ranges counted at first, ranges refined at a time, and parts each of them gets.
FIRST_BITS, REFINED, FINER_BITS = 12, 32, 8
#: Buckets within a shard for numbering its rows.
SLOT_BUCKETS = 512


@dataclass(frozen=True, order=True)
class Range:
    """Hashes from `low`, `bits` wide, with the first and last hash found and their bytes."""

    low: int
    bits: int
    first: int
    last: int
    size: int


class Summary:
    """Bytes along the order of groups, known at the borders of ranges."""

    def __init__(self, ranges: list[Range]):
        self.ranges = sorted(ranges)
        self.ends = []
        total = 0
        for r in self.ranges:
            total += r.size
            self.ends.append(total)
        self.total = total

    def start(self, i: int) -> int:
        return self.ends[i - 1] if i else 0

    def furthest(self, limit: int, optimistic: bool) -> int:
        """The last place up to `limit` where a cut is certain to be possible, or may be."""
        i = bisect_right(self.ends, limit)
        if i == len(self.ends) or not optimistic or self.ranges[i].first == self.ranges[i].last:
            return self.start(i)
        return limit

    def fits(self, capacity: int, shards: int, optimistic: bool) -> bool:
        at = 0
        for _ in range(shards):
            at = self.furthest(at + capacity, optimistic)
        return at >= self.total

    def smallest(self, shards: int, optimistic: bool) -> int:
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.fits(middle, shards, optimistic):
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int, low: int, high: int) -> list[Range]:
        """Divisible ranges where a cut for a capacity from `low` to `high` may fall."""
        out, first, last = set(), 0, 0
        for _ in range(shards):
            first, last = self.furthest(first + low, False), self.furthest(last + high, True)
            for i in range(bisect_right(self.ends, first), min(bisect_right(self.ends, last) + 1, len(self.ranges))):
                if self.ranges[i].first < self.ranges[i].last:
                    out.add(self.ranges[i])
        return sorted(out, key=lambda r: -r.size)

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """The first hash of every shard but the first; no shard exceeds `capacity`.

        Of all such cuts, each takes the last place up to an equal share of the rest, unless
        the shards after it could then not hold the rest.
        """
        earliest = [self.total]
        for _ in range(shards - 1):
            i = bisect_right(self.ends, earliest[-1] - capacity - 1) if earliest[-1] > capacity else -1
            earliest.append(self.ends[i] if i >= 0 else 0)
        at, out = 0, []
        for left in range(shards, 1, -1):
            share = at + -(-(self.total - at) // left)
            at = self.furthest(min(at + capacity, max(share, earliest[left - 1])), False)
            i = bisect_right(self.ends, at)
            out.append(self.ranges[i].low if i < len(self.ranges) else 2**63 - 1)
        return out


def _count(rows: DataFrame, ranges: list[Range] | None) -> list[Range]:
    """Bytes per range of hashes: of all hashes, or of `ranges` in finer steps."""
    if ranges is None:
        bits = 64 - FIRST_BITS
        rows = rows.withColumn("low", F.shiftleft(F.shiftright("key", bits), bits)).withColumn("bits", F.lit(bits))
    else:
        bits = F.lit(None).cast("int")
        for r in ranges:
            bits = F.when(F.col("key").between(r.first, r.last), max(0, r.bits - FINER_BITS)).otherwise(bits)
        rows = rows.withColumn("bits", bits).where("bits is not null") \
            .withColumn("low", F.expr("shiftleft(shiftright(key, bits), bits)"))
    found = rows.groupBy("low", "bits").agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return [Range(*row) for row in found]


def minimax_cuts(rows: DataFrame, shards: int) -> list[int]:
    """The first `key` of every shard but the first, for rows with columns `key` and `size`."""
    summary = Summary(_count(rows, None))
    while True:
        low, high = summary.smallest(shards, True), summary.smallest(shards, False)
        finer = summary.undecided(shards, low, high)[:REFINED] if low < high else []
        if not finer:
            return summary.cuts(shards, high)
        summary = Summary([r for r in summary.ranges if r not in set(finer)] + _count(rows, finer))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every row to a shard so that the largest shard is as small as possible.

    Adds `size` (UTF-8 bytes of the text plus 1), `shard` from 0 and `slot`, gapless from
    0 within a shard. Rows with equal texts share a shard, null counting as empty. If one
    text's copies exceed an equal share, their shard is larger and later ones may stay
    empty. Repeated and null ids are allowed. An existing column of those names is replaced.
    """
    text = utf8_bytes(F.col("text"))
    rows = docs.withColumns({
        "size": F.octet_length(text).cast("bigint") + 1, "__key": F.xxhash64(text),
        "__bucket": F.pmod(F.xxhash64("doc_id", text), F.lit(SLOT_BUCKETS)).cast("int")})
    cuts = minimax_cuts(stored(rows.select(F.col("__key").alias("key"), "size"), "shard-sizes"), shards)
    shard = sum((F.when(F.col("__key") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    rows = rows.withColumn("shard", shard)
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy("shard", "__bucket").count().collect()}
    before = []
    for s in range(shards):
        at = 0
        for b in range(SLOT_BUCKETS):
            before.append(at)
            at += counts.get((s, b), 0)
    offsets = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    rows = rows.withColumn("__before", offsets[F.col("shard") * SLOT_BUCKETS + F.col("__bucket")])
    number = F.expr("row_number() over (partition by shard, __bucket order by doc_id, __key)")
    return rows.withColumn("slot", F.col("__before") + number - 1).drop("__key", "__bucket", "__before")


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    rows = documents(spark, folder).select("doc_id", "text")
    rows = rows.withColumn("text_crc32", F.crc32(utf8_bytes(F.col("text"))))
    # The text itself is dropped before the rows are numbered, so that only narrow rows move.
    return shard_documents(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
