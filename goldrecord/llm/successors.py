"""Counts of word pairs over a whole corpus, kept in hashed buckets.

A pair is the word before (in full) and a member: a frequent word, or all rare words of a
class together. Pairs are combined in blocks of one bucket each, so that they are sent as
arrays, not as rows. The number of buckets grows with the texts, and their size does not.
The most frequent pairs of each bucket, a fixed number in all, go to every task; the others
are looked up where their bucket lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import mix, slices
from goldrecord.llm.frames import runs_of

#: The low bits of a pair's key name its member.
MEMBER_BITS = 20
#: Bytes of a key kept within its bucket.
KEY_BYTES = 6
#: Pairs per bucket, about, and pairs that go to every task (12 bytes each), at most.
BUCKET_PAIRS, FREQUENT_PAIRS = 1 << 20, 1 << 20
#: Pairs combined at a time.
HELD_PAIRS = 3_000_000
#: Bytes of pairs that are dealt to their buckets at a time.
DEALT_BYTES = 1 << 24
#: The word before the first one.
START = np.uint64(1)
#: How many counts the prior may weigh against those of a word's successors.
STRENGTHS = 2.0 ** np.arange(21)


def bucket_bits(tokens: int) -> int:
    return max(0, int(np.ceil(np.log2(max(1, tokens) / BUCKET_PAIRS))))


def pair_keys(before: np.ndarray, member: np.ndarray) -> np.ndarray:
    own = member.astype(np.uint64)
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + own) << np.uint64(MEMBER_BITS) | own


def _buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(32) >> np.uint64(32 - bits)


def _within(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64((1 << 8 * KEY_BYTES) - 1)


def table_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """What bucket and kept bytes tell of each key, in one number."""
    return mix(_buckets(keys, bits)) ^ _within(keys)


def _packed(values: np.ndarray, width: int) -> bytes:
    """The low bytes of all values first, then the next ones: the high bytes repeat and compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view(np.int64).reshape(-1)


def _blocks(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Each bucket among keys that are ordered by bucket, and where its keys stand."""
    bucket, first = np.unique(_buckets(keys, bits), return_index=True)
    for b, at, stop in zip(bucket.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)], strict=True):
        yield b, slice(at, stop)


def count_pairs(texts: DataFrame, pairs_in: Callable[[pa.Array], np.ndarray], mass: np.ndarray, bits: int) -> DataFrame:
    """One row per bucket with its pairs' `keys` and counts `n`.

    `pairs_in` gives the keys of all pairs of some texts, `mass` the share of each member among
    all tokens. `top` and `top_n` hold the bucket's most frequent pairs. `fit` is the log
    likelihood, for each of STRENGTHS, of every pair given all others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            rows = [(b, _packed(keys[at], KEY_BYTES), _packed(n[at], 8)) for b, at in _blocks(keys, bits)]
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                   ["bucket", "keys", "n"])
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text"):
                held.append(pairs_in(part.column(0)))
                if sum(map(len, held)) > HELD_PAIRS:
                    yield out()
                    held = []
        if held:
            yield out()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, 1):
            bucket = group["bucket"][0].as_py()
            keys, n = (np.concatenate([_unpacked(x, width) for x in group[c].to_pylist()]) for c, width in (("keys", KEY_BYTES), ("n", 8)))
            keys, which = np.unique(keys.view(np.uint64), return_inverse=True)
            n = np.bincount(which, n).astype(np.int64)
            top = np.argsort(-n, kind="stable")[:max(1, FREQUENT_PAIRS >> bits)]
            share = mass[(keys & np.uint64((1 << MEMBER_BITS) - 1)).astype(np.int64)]
            fit = [float((n * np.log(n - 1 + strength * share)).sum()) for strength in STRENGTHS]
            named = mix(np.full(len(top), bucket, np.uint64)) ^ keys[top]
            yield pa.record_batch([
                pa.array([bucket]), pa.array([_packed(keys, KEY_BYTES)], pa.binary()), pa.array([_packed(n, 8)], pa.binary()),
                pa.array([named.tobytes()], pa.binary()), pa.array([n[top].tobytes()], pa.binary()),
                pa.array([fit], pa.list_(pa.float64()))], ["bucket", "keys", "n", "top", "top_n", "fit"])

    return texts.select("text").mapInArrow(count, "bucket bigint, keys binary, n binary") \
        .repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(merge, "bucket bigint, keys binary, n binary, top binary, top_n binary, fit array<double>")


def frequent_pairs(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that go to every task, as sorted `table_keys`, and their counts."""
    found = table.select("top", "top_n").toArrow()
    keys = np.frombuffer(b"".join(found["top"].to_pylist()), np.uint64)
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(found["top_n"].to_pylist()), np.int64)[order].astype(np.float32)


def pair_gains(rows: DataFrame, table: DataFrame, bits: int) -> DataFrame:
    """`__row` and `__gain`, the sum of ln(1 + n / prior) over the row's pairs.

    `rows` has `__row`, `__pairs` (64-bit keys) and `__priors` (16-bit logarithms).
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "__pairs", DEALT_BYTES)):
            ids = part.column(0).to_numpy()
            # Ids that follow each other are sent as 16-bit distances from the first.
            cuts = sorted({*range(0, len(ids), 1 << 16), *(np.flatnonzero(np.diff(ids) != 1) + 1).tolist(), len(ids)})
            for a, b in zip(cuts, cuts[1:]):
                pairs = part.column(1).slice(a, b - a).to_pylist()
                keys = np.frombuffer(b"".join(pairs), np.uint64)
                if not len(keys):
                    continue
                priors = np.frombuffer(b"".join(part.column(2).slice(a, b - a).to_pylist()), np.float16)
                place = np.repeat(np.arange(b - a), [len(x) // 8 for x in pairs])
                order = np.argsort(_buckets(keys, bits), kind="stable")
                keys, priors, place = keys[order], priors[order], place[order]
                out = [(k, int(ids[a]), _packed(keys[at], KEY_BYTES), priors[at].tobytes(), _packed(place[at], 2))
                       for k, at in _blocks(keys, bits)]
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["bucket", "first", "keys", "n", "places"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(totals), pa.int64()), pa.array([x.astype(np.float32).tobytes() for x in totals.values()], pa.binary())],
                                   ["first", "gains"])
        bucket, known, counts = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                keys, first = _unpacked(row["keys"], KEY_BYTES), row["first"]
                if first is None:
                    bucket, known, counts = row["bucket"], keys, _unpacked(row["n"], 8)
                elif row["bucket"] == bucket:
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    hit = known[at] == keys
                    gain = np.log1p(counts[at[hit]] * np.exp(-np.frombuffer(row["n"], np.float16)[hit].astype(float)))
                    more = np.bincount(_unpacked(row["places"], 2)[hit], gain)
                    old = totals.get(first, more[:0])
                    long, short = (old, more) if len(old) > len(more) else (more, old)
                    long[:len(short)] += short
                    totals[first] = long
            if sum(map(len, totals.values())) > HELD_PAIRS:
                yield out()
                totals = {}
        if totals:
            yield out()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, 1):
            parts = [np.frombuffer(x, np.float32) for x in group["gains"].to_pylist()]
            total = np.zeros(max(map(len, parts)))
            for part in parts:
                total[:len(part)] += part
            yield pa.record_batch([pa.array(np.arange(len(total)) + group["first"][0].as_py()), pa.array(total)], ["__row", "__gain"])

    dealt = rows.select("__row", "__pairs", "__priors") \
        .mapInArrow(deal, "bucket bigint, first bigint, keys binary, n binary, places binary")
    # A bucket's counts have no first row and so come before the pairs that are looked up in them.
    counts = table.select("bucket", F.lit(None).cast("bigint").alias("first"), "keys", "n", F.lit(None).cast("binary").alias("places"))
    return counts.unionByName(dealt).repartition("bucket").sortWithinPartitions("bucket", "first") \
        .mapInArrow(look_up, "first bigint, gains binary") \
        .repartition("first").sortWithinPartitions("first").mapInArrow(add, "__row bigint, __gain double")
