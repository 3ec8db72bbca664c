"""Near duplicates by an n-gram Jaccard join with Bayesian pruning.

Texts are sets of runs of five words. Texts with equal sets are one class, so copies are
compared once. Classes that share a band of MinHash values form clusters. Within a cluster,
pairs are compared a few MinHash values at a time. A pair goes as soon as the posterior
probability that it reaches the threshold falls below a tolerance. What is left is verified
on the full sets.

Large clusters are dealt in blocks, one task row group per pair of blocks. A block pair
returns a count and one link per class, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import Words, mix, ngrams, slices, words_of
from goldrecord.llm.frames import documents, runs_of, stored
from goldrecord.operators.graph import connected_components
from goldrecord.session import shared_root

WORDS = 5
THRESHOLD = 0.8
#: Two texts at the threshold share a band with a probability of 1 - (1 - 0.8**4)**24, all but 3 in a million.
BANDS, BAND_VALUES = 24, 4
#: MinHash values compared at a time, and the posterior probability below which a pair goes.
STEP, TOLERANCE = 16, 1e-6
BLOCK = 256
#: Columns of the incidence matrix that are multiplied at a time.
MATRIX_COLUMNS = 8192

_FACTORS = np.random.default_rng(11).integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def shingles(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of five words of each text, sorted, and where each text's begin.

    A text of one to four words is one run. A text without words has none.
    """
    found, at = ngrams(words, WORDS)
    row = words.row[at]
    size = np.bincount(words.row, minlength=rows)
    short = np.flatnonzero((size > 0) & (size < WORDS))
    if len(short):
        first = np.searchsorted(words.row, short)
        whole = [mix(np.array([hash(tuple(words.hash[a:a + n].tolist())) & (2**64 - 1)], np.uint64))[0]
                 for a, n in zip(first, size[short])]
        found, row = np.concatenate([found, np.array(whole, np.uint64)]), np.concatenate([row, short])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    found, row = found[new], row[new]
    return found, np.searchsorted(row, np.arange(rows + 1))


def minhash(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of the texts that have any run."""
    out = np.empty((len(starts), len(_FACTORS)), np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(found * factor, starts) >> np.uint64(32)
    return out


def least_matches() -> list[int]:
    """For each number of values compared, the matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n values is Beta(m + 1, n - m + 1).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(s) + (n - m) * np.log1p(-s) - n * (np.log(m / n or 1) * m / n + np.log(1 - m / n or 1) * (1 - m / n)))
            if density[s >= THRESHOLD].sum() >= TOLERANCE * density.sum():
                out.append(m)
                break
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """`doc_id`, `class_key`, `signature` and `bands` per text; null where a text has no word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = shingles(words_of(part.column(1)), part.num_rows)
                some = np.flatnonzero(np.diff(bounds))
                keys, signed, bands = (np.full(part.num_rows, None, object) for _ in range(3))
                if len(some):
                    starts = bounds[:-1][some]
                    own = minhash(found, starts)
                    totals = np.add.reduceat(mix(found + np.uint64(1)), starts), np.add.reduceat(mix(found ^ np.uint64(0x5BD1E995)), starts)
                    keys[some] = [a.tobytes() for a in np.stack(totals, axis=1)]
                    signed[some] = [a.tobytes() for a in own]
                    folded = np.zeros((len(some), BANDS), np.uint64)
                    for i in range(BAND_VALUES):
                        folded = mix(folded * np.uint64(31) + own[:, i::BAND_VALUES])
                    bands[some] = list((folded + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                yield pa.record_batch([part.column(0), pa.array(keys, pa.binary()), pa.array(signed, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "class_key", "signature", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, class_key binary, signature binary, bands array<bigint>")


def similar(signed: np.ndarray, found: list[np.ndarray], left: np.ndarray, right: np.ndarray,
            needed: list[int]) -> np.ndarray:
    """Which of the pairs (left, right) reach the threshold, as a matrix over all members.

    `needed` is the result of `least_matches`.
    """
    for i, least in enumerate(needed):
        part = slice(0, (i + 1) * STEP) if i == 0 else slice(i * STEP, (i + 1) * STEP)
        more = (signed[left, part] == signed[right, part]).sum(axis=1)
        matches = more if i == 0 else matches + more
        kept = matches >= least
        left, right, matches = left[kept], right[kept], matches[kept]
    linked = np.zeros((len(found), len(found)), bool)
    if not len(left):
        return linked
    rows = np.union1d(left, right)
    place = np.zeros(len(found), np.int64)
    place[rows] = np.arange(len(rows))
    sizes = np.array([len(found[r]) for r in rows])
    distinct, column, count = np.unique(np.concatenate([found[r] for r in rows]), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    member = np.repeat(np.arange(len(rows)), sizes)[shared[column]]
    column = number[column[shared[column]]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    width = min(MATRIX_COLUMNS, max(1, int(shared.sum())))
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(rows), width), np.float32)
        held[member[a:b], column[a:b] - at] = 1
        common += held @ held.T
    both = common[place[left], place[right]]
    good = both >= THRESHOLD * (sizes[place[left]] + sizes[place[right]] - both) - 1e-6
    linked[left[good], right[good]] = linked[right[good], left[good]] = True
    return linked


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each member of a symmetric link matrix, the first member that links lead to."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def verified_links(members: DataFrame) -> DataFrame:
    """Compare all members of each cluster, block by block.

    `members` has `cluster`, `blocks` (of the cluster), `id`, `copies`, `signature` and `text`.
    Returns per member and block pair: `id`, `root` (a member it is connected to), `links`.
    """
    needed = least_matches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, 3):
            group = group.combine_chunks()
            low, high = group["low"][0].as_py(), group["high"][0].as_py()
            ids, block, copies = (group[c].to_numpy() for c in ("id", "block", "copies"))
            signed = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
            words = words_of(group["text"])
            found, bounds = shingles(words, len(ids))
            left, right = np.triu_indices(len(ids), 1)
            if low != high:
                across = block[left] != block[right]
                left, right = left[across], right[across]
            linked = similar(signed, np.split(found, bounds[1:-1]), left, right, needed)
            yield pa.record_batch([pa.array(ids), pa.array(ids[smallest_reachable(linked)]),
                                   pa.array(linked @ copies)], ["id", "root", "links"])

    pairs = members.withColumn("block", F.expr("pmod(xxhash64(id), blocks)")) \
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))) \
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "id", "block", "copies", "signature", "text")
    return pairs.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "id") \
        .mapInArrow(compare, "id bigint, root bigint, links bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of `docs` whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

    Returns per row: `doc_id`, `class_id` (smallest id with an equal set), `n_links` (other
    rows that it is similar to, copies included), `component_id` (smallest id that links lead
    to) and `kept` (whether that is the row's own). Case and signs do not count. Texts that
    are null or have no word link with nothing. `doc_id` should be unique; rows that share an
    id and a set are one class. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    signed = stored(signatures(docs), "signatures")
    classes = stored(signed.where("class_key is not null").groupBy("class_key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min_by("signature", "doc_id").alias("signature"),
        F.min_by("bands", "doc_id").alias("bands")), "classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    roots = banded.groupBy("band").agg(F.min("id").alias("root"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(roots, "band").where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    clusters = connected_components(candidates).withColumnsRenamed({"node": "id", "component": "cluster"})
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(sizes, "cluster").join(classes.drop("bands", "class_key"), "id") \
        .join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
    found = stored(verified_links(members), "verified-links")
    components = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")) \
        .join(components.withColumnRenamed("node", "id"), "id", "left")
    described = classes.select("class_key", "id", "copies").join(linked, "id", "left")
    same = signed.select("doc_id", "class_key").join(described, "class_key", "left")
    return same.select(
        "doc_id", F.coalesce("id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(documents(spark, folder))
