"""Quality selection by importance resampling.

Two hashed n-gram models say how often each feature occurs: one of target text (labelled
good and not toxic), one of all raw text. A document's log importance is the sum of the
log ratios of its features. Gumbel noise on it and a cut at the k-th largest value draw k
documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import NON_SPACE, Words, mix, slices, words_of
from goldrecord.llm.frames import documents, stored
from goldrecord.llm.tokens import PIECES
from goldrecord.session import read_table

#: Labelled rows that the target model and the sample's size are fitted on, at most.
LABELLED_ROWS = 50_000
#: Even numbers are single pieces, odd ones pairs, so that the many pairs do not blur the words.
FEATURES = 1 << 22
#: A feature counts if the labelled rows that hold it are good or bad so many standard
#: deviations more often than the rest.
DEVIATIONS = 4.0
SMOOTHING = 0.5
#: Words and signs are separate pieces; all white space parts them.
SIGNS_APART = PIECES * NON_SPACE
#: Losing a good document costs so many times what keeping a bad one does.
COST_OF_LOSS = 4


def features(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their text's row, each once per text: single pieces, pairs, and the
    share of pieces that repeat the one, two or three before (under 1/8, under 1/4, more)."""
    h, row = words.hash, words.row
    single, pair = [h], mix(h[:-1] * np.uint64(3) + h[1:])
    at = [row]
    size = np.bincount(row, minlength=rows)
    held = np.flatnonzero(size)
    for step in (1, 2, 3):
        near = row[step:] == row[:-step]
        repeats = np.bincount(row[step:][near & (h[step:] == h[:-step])], minlength=rows)
        single.append(mix((np.minimum(repeats[held] * 8 // size[held], 2) + 16 * step).astype(np.uint64)))
        at.append(held)
    near = row[1:] == row[:-1]
    at.append(row[1:][near])
    odd, every = np.uint64(1), np.uint64(FEATURES - 1)
    bucket = np.concatenate([np.concatenate(single) & every & ~odd, pair[near] & every | odd])
    both = np.unique(np.concatenate(at).astype(np.int64) * FEATURES + bucket.astype(np.int64))
    return both % FEATURES, both // FEATURES


def texts_by_feature(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """`feature`, `texts` that hold it and `good` ones among them; of all features or the `wanted` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int32)
        for batch in batches:
            for part in slices(batch, "text"):
                found, rows = features(words_of(part.column(0), SIGNS_APART), part.num_rows)
                good = part.column(1).fill_null(False).to_numpy(zero_copy_only=False)
                np.add.at(counts[0], found, 1)
                np.add.at(counts[1], found[good[rows]], 1)
        at = np.flatnonzero(counts[0]) if wanted is None else wanted[counts[0, wanted] > 0]
        yield pa.record_batch([pa.array(at), *map(pa.array, counts[:, at].astype(np.int64))], ["feature", "texts", "good"])

    return docs.select("text", "target").mapInArrow(run, "feature bigint, texts bigint, good bigint") \
        .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("good").alias("good"))


def log_ratios(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features, and the log of each one's frequency in target texts over that in all texts.

    `docs` has `text` and a boolean `target`, null for rows without a label. Only features on
    which the labels clearly agree are returned; all others count as 0. They are found among
    the labelled rows, then counted in all rows.
    """
    texts = {target: n for target, n in docs.groupBy("target").count().collect()}
    good_texts, bad_texts = texts.get(True, 0), texts.get(False, 0)
    if not good_texts or not bad_texts:
        return np.zeros(0, np.int64), np.zeros(0)
    share = good_texts / (good_texts + bad_texts)
    apart = F.abs(F.col("good") - F.col("texts") * share)
    clear = texts_by_feature(docs.where("target is not null")) \
        .where(apart > DEVIATIONS * F.sqrt(F.col("texts") * share * (1 - share))).toPandas().sort_values("feature")
    wanted = clear.feature.to_numpy(np.int64)
    raw = texts_by_feature(docs, wanted).toPandas().set_index("feature").texts.reindex(wanted).to_numpy(float)
    expected = raw * good_texts / sum(texts.values())
    return wanted, np.log((clear.good.to_numpy(float) + SMOOTHING) / (expected + SMOOTHING))


def add_log_importance(docs: DataFrame, wanted: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """Replace `text` by `log_importance`; null if the text has no word or sign."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES, np.float32)
        weights[wanted] = ratios
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                found, rows = features(words_of(part.column(at), SIGNS_APART), part.num_rows)
                total = np.bincount(rows, weights[found], part.num_rows)
                empty = np.bincount(rows, minlength=part.num_rows) == 0
                yield part.set_column(at, "log_importance", pa.array(total, mask=empty))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "text" else "log_importance double"
                       for f in docs.schema.fields)
    return docs.mapInArrow(run, schema)


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The exact k-th largest value, from counts over ever narrower ranges."""
    value = F.col(column)
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / bins
        place = F.least(F.floor((value - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        found = rows.where(value.between(low, high)).groupBy(place.alias("place")) \
            .agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, n, low, high in sorted(found, reverse=True):
            if above + n >= k:
                break
            above += n
    return low


def threshold(log_importance: np.ndarray, good: np.ndarray) -> float:
    """The log importance that parts labelled good from labelled bad rows at the least cost."""
    order = np.argsort(log_importance)
    value, good = log_importance[order], good[order]
    cost = np.concatenate([[0], np.cumsum(good)]) * COST_OF_LOSS + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    first = np.concatenate([[True], value[1:] > value[:-1], [True]])
    best = np.flatnonzero(first & (cost == cost[first].min()))
    low, high = int(best[0]), int(best[-1])
    edge = value[min(high, len(value) - 1)]
    return float((value[low - 1] + edge) / 2) if low else float(value[0])


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Choose the documents of `docs` that resemble the labelled good ones.

    `labels` has `doc_id`, `quality` (1: good) and `toxic` (1: toxic). Returns `doc_id`,
    `log_importance`, `sample_key` and `kept` for every row. As many rows are drawn as lie on
    the good side of the labelled documents. The noise is a hash of the row, so a repeated
    task draws the same rows. Rows without words are not kept. Of contradicting labels the
    worse one counts, and labels with a null are ignored. Without any good or any bad label,
    everything with words is kept.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and quality is not null and toxic is not null") \
        .groupBy("doc_id").agg((F.min(F.when(F.col("toxic") == 0, F.col("quality")).otherwise(0)) == 1).alias("target"))
    share = min(1.0, LABELLED_ROWS / max(1, known.count()))
    chosen = known.where(F.xxhash64("doc_id") <= F.lit((2 * share - 1) * 2.0**63))
    # The sample is bounded, so it may be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    scored = stored(add_log_importance(rows.withColumn("noise", F.xxhash64("doc_id", "text", F.lit("gumbel"))),
                                       *log_ratios(rows)), "importance")
    uniform = (F.col("noise") / F.lit(2.0**64) + 0.5) * (1 - 1e-12) + 5e-13
    scored = scored.withColumn("sample_key", F.col("log_importance") - F.log(-F.log(uniform)))
    fitted = scored.where("target is not null and log_importance is not null") \
        .select("log_importance", "target").toPandas()
    cut = float("-inf")
    if 0 < fitted.target.sum() < len(fitted):
        least = threshold(fitted.log_importance.to_numpy(), fitted.target.to_numpy(bool))
        k = scored.where(F.col("log_importance") >= least).count()
        cut = kth_largest(scored, "sample_key", k) if k else float("inf")
    kept = F.coalesce(F.col("sample_key") >= F.lit(cut), F.lit(False))
    return scored.select("doc_id", "log_importance", "sample_key", kept.alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep for training, by their likeness to good labelled ones."""
    return select_documents(documents(spark, folder), read_table(spark, folder, "labels"))
