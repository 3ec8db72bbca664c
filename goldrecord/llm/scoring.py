"""Language-model scores of texts from a hashed maximum-entropy model.

A word's probability starts from two factors: that of its class, given the classes of the
words before it, and that of the word within its class, by its count in the training texts.
The class factor is a softmax over hashed features: the last one, two and three classes
(n-grams) and pairs with a gap (skip features). Its weights are fitted by gradient steps;
each step sums the gradients of all partitions of the counted contexts.

This is the prior of what follows each single word. Every pair of words counted in the
training texts adds a hashed feature, whose weight ln(1 + n / prior) is the best one under
that prior, so that word sequences are learned and probabilities still sum to 1.

Counts cover all training texts. The most frequent words and pairs, a fixed number, go to
every task. The others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import NON_SPACE, Words, mix, slices, words_of
from goldrecord.llm.frames import documents, id_remainder, stored
from goldrecord.llm.successors import START, STRENGTHS, bucket_bits, count_pairs, frequent_pairs, pair_gains, pair_keys, table_keys

#: Word classes; class 0 is the end of a text.
CLASSES = 32
CONTEXTS = CLASSES**3
#: Rows of weights that features are hashed to.
WEIGHTS = 1 << 12
STEPS = 20
#: Pull of each weight towards 0, in counts. Rare contexts then follow the more general features.
PULL = 8.0
#: Words whose counts go to every task, at most (16 bytes each).
FREQUENT_WORDS = 1 << 18
END = np.uint64(0)


def word_classes(words: Words) -> np.ndarray:
    """The class of each word, by its last two letters and so mostly by its language and kind."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.int64)


def class_steps(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, class and text of every word and of each text's end."""
    size = np.bincount(words.row, minlength=rows)
    stops = np.cumsum(size)
    kinds = np.insert(word_classes(words), stops, 0) if len(words.row) else np.zeros(rows, np.int64)
    row = np.repeat(np.arange(rows), size + 1)
    context = np.zeros(len(kinds), np.int64)
    for back in (3, 2, 1):
        context *= CLASSES
        context[back:] += np.where(row[back:] == row[:-back], kinds[:-back], 0)
    return context, kinds, row


def text_pairs(words: Words, kind: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word and text's end together with the word before it, and its member.

    `kind` is from `class_steps`, `frequent` has the sorted hashes of the frequent words. These
    are members of their own; the other words of a class are one member together.
    """
    ends = kind == 0
    hashes = np.full(len(kind), START)
    hashes[~ends] = words.hash
    member = kind.copy()
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words.hash), len(frequent) - 1)
        member[~ends] = np.where(frequent[at] == words.hash, at + CLASSES, kind[~ends])
    return pair_keys(np.concatenate([[START], hashes[:-1]]), member), member


def count_training(docs: DataFrame) -> DataFrame:
    """`kind`, `key` and `n`: words by hash (kind: their class) and steps of classes (kind -1)."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        keys, kinds, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        return distinct, kinds[first], np.bincount(which, n).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys, kinds, n):
            return pa.record_batch([pa.array(kinds.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                   ["kind", "key", "n"])
        steps, parts, held, texts = np.zeros(CONTEXTS * CLASSES, np.int64), [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column(0), NON_SPACE)
                context, kind, _ = class_steps(words, part.num_rows)
                steps += np.bincount(context * CLASSES + kind, minlength=len(steps))
                texts += part.num_rows
                if len(words.hash):
                    parts.append(merged([(words.hash, word_classes(words), np.ones(len(words.hash)))]))
                    held += len(parts[-1][0])
                if held > 3_000_000:
                    yield out(*merged(parts))
                    parts, held = [], 0
        if parts:
            yield out(*merged(parts))
        if texts:
            yield out(np.array([END]), np.zeros(1), np.array([texts]))
            seen = np.flatnonzero(steps)
            yield out(seen.astype(np.uint64), np.full(len(seen), -1), steps[seen])

    return docs.select("text").mapInArrow(run, "kind int, key bigint, n bigint") \
        .groupBy("kind", "key").agg(F.sum("n").alias("n"))


def context_features(context: np.ndarray) -> np.ndarray:
    """The weight rows of each context's features."""
    one, two, three = context % CLASSES, context // CLASSES % CLASSES, context // CLASSES**2
    parts = [one * 0, one, two, three, one + CLASSES * two, one + CLASSES * three, two + CLASSES * three, context]
    return np.stack([mix((p * 8 + i + 1).astype(np.uint64)) % np.uint64(WEIGHTS) for i, p in enumerate(parts)], axis=1) \
        .astype(np.int64)


def class_log_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log of each class's probability in each context."""
    total = weights[context_features(context)].sum(axis=1)
    total -= total.max(axis=1, keepdims=True)
    return total - np.log(np.exp(total).sum(axis=1, keepdims=True))


def fit_weights(steps: DataFrame) -> np.ndarray:
    """Fit the class model to `key` (context and class) and `n` by full gradient steps.

    A step scales each weight's gradient by the count that the model expects for it, so that
    frequent and rare features move at the same pace.
    """
    weights = np.zeros((WEIGHTS, CLASSES))

    def gradients(now: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((CONTEXTS, CLASSES))
            for batch in batches:
                np.add.at(seen.reshape(-1), batch.column(0).to_numpy(), batch.column(1).to_numpy())
            context = np.flatnonzero(seen.any(axis=1))
            n = seen[context]
            expected = n.sum(axis=1, keepdims=True) * np.exp(class_log_probabilities(now, context))
            out = np.zeros((WEIGHTS, 2 * CLASSES))
            for feature in context_features(context).T:
                np.add.at(out, feature, np.concatenate([n - expected, expected], axis=1))
            at = np.flatnonzero(out.any(axis=1))
            yield pa.record_batch([pa.array(at), pa.array(list(out[at]), pa.list_(pa.float64()))], ["row", "sums"])
        return run

    features = context_features(np.zeros(1, np.int64)).shape[1]
    for _ in range(STEPS):
        sums = np.zeros((WEIGHTS, 2 * CLASSES))
        for part in steps.mapInArrow(gradients(weights.astype(np.float32)), "row bigint, sums array<double>").toArrow().to_batches():
            if part.num_rows:
                np.add.at(sums, part.column(0).to_numpy(), np.stack(part.column(1).to_numpy(zero_copy_only=False)))
        slope, expected = sums[:, :CLASSES] - PULL * weights, sums[:, CLASSES:]
        weights += np.log1p(np.maximum(slope / (expected + PULL), -0.9)) / features
    return weights


def _slices_of(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of `values` from each cut to the next."""
    width = values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of `docs` with a model learned from `training`.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; each text has one
    end more. Returns the other columns of `docs` and `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (log10 by smoothed counts alone) and `score`
    (log10 by the model). A null or empty text is its end alone. Without training texts all
    words are unknown and all classes equally likely. Repeated rows are scored one by one.
    Columns of `docs` that have the name of an added one are replaced.
    """
    counts = stored(count_training(training), "counts")
    words = counts.where("kind >= 0")
    totals = {r.kind: (r.n, r.v) for r in words.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens, distinct = (sum(x[i] for x in totals.values()) for i in (0, 1))
    ends = totals.get(0, (0, 0))[0]
    weights = fit_weights(stored(counts.where("kind = -1").select("key", "n").repartition(8, "key"), "class-steps"))
    of_class = np.log([totals.get(c, (0, 0))[0] + 0.5 * (totals.get(c, (0, 0))[1] + 1) for c in range(CLASSES)])
    step_score = (class_log_probabilities(weights, np.arange(CONTEXTS)) - of_class).astype(np.float32)

    # Eighths of a power of two tell how many words have at least a given count.
    level = F.floor(F.log2("n") * 8)
    floor, held = 0, 0
    for row in sorted(words.groupBy(level.alias("level")).agg(F.count("*").alias("v"), F.min("n").alias("n")).collect(), reverse=True):
        held += row.v
        if held > FREQUENT_WORDS:
            break
        floor = row.n
    frequent = words.where((F.col("n") >= floor) & (F.col("kind") > 0) if floor else F.lit(False)).toPandas()
    keys = frequent.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, n, kinds = keys[order], frequent.n.to_numpy(float)[order] + 0.5, frequent.kind.to_numpy(int)[order]
    # Each class's rare words are one member; it also holds the class's unknown words.
    mass = np.concatenate([np.maximum(np.exp(of_class) - np.bincount(kinds, n, CLASSES), 0.5), n])
    bits, member_logs = bucket_bits(tokens), np.log(mass).astype(np.float32)

    def pairs_in(texts: pa.Array) -> np.ndarray:
        found = words_of(texts, NON_SPACE)
        return text_pairs(found, class_steps(found, len(texts))[1], keys)[0]

    pairs = stored(count_pairs(training, pairs_in, mass / mass.sum(), bits), "word-pairs")
    fit = np.array([f or 0.0 for f in pairs.select(*(F.sum(F.col("fit")[i]) for i in range(len(STRENGTHS)))).first()])
    before = words.where("kind > 0").select(*(F.sum(F.col("n") * F.log(F.col("n") - 1 + float(x))) for x in STRENGTHS)).first()
    strength = float(STRENGTHS[np.argmax(fit - [b or 0.0 for b in before] - ends * np.log(max(0, ends - 1) + STRENGTHS))])
    top, top_n = frequent_pairs(pairs)

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    docs = docs.drop(*added)
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words_of(part.column(part.schema.get_field_index("text")), NON_SPACE)
                context, kind, row = class_steps(found, part.num_rows)
                pair, member = text_pairs(found, kind, keys)
                steps = step_score[context, kind]
                prior = steps + member_logs[member] + np.log(strength)
                model = np.bincount(row, steps, part.num_rows) - np.log1p(ends / strength)
                # Rare words are looked up later, and so are pairs that are not among the frequent ones.
                often = member >= CLASSES
                own = n[member[often] - CLASSES]
                log = np.bincount(row[often], np.log10(own), part.num_rows) + np.log10(ends + 0.5)
                model -= np.bincount(row[often], np.log1p((own - 0.5) / strength), part.num_rows)
                short = table_keys(pair, bits)
                at = np.minimum(np.searchsorted(top, short), max(0, len(top) - 1))
                held = top[at] == short if len(top) else np.zeros(len(pair), bool)
                if held.any():
                    model += np.bincount(row[held], np.log1p(top_n[at[held]] * np.exp(-prior[held])), part.num_rows)
                rows = np.arange(part.num_rows + 1)
                rare = member[kind > 0] < CLASSES
                bounds = np.searchsorted(found.row[rare], rows).astype(np.int32)
                cuts = np.searchsorted(row[~held], rows).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(np.bincount(row, minlength=part.num_rows)),
                     pa.array(np.bincount(row[often], minlength=part.num_rows) + (ends > 0)), pa.array(log), pa.array(model),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.hash[rare].view(np.int64))),
                     _slices_of(pair[~held], cuts), _slices_of(prior[~held].astype(np.float16), cuts)],
                    [*names, "n_tokens", "__known", "__log", "__model", "__rare", "__pairs", "__priors"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"),
                        "n_tokens bigint, __known bigint, __log double, __model double, __rare array<bigint>, "
                        "__pairs binary, __priors binary"])
    local = stored(docs.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id()), "scores")
    looked_up = local.select("__row", F.explode("__rare").alias("key")) \
        .join(words.where("kind > 0").select("key", "n"), "key", "left") \
        .groupBy("__row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("__more"), F.count("n").alias("__more_known"),
                              F.sum(F.log1p(F.coalesce("n", F.lit(0)) / strength)).alias("__contexts"))
    gains = stored(pair_gains(local, pairs, bits), "pair-gains")
    log = F.col("__log") + F.coalesce("__more", F.lit(0.0))
    model = F.col("__model") + F.coalesce("__gain", F.lit(0.0)) - F.coalesce("__contexts", F.lit(0.0))
    return local.drop("__rare", "__pairs", "__priors").join(looked_up, "__row", "left").join(gains, "__row", "left").select(
        *names, "n_tokens", (F.col("__known") + F.coalesce("__more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (log - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (log + model / float(np.log(10))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents, learned from four fifths of them."""
    docs = documents(spark, folder).select("doc_id", "text", (id_remainder("doc_id", 5) == 1).alias("held_out"))
    return score_texts(docs, docs.where(~F.col("held_out"))) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
