"""Quality rules for documents and for the hosts that they come from.

Each document is measured against a few rules. The failures are added up by host, and a
host's failure rate is drawn towards that of all hosts: a beta prior fitted to the rates of
all hosts says how far, so that a handful of bad documents does not condemn a small host.
Hosts that mostly break a rule are refused with all their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import NON_SPACE, mix, ngrams, slices, words_of
from goldrecord.llm.frames import documents, stored

LINES = np.array([b != 0x0A for b in range(256)], np.uint8)
SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
CAPITALS = np.array([chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in range(256)])
#: Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons imbecile stupid dumb dumbass fool loser losers scum trash garbage worthless pathetic "
    "disgusting clown jerk bastard bitch asshole creep freak retard "
    "dummkopf trottel versager abschaum arschloch wertlos erbärmlich widerlich dumm blöd schwachkopf "
    "imbécile crétin abruti connard salaud ordure minable pitoyable stupide débile raté dégoûtant "
    "idiota imbécil estúpido estúpida basura escoria inútil patético asqueroso perdedor payaso cabrón").split()

#: What a document must not be, by measure. The first two count whatever the host is like.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
    "insults": "200 * n_insults > n_words",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_insults")
#: A host is refused if it breaks one rule in more than this share of its documents.
HOST_LIMIT = 0.5
#: A prior counts as much as so many documents, at least and at most. A few documents alone refuse no host.
PRIOR_WEIGHT = 10.0, 1e6
#: Rows of one host are joined to its verdict in so many groups.
SALTS = 32


def within_text(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal where both hash and text are."""
    return mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))


def measures(texts: pa.Array) -> list[np.ndarray]:
    """The measures of each text, in the order of MEASURES."""
    n = len(texts)
    words = words_of(texts, NON_SPACE, lower=False)

    def bytes_with(flag: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flag, dtype=np.int64)])
        return np.diff(total[words.offsets])

    three, at = ngrams(words, 3)
    _, which, times = np.unique(within_text(three, words.row[at]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeats = np.zeros(len(words.hash), bool)
    for i in range(3):
        repeats[again + i] = True
    lines = words_of(texts, LINES, lower=False)
    filled = np.concatenate([[0], np.cumsum(NON_SPACE[lines.data], dtype=np.int64)])
    held = filled[lines.end] > filled[lines.start]
    row = lines.row[held]
    _, first = np.unique(within_text(lines.hash[held], row), return_index=True)
    n_lines = np.bincount(row, minlength=n)
    plain = words_of(texts)
    insults = np.isin(plain.hash, words_of(pa.array(INSULTS)).hash)
    return [np.bincount(words.row, minlength=n), bytes_with((NON_SPACE[words.data] > 0) & (words.data & 0xC0 != 0x80)),
            bytes_with(SYMBOLS[words.data]), n_lines - np.bincount(row[first], minlength=n),
            np.bincount(words.row[repeats], minlength=n), n_lines, bytes_with(CAPITALS[words.data]),
            np.bincount(plain.row[insults], minlength=n)]


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """`doc_id`, `host` (text) and the measures of each text; null counts as empty.

    Words are parted by white space only and their case counts. `n_dup_lines` are lines equal
    to an earlier one, without blank ones, and `n_repeat_words` words in runs of three that
    occur twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part.column(0), part.column(1), *(
                    pa.array(m.astype(np.int64)) for m in measures(part.column(2)))], ["doc_id", "host", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        run, f"doc_id {kind}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES))


def priors(hosts: DataFrame, rules: Iterable[str]) -> dict[str, tuple[float, float]]:
    """Per rule the two parameters of the beta distribution that the hosts' failure rates come from.

    By moments: the rates scatter more than they would if all hosts had one rate, and the
    excess tells how much the hosts differ.
    """
    low, high = PRIOR_WEIGHT
    size, out = F.col("documents").cast("double"), {}
    totals = hosts.agg(F.count("*").alias("hosts"), F.sum(size).alias("size"), F.sum(size * size).alias("squares"), *(
        F.struct(F.sum(rule), F.sum(F.col(rule) * F.col(rule) / size)).alias(f"of_{rule}") for rule in rules)).first()
    n = totals["size"] or 1.0
    free = n - (totals["squares"] or 0.0) / n - (totals["hosts"] - 1)
    for rule in rules:
        failed, scatter = totals[f"of_{rule}"]
        rate, excess = (failed or 0) / n, 0.0
        if 0 < rate < 1 and free > 0:
            excess = ((scatter - n * rate**2) / (rate * (1 - rate)) - (totals["hosts"] - 1)) / free
        weight = min(max(1 / excess - 1, low), high) if excess > 0 else high
        out[rule] = rate * weight, (1 - rate) * weight
    return out


def host_verdicts(measured: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per host its `documents`, the shrunk failure rate of each rule and `refused`; rows without a host are left out."""
    hosts = stored(measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())), "hosts")
    rates = {name: (F.col(name) + a) / (F.col("documents") + a + b) for name, (a, b) in priors(hosts, rules).items()}
    return hosts.select("host", "documents", *(rate.alias(name) for name, rate in rates.items()),
                        (F.greatest(*rates.values(), F.lit(0.0)) > HOST_LIMIT).alias("refused"))


def judge_documents(docs: DataFrame, host: str = "source", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Which documents of `docs` to keep: those that break no rule, from hosts that are not refused.

    Returns `doc_id`, the measures, `failed` (the rules that it breaks), `host_refused` and
    `kept` for every row. Rows without a host are judged by themselves. Null and empty texts
    are too short to keep. Repeated rows are judged and counted one by one.
    """
    measured = stored(measure_documents(docs, host), "measures")
    refused = host_verdicts(measured, rules).where("refused").select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("refused"))
    salted = measured.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    failed = F.array_compact(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items())))
    judged = salted.join(refused, ["host", "salt"], "left").select(
        "doc_id", *MEASURES, failed.alias("failed"), F.coalesce("refused", F.lit(False)).alias("host_refused"))
    return judged.withColumn("kept", (F.size("failed") == 0) & ~F.col("host_refused"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their measures, and whether they and their hosts keep the quality rules."""
    return judge_documents(documents(spark, folder)).select(
        "doc_id", *MEASURES[:5], F.arrays_overlap("failed", F.array(*map(F.lit, BASE_RULES))).alias("base_failed"),
        "kept", "failed", "host_refused")
