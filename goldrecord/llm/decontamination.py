"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest 6-gram hashes of every 8 consecutive 6-grams. Two
texts that share 13 words in a row share all 6-grams of one such window, and so a
fingerprint. Fingerprints of documents and benchmark items are joined. Each hit gives the
offset between the two texts, along which the words themselves are then compared.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.frames import documents, stored
from goldrecord.session import read_table

#: Words in a row that make a document's passage contaminated.
SPAN = 13
GRAM = 6
#: A document is contaminated if at least one of so many words is hit.
WORDS_PER_HIT = 20
#: A fingerprint is one number: the hash above, the place of its first word in these low bits.
#: They suffice for every text: Spark's strings hold less than 2^31 bytes, and a word takes two.
PLACE_BITS = 30

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str = "text") -> Column:
    """Words of digits, ASCII letters (lower-cased) and anything beyond ASCII; null has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def fingerprints(hashes: str, gram: int, window: int) -> Column:
    """Smallest `gram`-word hashes of each run of `window` places, given the words' hashes."""
    parts = ", ".join(f"get({hashes}, i + {k})" for k in range(gram))
    placed = f"(xxhash64({parts}) & {-(1 << PLACE_BITS)}L) | i"
    grams = f"transform(slice({hashes}, 1, greatest(size({hashes}) - {gram - 1}, 0)), (x, i) -> {placed})"
    if window == 1:
        return F.expr(grams)
    # The one-element array holds the grams, so that they are computed once.
    return F.expr(f"array_distinct(flatten(transform(array({grams}), g -> "
                  f"transform(g, (x, i) -> array_min(slice(g, i + 1, {window}))))))")


def _marks(rows: DataFrame, key: str, place: str, gram: int, window: int) -> DataFrame:
    """Rows of `key`, `print` and `place` for every fingerprint."""
    low = (1 << PLACE_BITS) - 1
    return rows.select(key, F.explode(fingerprints("hashes", gram, window)).alias("mark")).select(
        key, F.expr(f"mark & {-(1 << PLACE_BITS)}L").alias("print"), F.expr(f"mark & {low}L").alias(place))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in benchmark items.

    An item's windows are its runs of 13 words, or all its words if it has fewer. A word
    of a document is hit if it lies in an occurrence of a window. Returns per row of `docs`:
    `doc_id`, `text`, `n_words`, `n_hit`, `item_ids` (sorted strings of the items found) and
    `contaminated`. Texts that are null or without words have no hits, and such items match
    nothing. Items without an id count as hits but are not listed. An item id may stand on several rows, whose windows
    count together. Rows that repeat a document get equal results.
    """
    row = F.xxhash64("doc_id", "text")
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
                   .distinct().withColumn("words", words()).where("size(words) > 0")
                   .select(F.xxhash64("item_id", "text").alias("item"), "item_id", "words",
                           F.least(F.size("words"), F.lit(SPAN)).alias("span"),
                           F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")), "benchmark")
    hashed = stored(docs.select(row.alias("row"), words().alias("words"))
                    .select("row", F.size("words").alias("n_words"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
                    .select("row", "n_words", fingerprints("hashes", GRAM, SPAN - GRAM + 1).alias("marks")),
                    "fingerprints")
    low = (1 << PLACE_BITS) - 1
    marks = hashed.select("row", F.explode("marks").alias("mark")).select(
        "row", F.expr(f"mark & {-(1 << PLACE_BITS)}L").alias("print"), F.expr(f"mark & {low}L").alias("place"))
    joined = marks.join(_marks(items.where(F.col("span") == SPAN), "item", "at", GRAM, SPAN - GRAM + 1), "print")
    lengths = [r[0] for r in items.where(F.col("span") < SPAN).select("span").distinct().collect()]
    if lengths:
        plain = docs.select(row.alias("row"), F.transform(words(), lambda w: F.xxhash64(w)).alias("hashes"))
        for n in sorted(lengths):
            joined = joined.unionByName(_marks(plain, "row", "place", n, 1).join(
                _marks(items.where(F.col("span") == n), "item", "at", n, 1), "print"))
    hits = joined.select("row", "item", (F.col("place") - F.col("at")).cast("int").alias("shift")).distinct() \
        .join(items.select("item", F.size("words").alias("n")), "item") \
        .groupBy("row").agg(F.collect_list(F.struct("item", "n", "shift")).alias("hits"))
    passages = docs.select(row.alias("row"), "text").join(hits, "row") \
        .select("row", "hits", words().alias("words")) \
        .select("row", F.explode(F.expr("""transform(array(words), w -> transform(hits, h -> struct(
            h.item, h.shift, slice(w, greatest(h.shift, 0) + 1, h.n + least(h.shift, 0)) as part)))[0]""")).alias("h")) \
        .select("row", "h.*").join(items, "item")
    # Windows of the item that stand in the document at this shift, then the document's words in them.
    found = passages.withColumn("starts", F.expr("""filter(sequence(0, size(words) - span), j ->
        j + shift >= 0 and slice(words, j + 1, span) = slice(part, j + least(shift, 0) + 1, span))""")) \
        .where("size(starts) > 0") \
        .select("row", "item_id", F.explode(F.expr(
            "array_distinct(flatten(transform(starts, j -> sequence(j + shift, j + shift + span - 1))))")).alias("place"))
    overlap = found.groupBy("row", "place").agg(F.collect_set("item_id").alias("ids")) \
        .groupBy("row").agg(F.count("*").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
    counts = hashed.select("row", "n_words").distinct().join(overlap, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.select("doc_id", "text", row.alias("row")).join(counts, "row").select(
        "doc_id", "text", F.col("n_words").cast("bigint"), n_hit.cast("bigint").alias("n_hit"),
        F.array_sort(F.coalesce("ids", F.array().cast("array<string>"))).alias("item_ids"),
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its overlap with the benchmark items."""
    return benchmark_overlap(documents(spark, folder), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
