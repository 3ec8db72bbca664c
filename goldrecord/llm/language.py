"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed with each dictionary in
turn, and the language whose dictionary makes it smallest wins. Long
texts are compressed in blocks, so that the dictionary counts throughout the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.frames import documents, id_remainder

#: The sample that the dictionaries are cut from: texts per language, pieces of each, characters of a piece.
SAMPLE_TEXTS, PIECES, PIECE_CHARS = 64, 4, 64
#: Matches of three bytes count, as languages differ in short runs of letters.
LEVEL, SHORTEST_MATCH = 6, 3
BLOCK_BYTES = 2048
#: Bytes by which the best language must lead to be certain.
MARGIN_BYTES = 2
UNKNOWN = "und"

_NO_LETTER = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Lower-case words with one blank between them: what a language's look depends on."""
    return _NO_LETTER.sub(" ", text.lower()).strip().encode()


class LanguageModel:
    """Dictionaries by language, and the sizes that they compress a text to."""

    def __init__(self, samples: dict[str, list[str]]):
        raw = {lang: b" ".join(map(letters_only, texts)) for lang, texts in samples.items()}
        self.raw = {lang: raw[lang] for lang in sorted(raw) if len(raw[lang]) >= 8}
        self.languages = list(self.raw)

    def open(self) -> LanguageModel:
        """Load the dictionaries; each process that compresses does so for itself."""
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=SHORTEST_MATCH, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = []
        for raw in self.raw.values():
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=options)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options))
        return self

    def sizes(self, text: bytes) -> list[int]:
        """Compressed bytes of the whole text for each language."""
        blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        return [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]


def sample_piece(text: str = "text") -> Column:
    """A piece from each quarter of a text, at a place that its hash gives; short texts stay whole."""
    quarter = F.floor(F.length(text) / PIECES).cast("int")
    parts = [F.col(text).substr((1 + i * quarter + F.pmod(F.shiftright(F.xxhash64(text), 8 * i), quarter - PIECE_CHARS + 1)).cast("int"),
                                F.lit(PIECE_CHARS)) for i in range(PIECES)]
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, F.col(text)).otherwise(F.concat_ws(" ", *parts))


def learn_languages(docs: DataFrame, lang: str = "lang") -> LanguageModel:
    """Cut dictionaries from at most SAMPLE_TEXTS random texts of each language in `docs`.

    Rows without a text or language teach nothing. The sample follows a hash of the text,
    so it is the same in every run.
    """
    rows = docs.where(F.col(lang).isNotNull() & (F.length("text") > 0)) \
        .select(F.col(lang).alias("lang"), sample_piece().alias("piece"),
                F.xxhash64("text").alias("rank")).distinct()
    counts = rows.groupBy("lang").count().withColumn(
        "limit", (F.lit(2.0**63) * F.least(F.lit(1.0), 4.0 * SAMPLE_TEXTS / F.col("count")) * 2 - 2.0**63))
    chosen = rows.join(F.broadcast(counts), "lang").where(F.col("rank") <= F.col("limit")) \
        .withColumn("n", F.expr("row_number() over (partition by lang order by rank)")) \
        .where(F.col("n") <= SAMPLE_TEXTS)
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.select("lang", "n", "piece").collect()):
        samples.setdefault(row.lang, []).append(row.piece)
    return LanguageModel(samples)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Return all rows without their text, with `lang_pred`, `score` (0 to 1), `lead` and `rejected`.

    `lead` is by how many bytes the best language beats the next; below MARGIN_BYTES the
    answer is `rejected`. `lang_pred` names the best language all the same. A text that is
    null or has no letter gets `und`, score 0, and is rejected, as does every text if the
    model has no language. Ties go to the first language by name. Only `text` is looked at.
    Columns of `docs` that have the name of an added one are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "lead": "double", "rejected": "boolean"}
    rest = [f for f in docs.schema.fields if f.name != text and f.name not in added]
    others = [f.name for f in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            names, scores, leads = [], [], []
            for value in batch.column(text).to_pylist() if batch.num_rows else []:
                letters = letters_only(value or "")
                if not letters or not model.languages:
                    names.append(UNKNOWN), scores.append(0.0), leads.append(0.0)
                    continue
                sizes = np.array(model.sizes(letters))
                best = int(sizes.argmin())
                behind = np.delete(sizes, best) - sizes[best]
                names.append(model.languages[best])
                leads.append(float(behind.min()) if len(behind) else float(len(letters)))
                scores.append(float(1 / (1 + np.exp2(-behind).sum())))
            extra = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(leads, pa.float64()),
                     pa.array([x < MARGIN_BYTES for x in leads], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), *extra], [*others, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"{n} {t}" for n, t in added.items())])
    return docs.select(*others, text).mapInArrow(run, schema)


def held_out(column: str = "doc_id") -> Column:
    return id_remainder(column, 3) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "lead", "rejected")
