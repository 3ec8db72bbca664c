"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before it kept, as stored files, and returns
the documents that it keeps, with the same columns. The last one returns packed pieces.
Documents without an id cannot be told apart and pass the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.decontamination import benchmark_overlap
from goldrecord.llm.frames import documents, stored
from goldrecord.llm.near_duplicates import near_duplicates
from goldrecord.llm.packing import pack_documents
from goldrecord.llm.passages import repeated_passages, without_passages
from goldrecord.llm.quality import select_documents
from goldrecord.llm.tokens import vocabulary_file
from goldrecord.session import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlike the labelled good ones: junk, toxic or empty."""
    return without(docs, select_documents(docs, read_table(spark, folder, "labels")).where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that an earlier document holds; the first one keeps them."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return without(docs, benchmark_overlap(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into windows of 4096 token ids."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder; the result is one row per packed piece."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
