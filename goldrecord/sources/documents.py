"""Master documents as JSON lines: one UTF-8 object per line, NULL fields left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def write_documents(df: DataFrame, path: str) -> None:
    """Write one JSON object per row; a NULL field is omitted from its document.

    The path must not exist yet: documents are always written to a fresh folder.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "true") \
        .option("encoding", "UTF-8").json(path)


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_documents(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read JSON-lines documents; with `columns`, every field is text and absent ones NULL."""
    reader = spark.read.option("encoding", "UTF-8").option("multiLine", "false")
    if columns is not None:
        reader = reader.schema(text_schema(columns))
    return reader.json(path)


def read_master(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read all stored master documents as one table, whatever fields each has.

    Parquet folders are read with schema merging, so files written with
    different field sets come back as one table, a missing field as NULL.
    """
    reader = spark.read.options(**options)
    if fmt == "parquet":
        return reader.option("mergeSchema", "true").parquet(path)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)
