"""Reading feeds: CSV files as delivered, and stored feed tables by date.

A feed arrives as one UTF-8 CSV file per date, `<prefix>-<yyyyMMdd>.csv`,
with a header. Every column is text: no type is inferred, so codes keep their
leading zeros, and columns are bound by header name, never by position.
"""

from __future__ import annotations

import csv
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from goldrecord.products import DATE_COLUMN

log = logging.getLogger(__name__)

DELIVERED_NAME = re.compile(r"(.+)-([0-9]{8})\.csv")

# CSV dialect of the feed files: RFC 4180 quoting with doubled quotes, fields
# may span lines, white space is data.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_feed_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Scan feed CSV files with every column as text, columns named by the header."""
    return spark.read.options(**{**CSV_OPTIONS, **options}).csv(path)


def write_feed_csv(df: DataFrame, path: str, compression: str | None = None,
                   mode: str = "errorifexists") -> None:
    """Write rows in the feed CSV dialect, white space and quotes kept."""
    w = df.write.mode(mode).options(**{k: v for k, v in CSV_OPTIONS.items()
                                       if k not in ("inferSchema", "multiLine", "mode")},
                                    quoteAll="false")
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def dated_feed_path(prefix: str, date: str) -> str:
    return f"{prefix}-{date}.csv"


def is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else getattr(err, "getErrorClass", lambda: None)()
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_dated_csv(spark: SparkSession, prefix: str, date: str, **options) -> DataFrame | None:
    """One feed's file for one date, or None (reported) when the file is missing.

    Any other read error is raised.
    """
    path = dated_feed_path(prefix, date)
    try:
        df = read_feed_csv(spark, path, **options)
        df.schema  # resolves the file list now, so a missing file is seen here
        return df
    except AnalysisException as err:
        if is_missing_path(err):
            log.warning("no file for %s on %s: %s", prefix, date, path)
            return None
        raise


def rows_of_date(feed_table: DataFrame, date: str, date_column: str = DATE_COLUMN) -> DataFrame:
    """The rows of one dated file in a feed table; the filter reaches the Parquet scan."""
    return feed_table.where(F.col(date_column) == F.lit(date))


@dataclass(frozen=True)
class DeliveredFile:
    """A delivered CSV file, or a folder of its parts, with what its name and first line say."""

    feed: str
    date: str
    path: str
    header: tuple[str, ...]


def list_delivered(spark: SparkSession, folder: str) -> list[DeliveredFile]:
    """The files `<feed>-<yyyyMMdd>.csv` of a folder, by date; other names are reported and left out.

    Only names and first lines are read here. There is one file per feed and date.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def header(status) -> tuple[str, ...]:
        path = status.getPath()
        if status.isDirectory():
            parts = [p.getPath() for p in fs.listStatus(path) if not p.getPath().getName().startswith(("_", "."))]
            if not parts:
                return ()
            path = min(parts, key=lambda p: p.getName())
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            text = reader.readLine()
            while text is not None and text.count('"') % 2 and (more := reader.readLine()) is not None:
                text += "\n" + more
        finally:
            reader.close()
        return tuple(next(csv.reader([text.removeprefix("\ufeff")]), ())) if text else ()

    found = []
    for status in fs.listStatus(root):
        name = DELIVERED_NAME.fullmatch(status.getPath().getName())
        if not name:
            log.warning("not a delivered feed file: %s", status.getPath())
            continue
        found.append(DeliveredFile(name[1], name[2], str(status.getPath()), header(status)))
    return sorted(found, key=lambda f: (f.date, f.feed))


def read_delivered(spark: SparkSession, files: Sequence[DeliveredFile]) -> DataFrame | None:
    """All rows of the given files in as few scans as they have different headers, with the date from the file name.

    Columns are bound by name, so files may order them differently. Files without a header hold no rows.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        if f.header:
            by_header.setdefault(f.header, []).append(f.path)
    out = None
    for header, paths in by_header.items():
        schema = StructType([StructField(c, StringType()) for c in header])
        rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths).withColumn(
            DATE_COLUMN, F.regexp_extract("_metadata.file_path", r"-([0-9]{8})\.csv(/[^/]*)?$", 1))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out
