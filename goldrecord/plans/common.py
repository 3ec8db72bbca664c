"""Shared pieces of the jobs: the stored tables of one folder and feed batches.

A batch is one feed's rows of one dated file (or of many files at once, kept
apart by `feed_date`), normalised to master shape and reduced to one row per
key. Steps are batches tagged with their position in the replay order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions.fields import pack_fields
from goldrecord.operators.merge import date_order
from goldrecord.operators.normalise import align_master, normalise_feed
from goldrecord.products import (
    CONTRACT_TABLE,
    DATE_COLUMN,
    FEED_TABLES,
    LOADED_COLUMN,
    MASTER_TABLE,
)
from goldrecord.session import read_table
from goldrecord.spec import Contract, contract_from_table

# First feed date the default one-date jobs run on.
DEFAULT_DATE = "20260901"


class Tables:
    """The stored tables of one folder, with the column contract they follow."""

    def __init__(self, spark: SparkSession, folder: str, order: Sequence[str] | None = None):
        self.spark = spark
        self.folder = folder
        self._order = tuple(order) if order else None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def contract(self) -> Contract:
        c = contract_from_table(self.table(CONTRACT_TABLE))
        if self._order:
            c = Contract(feeds=c.feeds, master=c.master, order=self._order)
        return c

    def feed(self, name: str) -> DataFrame:
        if name not in FEED_TABLES:
            raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(FEED_TABLES)}")
        return self.table(FEED_TABLES[name])

    def master(self) -> DataFrame:
        return self.table(MASTER_TABLE)


def batch_of(contract: Contract, feed: str, rows: DataFrame, keep: Sequence[str] = (),
             dedupe: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Normalised rows of a feed; with `dedupe`, one per (by..., key)."""
    spec = contract.feed(feed)
    return normalise_feed(rows, spec, contract.master, keep=list(keep) + [
        c for c in by if c not in keep], dedupe_by=list(by) if dedupe else None)


def steps_of(rows: DataFrame, order: F.Column | None = None) -> DataFrame:
    """A feed's raw rows tagged with `__order`, the sort value of their file.

    By default files sort by feed date; `order` can give another value per row
    (for example the file's landing time), constant within a file.
    """
    return rows.withColumn("__order", order if order is not None else date_order(DATE_COLUMN))


def master_output(df: DataFrame, contract: Contract) -> DataFrame:
    """A master table as `_id`, key and a map of all other columns."""
    aligned = align_master(df, contract.master)
    return pack_fields(aligned, keep=["_id", contract.master.key])


def raw_columns(df: DataFrame) -> list[str]:
    """A feed table's file columns: all but the date and landing time."""
    return [c for c in df.columns if c not in (DATE_COLUMN, LOADED_COLUMN)]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
