"""Packing many text columns into one map column and back.

Master rows carry over two hundred text columns. Reports and exchange formats
often want them as key plus one map of column name to value; every name is
kept, NULL values included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from goldrecord.functions import sql


def pack_fields(df: DataFrame, keep: Sequence[str], fields: Sequence[str] | None = None,
                name: str = "fields") -> DataFrame:
    """Keep `keep` as columns and pack `fields` (default: all others) into a map."""
    if fields is None:
        fields = [c for c in df.columns if c not in keep]
    missing = [c for c in list(keep) + list(fields) if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    m = sql.text_map((c, f"CAST({sql.ident(c)} AS STRING)") for c in fields)
    return df.selectExpr(*[sql.ident(c) for c in keep], sql.alias(m, name))


def unpack_fields(df: DataFrame, fields: Sequence[str], name: str = "fields") -> DataFrame:
    """Turn a map column back into one column per listed name."""
    others = [sql.ident(c) for c in df.columns if c != name]
    return df.selectExpr(*others, *[sql.alias(f"{sql.ident(name)}[{sql.lit(c)}]", c)
                                    for c in fields])
