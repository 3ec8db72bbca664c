"""Feed normalisation: contract projection, NULL filling, derivation, widening.

Every step is one projection written as SQL text, so a chain of them collapses
into a single `Project` and costs one call to build however wide the rows are.
Feed rows become master-shaped rows: the master's columns in master order, no
NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from goldrecord.functions import sql
from goldrecord.products import DERIVATIONS, derivation
from goldrecord.spec import FeedSpec, MasterSpec


class MissingContractColumns(ValueError):
    """A feed lacks columns its contract lists."""


def check_contract(df: DataFrame, spec: FeedSpec) -> None:
    """Raise when a contract column is absent; names compare exactly, case included."""
    present = set(df.columns)
    missing = [c for c in spec.read if c not in present]
    if missing:
        raise MissingContractColumns(
            f"feed {spec.name!r} lacks contract columns {missing}")


def project_contract(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's read columns in contract order; all other columns dropped."""
    check_contract(df, spec)
    return df.selectExpr(*[sql.ident(c) for c in spec.read])


def null_to_empty(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every NULL in a text column becomes ''; other types and values are untouched."""
    targets = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = sql.ident(f.name)
        if isinstance(f.dataType, StringType) and (targets is None or f.name in targets):
            out.append(sql.alias(sql.text(c), f.name))
        else:
            out.append(c)
    return df.selectExpr(*out)


def format_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Contract projection plus the feed's derived columns, NULLs kept in read columns.

    Derived columns come in the order in which the feed's derivations are listed.
    """
    check_contract(df, spec)
    listed = list(DERIVATIONS.get(spec.name, ()))
    derived = [sql.alias(derivation(spec.name, c), c) for c in sorted(
        spec.derived, key=lambda c: listed.index(c) if c in listed else len(listed)) if c not in spec.read]
    return df.selectExpr(*[sql.ident(c) for c in spec.read], *derived)


def normalise_feed(df: DataFrame, spec: FeedSpec, master: MasterSpec,
                   keep: Sequence[str] = (), dedupe_by: Sequence[str] | None = None) -> DataFrame:
    """Master-shaped rows of a feed: `keep` columns, then the master columns.

    NULLs become '' before derivation, as the feed's format step sees them.
    With `dedupe_by`, one row survives per (dedupe_by..., key): the greatest
    tuple of read columns, so the choice depends on values only, never on
    input order or partitioning.
    """
    check_contract(df, spec)
    keep = list(keep) + [c for c in (dedupe_by or ()) if c not in keep]
    unknown = [c for c in spec.produced if c not in master.columns]
    if unknown:
        raise ValueError(f"feed {spec.name!r} produces columns outside the master: {unknown}")
    filled = df.selectExpr(*[sql.ident(c) for c in keep],
                           *[sql.alias(sql.text(sql.ident(c)), c) for c in spec.read])
    if dedupe_by is not None:
        filled = dedupe_rows(filled, spec, dedupe_by)
    produced = set(spec.read)
    derived = {c: derivation(spec.name, c) for c in spec.derived if c not in produced}
    cols = []
    for c in master.columns:
        if c in produced:
            cols.append(sql.ident(c))
        elif c in derived:
            cols.append(sql.alias(derived[c], c))
        else:
            cols.append(sql.alias("''", c))
    return filled.selectExpr(*[sql.ident(c) for c in keep], *cols)


def dedupe_rows(filled: DataFrame, spec: FeedSpec, by: Sequence[str]) -> DataFrame:
    """One row per (by..., key) among NULL-filled read columns: the greatest tuple.

    `max` over a struct compares fields left to right as binary strings. It is
    an ordinary aggregate, so each map task reduces its rows per key before
    the shuffle and a key repeated on every line of a file costs one row per
    task, not one row per line.
    """
    others = [c for c in filled.columns if c not in spec.read and c not in by]
    if others:
        raise ValueError(f"dedupe keeps no columns outside the grouping and contract: {others}")
    row = "named_struct(" + ", ".join(f"{sql.lit(c)}, {sql.ident(c)}" for c in spec.read) + ")"
    agg = (filled.selectExpr(*[sql.ident(c) for c in by],
                             sql.alias(sql.ident(spec.key), "__key"), f"{row} AS __row")
           .groupBy(*by, "__key").agg({"__row": "max"}))
    return agg.selectExpr(*[sql.ident(c) for c in by],
                          *[sql.alias(f"`max(__row)`.{sql.ident(c)}", c) for c in spec.read])


def widen(df: DataFrame, master: MasterSpec, front: Sequence[str] = ("_id",)) -> DataFrame:
    """`front` columns, every master column, then any other columns; NULL becomes ''.

    A master column the table lacks becomes ''. Widening twice equals widening once.
    """
    present = set(df.columns)
    rest = [c for c in df.columns if c not in master.columns and c not in front]
    cols = [sql.ident(c) for c in front]
    for c in list(master.columns) + rest:
        if c in front:
            continue
        if c in present:
            cols.append(sql.alias(sql.text(f"CAST({sql.ident(c)} AS STRING)"), c))
        else:
            cols.append(sql.alias("''", c))
    return df.selectExpr(*cols)


def align_master(df: DataFrame, master: MasterSpec, id_column: str = "_id") -> DataFrame:
    """`_id`, the master columns in order, then extra columns; absent ones NULL.

    Unlike `widen`, values and NULLs are kept: a stored document that lacks a
    field has NULL there.
    """
    present = set(df.columns)
    rest = [c for c in df.columns if c not in master.columns and c != id_column]
    cols = [sql.ident(id_column)]
    for c in list(master.columns) + rest:
        cols.append(sql.ident(c) if c in present else sql.alias("CAST(NULL AS STRING)", c))
    return df.selectExpr(*cols)


def add_width_hints(df: DataFrame, hints: dict[str, int]) -> DataFrame:
    """Attach `maxlength` metadata to the hinted columns the table has; values unchanged."""
    out = df
    for c, n in hints.items():
        if c in df.columns:
            out = out.withMetadata(c, {"maxlength": int(n)})
    return out
