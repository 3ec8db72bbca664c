"""Helpers that write SQL expression text for wide projections.

Master rows have over two hundred columns. Building one Column object per
column and operator costs a round trip to the JVM each time; writing the
projection as SQL text and handing it over in one `selectExpr` call costs one.
"""

from __future__ import annotations

from collections.abc import Iterable

from goldrecord.spec import BLANK_VALUES


def ident(name: str) -> str:
    """A quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def field(struct: str, name: str) -> str:
    return f"{ident(struct)}.{ident(name)}"


def lit(value: str | None) -> str:
    """A quoted string literal (or NULL)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text(expr: str) -> str:
    """The expression with NULL read as ''."""
    return f"coalesce({expr}, '')"


BLANKS = "(" + ", ".join(lit(v) for v in BLANK_VALUES) + ")"


def is_blank(expr: str) -> str:
    return f"({text(expr)} IN {BLANKS})"


def is_real(expr: str) -> str:
    return f"({text(expr)} NOT IN {BLANKS})"


def alias(expr: str, name: str) -> str:
    return f"{expr} AS {ident(name)}"


def text_map(pairs: Iterable[tuple[str, str]]) -> str:
    """map(name1, expr1, name2, expr2, ...) as SQL."""
    parts = []
    for name, expr in pairs:
        parts += [lit(name), expr]
    return "map(" + ", ".join(parts) + ")"


def greatest(exprs: list[str]) -> str | None:
    if not exprs:
        return None
    return exprs[0] if len(exprs) == 1 else "greatest(" + ", ".join(exprs) + ")"


def least(exprs: list[str]) -> str | None:
    if not exprs:
        return None
    return exprs[0] if len(exprs) == 1 else "least(" + ", ".join(exprs) + ")"
