"""Survivorship rules as column expressions.

A value is blank when it is exactly '' or exactly 'NA'. Nothing is trimmed or
case-folded, so ' ' and 'na' are real values. NULL is read as '' so that the
rules are safe on their own, before any NULL filling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldrecord.spec import BLANK_VALUES


def _text(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is '', 'NA' or NULL."""
    return _text(c).isin(*BLANK_VALUES)


def is_real(c: Column | str) -> Column:
    return ~is_blank(c)


def fill_if_blank(old: Column | str, new: Column | str) -> Column:
    """The incoming value if the stored one is blank, else the stored one."""
    return F.when(is_blank(old), _text(new)).otherwise(_text(old))


def override_unless_blank(old: Column | str, new: Column | str) -> Column:
    """The stored value if the incoming one is blank, else the incoming one."""
    return F.when(is_blank(new), _text(old)).otherwise(_text(new))
