"""Feed and master specifications.

A feed spec says which columns a feed delivers, which columns its format step
derives, which master columns it owns and by which rule a matched master row
takes the feed's value. The specs are data: they are read from the column
contract table (one row per feed and column) so that the operators work on any
keyed table, not only on the three product feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Survivorship rules a feed can declare for a column it owns.
RULE_NEW = "new"  # always the feed's value, blanks included
RULE_FILL_IF_BLANK = "fill_if_blank"  # feed's value only if the stored one is blank
RULE_OVERRIDE_UNLESS_BLANK = "override_unless_blank"  # feed's value unless it is blank
RULE_KEY = "key"
RULES = (RULE_NEW, RULE_FILL_IF_BLANK, RULE_OVERRIDE_UNLESS_BLANK)

# The two stored values that count as "no value" in the name rules.
BLANK_VALUES = ("", "NA")


@dataclass(frozen=True)
class FeedSpec:
    """What one feed delivers and owns."""

    name: str
    read: tuple[str, ...]
    derived: tuple[str, ...] = ()
    rules: dict[str, str] = field(default_factory=dict)
    width_hints: dict[str, int] = field(default_factory=dict)
    key: str = "codsap"

    @property
    def produced(self) -> tuple[str, ...]:
        """Columns a normalised row of this feed fills from the feed itself."""
        return self.read + tuple(c for c in self.derived if c not in self.read)

    @property
    def owned(self) -> tuple[str, ...]:
        return tuple(c for c in self.rules if c != self.key)

    def rule(self, column: str) -> str | None:
        return self.rules.get(column)


@dataclass(frozen=True)
class MasterSpec:
    """Layout of the consolidated master."""

    columns: tuple[str, ...]
    key: str = "codsap"
    id_column: str = "_id"

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != self.key)


@dataclass(frozen=True)
class Contract:
    """All feeds plus the master layout, with the default feed order."""

    feeds: dict[str, FeedSpec]
    master: MasterSpec
    order: tuple[str, ...]

    def feed(self, name: str) -> FeedSpec:
        if name not in self.feeds:
            raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(self.feeds)}")
        return self.feeds[name]

    def owners(self, column: str) -> list[tuple[str, str]]:
        """(feed, rule) pairs of the feeds owning a master column, in feed order."""
        return [(f, self.feeds[f].rules[column]) for f in self.order
                if column in self.feeds[f].rules and column != self.feeds[f].key]


# Order in which the feeds of one date are applied unless the caller says otherwise.
DEFAULT_FEED_ORDER = ("erp", "catalog", "web")


def _layout_order(row) -> tuple:
    """Contract position order; a column without a position follows the others, by name."""
    pos = row["position"]
    return (pos is None, pos if pos is not None else 0, row["column_name"])


def contract_from_rows(rows, order: tuple[str, ...] = DEFAULT_FEED_ORDER) -> Contract:
    """Build a contract from column-contract rows (dicts or Rows).

    Each row has feed, column_name, position, is_read, is_derived, rule and
    maxlength. Rows of feed 'master' give the master layout by position.
    """
    by_feed: dict[str, list] = {}
    for r in rows:
        r = r.asDict() if hasattr(r, "asDict") else dict(r)
        by_feed.setdefault(r["feed"], []).append(r)
    if "master" not in by_feed:
        raise ValueError("the column contract has no 'master' rows")
    master_rows = sorted(by_feed.pop("master"), key=_layout_order)
    master = MasterSpec(columns=tuple(r["column_name"] for r in master_rows))
    feeds = {}
    for name, frows in by_feed.items():
        read = tuple(r["column_name"] for r in sorted(
            (r for r in frows if r["is_read"]), key=_layout_order))
        derived = tuple(r["column_name"] for r in frows if r["is_derived"])
        rules = {r["column_name"]: r["rule"] for r in frows if r["rule"] is not None}
        unknown = {v for v in rules.values() if v not in RULES + (RULE_KEY,)}
        if unknown:
            raise ValueError(f"feed {name!r} declares unknown rules {sorted(unknown)}")
        hints = {r["column_name"]: int(r["maxlength"]) for r in frows
                 if r.get("maxlength") is not None}
        key = next((c for c, v in rules.items() if v == RULE_KEY), "codsap")
        feeds[name] = FeedSpec(name=name, read=read, derived=derived, rules=rules,
                               width_hints=hints, key=key)
    order = tuple(f for f in order if f in feeds) + tuple(
        sorted(f for f in feeds if f not in order))
    return Contract(feeds=feeds, master=master, order=order)


def contract_from_table(df: DataFrame, order: tuple[str, ...] = DEFAULT_FEED_ORDER) -> Contract:
    """Build a contract from the column-contract table.

    The table is schema metadata with one row per feed and column, so it is
    small and fixed whatever the data volume; it is read to the Spark driver.
    """
    cols = ["feed", "column_name", "position", "is_read", "is_derived", "rule", "maxlength"]
    return contract_from_rows(df.select(*cols).distinct().collect(), order)
