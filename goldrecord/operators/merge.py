"""Matching feed rows to master documents and applying ownership rules.

`apply_steps` is the general upsert: it applies any number of ordered feed
steps (one feed's batch of one file each) to a master in a single join. Each
step's batch holds one row per key. Rather than fold step by step, it reduces
the steps to per-key summaries with ordinary aggregates and derives every
column's final value in closed form:

* a column one feed owns with rule 'new' takes the value of that feed's last
  step containing the key;
* 'override_unless_blank' steps with a real value, and 'new' steps, force the
  value; the last forcing step wins;
* 'fill_if_blank' steps matter only while the value is blank: with no forcing
  step, a real start value stays, else the first real fill wins, else the last
  fill (blank too);
* unowned columns keep the stored value;
* a matched document turns NULL into '' everywhere; untouched documents keep
  their NULLs; a key no document has is inserted by its first step, with the
  inserting feed's normalised row and _id = md5(key).

This equals applying the steps one after another (the tests compare both), but
costs one shuffle of the master however many steps there are. The wide
projections are written as SQL text, one expression per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.products import derivation
from goldrecord.spec import (
    RULE_FILL_IF_BLANK,
    RULE_NEW,
    RULE_OVERRIDE_UNLESS_BLANK,
    Contract,
)

# Positions encode the feed of a step in their last three decimal digits. Landing times in
# microseconds still fit into a long with them.
FEED_SLOTS = 1000


def date_order(date_col: Column | str = "feed_date") -> Column:
    """Dates in yyyyMMdd text sort as numbers."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c.cast("long")


def new_records(batch: DataFrame, master: DataFrame, key: str = "codsap") -> DataFrame:
    """Batch rows whose key no master document has; repeats kept."""
    keys = master.select(F.col(f"`{key}`").alias("__mkey"))
    return batch.join(keys, batch[key] == keys["__mkey"], "left_anti")


def matched_records(batch: DataFrame, master: DataFrame, key: str = "codsap") -> DataFrame:
    """Every (batch row, document) pair with equal keys, sides as structs `new` and `old`."""
    def packed(df, side, k):
        body = ", ".join(f"{sql.lit(c)}, {sql.ident(c)}" for c in df.columns)
        return df.selectExpr(f"{sql.ident(key)} AS {k}", f"named_struct({body}) AS {side}")
    b = packed(batch, "new", "__key")
    m = packed(master, "old", "__mkey")
    return b.join(m, b["__key"] == m["__mkey"], "inner").select("new", "old")


def feed_steps(rows: Mapping[str, DataFrame], contract: Contract) -> DataFrame:
    """The steps of several feeds, deduplicated, in one frame.

    rows[feed] holds a feed's raw rows with an `__order` column that is
    constant within each file (its date, or its landing time). A step is one
    (feed, __order) file; its batch keeps one row per key, the greatest tuple
    of NULL-filled read columns. Output: one row per (`__order`, `__key`) with
    one struct `<feed>__row` per feed, NULL where that feed's file lacks the
    key. All feeds share one aggregation, so one shuffle serves them all, and
    summaries grouped by (__order, __key) reuse its partitioning.
    """
    if len(contract.order) > FEED_SLOTS:
        raise ValueError(f"{len(contract.order)} feeds; step positions hold {FEED_SLOTS}")
    feeds = [f for f in contract.order if f in rows]
    parts = []
    for f in feeds:
        spec = contract.feed(f)
        body = ", ".join(f"{sql.lit(c)}, {sql.text(sql.ident(c))}" for c in spec.read)
        parts.append(rows[f].selectExpr(
            "CAST(__order AS BIGINT) AS __order",
            sql.alias(sql.text(sql.ident(spec.key)), "__key"),
            sql.alias(f"named_struct({body})", f"{f}__row")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    return u.groupBy("__order", "__key").agg(
        *[F.expr(sql.alias(f"max({sql.ident(f + '__row')})", f"{f}__row")) for f in feeds])


def step_position_sql(contract: Contract, feed: str) -> str:
    """SQL for a step's position: its order value, then the feed's rank."""
    return f"(__order * {FEED_SLOTS} + {contract.order.index(feed)})"


def step_feeds(steps: DataFrame) -> list[str]:
    return [c[: -len("__row")] for c in steps.columns if c.endswith("__row")]


@dataclass(frozen=True)
class _Plan:
    """Which per-key summaries each feed needs."""

    last_cols: tuple[str, ...]  # 'new' columns: value of the feed's last step
    first_cols: tuple[str, ...]  # produced columns whose start value an insert needs
    override_cols: tuple[str, ...]  # last real value per override column
    fill_cols: tuple[str, ...]  # first real and last value per fill column


def _plans(contract: Contract, feeds: Sequence[str]) -> dict[str, _Plan]:
    plans = {}
    for f in feeds:
        spec = contract.feed(f)
        rules = {c: r for c, r in spec.rules.items() if c != spec.key}
        plans[f] = _Plan(
            last_cols=tuple(c for c, r in rules.items() if r == RULE_NEW),
            first_cols=tuple(c for c in spec.produced
                             if c != spec.key and rules.get(c) != RULE_NEW),
            override_cols=tuple(c for c, r in rules.items() if r == RULE_OVERRIDE_UNLESS_BLANK),
            fill_cols=tuple(c for c, r in rules.items() if r == RULE_FILL_IF_BLANK),
        )
    for c in contract.master.columns:
        rules = {r for _, r in contract.owners(c)}
        if RULE_NEW in rules and RULE_FILL_IF_BLANK in rules:
            raise ValueError(f"column {c!r} mixes 'new' and 'fill_if_blank' owners")
    return plans


def normalised_value(contract: Contract, feed: str, column: str, ref) -> str:
    """SQL for a master column of a feed's normalised row, from its read columns."""
    spec = contract.feed(feed)
    if column in spec.read:
        return ref(column)
    if column in spec.derived:
        return derivation(feed, column, ref)
    return "''"


def step_summaries(steps: DataFrame, contract: Contract, by: Sequence[str] = ()) -> DataFrame:
    """One row per key (and `by` values): what the steps containing it wrote, per feed.

    All summaries are min or max aggregates, so they combine on the map side:
    a key sent in every file costs one partial row per task before the shuffle.
    """
    feeds = step_feeds(steps)
    plans = _plans(contract, feeds)
    aggs = []
    for f in feeds:
        plan = plans[f]
        row = sql.ident(f + "__row")

        def val(c, f=f, row=row):
            return normalised_value(contract, f, c, lambda name: f"{row}.{sql.ident(name)}")

        pos = step_position_sql(contract, f)

        def ps(cols=(), value=None, pos=pos):
            parts = ["'pos'", pos]
            if value is not None:
                parts += ["'v'", value]
            for c in cols:
                parts += [sql.lit(c), val(c)]
            return "named_struct(" + ", ".join(parts) + ")"

        here = f"{row} IS NOT NULL"
        aggs += [sql.alias(f"count({row})", f"{f}__n"),
                 sql.alias(f"min(CASE WHEN {here} THEN {pos} END)", f"{f}__first_pos"),
                 sql.alias(f"max(CASE WHEN {here} THEN {pos} END)", f"{f}__last_pos")]
        if plan.last_cols:
            aggs.append(sql.alias(f"max(CASE WHEN {here} THEN {ps(plan.last_cols)} END)",
                                  f"{f}__last"))
        if plan.first_cols:
            aggs.append(sql.alias(f"min(CASE WHEN {here} THEN {ps(plan.first_cols)} END)",
                                  f"{f}__first"))
        for c in plan.override_cols:
            aggs.append(sql.alias(
                f"max(CASE WHEN {here} AND {sql.is_real(val(c))} THEN {ps(value=val(c))} END)",
                f"{f}__ovr__{c}"))
        for c in plan.fill_cols:
            aggs.append(sql.alias(
                f"min(CASE WHEN {here} AND {sql.is_real(val(c))} THEN {ps(value=val(c))} END)",
                f"{f}__fillreal__{c}"))
            aggs.append(sql.alias(f"max(CASE WHEN {here} THEN {ps(value=val(c))} END)",
                                  f"{f}__filllast__{c}"))
    return steps.groupBy(*by, F.col("__key").alias("__ekey")).agg(*[F.expr(a) for a in aggs])


def apply_steps(master: DataFrame, rows: Mapping[str, DataFrame], contract: Contract,
                provenance: Sequence[str] = (), id_column: str = "_id", before: bool = False) -> DataFrame:
    """The master after applying every step of the given raw feed rows, in position order.

    rows[feed] carries `__order`, constant within each file. See `apply_summary`.
    """
    if not rows:
        return master
    steps = feed_steps(rows, contract)
    return apply_summary(master, step_summaries(steps, contract), contract, provenance, id_column, before=before)


def apply_summary(master: DataFrame, summary: DataFrame, contract: Contract,
                  provenance: Sequence[str] = (), id_column: str = "_id",
                  carry: Sequence[str] = (), before: bool = False) -> DataFrame:
    """The master after the steps summarised per key in `summary`.

    Output: `_id`, the master columns in order, then the master table's other
    columns. With `provenance`, for each listed column one more column
    `__wpos__<c>` gives the position of the last step that wrote it (NULL if
    none), and `__inserted` tells whether the document was inserted. `carry`
    names summary columns passed through to the output. With `before`, a struct
    `__before` holds the stored values of each document, NULL for inserted ones.
    """
    feeds = [c[: -len("__n")] for c in summary.columns if c.endswith("__n")]
    plans = _plans(contract, feeds)
    ms = contract.master
    key = ms.key

    present = set(master.columns)
    extras = [c for c in master.columns if c not in ms.columns and c != id_column]
    m = master.selectExpr(*[sql.ident(c) for c in master.columns], "true AS __in_master")
    j = m.join(summary, m[key] == summary["__ekey"], "full")

    untouched = "(__in_master IS NOT NULL AND __ekey IS NULL)"
    inserted = "(__in_master IS NULL)"
    n_steps = "(" + " + ".join(f"coalesce({f}__n, 0)" for f in feeds) + ")"
    first_pos = sql.least([f"{f}__first_pos" for f in feeds])
    no_pos = "CAST(NULL AS BIGINT)"

    def insert_start(c: str) -> str:
        """The value an inserted document starts with: its inserting feed's row."""
        whens = []
        for f in feeds:
            if c in plans[f].first_cols:
                src = sql.field(f + "__first", c)
            elif c in plans[f].last_cols:
                src = sql.field(f + "__last", c)
            else:
                continue
            whens.append(f"WHEN {f}__first_pos = {first_pos} THEN {src}")
        return "(CASE " + " ".join(whens) + " ELSE '' END)" if whens else "''"

    def stored(c: str) -> str:
        return sql.ident(c) if c in present else "CAST(NULL AS STRING)"

    def final_value(c: str) -> tuple[str, str]:
        owners = [(f, r) for f, r in contract.owners(c) if f in feeds]
        base = f"(CASE WHEN {inserted} THEN {insert_start(c)} ELSE {sql.text(stored(c))} END)"
        if not owners:
            return base, no_pos
        if len(owners) == 1 and owners[0][1] == RULE_NEW:
            f = owners[0][0]
            last = sql.field(f + "__last", c)
            return (f"(CASE WHEN {f}__n > 0 THEN {last} ELSE {base} END)",
                    f"(CASE WHEN {f}__n > 0 THEN {f}__last.pos END)")
        forcing, fills_real, fills_last = [], [], []
        for f, r in owners:
            if r == RULE_NEW:
                forcing.append(f"(CASE WHEN {f}__n > 0 THEN named_struct('pos', {f}__last.pos, "
                               f"'v', {sql.field(f + '__last', c)}) END)")
            elif r == RULE_OVERRIDE_UNLESS_BLANK:
                forcing.append(sql.ident(f"{f}__ovr__{c}"))
            elif r == RULE_FILL_IF_BLANK:
                fills_real.append(sql.ident(f"{f}__fillreal__{c}"))
                fills_last.append(sql.ident(f"{f}__filllast__{c}"))
        force = sql.greatest(forcing)
        fr = sql.least(fills_real)
        fl = sql.greatest(fills_last)
        if fr is not None:
            unforced = (f"(CASE WHEN {sql.is_real(base)} THEN {base} "
                        f"WHEN {fr} IS NOT NULL THEN ({fr}).v "
                        f"WHEN {fl} IS NOT NULL THEN ({fl}).v ELSE {base} END)")
            unforced_pos = (f"(CASE WHEN {sql.is_real(base)} THEN {no_pos} "
                            f"WHEN {fr} IS NOT NULL THEN ({fr}).pos "
                            f"WHEN {fl} IS NOT NULL THEN ({fl}).pos END)")
        else:
            unforced, unforced_pos = base, no_pos
        if force is None:
            return unforced, unforced_pos
        return (f"(CASE WHEN ({force}) IS NOT NULL THEN ({force}).v ELSE {unforced} END)",
                f"(CASE WHEN ({force}) IS NOT NULL THEN ({force}).pos ELSE {unforced_pos} END)")

    out = [sql.alias(f"CASE WHEN {inserted} THEN md5(__ekey) ELSE {sql.ident(id_column)} END",
                     id_column)]
    wpos = {}
    for c in ms.columns:
        if c == key:
            out.append(sql.alias(f"coalesce({sql.ident(key)}, __ekey)", key))
            continue
        val, pos = final_value(c)
        out.append(sql.alias(f"CASE WHEN {untouched} THEN {stored(c)} ELSE {val} END", c))
        if c in provenance:
            wpos[c] = (f"CASE WHEN {untouched} THEN {no_pos} "
                       f"WHEN {inserted} THEN coalesce({pos}, {first_pos}) ELSE {pos} END")
    for c in extras:
        e = sql.ident(c)
        out.append(sql.alias(f"CASE WHEN {untouched} THEN {e} WHEN {inserted} THEN "
                             f"(CASE WHEN {n_steps} > 1 THEN '' END) "
                             f"ELSE {sql.text(f'CAST({e} AS STRING)')} END", c))
    if provenance:
        out += [sql.alias(wpos[c], f"__wpos__{c}") for c in provenance]
        out.append(sql.alias(inserted, "__inserted"))
    out += [sql.ident(c) for c in carry]
    if before:
        body = ", ".join(f"{sql.lit(c)}, {stored(c)}" for c in [*ms.columns, *extras])
        out.append(f"CASE WHEN NOT {inserted} THEN named_struct({body}) END AS __before")
    return j.selectExpr(*out)


def survivorship(matched: DataFrame, contract: Contract, feed: str,
                 id_column: str = "_id") -> DataFrame:
    """Apply one feed's rules to (new, old) pairs from `matched_records`.

    Output per pair: the old document with NULL read as '', each column the
    feed owns following its rule. This is the per-pair form of one step.
    """
    spec = contract.feed(feed)
    old_fields = matched.schema["old"].dataType.fieldNames()
    new_fields = set(matched.schema["new"].dataType.fieldNames())
    cols = []
    for c in old_fields:
        o = sql.text(f"CAST({sql.field('old', c)} AS STRING)")
        rule = spec.rule(c) if c not in (spec.key, id_column) else None
        if rule is None:
            v = o
        elif c not in new_fields:
            v = "''"
        else:
            n = sql.text(sql.field("new", c))
            v = {RULE_NEW: n,
                 RULE_FILL_IF_BLANK: f"CASE WHEN {sql.is_blank(o)} THEN {n} ELSE {o} END",
                 RULE_OVERRIDE_UNLESS_BLANK: f"CASE WHEN {sql.is_blank(n)} THEN {o} ELSE {n} END",
                 }[rule]
        cols.append(sql.alias(v, c))
    return matched.selectExpr(*cols)
