"""A plain-Python statement of the merge semantics, applied one step at a time.

Used by the tests as the brute-force answer for small, hand-built inputs.
Documents are dicts; a step is (feed, rows) with rows already normalised
(every master column present, no None) and one row per key.
"""

from __future__ import annotations

import hashlib

BLANK = ("", "NA")


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def apply_step(docs, feed, rows, contract, extras=()):
    """The documents after one step; docs is a list of dicts (kept in order)."""
    spec = contract.feed(feed)
    key = contract.master.key
    by_key = {r[key]: r for r in rows}
    known = {d[key] for d in docs}
    out = []
    for d in docs:
        r = by_key.get(d[key])
        if r is None:
            out.append(dict(d))
            continue
        n = {c: ("" if v is None else v) for c, v in d.items()}
        for c, rule in spec.rules.items():
            if c == key:
                continue
            new = r[c]
            old = n.get(c, "")
            if rule == "new":
                n[c] = new
            elif rule == "fill_if_blank":
                n[c] = new if old in BLANK else old
            elif rule == "override_unless_blank":
                n[c] = old if new in BLANK else new
        out.append(n)
    for k, r in by_key.items():
        if k not in known:
            d = {"_id": md5(k), **{c: r[c] for c in contract.master.columns}}
            for c in extras:
                d[c] = None
            out.append(d)
    return out


def normalised_row(contract, feed, values):
    """A normalised feed row from a few given values, like the feed's format step."""
    from goldrecord.functions.text import VIDEO_URL_PATTERN
    import re

    spec = contract.feed(feed)
    raw = {c: (values.get(c) or "") for c in spec.read}
    row = {c: "" for c in contract.master.columns}
    row.update(raw)
    if feed == "erp":
        row["id"] = f"{raw['desgrupoarticulo']} - {raw['codsap']} - {raw['desproductosap']}"
        row["desnombreproducto"] = raw["desproductosap"]
    elif feed == "catalog":
        t = raw["destallamedidacatalogo"]
        i = t.find("Medidas")
        row["tallaprevia"] = t[i:] if i >= 0 else t
    elif feed == "web":
        row["desnombreproducto"] = raw["desnombreproductowebredes"]
        pat = re.compile(VIDEO_URL_PATTERN.replace(r"\z", r"\Z"), re.ASCII)
        for i in range(1, 6):
            v = raw[f"deslinkvideo{i:03d}"]
            m = pat.match(v)
            row[f"deslinkvideoId{i:03d}"] = m.group(1) if m else v
    return row


def file_batches(tables, canonical=None):
    """{(feed, date): one normalised row per key} of every dated file, and when each file landed.

    Of rows with one key the greatest tuple of read columns stays. `canonical` rewrites keys first.
    """
    batches, landed = {}, {}
    for feed in tables.contract.order:
        spec = tables.contract.feed(feed)
        for r in tables.feed(feed).collect():
            values = r.asDict()
            if canonical:
                values[spec.key] = canonical(values[spec.key])
            row, name = normalised_row(tables.contract, feed, values), (feed, values["feed_date"])
            rows = batches.setdefault(name, {})
            best = rows.get(row[spec.key], row)
            rows[row[spec.key]] = max(best, row, key=lambda x: tuple(x[c] for c in spec.read))
            landed[name] = min(landed.get(name, values["loaded_at"]), values["loaded_at"])
    return {name: list(rows.values()) for name, rows in batches.items()}, landed


def replay(docs, batches, contract, order=None, seen=None):
    """The documents after all files, by date and feed unless `order` lists the files; `seen(file, document)` is told each state."""
    key = contract.master.key
    extras = [c for c in docs[0] if c != "_id" and c not in contract.master.columns] if docs else []
    by_key = {}
    for d in docs:
        by_key.setdefault(d[key], []).append(dict(d))
    for feed, date in order or sorted(batches, key=lambda x: (x[1], contract.order.index(x[0]))):
        for row in batches[feed, date]:
            by_key[row[key]] = apply_step(by_key.get(row[key], []), feed, [row], contract, extras)
            for d in by_key[row[key]] if seen else ():
                seen((feed, date), d)
    return [d for own in by_key.values() for d in own]
