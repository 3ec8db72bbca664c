"""Filter audit, host rules and fill-in-the-middle against plain definitions, on odd rows and empty tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldrecord.llm import filter_audit, fill_middle, host_rules
from tests.llm.texts import frame, odd_texts, prose

SPACED = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up texts with blank and repeated lines, marks, signs and line ends of all kinds.
LINED = [(101, "a\nb\n\nc"), (102, "\n\n\n"), (103, "one line"), (104, "x <S> y\nz\n"), (105, "é\r\nß漢\n" * 300 + "end"),
         (106, "# a\n# a\n#  a\n \n \n# a"), (107, "a b c a b c d"), (108, "A B C " * 40), (109, "idiot! " + "word " * 60),
         (110, "\n" * 256 + "x" * 255 + "\n" + "y" * 256), (111, None)]
ROWS = odd_texts() + LINED


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(d, t, None if d % 5 == 0 else f"host{d % 3}") for d, t in ROWS]
    return frame(spark, rows, "doc_id long, text string, source string")


def digits(seed: int, doc: int) -> list[int]:
    found = hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()
    return [int(found[8 * i:8 * i + 8], 16) for i in range(4)]


def middle(doc: int, text: str | None, rate: int) -> tuple:
    """The plain definition: units by a pattern, joined as strings."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b, c, d = digits(7, doc)
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or c % 100 >= rate:
        return doc, len(units), "plain", None, None, text
    if d % 100 < 50:
        return doc, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("rate", [100, 50])
def test_middles_equal_the_plain_definition_and_are_restored(docs, rate):
    found = fill_middle.fill_in_middle(docs, rate=rate)
    assert sorted(tuple(r) for r in found.collect()) == sorted(middle(d, t, rate) for d, t in ROWS)
    back = found.select("doc_id", fill_middle.restored(F.col("output"), F.col("form")).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {d: t or "" for d, t in ROWS}
    assert fill_middle.fill_in_middle(docs.where("false")).count() == 0


def test_block_counts_find_every_line_end():
    rng = np.random.default_rng(1)
    for size in (0, 1, 255, 256, 257, 5000, 70_000):
        data = np.where(rng.random(size) < 0.02, 10, rng.integers(0, 256, size)).astype(np.uint8)
        counts = fill_middle.BlockCounts(data)
        ends = np.flatnonzero(data == 10) + 1
        assert counts.after_line(np.arange(len(ends)) + 1).tolist() == ends.tolist()
        at = rng.integers(0, size + 1, 50)
        assert counts.before(at).tolist() == [[int((data[:i] == 10).sum()) for i in at],
                                              [int((data[:i] & 0xC0 != 0x80).sum()) for i in at]]


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = SPACED.findall(text)
    runs = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    again = {i + k for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_measures_equal_the_plain_definition(docs):
    found = host_rules.judge_documents(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {d: measured(t) for d, t in ROWS}
    for r in found:
        assert ("short" in r.failed) == (r.n_words < 50)
        assert ("repetitive" in r.failed) == (100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.failed and not r.host_refused)
    assert "insults" in next(r.failed for r in found if r.doc_id == 109)
    assert host_rules.judge_documents(docs.where("false")).count() == 0


def test_bad_hosts_are_refused_and_small_ones_get_the_benefit_of_the_doubt(spark):
    def text(i: int, bad: bool) -> str:
        return " ".join(f"{w}$" if bad else w for w in prose(100, i))

    # Made-up hosts: many good ones, one that is mostly junk, and one whose only document is junk.
    hosts = [(f"good{i % 40}", i % 25 == 0) for i in range(1000)] + [("junk", i % 5 > 0) for i in range(200)] + [("small", True)]
    rows = frame(spark, [(i, text(i, bad), h) for i, (h, bad) in enumerate(hosts)], "doc_id long, text string, source string")
    verdicts = {r.host: r for r in host_rules.host_verdicts(host_rules.measure_documents(rows)).collect()}
    assert [h for h, r in verdicts.items() if r.refused] == ["junk"]
    assert 0.02 < verdicts["small"].symbols < 0.5 and verdicts["junk"].symbols > 0.7
    kept = {r.doc_id for r in host_rules.judge_documents(rows).where("kept").collect()}
    assert kept == {i for i, (h, bad) in enumerate(hosts) if h != "junk" and not bad}


def failures(rows: list[tuple]) -> list[str]:
    out = []
    for doc, text, _ in rows:
        text = text or ""
        found = SPACED.findall(text)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and d < doc for d, t, _ in rows)}
        out.append("".join(f for f, x in fails.items() if x))
    return out


def audited(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> list[tuple]:
    """The plain definition: each order is applied filter by filter."""
    failed, out, shapley = failures(rows), [], Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p or "" for _, _, p in rows}:
            left = {i for i, (_, _, p) in enumerate(rows) if (p or "") == part}
            own = set(left)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                redundant = {i for i in own - left if f in failed[i]}
                left -= gone
                shapley[part, f] += len(gone)
                lost = [labels.get(rows[i][0], (0, 0)) for i in gone]
                out.append((part, order, step, len(left), len(gone), len(redundant), sum(failed[i] == f for i in own),
                            sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost)))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in out)


def test_the_audit_equals_filtering_in_every_order(spark, docs):
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    rows += [(200 + i, f"copy {i % 7} " + "plain words " * (30 * (i % 2)), "copies") for i in range(60)]
    table = frame(spark, rows, "doc_id long, text string, source string")
    labels = {d: (d % 2, int(d % 3 == 0)) for d, _, _ in rows if d % 4}
    known = spark.createDataFrame([(d, *x) for d, x in labels.items()] + [(9, None, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, known)
    assert sorted(tuple(r) for r in found.collect()) == audited(rows, labels)
    assert filter_audit.audit_filters(table.where("false"), known).count() == 0


def test_only_possible_repeats_are_grouped(spark):
    texts = [(i, f"text {i}", None) for i in range(20_000)] + [(50_000 + i, f"text {i}", None) for i in range(10)]
    rows = frame(spark, texts, "doc_id long, text string, source string").withColumn("key", F.xxhash64("text"))
    tested, firsts = filter_audit.repeated_texts(rows.select("doc_id", "text", "key"), rows.select("doc_id", "key"))
    possible = {r.doc_id for r in tested.where("possible").collect()}
    assert possible >= {*range(10), *range(50_000, 50_010)} and len(possible) < 2_500
    assert {r.first_id for r in firsts.collect()} <= possible - {*range(50_000, 50_010)}


def test_rows_without_an_id_or_with_a_repeated_one_are_no_copies(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x"), (3, None, None), (4, "", None)]
    found = filter_audit.mask_counts(frame(spark, rows, "doc_id long, text string, source string"),
                                     spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    copies = {r.part: r.documents for r in found.where("failed & 16 <> 0").collect()}
    assert copies == {"x": 1, "": 1}
