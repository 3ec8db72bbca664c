"""The stages of the corpus pipeline, one after another on stored tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from goldrecord.llm.frames import documents, stored
from tests.llm.texts import frame, odd_texts, prose


def test_each_stage_keeps_the_columns_and_drops_what_it_should(spark, folder):
    docs = documents(spark, folder)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, folder), "stage")
        counts.append(docs.select("doc_id").distinct().count())
        if name != "packing":
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert counts[-1] == counts[-2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_empty_tables(spark, folder, name, stage):
    rows = [(d, t, None, None, None) for d, t in [*odd_texts(), odd_texts()[7], (None, "a word"), (None, None)]]
    docs = frame(spark, rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = stage(spark, docs, folder)
    found = left.collect()
    if name != "packing":
        assert left.columns == docs.columns and {r.doc_id for r in found} <= {r[0] for r in rows}
    # A text of its own in plain words goes through every stage.
    assert 12 in {r.doc_id for r in found}
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_an_edited_copy_is_cut_though_its_phrases_occurred_before(spark, folder):
    source, own = prose(200, 800), prose(50, 41)
    phrases = [prose(20, 900 + i) + source[i:i + 24] + prose(20, 1_000 + i) for i in range(0, 200, 12)]
    edited = own + [f"changed{i}" if i % 16 == 5 else w for i, w in enumerate(source)]
    texts = [" ".join(t) for t in (*phrases, source, edited)]
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, frame(spark, list(enumerate(texts))), folder).collect()}
    last = left.pop(len(phrases) + 1).split()
    assert left == dict(enumerate(texts[:-1]))
    assert last[:50] == own and len(last) <= 60
