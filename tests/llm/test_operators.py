"""Every corpus operator on odd rows and empty tables, against plain definitions."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from goldrecord.llm import (
    decontamination,
    embeddings,
    graphs,
    language,
    near_duplicates,
    packing,
    quality,
    scoring,
    shards,
    token_files,
)
from goldrecord.llm.packing import choose_cuts
from goldrecord.llm.tokens import encoder, vocabulary_file
from tests.llm.texts import frame, odd_texts, prose, words


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, odd_texts())


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def encoded(text: str | None) -> list[int]:
    return [*encoder(vocabulary_file()).library.encode(text or "", add_special_tokens=False).ids, 2]


def test_packing_keeps_every_id_once_and_in_order(docs, empty):
    pieces = packing.pack_documents(docs, vocabulary_file()).toPandas().sort_values(["doc_id", "start"])
    for doc, text in odd_texts():
        own = pieces[pieces.doc_id == doc]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == encoded(text)
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= packing.WINDOW
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist()
    assert packing.pack_documents(empty, vocabulary_file()).count() == 0


def test_small_partitions_are_packed_together(spark):
    rows = spark.createDataFrame([(i, " ".join(prose(200, i))) for i in range(100)], "doc_id long, text string")
    pieces = packing.pack_documents(rows.repartition(50), vocabulary_file()).toPandas()
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / packing.WINDOW * 1.05 + 1


def test_cuts_cost_as_little_as_the_best_of_all_choices():
    rng = random.Random(3)
    for _ in range(50):
        places = [0]
        while len(places) < 12:
            places.append(places[-1] + rng.randrange(1, 9))
        penalties = [rng.randrange(6) for _ in places]
        best = [0.0] + [math.inf] * (len(places) - 1)
        for i in range(1, len(places)):
            best[i] = min(best[j] + 10 - (places[i] - places[j]) + penalties[i]
                          for j in range(i) if places[i] - places[j] <= 10)
        cuts = [0, *choose_cuts(places, penalties, 10, last=True)]
        assert cuts[-1] == len(places) - 1
        assert sum(10 - places[b] + places[a] + penalties[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_token_files_return_what_was_encoded(spark, docs, empty, scratch):
    token_files.write_token_files(docs, f"{scratch}/files", vocabulary_file())
    rows = token_files.read_token_files(spark, f"{scratch}/files").toPandas().sort_values("start")
    assert rows.doc_id.tolist() == [d for d, _ in odd_texts()]
    assert [np.frombuffer(x, "<u4").tolist() for x in rows.ids] == [encoded(t) for _, t in odd_texts()]
    assert rows.start.tolist() == (rows.n_tokens.cumsum() - rows.n_tokens).tolist()
    token_files.write_token_files(empty, f"{scratch}/none", vocabulary_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_ranks_of_every_width_survive_the_byte_code():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert token_files.decode_ranks(*token_files.encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def smallest_capacity(sizes: list[int], parts: int) -> int:
    def needed(capacity: int) -> int:
        count, held = 1, 0
        for s in sizes:
            if held + s > capacity:
                count, held = count + 1, 0
            held += s
        return count
    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= parts)


def test_shards_reach_the_smallest_possible_capacity(spark, docs, empty):
    rng = random.Random(5)
    texts = ["x" * rng.randrange(40) + str(rng.randrange(30)) for _ in range(400)] + ["hot"] * 200
    rows = frame(spark, list(enumerate(texts)))
    got = shards.shard_documents(rows, 5)
    found = got.toPandas()
    keys = {r.text: r.k for r in rows.selectExpr("text", "xxhash64(cast(text as binary)) k").distinct().collect()}
    groups = Counter()
    for t in texts:
        groups[keys[t]] += len(t) + 1
    assert found.groupby("shard")["size"].sum().max() == smallest_capacity([groups[k] for k in sorted(groups)], 5)
    assert (found.groupby("text").shard.nunique() == 1).all()
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert shards.shard_documents(docs, 3).count() == len(odd_texts())
    assert shards.shard_documents(empty, 3).count() == 0


def test_near_duplicates_find_exactly_the_similar_texts(docs, empty):
    sets = {}
    for doc, text in odd_texts():
        w = words(text)
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    found = near_duplicates.near_duplicates(docs).toPandas().set_index("doc_id")
    for doc, own in sets.items():
        links = [d for d, s in sets.items() if d != doc and s and len(own & s) >= 0.8 * len(own | s)]
        assert found.n_links[doc] == len(links)
        assert found.component_id[doc] == min([doc, *links])
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_contamination_matches_a_plain_search(spark, docs, empty):
    base = dict(odd_texts())[12].split()
    items = [(1, " ".join(base[20:60])), (2, "WORD"), (3, None), (4, ""), (5, "漢字 don"), (6, " ".join(base[100:113])), (None, "word"),
             (None, " ".join(base[200:240]))]
    benchmark = frame(spark, items, "item_id long, text string")
    found = decontamination.benchmark_overlap(docs, benchmark).toPandas().set_index("doc_id")
    for doc, text in odd_texts():
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(13, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in windows]
            ids |= {str(item)} if at and item else set()
            hit.update(i + k for i in at for k in range(n))
        row = found.loc[doc]
        assert (row.n_words, row.n_hit, list(row.item_ids)) == (len(w), len(hit), sorted(ids))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0
    assert not decontamination.benchmark_overlap(docs, benchmark.where("false")).where("n_hit > 0").count()


def test_languages_of_held_out_texts_are_recognised(spark, docs, empty):
    syllables = {"aa": ["tho", "ing", "shr", "ow"], "bb": ["eux", "oi", "que", "ç"], "cc": ["sch", "ung", "keit", "ä"]}
    rng = random.Random(9)
    texts = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(30)), x)
             for i in range(50) for x in syllables]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.learn_languages(rows.where("doc_id < 30"))
    found = language.identify_language(rows.where("doc_id >= 30"), model).toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.95 and found.score.between(0, 1).all()
    odd = language.identify_language(docs, model).toPandas().set_index("doc_id")
    assert odd.lang_pred[[1, 2, 3, 4]].tolist() == ["und"] * 4 and odd.rejected[[1, 2, 3, 4]].all()
    nothing = language.learn_languages(rows.where("false"))
    assert language.identify_language(docs, nothing).where("lang_pred <> 'und'").count() == 0
    assert language.identify_language(empty, model).count() == 0


def test_languages_are_learned_from_whole_texts(spark):
    header = " ".join(prose(100, 60))
    own = {"aa": "thoing shrow owtho", "bb": "euxoi queoi oieux"}
    texts = [(i, f"{header} {f'{w} ' * 100}", x) for i in range(10) for x, w in own.items()]
    model = language.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert all(w.encode() in model.raw[x] for x, w in own.items())


def test_quality_keeps_good_texts_and_drops_bad_ones(spark, docs, empty):
    good = [(i, " ".join(prose(100, i))) for i in range(300)]
    # Made-up junk: the same words with signs after each.
    junk = [(1000 + i, " ".join(f"{w}$$$" for w in prose(100, i))) for i in range(100)]
    rows = frame(spark, good + junk + [(5000, None), (5001, "")])
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in (good + junk)[::2]] + [(3, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select_documents(rows, labels).where("kept").collect()}
    assert len(kept & {i for i, _ in good}) >= 297 and not kept & {i for i, _ in junk}
    assert not kept & {5000, 5001}
    assert quality.select_documents(docs, labels.where("false")).where("kept").count() == 10
    assert quality.select_documents(empty, labels).count() == 0


def test_scores_use_exact_counts_and_beat_them_on_held_out_texts(spark, docs, empty):
    rng = random.Random(2)
    # Made-up text in which the kinds of words alternate.
    texts = [(i, " ".join(f"{rng.randrange(50)}{'ab'[k % 2]}" for k in range(60))) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = scoring.score_texts(rows.where("doc_id >= 150"), rows.where("doc_id < 150")).toPandas()
    assert found.score.sum() > 0.95 * found.base_score.sum() and (found.score > found.base_score).mean() > 0.9
    tokens = {d: [*(t or "").translate({c: c + 32 for c in range(65, 91)}).split(), None] for d, t in odd_texts()}
    counts = Counter(w for d, own in tokens.items() if d != 11 for w in own)
    total = sum(counts.values())
    scored = scoring.score_texts(docs, docs.where("doc_id <> 11")).toPandas().set_index("doc_id")
    for doc, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        row = scored.loc[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base)
    assert scoring.score_texts(empty, docs).count() == 0
    assert scoring.score_texts(docs, empty).where("n_known > 0").count() == 0


def test_scores_know_which_words_follow_each_other(spark):
    rng = random.Random(6)
    # Made-up text in which nine of ten words have a fixed successor.
    names = [f"w{i}" for i in range(500)]
    follows = dict(zip(names, rng.sample(names, 500), strict=True))

    def text() -> list[str]:
        out = [rng.choice(names)]
        while len(out) < 100:
            out.append(follows[out[-1]] if rng.random() < 0.9 else rng.choice(names))
        return out

    texts = [text() for _ in range(450)]
    held_out = texts[400:]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(held_out)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = scoring.score_texts(df.where("doc_id >= 400"), df.where("doc_id < 400")).toPandas().set_index("doc_id").sort_index()
    best = sum(math.log10(0.9 + 0.1 / 500 if follows[a] == b else 0.1 / 500) for t in held_out for a, b in zip(t, t[1:])) \
        - len(held_out) * math.log10(500)
    straight, shuffled = found.score[:50], found.score[50:]
    assert best * 1.5 < straight.sum() < best and straight.sum() > 0.5 * found.base_score[:50].sum()
    assert (straight.to_numpy() > shuffled.to_numpy()).all()


def test_probabilities_of_all_texts_sum_to_one(spark):
    training = spark.createDataFrame(list(enumerate(["a b", "a b", "a c", "b a c", "c", ""] * 300)), "doc_id long, text string")
    every = [" ".join(t) for size in range(7) for t in itertools.product("abc", repeat=size)]
    scores = scoring.score_texts(spark.createDataFrame(list(enumerate(every)), training.schema), training).toPandas().score
    # A little is left to unknown words and longer texts.
    assert 0.95 < (10 ** scores).sum() < 1.0001


def test_embedding_links_match_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(200, 16))
    vectors = np.concatenate([centres[rng.integers(0, 200, 1500)], np.repeat(centres[:1], 600, axis=0)])
    vectors = vectors + rng.normal(size=vectors.shape) * rng.choice([0.1, 0.3], (len(vectors), 1))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate(vectors.tolist() + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embeddings.near_duplicate_vectors(df).toPandas().set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    n = len(vectors)
    assert (found.n_links[:n] <= true).all() and found.n_links[:n].sum() >= 0.98 * true.sum()
    assert found.n_links[n:].tolist() == [0, 0, 0, 0, 0, 1, 1] and found.component_id[n + 6] == n + 5
    assert embeddings.near_duplicate_vectors(df.where("false")).count() == 0


def test_vectors_are_compared_in_full_where_the_graph_misses_links(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[1500:] = vectors[:1500] + rng.normal(size=(1500, 16)) * 0.01
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    def unconnected(graph, members):
        graph.layers.append(np.full((len(graph.vectors), graphs.NEIGHBOURS), -1, np.int32))

    monkeypatch.setattr(graphs.Graph, "_add_layer", unconnected)
    graph = graphs.build_graph(unit, embeddings.THRESHOLD)
    found = {(int(a), int(b)) for q, node in embeddings.links_in_graph(graph, vectors, vectors) for a, b in zip(q, node)}
    assert {(i, i + 1500) for i in range(1500)} | {(i + 1500, i) for i in range(1500)} <= found


def test_words_are_whole_in_texts_longer_than_a_block():
    from goldrecord.llm.bytewords import words_of
    text = " ".join(prose(70_000, 8))
    got = words_of(pa.array([text, None, "", "w1"]))
    distinct = dict(zip(text.split(), got.hash[got.row == 0].tolist(), strict=True))
    assert [distinct[w] for w in text.split()] == got.hash[got.row == 0].tolist()
    assert len(set(distinct.values())) == len(distinct) and got.row[-1] == 3
