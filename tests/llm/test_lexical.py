"""Ranked lexical search against a score of every document. All texts are made up for these tests."""

from collections import Counter

import numpy as np

from alphapanel.llm import lexical


def _ranked(docs, items, kept):
    """Score every document for every item, term by term."""
    counted = [(i, Counter(lexical.terms(t))) for i, t in docs]
    documents = sum(1 for _, held in counted if held)
    total = sum(sum(held.values()) for _, held in counted)
    holding = Counter(t for _, held in counted for t in held)
    out = []
    for item, text in items:
        scores = []
        for i, held in counted:
            score = 0
            for term in lexical.terms(text):
                if held[term]:
                    m = 75 + 25 * sum(held.values()) * documents // total
                    score += lexical.term_weight(documents, holding[term]) * (
                        1_000_000_000 * held[term] // (1000 * held[term] + 12 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:kept], 1)]
    return sorted(out)


def _texts(rng, count, words):
    return [" ".join(f"w{int(k)}" for k in rng.zipf(1.3, rng.integers(1, words)) % 400) for _ in range(count)]


def test_terms():
    assert lexical.terms("A-b C3_d É\tÉé naïve,x\0y") == [t.encode() for t in ("a", "b", "c3", "d", "É", "Éé", "naïve", "x", "y")]
    assert lexical.terms(None) == lexical.terms(" .,") == []


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(4)
    docs = list(enumerate(_texts(rng, 900, 60)))
    docs += [(1000 + i, docs[5][1]) for i in range(300)] + [(2000, None), (2001, ""), (2002, "w1 " * 30_000), (2003, ". ;"), (None, "w3")]
    items = [*enumerate(_texts(rng, 25, 30)), (30, None), (31, "unknown"), (32, "w1 w1 w1 w2"), (33, docs[5][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS rank", "'' AS found")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = _ranked(docs, items, 20)
    assert sorted(map(tuple, lexical.rank_documents(frame, asked).collect())) == want
    # Queries in several scans, and blocks of few terms, give the same.
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 40)
    assert sorted(map(tuple, lexical.rank_documents(frame, asked, query_bytes=1500).collect())) == want


def test_bounds_hold_and_spare_most_documents():
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 900_000, (16, 50)) * (rng.random((16, 50)) < 0.2)
    matrix = np.repeat(centres, 64, axis=0) + rng.integers(0, 2000, (1024, 50))
    balls = lexical.Balls.over(matrix.astype(np.float32))
    columns, weights = np.arange(0, 50, 5), rng.integers(1, 9000, 10)
    bounds, scores = balls.bounds(columns, weights.astype(float)), matrix[:, columns] @ weights
    for ball, (start, stop) in balls.ranges.items():
        assert scores[balls.order[start:stop]].max() <= bounds[balls.places[ball]]
    leaves = [b for b in balls.ranges if 2 * b + 1 not in balls.ranges]
    best = np.sort(scores)[-20]
    assert sum(bounds[balls.places[b]] >= best for b in leaves) < len(leaves) / 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical.rank_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
