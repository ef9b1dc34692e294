"""Hard negatives against a comparison of all rows. All vectors are made up for these tests."""

import numpy as np

from alphapanel.llm import negatives


def _mined(rows, anchors):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows])
    out = []
    for anchor in anchors:
        own = int(np.flatnonzero(ids == anchor)[0])
        scores = vectors @ vectors[own]
        order = np.lexsort((ids, -scores))
        for positive in [r for r in order if labels[r] == labels[own] and ids[r] != anchor][:5]:
            p = scores[positive]
            fit = [r for r in order if labels[r] != labels[own] and 30 * p <= 100 * scores[r] <= 90 * p][:10]
            out += [(anchor, ids[positive], rank, ids[r], p, scores[r]) for rank, r in enumerate(fit, 1)]
    return sorted(tuple(map(int, row)) for row in out)


def _frame(spark, rows):
    return spark.createDataFrame([(int(i), int(k), [int(x) for x in v]) for i, k, v in rows],
                                 "id long, label int, vector array<bigint>").selectExpr("*", "1 AS rank", "'x' AS search")


def test_mining_equals_comparing_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SLICE_ROWS", 300)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 90, (12, 8))
    rows = [(i, i % 4, np.rint(centres[i % 12] + rng.normal(0, 40, 8)).astype(int)) for i in range(1500)]
    rows += [(2000 + i, i % 3, rows[7][2]) for i in range(600)]  # one vector many times over
    rows += [(3000, 0, np.zeros(8, int)), (3001, 1, np.zeros(8, int)), (3002, 9, rows[3][2]), (3003, 2, -rows[3][2])]
    anchors = [*range(0, 1500, 50), 2000, 2001, 3000, 3002, 3003]
    table = _frame(spark, rows)
    found = negatives.hard_negatives(table, table.where(table["id"].isin(anchors)))
    assert sorted(map(tuple, found.collect())) == _mined(rows, anchors)
    parts = negatives.hard_negatives(table, table.where(table["id"].isin(anchors)), anchors_per_scan=9)
    assert sorted(map(tuple, parts.collect())) == _mined(rows, anchors)


def test_lists_end_early():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (20, 16))
    vectors = np.rint(100 * (np.repeat(centres, 1000, axis=0) + rng.normal(0, 0.05, (20_000, 16))))
    anchors = vectors[:64].astype(np.int64)
    seen = []
    best = negatives.Best(len(anchors), 5)

    def visit(members, rows, scores):
        seen.append(scores.size)
        m, r = np.nonzero(best.beaten_by(members[:, None], scores, rows))
        best.add(members[m], scores[m, r], rows[r])

    for cluster in negatives.cluster_anchors(anchors):
        negatives.walk_list(anchors, cluster, np.arange(len(vectors)), vectors, visit, lambda m: best.scores[m, -1])
    scores = (vectors @ anchors.T).T.astype(np.int64)
    assert np.array_equal(best.scores, -np.sort(-scores, axis=1)[:, :5])
    assert sum(seen) < scores.size / 4


def test_incomplete_rows_take_no_part(spark):
    rows = [(0, [0.5, 0.25], 1), (1, [0.5, 0.3], 1), (2, [0.25, 0.3], 2), (3, None, 2), (4, [None, 0.1], 2),
            (5, [float("nan"), 0.1], 2), (6, [float("inf"), 0.1], 2), (7, [0.4, 0.1], None), (8, [0.5], 2), (9, [], 2)]
    table = negatives.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.id: r.vector for r in table.collect()} == {0: [128, 64], 1: [128, 76], 2: [64, 76], 8: [128], 9: []}
    found = negatives.hard_negatives(table, table)
    assert [tuple(r)[:4] for r in found.orderBy("anchor_id").collect()] == [(0, 1, 1, 2), (1, 0, 1, 2)]
    assert negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0
