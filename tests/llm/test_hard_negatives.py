"""Hard negatives against all scores."""

import numpy as np
import pytest

from slotledger.llm import hard_negatives as mining


def _by_hand(rows, anchors, most=95):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    numbers = np.array([np.floor(256 * np.array(r[1], float)) for r in rows]).astype(np.int64)
    out = []
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = numbers @ numbers[at]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[at]]
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= most * scores[p]]
            out += [(ids[at], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(tuple(int(x) for x in row) for row in out)


@pytest.mark.parametrize("size, width", [(1.0, 40), (1e4, 7)])
def test_negatives_equal_all_scores(spark, size, width):
    draw = np.random.default_rng(11)
    vectors = (draw.normal(size=(700, width)) * draw.uniform(0.01, 1, size=width) * size).round(2)
    vectors[50:90] = vectors[50]  # ties go to the smaller id
    vectors[7] = 0
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)] + [(900, vectors[3].tolist(), 9)]
    # Rows that take no part: no vector, no label, no id, a component that is no number, another length.
    odd = [(901, None, 1), (902, vectors[0].tolist(), None), (None, vectors[0].tolist(), 1), (903, [float("nan")] * width, 1),
           (904, [None] * width, 1), (905, [float("inf")] * width, 1), (906, [], 1), (907, [1.0], 1)]
    table = spark.createDataFrame([(*r, 1, 2.0) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int, score double")
    anchors = table.where("vec_id % 35 = 0 OR vec_id IN (7, 900, 901, 907)")
    found = mining.hard_negatives(table, anchors.unionAll(anchors), shard_rows=40)
    assert sorted(map(tuple, found.collect())) == _by_hand(rows, [*range(0, 700, 35), 7, 900])
    assert mining.hard_negatives(table.limit(0), anchors).count() == mining.hard_negatives(table, anchors.limit(0)).count() == 0


def test_index_finds_every_pair_above_a_threshold():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(300, 50)) * np.geomspace(1, 400, 50)).astype(np.int64)
    index = mining.NormIndex(np.arange(300), np.zeros(300), vectors)
    scores = vectors[:9] @ vectors.T
    for level in (99.5, 90, 30):
        least = np.percentile(scores, level, axis=1)
        query, row, score = index.above(vectors[:9], least, np.zeros(9), np.ones(9, bool))
        assert sorted(zip(query, row)) == sorted(zip(*np.nonzero(scores >= least[:, None])))
        assert (score == scores[query, row]).all()
