"""Hard negatives against all inner products."""

import math

import numpy as np
import pytest

from snapcast.llm import hard_negatives


def expected(rows, anchors, positives, negatives):
    rows = {k: (tuple(math.floor(256 * x) for x in v), label) for k, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(anchors & rows.keys()):
        scored = sorted((-sum(x * y for x, y in zip(rows[a][0], v)), k, label == rows[a][1]) for k, (v, label) in rows.items() if k != a)
        for p, positive, _ in [x for x in scored if x[2]][:positives]:
            fit = [(n, k) for n, k, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(a, positive, rank, k, -p, -n) for rank, (n, k) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, spread", [(8192, 0.2), (40, 0.2), (40, 0.05)])
def test_all_hard_negatives_are_found(spark, monkeypatch, shard, spread):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    some = np.random.default_rng(shard)
    centres = some.normal(size=(6, 8))
    vectors = (centres[some.integers(0, 6, 300)] + spread * some.normal(size=(300, 8))) * some.choice([0.1, 0.5, 1], (300, 1))
    vectors[40:60] = vectors[:20]  # equal vectors, and so ties
    vectors[60:63] = 0
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, some.integers(0, 3, 300)))]
    rows[70:75] = [(70, None, 1), (71, [None] + [0.1] * 7, 1), (72, [math.nan] + [0.1] * 7, 1), (73, [math.inf] + [0.1] * 7, 1), (74, [0.5] * 8, None)]
    rows[80] = (80, [0.7] * 8, 9)  # alone in its label
    table = spark.createDataFrame([*rows, *rows[:10]], "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as shard")
    got = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 5 = 0"))
    assert sorted(map(tuple, got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == expected(rows, set(range(0, 300, 5)), 5, 3)


def test_pruning_keeps_every_vector_within_the_angle():
    some = np.random.default_rng(5)
    points = hard_negatives.unit(some.normal(size=(2000, 4)))
    order = np.argsort(points.T, axis=1)
    for cosine in (0.3, 0.9, 0.99, 1.0):
        for k in range(50):
            left = hard_negatives.feasible(points[k], cosine, order, np.take_along_axis(points.T, order, 1), points)
            assert set(np.flatnonzero(points @ points[k] >= cosine)) <= set(left.tolist())
            assert cosine < 0.9 or len(left) < 500


def test_empty_tables_have_no_rows(spark):
    rows = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(rows, rows).count() == 0


def test_vectors_are_not_sent_to_every_task(spark):
    rows = spark.range(200).selectExpr("id", "'x' as label", "array(id, 1L) as vector", f"array({hard_negatives.LOWEST}) as low", f"array({hard_negatives.HIGHEST}) as high")
    found = hard_negatives.search(hard_negatives.build_shards(rows.select("id", "label", "vector")), rows.where("id < 50"), True, 5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 250
