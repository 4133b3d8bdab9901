"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from walkscape.llm import hard_negatives


def every_pair(rows, is_anchor, positives=5, negatives=3):
    kept = {}
    for key, vector, label in sorted((r for r in rows if r[1] is not None and r[2] is not None), key=lambda r: (r[0], r[2])):
        if all(x is not None and np.isfinite(x) for x in vector):
            kept.setdefault(key, (label, [int(np.floor(256 * x)) for x in vector]))
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = set()
    for anchor in filter(is_anchor, kept):
        ranked = sorted((-score(anchor, other), other) for other in kept if other != anchor)
        near = [(s, o) for s, o in ranked if kept[o][0] == kept[anchor][0]][:positives]
        for top, positive in near:
            far = [(-s, o) for s, o in ranked if kept[o][0] != kept[anchor][0] and 50 * -top <= 100 * -s <= 95 * -top]
            out |= {(anchor, positive, i + 1, o, -top, s) for i, (s, o) in enumerate(far[:negatives])}
    return out


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    # A column of the same name as one that the search adds must not get in its way.
    found = hard_negatives.mine(table.withColumn("score", F.lit("x")), F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (4, 20))
    rows = [(i, (centres[i % 4] * (i % 3 > 0) + rng.normal(0, 0.1, 20)).astype("f4").tolist(), int(rng.integers(0, 4)))
            for i in range(300)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(40)]  # ties
    rows += [(2000, [0.0] * 20, 1), (2005, [1e4] * 20, 1), (2006, rows[0][1], None), (2007, None, 1),
             (2010, [float("nan")] * 20, 2), (2015, [None] * 20, 2), (2020, [float("inf")] * 20, 2)]
    rows += rows[:7]  # repeated rows
    want = every_pair(rows, lambda i: i % 5 == 0)
    assert len(want) > 200
    assert mined(spark, rows) == want


def test_few_or_no_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0, 1.0], 1)]) == set()
    assert mined(spark, [(0, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.75, 1.0], 2)]) == {(0, 1, 1, 2, 131072, 114688)}


def test_true_scores_lie_within_their_bounds():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-99, 99, (200, 33)), rng.integers(-99, 99, (20, 33))
    turned = rows @ hard_negatives._rotation(33)
    norms = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(axis=1) / norms / np.sqrt(turned.shape[1])
    low, high = hard_negatives.score_bounds(anchors, np.packbits(turned > 0, axis=1), norms, aligned)
    true = anchors @ rows.T
    assert ((low <= true) & (true <= high)).all()
    assert (high - low).mean() < 1.5 * (norms * np.linalg.norm(anchors, axis=1)[:, None]).mean()


def test_anchors_are_read_in_blocks_not_joined_to_rows(spark):
    rows = spark.range(300).selectExpr("id as vec_id", "cast(id % 2 as int) as label", "array(double(id), 1.0) as embedding")
    found = hard_negatives.mine(rows, F.col("vec_id") % 50 == 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan and found.count() > 0
