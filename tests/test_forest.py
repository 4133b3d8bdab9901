"""Forests grown tree by tree: splits that hold, all rows learned from, and trees that stay small."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from walkscape.operators.forest import Forest, grow_tree


def test_tree_separates_classes_and_keeps_its_least_leaf():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (900, 2)).astype(float)
    y = (x[:, 0] > 4).astype(int) + (x[:, 1] > 6)
    feature, threshold, child, share = grow_tree(x, y, 3, rng, least=7)
    at = np.zeros(len(x), int)
    while (feature[at] >= 0).any():
        at = np.where(feature[at] >= 0, child[at] + (x[np.arange(len(x)), feature[at]] > threshold[at]), at)
    assert (share[at].argmax(1) == y).all() and np.allclose(share.sum(1), 1)
    assert np.bincount(at)[np.unique(at)].min() >= 7


def test_every_row_of_a_large_class_is_learned_from(spark):
    """Few of the rows tell what holds for the values 8 and 9; trees of a twelfth of the rows still learn it."""
    n = F.col("id")
    rows = spark.range(60_400).select(
        F.when(n < 58_000, n % 6).when(n < 60_000, 9).otherwise(8).cast("double").alias("x"),
        F.when(n < 60_000, "a").otherwise("b").alias("label"), "id")
    forest = Forest.fit(rows, "label", ["x"], seed=1, n_trees=12, tree_rows=500)
    assert forest.trees.count() == 12
    assert forest.transform(rows).where("label <> _predicted_label").count() == 0


def test_each_row_is_dealt_to_a_tree(spark, monkeypatch):
    """No row of a large class is left out: the trees' rows add up to the table's."""
    from walkscape.operators import forest

    def whole(x, y, classes, rng):
        return np.array([-1]), np.zeros(1), np.zeros(1, int), np.array([[len(x)]], float)

    monkeypatch.setattr(forest, "grow_tree", whole)
    rows = spark.range(60_400).select(F.col("id").cast("double").alias("x"), F.lit("a").alias("label"))
    trees = forest.Forest.fit(rows, "label", ["x"], seed=1, n_trees=12, tree_rows=500).trees
    assert trees.agg(F.sum(F.col("share")[0])).first()[0] == 60_400


def test_trees_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(3_000).select((F.col("id") * 7 % 101).cast("double").alias("x"), (F.col("id") % 3).cast("string").alias("label"))
    one, other = (Forest.fit(rows.repartition(n), "label", ["x"], seed=5, n_trees=4).trees.orderBy("tree").collect() for n in (2, 5))
    assert one == other
