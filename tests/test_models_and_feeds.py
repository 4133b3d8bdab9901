"""Stored-model explanations, ingest and change-feed laws, footprints and permutations."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from walkscape.functions.trees import Ensemble, Tree, load_ensemble, shapley_contributions
from walkscape.operators import explain, stored_models
from walkscape.sources.ingest import ingest, merge_edits
from walkscape.sources.tables import read_building_edits, read_buildings, read_tree_nodes


def _game_value(tree: Tree, x, subset):
    def walk(i):
        if tree.feature[i] < 0:
            return float(np.nan_to_num(tree.leaf_value[i]))
        f = int(tree.feature[i])
        left, right = int(tree.left[i]), int(tree.right[i])
        if f in subset:
            return walk(left) if x[f] <= tree.threshold[i] else walk(right)
        cl, cr = tree.cover[left], tree.cover[right]
        return (cl * walk(left) + cr * walk(right)) / (cl + cr)

    return walk(0)


def _brute_shapley(ens: Ensemble, x):
    p = len(ens.features)
    phi = np.zeros(p)
    for tree in ens.trees:
        for f in range(p):
            others = [g for g in range(p) if g != f]
            for r in range(len(others) + 1):
                for s in itertools.combinations(others, r):
                    w = math.factorial(r) * math.factorial(p - r - 1) / math.factorial(p)
                    phi[f] += tree.weight * w * (_game_value(tree, x, set(s) | {f}) - _game_value(tree, x, set(s)))
    return phi


def test_single_split_example():
    tree = Tree(feature=np.array([0, -1, -1]), threshold=np.array([0.5, np.nan, np.nan]),
                left=np.array([1, 0, 0]), right=np.array([2, 0, 0]), cover=np.array([4.0, 3.0, 1.0]),
                gain=np.zeros(3), leaf_value=np.array([np.nan, 0.0, 10.0]), class_probs=None, weight=1.0,
                node_ids=np.arange(3))
    ens = Ensemble("t", ["f"], [tree], 0.0, 0)
    phi, bias = shapley_contributions(ens, np.array([[0.0], [1.0]]))
    assert bias == pytest.approx(2.5)
    assert phi[:, 0] == pytest.approx([-2.5, 7.5])


def test_tree_shap_matches_subset_enumeration(spark, mid_dir):
    ens = load_ensemble(read_tree_nodes(spark, mid_dir), "boosted_agents")
    small = Ensemble(ens.name, ens.features, ens.trees[:6], ens.base_score, 0)
    rng = np.random.default_rng(0)
    x = rng.uniform(-10, 1500, size=(3, len(ens.features)))
    x[:, :6] = rng.integers(0, 6, size=(3, 6))
    phi, bias = shapley_contributions(small, x)
    for i in range(3):
        assert np.allclose(phi[i], _brute_shapley(small, x[i]), atol=1e-10)
    assert np.allclose(bias + phi.sum(axis=1), small.predict_value(x), atol=1e-9)


def test_a_path_of_thirty_features():
    """A row that keeps to all splits gains 1 - 2^-30 over the mean, and every feature has an equal part."""
    n = 30
    splits, leaves = np.arange(n), np.arange(n, 2 * n + 1)
    tree = Tree(feature=np.concatenate([splits, np.full(n + 1, -1)]), threshold=np.zeros(2 * n + 1),
                left=np.concatenate([leaves[:n], np.zeros(n + 1, int)]),
                right=np.concatenate([splits[1:], leaves[n:], np.zeros(n + 1, int)]),
                cover=np.concatenate([0.5 ** splits, 0.5 ** np.arange(1, n + 1), [0.5**n]]), gain=np.zeros(2 * n + 1),
                leaf_value=np.concatenate([np.full(2 * n, 0.0), [1.0]]), class_probs=None, weight=2.0,
                node_ids=np.arange(2 * n + 1))
    ens = Ensemble("deep", [f"f{k}" for k in range(n)], [tree], 1.0, 0)
    phi, bias = shapley_contributions(ens, np.array([[1.0] * n, [-1.0] + [1.0] * (n - 1)]))
    assert bias == pytest.approx(1 + 2 * 0.5**n)
    assert phi[0] == pytest.approx(np.full(n, 2 * (1 - 0.5**n) / n))
    assert bias + phi[1].sum() == pytest.approx(1.0) and phi[1, 0] < 0 < phi[1, 1]


def test_tree_shap_adds_up_on_buildings(spark, small_dir):
    b = read_buildings(spark, small_dir).dropDuplicates(["osm_id"])
    ens = load_ensemble(read_tree_nodes(spark, small_dir), "boosted_agents")
    contrib = explain.tree_shap(b, ens).groupBy("osm_id").agg(F.sum("contribution").alias("s"), F.first("bias").alias("b"))
    pred = stored_models.regression_scores(b, ens).groupBy("osm_id").agg(F.first("prediction").alias("p"))
    rows = contrib.join(pred, "osm_id").collect()
    assert rows and all(abs(r.s + r.b - r.p) <= 1e-9 * max(1.0, abs(r.p)) for r in rows)


def test_class_probabilities_sum_to_one(spark, small_dir):
    b = read_buildings(spark, small_dir).dropDuplicates(["osm_id"])
    ens = load_ensemble(read_tree_nodes(spark, small_dir), "random_forest")
    sums = stored_models.class_probabilities(b, ens).groupBy("osm_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in sums)


def test_tree_rules_supports_sum_to_rows(spark, small_dir):
    b = read_buildings(spark, small_dir)
    ens = load_ensemble(read_tree_nodes(spark, small_dir), "decision_tree")
    total = stored_models.tree_rules(b, ens).agg(F.sum("support")).first()[0]
    assert total == b.count()


def test_ingest_laws(spark, odd_dir):
    raw = read_buildings(spark, odd_dir)
    clean_df, quarantine = ingest(raw)
    kept = {r[0] for r in clean_df.select("osm_id").collect()}
    rejected = {r[0] for r in quarantine.select("osm_id").distinct().collect()}
    assert clean_df.count() == len(kept)
    assert not kept & rejected
    assert kept | rejected == {r[0] for r in raw.select("osm_id").distinct().collect()}
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {"conflicting_id", "bad_coordinates"}


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_merge_is_idempotent_and_order_free(spark, odd_dir):
    b = read_buildings(spark, odd_dir)
    e = read_building_edits(spark, odd_dir)
    once = merge_edits(b, e)
    shuffled = merge_edits(b.repartition(3), e.orderBy(F.rand(1)).repartition(4))
    assert _rows(once) == _rows(shuffled)
    twice = merge_edits(once.drop("version", "changed_at"), e)
    assert _rows(twice.drop("version", "changed_at")) == _rows(once.drop("version", "changed_at"))


def test_stream_with_restarts_equals_batch_merge(spark, odd_dir):
    from walkscape.streaming.edits import current_table, start_edit_stream

    b = read_buildings(spark, odd_dir)
    e = read_building_edits(spark, odd_dir)
    feed = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="state-")
    pattern = os.path.join(feed, "*", "*.parquet")
    # Arrival in three folders of files; the stream stops after the first and restarts.
    parts = e.randomSplit([0.4, 0.3, 0.3], seed=5)
    schema = e.schema
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(feed, f"arrival{i}"))
        if i == 0:
            start_edit_stream(spark, b, pattern, state, schema, max_files_per_trigger=1).awaitTermination()
    # Restart twice: the first picks up the remaining files, the second finds nothing new.
    for _ in range(2):
        start_edit_stream(spark, b, pattern, state, schema, max_files_per_trigger=1).awaitTermination()
    streamed = current_table(spark, b, state, schema)
    assert _rows(streamed) == _rows(merge_edits(b, e))

    # A deleted building stays deleted when an older edit arrives late, and earlier results stay readable.
    gone, newest = e.where("op = 'delete'").join(
        e.groupBy("osm_id").agg(F.max("version").alias("newest")), "osm_id").where("version = newest").select(
        "osm_id", "version").first()
    late = e.where("op = 'upsert'").limit(1).withColumns(
        {"osm_id": F.lit(gone).cast("long"), "version": F.lit(newest - 1).cast("int")})
    new = late.withColumns({"osm_id": F.lit(-5).cast("long"), "version": F.lit(1).cast("int")})
    late.unionByName(new).select(*e.columns).coalesce(1).write.parquet(os.path.join(feed, "late"))
    start_edit_stream(spark, b, pattern, state, schema).awaitTermination()
    after = {r[0] for r in current_table(spark, b, state, schema).select("osm_id").collect()}
    before = {r[0] for r in streamed.select("osm_id").collect()}
    assert after - before == {-5} and not before - after and gone not in after
