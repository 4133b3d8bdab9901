"""Stored tree models, samples and colour tables on cases small enough to work out by hand."""

from __future__ import annotations

import pytest
from walkscape.functions.trees import load_ensemble
from walkscape.operators import explain, selection, spatial, splits, stored_models, training
from walkscape.plans import jobs
from walkscape.sources.model_meta import ModelMeta

NODES = """model_name string, tree_id int, node_id int, feature string, threshold double, left_child int,
    right_child int, gain double, cover double, leaf_value double, class_probs array<double>, tree_weight double,
    base_score double"""


@pytest.fixture(scope="module")
def nodes(spark):
    """area <= 10: class 0; else pop_total <= 5: class 1, above: class 0."""
    def leaf(n, *probs):
        return ("small", 0, n, None, None, None, None, None, 1.0, None, list(probs), 1.0, None)

    return spark.createDataFrame([
        ("small", 0, 0, "area", 10.0, 1, 2, 6.0, 4.0, None, None, 1.0, None), leaf(1, 0.75, 0.25),
        ("small", 0, 2, "pop_total", 5.0, 3, 4, 2.0, 2.0, None, None, 1.0, None), leaf(3, 0.4, 0.6), leaf(4, 0.9, 0.1),
    ], NODES)


@pytest.fixture(scope="module")
def model(nodes):
    return load_ensemble(nodes, "small")


@pytest.fixture(scope="module")
def buildings(spark):
    return spark.createDataFrame([(1, 10.0, 3.0, 0), (2, 20.0, 5.0, 1), (3, 20.0, 6.0, 1), (4, None, None, None)],
                                 "osm_id long, area double, pop_total double, cluster_kmeans int")


def test_predictions_and_names(buildings, model):
    scored = stored_models.score_saved_model(buildings, model, ModelMeta(labels={"0": "Quiet"}))
    assert [tuple(r)[:4] for r in scored.orderBy("osm_id").collect()] == [
        (1, 0, "Quiet", 0.75), (2, 1, "Profile 1", 0.6), (3, 0, "Quiet", 0.9), (4, 0, "Quiet", 0.75)]
    ranks = stored_models.class_probabilities(buildings.where("osm_id = 2"), model)
    assert sorted(map(tuple, ranks.collect())) == [(2, 0, 0.4, 2), (2, 1, 0.6, 1)]


def test_paths_and_rules(buildings, model):
    paths = stored_models.decision_paths(buildings.where("osm_id < 3"), model).orderBy("osm_id", "step")
    assert list(map(tuple, paths.collect())) == [
        (1, 0, 0, "area", 10.0, "<=", 10.0, 1),
        (2, 0, 0, "area", 20.0, ">", 10.0, 3), (2, 1, 2, "pop_total", 5.0, "<=", 5.0, 3)]
    rules = stored_models.tree_rules(buildings, model).orderBy("leaf")
    assert list(map(tuple, rules.collect())) == [
        (1, ["area <= 10.000"], 0, 2), (3, ["area > 10.000", "pop_total <= 5.000"], 1, 1),
        (4, ["area > 10.000", "pop_total > 5.000"], 0, 1)]


def test_importance_ignores_copies_of_nodes(nodes):
    found = stored_models.feature_importance(nodes.union(nodes)).orderBy("rank")
    assert list(map(tuple, found.collect())) == [("small", "area", 0.75, 1), ("small", "pop_total", 0.25, 2)]


def test_agreement_counts_labelled_rows_only(buildings, model):
    (row,) = stored_models.surrogate_agreement(buildings, {"small": model}).collect()
    assert tuple(row) == ("small", pytest.approx(2 / 3), pytest.approx(0.75), 2)


def test_strongest_quartile_of_each_feature(buildings, model):
    # Quartiles with missing values as 0: area 7.5, 15, 20; pop_total 2.25, 4, 5.25.
    found = {(r["osm_id"], r["feature"]): (r["tested_value"], r["effect"], r["stable"])
             for r in stored_models.perturbation_effects(buildings, model).collect()}
    assert found == {
        (1, "area"): (15.0, pytest.approx(0.35), False), (1, "pop_total"): (3.0, 0.0, False),
        (2, "area"): (7.5, pytest.approx(0.35), False), (2, "pop_total"): (5.25, pytest.approx(0.5), False),
        (3, "area"): (7.5, pytest.approx(0.15), False), (3, "pop_total"): (2.25, pytest.approx(0.5), False),
        (4, "area"): (15.0, pytest.approx(0.35), False), (4, "pop_total"): (0.0, 0.0, False)}


def test_contribution_ranks_and_scaled_values(spark):
    given = spark.createDataFrame([(1, "a", 0.0, 1.0), (2, "a", 4.0, -3.0), (1, "b", 7.0, 0.5), (2, "b", 7.0, 0.5)],
                                  "osm_id long, feature string, value double, contribution double")
    assert sorted(map(tuple, explain.shap_importance(given).collect())) == [("a", 2.0, 1), ("b", 0.5, 2)]
    assert sorted(map(tuple, explain.shap_summary(given).collect())) == [
        (1, "a", 1.0, 0.0, 1), (1, "b", 0.5, 0.5, 2), (2, "a", -3.0, 1.0, 1), (2, "b", 0.5, 0.5, 2)]


def test_predicted_agents_add_up(spark, small_dir):
    total = jobs.normalise_predictions(spark, small_dir).agg({"agents": "sum"}).first()[0]
    assert total == pytest.approx(stored_models.AGENTS_TOTAL)
    rows = jobs.predict_residuals(spark, small_dir).collect()
    assert rows and all(r["prediction"] >= 0 and r["residual"] == r["observed"] - r["prediction"] for r in rows)


def test_samples_have_the_asked_size(spark):
    rows = spark.range(50).selectExpr("id AS osm_id", "id % 7 AS area")
    chosen = {r["osm_id"] for r in selection.sample_capped(rows, 20).collect()}
    assert len(chosen) == 20
    assert chosen == {r["osm_id"] for r in selection.sample_capped(rows.repartition(5), 20).collect()}
    assert selection.sample_capped(rows, 100).count() == 50
    assert selection.sample_capped(spark.range(5).selectExpr("1 AS osm_id"), 3).count() == 3


def test_lookup_keeps_repeated_records_once_each(spark):
    rows = spark.createDataFrame([(2, "a"), (2, "b"), (3, "c"), (None, "d")], "osm_id long, type string")
    found = selection.lookup_buildings(rows, [" 2 ", "2", "x", None])
    assert sorted(map(tuple, found.collect())) == [(2, "a"), (2, "b")]


def test_label_names(spark, buildings):
    named = selection.normalise_labels(buildings, ModelMeta(labels={"0": "Quiet"})).orderBy("osm_id")
    assert [tuple(r)[1:] for r in named.collect()] == [
        ("0", "Quiet"), ("1", "Profile 1"), ("1", "Profile 1"), ("Unknown", "Profile Unknown")]


def test_stratified_split_keeps_shares(spark):
    rows = spark.createDataFrame([(k, "aaaaaaaaaabbbbbbbccc"[k]) for k in range(20)], "osm_id long, label string")
    test = splits.split_stratified(rows).where("split = 'test'").groupBy("label").count()
    assert dict(map(tuple, test.collect())) == {"a": 2, "b": 2, "c": 1}


def test_classes_of_one_row_are_not_trained_on(spark):
    rows = spark.createDataFrame([(k, c, 1.0, 2.0, 3) for k, c in enumerate([0, 0, 1, 1, 2, None])],
                                 "osm_id long, cluster_kmeans int, area double, pop_total double, bancos int")
    meta = ModelMeta(target="cluster_kmeans", features=["area", "pop_total", "bancos"])
    assert {r["osm_id"] for r in training.filter_trainable(rows, meta).collect()} == {0, 1, 2, 3}
    with pytest.raises(training.NotTrainableError):
        training.filter_trainable(rows.where("cluster_kmeans = 0"), meta)


def test_centre_and_neighbour_sums(spark):
    places = spark.createDataFrame([(40.0, -8.0), (42.0, -6.0), (None, 1.0), (float("nan"), 1.0)],
                                   "latitude double, longitude double")
    assert tuple(spatial.map_centre(places).first()) == (41.0, -7.0)
    values = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 6.0)], "osm_id long, pop_total double")
    edges = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, weight double")
    lags = spatial.spatial_lag(values, edges, "pop_total")
    assert sorted(map(tuple, lags.collect())) == [(1, 2.0, 5.0), (2, 4.0, 2.0), (3, 6.0, 2.0)]
