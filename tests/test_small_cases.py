"""Hand-computed cases for the feature, index, coverage, cluster and metric operators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from walkscape.functions.exprs import zero_filled
from walkscape.functions.quantiles import exact_quantiles, order_statistics
from walkscape.functions import ranks
from walkscape.operators import clusters, coverage, features, grouped, indices, stored_models
from walkscape.operators.splits import split_random, stratified_quotas
from walkscape.sources.model_meta import ModelMeta, parse_document


def test_zero_and_median_fill(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), ("10",), ("bad",), (None,)], "x string")
    x = F.col("x").try_cast("double")
    zero = [r[0] for r in df.select(zero_filled(x)).collect()]
    assert zero == [1.0, 2.0, 3.0, 10.0, 0.0, 0.0]
    (med,), _ = exact_quantiles(df, [x], [0.5])
    assert med == [2.5]


def test_winsorise_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    (b,), _ = exact_quantiles(df, ["x"], [0.01, 0.99])
    assert b[0] == pytest.approx(1.03) and b[1] == pytest.approx(9.79)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(4)], "osm_id long, centro_saude double")
    z = features.standardise(df, ["centro_saude"]).collect()
    m = features.minmax_scale(df, ["centro_saude"]).collect()
    assert all(r.centro_saude == 0.0 for r in z) and all(r.centro_saude == 0.0 for r in m)


def test_exact_quantiles_match_numpy_with_narrowing(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 2.0)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(float("nan"),), (None,)], "x double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    for limit in (10**7, 100):
        (got,), (n,) = exact_quantiles(df, ["x"], probs, band_limit=limit)
        assert n == len(vals)
        assert np.allclose(got, np.quantile(vals, probs), rtol=0, atol=1e-12)
    stats = order_statistics(df, ["x"], [[0, len(vals) - 1]], band_limit=50)
    assert stats[0][0] == vals.min() and stats[0][len(vals) - 1] == vals.max()


def test_grouped_medians_hot_group(spark, monkeypatch):
    rows = [("hot", float(i)) for i in range(1001)] + [("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for rows_per_task in (10**6, 100):
        monkeypatch.setattr(ranks, "RANGE_ROWS", rows_per_task)
        got = {r.g: r.median for r in grouped.grouped_medians(df, "g", "v").collect()}
        assert got == {"hot": 500.0, "a": 1.5, "b": 3.0}


def test_allocate_threshold_example(spark):
    df = spark.createDataFrame([(1, 0.2), (2, 0.6), (3, 1.0)], "osm_id long, a double")
    q = F.lit(5.0) * F.col("a") >= 2.6
    s = df.agg(F.sum(F.when(q, F.col("a")))).first()[0]
    got = [r[0] for r in df.select(F.when(q, 22000 * F.col("a") / s).otherwise(0.0)).orderBy("osm_id").collect()]
    assert got == pytest.approx([0.0, 8250.0, 13750.0])


def test_service_gap_example(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 2.0), (2, 1.0, 6.0), (3, None, 1.0), (4, float("nan"), 1.0)],
        "osm_id long, centro_saude double, pop_64_mais double",
    )
    for c in ["farmacias", "hospitais", "supermercados", "bancos", "ctt", "parques_e_jardins"]:
        df = df.withColumn(c, F.lit(1))
    row = coverage.service_gaps(df).where("service = 'Health centres'").first()
    assert row.buildings_without == 3 and row.buildings_without_pct == 75.0
    assert row.pop65_without == 4.0 and row.pop65_without_pct == pytest.approx(40.0)


def test_priority_example(spark):
    df = spark.createDataFrame([(i, 4, 100.0 * i) for i in range(1, 6)],
                               "osm_id long, numero_categorias_proximas int, distancia_media_servicos double")
    rows = coverage.priority_flags(df).collect()
    assert rows[0].threshold == 400.0
    assert [r.priority for r in rows] == [False, False, False, False, True]


def test_cluster_agreement_examples(spark):
    def agreement(pairs):
        df = spark.createDataFrame(pairs, "cluster_kmeans int, cluster_gmm int").withColumn("cluster_agglo", F.lit(0))
        rows = clusters.cluster_agreement(df).collect()
        return {(r.labeling_a, r.labeling_b): r.agreement for r in rows}[("cluster_kmeans", "cluster_gmm")]

    assert agreement([(0, 1), (0, 1), (1, 0), (1, 1)]) == 0.75
    assert agreement([(0, 1), (1, 2), (2, 0)]) == pytest.approx(1 / 3)


def test_crosstab_margins(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (None, 1)], "cluster_kmeans int, cluster_gmm int")
    got = {(r.a_label, r.b_label): r["count"] for r in clusters.cluster_crosstab(df).collect()}
    assert got == {("0", "0"): 0, ("0", "1"): 2, ("0", "All"): 2, ("1", "0"): 1, ("1", "1"): 0,
                   ("1", "All"): 1, ("All", "0"): 1, ("All", "1"): 2, ("All", "All"): 3}


def test_index_pca_anchor_sign(spark, mid_dir):
    from walkscape.sources.tables import read_buildings

    b = read_buildings(spark, mid_dir)
    fitted = indices.fit_indices(b, "zero", ("pca",))
    assert fitted.loadings[3] >= 0  # supermarkets
    rows = indices.index_pca(b).agg(F.min("index_pca"), F.max("index_pca")).first()
    assert rows[0] == 0.0 and rows[1] == pytest.approx(1.0)


def test_classification_metrics_example(spark):
    conf = spark.createDataFrame([("m", 0, 0, 3), ("m", 1, 0, 1)], "model_name string, label int, prediction int, n long")
    r = stored_models.metrics_from_confusion(conf).first()
    assert r.accuracy == 0.75 and r.balanced_accuracy == 0.5
    assert r.precision == pytest.approx(0.5625) and r.recall == 0.75 and r.f1 == pytest.approx(9 / 14)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0)], "observed double, prediction double")
    r = stored_models.regression_metrics(df).first()
    assert r.r2 == pytest.approx(0.0, abs=1e-12) and r.rmse == pytest.approx(math.sqrt(2 / 3))
    assert r.mae == pytest.approx(2 / 3) and r.bias == pytest.approx(2 / 3)


def test_split_random_exact_and_stable(spark, mid_dir):
    from walkscape.sources.tables import read_buildings

    b = read_buildings(spark, mid_dir)
    n = b.count()
    a = split_random(b, 0.2, 42)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts["test"] == math.ceil(0.2 * n)
    again = split_random(b.repartition(5), 0.2, 42)
    key = ["osm_id", "type", "area", "latitude"]
    left = sorted(tuple(r) for r in a.where("split = 'test'").select(*key).collect())
    right = sorted(tuple(r) for r in again.where("split = 'test'").select(*key).collect())
    assert left == right


def test_stratified_quotas():
    assert stratified_quotas({"a": 10, "b": 7, "c": 3}, 0.25) == {"a": 2, "b": 2, "c": 1}
    q = stratified_quotas({"0": 5, "1": 5}, 0.25)
    assert q == {"0": 2, "1": 1}


def test_model_meta_parsing():
    assert parse_document("[1, 2]")["valid"] is False
    assert parse_document('{"target": "x", "features": "all"')["valid"] is False
    d = parse_document('{"target": "t", "features": ["a", 1], "class_labels": {" 0.0 ": "A ", "1": "B"}}')
    assert d["features"] == ["a", "1"] and d["label_keys"] == ["0.0", "1"] and d["label_names"] == ["A ", "B"]
    assert ModelMeta(labels={"1": "B"}).name_of("2") == "Profile 2"


def test_project_labelled(spark):
    from walkscape.operators.selection import project_labelled

    df = spark.createDataFrame([(1, "Z", 2.0, "x")], "osm_id long, designacao_simplificada string, pop_64_mais double, extra_col string")
    out = project_labelled(df, None, {"osm_id": "OSM ID", "extra_col": "Extra"})
    assert out.columns == ["OSM ID", "Extra"] and [tuple(r) for r in out.collect()] == [(1, "x")]


def test_scan_fails_listing_missing_columns(spark, tmp_path):
    from walkscape.sources.tables import MissingColumnsError, read_buildings

    df = spark.createDataFrame([(1, "x")], "osm_id long, type string")
    df.write.parquet(str(tmp_path / "buildings.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        read_buildings(spark, str(tmp_path))
    assert err.value.missing == sorted(err.value.missing) and "area" in err.value.missing
    assert "numero_categorias_proximas" not in err.value.missing


def _rank_window(sorted_vals, v):
    """0-based ranks the value v occupies in the sorted values."""
    lo = int(np.searchsorted(sorted_vals, v, side="left"))
    hi = int(np.searchsorted(sorted_vals, v, side="right")) - 1
    return lo, hi
