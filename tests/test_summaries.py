"""Headline figures, indices and their comparison against pandas; correlations that are merged from tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from walkscape.operators import describe, indices
from walkscape.sources.tables import read_buildings


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return read_buildings(spark, small_dir)


def scaled(v):
    return (v - v.min()) / (v.max() - v.min())


def test_summary_of_each_index(rows):
    got, scored = rows.toPandas(), indices.with_indices(rows).toPandas()
    for name in ("weighted", "equal", "pca"):
        row = describe.dataset_summary(rows, name).first()
        assert (row.rows, row["columns"], row.zones) == (len(got), 23, got["designacao_simplificada"].nunique())
        assert row.index_mean == pytest.approx(scored[f"index_{name}"].mean()) and row.index_max == pytest.approx(1.0)
        assert row.mean_distance == pytest.approx(got["distancia_media_servicos"].mean())


def test_difference_histograms(rows):
    scored = indices.with_indices(rows).toPandas()
    kept = scored[scored["designacao_simplificada"].notna()]
    got = indices.index_difference_histogram(rows).toPandas()
    both = {f"pca_minus_{o}": kept["index_pca"] - kept[f"index_{o}"] for o in ("equal", "weighted")}
    every = pd.concat(both.values())
    for name, values in both.items():
        series = got[got["comparison"] == name].sort_values("bin")
        assert series["bin"].tolist() == list(range(40))
        assert series["count"].tolist() == np.histogram(values, 40, (every.min(), every.max()))[0].tolist()
    assert indices.index_difference_histogram(rows, []).count() == 0
    assert sorted(indices.index_comparison(rows).toPandas()["difference"]) == pytest.approx(
        sorted(pd.concat([scored["index_pca"] - scored[f"index_{o}"] for o in ("equal", "weighted")])))


def test_correlations_merge_over_tasks(spark):
    rng = np.random.default_rng(0)
    table = pd.DataFrame({"a": 1e9 + rng.normal(size=500), "b": rng.normal(size=500), "c": 0.1, "d": np.nan})
    table["b"] += table["a"] - 1e9
    table.loc[rng.random(500) < 0.3, "b"] = np.nan
    table.loc[7, "d"] = 1.0
    found = describe.correlation_matrix(spark.createDataFrame(table).repartition(7), list(table)).toPandas()
    assert len(found) == 16
    r = found.set_index(["col_a", "col_b"])["r"]
    assert r["a", "b"] == r["b", "a"] == pytest.approx(table["a"].corr(table["b"]), abs=1e-6)
    assert r["a", "a"] == r["b", "b"] == 1.0 and r[[("c", "c"), ("a", "c"), ("d", "d"), ("a", "d")]].isna().all()


def test_large_classes_are_drawn_from(spark):
    from walkscape.operators.splits import at_most_per_class

    rows = spark.range(1000).selectExpr("id", "if(id < 900, 'large', 'small') as label").repartition(5)
    kept = [at_most_per_class(rows.repartition(n), "label", 150, 1, ["id"]).toPandas() for n in (2, 7)]
    assert kept[0]["label"].value_counts().to_dict() == {"large": 150, "small": 100}
    assert set(kept[0]["id"]) == set(kept[1]["id"]) and 300 < kept[0]["id"][kept[0]["label"] == "large"].mean() < 600


def test_missing_optional_column_is_null(rows):
    from walkscape.operators.selection import conform_schema

    whole, without = conform_schema(rows), conform_schema(rows.drop("numero_categorias_proximas"))
    assert sorted(whole.dtypes) == sorted(without.dtypes)
    assert without.where("n_categories is not null").count() == 0
