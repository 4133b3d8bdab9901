"""Learned checks of the trained models, and exact round trips of the written outputs."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from walkscape.plans import jobs


def _accuracy(df, split="test"):
    r = df.where(F.col("split") == split).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
    return r[0]


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tree_and_forest_reproduce_labels(spark, mid, monkeypatch):
    tree = jobs.fit_tree(spark, mid)
    forest = jobs.fit_forest(spark, mid)
    t_acc, f_acc = _accuracy(tree), _accuracy(forest)
    assert t_acc >= 0.6 and f_acc >= 0.6 and f_acc >= t_acc - 0.05
    conf = tree.agg(F.min("confidence"), F.max("confidence")).first()
    assert conf[0] > 0 and conf[1] <= 1
    n = tree.count()
    assert tree.where("split = 'test'").count() == math.ceil(0.25 * n)
    # All buildings are scored with the forest saved above; none is trained anew.
    monkeypatch.setattr(jobs, "_fit_classifier", None)
    scored = jobs.score_classifier(spark, mid)
    buildings = spark.read.parquet(os.path.join(mid, "buildings.parquet"))
    assert scored.count() == buildings.count()
    low, high = scored.agg(F.min("confidence"), F.max("confidence")).first()
    assert 0.25 <= low <= high <= 1 and scored.where("class_name is null").count() == 0
    once = buildings.groupBy("osm_id").agg(F.count("*").alias("n"), F.first("cluster_kmeans").alias("k")).where("n = 1 and k is not null")
    assert scored.join(once, "osm_id").agg(F.avg((F.col("prediction") == F.col("k").cast("string")).cast("int"))).first()[0] >= 0.6


def test_boosted_regressor_learns_allocation(spark, mid):
    scored = jobs.fit_boosted(spark, mid)
    test = scored.where("split = 'test'")
    r = test.agg(F.avg("agents").alias("m")).first()
    sse = test.agg(F.sum((F.col("agents") - F.col("prediction")) ** 2)).first()[0]
    sst = test.agg(F.sum((F.col("agents") - F.lit(r["m"])) ** 2)).first()[0]
    assert 1 - sse / sst >= 0.5


def test_geojson_features_parse_and_match_footprints(spark, mid):
    from walkscape.operators.footprints import clean_footprints, footprint_features
    from walkscape.sources.tables import read_buildings

    b = read_buildings(spark, mid)
    feats = footprint_features(b).collect()
    kept = clean_footprints(b).where("status != 'rejected'").count()
    assert len(feats) == kept
    for r in feats[:200]:
        doc = json.loads(r.feature)
        assert doc["type"] == "Feature" and doc["properties"]["osm_id"] == r.osm_id
        assert doc["geometry"]["type"] in ("Polygon", "MultiPolygon")
        assert set(doc["properties"]) == {"osm_id", "designacao_simplificada", "numero_servicos_proximos",
                                          "distancia_media_servicos"}
