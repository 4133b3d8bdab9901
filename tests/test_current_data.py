"""Results follow the tables as they are now, and don't depend on how rows are dealt out."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from walkscape.operators import indices, splits, training
from walkscape.plans import jobs
from walkscape.sources.tables import read_buildings


def test_a_replaced_table_is_read_anew(spark, small_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(small_dir, "buildings.parquet"))
    path = str(tmp_path / "buildings.parquet")
    rows.limit(30).write.parquet(path)
    assert jobs.select_numeric(spark, str(tmp_path)).count() == 30
    shutil.rmtree(path)  # made above
    rows.limit(50).write.parquet(path)
    assert jobs.select_numeric(spark, str(tmp_path)).count() == 50


def test_only_needed_columns_are_scanned(spark, small_dir):
    plan = jobs.service_gaps(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "centro_saude" in plan and "geometry_wkt" not in plan


def test_boosted_split_is_the_random_split(spark, small_dir):
    rows = read_buildings(spark, small_dir)
    want = {r.osm_id for r in splits.split_random(rows).where("split = 'test'").collect()}
    _, scored = training.fit_boosted(rows.repartition(5), max_iter=1)
    assert {r.osm_id for r in scored.where("split = 'test'").collect()} == want


def test_ingest_keeps_earlier_results_readable(spark, small_dir):
    from walkscape.sources.ingest import ingested_buildings

    first = ingested_buildings(spark, small_dir)
    n = first.count()
    assert ingested_buildings(spark, small_dir).count() == n and first.agg(F.sum("osm_id")).first()[0] > 0


def test_a_rewritten_feed_is_applied(spark, small_dir, tmp_path):
    for name in ("buildings", "building_edits"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        (rows if name == "buildings" else rows.limit(40)).toPandas().to_parquet(
            tmp_path / f"{name}.parquet", coerce_timestamps="us")
    before = jobs.building_edits_stream(spark, str(tmp_path)).where("version is not null").count()
    spark.read.parquet(os.path.join(small_dir, "building_edits.parquet")).toPandas().to_parquet(
        tmp_path / "building_edits.parquet", coerce_timestamps="us")
    streamed = jobs.building_edits_stream(spark, str(tmp_path)).where("version is not null").count()
    merged = jobs.building_edits_merge(spark, str(tmp_path)).where("version is not null").count()
    assert before < streamed == merged


def test_text_targets_and_aliases(spark, small_dir):
    from walkscape.operators.selection import conform_schema

    rows = spark.read.parquet(os.path.join(small_dir, "buildings.parquet")).limit(3)
    rows = rows.drop("cluster_kmeans", "cluster_gmm", "cluster_agglo").withColumns(
        {"coord_x": F.lit(7.5), "profile": F.lit("quiet")})
    assert {(r.x, r.target) for r in conform_schema(rows).collect()} == {(7.5, "quiet")}


def test_index_report_is_symmetric(spark, small_dir):
    rows = {r["index"]: r for r in indices.index_report(read_buildings(spark, small_dir)).collect()}
    assert rows["pca"].corr_pca == pytest.approx(1) and rows["pca"].corr_equal == pytest.approx(rows["equal"].corr_pca)
