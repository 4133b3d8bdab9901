"""Footprint shapes at the edge of validity, and edits merged into a table that was merged before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from walkscape.sources.ingest import merge_edits

SHELL = "(0 0, 10 0, 10 10, 0 10, 0 0)"
HOLE = "(2 2, 6 2, 6 6, 2 6, 2 2)"


def test_older_batches_leave_newer_records_alone(spark, small_dir):
    buildings = spark.read.parquet(f"{small_dir}/buildings.parquet")
    edits = spark.read.parquet(f"{small_dir}/building_edits.parquet")
    upserts = edits.where("op = 'upsert'")
    newest = upserts.groupBy("osm_id").agg(F.max("version").alias("newest"))
    older = upserts.join(newest, "osm_id").where("version < newest").drop("newest")
    assert older.count() > 0
    once = merge_edits(buildings, upserts)
    twice = merge_edits(once, older)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0
    versions = {r.osm_id: r.version for r in twice.where("version is not null").collect()}
    assert versions == {r.osm_id: r.newest for r in newest.collect()}
