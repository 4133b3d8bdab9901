"""Ingest raw building records and apply the building change feed.

``building_ingest`` makes one clean record per building: exact repeats
collapse (``distinct`` groups NaN with NaN and null with null), an id that
still carries two different records is quarantined whole, and a record with
missing or out-of-range coordinates is quarantined with its reason.  Work is
one shuffle by id (records collapse into a set per id, partly before the
shuffle); a building has a handful of records, so no id group is large.

``merge_edits`` applies the change feed as an upsert keyed by osm_id: per id
the highest version decides (``max_by`` with partial aggregation), ``delete``
removes the id, ``upsert`` replaces its rows with one record.  The result is a
function of the set of edits, so it does not depend on arrival order and
re-applying the same edits changes nothing.  ``apply_edits`` also keeps a marked
row per deleted id, for tables that take edits again and again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.columns import BUILDING_COLUMNS, ID, LAT, LON, REQUIRED_BUILDING_COLUMNS
from walkscape.functions.projection import valid_coordinates
from walkscape.session import COMPRESSION, fresh_output
from walkscape.sources.tables import conform_buildings, require_columns, table_path


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one record per kept id; rejected rows with a ``reason``."""
    require_columns(raw, REQUIRED_BUILDING_COLUMNS, "buildings")
    rest = [c for c in BUILDING_COLUMNS if c != ID]
    # One shuffle by id: the set of an id's records collapses exact repeats
    # (partially, before the shuffle); an id with two or more records conflicts.
    per_id = conform_buildings(raw).groupBy(ID).agg(F.collect_set(F.struct(*rest)).alias("_records"))
    records = per_id.select(ID, F.size("_records").alias("_n"), F.explode("_records").alias("_r")).select(
        ID, "_n", *[F.col(f"_r.{c}").alias(c) for c in rest]
    )
    lat, lon = F.col(LAT), F.col(LON)
    reason = (
        F.when(F.col("_n") > 1, F.lit("conflicting_id"))
        .when(~F.coalesce(valid_coordinates(lon, lat), F.lit(False)), F.lit("bad_coordinates"))
    )
    flagged = records.withColumn("reason", reason).drop("_n")
    clean = flagged.where(F.col("reason").isNull()).select(*BUILDING_COLUMNS)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(*BUILDING_COLUMNS, "reason")
    return clean, quarantine


def run_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean and quarantine tables in one pass; return the clean table.

    Both are partitions of one dataset under ``out_dir``:
    ``outcome=clean`` (the 23 record columns) and ``outcome=quarantine``
    (records plus ``reason``).
    """
    clean, quarantine = ingest(raw)
    flagged = (
        clean.withColumn("reason", F.lit(None).cast("string"))
        .unionByName(quarantine)
        .withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    )
    flagged.write.partitionBy("outcome").parquet(out_dir, compression=COMPRESSION)
    written = spark.read.schema(flagged.schema).parquet(out_dir)
    return written.where(F.col("outcome") == "clean").select(*BUILDING_COLUMNS)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records with their reason, as written by ``run_ingest``."""
    return spark.read.parquet(f"{out_dir}/outcome=quarantine")


def folder_key(*paths: str) -> str:
    """Short stable name for a set of input paths (keeps outputs of different inputs apart)."""
    return hashlib.sha1("|".join(paths).encode()).hexdigest()[:12]


def ingested_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean building table of ``folder``, ingested into the output root."""
    raw = spark.read.parquet(table_path(folder, "buildings"))
    return run_ingest(spark, raw, fresh_output(spark, "building_ingest"))


EDIT_META = ["version", "changed_at"]


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per osm_id the highest-version edit: osm_id, op, record columns, version, changed_at."""
    fields = ["op", *[c for c in BUILDING_COLUMNS if c != ID], *EDIT_META]
    cols = [F.col(c) if c in edits.columns else F.lit(None).alias(c) for c in fields]
    return (
        edits.groupBy(ID)
        .agg(F.max_by(F.struct(*cols), F.col("version")).alias("e"))
        .select(ID, "e.*")
    )


def apply_edits(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Building records with each id's latest edit applied, deleted buildings as marked rows.

    Returns the record columns, ``version`` and ``changed_at`` of the deciding edit
    (null for untouched records) and ``deleted``.  ``records`` may be such a table
    itself: only edits of a higher version than an id already has change anything,
    so edits may come late, again and in any order.
    """
    stamps = {"version": "int", "changed_at": "timestamp", "deleted": "boolean"}
    known = {c: (F.col(c) if c in records.columns else F.lit(None)).cast(t) for c, t in stamps.items()}
    known["deleted"] = F.coalesce(known["deleted"], F.lit(False))
    base = conform_buildings(records.withColumns(known), keep=tuple(stamps)).distinct()
    latest = latest_edits(edits).withColumn("deleted", F.col("op") == "delete")
    if "version" in records.columns:
        merged = base.where("version is not null").select(ID, F.col("version").alias("merged_version"))
        latest = latest.join(merged, ID, "left").where("merged_version is null or version > merged_version").drop("merged_version")
    untouched = base.join(latest.select(ID), ID, "left_anti")
    return untouched.unionByName(latest.select(*[F.col(c).cast(t).alias(c) for c, t in untouched.dtypes]))


def merge_edits(buildings: DataFrame, edits: DataFrame) -> DataFrame:
    """Current building table: distinct base rows with each id's latest edit applied.

    ``buildings`` may itself be a merged table.  A deletion leaves no row in it, so
    an upsert older than the deletion must not be merged later without it; tables
    that go on taking edits are kept with ``apply_edits``.
    """
    return apply_edits(buildings, edits).where("not deleted").drop("deleted")


def merged_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current building table of ``folder`` and return it."""
    buildings = spark.read.parquet(table_path(folder, "buildings"))
    edits = spark.read.parquet(table_path(folder, "building_edits"))
    out = fresh_output(spark, "current_buildings")
    merge_edits(buildings, edits).write.parquet(out)
    return spark.read.parquet(out)
