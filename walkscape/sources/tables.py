"""Readers for the building tables, with the schema checks the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.columns import BUILDING_COLUMNS, OPTIONAL_BUILDING_COLUMNS, REQUIRED_BUILDING_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; lists them sorted."""

    def __init__(self, table: str, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"{table} lacks required columns: {', '.join(self.missing)}")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def require_columns(df: DataFrame, required: list[str], table: str = "table") -> DataFrame:
    """Fail, naming the missing columns in sorted order, unless all exist."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def scan_validated(spark: SparkSession, path: str, required: list[str], table: str = "table") -> DataFrame:
    """Read a Parquet table and check its required columns (schema only, no data scan)."""
    return require_columns(spark.read.parquet(path), required, table)


def read_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw building records, projected to the 23 record columns.

    A missing optional column (service categories) is added as NULL so that
    every downstream operator sees one schema.
    """
    df = scan_validated(spark, table_path(folder, "buildings"), REQUIRED_BUILDING_COLUMNS, "buildings")
    return conform_buildings(df)


def conform_buildings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The record columns, absent optional ones as NULL, and the columns named in ``keep``."""
    from pyspark.sql import functions as F

    for c in OPTIONAL_BUILDING_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("int"))
    return df.select(*BUILDING_COLUMNS, *keep)


def read_building_edits(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, "building_edits"))
    return require_columns(df, ["osm_id", "version", "op", "changed_at", "received_at"], "building_edits")


def read_model_meta(spark: SparkSession, folder: str) -> DataFrame:
    return scan_validated(spark, table_path(folder, "model_meta"), ["model_name", "meta_json"], "model_meta")


def read_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    required = ["model_name", "tree_id", "node_id", "feature", "threshold", "left_child",
                "right_child", "gain", "cover", "leaf_value", "class_probs", "tree_weight", "base_score"]
    return scan_validated(spark, table_path(folder, "tree_nodes"), required, "tree_nodes")


def table_version(spark: SparkSession, *paths: str) -> str:
    """Tells the present files of some tables from any earlier ones, by their names, sizes and times."""
    versions = []
    for path in paths:
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = spark.read.parquet(path).select(F.xxhash64(file).alias("f")).distinct()
        versions.append(files.agg(F.count("*"), F.sum(F.col("f").cast("decimal(38,0)"))).first())
    return str([tuple(map(str, v)) for v in versions])
