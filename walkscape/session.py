"""Session helpers: the shared checkpoint folder and output locations."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: For large tables that stay on disk: they take less of it than with Spark's usual codec.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, S3, a shared mount).
    It is read from the session; callers that run without a cluster setting
    (tests, notebooks) set it before calling the library.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for exports: ``spark.walkscape.output.dir`` if set, else under the checkpoint root."""
    configured = spark.conf.get("spark.walkscape.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/walkscape-exports"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used between rounds of iterative jobs so that a lost executor only
    recomputes the current round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return the written table.

    The lineage ends there: a lost executor re-reads files instead of repeating
    the work, and several readers share one computation.  What was shuffled for the
    table is not needed again, so Spark frees it at once: a job of many steps needs
    the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Tables written here free their shuffle files as soon as they are complete."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def balance(df: DataFrame) -> DataFrame:
    """Deal rows out evenly over ``spark.sql.shuffle.partitions`` tasks ahead of costly work on each row."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fresh_output(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's output, so that tables returned earlier stay readable."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
