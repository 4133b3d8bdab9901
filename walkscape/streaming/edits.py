"""Keep the current building table up to date from a stream of edits.

The table is divided into buckets by ``osm_id``.  Each micro-batch of the edit
feed reads the buckets that its edits fall into, applies them by version and
writes those buckets anew; all others stay as they are.  Deleted buildings remain
as marked rows with their version, so a late older edit can't bring them back.

Every write goes to a folder of its own.  Once it is complete, a log entry per
bucket says which folder now holds it.  A micro-batch that is replayed after a
failure starts from the buckets as they were before it, so no edit is lost or
applied twice, and tables returned earlier stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkscape.columns import ID
from walkscape.session import checkpoint_root
from walkscape.sources.ingest import apply_edits

LOG = "bucket int, buckets int, epoch long, folder string"


def stream_root(spark: SparkSession) -> str:
    """Stable folder for stream state: the configured checkpoint folder, not a per-run subfolder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    return root.rsplit("/", 1)[0]


def _single_file(spark: SparkSession, path: str) -> bool:
    """Whether the feed is one Parquet file rather than a folder that new files land in."""
    return [f.rstrip("/").rsplit("/", 1)[-1] for f in spark.read.parquet(path).inputFiles()] == [path.rsplit("/", 1)[-1]]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob on its folder that fits it alone."""
    return path[:-1] + "[" + path[-1] + "]" if _single_file(spark, path) else path


def feed_version(spark: SparkSession, path: str) -> str:
    """Tells a rewritten single-file feed from the old one.

    The stream source remembers files by name, so a file that was written anew
    needs a new stream, which reads it from the start; versions make that safe.
    A folder keeps its stream, as new edits come in new files.
    """
    if not _single_file(spark, path):
        return ""
    found = spark.read.parquet(path).select("_metadata.file_modification_time", "_metadata.file_size").first()
    return str(found)


def _bucket(buckets: int):
    """The bucket of an id; ``repartition(buckets, ID)`` puts each bucket into one task."""
    return F.pmod(F.hash(ID), F.lit(buckets))


class BuildingTable:
    """The buckets of a building table below ``folder`` and the log of their versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{folder}/log")

    def _places(self, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket, as it is now or was before an epoch."""
        log = self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
        if before is not None:
            log = log.where(F.col("epoch") < before)
        return dict(log.groupBy("bucket").agg(F.max_by("folder", F.struct("epoch", "folder"))).collect())

    def buckets(self) -> int | None:
        """Into how many buckets the table was divided when it was made; None if it isn't there yet."""
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log").agg(F.max("buckets")).first()[0]

    def write(self, records: DataFrame, buckets: int, epoch: int) -> None:
        """Write whole buckets and then log them."""
        name = uuid.uuid4().hex
        path = f"{self.folder}/records/{name}"
        records.repartition(buckets, ID).withColumn("bucket", _bucket(buckets)).write.partitionBy("bucket").parquet(path)
        schema = T.StructType([*records.schema.fields, T.StructField("bucket", T.IntegerType())])
        written = self.spark.read.schema(schema).parquet(path).select("bucket").distinct()
        entries = written.select("bucket", F.lit(buckets).alias("buckets"), F.lit(epoch).cast("long").alias("epoch"),
                                 F.lit(name).alias("folder"))
        # One file, so that all of a batch's buckets change together.
        entries.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def read(self, schema: T.StructType, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The records of all buckets, or of some, deleted ones included."""
        paths = [f"{self.folder}/records/{name}/bucket={bucket}" for bucket, name in sorted(self._places(before).items())
                 if only is None or bucket in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def _record_schema(spark: SparkSession, buildings: DataFrame, edit_schema: T.StructType) -> T.StructType:
    return apply_edits(buildings, spark.createDataFrame([], edit_schema)).schema


def start_edit_stream(spark: SparkSession, buildings: DataFrame, edits_path: str, state_dir: str, schema=None,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream that applies edits from ``edits_path`` to ``buildings``.

    ``state_dir`` holds the stream checkpoint and the current table; reuse it to
    resume.  ``buildings`` is copied into the table when that is made, in as many
    buckets as ``spark.sql.shuffle.partitions`` then says, and not read later.
    Returns the StreamingQuery.
    """
    if schema is None:
        schema = spark.read.parquet(edits_path).schema
    records = _record_schema(spark, buildings, schema)
    table = BuildingTable(spark, f"{state_dir}/current")
    buckets = table.buckets()
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table.write(apply_edits(buildings, spark.createDataFrame([], schema)), buckets, -1)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.where(F.col(ID).isNotNull()).persist()
        touched = {r[0] for r in batch.select(_bucket(buckets)).distinct().collect()}
        if touched:
            table.write(apply_edits(table.read(records, epoch, touched), batch), buckets, epoch)
        batch.unpersist()

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(stream_path(spark, edits_path)).writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, buildings: DataFrame, state_dir: str, edit_schema) -> DataFrame:
    """The buildings as they are after all edits applied so far; ``buildings`` only gives the columns' types."""
    records = BuildingTable(spark, f"{state_dir}/current").read(_record_schema(spark, buildings, edit_schema))
    return records.where("not deleted").drop("deleted")


def run_edit_stream(spark: SparkSession, buildings: DataFrame, edits_path: str, state_dir: str) -> DataFrame:
    """Process every available edit (resuming from ``state_dir``) and return the current table."""
    schema = spark.read.parquet(edits_path).schema
    start_edit_stream(spark, buildings, edits_path, state_dir, schema).awaitTermination()
    return current_table(spark, buildings, state_dir, schema)
