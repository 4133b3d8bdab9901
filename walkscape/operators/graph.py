"""A neighbour graph stored by tile: values travel to their tiles, edges stay.

The graph is a table bucketed by tile, one row per point with the list of its
neighbours.  A statistic of any variable sends each tile the values of its own
points and of the few neighbours outside it.  So several variables, and all
permutations of them, share one stored graph whose edges are never shuffled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.operators.neighbours import neighbour_offsets
from walkscape.session import COMPRESSION, freed_shuffles, fresh_output, settle


@dataclass
class NeighbourGraph:
    """Where a stored graph lies, and its numbers of points in a tile and of neighbours."""

    spark: SparkSession
    table: str
    #: All points: ``id``, ``rank``, ``x`` and ``y``.
    places: DataFrame
    #: Points outside a tile that are neighbours of points inside it: ``tile`` and ``rank``.
    halo: DataFrame
    tile_points: int
    k: int

    @property
    def stored(self) -> DataFrame:
        """One row per point: ``tile``, ``id``, ``rank`` and ``dst_rank_offsets``, the neighbours' ranks less its own."""
        return self.spark.table(self.table)

    def sent(self, placed: DataFrame) -> DataFrame:
        """Rows of points, told by their rank ``place``, for every tile (``to``) that holds them or a neighbour of them."""
        own = placed.withColumn("to", F.expr(f"cast(place div {self.tile_points} as int)"))
        return own.unionByName(self.halo.join(placed, F.col("rank") == F.col("place")).drop("rank").withColumnRenamed("tile", "to"))

    @property
    def nodes(self) -> DataFrame:
        """One row per point: ``tile``, ``id``, ``rank``, and the lists ``dst``, ``dst_rank`` and ``distance``."""
        k = self.k

        def named(nodes: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
            sent = sent.sort_values("place")
            place, ids, x, y = (sent[c].to_numpy() for c in ("place", "id", "x", "y"))
            dst_rank = neighbour_ranks(nodes, k)
            own, near = np.searchsorted(place, nodes["rank"].to_numpy())[:, None], np.searchsorted(place, dst_rank)
            distance = np.sqrt((x[own] - x[near]) ** 2 + (y[own] - y[near]) ** 2)
            return nodes[["tile", "id", "rank"]].assign(dst=list(ids[near]), dst_rank=list(dst_rank), distance=list(distance))

        sent = self.sent(self.places.withColumnRenamed("rank", "place"))
        return self.stored.groupBy("tile").cogroup(sent.groupBy("to")).applyInPandas(
            named, "tile int, id long, rank long, dst array<long>, dst_rank array<long>, distance array<double>")

    def edges(self) -> DataFrame:
        """One row per edge: ``src``, ``dst``, ``distance`` and ``weight``."""
        each = self.nodes.select(F.col("id").alias("src"), F.explode(F.arrays_zip("dst", "distance")).alias("e"))
        return each.select("src", "e.dst", "e.distance", F.lit(1.0 / self.k).alias("weight"))


def neighbour_ranks(nodes: pd.DataFrame, k: int) -> np.ndarray:
    """The ranks of the ``k`` neighbours of each of some stored points."""
    return np.concatenate([*nodes["dst_rank_offsets"], np.zeros(0, np.int64)]).reshape(-1, k).astype(np.int64) + nodes["rank"].to_numpy()[:, None]


def build_graph(points: DataFrame, k: int) -> NeighbourGraph:
    """Find the ``k`` nearest neighbours of all points (``id``, ``x``, ``y``) and store them by tile."""
    spark = points.sparkSession
    found, places, size = neighbour_offsets(points, k)
    name, buckets = f"neighbour_graph_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    with freed_shuffles(spark):
        found.write.bucketBy(buckets, "tile").option("compression", COMPRESSION).option("path", fresh_output(spark, "neighbour_graph")).saveAsTable(name)
    each = spark.table(name).select("tile", "rank", F.explode("dst_rank_offsets").alias("offset"))
    reached = each.where(f"(rank + offset) div {size} <> tile").select("tile", F.expr("rank + offset").alias("rank")).distinct()
    return NeighbourGraph(spark, name, places, settle(reached), size, k)


def lags(values: DataFrame, graph: NeighbourGraph | DataFrame, width: int = 1) -> DataFrame:
    """Add ``lag``: for each of ``values``, the weighted sum of the neighbours' values.

    ``values`` has ``id`` and ``v``, an array of ``width`` numbers.  ``graph`` is
    a stored graph, or a table of edges with ``src``, ``dst`` and ``weight``;
    points without edges get zeros.
    """
    if isinstance(graph, DataFrame):
        far = graph.join(values.select(F.col("id").alias("dst"), "v"), "dst").groupBy(F.col("src").alias("id")).agg(
            F.array(*[F.sum(F.col("weight") * F.col("v")[i]) for i in range(width)]).alias("lag"))
        return values.join(far, "id", "left").withColumn("lag", F.coalesce("lag", F.array(*[F.lit(0.0)] * width)))
    k = graph.k
    placed = values.join(graph.places.select("id", F.col("rank").alias("place")), "id").select("place", "v")

    def sums(nodes: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or sent.empty:
            return pd.DataFrame({"id": [], "v": [], "lag": []})
        sent = sent.sort_values("place")
        ranks, v = sent["place"].to_numpy(), np.stack(sent["v"].to_numpy())
        near = np.searchsorted(ranks, neighbour_ranks(nodes, k))
        own = v[np.searchsorted(ranks, nodes["rank"].to_numpy())]
        lag = np.stack([one[near].sum(axis=1) / k for one in np.ascontiguousarray(v.T)], axis=1)
        return pd.DataFrame({"id": nodes["id"].to_numpy(), "v": list(own), "lag": list(lag)})

    return graph.stored.groupBy("tile").cogroup(graph.sent(placed).groupBy("to")).applyInPandas(
        sums, "id long, v array<double>, lag array<double>")
