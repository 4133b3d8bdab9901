"""Helpers shared by the corpus operators: settled tables and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.session import FREE_SHUFFLES, settle

__all__ = ["FREE_SHUFFLES", "ascii_lower", "components", "file_system", "settle", "text_function"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def file_system(uri: str):
    """The file system of a path or URI, and the path on it, for reading and writing files in tasks."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    return (LocalFileSystem(), uri) if uri.startswith("/") else FileSystem.from_uri(uri)


def text_function(returns: str) -> Callable:
    """Make a plain Python function usable on columns of whole texts.

    Spark hands such functions 100 rows at a time.  An Arrow batch would hold
    10,000 texts of any length, several times over, in every worker.
    """
    return F.udf(returnType=returns, useArrow=False)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with integer nodes.

    ``edges`` has the columns ``a`` and ``b``.  Returns ``node`` and ``root``,
    the smallest node that can be reached, for every node that has an edge to
    another one.

    Edges alternate between two rewrites until nothing changes: every node
    links its larger neighbours to its smallest neighbour, then links its
    smaller neighbours to the smallest of them.  The edge list never grows, and
    the number of passes is logarithmic in practice.  A node with very many
    neighbours is pre-aggregated before the shuffle; its joins meet one row.
    """
    pairs = settle(_facing(edges.where("a <> b")))
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = wide.distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = (wide.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .union(least.select("u", F.col("m").alias("v"))))
        pairs = settle(near.distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root")).union(
                pairs.select("v", "v").distinct()).groupBy("node").agg(F.min("root").alias("root"))
        seen = now


def _facing(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
