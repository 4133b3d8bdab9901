"""Exact medians per group, however large a group is.

All values are ranked by group and value in sorted ranges.  A group's middle
ranks follow from its first rank and its size, so two rows per group are looked
up by rank, and no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.functions.exprs import as_number
from walkscape.functions.ranks import with_ranks


def grouped_medians(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """One row per group with at least one valid value: group, exact median (mean of middle two)."""
    valid = df.select(F.col(group).alias("_g"), as_number(value).alias("_x")).where("_x is not null")
    # Equal values may take each other's ranks; the row number only keeps them from ending up in one range.
    ranked = with_ranks(valid.withColumn("_row", F.monotonically_increasing_id()), F.col("_g"), F.col("_x"), F.col("_row"))
    groups = ranked.groupBy("_g").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    middle = F.array(F.expr("first + (n - 1) div 2"), F.expr("first + n div 2"))
    wanted = groups.select(F.col("_g").alias(group), F.explode(middle).alias("rank"))
    return wanted.join(ranked.select("rank", "_x"), "rank").groupBy(group).agg(F.avg("_x").alias(out))
