"""Ranks of all rows of a table, without a window over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.session import settle

#: Rows that one task sorts, unless that would take more than ``MOST_RANGES`` tasks.
RANGE_ROWS = 100_000
MOST_RANGES = 4096


def with_ranks(df: DataFrame, *order: Column, name: str = "rank", rows: int | None = None) -> DataFrame:
    """Add ``name``: each row's place, from 0, when all rows are sorted by ``order``.

    Rows are dealt into sorted ranges.  A row's rank is its place in its range
    plus the number of rows in the ranges before it.  Only those few sums are
    collected.  ``order`` should tell all rows apart; rows that tie get different
    ranks in no fixed order.  ``rows`` is their number, if it is known.
    """
    ranges = min(MOST_RANGES, (df.count() if rows is None else rows) // RANGE_ROWS + 1)
    dealt = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # The id holds the number of the range above bit 33, and the place in the range below.
    placed = settle(dealt.withColumn("_place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.shiftright("_place", 33).alias("range")).count().orderBy("range").collect()
    before, starts = 0, [0] * ranges
    for row in sizes:
        starts[row["range"]] = before
        before += row["count"]
    start = F.array(*map(F.lit, starts))[F.shiftright("_place", 33).cast("int")]
    return placed.withColumn(name, (start + F.col("_place").bitwiseAND((1 << 33) - 1)).cast("long")).drop("_place")
