"""Exact order statistics and percentiles over very large tables.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer and merges the buffers in a single task, which does not survive
billions of distinct doubles.  ``exact_quantiles`` instead:

1. counts the valid values of every column and, in the same pass, takes
   ``percentile_approx`` bounds around each wanted rank (the approximation has
   a guaranteed rank error of ``n / accuracy``);
2. if a column has more than ``band_limit`` values, counts the values below
   and inside each bracketing band, checks that the band really holds the
   wanted ranks (widening it otherwise) and narrows again while a band is
   still too large;
3. in the last pass, counts the distinct values inside each band
   (``groupBy(band, value).count()``), runs a cumulative count per band in a
   window partitioned by band, and picks the wanted ranks.

Small columns skip step 2 and use the whole column as their band, so a small
table costs two passes.  Only a handful of numbers per column reach the driver.
Percentiles interpolate linearly between the order statistics at
``floor(q·(n−1))`` and ``ceil(q·(n−1))`` (0-based), as NumPy's default does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkscape.functions.exprs import as_number

DEFAULT_BAND_LIMIT = 2_000_000
DEFAULT_ACCURACY = 10_000


@dataclass
class _Band:
    key: int
    column: int
    lo: float | None  # inclusive lower bound, None = unbounded
    hi: float | None  # inclusive upper bound, None = unbounded
    below: int  # valid values of the column strictly below lo
    size: int  # valid values inside [lo, hi]
    ranks: list[int] = field(default_factory=list)  # absolute 0-based ranks held
    final: bool = False  # no further narrowing possible or useful


def _in_band(x: Column, lo: float | None, hi: float | None) -> Column:
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return cond


def order_statistics(
    df: DataFrame,
    columns: list[str | Column],
    ranks: list[list[int]],
    counts: list[int] | None = None,
    band_limit: int = DEFAULT_BAND_LIMIT,
    accuracy: int = DEFAULT_ACCURACY,
) -> list[dict[int, float]]:
    """Exact values at the given 0-based ranks of each column's sorted valid values.

    ``columns`` are read with NaN as missing; nulls are skipped.  ``ranks[i]``
    lists the ranks wanted for column i.  Returns one ``{rank: value}`` dict
    per column.
    """
    xs = [as_number(c) for c in columns]
    if counts is None:
        row = df.agg(*[F.count(x).alias(f"n{i}") for i, x in enumerate(xs)]).first()
        counts = [int(row[f"n{i}"]) for i in range(len(xs))]
    bands: list[_Band] = []
    for i, n in enumerate(counts):
        want = sorted({r for r in ranks[i] if 0 <= r < n})
        if want:
            bands.append(_Band(len(bands), i, None, None, 0, n, want))
    bands = _narrow(df, xs, bands, band_limit, accuracy)
    return _finish(df, xs, bands, len(columns))


def _narrow(df, xs, bands, band_limit, accuracy):
    """Shrink every band above ``band_limit`` values with approximate bounds."""
    eps = 1.0 / accuracy
    slack = 3.0
    while any(b.size > band_limit and not b.final for b in bands):
        big = [b for b in bands if b.size > band_limit and not b.final]
        # Approximate bounds around each wanted rank, inside its band.
        aggs = []
        probes = []
        for b in big:
            x = xs[b.column]
            inside = F.when(_in_band(x, b.lo, b.hi), x)
            for r in b.ranks:
                p = (r - b.below) / b.size
                lo_p = max(0.0, p - slack * eps)
                hi_p = min(1.0, p + slack * eps + 1.0 / b.size)
                aggs.append(F.percentile_approx(inside, [lo_p, hi_p], accuracy).alias(f"a{len(probes)}"))
                probes.append((b, r))
        row = df.agg(*aggs).first()
        candidates = []
        for j, (b, r) in enumerate(probes):
            lo, hi = row[f"a{j}"]
            candidates.append((b, r, float(lo), float(hi)))
        # Exact counts below and inside each candidate band.
        aggs = []
        for j, (b, r, lo, hi) in enumerate(candidates):
            x = xs[b.column]
            aggs.append(F.count_if(_in_band(x, b.lo, b.hi) & (x < F.lit(lo))).alias(f"b{j}"))
            aggs.append(F.count_if(_in_band(x, lo, hi)).alias(f"s{j}"))
        row = df.agg(*aggs).first()
        replaced: dict[int, list[_Band]] = {}
        for j, (b, r, lo, hi) in enumerate(candidates):
            below = b.below + int(row[f"b{j}"])
            size = int(row[f"s{j}"])
            if below <= r < below + size:
                # A single repeated value, or a band that no longer shrinks, is final.
                final = lo == hi or size * 2 > b.size
                replaced.setdefault(b.key, []).append(_Band(-1, b.column, lo, hi, below, size, [r], final))
            else:
                # The bound missed (cannot happen within the documented error);
                # keep the parent band and retry with a wider margin.
                replaced.setdefault(b.key, []).append(_Band(-1, b.column, b.lo, b.hi, b.below, b.size, [r]))
                slack *= 4
        new_bands = [b for b in bands if b.size <= band_limit or b.final]
        for parts in replaced.values():
            new_bands.extend(_merge(parts))
        bands = [
            _Band(k, b.column, b.lo, b.hi, b.below, b.size, b.ranks, b.final) for k, b in enumerate(new_bands)
        ]
    return bands


def _merge(parts: list[_Band]) -> list[_Band]:
    """Merge bands of one column that hold the same interval."""
    out: dict[tuple, _Band] = {}
    for p in parts:
        k = (p.lo, p.hi)
        if k in out:
            out[k].ranks = sorted(set(out[k].ranks) | set(p.ranks))
            out[k].final = out[k].final and p.final
        else:
            out[k] = p
    return list(out.values())


def _finish(df, xs, bands, n_columns):
    result: list[dict[int, float]] = [dict() for _ in range(n_columns)]
    # A band bounded by one value needs no further pass.
    for b in bands:
        if b.lo is not None and b.lo == b.hi:
            for r in b.ranks:
                result[b.column][r] = float(b.lo)
    bands = [b for b in bands if not (b.lo is not None and b.lo == b.hi)]
    if not bands:
        return result
    spark = df.sparkSession
    members = [
        F.when(_in_band(xs[b.column], b.lo, b.hi), F.struct(F.lit(b.key).alias("band"), xs[b.column].alias("x")))
        for b in bands
    ]
    counted = (
        df.select(F.explode(F.array(*members)).alias("m"))
        .where(F.col("m").isNotNull())
        .select("m.band", "m.x")
        .groupBy("band", "x")
        .count()
    )
    w = Window.partitionBy("band").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("upto", F.sum("count").over(w))
    wanted = spark.createDataFrame(
        [(b.key, r - b.below, r) for b in bands for r in b.ranks], "band int, local long, rank long"
    )
    picked = (
        cum.join(F.broadcast(wanted), "band")
        .where((F.col("upto") - F.col("count") <= F.col("local")) & (F.col("local") < F.col("upto")))
        .select("band", "rank", "x")
        .collect()
    )
    by_key = {b.key: b for b in bands}
    for row in picked:
        result[by_key[row["band"]].column][int(row["rank"])] = float(row["x"])
    return result


def exact_quantiles(
    df: DataFrame,
    columns: list[str | Column],
    probs: list[float] | list[list[float]],
    band_limit: int = DEFAULT_BAND_LIMIT,
    accuracy: int = DEFAULT_ACCURACY,
) -> tuple[list[list[float | None]], list[int]]:
    """Linear-interpolation percentiles of each column over its valid values.

    ``probs`` is one list shared by all columns or one list per column.
    Returns ``(values, counts)``: ``values[i][j]`` is column i's percentile at
    ``probs[i][j]`` (None when the column has no valid value) and
    ``counts[i]`` the number of valid values.
    """
    per_col = probs if probs and isinstance(probs[0], (list, tuple)) else [list(probs)] * len(columns)
    xs = [as_number(c) for c in columns]
    row = df.agg(*[F.count(x).alias(f"n{i}") for i, x in enumerate(xs)]).first()
    counts = [int(row[f"n{i}"]) for i in range(len(xs))]
    ranks = []
    for i, n in enumerate(counts):
        rs = set()
        for q in per_col[i]:
            if n > 0:
                pos = q * (n - 1)
                rs.add(int(math.floor(pos)))
                rs.add(int(math.ceil(pos)))
        ranks.append(sorted(rs))
    stats = order_statistics(df, columns, ranks, counts, band_limit, accuracy)
    values: list[list[float | None]] = []
    for i, n in enumerate(counts):
        out = []
        for q in per_col[i]:
            if n == 0:
                out.append(None)
                continue
            pos = q * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            a, b = stats[i][lo], stats[i][hi]
            out.append(a + (b - a) * (pos - lo))
        values.append(out)
    return values, counts


def exact_quantile(df: DataFrame, column: str | Column, q: float, **kw) -> float | None:
    """One linear-interpolation percentile of one column."""
    values, _ = exact_quantiles(df, [column], [q], **kw)
    return values[0][0]


def approx_quantiles(
    df: DataFrame, columns: list[str | Column], probs: list[float], accuracy: int = DEFAULT_ACCURACY
) -> list[list[float | None]]:
    """Approximate percentiles (rank error at most n / accuracy), one pass."""
    xs = [as_number(c) for c in columns]
    row = df.agg(*[F.percentile_approx(x, list(probs), accuracy).alias(f"a{i}") for i, x in enumerate(xs)]).first()
    return [[None] * len(probs) if row[f"a{i}"] is None else [float(v) for v in row[f"a{i}"]] for i in range(len(xs))]
