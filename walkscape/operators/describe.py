"""Descriptive statistics of the building table.

Each operator is one or two whole-table aggregation passes; results with one
row per column are built inside Spark with ``inline`` over an array of
structs, so nothing but fitted scalars passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.columns import CORRELATION_COLUMNS, DESCRIBED_COLUMNS, DISTANCE, N_SERVICES, PROFILE_FEATURES, ZONE
from walkscape.functions.exprs import as_number
from walkscape.functions.quantiles import exact_quantiles
from walkscape.functions.sqltext import num as _num

BOX_COLUMNS = ["area"] + PROFILE_FEATURES


def dataset_summary(buildings: DataFrame, index: str = "weighted") -> DataFrame:
    """Rows, columns, zones, mean services and distance, mean and maximum of an index.

    ``index`` is ``weighted``, ``equal`` or ``pca``.
    """
    from walkscape.operators.indices import with_indices

    idx = F.col(f"index_{index}")
    return with_indices(buildings).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(buildings.columns)).cast("int").alias("columns"),
        F.count_distinct(F.col(ZONE)).alias("zones"),
        F.avg(as_number(N_SERVICES)).alias("mean_services"),
        F.avg(as_number(DISTANCE)).alias("mean_distance"),
        F.avg(idx).alias("index_mean"),
        F.max(idx).alias("index_max"),
    )


def _column_rows(buildings: DataFrame, columns: list[str], quartiles: list[list], rounded: bool) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        x = as_number(c)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
    wide = buildings.agg(*aggs)

    def r(col):
        return F.bround(col, 3) if rounded else col

    structs = []
    for i, c in enumerate(columns):
        q = [F.lit(v).cast("double") for v in quartiles[i]]
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("count"),
                r(F.col(f"mean{i}")).alias("mean"),
                r(F.col(f"sd{i}")).alias("std"),
                r(F.col(f"min{i}")).alias("min"),
                r(q[0]).alias("q25"),
                r(q[1]).alias("median"),
                r(q[2]).alias("q75"),
                r(F.col(f"max{i}")).alias("max"),
            )
        )
    return wide.select(F.inline(F.array(*structs)))


def describe_numeric(buildings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles, max; 3 decimals, halves to even."""
    columns = [c for c in (columns or DESCRIBED_COLUMNS) if c in buildings.columns]
    values, _ = exact_quantiles(buildings, columns, [0.25, 0.5, 0.75])
    return _column_rows(buildings, columns, values, rounded=True)


def describe_numeric_approx(buildings: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Like ``describe_numeric`` in one pass, with approximate quartiles (rank error ≤ n / accuracy)."""
    columns = [c for c in (columns or DESCRIBED_COLUMNS) if c in buildings.columns]
    aggs = []
    for i, c in enumerate(columns):
        x = as_number(c)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = buildings.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*structs)))


def zone_mean(buildings: DataFrame, variable: str = DISTANCE) -> DataFrame:
    """Mean of one variable per non-null zone (missing skipped), ascending."""
    return (
        buildings.where(F.col(ZONE).isNotNull())
        .groupBy(F.col(ZONE).alias("zone"))
        .agg(F.avg(as_number(variable)).alias("mean"))
        .orderBy(F.col("mean").asc_nulls_last(), F.col("zone"))
    )


def histogram_bin(x, lo: float, width: float, bins: int):
    """Bin index of x for equal-width bins from lo; the maximum lands in the last bin."""
    b = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    b = F.when(x < F.lit(lo) + b.cast("double") * F.lit(width), b - 1).when(
        x >= F.lit(lo) + (b + 1).cast("double") * F.lit(width), b + 1
    ).otherwise(b)
    return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))


def histogram(buildings: DataFrame, column: str = DISTANCE, bins: int = 40) -> DataFrame:
    """Equal-width histogram, empty bins included; a constant column gives one bin."""
    values = buildings.select(F.lit(column).alias("series"), as_number(column).alias("value"))
    return series_histogram(values, "series", "value", [column], bins).drop("series")


def series_histogram(values: DataFrame, series: str, value: str, names: list[str], bins: int = 40) -> DataFrame:
    """One equal-width histogram for each of the named series, all with the same bins.

    Bins span the values of all series; empty ones are included.  If all values
    are equal there is one bin, and without values no row.
    """
    spark, x = values.sparkSession, F.col(value)
    kept = values.where(x.isNotNull() & F.col(series).isin(names))
    lo, hi = kept.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return spark.createDataFrame([], f"`{series}` string, bin int, lower double, upper double, count long")
    n_bins, width = (1, 0.0) if lo == hi else (bins, (hi - lo) / bins)
    place = F.lit(0) if lo == hi else histogram_bin(x, lo, width, bins)
    counts = kept.groupBy(series, place.alias("bin")).count()
    edges = spark.range(n_bins).select(
        F.explode(F.array(*map(F.lit, names))).alias(series),
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1).cast("double") * F.lit(width)).alias("upper"),
    )
    return (
        edges.join(counts, [series, "bin"], "left")
        .select(series, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
        .orderBy(series, "bin")
    )


def box_summary(buildings: DataFrame, columns: list[str] = BOX_COLUMNS) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts."""
    values, _ = exact_quantiles(buildings, columns, [0.25, 0.5, 0.75])
    aggs = []
    structs = []
    for i, c in enumerate(columns):
        q1, med, q3 = values[i]
        x = as_number(c)
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).cast("long").alias(f"o{i}")]
            iqr = None
        else:
            iqr = q3 - q1
            lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
            aggs += [
                F.min(F.when(x >= F.lit(lo_f), x)).alias(f"lw{i}"),
                F.max(F.when(x <= F.lit(hi_f), x)).alias(f"uw{i}"),
                F.count_if((x < F.lit(lo_f)) | (x > F.lit(hi_f))).alias(f"o{i}"),
            ]
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(med).cast("double").alias("median"),
                F.lit(q3).cast("double").alias("q3"),
                F.col(f"lw{i}").alias("lower_whisker"),
                F.col(f"uw{i}").alias("upper_whisker"),
                F.col(f"o{i}").cast("long").alias("outliers"),
            )
        )
    return buildings.agg(*aggs).select(F.inline(F.array(*structs)))


def _co_moments(batches, p: int):
    """One row per pair of columns: counts, means and centred products of all batches of a task."""
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    total = np.zeros((len(pairs), 6))  # n, mean x, mean y, sxx, syy, sxy
    for batch in batches:
        values = batch.to_numpy(float)
        present = ~np.isnan(values)
        for row, (i, j) in zip(total, pairs, strict=True):
            both = values[present[:, i] & present[:, j]][:, [i, j]]
            if not len(both):
                continue
            # Measured from the first row, a constant column is exactly zero.
            part = both - both[0]
            mean = part.mean(axis=0)
            part -= mean
            n, new, apart = row[0], len(both), both[0] + mean - row[1:3] if row[0] else np.zeros(2)
            row[1:3] = row[1:3] + apart * new / (n + new) if n else both[0] + mean
            weight = n * new / (n + new)
            row[0] += new
            row[3:5] += (part**2).sum(axis=0) + weight * apart**2
            row[5] += part[:, 0] @ part[:, 1] + weight * apart[0] * apart[1]
    out = pd.DataFrame(total, columns=["n", "mx", "my", "sxx", "syy", "sxy"])
    yield out.assign(i=[i for i, _ in pairs], j=[j for _, j in pairs])[out["n"] > 0]


def correlation_matrix(buildings: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair, each over the rows where both are present.

    Each task sums up its rows as one centred product per pair of columns;
    these few rows are then merged.  r is null when fewer than two rows qualify
    or a side is constant over them.
    """
    p = len(columns)
    numbers = buildings.select(*[as_number(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = numbers.mapInPandas(lambda batches: _co_moments(batches, p),
                                "n double, mx double, my double, sxx double, syy double, sxy double, i int, j int")
    pair = Window.partitionBy("i", "j")  # a row per task
    # Distances from the least mean are exactly zero where all tasks agree.
    apart = parts.withColumns({c: F.col(c) - F.min(c).over(pair) for c in ("mx", "my")})
    apart = apart.withColumns({f"d{c}": F.col(f"m{c}") - F.sum(F.col("n") * F.col(f"m{c}")).over(pair) / F.sum("n").over(pair)
                               for c in ("x", "y")})
    moments = apart.groupBy("i", "j").agg(F.sum("n").alias("n"), *[
        F.sum(F.col(f"s{a}{b}") + F.col("n") * F.col(f"d{a}") * F.col(f"d{b}")).alias(f"s{a}{b}") for a, b in ("xx", "yy", "xy")])
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    )
    every = column_pairs(buildings, p).join(moments.select("i", "j", F.when(valid, r).alias("r")), ["i", "j"], "left")
    both = every.unionByName(every.where("i <> j").select(F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    names = F.array(*[F.lit(c) for c in columns])
    return both.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"), "r")


def column_pairs(df: DataFrame, p: int) -> DataFrame:
    """All pairs of column numbers ``i`` and ``j`` with ``i`` up to ``j``."""
    first = df.sparkSession.range(p).select(F.col("id").cast("int").alias("i"))
    return first.select("i", F.explode(F.sequence("i", F.lit(p - 1))).alias("j"))


# Reference SQL (DuckDB dialect) for the descriptive queries over ``buildings``.

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({_num(c)}) AS count, round_even(avg({_num(c)}), 3) AS mean,
       round_even(stddev_samp({_num(c)}), 3) AS std, round_even(min({_num(c)}), 3) AS min,
       round_even(quantile_cont({_num(c)}, 0.25), 3) AS q25, round_even(quantile_cont({_num(c)}, 0.5), 3) AS median,
       round_even(quantile_cont({_num(c)}, 0.75), 3) AS q75, round_even(max({_num(c)}), 3) AS max FROM buildings"""
    for c in DESCRIBED_COLUMNS
)

ZONE_MEAN_SQL = f"""
SELECT designacao_simplificada AS zone, avg({_num('distancia_media_servicos')}) AS mean
FROM buildings WHERE designacao_simplificada IS NOT NULL GROUP BY 1 ORDER BY mean ASC NULLS LAST, zone
"""

BOX_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", q1, med AS median, q3,
       (SELECT min({_num(c)}) FROM buildings WHERE {_num(c)} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max({_num(c)}) FROM buildings WHERE {_num(c)} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM buildings WHERE {_num(c)} < q1 - 1.5 * (q3 - q1) OR {_num(c)} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({_num(c)}, 0.25) AS q1, quantile_cont({_num(c)}, 0.5) AS med,
             quantile_cont({_num(c)}, 0.75) AS q3 FROM buildings) q"""
    for c in BOX_COLUMNS
)

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count({_num(b)}, {_num(a)}) >= 2 AND regr_sxx({_num(b)}, {_num(a)}) > 0
                 AND regr_syy({_num(b)}, {_num(a)}) > 0
            THEN {'1.0' if a == b else f'regr_sxy({_num(b)}, {_num(a)}) / sqrt(regr_sxx({_num(b)}, {_num(a)}) * regr_syy({_num(b)}, {_num(a)}))'}
       END AS r FROM buildings"""
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_num('distancia_media_servicos')} AS x FROM buildings WHERE {_num('distancia_media_servicos')} IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40.0 AS w FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0
                  ELSE least(greatest(CAST(floor((x - r.lo) / r.w) AS INT)
                       - CASE WHEN x < r.lo + floor((x - r.lo) / r.w) * r.w THEN 1 ELSE 0 END
                       + CASE WHEN x >= r.lo + (floor((x - r.lo) / r.w) + 1) * r.w THEN 1 ELSE 0 END, 0), 39) END AS bin
      FROM v, r),
e AS (SELECT CAST(i AS INT) AS bin, r.lo + i * r.w AS lower, r.lo + (i + 1) * r.w AS upper
      FROM r, range(0, (SELECT CASE WHEN hi = lo THEN 1 ELSE 40 END FROM r)) t(i))
SELECT e.bin, e.lower, e.upper, CAST(count(b.bin) AS BIGINT) AS count
FROM e LEFT JOIN b ON b.bin = e.bin GROUP BY e.bin, e.lower, e.upper ORDER BY e.bin
"""
