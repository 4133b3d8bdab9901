"""Feature preparation: imputation, clipping, scaling and model inputs.

Each operator fits its statistics with whole-table aggregates (a handful of
numbers come back to the driver) and then applies them as literals in one
projection, so fitting and applying never multiply the scans of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.columns import DISTANCE, ID, INDEX_INPUTS, LAT, LON, POP65, PROFILE_FEATURES
from walkscape.functions.exprs import as_number, zero_filled
from walkscape.functions.quantiles import exact_quantiles
from walkscape.functions.sqltext import num as _num
from walkscape.functions.sqltext import zero as _zero


def medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact median of each column's valid values; 0 for a column without any."""
    values, _ = exact_quantiles(df, columns, [0.5])
    return {c: (v[0] if v[0] is not None else 0.0) for c, v in zip(columns, values)}


def median_filled(c: str, m: float) -> Column:
    return F.coalesce(as_number(c), F.lit(float(m)))


def impute_zero(df: DataFrame, columns: list[str] = INDEX_INPUTS) -> DataFrame:
    """Columns as doubles with null or NaN replaced by 0."""
    return df.select(ID, *[zero_filled(c).alias(c) for c in columns])


def impute_median(df: DataFrame, columns: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Columns as doubles with null or NaN replaced by the column's exact median."""
    m = medians(df, columns)
    return df.select(ID, *[median_filled(c, m[c]).alias(c) for c in columns])


def percentile_bounds(df: DataFrame, exprs: list[Column], lo: float = 0.01, hi: float = 0.99) -> list[tuple[float, float]]:
    values, _ = exact_quantiles(df, exprs, [lo, hi])
    return [(v[0], v[1]) for v in values]


def clipped(x: Column, bounds: tuple[float | None, float | None]) -> Column:
    lo, hi = bounds
    if lo is None:
        return x
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def winsorise(df: DataFrame, columns: list[str] = INDEX_INPUTS) -> DataFrame:
    """Zero-filled columns clipped to their exact 1st and 99th percentiles."""
    xs = [zero_filled(c) for c in columns]
    bounds = percentile_bounds(df, xs)
    return df.select(ID, *[clipped(x, b).alias(c) for c, x, b in zip(columns, xs, bounds)])


def moments(df: DataFrame, exprs: list[Column]) -> list[tuple[float | None, float | None]]:
    """(mean, population deviation) of each expression, one pass."""
    aggs = []
    for i, x in enumerate(exprs):
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return [(row[f"m{i}"], row[f"s{i}"]) for i in range(len(exprs))]


def z_scored(x: Column, mean: float | None, sd: float | None) -> Column:
    """(x − mean) / sd with a zero (or undefined) deviation read as 1."""
    if mean is None:
        return F.lit(None).cast("double")
    scale = sd if sd is not None and sd != 0 and not math.isnan(sd) else 1.0
    return (x - F.lit(float(mean))) / F.lit(float(scale))


def standardise(df: DataFrame, columns: list[str] = INDEX_INPUTS) -> DataFrame:
    """Zero-filled columns as z-scores with the population deviation (0 becomes 1)."""
    xs = [zero_filled(c) for c in columns]
    ms = moments(df, xs)
    return df.select(ID, *[z_scored(x, m, s).alias(c) for c, x, (m, s) in zip(columns, xs, ms)])


def ranges(df: DataFrame, exprs: list[Column]) -> list[tuple[float | None, float | None]]:
    aggs = []
    for i, x in enumerate(exprs):
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return [(row[f"lo{i}"], row[f"hi{i}"]) for i in range(len(exprs))]


def min_max_scaled(x: Column, lo: float | None, hi: float | None) -> Column:
    """(x − min) / (max − min); a constant column gives 0."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def minmax_scale(df: DataFrame, columns: list[str] = INDEX_INPUTS) -> DataFrame:
    """Zero-filled columns scaled to [0, 1]."""
    xs = [zero_filled(c) for c in columns]
    rs = ranges(df, xs)
    return df.select(ID, *[min_max_scaled(x, lo, hi).alias(c) for c, x, (lo, hi) in zip(columns, xs, rs)])


@dataclass
class IndexInputs:
    """Fitted statistics that turn the nine index inputs into standardised Z."""

    columns: list[str]
    fill: dict[str, float]
    bounds: list[tuple[float | None, float | None]]
    means: list[float | None]
    sds: list[float | None]
    cov: list[list[float]] | None = None  # population covariance of Z

    def raw(self) -> list[Column]:
        return [F.coalesce(as_number(c), F.lit(self.fill[c])) for c in self.columns]

    def oriented(self) -> list[Column]:
        """Clipped inputs, distance negated (more distance is worse)."""
        out = []
        for c, x, b in zip(self.columns, self.raw(), self.bounds):
            v = clipped(x, b)
            out.append(-v if c == DISTANCE else v)
        return out

    def z(self) -> list[Column]:
        return [z_scored(x, m, s) for x, m, s in zip(self.oriented(), self.means, self.sds)]


def fit_index_inputs(df: DataFrame, impute: str = "zero", columns: list[str] = INDEX_INPUTS,
                     with_cov: bool = False, fill: dict[str, float] | None = None) -> IndexInputs:
    """Fit fill values, 1st/99th percentile clips and moments of the index inputs.

    ``impute`` is 'zero' or 'median' (``fill`` may carry medians already
    fitted on ``df``).  With ``with_cov`` the same moment pass also returns the
    population covariance matrix of Z (for the PCA index).
    """
    if impute == "median":
        fill = {c: fill[c] for c in columns} if fill and all(c in fill for c in columns) else medians(df, columns)
    else:
        fill = {c: 0.0 for c in columns}
    raw = [F.coalesce(as_number(c), F.lit(fill[c])) for c in columns]
    bounds = percentile_bounds(df, raw)
    fitted = IndexInputs(columns, fill, bounds, [], [])
    oriented = fitted.oriented()
    aggs = []
    p = len(columns)
    for i, x in enumerate(oriented):
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    if with_cov:
        for i in range(p):
            for j in range(i, p):
                aggs.append(F.covar_pop(oriented[i], oriented[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    fitted.means = [row[f"m{i}"] for i in range(p)]
    fitted.sds = [row[f"s{i}"] for i in range(p)]
    if with_cov:
        scale = [s if s not in (None, 0.0) and not math.isnan(s) else 1.0 for s in fitted.sds]
        cov = [[0.0] * p for _ in range(p)]
        for i in range(p):
            for j in range(i, p):
                v = row[f"c{i}_{j}"]
                v = 0.0 if v is None else v / (scale[i] * scale[j])
                cov[i][j] = cov[j][i] = v
        fitted.cov = cov
    return fitted


def regression_features(df: DataFrame, preset: str = "explanation") -> DataFrame:
    """The ten predictors of the agent regression.

    'explanation': median fill, log1p of clipped distance and 65+ residents,
    longitude/latitude in degrees.  'diagnostics': zero fill, coordinates
    projected to EPSG:3763 metres, non-finite results turned into 0.
    """
    from walkscape.functions.projection import project_columns

    base = ["centro_saude", "farmacias", "hospitais", "supermercados", "ctt", "parques_e_jardins"]
    if preset == "explanation":
        m = medians(df, base + [DISTANCE, POP65, LON, LAT])
        val = {c: median_filled(c, m[c]) for c in m}
        x, y = val[LON], val[LAT]
    elif preset == "diagnostics":
        val = {c: zero_filled(c) for c in base + [DISTANCE, POP65]}
        px, py = project_columns(F.col(LON), F.col(LAT))
        x, y = px, py
    else:
        raise ValueError(f"unknown preset {preset!r}")
    out = [val[c].alias(c) for c in base] + [
        F.log1p(F.greatest(val[DISTANCE], F.lit(0.0))).alias("distancia_media_servicos_log"),
        F.log1p(F.greatest(val[POP65], F.lit(0.0))).alias("pop_64_mais_log"),
        x.alias("coord_x"),
        y.alias("coord_y"),
    ]
    df2 = df.select(ID, *out)
    if preset == "diagnostics":
        names = base + ["distancia_media_servicos_log", "pop_64_mais_log", "coord_x", "coord_y"]
        df2 = df2.select(ID, *[finite_or_zero(F.col(c)).alias(c) for c in names])
    return df2


def finite_or_zero(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


# Reference SQL (DuckDB dialect) for the feature queries over ``buildings``.
IMPUTE_ZERO_SQL = "SELECT osm_id, " + ", ".join(f"{_zero(c)} AS {c}" for c in INDEX_INPUTS) + " FROM buildings"

IMPUTE_MEDIAN_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"coalesce(quantile_cont({_num(c)}, 0.5), 0.0) AS m_{c}" for c in PROFILE_FEATURES)
    + " FROM buildings) SELECT osm_id, " + ", ".join(f"coalesce({_num(c)}, m_{c}) AS {c}" for c in PROFILE_FEATURES)
    + " FROM buildings, m"
)

WINSORISE_SQL = (
    "WITH q AS (SELECT " + ", ".join(
        f"quantile_cont({_zero(c)}, 0.01) AS lo_{c}, quantile_cont({_zero(c)}, 0.99) AS hi_{c}" for c in INDEX_INPUTS)
    + " FROM buildings) SELECT osm_id, " + ", ".join(
        f"least(greatest({_zero(c)}, lo_{c}), hi_{c}) AS {c}" for c in INDEX_INPUTS) + " FROM buildings, q"
)

STANDARDISE_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"avg({_zero(c)}) AS m_{c}, stddev_pop({_zero(c)}) AS s_{c}" for c in INDEX_INPUTS)
    + " FROM buildings) SELECT osm_id, " + ", ".join(
        f"({_zero(c)} - m_{c}) / (CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END) AS {c}" for c in INDEX_INPUTS)
    + " FROM buildings, m"
)

MINMAX_SCALE_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"min({_zero(c)}) AS lo_{c}, max({_zero(c)}) AS hi_{c}" for c in INDEX_INPUTS)
    + " FROM buildings) SELECT osm_id, " + ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({_zero(c)} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in INDEX_INPUTS)
    + " FROM buildings, m"
)

_REG_BASE = ["centro_saude", "farmacias", "hospitais", "supermercados", "ctt", "parques_e_jardins"]
_REG_FILL = _REG_BASE + [DISTANCE, POP65, LON, LAT]

REGRESSION_FEATURES_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"coalesce(quantile_cont({_num(c)}, 0.5), 0.0) AS m_{c}" for c in _REG_FILL)
    + " FROM buildings) SELECT osm_id, " + ", ".join(f"coalesce({_num(c)}, m_{c}) AS {c}" for c in _REG_BASE)
    + f", ln(1 + greatest(coalesce({_num(DISTANCE)}, m_{DISTANCE}), 0.0)) AS distancia_media_servicos_log"
    + f", ln(1 + greatest(coalesce({_num(POP65)}, m_{POP65}), 0.0)) AS pop_64_mais_log"
    + f", coalesce({_num(LON)}, m_{LON}) AS coord_x, coalesce({_num(LAT)}, m_{LAT}) AS coord_y FROM buildings, m"
)
