"""Composite attractiveness indices and proportional agent allocation.

Z is the nine index inputs (seven service counts, 65+ residents, mean
distance), imputed, clipped to their 1st and 99th percentiles, distance
negated, z-scored with the population deviation.  Three indices combine Z:
the first principal component (sign anchored on supermarkets), the equal
mean, and the published fixed weights; each is min-max scaled to [0, 1].

Fitting is a fixed number of whole-table passes (percentiles, moments with
the 9 × 9 covariance, score range); the indices are then plain column
expressions, so scoring never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.columns import (
    AGENT_THRESHOLD, AGENTS_TOTAL, DISTANCE, FIXED_WEIGHTS, ID, INDEX_INPUTS, LOG_INDEX_WEIGHTS,
    N_SERVICES, POP65, ZONE,
)
from walkscape.functions.exprs import as_number, zero_filled
from walkscape.functions.quantiles import exact_quantile
from walkscape.functions.sqltext import num as _num
from walkscape.functions.sqltext import weighted_sum
from walkscape.functions.sqltext import zero as _zero
from walkscape.operators.clusters import principal_components
from walkscape.operators.features import IndexInputs, fit_index_inputs, min_max_scaled

FIXED_WEIGHT_SUM = sum(FIXED_WEIGHTS.values())


@dataclass
class FittedIndices:
    inputs: IndexInputs
    raw: dict[str, Column]
    ranges: dict[str, tuple[float | None, float | None]]
    loadings: list[float] | None = None
    explained: float | None = None

    def scaled(self, name: str) -> Column:
        lo, hi = self.ranges[name]
        return min_max_scaled(self.raw[name], lo, hi)


def _weighted_sum(zs: list[Column], weights: list[float]) -> Column:
    s = F.lit(0.0)
    for w, z in zip(weights, zs):
        s = s + F.lit(float(w)) * z
    return s


def fit_indices(df: DataFrame, impute: str = "zero", which: tuple[str, ...] = ("pca", "equal", "weighted"),
                fill: dict[str, float] | None = None) -> FittedIndices:
    """Fit the requested indices on ``df`` (all of its rows)."""
    inputs = fit_index_inputs(df, impute=impute, with_cov="pca" in which, fill=fill)
    zs = inputs.z()
    raw: dict[str, Column] = {}
    loadings = explained = None
    if "pca" in which:
        vals, vecs = principal_components(inputs.cov)
        v = vecs[:, 0]
        # The score correlates with Z_supermarkets with the sign of that loading.
        if v[INDEX_INPUTS.index("supermercados")] < 0:
            v = -v
        loadings = [float(x) for x in v]
        total = float(np.sum(vals))
        explained = float(vals[0] / total) if total > 0 else None
        raw["pca"] = _weighted_sum(zs, loadings)
    if "equal" in which:
        raw["equal"] = _weighted_sum(zs, [1.0 / len(zs)] * len(zs))
    if "weighted" in which:
        raw["weighted"] = _weighted_sum(zs, [FIXED_WEIGHTS[c] / FIXED_WEIGHT_SUM for c in inputs.columns])
    names = list(raw)
    aggs = []
    for k in names:
        aggs += [F.min(raw[k]).alias(f"lo_{k}"), F.max(raw[k]).alias(f"hi_{k}")]
    row = df.agg(*aggs).first()
    ranges = {k: (row[f"lo_{k}"], row[f"hi_{k}"]) for k in names}
    return FittedIndices(inputs, raw, ranges, loadings, explained)


def weighted_index_column(df: DataFrame, impute: str = "zero", fill: dict[str, float] | None = None) -> Column:
    """The fixed-weight index of ``df`` as a column expression (fitted on ``df``)."""
    return fit_indices(df, impute, ("weighted",), fill).scaled("weighted")


def index_pca(buildings: DataFrame) -> DataFrame:
    fitted = fit_indices(buildings, "zero", ("pca",))
    return buildings.select(ID, fitted.scaled("pca").alias("index_pca"))


def index_equal(buildings: DataFrame) -> DataFrame:
    fitted = fit_indices(buildings, "zero", ("equal",))
    return buildings.select(ID, fitted.scaled("equal").alias("index_equal"))


def index_weighted(buildings: DataFrame, impute: str = "zero") -> DataFrame:
    return buildings.select(ID, weighted_index_column(buildings, impute).alias("index_weighted"))


def with_indices(buildings: DataFrame) -> DataFrame:
    """Add index_pca, index_weighted and index_equal, all fitted on every row of ``buildings``."""
    fitted = fit_indices(buildings)
    return buildings.withColumns(
        {
            "index_pca": fitted.scaled("pca"),
            "index_weighted": fitted.scaled("weighted"),
            "index_equal": fitted.scaled("equal"),
        }
    )


def index_weights(buildings: DataFrame) -> DataFrame:
    """Per input: PC1 loading, its |loading| share, the fixed weight (both %), PC1's variance share."""
    fitted = fit_indices(buildings, "zero", ("pca",))
    loadings = fitted.loadings
    total_abs = sum(abs(v) for v in loadings)
    rows = []
    for c, v in zip(INDEX_INPUTS, loadings):
        share = 100.0 * abs(v) / total_abs if total_abs > 0 else 100.0 / len(INDEX_INPUTS)
        rows.append((c, v, share, 100.0 * FIXED_WEIGHTS[c] / FIXED_WEIGHT_SUM, fitted.explained))
    return buildings.sparkSession.createDataFrame(
        rows, "indicator string, loading double, pca_weight_pct double, fixed_weight_pct double, explained double"
    )


def log_index_column(df: DataFrame) -> Column:
    """ln(1 + max(Σ W2 · raw, 0)) capped at its exact 95th percentile over ``df``."""
    raw = F.lit(0.0)
    for c, w in LOG_INDEX_WEIGHTS.items():
        raw = raw + F.lit(w) * zero_filled(c)
    a = F.log1p(F.greatest(raw, F.lit(0.0)))
    cap = exact_quantile(df, a, 0.95)
    return a if cap is None else F.least(a, F.lit(cap))


def index_log(buildings: DataFrame) -> DataFrame:
    return buildings.select(ID, log_index_column(buildings).alias("index_log"))


def index_zone_ranking(buildings: DataFrame) -> DataFrame:
    """Per zone: size, mean and exact median weighted index, services, distance, 65+ total.

    The index is fitted on all rows; medians are exact without one task holding a large zone.
    """
    from walkscape.operators.grouped import grouped_medians

    scored = buildings.withColumn("_idx", weighted_index_column(buildings))
    zoned = scored.where(F.col(ZONE).isNotNull())
    stats = zoned.groupBy(F.col(ZONE).alias("zone")).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.avg("_idx").alias("mean_index"),
        F.avg(as_number(N_SERVICES)).alias("mean_services"),
        F.avg(as_number(DISTANCE)).alias("mean_distance"),
        F.coalesce(F.sum(as_number(POP65)), F.lit(0.0)).alias("pop65_total"),
    )
    med = grouped_medians(zoned.select(F.col(ZONE).alias("zone"), F.col("_idx")), "zone", "_idx", "median_index")
    return (
        stats.join(med, "zone", "left")
        .select("zone", "buildings", "mean_index", "median_index", "mean_services", "mean_distance", "pop65_total")
        .orderBy(F.col("mean_index").desc_nulls_last(), "zone")
    )


def index_comparison(buildings: DataFrame, zones: list[str] | None = None, all_rows: bool = True) -> DataFrame:
    """Per row: PCA index minus the equal and minus the weighted index (long form).

    The indices are fitted on all buildings; ``all_rows=False`` then keeps ``zones`` only (by default all named ones).
    """
    from walkscape.operators.selection import filter_zones

    scored = with_indices(buildings)
    scored = scored if all_rows else filter_zones(scored, zones)
    return scored.select(
        ID,
        F.inline(
            F.array(
                F.struct(F.lit("pca_minus_equal").alias("comparison"),
                         (F.col("index_pca") - F.col("index_equal")).alias("difference")),
                F.struct(F.lit("pca_minus_weighted").alias("comparison"),
                         (F.col("index_pca") - F.col("index_weighted")).alias("difference")),
            )
        ),
    )


def index_difference_histogram(buildings: DataFrame, zones: list[str] | None = None, bins: int = 40) -> DataFrame:
    """How far the principal-component index lies from each of the other two, in shared bins."""
    from walkscape.operators.describe import series_histogram

    differences = index_comparison(buildings, zones, all_rows=False)
    return series_histogram(differences, "comparison", "difference", ["pca_minus_equal", "pca_minus_weighted"], bins)


def index_report(buildings: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """Mean and maximum of each index in the selected zones, and its correlation with every index.

    The indices are fitted on all buildings first.  Correlations are null where an index is constant.
    """
    from walkscape.operators.selection import filter_zones

    names = ["pca", "weighted", "equal"]
    values = filter_zones(with_indices(buildings), zones)
    one = values.agg(F.count("*").alias("n"), *[
        c for a in names for c in (F.avg(f"index_{a}").alias(f"mean_{a}"), F.max(f"index_{a}").alias(f"max_{a}"),
                                   F.min(f"index_{a}").alias(f"min_{a}"))],
        *[F.corr(f"index_{a}", f"index_{b}").alias(f"{a}_{b}") for a in names for b in names])

    def varies(a: str):
        return F.col(f"max_{a}") > F.col(f"min_{a}")

    return one.select(F.inline(F.array(*[F.struct(
        F.lit(a).alias("index"), F.col("n").alias("buildings"), F.col(f"mean_{a}").alias("mean_index"),
        F.col(f"max_{a}").alias("max_index"),
        *[F.when(varies(a) & varies(b), F.col(f"{a}_{b}")).alias(f"corr_{b}") for b in names]) for a in names])))


def index_correlations(buildings: DataFrame) -> DataFrame:
    """3 × 3 Pearson matrix of the three indices (null where an index is constant)."""
    from walkscape.operators.describe import correlation_matrix

    scored = with_indices(buildings)
    return correlation_matrix(scored, ["index_pca", "index_equal", "index_weighted"])


def allocate_threshold(buildings: DataFrame, total: float = AGENTS_TOTAL, threshold: float = AGENT_THRESHOLD) -> DataFrame:
    """Share ``total`` agents among rows with 5·a ≥ threshold, in proportion to a.

    a is the median-imputed weighted index.  Fails when no row qualifies.
    """
    a = weighted_index_column(buildings, impute="median")
    scored = buildings.select(ID, a.alias("index_weighted"))
    qualifies = F.lit(5.0) * F.col("index_weighted") >= F.lit(threshold)
    row = scored.agg(F.sum(F.when(qualifies, F.col("index_weighted"))).alias("s"), F.count_if(qualifies).alias("n")).first()
    if not row["n"]:
        raise ValueError(f"no building reaches the index threshold {threshold}")
    share = F.lit(float(total)) * F.col("index_weighted") / F.lit(float(row["s"]))
    return scored.withColumn("agents", F.when(qualifies, share).otherwise(F.lit(0.0)))


def allocate_rounded(buildings: DataFrame, total: float = AGENTS_TOTAL) -> DataFrame:
    """round(total · index_log / Σ index_log), halves to even; fails unless the sum is positive."""
    scored = buildings.select(ID, log_index_column(buildings).alias("index_log"))
    s = scored.agg(F.sum("index_log").alias("s")).first()["s"]
    if s is None or not s > 0:
        raise ValueError("the log index sums to a non-positive value; nothing to allocate")
    return scored.select(ID, F.bround(F.lit(float(total)) * F.col("index_log") / F.lit(float(s)), 0).alias("agents"))


# Reference SQL (DuckDB dialect) for the index queries over ``buildings``.
def _index_ctes(impute: str) -> str:
    """CTEs ending in ``z(osm_id, designacao_simplificada, z0..z8, dup)`` with the standardised inputs."""
    cols = INDEX_INPUTS
    if impute == "median":
        med = ", ".join(f"coalesce(quantile_cont({_num(c)}, 0.5), 0.0) AS f{i}" for i, c in enumerate(cols))
        fill = f"f AS (SELECT {med} FROM buildings),"
        raw = ", ".join(f"coalesce({_num(c)}, f.f{i}) AS r{i}" for i, c in enumerate(cols))
        raw_from = "buildings, f"
    else:
        fill = ""
        raw = ", ".join(f"coalesce({_num(c)}, 0.0) AS r{i}" for i, c in enumerate(cols))
        raw_from = "buildings"
    bounds = ", ".join(
        f"quantile_cont(r{i}, 0.01) AS lo{i}, quantile_cont(r{i}, 0.99) AS hi{i}" for i in range(len(cols))
    )
    clip = ", ".join(
        ("-" if c == DISTANCE else "") + f"least(greatest(r{i}, lo{i}), hi{i}) AS k{i}" for i, c in enumerate(cols)
    )
    mom = ", ".join(f"avg(k{i}) AS m{i}, stddev_pop(k{i}) AS s{i}" for i in range(len(cols)))
    zs = ", ".join(
        f"(k{i} - m{i}) / (CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 1.0 ELSE s{i} END) AS z{i}" for i in range(len(cols))
    )
    return f"""WITH {fill}
r AS (SELECT osm_id, designacao_simplificada, numero_servicos_proximos, distancia_media_servicos,
             pop_64_mais, {raw} FROM {raw_from}),
q AS (SELECT {bounds} FROM r),
k AS (SELECT r.*, {clip} FROM r, q),
m AS (SELECT {mom} FROM k),
z AS (SELECT k.*, {zs} FROM k, m)"""


def _scaled(expr: str, name: str) -> str:
    return f"""s AS (SELECT z.*, {expr} AS raw FROM z),
e AS (SELECT s.*, CASE WHEN max(raw) OVER () = min(raw) OVER () THEN 0.0
                  ELSE (raw - min(raw) OVER ()) / (max(raw) OVER () - min(raw) OVER ()) END AS {name} FROM s)"""


def _weighted_expr() -> str:
    return weighted_sum([(FIXED_WEIGHTS[c] / FIXED_WEIGHT_SUM, f"z{i}") for i, c in enumerate(INDEX_INPUTS)])


def _equal_expr() -> str:
    return weighted_sum([(1.0 / len(INDEX_INPUTS), f"z{i}") for i in range(len(INDEX_INPUTS))])


INDEX_WEIGHTED_SQL = _index_ctes("zero") + ",\n" + _scaled(_weighted_expr(), "index_weighted") + \
    "\nSELECT osm_id, index_weighted FROM e"

INDEX_EQUAL_SQL = _index_ctes("zero") + ",\n" + _scaled(_equal_expr(), "index_equal") + \
    "\nSELECT osm_id, index_equal FROM e"

INDEX_ZONE_RANKING_SQL = _index_ctes("zero") + ",\n" + _scaled(_weighted_expr(), "idx") + f"""
SELECT designacao_simplificada AS zone, count(*) AS buildings, avg(idx) AS mean_index,
       quantile_cont(idx, 0.5) AS median_index, avg({_num('numero_servicos_proximos')}) AS mean_services,
       avg({_num('distancia_media_servicos')}) AS mean_distance,
       coalesce(sum({_num('pop_64_mais')}), 0.0) AS pop65_total
FROM e WHERE designacao_simplificada IS NOT NULL GROUP BY 1 ORDER BY mean_index DESC NULLS LAST, zone
"""

ALLOCATE_THRESHOLD_SQL = _index_ctes("median") + ",\n" + _scaled(_weighted_expr(), "index_weighted") + f"""
SELECT osm_id, index_weighted,
       CASE WHEN 5.0 * index_weighted >= {AGENT_THRESHOLD!r}
            THEN {AGENTS_TOTAL!r} * index_weighted / (SELECT sum(index_weighted) FROM e WHERE 5.0 * index_weighted >= {AGENT_THRESHOLD!r})
            ELSE 0.0 END AS agents
FROM e
"""

_LOG_RAW = weighted_sum([(w, _zero(c)) for c, w in LOG_INDEX_WEIGHTS.items()])

INDEX_LOG_SQL = f"""
WITH a AS (SELECT osm_id, ln(1 + greatest({_LOG_RAW}, 0.0)) AS a FROM buildings),
c AS (SELECT quantile_cont(a, 0.95) AS cap FROM a)
SELECT osm_id, least(a, cap) AS index_log FROM a, c
"""

ALLOCATE_ROUNDED_SQL = f"""
WITH a AS (SELECT osm_id, ln(1 + greatest({_LOG_RAW}, 0.0)) AS a FROM buildings),
c AS (SELECT quantile_cont(a, 0.95) AS cap FROM a),
l AS (SELECT osm_id, least(a, cap) AS v FROM a, c)
SELECT osm_id, round_even({AGENTS_TOTAL!r} * v / (SELECT sum(v) FROM l), 0) AS agents FROM l
"""
