"""Walking-access coverage: which services are out of reach, for whom, and where.

A building has access to a service when its count of that service within a
1.5 km walk, read with null or NaN as 0, is above 0.  Every table-wide result
is one aggregation pass (map-side partial aggregates, one tiny final task);
per-zone results shuffle one partial row per zone and partition, so a zone
holding a large share of the buildings costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.columns import (
    DISTANCE, ID, N_CATEGORIES, POP65, SERVICE_COLUMNS, SERVICES, ZONE,
)
from walkscape.functions.exprs import has_access, pct, zero_filled
from walkscape.functions.quantiles import approx_quantiles, exact_quantile
from walkscape.functions.sqltext import zero as _zero


def access_flags(buildings: DataFrame) -> DataFrame:
    """Per building row: 1/0 walking access to each of the seven services."""
    return buildings.select(
        ID, *[has_access(c).cast("int").alias(short) for c, _, short in SERVICES]
    )


def coverage_all(buildings: DataFrame, services: list[str] | None = None) -> DataFrame:
    """Per building row: true when every listed service is in reach (empty list: true)."""
    services = SERVICE_COLUMNS if services is None else services
    covered = F.lit(True)
    for c in services:
        covered = covered & has_access(c)
    return buildings.select(ID, covered.alias("covered"))


def coverage_summary(buildings: DataFrame, service: str = "centro_saude") -> DataFrame:
    """Buildings and 65+ residents with and without access to one service."""
    pop = zero_filled(POP65)
    acc = has_access(service)
    agg = buildings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(acc).alias("with_access"),
        F.sum(pop).alias("pop_all"),
        F.sum(F.when(acc, pop).otherwise(0.0)).alias("pop65_covered"),
    )
    rows = F.col("rows")
    return agg.select(
        F.lit(service).alias("service"),
        F.col("with_access"),
        (rows - F.col("with_access")).alias("without_access"),
        pct(F.col("with_access"), rows).alias("with_pct"),
        pct(rows - F.col("with_access"), rows).alias("without_pct"),
        F.coalesce(F.col("pop65_covered"), F.lit(0.0)).alias("pop65_covered"),
        pct(F.col("pop65_covered"), F.col("pop_all")).alias("pop65_covered_pct"),
    )


def _gap_aggregates() -> list:
    """Aggregates shared by the table-wide and per-zone gap tables."""
    pop = zero_filled(POP65)
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(pop).alias("pop_all")]
    for i, (c, _, _) in enumerate(SERVICES):
        lacking = ~has_access(c)
        aggs.append(F.count_if(lacking).alias(f"without_{i}"))
        aggs.append(F.sum(F.when(lacking, pop).otherwise(0.0)).alias(f"pop_without_{i}"))
    return aggs


def _gap_rows(keys: list[str]) -> list:
    """Turn the wide aggregate into one row per service (in Spark, via inline)."""
    rows = F.col("rows")
    structs = []
    for i, (_, label, _) in enumerate(SERVICES):
        without = F.col(f"without_{i}")
        pop_without = F.coalesce(F.col(f"pop_without_{i}"), F.lit(0.0))
        structs.append(
            F.struct(
                F.lit(i).alias("service_order"),
                F.lit(label).alias("service"),
                without.alias("buildings_without"),
                pct(without, rows).alias("buildings_without_pct"),
                pop_without.alias("pop65_without"),
                pct(pop_without, F.col("pop_all")).alias("pop65_without_pct"),
            )
        )
    return [*keys, F.inline(F.array(*structs))]


def service_gaps(buildings: DataFrame) -> DataFrame:
    """Per service: buildings and 65+ residents without walking access, totals and %.

    Seven rows, by building share descending (service order breaks ties).
    """
    wide = buildings.agg(*_gap_aggregates())
    return (
        wide.select(*_gap_rows([]))
        .orderBy(F.col("buildings_without_pct").desc_nulls_last(), "service_order")
        .select("service", "buildings_without", "buildings_without_pct", "pop65_without", "pop65_without_pct")
    )


def zone_service_gaps(buildings: DataFrame) -> DataFrame:
    """Per zone and service: % of buildings and 65+ residents without access."""
    wide = buildings.where(F.col(ZONE).isNotNull()).groupBy(F.col(ZONE).alias("zone")).agg(*_gap_aggregates())
    return wide.select(*_gap_rows(["zone"])).select(
        "zone", "service", "buildings_without_pct", "pop65_without"
    )


def zone_gap_matrix(buildings: DataFrame) -> DataFrame:
    """Zone × service matrix of the % of buildings without access."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~has_access(c)).alias(short) for c, _, short in SERVICES
    ]
    wide = buildings.where(F.col(ZONE).isNotNull()).groupBy(F.col(ZONE).alias("zone")).agg(*aggs)
    return wide.select("zone", *[pct(F.col(short), F.col("rows")).alias(short) for _, _, short in SERVICES])


def zone_gap_ranking(buildings: DataFrame, service: str = "centro_saude") -> DataFrame:
    """Zones from smallest to largest share of buildings lacking one service.

    Zones are ranked in sorted ranges, so no task needs all of them.
    """
    from walkscape.functions.ranks import with_ranks

    per_zone = (
        buildings.where(F.col(ZONE).isNotNull())
        .groupBy(F.col(ZONE).alias("zone"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~has_access(service)).alias("without"))
        .select("zone", pct(F.col("without"), F.col("rows")).alias("gap_pct"))
    )
    ranked = with_ranks(per_zone, F.col("gap_pct").asc_nulls_last(), F.col("zone"))
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def service_diversity(buildings: DataFrame, use_stored: bool = True) -> DataFrame:
    """Service kinds in reach: the stored category count, or the positive counts (0–7)."""
    if use_stored and N_CATEGORIES in buildings.columns:
        cats = F.coalesce(F.col(N_CATEGORIES).cast("int"), F.lit(0))
    else:
        cats = sum((has_access(c).cast("int") for c in SERVICE_COLUMNS), F.lit(0))
    return buildings.select(ID, cats.alias("categories"))


def _priority_inputs(buildings: DataFrame) -> DataFrame:
    return buildings.withColumns(
        {
            "_categories": F.coalesce(F.col(N_CATEGORIES).cast("int"), F.lit(0)),
            "_distance": zero_filled(DISTANCE),
        }
    )


def priority_threshold(buildings: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> float | None:
    """75th percentile of the zero-filled mean service distance over all rows.

    Exact (linear interpolation) by default; ``approximate`` uses one
    ``percentile_approx`` pass with rank error at most n / accuracy.
    """
    dist = zero_filled(DISTANCE)
    if approximate:
        # Aim percentile_approx at the order statistic nearest 0.75·(n − 1):
        # it returns the value of 0-based rank ceil(p·n) − 1 (± n / accuracy).
        n = buildings.count()
        if n == 0:
            return None
        target = round(0.75 * (n - 1))
        return approx_quantiles(buildings, [dist], [min(1.0, (target + 0.5) / n)], accuracy)[0][0]
    return exact_quantile(buildings, dist, 0.75)


def priority_flags(buildings: DataFrame, threshold: float | None = None) -> DataFrame:
    """Flag rows with fewer than 5 service kinds and distance above the upper quartile."""
    if threshold is None:
        threshold = priority_threshold(buildings)
    t = F.lit(threshold).cast("double")
    df = _priority_inputs(buildings)
    return df.select(
        ID,
        F.col("_categories").alias("categories"),
        F.col("_distance").alias("distance"),
        t.alias("threshold"),
        F.coalesce((F.col("_categories") < 5) & (F.col("_distance") > t), F.lit(False)).alias("priority"),
    )


def priority_flags_approx(buildings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Priority flags against an approximate upper-quartile threshold (one pass)."""
    t = priority_threshold(buildings, approximate=True, accuracy=accuracy)
    return priority_flags(buildings, t).select(ID, "priority", "threshold")


def priority_summary(buildings: DataFrame) -> DataFrame:
    """Priority buildings, their share, their 65+ residents and the threshold."""
    pop = zero_filled(POP65)
    df = _priority_inputs(buildings)
    t = priority_threshold(buildings)
    prio = F.coalesce((F.col("_categories") < 5) & (F.col("_distance") > F.lit(t)), F.lit(False))
    return df.agg(
        F.count_if(prio).alias("priority_buildings"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(prio, pop).otherwise(0.0)).alias("pop65"),
    ).select(
        "priority_buildings",
        pct(F.col("priority_buildings"), F.col("rows")).alias("share_pct"),
        F.coalesce(F.col("pop65"), F.lit(0.0)).alias("pop65"),
        F.lit(t).cast("double").alias("threshold"),
    )


def priority_by_zone(buildings: DataFrame) -> DataFrame:
    """Per zone: buildings, priority buildings and %, and 65+ residents of all its buildings.

    The threshold is fitted once on the whole table, then rows are grouped.
    """
    t = priority_threshold(buildings)
    df = _priority_inputs(buildings)
    prio = F.coalesce((F.col("_categories") < 5) & (F.col("_distance") > F.lit(t)), F.lit(False))
    return (
        df.where(F.col(ZONE).isNotNull())
        .groupBy(F.col(ZONE).alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("buildings"),
            F.count_if(prio).alias("priority"),
            F.sum(zero_filled(POP65)).alias("pop65_all"),
        )
        .select(
            "zone", "buildings", "priority",
            pct(F.col("priority"), F.col("buildings")).alias("priority_pct"),
            "pop65_all",
        )
    )


# Reference SQL (DuckDB dialect) stating what the coverage queries return, over
# the raw ``buildings`` table.  Used by the tests as an independent check.

_GAP_UNION = "\n UNION ALL ".join(
    f"SELECT {i} AS o, '{label}' AS service, count_if(NOT {_zero(c)} > 0) AS w, "
    f"sum(CASE WHEN NOT {_zero(c)} > 0 THEN {_zero('pop_64_mais')} ELSE 0 END) AS pw, "
    f"count(*) AS n, sum({_zero('pop_64_mais')}) AS p FROM buildings"
    for i, (c, label, _) in enumerate(SERVICES)
)

SERVICE_GAPS_SQL = f"""
SELECT service, CAST(w AS BIGINT) AS buildings_without,
       CASE WHEN n > 0 THEN 100.0 * w / n END AS buildings_without_pct,
       CAST(coalesce(pw, 0) AS DOUBLE) AS pop65_without,
       CASE WHEN p > 0 THEN 100.0 * coalesce(pw, 0) / p END AS pop65_without_pct
FROM ({_GAP_UNION}) g
ORDER BY buildings_without_pct DESC NULLS LAST, o
"""

ACCESS_FLAGS_SQL = "SELECT osm_id, " + ", ".join(
    f"CAST({_zero(c)} > 0 AS INT) AS {short}" for c, _, short in SERVICES
) + " FROM buildings"

COVERAGE_ALL_SQL = "SELECT osm_id, " + " AND ".join(f"{_zero(c)} > 0" for c in SERVICE_COLUMNS) + " AS covered FROM buildings"

COVERAGE_SUMMARY_SQL = f"""
SELECT 'centro_saude' AS service, CAST(a AS BIGINT) AS with_access, CAST(n - a AS BIGINT) AS without_access,
       CASE WHEN n > 0 THEN 100.0 * a / n END AS with_pct,
       CASE WHEN n > 0 THEN 100.0 * (n - a) / n END AS without_pct,
       CAST(coalesce(pc, 0) AS DOUBLE) AS pop65_covered,
       CASE WHEN p > 0 THEN 100.0 * coalesce(pc, 0) / p END AS pop65_covered_pct
FROM (SELECT count(*) AS n, count_if({_zero('centro_saude')} > 0) AS a,
             sum(CASE WHEN {_zero('centro_saude')} > 0 THEN {_zero('pop_64_mais')} ELSE 0 END) AS pc,
             sum({_zero('pop_64_mais')}) AS p FROM buildings) t
"""

ZONE_SERVICE_GAPS_SQL = "SELECT zone, service, buildings_without_pct, pop65_without FROM (" + "\n UNION ALL ".join(
    f"SELECT designacao_simplificada AS zone, '{label}' AS service, "
    f"100.0 * count_if(NOT {_zero(c)} > 0) / count(*) AS buildings_without_pct, "
    f"CAST(coalesce(sum(CASE WHEN NOT {_zero(c)} > 0 THEN {_zero('pop_64_mais')} ELSE 0 END), 0) AS DOUBLE) AS pop65_without "
    f"FROM buildings WHERE designacao_simplificada IS NOT NULL GROUP BY 1"
    for c, label, _ in SERVICES
) + ") u"

ZONE_GAP_MATRIX_SQL = "SELECT designacao_simplificada AS zone, " + ", ".join(
    f"100.0 * count_if(NOT {_zero(c)} > 0) / count(*) AS {short}" for c, _, short in SERVICES
) + " FROM buildings WHERE designacao_simplificada IS NOT NULL GROUP BY 1"

ZONE_GAP_RANKING_SQL = f"""
SELECT zone, gap_pct, CAST(row_number() OVER (ORDER BY gap_pct, zone) AS INT) AS rank FROM (
  SELECT designacao_simplificada AS zone, 100.0 * count_if(NOT {_zero('centro_saude')} > 0) / count(*) AS gap_pct
  FROM buildings WHERE designacao_simplificada IS NOT NULL GROUP BY 1) z
"""

SERVICE_DIVERSITY_SQL = "SELECT osm_id, CAST(coalesce(numero_categorias_proximas, 0) AS INT) AS categories FROM buildings"

_PRIORITY_BASE = f"""
WITH b AS (SELECT *, CAST(coalesce(numero_categorias_proximas, 0) AS INT) AS categories,
                  {_zero('distancia_media_servicos')} AS distance FROM buildings),
t AS (SELECT quantile_cont(distance, 0.75) AS threshold FROM b),
f AS (SELECT b.*, t.threshold, (categories < 5 AND distance > t.threshold) AS priority FROM b, t)
"""

PRIORITY_FLAGS_SQL = _PRIORITY_BASE + "SELECT osm_id, categories, distance, threshold, priority FROM f"

PRIORITY_SUMMARY_SQL = _PRIORITY_BASE + f"""
SELECT CAST(count_if(priority) AS BIGINT) AS priority_buildings,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(priority) / count(*) END AS share_pct,
       CAST(coalesce(sum(CASE WHEN priority THEN {_zero('pop_64_mais')} ELSE 0 END), 0) AS DOUBLE) AS pop65,
       max(threshold) AS threshold FROM f
"""

PRIORITY_BY_ZONE_SQL = _PRIORITY_BASE + f"""
SELECT designacao_simplificada AS zone, count(*) AS buildings, CAST(count_if(priority) AS BIGINT) AS priority,
       100.0 * count_if(priority) / count(*) AS priority_pct,
       CAST(sum({_zero('pop_64_mais')}) AS DOUBLE) AS pop65_all
FROM f WHERE designacao_simplificada IS NOT NULL GROUP BY 1
"""
