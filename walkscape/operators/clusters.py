"""Cluster analysis over the stored cluster labels.

Labels are inputs (nominal integers); nothing here fits a clustering.  Every
result is a grouped aggregate whose groups are labels or zones, so windows
only ever run over the grouped rows, never over buildings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.columns import CLUSTER_LABELINGS, DISTANCE, ID, N_SERVICES, POP65, PROFILE_FEATURES, ZONE
from walkscape.functions.exprs import as_number, integer_text
from walkscape.functions.sqltext import num as _num


def cluster_summary(buildings: DataFrame, column: str = "cluster_kmeans") -> DataFrame:
    """Per label (null as 'Unknown'): size, zones reached, mean services, distance, 65+, share %."""
    grouped = buildings.groupBy(F.coalesce(integer_text(column), F.lit("Unknown")).alias("cluster")).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_distinct(F.col(ZONE)).alias("zones"),
        F.avg(as_number(N_SERVICES)).alias("mean_services"),
        F.avg(as_number(DISTANCE)).alias("mean_distance"),
        F.avg(as_number(POP65)).alias("mean_pop65"),
    )
    total = F.sum("buildings").over(Window.partitionBy())
    return grouped.withColumn("share_pct", F.lit(100.0) * F.col("buildings") / total)


def cluster_sizes(buildings: DataFrame, column: str = "cluster_gmm") -> DataFrame:
    """Rows per non-null label, with the number of clusters and the largest and smallest size."""
    grouped = (
        buildings.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("int").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("buildings"))
    )
    w = Window.partitionBy()
    return grouped.select(
        "cluster", "buildings",
        F.count(F.lit(1)).over(w).alias("n_clusters"),
        F.max("buildings").over(w).alias("largest"),
        F.min("buildings").over(w).alias("smallest"),
    )


def cluster_profiles(buildings: DataFrame, column: str = "cluster_kmeans",
                     features: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Mean of each profile feature per non-null label (null and NaN skipped)."""
    return (
        buildings.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("int").alias("cluster"))
        .agg(*[F.avg(as_number(c)).alias(c) for c in features])
    )


def cluster_profiles_z(buildings: DataFrame, column: str = "cluster_kmeans",
                       features: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Z-score each feature across the cluster means (unweighted; zero deviation gives 0)."""
    long = cluster_profiles(buildings, column, features).unpivot(
        "cluster", features, "feature", "mean"
    )
    w = Window.partitionBy("feature")
    mu = F.avg("mean").over(w)
    sd = F.stddev_pop("mean").over(w)
    return long.select(
        "cluster", "feature", "mean",
        F.when(F.col("mean").isNull(), None).when(sd == 0, 0.0).otherwise((F.col("mean") - mu) / sd).alias("z"),
    )


def _observed_labels(df: DataFrame, column: str) -> list:
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def zone_composition(buildings: DataFrame, column: str = "cluster_kmeans") -> DataFrame:
    """Per zone × cluster: buildings and % of the zone's counted rows, zero cells included.

    One grouped aggregate with a conditional count per observed label (the
    label set is small and read first), so no join or cross product is built.
    """
    rows = buildings.where(F.col(ZONE).isNotNull() & F.col(column).isNotNull())
    labels = _observed_labels(rows, column)
    if not labels:
        return buildings.sparkSession.createDataFrame([], "zone string, cluster int, buildings long, pct double")
    wide = rows.groupBy(F.col(ZONE).alias("zone")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(column) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(labels)],
    )
    structs = [
        F.struct(F.lit(int(v)).alias("cluster"), F.col(f"c{i}").alias("buildings"),
                 (F.lit(100.0) * F.col(f"c{i}") / F.col("_rows")).alias("pct"))
        for i, v in enumerate(labels)
    ]
    return wide.select("zone", F.inline(F.array(*structs)))


def cluster_crosstab(buildings: DataFrame, a: str = "cluster_kmeans", b: str = "cluster_gmm") -> DataFrame:
    """Contingency counts of two labelings with 'All' margins, zero cells included."""
    rows = buildings.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    b_labels = _observed_labels(rows, b)
    wide = rows.withColumn("_a", F.col(a)).rollup("_a").agg(
        F.grouping("_a").alias("_g"),
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col(b) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(b_labels)],
    )
    a_text = F.when(F.col("_g") == 1, F.lit("All")).otherwise(integer_text("_a"))
    structs = [
        F.struct(F.lit(str(int(v))).alias("b_label"), F.col(f"c{i}").alias("count"))
        for i, v in enumerate(b_labels)
    ] + [F.struct(F.lit("All").alias("b_label"), F.col("_all").alias("count"))]
    return wide.select(a_text.alias("a_label"), F.inline(F.array(*structs))).select("a_label", "b_label", "count")


def cluster_agreement(buildings: DataFrame, labelings: list[str] = CLUSTER_LABELINGS) -> DataFrame:
    """Agreement of each ordered pair of labelings by the best of direct or reversed label order.

    The combination counts of all labelings are aggregated once; the per-pair
    contingency work then runs on that small table.
    """
    combos = buildings.groupBy(*[F.col(c).alias(c) for c in labelings]).count()
    parts = []
    for a in labelings:
        for b in labelings:
            if a == b:
                continue
            cells = (
                combos.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                .groupBy(F.col(a).alias("la"), F.col(b).alias("lb"))
                .agg(F.sum("count").alias("n"))
            )
            ranked = cells.select(
                "n",
                (F.dense_rank().over(Window.orderBy("la")) - 1).alias("i"),
                (F.dense_rank().over(Window.orderBy("lb")) - 1).alias("j"),
            )
            c = F.max("j").over(Window.partitionBy()) + 1
            scored = ranked.withColumn("c", c).agg(
                F.sum("n").alias("total"),
                F.sum(F.when(F.col("i") == F.col("j"), F.col("n")).otherwise(0)).alias("diag"),
                F.sum(F.when(F.col("i") + F.col("j") == F.col("c") - 1, F.col("n")).otherwise(0)).alias("anti"),
            )
            parts.append(
                scored.select(
                    F.lit(a).alias("labeling_a"), F.lit(b).alias("labeling_b"),
                    F.when(F.col("total") > 0, F.greatest("diag", "anti") / F.col("total")).alias("agreement"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def principal_components(cov: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of a small covariance matrix."""
    vals, vecs = np.linalg.eigh(np.asarray(cov, dtype=float))
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def pca_projection(buildings: DataFrame, features: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Scores on the first two principal components of the median-filled, z-scored features.

    Moments and the p × p covariance come from one distributed pass; the
    eigen-decomposition of the small matrix runs on the driver; scores are
    column expressions.  Each component is signed so its largest loading is positive.
    """
    from walkscape.operators.features import medians, z_scored

    m = medians(buildings, features)
    filled = [F.coalesce(as_number(c), F.lit(m[c])) for c in features]
    p = len(features)
    aggs = []
    for i, x in enumerate(filled):
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_pop(filled[i], filled[j]).alias(f"c{i}_{j}"))
    row = buildings.agg(*aggs).first()
    sds = [row[f"s{i}"] for i in range(p)]
    scale = [s if s not in (None, 0.0) else 1.0 for s in sds]
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = v / (scale[i] * scale[j])
    vals, vecs = principal_components(cov.tolist())
    comps = []
    for k in range(2):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = float(np.sum(vals))
    shares = [float(vals[k] / total) if total > 0 else None for k in range(2)]
    zs = [z_scored(x, row[f"m{i}"], sds[i]) for i, x in enumerate(filled)]
    scores = []
    for v in comps:
        s = F.lit(0.0)
        for w, z in zip(v, zs):
            s = s + F.lit(float(w)) * z
        scores.append(s)
    return buildings.select(
        ID, scores[0].alias("pc1"), scores[1].alias("pc2"),
        F.lit(shares[0]).cast("double").alias("share1"), F.lit(shares[1]).cast("double").alias("share2"),
    )


# Reference SQL (DuckDB dialect) for the cluster queries over ``buildings``.
CLUSTER_SUMMARY_SQL = f"""
SELECT coalesce(CAST(CAST(cluster_kmeans AS BIGINT) AS VARCHAR), 'Unknown') AS cluster, count(*) AS buildings,
       count(DISTINCT designacao_simplificada) AS zones, avg({_num(N_SERVICES)}) AS mean_services,
       avg({_num(DISTANCE)}) AS mean_distance, avg({_num(POP65)}) AS mean_pop65,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM buildings GROUP BY 1
"""

CLUSTER_SIZES_SQL = """
SELECT cluster, buildings, count(*) OVER () AS n_clusters, max(buildings) OVER () AS largest,
       min(buildings) OVER () AS smallest
FROM (SELECT CAST(cluster_gmm AS INT) AS cluster, count(*) AS buildings FROM buildings
      WHERE cluster_gmm IS NOT NULL GROUP BY 1) c
"""

CLUSTER_PROFILES_SQL = "SELECT CAST(cluster_kmeans AS INT) AS cluster, " + ", ".join(
    f"avg({_num(c)}) AS {c}" for c in PROFILE_FEATURES
) + " FROM buildings WHERE cluster_kmeans IS NOT NULL GROUP BY 1"

CLUSTER_PROFILES_Z_SQL = f"""
WITH p AS ({CLUSTER_PROFILES_SQL}),
l AS (UNPIVOT p ON {", ".join(PROFILE_FEATURES)} INTO NAME feature VALUE mean)
SELECT cluster, feature, mean,
       CASE WHEN stddev_pop(mean) OVER (PARTITION BY feature) = 0 THEN 0.0
            ELSE (mean - avg(mean) OVER (PARTITION BY feature)) / stddev_pop(mean) OVER (PARTITION BY feature) END AS z
FROM l
"""

ZONE_COMPOSITION_SQL = """
WITH r AS (SELECT designacao_simplificada AS zone, CAST(cluster_kmeans AS INT) AS cluster FROM buildings
           WHERE designacao_simplificada IS NOT NULL AND cluster_kmeans IS NOT NULL),
g AS (SELECT z.zone, c.cluster FROM (SELECT DISTINCT zone FROM r) z, (SELECT DISTINCT cluster FROM r) c),
n AS (SELECT zone, cluster, count(*) AS k FROM r GROUP BY 1, 2),
t AS (SELECT zone, count(*) AS total FROM r GROUP BY 1)
SELECT g.zone, g.cluster, CAST(coalesce(n.k, 0) AS BIGINT) AS buildings, 100.0 * coalesce(n.k, 0) / t.total AS pct
FROM g JOIN t USING (zone) LEFT JOIN n USING (zone, cluster)
"""

CLUSTER_CROSSTAB_SQL = """
WITH r AS (SELECT CAST(CAST(cluster_kmeans AS BIGINT) AS VARCHAR) AS a, CAST(CAST(cluster_gmm AS BIGINT) AS VARCHAR) AS b
           FROM buildings WHERE cluster_kmeans IS NOT NULL AND cluster_gmm IS NOT NULL),
al AS (SELECT DISTINCT a FROM r UNION ALL SELECT 'All'),
bl AS (SELECT DISTINCT b FROM r UNION ALL SELECT 'All')
SELECT al.a AS a_label, bl.b AS b_label,
       (SELECT count(*) FROM r WHERE (al.a = 'All' OR r.a = al.a) AND (bl.b = 'All' OR r.b = bl.b)) AS count
FROM al, bl
"""
