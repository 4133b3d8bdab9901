"""Spatial operators: projection, coordinate checks, the nearest-neighbour graph,
spatial lag and global Moran statistics.

Statistics take the graph either stored by tile (``neighbour_graph``), which
serves any number of variables, or as a plain table of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.columns import ID, LAT, LON, NEIGHBOURS
from walkscape.functions.exprs import zero_filled
from walkscape.functions.projection import add_projection, valid_coordinates
from walkscape.operators.graph import NeighbourGraph, build_graph, lags
from walkscape.operators.neighbours import TooFewPointsError
from walkscape.session import settle

DEFAULT_CENTRE = (41.1579, -8.6291)


def project_coordinates(buildings: DataFrame) -> DataFrame:
    """osm_id, x (easting) and y (northing) in EPSG:3763 metres; null for invalid coordinates."""
    return add_projection(buildings.select(ID, LON, LAT), LON, LAT).select(ID, "x", "y")


def validate_coordinates(buildings: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """rows, invalid rows (missing, NaN, infinite or out of range) and ok = none invalid and rows > k."""
    lon, lat = F.col(LON).cast("double"), F.col(LAT).cast("double")
    finite = ~(F.abs(lon) == float("inf")) & ~(F.abs(lat) == float("inf"))
    ok_row = F.coalesce(valid_coordinates(lon, lat) & finite, F.lit(False))
    agg = buildings.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~ok_row).alias("invalid"))
    return agg.select("rows", "invalid", ((F.col("invalid") == 0) & (F.col("rows") > k)).alias("ok"))


def require_valid_coordinates(buildings: DataFrame, k: int = NEIGHBOURS) -> None:
    """Refuse to run diagnostics unless every row has valid coordinates and there are more than k rows."""
    row = validate_coordinates(buildings, k).first()
    if not row["ok"]:
        raise TooFewPointsError(
            f"spatial diagnostics need valid coordinates on every row and more than {k} rows: "
            f"{row['invalid']} invalid of {row['rows']} rows"
        )


def map_centre(buildings: DataFrame) -> DataFrame:
    """Mean latitude and longitude of rows with both present; a fixed centre when none."""
    lat, lon = F.col(LAT).cast("double"), F.col(LON).cast("double")
    both = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    agg = buildings.agg(F.avg(F.when(both, lat)).alias("la"), F.avg(F.when(both, lon)).alias("lo"))
    return agg.select(
        F.coalesce(F.col("la"), F.lit(DEFAULT_CENTRE[0])).alias("latitude"),
        F.coalesce(F.col("lo"), F.lit(DEFAULT_CENTRE[1])).alias("longitude"),
    )


def points(buildings: DataFrame) -> DataFrame:
    """(osm_id, x, y) in metres for rows with valid coordinates."""
    # A condition on x would work the whole projection out once more for every row.
    valid = buildings.where(valid_coordinates(F.col(LON).cast("double"), F.col(LAT).cast("double")))
    return add_projection(valid.select(F.col(ID).alias("id"), LON, LAT), LON, LAT).select("id", "x", "y")


def knn_edges(pts: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Directed edges (src, dst, distance, weight = 1/k) to each point's k nearest other points.

    ``pts`` has unique ``id`` and metre coordinates ``x``, ``y``.
    """
    return build_graph(pts, k).edges()


def neighbour_graph(buildings: DataFrame, k: int = NEIGHBOURS) -> NeighbourGraph:
    """Neighbour graph of ingested building records (unique ids, valid coordinates), stored by tile."""
    return build_graph(points(buildings), k)


def knn_weights(buildings: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The same graph as a table of edges."""
    return neighbour_graph(buildings, k).edges()


def spatial_lag(buildings: DataFrame, graph: NeighbourGraph | DataFrame, variable: str) -> DataFrame:
    """osm_id, value, lag = Σ weight · neighbour value."""
    values = buildings.select(F.col(ID).alias("id"), F.array(zero_filled(variable)).alias("v"))
    return lags(values, graph).select(F.col("id").alias(ID), F.col("v")[0].alias("value"), F.col("lag")[0].alias("lag"))


def centred_values(buildings: DataFrame, stats: list[dict]) -> DataFrame:
    """``id`` and ``v``, each variable less its mean."""
    centred = [zero_filled(s["variable"]) - F.lit(s["mean"]) for s in stats]
    return buildings.select(F.col(ID).alias("id"), F.array(*centred).alias("v"))


def moran_statistics(buildings: DataFrame, graph: NeighbourGraph | DataFrame, variables: list[str]) -> list[dict]:
    """Global Moran's I of several variables over one graph (one pass for all).

    Returns per variable: n, mean, Σz², S0 and I (None when Σz² = 0).
    """
    first = buildings.agg(F.count("*"), *[F.avg(zero_filled(v)) for v in variables]).first()
    stats = [{"variable": v, "n": first[0], "mean": m} for v, m in zip(variables, first[1:], strict=True)]
    v, lag = F.col("v"), F.col("lag")
    every = range(len(variables))
    sums = lags(centred_values(buildings, stats), graph, len(variables)).agg(
        *[F.sum(v[i] * v[i]) for i in every], *[F.sum(v[i] * lag[i]) for i in every]).first()
    s0 = graph.agg(F.sum("weight")).first()[0] or 0.0 if isinstance(graph, DataFrame) else float(first[0])
    for i, s in enumerate(stats):
        zz = sums[i] or 0.0
        s |= {"zz": zz, "s0": s0, "moran_i": (s["n"] / s0) * sums[len(variables) + i] / zz if zz > 0 and s0 > 0 else None}
    return stats


def moran_i(buildings: DataFrame, graph: NeighbourGraph | DataFrame, variable: str) -> DataFrame:
    stats = moran_statistics(buildings, graph, [variable])[0]
    return buildings.sparkSession.createDataFrame(
        [(variable, stats["n"], stats["moran_i"])], "variable string, n long, moran_i double"
    )


def moran_quadrants(buildings: DataFrame, graph: NeighbourGraph | DataFrame, variable: str) -> DataFrame:
    """Standardised value (sample deviation), standardised lag and the Moran scatter quadrant."""
    value = zero_filled(variable)
    s = buildings.agg(F.avg(value).alias("m"), F.stddev_samp(value).alias("sd")).first()
    z = (value - F.lit(s["m"])) / F.lit(s["sd"]) if s["sd"] else F.lit(float("nan"))
    lagged = settle(lags(buildings.select(F.col(ID).alias("id"), F.array(z).alias("v")), graph).select(
        F.col("id").alias(ID), F.col("v")[0].alias("z"), F.col("lag")[0].alias("lag")))
    ls = lagged.agg(F.avg("lag").alias("m"), F.stddev_samp("lag").alias("sd")).first()
    lag_z = (F.col("lag") - F.lit(ls["m"])) / F.lit(ls["sd"]) if ls["sd"] else F.lit(float("nan"))
    out = lagged.select(ID, "z", lag_z.alias("lag_z"))
    return out.withColumn("quadrant", quadrant(F.col("z"), F.col("lag_z")))


def quadrant(z, lag_z):
    """Moran scatter quadrant; zeros and NaN fall into Low–High (en dash)."""
    return (
        F.when((z > 0) & (lag_z > 0) & ~F.isnan(z) & ~F.isnan(lag_z), F.lit("High–High"))
        .when((z < 0) & (lag_z < 0), F.lit("Low–Low"))
        .when((z > 0) & (lag_z < 0) & ~F.isnan(z), F.lit("High–Low"))
        .otherwise(F.lit("Low–High"))
    )
