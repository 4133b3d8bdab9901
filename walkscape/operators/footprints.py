"""Building footprints: WKT cleaning, GeoJSON features and map colouring tables.

Parsing and validity checks are per-row helpers run in Arrow batches
(``mapInPandas``); colouring and GeoJSON assembly are column expressions, so
large outlines never leave their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkscape.columns import CLUSTER_PALETTE, DISTANCE, FALLBACK_RGB, ID, MAP_ALPHA, N_SERVICES, WKT, ZONE
from walkscape.functions.exprs import as_number
from walkscape.functions.quantiles import exact_quantiles
from walkscape.functions.wkt import clean

POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def clean_footprints(buildings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per building row: status ('ok', 'repaired', 'rejected'), reason and polygon arrays."""
    keep = keep or [ID]
    src = buildings.select(*keep, F.col(WKT).alias("_wkt"))
    schema = T.StructType(
        [f for f in src.schema.fields if f.name in keep]
        + [T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
           T.StructField("polygons", POLYGONS)]
    )

    def run(batches):
        for pdf in batches:
            res = [clean(t) for t in pdf["_wkt"]]
            out = pdf[keep].copy()
            out["status"] = [r[0] for r in res]
            out["reason"] = [r[1] for r in res]
            out["polygons"] = [r[2] for r in res]
            yield out

    return src.mapInPandas(run, schema)


def checked_features(buildings: DataFrame) -> DataFrame:
    """(osm_id, feature, reason): a GeoJSON Feature text per accepted footprint, the reason for each rejected one."""
    keep = [ID, ZONE, N_SERVICES, DISTANCE]
    cleaned = clean_footprints(buildings, keep)
    single = F.size("polygons") == 1
    geometry = F.when(
        single, F.to_json(F.struct(F.lit("Polygon").alias("type"), F.col("polygons")[0].alias("coordinates")))
    ).otherwise(F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.col("polygons").alias("coordinates"))))
    props = F.to_json(
        F.struct(
            F.col(ID).alias("osm_id"), F.col(ZONE).alias("designacao_simplificada"),
            F.col(N_SERVICES).alias("numero_servicos_proximos"), as_number(DISTANCE).alias("distancia_media_servicos"),
        ),
        {"ignoreNullFields": "false"},
    )
    feature = F.concat(F.lit('{"type": "Feature", "geometry": '), geometry, F.lit(', "properties": '), props, F.lit("}"))
    return cleaned.select(ID, F.when(F.col("status") != "rejected", feature).alias("feature"), "reason")


def footprint_features(buildings: DataFrame) -> DataFrame:
    """(osm_id, feature): one GeoJSON Feature text per accepted footprint."""
    return checked_features(buildings).where("feature is not null").select(ID, "feature")


def reject_counts(checked: DataFrame) -> DataFrame:
    """Rejected footprints per reason, from the ``reason`` of each footprint (null if accepted)."""
    return checked.where("reason is not null").groupBy("reason").count()


def write_geojson_lines(features: DataFrame, path: str) -> None:
    """Write one Feature per line as UTF-8 text."""
    features.select("feature").write.mode("overwrite").text(path)


def choropleth_continuous(buildings: DataFrame, column: str = DISTANCE) -> DataFrame:
    """Blue-to-red colour per footprint, clipped at the 2nd and 98th percentiles of the value."""
    rows = buildings.where(F.col(WKT).isNotNull() & as_number(column).isNotNull())
    (bounds,), _ = exact_quantiles(rows, [column], [0.02, 0.98])
    p2, p98 = bounds
    if p2 is None:
        return rows.select(ID, as_number(column).alias("value"), F.lit(None).cast("double").alias("t"),
                           F.lit(None).cast("array<int>").alias("rgba"))
    span = max(p98 - p2, 1e-9)
    x = as_number(column)
    t = F.least(F.greatest((x - F.lit(p2)) / F.lit(span), F.lit(0.0)), F.lit(1.0))
    rgba = F.array(
        F.floor(F.lit(40.0) + F.lit(205.0) * F.col("t")).cast("int"),
        F.floor(F.lit(165.0) - F.lit(95.0) * F.col("t")).cast("int"),
        F.floor(F.lit(215.0) - F.lit(120.0) * F.col("t")).cast("int"),
        F.lit(MAP_ALPHA),
    )
    return rows.select(ID, x.alias("value"), t.alias("t")).withColumn("rgba", rgba)


def choropleth_categorical(buildings: DataFrame, column: str = "cluster_kmeans", prefix: str = "Cluster") -> DataFrame:
    """Fixed-palette colour per footprint by label, and each label's legend position."""
    rows = buildings.where(F.col(WKT).isNotNull() & F.col(column).isNotNull())
    present = sorted({int(r[0]) for r in rows.select(F.col(column).cast("long")).distinct().collect()})
    order = F.create_map(*[x for i, v in enumerate(present) for x in (F.lit(v), F.lit(i))]) if present else None
    label = F.concat(F.lit(prefix + " "), F.col(column).cast("long").cast("string"))
    palette = F.create_map(*[x for k, (r, g, b) in CLUSTER_PALETTE.items() for x in (F.lit(k), F.array(F.lit(r), F.lit(g), F.lit(b), F.lit(MAP_ALPHA)))])
    fallback = F.array(*[F.lit(c) for c in FALLBACK_RGB], F.lit(MAP_ALPHA))
    legend = F.element_at(order, F.col(column).cast("long")) if order is not None else F.lit(None)
    return rows.select(
        ID, label.alias("label"),
        F.coalesce(F.try_element_at(palette, label), fallback).alias("rgba"),
        legend.cast("int").alias("legend_order"),
    )

