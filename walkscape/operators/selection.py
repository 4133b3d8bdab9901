"""Projections, filters, lookups and seeded sampling of building records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkscape.columns import (
    CANONICAL_NAMES, ID, LAT, LON, PARK_ALIASES, TARGET_ALIASES, WKT,
    RECORD_VIEW, X_ALIASES, Y_ALIASES, ZONE,
)
from walkscape.functions.exprs import integer_text, present
from walkscape.sources.model_meta import ModelMeta


def filter_zones(buildings: DataFrame, zones: list[str] | None) -> DataFrame:
    """Rows whose zone key equals one of ``zones`` exactly; an empty list keeps nothing.

    ``None`` keeps every row with a non-null zone key.
    """
    if zones is None:
        return buildings.where(F.col(ZONE).isNotNull())
    if not zones:
        return buildings.where(F.lit(False))
    return buildings.where(F.col(ZONE).isin(list(zones)))


def distinct_values(buildings: DataFrame, column: str = ZONE) -> DataFrame:
    """Sorted distinct non-null values of a column (exact text, code-point order)."""
    return (
        buildings.where(F.col(column).isNotNull())
        .select(F.col(column).alias("value"))
        .distinct()
        .orderBy(F.col("value").cast("binary"))
    )


def select_numeric(buildings: DataFrame) -> DataFrame:
    """Every numeric column except the coordinates, in table order."""
    keep = [
        f.name for f in buildings.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in (LAT, LON)
    ]
    return buildings.select(*keep)


def lookup_buildings(buildings: DataFrame, ids: list[str] | DataFrame) -> DataFrame:
    """Rows whose osm_id, as decimal text, equals a trimmed id text.

    ``ids`` is a list of texts or a DataFrame whose first column holds them.
    A repeated id does not repeat rows (semi join).
    """
    spark = buildings.sparkSession
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.trim(F.col(ids.columns[0]).cast("string")).alias("_id_text")).distinct()
    else:
        texts = sorted({str(t).strip() for t in ids if t is not None})
        wanted = spark.createDataFrame([(t,) for t in texts], "_id_text string")
    keyed = buildings.withColumn("_id_text", F.col(ID).cast("string"))
    return keyed.join(wanted, "_id_text", "left_semi").select(*buildings.columns)


def drop_incomplete(buildings: DataFrame, column: str = "distancia_media_servicos") -> DataFrame:
    """Rows with a footprint text and a present (non-null, non-NaN) mapped value."""
    return buildings.where(F.col(WKT).isNotNull() & present(column))


def row_key(df: DataFrame, seed: int, columns: list[str] | None = None) -> Column:
    """A seeded pseudo-random key in [0, 1) computed from the row's values.

    Uses 53 bits of xxhash64, so keys are exact doubles; identical rows share
    a key, which never changes what a sample or split outputs.
    """
    cols = columns or df.columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_capped(buildings: DataFrame, cap: int = 6000, seed: int = 42) -> DataFrame:
    """Exactly min(n, cap) rows without replacement, chosen by a seeded row key.

    The result depends only on the seed and the rows, not on partitioning.
    An exact distributed threshold on the key decides, so no task holds the sample.
    """
    from walkscape.operators.splits import take_smallest

    keyed = buildings.withColumn("_key", row_key(buildings, seed))
    return take_smallest(keyed, "_key", cap).select(*buildings.columns)


def normalise_labels(buildings: DataFrame, meta: ModelMeta, column: str = "cluster_kmeans") -> DataFrame:
    """Class key ('Unknown' for null, else integer text) and its readable profile name."""
    key = F.coalesce(integer_text(column), F.lit("Unknown"))
    return buildings.select(ID, key.alias("class_key")).withColumn(
        "class_name", readable_name(F.col("class_key"), meta)
    )


def readable_name(key: Column, meta: ModelMeta) -> Column:
    """Mapped label for a class key, else 'Profile <key>'."""
    fallback = F.concat(F.lit("Profile "), key)
    if not meta.labels:
        return fallback
    mapping = F.create_map(*[x for k, v in meta.labels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, key), fallback)


def _first_existing(df: DataFrame, names: list[str]) -> str | None:
    have = set(df.columns)
    return next((n for n in names if n in have), None)


def conform_schema(buildings: DataFrame, meta: ModelMeta | None = None) -> DataFrame:
    """Project raw records onto canonical English names and resolve aliases.

    parks, x, y and target take the first existing alias; a target named by
    the model metadata wins when that column exists.
    """
    park = _first_existing(buildings, PARK_ALIASES)
    cols = list(buildings.columns)
    exprs = []
    for c in cols:
        if c == "parques_e_jardins":
            exprs.append((F.col(park) if park else F.lit(None).cast("int")).alias("parks"))
        else:
            exprs.append(F.col(c).alias(CANONICAL_NAMES.get(c, c)))
    if "numero_categorias_proximas" not in cols:  # the one optional column
        exprs.append(F.lit(None).cast("int").alias("n_categories"))
    x = _first_existing(buildings, X_ALIASES)
    y = _first_existing(buildings, Y_ALIASES)
    exprs.append((F.col(x).cast("double") if x else F.lit(None).cast("double")).alias("x"))
    exprs.append((F.col(y).cast("double") if y else F.lit(None).cast("double")).alias("y"))
    target = None
    if meta is not None and meta.target and meta.target in buildings.columns:
        target = meta.target
    if target is None:
        target = _first_existing(buildings, TARGET_ALIASES)
    text = F.col if dict(buildings.dtypes).get(target) == "string" else integer_text
    exprs.append((text(target) if target else F.lit(None).cast("string")).alias("target"))
    return buildings.select(*exprs)



# Reference SQL (DuckDB dialect) for the selection queries over ``buildings``.
FILTER_ZONES_SQL = "SELECT * FROM buildings WHERE designacao_simplificada IN ('Baixa Central e Sé Nova')"

DISTINCT_VALUES_SQL = """
SELECT DISTINCT designacao_simplificada AS value FROM buildings WHERE designacao_simplificada IS NOT NULL
ORDER BY encode(value)
"""

SELECT_NUMERIC_SQL = """
SELECT osm_id, area, pop_total, pop_64_mais, numero_servicos_proximos, distancia_media_servicos, centro_saude,
       farmacias, hospitais, supermercados, bancos, ctt, parques_e_jardins, cluster_kmeans, cluster_gmm,
       cluster_agglo, numero_categorias_proximas FROM buildings
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM buildings WHERE geometry_wkt IS NOT NULL AND distancia_media_servicos IS NOT NULL
  AND NOT isnan(distancia_media_servicos)
"""

LOOKUP_BUILDINGS_SQL = """
SELECT * FROM buildings WHERE CAST(osm_id AS VARCHAR) IN (SELECT trim(' ' || CAST(osm_id AS VARCHAR) || ' ') FROM building_edits)
"""


def project_labelled(buildings: DataFrame, zones: list[str] | None = None,
                     headings: dict[str, str] | None = None) -> DataFrame:
    """Records of the selected zones as a reader sees them: chosen columns under headings, values unchanged."""
    shown = headings or RECORD_VIEW
    return filter_zones(buildings, zones).select(*shown).toDF(*shown.values())
