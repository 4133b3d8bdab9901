"""Spatial diagnostics of the agent model's residuals.

On the ingested records (unique ids, valid coordinates): the log index and
its rounded agent allocation, a boosted regressor on the diagnostics
features (seeded 80/20 split), residuals, the 45-nearest-neighbour graph
(built once and shared), Moran's I of index, agents and residuals, the
residuals' permutation p-value, standardised residual lags with their
quadrants, and hold-out metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.columns import AGENTS_TOTAL, ID, LAT, LON, NEIGHBOURS, SEED
from walkscape.operators import spatial
from walkscape.operators.features import regression_features
from walkscape.operators.graph import NeighbourGraph, lags
from walkscape.operators.indices import log_index_column
from walkscape.operators.permutation import moran_permutation_test
from walkscape.operators.splits import split_random
from walkscape.operators.stored_models import regression_metrics
from walkscape.session import settle

FEATURES = [
    "centro_saude", "farmacias", "hospitais", "supermercados", "ctt", "parques_e_jardins",
    "distancia_media_servicos_log", "pop_64_mais_log", "coord_x", "coord_y",
]


@dataclass
class Diagnostics:
    table: DataFrame
    summary: DataFrame
    graph: NeighbourGraph


def run_diagnostics(records: DataFrame, k: int = NEIGHBOURS, total: float = AGENTS_TOTAL, seed: int = SEED,
                    permutations: int = 199) -> Diagnostics:
    spatial.require_valid_coordinates(records, k)
    log_index = log_index_column(records)
    base = records.select(ID, LON, LAT, log_index.alias("log_index"), *[c for c in records.columns if c not in (ID, LON, LAT)])
    s = base.agg(F.sum("log_index").alias("s")).first()["s"]
    if s is None or not s > 0:
        raise ValueError("the log index sums to a non-positive value; nothing to allocate")
    base = base.withColumn("agents", F.bround(F.lit(float(total)) * F.col("log_index") / F.lit(float(s)), 0))
    feats = regression_features(base, "diagnostics")
    data = base.select(ID, LON, LAT, "log_index", "agents").join(feats, ID)
    data = settle(split_random(data, 0.2, seed, key_columns=[ID]))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(data)
    gbt = GBTRegressor(labelCol="agents", featuresCol="_features", maxIter=100, maxDepth=3, stepSize=0.15,
                       seed=seed, maxBins=256)
    model = gbt.fit(assembled.where(F.col("split") == "train"))
    scored = model.transform(assembled).select(ID, LON, LAT, "log_index", "agents", "split", "prediction")
    scored = settle(scored.withColumn("residual", F.col("agents") - F.col("prediction")))

    graph = spatial.neighbour_graph(records, k)
    r = scored.agg(F.avg("residual").alias("m"), F.stddev_samp("residual").alias("sd")).first()
    std_res = (F.col("residual") - F.lit(r["m"])) / F.lit(r["sd"]) if r["sd"] else F.lit(float("nan"))
    lagged = lags(scored.select(F.col(ID).alias("id"), F.array(std_res).alias("v")), graph)
    lagged = settle(scored.join(lagged.select(
        F.col("id").alias(ID), F.col("v")[0].alias("std_residual"), F.col("lag")[0].alias("lag")), ID))
    ls = lagged.agg(F.avg("lag").alias("m"), F.stddev_samp("lag").alias("sd")).first()
    std_lag = (F.col("lag") - F.lit(ls["m"])) / F.lit(ls["sd"]) if ls["sd"] else F.lit(float("nan"))
    table = lagged.select(
        F.col(ID).cast("string").alias("id"), LON, LAT, "log_index", "agents", "prediction", "residual",
        "std_residual", std_lag.alias("std_lag"),
    ).withColumn("quadrant", spatial.quadrant(F.col("std_residual"), F.col("std_lag")))

    stats_input = scored.select(ID, LON, LAT, "log_index", "agents", "residual")
    morans = spatial.moran_statistics(stats_input, graph, ["log_index", "agents", "residual"])
    perm = moran_permutation_test(stats_input, graph, ["residual"], permutations, seed)[0]
    metrics = regression_metrics(scored.where(F.col("split") == "test"), "agents", "prediction").first()
    spark = records.sparkSession
    summary = spark.createDataFrame(
        [(morans[0]["moran_i"], morans[1]["moran_i"], morans[2]["moran_i"], perm["p"],
          metrics["r2"], metrics["rmse"], metrics["mae"], metrics["bias"])],
        "moran_log_index double, moran_agents double, moran_residual double, residual_p double, "
        "test_r2 double, test_rmse double, test_mae double, test_bias double",
    )
    return Diagnostics(table, summary, graph)
