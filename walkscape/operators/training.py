"""Training tree models: cluster-label classifiers and the agent regressor.

Rows, splits and features are DataFrame operations; MLlib trains single and
boosted trees across the executors, a forest's trees grow side by side.  Class counts (a handful of labels) are the only per-class data
read back, and one row per class joins back, so a class holding most rows never
lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.columns import (
    AGENT_THRESHOLD, AGENTS_TOTAL, DISTANCE, ID, INDEX_INPUTS, LAT, LON, POP65, SEED, TARGET_ALIASES,
)
from walkscape.functions.exprs import integer_text
from walkscape.operators.forest import Forest
from walkscape.session import balance, output_root, settle
from walkscape.sources.model_meta import ModelMeta

DEFAULT_CLASSIFIER_FEATURES = [
    "numero_servicos_proximos", "distancia_media_servicos", "pop_64_mais", "centro_saude", "farmacias",
    "hospitais", "supermercados", "bancos", "ctt", "parques_e_jardins", "numero_categorias_proximas",
]
REGRESSION_FEATURES = [
    "centro_saude", "farmacias", "hospitais", "supermercados", "ctt", "parques_e_jardins",
    "distancia_media_servicos_log", "pop_64_mais_log", "coord_x", "coord_y",
]
#: Columns from which the regression features and the allocation are worked out.
REGRESSION_INPUTS = list(dict.fromkeys([*REGRESSION_FEATURES[:6], DISTANCE, POP65, LON, LAT, *INDEX_INPUTS]))


class NotTrainableError(ValueError):
    pass


def resolve_target(buildings: DataFrame, meta: ModelMeta) -> str:
    if meta.target and meta.target in buildings.columns:
        return meta.target
    for c in TARGET_ALIASES:
        if c in buildings.columns:
            return c
    raise NotTrainableError("no target column found")


def resolve_features(buildings: DataFrame, meta: ModelMeta) -> list[str]:
    listed = meta.features if meta.features else DEFAULT_CLASSIFIER_FEATURES
    return [f for f in listed if f in buildings.columns]


def filter_trainable(buildings: DataFrame, meta: ModelMeta) -> DataFrame:
    """(osm_id, label, + all columns): known labels in classes with more than one row.

    Fails with fewer than two classes or fewer than three usable features.
    """
    target = resolve_target(buildings, meta)
    features = resolve_features(buildings, meta)
    labelled = buildings.where(F.col(target).isNotNull()).withColumn("label", integer_text(target))
    counts = labelled.groupBy("label").count()
    kept_classes = counts.where(F.col("count") > 1).select("label")
    n_classes = kept_classes.count()
    if n_classes < 2 or len(features) < 3:
        raise NotTrainableError(
            f"training needs at least two classes and three features: {n_classes} classes, {len(features)} features"
        )
    # Matched by label without moving the rows, or each class would lie in one task.
    return labelled.join(F.broadcast(kept_classes), "label", "left_semi")


def median_filled_features(buildings: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with each feature as double, null or NaN replaced by its median over ``buildings``."""
    from walkscape.operators.features import median_filled, medians

    m = medians(buildings, features)
    return rows.withColumns({f"_x_{f}": median_filled(f, m[f]) for f in features})


@dataclass
class TrainedClassifier:
    model: PipelineModel | Forest
    features: list[str]
    medians_source: DataFrame

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds _predicted_label and confidence (largest class probability)."""
        return self.score_prepared(median_filled_features(self.medians_source, rows, self.features))

    def score_prepared(self, rows: DataFrame) -> DataFrame:
        """The same for rows whose features are filled already."""
        out = self.model.transform(rows)
        shares = F.col("probabilities") if isinstance(self.model, Forest) else vector_to_array(F.col("probability"))
        return out.withColumn("confidence", F.array_max(shares))


def fit_classifier(buildings: DataFrame, meta: ModelMeta, kind: str = "tree", seed: int = SEED,
                   test_fraction: float = 0.25) -> tuple[TrainedClassifier, DataFrame]:
    """Train on the stratified train split; return the model and every trainable row scored.

    kind 'tree': depth ≤ 6, ≥ 10 rows per leaf.  kind 'forest': 300 trees,
    ≥ 3 rows per leaf, depth ≤ 30, √p features per split.
    """
    from walkscape.operators.splits import split_stratified

    features = resolve_features(buildings, meta)
    filled = [f"_x_{f}" for f in features]
    trainable = filter_trainable(buildings, meta)
    split = split_stratified(trainable, "label", test_fraction, seed, key_columns=list(buildings.columns) + ["label"])
    prepared = median_filled_features(buildings, split, features)
    if kind == "tree":
        model = _fit_tree(prepared.where(F.col("split") == "train"), filled, seed)
    else:
        prepared = settle(balance(prepared.select(ID, "split", "label", *filled)))  # learned from, then scored
        model = Forest.fit(prepared.where(F.col("split") == "train"), "label", filled, seed)
    trained = TrainedClassifier(model, features, buildings)
    return trained, trained.score_prepared(prepared).select(
        ID, "split", "label", F.col("_predicted_label").alias("prediction"), "confidence")


def _fit_tree(train: DataFrame, features: list[str], seed: int) -> PipelineModel:
    model = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="_features"),
        DecisionTreeClassifier(labelCol="_label_idx", featuresCol="_features", maxDepth=6, minInstancesPerNode=10, seed=seed),
    ]).fit(train)
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="prediction", outputCol="_predicted_label", labels=list(model.stages[0].labelsArray[0]))
    ])


def save_model(model: PipelineModel | Forest, path: str) -> None:
    if isinstance(model, Forest):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def _saved_models(spark: SparkSession) -> tuple[str, str]:
    """Where the list of saved models lies, and its columns."""
    path, schema = f"{output_root(spark)}/models/saved", "data string, path string"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)  # there is always a list
    return path, schema


def remember_model(spark: SparkSession, data: str, path: str) -> None:
    """Note that the model saved at ``path`` was trained on this version of the data."""
    listed, schema = _saved_models(spark)
    spark.createDataFrame([(data, path)], schema).write.mode("append").parquet(listed)


def known_model(spark: SparkSession, data: str) -> str | None:
    """Where a model lies that was trained on this version of the data, if there is one."""
    listed, schema = _saved_models(spark)
    row = spark.read.schema(schema).parquet(listed).where(F.col("data") == data).first()
    return row["path"] if row else None


def fit_boosted(buildings: DataFrame, seed: int = SEED, test_fraction: float = 0.2,
                max_iter: int = 100, max_depth: int = 3, learning_rate: float = 0.3, keep: list[str] = ()):
    """Boosted squared-error trees learning the threshold allocation from the regression features.

    MLlib fits each tree to twice the residual for squared error, so its step
    is half the usual learning rate.  Returns (model, per-row
    osm_id/split/agents/prediction).
    """
    from walkscape.operators.splits import split_random

    rows = split_random(buildings, test_fraction, seed)  # by the raw records, so that no fitted value moves a row
    # Fitting reads the rows many times, so the split is worked out once and only what is used is kept.
    used = dict.fromkeys([ID, *keep, *REGRESSION_INPUTS, "split"])
    split = _regression_rows(settle(rows.select(*used)), [*keep, "split"])
    assembled = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="_features").transform(split)
    gbt = GBTRegressor(labelCol="agents", featuresCol="_features", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=learning_rate / 2, seed=seed, maxBins=256)
    model = gbt.fit(assembled.where(F.col("split") == "train"))
    scored = model.transform(assembled).select(ID, *keep, "index_weighted", "split", "agents", "prediction")
    return model, scored


def _regression_rows(buildings: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per building row: the ten regression features and the threshold allocation.

    Both are computed as column expressions on the same rows, so repeated ids
    never cross-join.
    """
    from walkscape.operators.features import median_filled, medians
    from walkscape.operators.indices import weighted_index_column

    base = REGRESSION_FEATURES[:6]
    m = medians(buildings, REGRESSION_INPUTS)
    a = weighted_index_column(buildings, impute="median", fill=m)
    df = buildings.select(
        ID, *keep,
        *[median_filled(c, m[c]).alias(c) for c in base],
        F.log1p(F.greatest(median_filled(DISTANCE, m[DISTANCE]), F.lit(0.0))).alias("distancia_media_servicos_log"),
        F.log1p(F.greatest(median_filled(POP65, m[POP65]), F.lit(0.0))).alias("pop_64_mais_log"),
        median_filled(LON, m[LON]).alias("coord_x"),
        median_filled(LAT, m[LAT]).alias("coord_y"),
        a.alias("index_weighted"),
    )
    qualifies = F.lit(5.0) * F.col("index_weighted") >= F.lit(AGENT_THRESHOLD)
    s = df.agg(F.sum(F.when(qualifies, F.col("index_weighted"))).alias("s")).first()["s"]
    if not s:
        raise ValueError("no building reaches the index threshold")
    return df.withColumn("agents", F.when(qualifies, F.lit(AGENTS_TOTAL) * F.col("index_weighted") / F.lit(s)).otherwise(0.0))
