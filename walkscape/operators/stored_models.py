"""Scoring buildings with stored tree models, and what the scores say.

Classifier features are building columns read with null or NaN as 0.  The
boosted agent regressor uses six service counts, the log of distance and of
65+ residents, and the raw coordinates.  Per-building scoring runs in
``mapInPandas`` over Arrow batches (tree traversal is imperative); every
aggregate over the scores — agreement, metrics, supports — is a Spark
aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkscape.columns import AGENT_THRESHOLD, AGENTS_TOTAL, DISTANCE, ID, LAT, LON, POP65
from walkscape.functions.exprs import zero_filled
from walkscape.functions.trees import Ensemble, load_ensemble, tree_paths
from walkscape.session import balance
from walkscape.sources.model_meta import ModelMeta

BOOSTED_FEATURES = [
    "centro_saude", "farmacias", "hospitais", "supermercados", "ctt", "parques_e_jardins",
    "log_distance", "log_pop_65", "coord_x", "coord_y",
]


def feature_expr(name: str) -> Column:
    """How a model feature is read from a raw building record."""
    if name == "log_distance":
        return F.log1p(F.greatest(zero_filled(DISTANCE), F.lit(0.0)))
    if name == "log_pop_65":
        return F.log1p(F.greatest(zero_filled(POP65), F.lit(0.0)))
    if name == "coord_x":
        return zero_filled(LON)
    if name == "coord_y":
        return zero_filled(LAT)
    return zero_filled(name)


def with_features(buildings: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Keep columns plus the model features as ``_f0 .. _fk`` (doubles), dealt out evenly."""
    return balance(buildings.select(*keep, *[feature_expr(n).alias(f"_f{i}") for i, n in enumerate(names)]))


def _matrix(pdf: pd.DataFrame, k: int) -> np.ndarray:
    return pdf[[f"_f{i}" for i in range(k)]].to_numpy(dtype=float) if k else np.zeros((len(pdf), 0))


def classifier_scores(buildings: DataFrame, ens: Ensemble, keep: list[str] | None = None) -> DataFrame:
    """Keep columns plus prediction (most probable class, smaller on ties), confidence, probabilities."""
    keep = keep or [ID]
    k = len(ens.features)
    src = with_features(buildings, ens.features, keep)
    keep_fields = [f for f in src.schema.fields if f.name in keep]
    schema = T.StructType(
        keep_fields
        + [
            T.StructField("prediction", T.IntegerType()),
            T.StructField("confidence", T.DoubleType()),
            T.StructField("probabilities", T.ArrayType(T.DoubleType())),
        ]
    )

    def score(batches):
        for pdf in batches:
            probs = ens.predict_proba(_matrix(pdf, k))
            pred = probs.argmax(axis=1)  # first maximum: the smaller class on ties
            out = pdf[keep].copy()
            out["prediction"] = pred.astype("int32")
            out["confidence"] = probs[np.arange(len(pdf)), pred] if len(pdf) else np.zeros(0)
            out["probabilities"] = list(probs)
            yield out

    return src.mapInPandas(score, schema)


def regression_scores(buildings: DataFrame, ens: Ensemble, keep: list[str] | None = None) -> DataFrame:
    """Keep columns plus ``prediction`` = base_score + Σ tree_weight · leaf_value."""
    keep = keep or [ID]
    k = len(ens.features)
    src = with_features(buildings, ens.features, keep)
    schema = T.StructType([f for f in src.schema.fields if f.name in keep] + [T.StructField("prediction", T.DoubleType())])

    def score(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            out["prediction"] = ens.predict_value(_matrix(pdf, k))
            yield out

    return src.mapInPandas(score, schema)


def leaf_assignments(buildings: DataFrame, ens: Ensemble, keep: list[str] | None = None, tree: int = 0) -> DataFrame:
    """Keep columns plus ``leaf``: the stored node id reached in one tree."""
    keep = keep or [ID]
    k = len(ens.features)
    src = with_features(buildings, ens.features, keep)
    schema = T.StructType([f for f in src.schema.fields if f.name in keep] + [T.StructField("leaf", T.IntegerType())])
    ids = ens.trees[tree].node_ids

    def assign(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            out["leaf"] = ids[ens.leaves(_matrix(pdf, k))[:, tree]].astype("int32")
            yield out

    return src.mapInPandas(assign, schema)


def score_saved_model(buildings: DataFrame, ens: Ensemble, meta: ModelMeta) -> DataFrame:
    """Prediction, readable class name, confidence and class probabilities per building row."""
    from walkscape.operators.selection import readable_name

    scored = classifier_scores(buildings, ens)
    return scored.select(
        ID, "prediction",
        readable_name(F.col("prediction").cast("string"), meta).alias("class_name"),
        "confidence", "probabilities",
    )


def class_probabilities(buildings: DataFrame, ens: Ensemble) -> DataFrame:
    """One row per building row and class: probability and its rank within the row."""
    scored = classifier_scores(buildings, ens)
    c = ens.n_classes
    p = F.col("probabilities")
    structs = []
    for k in range(c):
        rank = F.lit(1)
        for j in range(c):
            if j != k:
                ahead = (p[j] > p[k]) | ((p[j] == p[k]) & F.lit(j < k))
                rank = rank + ahead.cast("int")
        structs.append(F.struct(F.lit(k).alias("class"), p[k].alias("probability"), rank.alias("rank")))
    return scored.select(ID, F.inline(F.array(*structs)))


def _path_table(spark, ens: Ensemble, tree: int = 0) -> DataFrame:
    """(leaf, step, node_id, feature, threshold, went_left) for every leaf of one tree."""
    t = ens.trees[tree]
    rows = []
    for leaf, path in tree_paths(t).items():
        for step, (pos, left) in enumerate(path):
            rows.append((int(t.node_ids[leaf]), step, int(t.node_ids[pos]), ens.features[int(t.feature[pos])],
                         float(t.threshold[pos]), bool(left)))
    return spark.createDataFrame(rows, "leaf int, step int, node_id int, feature string, threshold double, went_left boolean")


def decision_paths(buildings: DataFrame, ens: Ensemble) -> DataFrame:
    """Per building row and split on its path: step, node, feature, value read, op, threshold, leaf.

    The leaf is found per row; the path steps come from a small table of the
    model's leaves (bounded by the model size) joined by broadcast.
    """
    spark = buildings.sparkSession
    feats = ens.features
    keyed = with_features(buildings, feats, [ID])
    k = len(feats)
    schema = T.StructType([T.StructField(ID, T.LongType()), T.StructField("leaf", T.IntegerType()),
                           T.StructField("_vals", T.ArrayType(T.DoubleType()))])
    ids = ens.trees[0].node_ids

    def assign(batches):
        for pdf in batches:
            x = _matrix(pdf, k)
            out = pd.DataFrame({ID: pdf[ID], "leaf": ids[ens.leaves(x)[:, 0]].astype("int32")})
            out["_vals"] = list(x)
            yield out

    with_leaf = keyed.mapInPandas(assign, schema)
    paths = _path_table(spark, ens)
    fidx = F.create_map(*[x for i, f in enumerate(feats) for x in (F.lit(f), F.lit(i))])
    value = F.col("_vals")[F.element_at(fidx, F.col("feature"))]
    return (
        with_leaf.join(F.broadcast(paths), "leaf")
        .select(
            ID, "step", "node_id", "feature", value.alias("value"),
            F.when(value <= F.col("threshold"), F.lit("<=")).otherwise(F.lit(">")).alias("op"),
            "threshold", "leaf",
        )
    )


def tree_rules(buildings: DataFrame, ens: Ensemble) -> DataFrame:
    """One row per leaf: its conditions, most probable class and the building rows reaching it."""
    spark = buildings.sparkSession
    t = ens.trees[0]
    rows = []
    for leaf, path in tree_paths(t).items():
        conds = [
            f"{ens.features[int(t.feature[pos])]} {'<=' if left else '>'} {t.threshold[pos]:.3f}" for pos, left in path
        ]
        probs = t.class_probs[leaf] if t.class_probs is not None else np.array([np.nan])
        cls = int(np.nanargmax(probs)) if not np.all(np.isnan(probs)) else None
        rows.append((int(t.node_ids[leaf]), conds, cls))
    leaves = spark.createDataFrame(rows, "leaf int, conditions array<string>, class int")
    support = leaf_assignments(buildings, ens, [ID]).groupBy("leaf").agg(F.count(F.lit(1)).alias("support"))
    return leaves.join(support, "leaf", "left").select(
        "leaf", "conditions", "class", F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support")
    )


def feature_importance(tree_nodes: DataFrame) -> DataFrame:
    """Per model and split feature: tree-weighted mean of each tree's gain share, ranked.

    Pure aggregation over the node table (copies of a node row collapse to one).
    """
    nodes = tree_nodes.dropDuplicates(["model_name", "tree_id", "node_id"])
    trees = nodes.groupBy("model_name", "tree_id").agg(
        F.first("tree_weight", ignorenulls=True).alias("w"),
        F.sum(F.when(F.col("feature").isNotNull(), F.coalesce(F.col("gain"), F.lit(0.0))).otherwise(0.0)).alias("tree_gain"),
    )
    per_feature = (
        nodes.where(F.col("feature").isNotNull())
        .groupBy("model_name", "tree_id", "feature")
        .agg(F.sum(F.coalesce(F.col("gain"), F.lit(0.0))).alias("g"))
    )
    weights = trees.groupBy("model_name").agg(F.sum("w").alias("w_total"))
    shares = per_feature.join(trees, ["model_name", "tree_id"]).select(
        "model_name", "feature",
        (F.col("w") * F.when(F.col("tree_gain") > 0, F.col("g") / F.col("tree_gain")).otherwise(0.0)).alias("ws"),
    )
    imp = (
        shares.groupBy("model_name", "feature").agg(F.sum("ws").alias("s"))
        .join(weights, "model_name")
        .select("model_name", "feature", (F.col("s") / F.col("w_total")).alias("importance"))
    )
    w = Window.partitionBy("model_name").orderBy(F.col("importance").desc(), F.col("feature").cast("binary"))
    return imp.withColumn("rank", F.row_number().over(w))


def surrogate_agreement(buildings: DataFrame, models: dict[str, Ensemble]) -> DataFrame:
    """Per stored classifier: share reproducing cluster_kmeans, mean confidence, predicted classes."""
    parts = []
    for name, ens in models.items():
        scored = classifier_scores(buildings, ens, [ID, "cluster_kmeans"])
        label = F.col("cluster_kmeans")
        parts.append(
            scored.agg(
                F.avg(F.when(label.isNotNull(), (F.col("prediction") == label).cast("double"))).alias("agreement"),
                F.avg("confidence").alias("mean_confidence"),
                F.count_distinct("prediction").alias("classes"),
            ).select(F.lit(name).alias("model_name"), "agreement", "mean_confidence", "classes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def confusion_counts(buildings: DataFrame, models: dict[str, Ensemble], label: str = "cluster_kmeans") -> DataFrame:
    """(model_name, label, prediction, n) over rows with a non-null label."""
    parts = []
    for name, ens in models.items():
        scored = classifier_scores(buildings.where(F.col(label).isNotNull()), ens, [ID, label])
        parts.append(
            scored.groupBy(F.col(label).cast("int").alias("label"), "prediction").count()
            .select(F.lit(name).alias("model_name"), "label", "prediction", F.col("count").alias("n"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_from_confusion(conf: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy and support-weighted precision, recall, F1 from confusion counts.

    Works on the small (model, label, prediction) count table only.
    """
    per_label = conf.groupBy("model_name", F.col("label").alias("cls")).agg(
        F.sum("n").alias("actual"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp")
    )
    per_pred = conf.groupBy("model_name", F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    classes = per_label.select("model_name", "cls").unionByName(per_pred.select("model_name", "cls")).distinct()
    t = (
        classes.join(per_label, ["model_name", "cls"], "left").join(per_pred, ["model_name", "cls"], "left")
        .fillna(0, ["actual", "tp", "predicted"])
    )
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    t = t.withColumns({"p": prec, "r": rec})
    t = t.withColumn("f", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    out = t.groupBy("model_name").agg(
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.avg(F.when(F.col("actual") > 0, F.col("r"))).alias("balanced_accuracy"),
        (F.sum(F.col("p") * F.col("actual")) / F.sum("actual")).alias("precision"),
        (F.sum(F.col("r") * F.col("actual")) / F.sum("actual")).alias("recall"),
        (F.sum(F.col("f") * F.col("actual")) / F.sum("actual")).alias("f1"),
    )
    w = Window.orderBy(F.col("f1").desc(), F.col("model_name").cast("binary"))
    return out.withColumn("rank", F.row_number().over(w))


def classification_metrics(buildings: DataFrame, models: dict[str, Ensemble]) -> DataFrame:
    return metrics_from_confusion(confusion_counts(buildings, models))


def observed_agents(buildings: DataFrame) -> DataFrame:
    """(osm_id, observed) = the threshold allocation, one row per building row."""
    from walkscape.operators.indices import allocate_threshold

    return allocate_threshold(buildings).select(ID, F.col("agents").alias("observed"))


def predict_residuals(buildings: DataFrame, ens: Ensemble, clip: bool = True) -> DataFrame:
    """Observed allocation, stored-model prediction (clipped at 0 by default) and residual."""
    from walkscape.operators.indices import weighted_index_column

    a = weighted_index_column(buildings, impute="median")
    with_obs = _with_observed(buildings, a)
    scored = regression_scores(with_obs, ens, [ID, "observed"])
    pred = F.greatest(F.col("prediction"), F.lit(0.0)) if clip else F.col("prediction")
    return scored.select(ID, "observed", pred.alias("prediction")).withColumn(
        "residual", F.col("observed") - F.col("prediction")
    )


def _with_observed(buildings: DataFrame, index: Column, total: float = AGENTS_TOTAL,
                   threshold: float = AGENT_THRESHOLD) -> DataFrame:
    """Add ``_a`` (median-imputed weighted index) and ``observed`` (its threshold allocation)."""
    df = buildings.withColumn("_a", index)
    qualifies = F.lit(5.0) * F.col("_a") >= F.lit(threshold)
    row = df.agg(F.sum(F.when(qualifies, F.col("_a"))).alias("s"), F.count_if(qualifies).alias("n")).first()
    if not row["n"]:
        raise ValueError(f"no building reaches the index threshold {threshold}")
    return df.withColumn("observed", F.when(qualifies, F.lit(total) * F.col("_a") / F.lit(row["s"])).otherwise(0.0))


def normalise_predictions(buildings: DataFrame, ens: Ensemble, total: float = AGENTS_TOTAL,
                          threshold: float = AGENT_THRESHOLD) -> DataFrame:
    """Clip predictions at 0, zero rows under the index threshold, rescale to ``total``."""
    from walkscape.operators.indices import weighted_index_column

    a = weighted_index_column(buildings, impute="median")
    scored = regression_scores(buildings.withColumn("_a", a), ens, [ID, "_a"])
    p = F.when(F.lit(5.0) * F.col("_a") < F.lit(threshold), F.lit(0.0)).otherwise(F.greatest(F.col("prediction"), F.lit(0.0)))
    scored = scored.withColumn("_p", p)
    s = scored.agg(F.sum("_p").alias("s")).first()["s"] or 0.0
    agents = F.lit(0.0) if s == 0 else F.lit(float(total)) * F.col("_p") / F.lit(float(s))
    return scored.select(ID, agents.alias("agents"))


def regression_metrics(pairs: DataFrame, observed: str = "observed", predicted: str = "prediction") -> DataFrame:
    """R² (1 − MSE / population variance), RMSE, MAE and bias of predictions against observations."""
    e = F.col(predicted) - F.col(observed)
    agg = pairs.agg(
        F.avg(e * e).alias("mse"), F.var_pop(observed).alias("var"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
    )
    return agg.select(
        F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"),
        F.sqrt("mse").alias("rmse"), "mae", "bias",
    )


def perturbation_effects(buildings: DataFrame, ens: Ensemble) -> DataFrame:
    """Per building row and feature: the quartile that moves the predicted-class probability most.

    Quartiles are exact percentiles of each feature over all rows (fitted
    first); the 3 × features re-scorings of each row run vectorised per batch.
    """
    from walkscape.functions.quantiles import exact_quantiles

    feats = ens.features
    k = len(feats)
    refs, _ = exact_quantiles(buildings, [feature_expr(f) for f in feats], [0.25, 0.5, 0.75])
    refs = np.array([[v if v is not None else 0.0 for v in r] for r in refs])
    src = with_features(buildings, feats, [ID])
    schema = T.StructType([
        T.StructField(ID, T.LongType()), T.StructField("feature", T.StringType()),
        T.StructField("tested_value", T.DoubleType()), T.StructField("effect", T.DoubleType()),
        T.StructField("stable", T.BooleanType()),
    ])

    def run(batches):
        for pdf in batches:
            x = _matrix(pdf, k)
            n = len(pdf)
            if n == 0:
                continue
            base = ens.predict_proba(x)
            pred = base.argmax(axis=1)
            p0 = base[np.arange(n), pred]
            best_val = np.zeros((n, k))
            best_eff = np.zeros((n, k))
            for j in range(k):
                effects = np.zeros((n, 3))
                for q in range(3):
                    xm = x.copy()
                    xm[:, j] = refs[j, q]
                    effects[:, q] = p0 - ens.predict_proba(xm)[np.arange(n), pred]
                pick = np.abs(effects).argmax(axis=1)  # first of Q1, median, Q3 on ties
                eff = effects[np.arange(n), pick]
                zero = np.all(effects == 0, axis=1)
                best_eff[:, j] = np.where(zero, 0.0, eff)
                best_val[:, j] = np.where(zero, x[:, j], refs[j, pick])
            stable = ~(np.abs(best_eff) > 1e-10).any(axis=1)
            yield pd.DataFrame({
                ID: np.repeat(pdf[ID].to_numpy(), k),
                "feature": np.tile(np.array(feats, dtype=object), n),
                "tested_value": best_val.reshape(-1),
                "effect": best_eff.reshape(-1),
                "stable": np.repeat(stable, k),
            })

    return src.mapInPandas(run, schema)


def load_models(tree_nodes: DataFrame, names: list[str]) -> dict[str, Ensemble]:
    return {n: load_ensemble(tree_nodes, n) for n in names}
