"""Per-building explanations of stored tree models.

* ``tree_shap``: exact Shapley contributions of the path-dependent
  (cover-weighted) game for every building row and feature.  Contributions
  add over the paths of each tree, vectorised over an Arrow batch, so deep
  trees with many features stay affordable.
* ``shap_importance`` / ``shap_summary``: Spark aggregations of those
  contributions.
* ``lime_explanations``: local weighted ridge models on quartile-discretised
  perturbations.  Perturbation samples depend on a row only through its
  quartile pattern and predicted class, so the distinct keys are explained
  once each (``mapInPandas`` over the shuffled key set), then joined back.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkscape.columns import ID
from walkscape.functions.trees import Ensemble, shapley_contributions
from walkscape.operators.stored_models import BOOSTED_FEATURES, _matrix, feature_expr, with_features
from walkscape.session import cut_lineage


def tree_shap(buildings: DataFrame, ens: Ensemble, features: list[str] = BOOSTED_FEATURES) -> DataFrame:
    """Per building row and feature: value as read, contribution, and the shared bias."""
    k = len(features)
    src = with_features(buildings, features, [ID])
    pos = [features.index(f) for f in ens.features]
    schema = T.StructType([
        T.StructField(ID, T.LongType()), T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("contribution", T.DoubleType()),
        T.StructField("bias", T.DoubleType()),
    ])

    def run(batches):
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            x = _matrix(pdf, k)
            phi_model, bias = shapley_contributions(ens, x[:, pos])
            phi = np.zeros((n, k))
            phi[:, pos] = phi_model
            yield pd.DataFrame({
                ID: np.repeat(pdf[ID].to_numpy(), k),
                "feature": np.tile(np.array(features, dtype=object), n),
                "value": x.reshape(-1),
                "contribution": phi.reshape(-1),
                "bias": np.full(n * k, bias),
            })

    return src.mapInPandas(run, schema)


def _ranked_importance(contrib: DataFrame) -> DataFrame:
    imp = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").cast("binary"))
    return imp.withColumn("rank", F.row_number().over(w))


def shap_importance(contributions: DataFrame) -> DataFrame:
    """Features ranked by mean |contribution| over all rows (ties by feature name)."""
    return _ranked_importance(contributions)


def shap_summary(contributions: DataFrame) -> DataFrame:
    """Beeswarm data: contribution, feature value scaled to [0, 1] (0.5 if constant), feature rank.

    Ranges and ranks are per-feature aggregates (ten rows) joined back by broadcast.
    The contributions are worked out once and kept for both passes.
    """
    contributions = cut_lineage(contributions)
    per_feature = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").cast("binary"))
    per_feature = per_feature.withColumn("rank", F.row_number().over(w))
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.5)).otherwise(
        (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    )
    return contributions.join(F.broadcast(per_feature), "feature").select(
        ID, "feature", "contribution", scaled.alias("scaled"), "rank"
    )


# --- LIME -------------------------------------------------------------------

def _bin_of(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Quartile bin 0..3 of each value: ≤q1, ≤q2, ≤q3, above."""
    return np.searchsorted(q, x, side="left").clip(0, 3)


def _condition(name: str, b: int, q: np.ndarray) -> str:
    if b == 0:
        return f"{name} <= {q[0]:.2f}"
    if b == 3:
        return f"{name} > {q[2]:.2f}"
    return f"{q[b - 1]:.2f} < {name} <= {q[b]:.2f}"


def lime_explanations(buildings: DataFrame, ens: Ensemble, num_samples: int = 5000, seed: int = 42,
                      top: int = 10, kernel_width: float | None = None) -> DataFrame:
    """Top conditions and weights of a local linear model of each row's predicted class.

    Training statistics (quartiles, per-bin means and deviations, bin
    frequencies) are fitted with Spark aggregations.  Perturbations: each
    feature's bin is drawn by its training frequency and a value is drawn
    from a normal with that bin's mean and deviation, clipped to the bin; the
    interpretable input is 1 where the drawn bin equals the row's bin.  The
    weighted ridge (penalty 1, kernel sqrt(exp(−d²/w²)), w = 0.75·√p) is
    fitted once per (quartile pattern, predicted class).
    """
    from walkscape.functions.quantiles import exact_quantiles

    feats = ens.features
    p = len(feats)
    width = kernel_width or 0.75 * np.sqrt(p)
    quart, _ = exact_quantiles(buildings, [feature_expr(f) for f in feats], [0.25, 0.5, 0.75])
    q = np.array([[v if v is not None else 0.0 for v in r] for r in quart])
    # Per-feature, per-bin frequency, mean, deviation, min and max (one aggregation).
    src = with_features(buildings, feats, [ID])
    aggs = []
    for j in range(p):
        x = F.col(f"_f{j}")
        bin_expr = (
            F.when(x <= F.lit(q[j, 0]), 0).when(x <= F.lit(q[j, 1]), 1).when(x <= F.lit(q[j, 2]), 2).otherwise(3)
        )
        for b in range(4):
            inb = bin_expr == b
            aggs += [
                F.count_if(inb).alias(f"n{j}_{b}"), F.avg(F.when(inb, x)).alias(f"m{j}_{b}"),
                F.stddev_pop(F.when(inb, x)).alias(f"s{j}_{b}"), F.min(F.when(inb, x)).alias(f"lo{j}_{b}"),
                F.max(F.when(inb, x)).alias(f"hi{j}_{b}"),
            ]
    stats = src.agg(*aggs).first()
    freq = np.array([[stats[f"n{j}_{b}"] for b in range(4)] for j in range(p)], dtype=float)
    freq = freq / np.maximum(freq.sum(axis=1, keepdims=True), 1)
    cdf = np.cumsum(freq, axis=1)
    mean = np.array([[stats[f"m{j}_{b}"] or 0.0 for b in range(4)] for j in range(p)])
    sd = np.array([[stats[f"s{j}_{b}"] or 0.0 for b in range(4)] for j in range(p)])
    lo = np.array([[stats[f"lo{j}_{b}"] if stats[f"lo{j}_{b}"] is not None else 0.0 for b in range(4)] for j in range(p)])
    hi = np.array([[stats[f"hi{j}_{b}"] if stats[f"hi{j}_{b}"] is not None else 0.0 for b in range(4)] for j in range(p)])

    # Key every row by its quartile pattern and predicted class.
    key_schema = T.StructType([T.StructField(ID, T.LongType()), T.StructField("pattern", T.StringType()),
                               T.StructField("predicted_class", T.IntegerType())])

    def keyed(batches):
        for pdf in batches:
            x = _matrix(pdf, p)
            bins = np.stack([_bin_of(x[:, j], q[j]) for j in range(p)], axis=1) if len(pdf) else np.zeros((0, p), int)
            pred = ens.predict_proba(x).argmax(axis=1) if len(pdf) else np.zeros(0, int)
            yield pd.DataFrame({ID: pdf[ID].to_numpy(), "pattern": ["".join(map(str, r)) for r in bins],
                                "predicted_class": pred.astype("int32")})

    rows = src.mapInPandas(keyed, key_schema)
    out_schema = T.StructType([
        T.StructField("pattern", T.StringType()), T.StructField("predicted_class", T.IntegerType()),
        T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
        T.StructField("condition", T.StringType()), T.StructField("weight", T.DoubleType()),
    ])

    def explain(pdf: pd.DataFrame) -> pd.DataFrame:
        pattern = pdf["pattern"].iloc[0]
        cls = int(pdf["predicted_class"].iloc[0])
        row_bins = np.array([int(c) for c in pattern])
        digest = hashlib.sha256(f"{seed}|{pattern}|{cls}".encode()).digest()
        rng = np.random.default_rng(int.from_bytes(digest[:8], "little"))
        bins = (rng.random((num_samples, p))[:, :, None] >= cdf[None, :, :3]).sum(axis=2)
        vals = rng.normal(mean[np.arange(p), bins], sd[np.arange(p), bins])
        vals = np.clip(vals, lo[np.arange(p), bins], hi[np.arange(p), bins])
        bins[0] = row_bins
        vals[0] = mean[np.arange(p), row_bins]
        z = (bins == row_bins[None, :]).astype(float)
        target = ens.predict_proba(vals)[:, cls]
        d = np.sqrt(((z - 1.0) ** 2).sum(axis=1))
        w = np.sqrt(np.exp(-(d ** 2) / width ** 2))
        # Weighted ridge with intercept (penalty 1 on the coefficients).
        xw = np.hstack([z, np.ones((num_samples, 1))])
        reg = np.eye(p + 1)
        reg[p, p] = 0.0
        a = xw.T @ (xw * w[:, None]) + reg
        coef = np.linalg.solve(a, xw.T @ (w * target))[:p]
        order = sorted(range(p), key=lambda j: (-abs(coef[j]), j))[: min(top, p)]
        return pd.DataFrame({
            "pattern": pattern, "predicted_class": cls, "rank": np.arange(1, len(order) + 1, dtype="int32"),
            "feature": [feats[j] for j in order],
            "condition": [_condition(feats[j], int(row_bins[j]), q[j]) for j in order],
            "weight": [float(coef[j]) for j in order],
        })

    def explain_keys(batches):
        for pdf in batches:
            parts = [explain(pdf.iloc[i:i + 1]) for i in range(len(pdf))]
            if parts:
                yield pd.concat(parts, ignore_index=True)

    # The key set is small in bytes but each key costs a model fit: spread it
    # over all cores explicitly (adaptive coalescing would pack it into one task).
    keys = rows.select("pattern", "predicted_class").distinct()
    spread = max(1, keys.sparkSession.sparkContext.defaultParallelism * 4)
    explained = keys.repartition(spread, "pattern").mapInPandas(explain_keys, out_schema)
    return rows.join(explained, ["pattern", "predicted_class"]).select(
        ID, "predicted_class", "rank", "feature", "condition", "weight"
    )
