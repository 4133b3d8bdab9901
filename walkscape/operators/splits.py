"""Seeded train/test splits with exact test-set sizes.

A row's fate depends only on a seeded hash of its values, never on its
position or partition.  The k rows with the smallest keys are selected with an
exact distributed order statistic (see ``functions.quantiles``); only rows that
tie on the threshold key (identical rows) meet in a small window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.columns import SEED
from walkscape.functions.quantiles import order_statistics


def _threshold_flags(df: DataFrame, key: str, stratum: str | None, quotas: dict) -> DataFrame:
    """Add boolean ``_chosen``: the ``quotas[s]`` smallest keys of each stratum s."""
    strata = list(quotas)
    if stratum is None:
        cols = [F.col(key)]
    else:
        cols = [F.when(F.col(stratum) == F.lit(s), F.col(key)) for s in strata]
    ranks = [[quotas[s] - 1] if quotas[s] > 0 else [] for s in strata]
    stats = order_statistics(df, cols, ranks)
    thresholds = {s: stats[i].get(quotas[s] - 1) for i, s in enumerate(strata)}
    # Rows strictly below the threshold are chosen; rows on it fill the remainder.
    below_aggs = []
    for i, s in enumerate(strata):
        t = thresholds[s]
        if t is None:
            below_aggs.append(F.lit(0).alias(f"b{i}"))
        else:
            below_aggs.append(F.count_if(cols[i] < F.lit(t)).alias(f"b{i}"))
    row = df.agg(*below_aggs).first()
    remainder = {s: quotas[s] - int(row[f"b{i}"]) for i, s in enumerate(strata)}

    def case(fn, whole):
        expr = None
        for i, s in enumerate(strata):
            t = thresholds[s]
            # No threshold: the quota is 0 (choose none) or covers the whole stratum (choose all).
            cond = F.lit(whole and quotas[s] > 0) if t is None else fn(cols[i], t, remainder[s])
            guarded = F.when(cols[i].isNotNull(), cond)
            expr = guarded if expr is None else guarded.otherwise(expr)
        return expr

    on_threshold = case(lambda c, t, r: c == F.lit(t), False)
    below = case(lambda c, t, r: c < F.lit(t), True)
    quota_left = F.lit(0)
    for i, s in enumerate(strata):
        quota_left = F.when(cols[i].isNotNull(), F.lit(remainder[s])).otherwise(quota_left)
    marked = df.withColumn("_tie", F.coalesce(on_threshold, F.lit(False)))
    plain = marked.where(~F.col("_tie")).withColumn("_chosen", F.coalesce(below, F.lit(False)))
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in df.columns if c != key])
    ties = (
        marked.where(F.col("_tie"))
        .withColumn("_n", F.row_number().over(w))
        .withColumn("_chosen", F.col("_n") <= quota_left)
        .drop("_n")
    )
    return plain.unionByName(ties).drop("_tie")


def take_smallest(df: DataFrame, key: str, k: int) -> DataFrame:
    """Exactly min(n, k) rows with the smallest ``key`` (ties among identical rows)."""
    return _threshold_flags(df, key, None, {"_all": k}).where("_chosen").drop("_chosen")


def split_random(df: DataFrame, fraction: float = 0.2, seed: int = SEED, key_columns: list[str] | None = None) -> DataFrame:
    """Add ``split``: exactly ceil(fraction · n) rows 'test', the rest 'train'."""
    from walkscape.operators.selection import row_key

    n = df.count()
    k = int(math.ceil(fraction * n - 1e-9))
    keyed = df.withColumn("_key", row_key(df, seed, key_columns))
    flagged = _threshold_flags(keyed, "_key", None, {"_all": k})
    return flagged.withColumn("split", F.when(F.col("_chosen"), "test").otherwise("train")).drop("_key", "_chosen")


def stratified_quotas(counts: dict[str, int], fraction: float) -> dict[str, int]:
    """Test rows per class: floor shares plus largest remainders (ties to the smaller label)."""
    n = sum(counts.values())
    total = int(math.ceil(fraction * n - 1e-9))
    quotas = {c: int(math.floor(fraction * m)) for c, m in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(fraction * counts[c] - math.floor(fraction * counts[c])), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def split_stratified(df: DataFrame, label: str = "label", fraction: float = 0.25, seed: int = SEED,
                     key_columns: list[str] | None = None) -> DataFrame:
    """Add ``split`` keeping class proportions: per-class quotas by largest remainder."""
    from walkscape.operators.selection import row_key

    counts = {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, fraction)
    keyed = df.withColumn("_key", row_key(df, seed, key_columns))
    flagged = _threshold_flags(keyed, "_key", label, quotas)
    return flagged.withColumn("split", F.when(F.col("_chosen"), "test").otherwise("train")).drop("_key", "_chosen")


def at_most_per_class(rows: DataFrame, label: str, most: int, seed: int, key_columns: list[str]) -> DataFrame:
    """All rows of each class, or ``most`` of them drawn by a seeded hash of ``key_columns``.

    The least hashes are kept per task first, so few rows of a large class are moved.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit(seed), *key_columns))
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")
