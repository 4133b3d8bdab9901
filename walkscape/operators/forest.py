"""Random forests whose trees grow side by side, each in a task of its own.

Deep trees have far more nodes than a cluster can count for together, level by
level.  Here every training row is dealt to some of the trees; a tree then grows
from its rows alone.  A tree's rows and the forest's work grow with the table
divided by the number of trees, and no row is left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.session import settle

#: Rows that a tree learns from, if there are as many; with more rows each is drawn less often.
TREE_ROWS = 50_000
#: Values between which a feature can be split.
BINS = 32
#: Nodes whose splits are counted at a time.
NODES_AT_ONCE = 2_000
NODES = "tree int, feature array<tinyint>, threshold array<double>, child array<int>, share array<float>, labels array<string>"


def _edges(values: np.ndarray) -> np.ndarray:
    """Where a feature can be split: at each of a few values, else at quantiles."""
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return distinct[:-1]
    return np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))


def grow_tree(x: np.ndarray, y: np.ndarray, classes: int, rng: np.random.Generator, least: int = 3,
              depth: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a classification tree by Gini impurity, level by level.

    Each node chooses among √p random features, rounded up, and leaves ``least``
    rows or more on both sides.  Returns per node its feature (-1: leaf),
    threshold (at most: first child), first child (the second follows), and the
    classes' shares of its rows.
    """
    n, p = x.shape
    edges = [_edges(x[:, f]) for f in range(p)]
    bins = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    cuts = np.column_stack([np.pad(e, (0, BINS - len(e)), constant_values=np.inf) for e in edges])
    tried = ceil(p**0.5)
    rows, node, first = np.arange(n), np.zeros(n, np.int64), 0  # rows of open nodes; these are numbered from ``first``
    levels, count = [], 1
    for level in range(depth + 1):
        held = np.bincount(node * classes + y[rows], minlength=count * classes).reshape(count, classes)
        feature, threshold, cut = np.full(count, -1, np.int8), np.zeros(count), np.zeros(count, np.int64)
        open_nodes = np.flatnonzero((held.sum(1) >= 2 * least) & (held.max(1) < held.sum(1))) if level < depth else []
        place = np.full(count, -1)
        place[open_nodes] = np.arange(len(open_nodes))
        live = place[node] >= 0
        rows, node = rows[live], node[live]
        order = np.argsort(place[node], kind="stable")
        rows, node = rows[order], node[order]
        for start in range(0, len(open_nodes), NODES_AT_ONCE):
            some = open_nodes[start : start + NODES_AT_ONCE]
            i, j = np.searchsorted(place[node], [start, start + len(some)])
            local, here = place[node[i:j]] - start, rows[i:j]
            choice = rng.random((len(some), p)).argsort(1)[:, :tried]
            cell = (local[:, None] * tried + np.arange(tried)) * BINS + bins[here[:, None], choice[local]]
            left = np.bincount((cell * classes + y[here][:, None]).ravel(), minlength=len(some) * tried * BINS * classes)
            left = left.reshape(len(some), tried, BINS, classes).cumsum(2)
            right = held[some][:, None, None] - left
            n_left, n_right = left.sum(3), right.sum(3)
            pure = (left**2).sum(3) / np.maximum(n_left, 1) + (right**2).sum(3) / np.maximum(n_right, 1)
            pure = np.where((n_left >= least) & (n_right >= least), pure, -1.0).reshape(len(some), -1)
            best = pure.argmax(1)
            gains = pure[np.arange(len(some)), best] > (held[some] ** 2).sum(1) / held[some].sum(1) + 1e-9
            chosen, split = some[gains], best[gains]
            feature[chosen] = choice[gains, split // BINS]
            cut[chosen] = split % BINS
            threshold[chosen] = cuts[cut[chosen], feature[chosen]]
        parents = np.flatnonzero(feature >= 0)
        child = np.zeros(count, np.int64)
        child[parents] = first + count + 2 * np.arange(len(parents))
        levels.append((feature, threshold, child, held / held.sum(1, keepdims=True)))
        if not len(parents):
            break
        live = feature[node] >= 0
        rows, node = rows[live], node[live]
        first += count
        node = child[node] - first + (bins[rows, feature[node]] > cut[node])
        count = 2 * len(parents)
    return tuple(np.concatenate(part) for part in zip(*levels, strict=True))


@dataclass
class Forest:
    """A row per tree in ``trees``: its nodes as arrays, and the labels that the shares belong to."""

    trees: DataFrame
    features: list[str]

    @classmethod
    def fit(cls, rows: DataFrame, label: str, features: list[str], seed: int, n_trees: int = 300,
            tree_rows: int = TREE_ROWS) -> Forest:
        """Grow ``n_trees`` trees from all ``rows``.

        Each row is drawn once or more, each time for a random tree.  With as many
        draws as trees this is the usual bootstrap; larger tables need fewer draws to
        give each tree ``tree_rows`` rows.
        """
        counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
        labels, n = sorted(counts), sum(counts.values())
        draws = min(n_trees, ceil(n_trees * tree_rows / n))

        def grow(key: tuple, drawn: pd.DataFrame) -> pd.DataFrame:
            drawn = drawn.sort_values(list(drawn.columns))  # rows arrive in any order
            rng = np.random.default_rng([seed, key[0]])
            nodes = grow_tree(drawn[features].to_numpy(float), drawn["_class"].to_numpy(np.int64), len(labels), rng)
            return pd.DataFrame([[key[0], *(part.ravel() for part in nodes), labels]],
                                columns=["tree", "feature", "threshold", "child", "share", "labels"])

        number = F.array_position(F.array(*map(F.lit, labels)), F.col(label)) - 1
        draw = F.explode(F.sequence(F.lit(1), F.lit(draws)))
        drawn = (rows.select(*features, number.cast("int").alias("_class"), F.xxhash64(*rows.columns).alias("_row"))
                 .select(*features, "_class", "_row", draw.alias("_draw"))
                 .select(*features, "_class", F.pmod(F.xxhash64(F.lit(seed), "_row", "_draw"), F.lit(n_trees)).cast("int").alias("tree")))
        return cls(settle(drawn.groupBy("tree").applyInPandas(grow, NODES)), features)

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: list[str]) -> Forest:
        return cls(spark.read.schema(NODES).parquet(path), features)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``_predicted_label`` and ``probabilities``, the mean of the shares in the leaves that a row reaches."""
        trees = self.trees.orderBy("tree").toArrow()
        labels = trees["labels"][0].as_py()
        feature, threshold, child, share = ([tree.values.to_numpy() for tree in trees[name]]
                                            for name in ("feature", "threshold", "child", "share"))
        nodes = list(zip(feature, threshold, child, [s.reshape(-1, len(labels)) for s in share], strict=True))
        shared = rows.sparkSession.sparkContext.broadcast(nodes)

        @F.pandas_udf("array<double>")
        def score(*columns: pd.Series) -> pd.Series:
            x = np.column_stack(columns).astype(float)
            total = np.zeros((len(x), len(labels)))
            for feature, threshold, child, share in shared.value:
                at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
                while len(moving := moving[feature[at[moving]] >= 0]):
                    here = at[moving]
                    at[moving] = child[here] + (x[moving, feature[here]] > threshold[here])
                total += share[at]
            return pd.Series(list(total / len(shared.value)))

        scored = rows.withColumn("probabilities", score(*self.features))
        best = F.array_position("probabilities", F.array_max("probabilities"))
        return scored.withColumn("_predicted_label", F.element_at(F.array(*map(F.lit, labels)), best.cast("int")))
