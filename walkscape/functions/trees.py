"""Stored tree ensembles: loading, vectorised traversal and exact Shapley values.

A stored model is a set of node rows (``tree_nodes``): a split sends a row to
``left_child`` when its feature value is ≤ the threshold, else to
``right_child``; leaves carry a regression value and/or class probabilities.
A model definition has a fixed, small size (it does not grow with the data),
so one model's nodes are read once, checked against ``MAX_MODEL_NODES`` and
shipped to the executors inside the task closure.  The per-building work —
traversal, probabilities, contributions — runs in Arrow batches on the
executors with NumPy, one vectorised pass per tree and tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_MODEL_NODES = 2_000_000


@dataclass
class Tree:
    feature: np.ndarray  # int index into Ensemble.features, -1 at a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    leaf_value: np.ndarray
    class_probs: np.ndarray | None  # (nodes, classes), NaN rows at splits
    weight: float
    node_ids: np.ndarray  # stored node id of each position

    @property
    def is_leaf(self) -> np.ndarray:
        return self.feature < 0

    def depth(self) -> int:
        d = np.zeros(len(self.feature), dtype=int)
        for i in range(len(self.feature)):  # nodes in parent-before-child order
            if self.feature[i] >= 0:
                d[self.left[i]] = d[i] + 1
                d[self.right[i]] = d[i] + 1
        return int(d.max()) if len(d) else 0


@dataclass
class Ensemble:
    name: str
    features: list[str]
    trees: list[Tree]
    base_score: float
    n_classes: int

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Leaf position reached in every tree: (rows, trees)."""
        out = np.zeros((x.shape[0], len(self.trees)), dtype=np.int64)
        rows = np.arange(x.shape[0])
        for t, tree in enumerate(self.trees):
            node = np.zeros(x.shape[0], dtype=np.int64)
            for _ in range(len(tree.feature)):
                f = tree.feature[node]
                active = f >= 0
                if not active.any():
                    break
                v = x[rows, np.where(active, f, 0)]
                go_left = v <= tree.threshold[node]
                nxt = np.where(go_left, tree.left[node], tree.right[node])
                node = np.where(active, nxt, node)
            out[:, t] = node
        return out

    def predict_value(self, x: np.ndarray) -> np.ndarray:
        """base_score + Σ tree_weight · leaf_value."""
        lv = self.leaves(x)
        total = np.full(x.shape[0], self.base_score, dtype=float)
        for t, tree in enumerate(self.trees):
            total += tree.weight * np.nan_to_num(tree.leaf_value[lv[:, t]])
        return total

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        """Tree-weight-weighted mean of the reached leaves' class probabilities."""
        lv = self.leaves(x)
        acc = np.zeros((x.shape[0], self.n_classes))
        wsum = 0.0
        for t, tree in enumerate(self.trees):
            acc += tree.weight * np.nan_to_num(tree.class_probs[lv[:, t]])
            wsum += tree.weight
        return acc / wsum if wsum else acc


def load_ensemble(tree_nodes: DataFrame, model_name: str) -> Ensemble:
    """Read one stored model (duplicate node rows collapse to one)."""
    nodes = (
        tree_nodes.where(F.col("model_name") == model_name)
        .dropDuplicates(["tree_id", "node_id"])
    )
    count = nodes.count()
    if count == 0:
        raise ValueError(f"no stored model named {model_name!r}")
    if count > MAX_MODEL_NODES:
        raise ValueError(f"model {model_name!r} has {count} nodes, above the {MAX_MODEL_NODES} limit")
    pdf = nodes.toPandas()
    features = sorted({f for f in pdf["feature"].dropna().unique()})
    fidx = {f: i for i, f in enumerate(features)}
    n_classes = 0
    for probs in pdf["class_probs"].dropna():
        n_classes = max(n_classes, len(probs))
    base = pdf["base_score"].dropna()
    base_score = float(base.iloc[0]) if len(base) else 0.0
    trees = []
    for tid, g in sorted(pdf.groupby("tree_id"), key=lambda kv: kv[0]):
        g = g.sort_values("node_id")
        ids = g["node_id"].to_numpy()
        pos = {int(n): i for i, n in enumerate(ids)}
        # Order positions parent-before-child (breadth first from the root).
        order, queue = [], [pos[0]] if 0 in pos else [0]
        lc, rc = g["left_child"].to_numpy(), g["right_child"].to_numpy()
        seen = set()
        while queue:
            i = queue.pop(0)
            if i in seen:
                continue
            seen.add(i)
            order.append(i)
            for c in (lc[i], rc[i]):
                if c == c and c is not None and int(c) in pos:
                    queue.append(pos[int(c)])
        g = g.iloc[order]
        ids = g["node_id"].to_numpy()
        pos = {int(n): i for i, n in enumerate(ids)}
        feat = np.array([fidx[f] if isinstance(f, str) else -1 for f in g["feature"]], dtype=np.int64)
        left = np.array([pos.get(int(c), 0) if c == c and c is not None else 0 for c in g["left_child"]], dtype=np.int64)
        right = np.array([pos.get(int(c), 0) if c == c and c is not None else 0 for c in g["right_child"]], dtype=np.int64)
        probs = None
        if n_classes:
            probs = np.full((len(g), n_classes), np.nan)
            for i, p in enumerate(g["class_probs"]):
                if p is not None and not (isinstance(p, float) and p != p):
                    probs[i, : len(p)] = p
        trees.append(
            Tree(
                feature=feat,
                threshold=g["threshold"].to_numpy(dtype=float),
                left=left,
                right=right,
                cover=g["cover"].to_numpy(dtype=float),
                gain=np.nan_to_num(g["gain"].to_numpy(dtype=float)),
                leaf_value=g["leaf_value"].to_numpy(dtype=float),
                class_probs=probs,
                weight=float(g["tree_weight"].iloc[0]),
                node_ids=ids.astype(np.int64),
            )
        )
    return Ensemble(model_name, features, trees, base_score, n_classes)


def tree_paths(tree: Tree) -> dict[int, list[tuple[int, bool]]]:
    """Root-to-leaf path of each leaf position: [(split position, went_left), ...]."""
    paths: dict[int, list[tuple[int, bool]]] = {}
    stack = [(0, [])]
    while stack:
        i, path = stack.pop()
        if tree.feature[i] < 0:
            paths[i] = path
            continue
        stack.append((int(tree.right[i]), path + [(i, False)]))
        stack.append((int(tree.left[i]), path + [(i, True)]))
    return paths


def _branch_share(tree: Tree, split: int, left: bool) -> float:
    """The part of a split's cover that goes to one of its children."""
    taken, other = tree.left[split], tree.right[split]
    if not left:
        taken, other = other, taken
    both = tree.cover[taken] + tree.cover[other]
    return float(tree.cover[taken] / both) if both > 0 else 0.5


def shapley_contributions(ens: Ensemble, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Exact Shapley values of the cover-weighted path game, summed over trees.

    Returns (contributions (rows, features), bias).  The game is a sum of one game
    per leaf.  There, a known feature counts 1 if the row keeps to the leaf's path
    at all splits on it, else 0; an unknown one counts the share of the cover that
    does.  The leaf gives its value times the product over the path's features.

    Averaged over all orderings, a feature's part is the integral over t from 0 to 1
    of (known - share) times the product over the others of t*known + (1-t)*share.
    That is a polynomial in t, of a degree below the number of features on the path,
    so Gauss-Legendre points give it exactly.  The work per leaf grows with the square
    of the path's length, however many features the tree uses.
    """
    phi = np.zeros(x.shape)
    bias = ens.base_score
    for tree in ens.trees:
        keeps_left = {i: x[:, tree.feature[i]] <= tree.threshold[i] for i in np.flatnonzero(tree.feature >= 0)}
        for leaf, path in tree_paths(tree).items():
            value = tree.weight * float(np.nan_to_num(tree.leaf_value[leaf]))
            known: dict[int, np.ndarray] = {}
            share: dict[int, float] = {}
            for split, left in path:
                f = int(tree.feature[split])
                known[f] = known.get(f, True) & (keeps_left[split] == left)
                share[f] = share.get(f, 1.0) * _branch_share(tree, split, left)
            bias += value * float(np.prod(list(share.values())))
            if value == 0 or not path:
                continue
            points, weights = np.polynomial.legendre.leggauss((len(share) + 1) // 2)
            t = (points[:, None] + 1) / 2
            factors = [t * known[f] + (1 - t) * share[f] for f in share]
            after = [np.ones_like(factors[0])]  # products of the factors behind each feature
            for factor in factors[:0:-1]:
                after.append(after[-1] * factor)
            before = weights[:, None] / 2 * value
            for f, factor, rest in zip(share, factors, reversed(after), strict=True):
                phi[:, f] += (known[f] - share[f]) * (before * rest).sum(axis=0)
                before = before * factor
    return phi, bias
