"""Permutation test of global Moran's I on a stored neighbour graph."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.functions.ranks import with_ranks
from walkscape.operators.graph import NeighbourGraph, neighbour_ranks
from walkscape.operators.spatial import centred_values, moran_statistics

#: Permutations that are worked out together: a point's values in all of them lie side by side.
TOGETHER = 8
#: Points whose neighbours' values are summed at a time.
BLOCK = 1024


def shuffled(size: int, tile: int, permutation: int, seed: int) -> np.ndarray:
    """Which of the values dealt to a tile each of its points gets in one permutation."""
    return np.random.default_rng([seed, permutation, tile]).permutation(size)


def summed_products(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per column of ``values``, the sum over points of a point's value times all its neighbours' values.

    ``at`` has a column per point: the row of ``values`` that holds its own, then those of its neighbours.
    """
    total = np.zeros(values.shape[1])
    for first in range(0, at.shape[1], BLOCK):
        own, *near = at[:, first : first + BLOCK]
        lag = np.zeros((len(own), values.shape[1]))
        one = np.empty_like(lag)
        for neighbour in near:
            lag += values.take(neighbour, 0, one, "clip")
        total += np.einsum("ij,ij->j", values[own], lag)
    return total


def permuted_products(values: DataFrame, graph: NeighbourGraph, permutations: int, seed: int) -> np.ndarray:
    """Sum of value times lag over all points, per number in ``v`` and permutation of the values.

    One random order deals all values out to the tiles, and each permutation
    shuffles every tile's share by a rule that any task can work out.  So each
    point gets any value with equal chance, and a tile needs only its own
    share and those of the tiles around it, not one row per point and permutation.
    """
    size, k = graph.tile_points, graph.k
    order = with_ranks(values, F.xxhash64(F.lit(seed), "id"), F.col("id"))
    shares = order.groupBy(F.expr(f"cast(rank div {size} as int)").alias("from")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "v"))).alias("share")).select(
        "from", F.size("share").alias("points"), F.flatten("share.v").alias("share"))
    around = graph.halo.select(F.col("tile").alias("to"), F.expr(f"cast(rank div {size} as int)").alias("from")).distinct()
    around = around.union(graph.stored.select(F.col("tile").alias("to"), F.col("tile").alias("from")).distinct())
    sent = around.join(shares, "from")

    def products(nodes: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty:
            return pd.DataFrame({"variable": [], "permutation": [], "total": []})
        shares = [s.reshape(n, -1) for s, n in zip(sent["share"], sent["points"], strict=True)]
        # Of the tiles around, only places that are someone's neighbours need values.
        ranks, at = np.unique(np.column_stack([nodes["rank"].to_numpy(), neighbour_ranks(nodes, k)]), return_inverse=True)
        at = np.ascontiguousarray(at.reshape(len(nodes), -1).T)
        parts = [(t, s, *np.searchsorted(ranks, [t * size, (t + 1) * size])) for t, s in zip(sent["from"].tolist(), shares, strict=True)]
        width, out = shares[0].shape[1], []
        for first in range(0, permutations, TOGETHER):
            some = range(first, min(first + TOGETHER, permutations))
            dealt = np.empty((len(ranks), len(some), width))
            for tile, share, start, end in parts:
                for i, p in enumerate(some):
                    dealt[start:end, i] = share[shuffled(len(share), tile, p, seed)[ranks[start:end] - tile * size]]
            totals = summed_products(dealt.reshape(len(ranks), -1), at).reshape(len(some), width) / k
            out += [(i, p, float(total)) for p, row in zip(some, totals, strict=True) for i, total in enumerate(row)]
        return pd.DataFrame(out, columns=["variable", "permutation", "total"])

    found = graph.stored.select("tile", "rank", "dst_rank_offsets").groupBy("tile").cogroup(sent.groupBy("to")).applyInPandas(
        products, "variable int, permutation int, total double").groupBy("variable", "permutation").agg(F.sum("total").alias("total"))
    rows = found.collect()
    out = np.zeros((1 + max(r["variable"] for r in rows), permutations))
    for r in rows:
        out[r["variable"], r["permutation"]] = r["total"]
    return out


def moran_permutation_test(buildings: DataFrame, graph: NeighbourGraph, variables: list[str],
                           n_perm: int = 199, seed: int = 42) -> list[dict]:
    """Moran's I and the permutation p-value (1 + #{|I_perm| ≥ |I|}) / (n_perm + 1) per variable."""
    stats = moran_statistics(buildings, graph, variables)
    products = permuted_products(centred_values(buildings, stats), graph, n_perm, seed)
    out = []
    for st, product in zip(stats, products, strict=True):
        if st["moran_i"] is None:
            out.append({**st, "p": None})
            continue
        perm_i = (st["n"] / st["s0"]) * product / st["zz"]
        b = int(np.sum(np.abs(perm_i) >= abs(st["moran_i"]) - 1e-12))
        out.append({**st, "p": (1 + b) / (n_perm + 1), "perm_i": perm_i})
    return out
