"""The tiled neighbour graph, and statistics on it, against direct computations."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from walkscape.functions import ranks
from walkscape.operators import graph as graphs
from walkscape.operators import neighbours, permutation, spatial


def nearest_by_sorting(ids, xy, k):
    squared = ((xy[:, None] - xy[None]) ** 2).sum(axis=2)
    np.fill_diagonal(squared, np.inf)
    return [[int(ids[j]) for j in np.lexsort((ids, row))[:k]] for row in squared]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_POINTS", 100)
    monkeypatch.setattr(ranks, "RANGE_ROWS", 150)


def city(rng):
    """A dense city, its sparse surroundings, crowded places and far points."""
    places = np.vstack([rng.normal(0, 5, (500, 2)), rng.uniform(-5000, 5000, (120, 2)), np.repeat([[3.0, 4.0], [900.0, 900.0]], 60, axis=0),
                        [[1e6, 1e6], [1e6, -1e6], [-2e6, 5.0]], np.round(rng.normal(0, 3, (100, 2)))])
    return rng.permutation(len(places) * 3)[: len(places)], places


def table(spark, ids, xy):
    return spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in zip(ids, xy)], "id long, x double, y double")


def test_dense_city_with_far_points_equals_sorting(spark, small_tiles):
    ids, xy = city(np.random.default_rng(3))
    found = graphs.build_graph(table(spark, ids, xy), 10)
    got = {r.id: r.dst for r in found.nodes.collect()}
    assert found.nodes.select("tile").distinct().count() == 9
    assert [got[i] for i in ids] == nearest_by_sorting(ids, xy, 10)


def test_lags_and_permutations_equal_direct_sums(spark, small_tiles):
    ids, xy = city(np.random.default_rng(8))
    found = graphs.build_graph(table(spark, ids, xy), 7)
    rng = np.random.default_rng(1)
    v = {int(i): rng.normal(size=2).tolist() for i in ids}
    values = spark.createDataFrame(list(v.items()), "id long, v array<double>")
    nodes = {r.id: r for r in found.nodes.collect()}
    for row in graphs.lags(values, found).collect():
        assert row.v == v[row.id] and np.allclose(row.lag, np.mean([v[j] for j in nodes[row.id].dst], axis=0))
    order = ranks.with_ranks(values, F.xxhash64(F.lit(5), "id"), F.col("id")).orderBy("rank").collect()
    assert [r.rank for r in order] == list(range(len(ids)))
    got = permutation.permuted_products(values, found, 6, 5)
    for p in range(6):
        new = np.empty((len(ids), 2))  # by the points' ranks
        for tile, start in enumerate(range(0, len(ids), 100)):
            share = np.array([r.v for r in order[start : start + 100]])
            new[start : start + 100] = share[permutation.shuffled(len(share), tile, p, 5)]
        assert np.allclose(np.sort(new[:, 0]), np.sort([x[0] for x in v.values()]))
        assert np.allclose(got[:, p], sum(new[n.rank] * new[n.dst_rank].mean(axis=0) for n in nodes.values()))


def test_edges_stay_where_they_are_stored(spark):
    ids, xy = city(np.random.default_rng(4))
    found = graphs.build_graph(table(spark, ids, xy), 5)
    plan = graphs.lags(table(spark, ids, xy).select("id", F.array("x").alias("v")), found)._jdf.queryExecution().executedPlan().toString()
    stored = plan[plan.index("FlatMapCoGroupsInPandas"):].split("\n:- ")[0].split(":-")[1].split("+- Exchange")[0]
    assert "dst_rank" in stored and "Exchange" not in stored


def test_p_values_of_clustered_and_random_values(spark, small_tiles):
    rng = np.random.default_rng(0)
    xy = rng.uniform(0, 1000, (900, 2))
    pts = table(spark, np.arange(900), xy)
    found = graphs.build_graph(pts, 8)
    rows = pts.select(F.col("id").alias("osm_id"), F.col("x").alias("slope"), F.rand(3).alias("noise"), F.lit(1.0).alias("same")).cache()
    slope, noise, same = permutation.moran_permutation_test(rows, found, ["slope", "noise", "same"])
    assert slope["p"] == 1 / 200 and slope["moran_i"] > 0.9 and same["p"] is None
    # Permuting freely, all values at a time, gives the same chance within what 199 draws allow.
    near = np.array([r.dst for r in found.nodes.orderBy("id").collect()])
    z = np.array([r.noise for r in rows.orderBy("osm_id").collect()])
    z -= z.mean()
    drawn = [abs(w @ w[near].mean(axis=1)) for w in (rng.permutation(z) for _ in range(4000))]
    assert abs(noise["p"] - np.mean(np.array(drawn) >= abs(z @ z[near].mean(axis=1)))) < 0.1
    assert np.std(noise["perm_i"]) == pytest.approx(np.std(drawn) / np.sqrt(1 - 2 / np.pi) / (z @ z), rel=0.2)


def test_stored_neighbours_need_little_room(spark):
    rng = np.random.default_rng(2)
    found = graphs.build_graph(table(spark, np.arange(20_000), rng.uniform(0, 1000, (20_000, 2))), 20)
    stored = sum(os.path.getsize(urlparse(f).path) for f in spark.table(found.table).inputFiles())
    assert stored < 4 * 20 * 20_000


def test_outline_leaves_out_what_lies_between_clusters():
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.uniform(0, 1, 500), rng.uniform(99, 100, 30)])
    boxes = neighbours.outline(x, x)
    assert sum(b[4] for b in boxes) == len(x) and not any(b[0] <= 50 <= b[1] for b in boxes)
