"""Neighbour graph, projection and Moran statistics against independent NumPy computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from walkscape.functions.projection import PT_TM06
from walkscape.operators import spatial
from walkscape.sources.ingest import ingest
from walkscape.sources.tables import read_buildings


def brute_knn(ids, xy, k):
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2)
    edges = set()
    for i in range(len(ids)):
        order = sorted((d2[i, j], ids[j]) for j in range(len(ids)) if ids[j] != ids[i])
        for _, j in order[:k]:
            edges.add((int(ids[i]), int(j)))
    return edges


def test_small_line_k1(spark):
    pts = spark.createDataFrame([(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 2.0, 0.0), (3, 3.0, 0.0)], "id long, x double, y double")
    edges = {(r.src, r.dst) for r in spatial.knn_edges(pts, 1).collect()}
    assert edges == {(0, 1), (1, 0), (2, 1), (3, 2)}


def test_coincident_points(spark):
    rows = [(1, 5.0, 5.0), (2, 5.0, 5.0), (3, 5.0, 5.0), (4, 900.0, 900.0)]
    pts = spark.createDataFrame(rows, "id long, x double, y double")
    edges = spatial.knn_edges(pts, 2).collect()
    by_src = {}
    for e in edges:
        by_src.setdefault(e.src, []).append(e.dst)
    assert all(len(v) == 2 for v in by_src.values()) and len(by_src) == 4
    assert all(e.src != e.dst for e in edges)
    assert sorted(by_src[4]) == [1, 2]


def test_too_few_points(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0)], "id long, x double, y double")
    with pytest.raises(spatial.TooFewPointsError):
        spatial.knn_edges(pts, 2)


def test_knn_matches_brute_force_on_clustered_points(spark):
    rng = np.random.default_rng(3)
    dense = rng.normal(0, 5, size=(600, 2))
    sparse = rng.uniform(-5000, 5000, size=(150, 2))
    dup = np.repeat(dense[:5], 4, axis=0)  # coincident points
    xy = np.vstack([dense, sparse, dup, [[1e6, 1e6]]])
    ids = np.arange(len(xy)) * 7 + 3
    pts = spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in zip(ids, xy)], "id long, x double, y double")
    got = {(r.src, r.dst) for r in spatial.knn_edges(pts, 10).collect()}
    assert got == brute_knn(ids, xy, 10)


def test_knn_on_ingested_buildings(spark, mid_dir):
    clean, _ = ingest(read_buildings(spark, mid_dir))
    pts = spatial.points(clean).toPandas()
    edges = spatial.knn_edges(spatial.points(clean), 45).toPandas()
    assert len(edges) == 45 * len(pts)
    assert (edges.src != edges.dst).all()
    # exactness on a sample of sources against brute force over all points
    xy = pts[["x", "y"]].to_numpy()
    ids = pts["id"].to_numpy()
    for i in range(0, len(ids), max(1, len(ids) // 40)):
        d2 = ((xy - xy[i]) ** 2).sum(axis=1)
        order = sorted((d2[j], ids[j]) for j in range(len(ids)) if ids[j] != ids[i])[:45]
        want = {int(j) for _, j in order}
        assert set(edges.loc[edges.src == ids[i], "dst"]) == want


def test_projection_origin_and_meridian(spark):
    df = spark.createDataFrame(
        [(PT_TM06.lon0, PT_TM06.lat0), (PT_TM06.lon0, 41.0), (181.0, 0.0), (None, 41.0)], "lon double, lat double"
    )
    from walkscape.functions.projection import add_projection

    rows = add_projection(df, "lon", "lat").collect()
    assert abs(rows[0].x) < 1e-3 and abs(rows[0].y) < 1e-3
    # Northing on the central meridian equals the meridian arc from the origin latitude.
    a, f = PT_TM06.a, 1 / PT_TM06.inv_f
    e2 = f * (2 - f)

    def arc(phi_deg):
        phis = np.linspace(0, math.radians(phi_deg), 200001)
        m = a * (1 - e2) / (1 - e2 * np.sin(phis) ** 2) ** 1.5
        return np.trapezoid(m, phis)

    assert abs(rows[1].y - (arc(41.0) - arc(PT_TM06.lat0))) < 1e-3
    assert abs(rows[1].x) < 1e-6
    assert rows[2].x is None and rows[3].y is None


def test_moran_and_quadrants_small(spark):
    b = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)], "osm_id long, v double")
    edges = spark.createDataFrame([(0, 1, 1.0, 1.0), (1, 0, 1.0, 1.0), (2, 1, 1.0, 1.0), (3, 2, 1.0, 1.0)],
                                  "src long, dst long, distance double, weight double")
    stats = spatial.moran_statistics(b, edges, ["v"])[0]
    assert abs(stats["moran_i"] - 0.4) < 1e-12
    q = {r.osm_id: r for r in spatial.moran_quadrants(b, edges, "v").collect()}
    assert q[0].lag_z == pytest.approx(0.0, abs=1e-12) and q[2].lag_z == pytest.approx(0.0, abs=1e-12)
    assert q[0].quadrant == "Low–High" and q[3].quadrant == "High–High"


def test_moran_constant_is_null(spark):
    b = spark.createDataFrame([(i, 5.0) for i in range(4)], "osm_id long, v double")
    edges = spark.createDataFrame([(0, 1, 1.0, 1.0), (1, 0, 1.0, 1.0), (2, 1, 1.0, 1.0), (3, 2, 1.0, 1.0)],
                                  "src long, dst long, distance double, weight double")
    assert spatial.moran_statistics(b, edges, ["v"])[0]["moran_i"] is None


def test_validate_coordinates_counts_missing(spark):
    df = spark.createDataFrame([(181.0, 0.0), (0.0, 91.0), (None, 41.0), (-8.6, 41.1)], "longitude double, latitude double")
    row = spatial.validate_coordinates(df, 1).first()
    assert (row.rows, row.invalid, row.ok) == (4, 3, False)


def test_moran_matches_numpy_on_buildings(spark, mid_dir):
    clean, _ = ingest(read_buildings(spark, mid_dir))
    edges = spatial.knn_weights(clean, 45)
    got = spatial.moran_statistics(clean, edges, ["numero_servicos_proximos"])[0]["moran_i"]
    vals = {r.osm_id: (r.numero_servicos_proximos or 0) for r in clean.select("osm_id", "numero_servicos_proximos").collect()}
    ids = list(vals)
    z = np.array([vals[i] for i in ids], dtype=float)
    z -= z.mean()
    pos = {i: j for j, i in enumerate(ids)}
    e = edges.toPandas()
    num = sum(w * z[pos[s]] * z[pos[d]] for s, d, w in zip(e.src, e.dst, e.weight))
    want = len(z) / e.weight.sum() * num / (z ** 2).sum()
    assert got == pytest.approx(want, rel=1e-9)


def test_data_root_is_set(data_root):
    assert os.path.isdir(data_root)
