"""Points for the neighbour graph: rows with valid coordinates, projected once."""

import numpy as np

from walkscape.operators import spatial
from walkscape.sources.tables import read_buildings


def test_projection_is_not_repeated_to_filter_rows(spark, small_dir):
    plan = spatial.points(read_buildings(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    conditions = [line for line in plan.splitlines() if "Filter" in line]
    assert conditions and not any("ATANH" in line.upper() for line in conditions)


def test_points_are_the_rows_with_valid_coordinates(spark):
    rows = [(1, -8.0, 37.0), (2, None, 37.0), (3, float("nan"), 37.0), (4, -8.0, 91.0), (5, 181.0, 37.0)]
    table = spark.createDataFrame(rows, "osm_id long, longitude double, latitude double")
    found = spatial.points(table).collect()
    assert [r["id"] for r in found] == [1] and np.isfinite([found[0]["x"], found[0]["y"]]).all()
