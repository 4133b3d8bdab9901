"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from walkscape.operators import clusters, coverage, describe, features, indices, selection
from walkscape.plans import jobs

CASES = [
    ("service_gaps", coverage.SERVICE_GAPS_SQL, True),
    ("access_flags", coverage.ACCESS_FLAGS_SQL, False),
    ("coverage_all", coverage.COVERAGE_ALL_SQL, False),
    ("coverage_summary", coverage.COVERAGE_SUMMARY_SQL, False),
    ("zone_service_gaps", coverage.ZONE_SERVICE_GAPS_SQL, False),
    ("zone_gap_matrix", coverage.ZONE_GAP_MATRIX_SQL, False),
    ("zone_gap_ranking", coverage.ZONE_GAP_RANKING_SQL, False),
    ("service_diversity", coverage.SERVICE_DIVERSITY_SQL, False),
    ("priority_flags", coverage.PRIORITY_FLAGS_SQL, False),
    ("priority_summary", coverage.PRIORITY_SUMMARY_SQL, False),
    ("priority_by_zone", coverage.PRIORITY_BY_ZONE_SQL, False),
    ("describe_numeric", describe.DESCRIBE_NUMERIC_SQL, False),
    ("zone_mean", describe.ZONE_MEAN_SQL, False),
    ("box_summary", describe.BOX_SUMMARY_SQL, False),
    ("correlation_matrix", describe.CORRELATION_MATRIX_SQL, False),
    ("histogram", describe.HISTOGRAM_SQL, True),
    ("impute_zero", features.IMPUTE_ZERO_SQL, False),
    ("impute_median", features.IMPUTE_MEDIAN_SQL, False),
    ("winsorise", features.WINSORISE_SQL, False),
    ("standardise", features.STANDARDISE_SQL, False),
    ("minmax_scale", features.MINMAX_SCALE_SQL, False),
    ("regression_features", features.REGRESSION_FEATURES_SQL, False),
    ("cluster_summary", clusters.CLUSTER_SUMMARY_SQL, False),
    ("cluster_sizes", clusters.CLUSTER_SIZES_SQL, False),
    ("cluster_profiles", clusters.CLUSTER_PROFILES_SQL, False),
    ("cluster_profiles_z", clusters.CLUSTER_PROFILES_Z_SQL, False),
    ("zone_composition", clusters.ZONE_COMPOSITION_SQL, False),
    ("cluster_crosstab", clusters.CLUSTER_CROSSTAB_SQL, False),
    ("index_weighted", indices.INDEX_WEIGHTED_SQL, False),
    ("index_equal", indices.INDEX_EQUAL_SQL, False),
    ("index_log", indices.INDEX_LOG_SQL, False),
    ("index_zone_ranking", indices.INDEX_ZONE_RANKING_SQL, False),
    ("allocate_threshold", indices.ALLOCATE_THRESHOLD_SQL, False),
    ("allocate_rounded", indices.ALLOCATE_ROUNDED_SQL, False),
    ("filter_zones", selection.FILTER_ZONES_SQL, False),
    ("distinct_values", selection.DISTINCT_VALUES_SQL, True),
    ("select_numeric", selection.SELECT_NUMERIC_SQL, False),
    ("drop_incomplete", selection.DROP_INCOMPLETE_SQL, False),
    ("lookup_buildings", selection.LOOKUP_BUILDINGS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, sql, ordered):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, sql, rel=1e-7, ordered=ordered)
