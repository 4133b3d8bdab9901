"""Rows of trainable classes are found without gathering each class in one place."""

from __future__ import annotations

from walkscape.operators.training import filter_trainable
from walkscape.sources.model_meta import ModelMeta


def test_rows_stay_in_their_tasks_while_classes_are_matched(spark):
    rows = spark.createDataFrame([(i, i % 2 if i < 8 else 9, 1.0, 2.0, 3.0) for i in range(9)], "osm_id long, kind int, a double, b double, c double")
    names = {"target": "kind", "features": ["a", "b", "c"]}
    meta = ModelMeta(**{f: names.get(f) for f in ModelMeta.__dataclass_fields__})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        kept = filter_trainable(rows, meta)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.osm_id for r in kept.collect()) == list(range(8))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
