"""The boosted regressor fits on rows that are split and stored once."""

from walkscape.operators import training
from walkscape.sources.tables import read_buildings


def test_boosted_regressor_does_not_return_to_the_raw_records(spark, small_dir, tmp_path):
    buildings = read_buildings(spark, small_dir)
    raw = str(tmp_path / "buildings")
    buildings.write.parquet(raw)
    _, scored = training.fit_boosted(spark.read.parquet(raw), max_iter=2)
    assert not [f for f in scored.inputFiles() if raw in f]
    assert scored.count() == buildings.count()
