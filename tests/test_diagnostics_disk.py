"""What the spatial diagnostics leave on disk."""

import os

from pyspark.sql import functions as F

from walkscape.plans import diagnostics
from walkscape.session import checkpoint_root
from walkscape.sources.ingest import ingest
from walkscape.sources.tables import read_buildings


def test_diagnostics_leave_no_uncompressed_checkpoints(spark, small_dir):
    buildings = read_buildings(spark, small_dir)
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    result = diagnostics.run_diagnostics(ingest(buildings)[0], permutations=3)
    left = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert left and not [name for name in left if name.startswith("rdd-")]
    assert result.table.where(F.col("id").isNull()).isEmpty()
