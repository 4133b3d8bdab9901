"""Steps of long jobs free what they shuffled."""

import os
import time
from glob import glob

from pyspark.sql import functions as F

from walkscape.llm.common import FREE_SHUFFLES, settle


def test_settling_frees_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[str]:
        return {name for folder in folders for name in glob(f"{folder}/*/shuffle_*.data") if os.path.getsize(name) > 100_000}

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES)
    table = settle(spark.range(2_000_000).select("id", F.rand(1).alias("x")).repartition(4, "id"))
    assert table.count() == 2_000_000 and spark.conf.get(FREE_SHUFFLES) == setting
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
