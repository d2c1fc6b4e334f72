import time

import pytest
from pyspark.sql import functions as F

from inflow.llm.storage import FREE_SHUFFLES, lookup, saved, stored


def shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString(" ")
    return {name for name in files.split() if "/shuffle_" in name}


@pytest.mark.parametrize("keep", [saved, stored, lookup])
def test_finished_steps_leave_no_shuffle_files(spark, keep):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES, None)
    kept = keep(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).agg(F.sum("id").alias("total")))
    assert (kept.count(), kept.agg(F.sum("total")).first()[0]) == (100, 499500)
    assert spark.conf.get(FREE_SHUFFLES, None) == setting
    # The rows of the step itself: later counts shuffle one row for each of their tasks.
    end = time.time() + 5
    while (left := sum(name.endswith(".data") for name in shuffle_files(spark) - before)) > 3 and time.time() < end:
        time.sleep(0.1)
    assert left <= 3
