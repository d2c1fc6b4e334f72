"""Versions valid at events, compared with a search through all versions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from inflow.operators.as_of import versions_as_of
from inflow.plans.rental_jobs import EVENTS_WITH_RENTAL_VERSION_SQL, run_events_with_rental_version
from frames import assert_same, duck

START = datetime(2026, 3, 1)


def plain(events, versions):
    found = []
    for event in events:
        valid = [v for v in versions if event[1] is not None and v[0] == event[1] and event[2] is not None and (v[1] is None or v[1] <= event[2])]
        latest = max((v[1] or datetime.min for v in valid), default=None)
        found += [(event[0], v[2]) for v in valid if (v[1] or datetime.min) == latest] or [(event[0], None)]
    return sorted(found, key=str)


@pytest.mark.parametrize("slot", ["hour", "day", "month"])
def test_latest_version_of_random_events(spark, slot):
    rng = random.Random(3)

    def time():
        return rng.choice([None, *(START + timedelta(minutes=30 * rng.randrange(400)) for _ in range(12))])

    # Key 1 is busy: a third of all events and versions.
    events = [(i, rng.choice([1, 1, 2, 3, 4, None]), time()) for i in range(300)]
    versions = [(rng.choice([1, 1, 2, 3]), time(), i) for i in range(60)]
    found = versions_as_of(
        spark.createDataFrame(events, "id int, rental int, at timestamp"),
        spark.createDataFrame(versions, "rental int, since timestamp, number int").withColumn("key", F.lit("clash")),
        "rental", "at", "since", slot)
    assert sorted(((r.id, r.version.number if r.version else None) for r in found.collect()), key=str) == plain(events, versions)


def test_store_events_match_reference_sql(spark, tables_dir):
    assert_same(run_events_with_rental_version(spark, tables_dir), duck(tables_dir), EVENTS_WITH_RENTAL_VERSION_SQL)
