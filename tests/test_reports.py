import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from inflow.plans.log_reports import offset_gap_report, partition_key_skew

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def frame(spark, offsets, keys=None):
    t = dt.datetime(2026, 3, 1)
    keys = keys or [b"k"] * len(offsets)
    return spark.createDataFrame([(k, None, "t", 0, o, t, 0) for o, k in zip(offsets, keys)], SCHEMA)


def gaps(offsets):
    xs = sorted(set(offsets))
    return sorted((a + 1, b - 1) for a, b in zip(xs, xs[1:]) if b - a > 1)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=25))
def test_gaps_across_small_blocks(spark, offsets):
    got = offset_gap_report(frame(spark, offsets + offsets[:3]), block_size=4).collect()
    assert sorted((r.gap_start, r.gap_end) for r in got) == gaps(offsets)
    assert all(r.missing == r.gap_end - r.gap_start + 1 for r in got)


def test_key_skew_ties_and_nulls(spark):
    df = frame(spark, [1, 2, 3, 4, 5, 5], [b"b", b"b", b"a", b"a", None, None])
    r = partition_key_skew(df).first()
    assert (r.records, r.distinct_keys, r.top_key) == (5, 2, "a")
    assert abs(r.top_share - 0.4) < 1e-12
    only_null = partition_key_skew(frame(spark, [1], [None])).first()
    assert only_null.top_key is None and only_null.distinct_keys == 0
