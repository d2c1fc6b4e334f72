import numpy as np
import xxhash
from pyspark.sql import functions as F

from inflow.llm.components import components
from inflow.llm.near_copies import allocate, close_pairs, fingerprint, near_copies


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprint_matches_plain_version():
    for text in ("", " \t\n", "one", "One two", "one two three", "a b c d e a b c d e", "é x Y z É w"):
        assert fingerprint(text) == plain_fingerprint(text), text


def test_close_pairs_finds_every_pair_once(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    near = [int(b) ^ int(sum(1 << int(k) for k in rng.choice(63, rng.integers(1, 6), replace=False))) for b in base for _ in range(8)]
    values = sorted({0, -1, 1, 3, 7, 15, *map(int, base), *near})
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = [tuple(r) for r in close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_thresholds_cover_the_distance_and_adapt_to_the_number_of_values():
    even = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for rows in (1e3, 1e6, 1e9, 1e11):
        plan = allocate(even * rows, int(rows), 3)
        assert sum(most + 1 for _, _, most in plan) == 4
        bits = [b for _, group, _ in plan for b in group]
        assert len(bits) == len(set(bits))
    assert len(allocate(even * 1e3, 1000, 3)) > len(allocate(even * 1e11, 10**11, 3))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 300), (201, 200), (200, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, "a b c d"), (2, "A  b\nc d"), (3, None), (4, ""), (5, long), (6, long + " end"), (None, "alone here"), (2, "A b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x")).withColumn("first", F.lit(1))
    got = [(r.doc_id, r.component_id) for r in near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5), (None, None)], key=str)
    assert near_copies(docs.limit(0)).count() == 0
