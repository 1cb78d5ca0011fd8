"""Exact lower median and the sketch median against brute force."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tostador.operators.medians import approx_median, lower_median


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=40))
def test_lower_median_is_ceil_half_position(spark, pairs):
    df = spark.createDataFrame(pairs, "k string, v int")
    got = {r["k"]: r["median"] for r in lower_median(df, ["k"], "v").collect()}
    expected = {}
    for k in {k for k, _ in pairs}:
        values = sorted(v for kk, v in pairs if kk == k)
        expected[k] = values[math.ceil(len(values) / 2) - 1]
    assert got == expected


def test_nulls_do_not_vote_and_partitioning_does_not_matter(spark):
    rows = [("a", 1), ("a", None), ("a", 2), ("a", 3), ("a", 4)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert lower_median(df, ["k"], "v").first()["median"] == 2
    assert lower_median(df.repartition(5), ["k"], "v").first()["median"] == 2


def test_approx_median_rank_error_within_bound(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 500) for _ in range(20000)]
    df = spark.createDataFrame([("hot", v) for v in values], "k string, v int").repartition(8)
    got = approx_median(df, ["k"], "v").first()["median"]
    ordered = sorted(values)
    target = math.ceil(len(values) / 2)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    assert min(abs(p - target) for p in positions) <= max(1, len(values) / 10000)
