"""Snapshot diffs, row replication and the upsert, checked against brute force."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tostador.operators import diff, merge


def frame(spark, rows, schema="id string, v string"):
    return spark.createDataFrame(rows, schema)


def test_keyed_diff(spark):
    old = frame(spark, [("1", "a"), ("2", "b"), ("3", None), (None, "z")])
    new = frame(spark, [("2", "c"), ("3", None), ("4", "d"), ("3", None)])
    got = {r["id"]: r["change_type"] for r in diff.keyed_diff(old, new, "id", ["v"]).collect()}
    assert got == {"1": "deleted", "2": "updated", "4": "inserted"}


def test_keyless_diff(spark):
    old = frame(spark, [("a",), ("a",)], "v string")
    new = frame(spark, [("a",)], "v string")
    got = [tuple(r) for r in diff.multiset_diff(old, new, ["v"]).collect()]
    assert got == [("a", "deleted")]


def test_replicate_rows_spreads_large_counts(spark):
    df = frame(spark, [("x", 25), ("y", 3), ("z", 1)], "v string, n bigint")
    got = Counter(r["v"] for r in diff.replicate_rows(df, "n", chunk=4).collect())
    assert got == {"x": 25, "y": 3, "z": 1}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.sampled_from(["a", "b", None]), max_size=8),
    st.lists(st.sampled_from(["a", "b", "c", None]), max_size=8),
)
def test_multiset_diff_matches_brute_force(spark, old_values, new_values):
    old = frame(spark, [(v,) for v in old_values], "v string")
    new = frame(spark, [(v,) for v in new_values], "v string")
    got = Counter((r["v"], r["change_type"]) for r in diff.multiset_diff(old, new, ["v"]).collect())
    a, b = Counter(old_values), Counter(new_values)
    expected = Counter()
    for v, n in (a - b).items():
        expected[(v, "deleted")] = n
    for v, n in (b - a).items():
        expected[(v, "inserted")] = n
    assert got == expected


def test_upsert_replaces_adds_keeps_and_is_repeat_safe(spark):
    schema = "batch int, id string, v string"
    target = frame(spark, [(1, "1", "a"), (1, "2", "b"), (1, None, "n1"), (1, "2", "b")], schema)
    source = frame(spark, [(2, "2", "B"), (2, "3", "c"), (2, None, "n2")], schema)
    once = merge.upsert_by_key(target, source, "id", batch_columns=["batch"])
    got = Counter(tuple(r) for r in once.collect())
    assert got == Counter([(1, "1", "a"), (2, "2", "B"), (2, "3", "c"), (1, None, "n1"), (2, None, "n2")])
    twice = merge.upsert_by_key(once, source, "id", batch_columns=["batch"])
    assert Counter(tuple(r) for r in twice.collect()) == got
