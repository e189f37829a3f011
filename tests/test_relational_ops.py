"""Relational and dimensional operators against brute-force versions on invented rows."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.operators.dimensional import join_as_of, join_current, lookup_enrich, unknown_member
from starmill.operators.relational import (
    key_subset,
    latest_per_key,
    orphan_rows,
    relation_diff,
    rows_diff,
    top_k,
    top_n_per_group,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_nulls_lowest_and_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # Key 1 is hot: it holds about a third of the rows.
        k = 1 if i % 3 == 0 else rng.randint(2, 60)
        a = rng.choice([None, 1, 2, 3])
        b = rng.choice([None, "x", "y"])
        rows.append((k, a, b, i))
    df = spark.createDataFrame(rows, "k bigint, a bigint, b string, v bigint")
    got = {r["k"]: (r["a"], r["b"], r["v"]) for r in latest_per_key(df, "k", ["a", "b"]).collect()}

    def order(r):
        return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3])

    want = {}
    for r in rows:
        if r[0] not in want or order(r) > order(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (r[1], r[2], r[3]) for k, r in want.items()}


def test_key_subset_keeps_all_rows_of_the_smallest_keys(spark):
    keys = spark.createDataFrame([(5,), (1,), (3,), (None,), (3,)], "id bigint")
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")], "k bigint, v string")
    assert _rows(key_subset(facts, keys, "k", 2, keys_column="id")) == [(1, "a"), (1, "b"), (3, "c")]


def test_orphan_rows_counts_null_keys_when_asked(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    got = sorted((r[0] is None, r[0] or 0) for r in orphan_rows(facts, "k", parent, "id").collect())
    assert got == [(False, 2), (True, 0)]
    assert _rows(orphan_rows(facts, "k", parent, "id", null_is_orphan=False)) == [(2,)]


def test_top_n_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("a", 4, 1), ("b", 5, 1)], "g string, item bigint, m bigint")
    got = _rows(top_n_per_group(df, "g", "m", 2).select("g", "item", "rank"))
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 5, 1)]


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(40)], "id bigint, amount double")
    got = top_k(df, [F.col("amount").desc(), F.col("id").asc()], 3).select("position", "id").collect()
    assert [tuple(r) for r in got] == [(1, 6), (2, 13), (3, 20)]


def test_relation_diff_null_equals_null(spark):
    old = spark.createDataFrame([(1, None), (2, 1.0), (3, 1.0)], "id bigint, v double")
    new = spark.createDataFrame([(1, None), (2, 2.0), (4, 1.0)], "id bigint, v double")
    got = sorted((r["id"], r["change"]) for r in relation_diff(old, new, "id", ["v"]).collect())
    assert got == [(2, "changed"), (3, "old_only"), (4, "new_only")]


def test_rows_diff_counts_multiplicity(spark):
    a = spark.createDataFrame([(1,), (1,)], "x bigint")
    b = spark.createDataFrame([(1,)], "x bigint")
    assert [tuple(r) for r in rows_diff(a, b).collect()] == [(1, "unexpected")]


@pytest.mark.parametrize("seed", [1_000_000, 0])
def test_join_as_of_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    t0 = datetime(2024, 1, 1)
    versions = [(k, t0 + timedelta(hours=rng.randint(0, 200)), rng.choice(["DE", "FR", None])) for k in range(1, 8) for _ in range(4)]
    left = [(i, rng.choice([1, 2, 3, 9, None]), t0 + timedelta(hours=rng.randint(-10, 220))) for i in range(200)]
    # A version starting exactly at a row's time applies to it.
    left.append((1000, versions[0][0], versions[0][1]))
    v = spark.createDataFrame(versions, "k bigint, t timestamp_ntz, c string").dropDuplicates(["k", "t"])
    vs = [tuple(r) for r in v.collect()]
    df = spark.createDataFrame(left, "id bigint, k bigint, t timestamp_ntz")
    got = {r["id"]: r["c"] for r in join_as_of(df, v, "k", "t", "k", "t", ["c"]).collect()}
    want = {}
    for i, k, t in left:
        cands = [x for x in vs if x[0] == k and x[1] <= t]
        want[i] = max(cands, key=lambda x: x[1])[2] if cands else None
    assert got == want


def test_join_current_does_not_fan_out(spark):
    hist = spark.createDataFrame([(1, "DE", datetime(2024, 1, 2)), (1, "FR", None), (2, "IT", None)], "k bigint, c string, valid_to timestamp_ntz")
    facts = spark.createDataFrame([(10, 1), (11, 1), (12, 3), (13, None)], "id bigint, k bigint")
    got = _rows(join_current(facts, hist, "k", "k", ["c"]))
    assert got == [(10, 1, "FR"), (11, 1, "FR"), (12, 3, None), (13, None, None)]


def test_lookup_and_unknown_member(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "Z"), (3, None)], "id bigint, code string")
    lk = spark.createDataFrame([("A", "Alpha")], "code string, label string")
    got = _rows(lookup_enrich(facts, lk, "code", "code", ["label"]))
    assert got == [(1, "A", "Alpha"), (2, "Z", None), (3, None, None)]
    keys = spark.createDataFrame([(1, None), (2, "k")], "id bigint, key string")
    assert _rows(unknown_member(keys, ["key"])) == [(1, "-1"), (2, "k")]


def test_distinct_values_drive_a_pivot_and_are_capped(spark):
    from starmill.operators.relational import TooManyValues, distinct_values, pivot_values

    df = spark.createDataFrame([("DE", "tablet", 2), ("DE", "capsule", 1), ("FR", "tablet", None), (None, None, 5)], "c string, t string, q bigint")
    values = distinct_values(df, "t")
    assert values == ["capsule", "tablet"]
    got = sorted(tuple(r) for r in pivot_values(df, ["c"], "t", values, F.sum("q")).collect() if r["c"])
    assert got == [("DE", 1, 2), ("FR", 0, 0)]
    with pytest.raises(TooManyValues):
        distinct_values(df, "t", limit=1)
