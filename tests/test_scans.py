"""Bucketed scans equal plain per-key windows, with a hot key and NULLs."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmill.operators.scans import (
    carry_last,
    is_first,
    lag_value,
    lead_value,
    next_of,
    ordered_scan,
    previous_of,
    prior_max,
    running_sum,
    sum_so_far,
)

T0 = datetime(2024, 1, 1)


def _data(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        # Key 1 is hot: a third of the rows.
        k = 1 if i % 3 == 0 else rng.randint(2, 40)
        t = T0 + timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append((k, t, i, rng.choice([None, rng.randint(-5, 50)])))
    return spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id bigint, v bigint")


def _as_dict(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_bucketed_scans_equal_plain_windows(spark):
    df = _data(spark)
    order = ["t", "id"]
    bucket = F.to_date("t")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = (
        df.withColumn("lead", F.lead("v").over(w))
        .withColumn("lag", F.lag("v").over(w))
        .withColumn("run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("pmax", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("last", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("first", F.row_number().over(w) == 1)
    )
    assert _as_dict(lead_value(df, "k", order, bucket, "v", "lead"), "lead") == _as_dict(plain, "lead")
    assert _as_dict(lag_value(df, "k", order, bucket, "v", "lag"), "lag") == _as_dict(plain, "lag")
    assert _as_dict(running_sum(df, "k", order, bucket, "v", "run"), "run") == _as_dict(plain, "run")
    assert _as_dict(prior_max(df, "k", order, bucket, "v", "pmax"), "pmax") == _as_dict(plain, "pmax")
    assert _as_dict(carry_last(df, "k", order, bucket, "v", "last"), "last") == _as_dict(plain, "last")
    assert _as_dict(is_first(df, "k", order, bucket, "first"), "first") == _as_dict(plain, "first")


def test_null_keys_and_buckets_scan_as_one_group(spark):
    rows = [(None, T0 + timedelta(days=d), i, i) for i, d in enumerate([0, 1, 1, 5])] + [
        (1, None, 10, 7),
        (1, T0, 11, 8),
        (1, T0 + timedelta(days=3), 12, None),
    ]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id bigint, v bigint")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.withColumn("lag", F.lag("v").over(w)).withColumn("run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bucket = F.to_date("t")
    assert _as_dict(lag_value(df, "k", ["t", "id"], bucket, "v", "lag"), "lag") == _as_dict(plain, "lag")
    assert _as_dict(running_sum(df, "k", ["t", "id"], bucket, "v", "run"), "run") == _as_dict(plain, "run")


def test_scan_joins_back_without_reshuffling_the_rows(spark):
    df = _data(spark)
    out = lag_value(df, "k", ["t", "id"], F.to_date("t"), "v", "lag")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    # a plain equi-join on the window's own partition columns, never a NULL-safe one
    assert "<=>" not in plan
    assert "_scan_k0" in plan and "_scan_bucket" in plan


def test_several_scans_share_their_shuffles(spark):
    df = _data(spark)
    order, bucket = ["t", "id"], F.to_date("t")
    together = ordered_scan(df, "k", order, bucket, lag=previous_of("v"), lead=next_of("v"), run=sum_so_far("v"))
    apart = running_sum(lead_value(lag_value(df, "k", order, bucket, "v", "lag"), "k", order, bucket, "v", "lead"), "k", order, bucket, "v", "run")
    for column in ("lag", "lead", "run"):
        assert _as_dict(together, column) == _as_dict(apart, column)
    shuffles = [f._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for f in (together, apart)]
    assert 0 < 2 * shuffles[0] <= shuffles[1]
