"""Incremental operators on invented targets and batches."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.operators.incremental import (
    SchemaChangeError,
    append_load,
    bounded_merge,
    delete_insert,
    evolve_schema,
    high_water_mark,
    incremental_aggregate,
    lookback_delta,
    merge_upsert,
    microbatch_backfill,
    replace_partitions,
    watermark_delta,
)

S = "k bigint, v string, t timestamp_ntz"
T0 = datetime(2024, 1, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_merge_upsert_updates_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (None, "n", T0)], S)
    batch = spark.createDataFrame([(2, "B", T0), (3, "C", T0), (None, "N", T0)], S)
    once = merge_upsert(target, batch, "k")
    # NULL keys never match, so they insert on every run; keyed rows merge idempotently.
    keyed = batch.where("k IS NOT NULL")
    assert _rows(merge_upsert(merge_upsert(target, keyed, "k"), keyed, "k")) == _rows(merge_upsert(target, keyed, "k"))
    assert _rows(once) == _rows(spark.createDataFrame([(1, "a", T0), (2, "B", T0), (3, "C", T0), (None, "n", T0), (None, "N", T0)], S))


def test_merge_upsert_refuses_repeated_batch_keys_without_an_order(spark):
    batch = spark.createDataFrame([(1, "a", T0), (1, "b", T0 + timedelta(1))], S)
    with pytest.raises(ValueError):
        merge_upsert(None, batch, "k")
    picked = merge_upsert(None, batch, "k", order_by=["t"])
    assert _rows(picked) == [(1, "b", T0 + timedelta(1))]


def test_first_run_and_empty_target_take_everything(spark):
    src = spark.createDataFrame([(1, "a", T0)], S)
    empty = spark.createDataFrame([], S)
    assert watermark_delta(src, None, "t").count() == 1
    assert watermark_delta(src, empty, "t").count() == 1
    assert high_water_mark(empty, "t") is None


def test_watermark_is_strict_and_lookback_catches_late_rows(spark):
    target = spark.createDataFrame([(1, "a", T0 + timedelta(hours=10))], S)
    src = spark.createDataFrame(
        [(1, "tie", T0 + timedelta(hours=10)), (2, "late", T0 + timedelta(hours=8)), (3, "new", T0 + timedelta(hours=11))], S
    )
    assert [r["v"] for r in watermark_delta(src, target, "t").collect()] == ["new"]
    got = sorted(r["v"] for r in lookback_delta(src, target, "t", timedelta(hours=3)).collect())
    assert got == ["late", "new", "tie"]


def test_watermark_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "src")
    spark.createDataFrame([(i, "x", T0 + timedelta(hours=i)) for i in range(50)], S).write.parquet(path)
    src = spark.read.parquet(path)
    target = spark.createDataFrame([(1, "a", T0 + timedelta(hours=40))], S)
    plan = watermark_delta(src, target, "t")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t), GreaterThan(t," in plan


def test_append_keeps_copies(spark):
    a = spark.createDataFrame([(1, "a", T0)], S)
    assert append_load(a, a).count() == 2


def test_delete_insert_replaces_every_row_of_present_keys(spark):
    target = spark.createDataFrame([(1, "a", T0), (1, "b", T0), (2, "c", T0), (None, "d", T0)], S)
    batch = spark.createDataFrame([(1, "x", T0), (None, "y", T0)], S)
    assert _rows(delete_insert(target, batch, "k")) == _rows(
        spark.createDataFrame([(1, "x", T0), (2, "c", T0), (None, "d", T0), (None, "y", T0)], S)
    )


def test_replace_partitions_drops_whole_touched_partitions(spark):
    target = spark.createDataFrame([(1, "a", T0), (2, "b", T0 + timedelta(days=40))], S)
    batch = spark.createDataFrame([(3, "c", T0 + timedelta(days=3))], S)
    got = replace_partitions(target, batch, [F.trunc(F.to_date("t"), "month")])
    assert sorted(r["k"] for r in got.collect()) == [2, 3]


def test_bounded_merge_inserts_again_outside_the_window(spark):
    target = spark.createDataFrame([(1, "old", T0), (2, "recent", T0 + timedelta(days=30))], S)
    batch = spark.createDataFrame([(1, "new1", T0 + timedelta(days=31)), (2, "new2", T0 + timedelta(days=31))], S)
    got = bounded_merge(target, batch, "k", F.col("t") >= F.lit(T0 + timedelta(days=20)))
    assert sorted(r["v"] for r in got.collect()) == ["new1", "new2", "old"]


@pytest.mark.parametrize(
    "policy,columns",
    [
        ("ignore", ["k", "v", "t"]),
        ("append_new_columns", ["k", "v", "t", "extra"]),
        ("sync_all_columns", ["k", "v", "extra"]),
    ],
)
def test_schema_policies(spark, policy, columns):
    target = spark.createDataFrame([(1, "a", T0)], S)
    batch = spark.createDataFrame([(2, "b", "e")], "k bigint, v string, extra string")
    t, b = evolve_schema(target, batch, policy)
    merged = merge_upsert(t, b, "k")
    assert merged.columns == columns
    assert merged.count() == 2


def test_schema_fail_and_type_change_raise(spark):
    target = spark.createDataFrame([(1, "a", T0)], S)
    with pytest.raises(SchemaChangeError):
        evolve_schema(target, spark.createDataFrame([(1, "a")], "k bigint, v string"), "fail")
    with pytest.raises(SchemaChangeError):
        evolve_schema(target, spark.createDataFrame([(1, 2, T0)], "k bigint, v bigint, t timestamp_ntz"), "append_new_columns")


def test_incremental_aggregate_keeps_stored_days_and_counts_later_ones(spark):
    rows = [(1, "a", T0), (2, "a", T0 + timedelta(days=1)), (3, "a", T0 + timedelta(days=1)), (4, "a", T0 + timedelta(days=2))]
    src = spark.createDataFrame(rows, S).withColumn("day", F.to_date("t"))

    def per_day(df):
        return df.groupBy("day").agg(F.count("*").alias("n"))

    stored = per_day(src.where(F.col("k") <= 2))
    got = {r["day"]: r["n"] for r in incremental_aggregate(stored, src, "day", per_day).collect()}
    # the partly loaded last stored day stays partial
    assert got == {T0.date(): 1, (T0 + timedelta(days=1)).date(): 1, (T0 + timedelta(days=2)).date(): 1}
    assert {r["day"]: r["n"] for r in incremental_aggregate(None, src, "day", per_day).collect()}[(T0 + timedelta(days=1)).date()] == 2


def test_microbatch_backfill_is_idempotent(spark):
    src = spark.createDataFrame([(i, "a", T0 + timedelta(hours=12 * i)) for i in range(10)], S)

    def per_day(df):
        return df.groupBy(F.to_date("t").alias("day")).agg(F.count("*").alias("n"))

    existing = per_day(src.where(F.col("k") < 3))
    start, end = (T0 + timedelta(days=1)).date(), (T0 + timedelta(days=3)).date()
    once = microbatch_backfill(existing, src, F.to_date("t"), start, end, per_day)
    twice = microbatch_backfill(once, src, F.to_date("t"), start, end, per_day)
    assert _rows(once) == _rows(twice)
    assert {r["day"]: r["n"] for r in once.collect()} == {T0.date(): 2, start: 2, (T0 + timedelta(days=2)).date(): 2}


def test_full_refresh_rebuilds_and_can_be_forbidden(spark, data_dir):
    from starmill.plans.load_jobs import FullRefreshForbidden, deals_merge_upsert

    root = f"{data_dir}/sf0.001"
    merged = deals_merge_upsert(spark, root)
    rebuilt = deals_merge_upsert(spark, root, full_refresh=True)
    assert sorted(r["deal_id"] for r in merged.collect()) == sorted(r["deal_id"] for r in rebuilt.collect())
    with pytest.raises(FullRefreshForbidden):
        deals_merge_upsert(spark, root, full_refresh=True, allow_full_refresh=False)


def test_a_column_the_batch_lacks_keeps_its_stored_value(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k bigint, v string, w bigint")
    batch = spark.createDataFrame([(2, "c", 5), (3, "d", 6)], "k bigint, v string, x bigint")
    t, b = evolve_schema(target, batch, "append_new_columns", key="k")
    rows = sorted(tuple(r) for r in merge_upsert(t, b, "k").select("k", "v", "w", "x").collect())
    assert rows == [(1, "a", 10, None), (2, "c", 20, 5), (3, "d", None, 6)]
