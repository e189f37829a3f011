"""Streaming jobs on invented arrival files: order, batch cuts and replays do not matter."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.relational import latest_per_key
from starmill.sources import source_schema
from starmill.streaming.keyed import KeyedTable
from starmill.streaming.merge import continuous_aggregate, continuous_revenue, ingest_with_quarantine, stream_merge

T0 = datetime(2024, 1, 1)


def _deliver(spark, rows, schema, folder, files):
    df = spark.createDataFrame(rows, schema)
    df.repartition(files).write.mode("append").parquet(folder)


def _contact_rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        k = rng.randint(1, 25)
        u = T0 + timedelta(hours=rng.randint(0, 100))
        rows.append((k, f"n{i}", "last", rng.choice([None, f"e{i}@x.de"]), rng.choice([" de", "FR", None]), rng.randint(1, 7), u, u, u + timedelta(hours=rng.randint(0, 50))))
    return rows + rows[:15]


def test_stream_merge_is_independent_of_arrival_order_and_replays(spark, tmp_path):
    schema = source_schema("contacts")
    rows = _contact_rows(1)
    order = ["updated_at", "_loaded_at", "email", "country_code", "pipeline_stage_id", "first_name"]
    expected = sorted(tuple(r) for r in latest_per_key(spark.createDataFrame(rows, schema), "id", order).collect())
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    half = len(shuffled) // 2
    _deliver(spark, shuffled[:half], schema, landing, 3)
    stream_merge(spark, landing, schema, "id", order, f"{work}/t", f"{work}/cp", buckets=4, max_files_per_trigger=1)
    _deliver(spark, shuffled[half:], schema, landing, 3)
    got = stream_merge(spark, landing, schema, "id", order, f"{work}/t", f"{work}/cp", buckets=4, max_files_per_trigger=2)
    assert sorted(tuple(r) for r in got.collect()) == expected
    # Replaying every file into the same table (a new checkpoint) changes nothing.
    again = stream_merge(spark, landing, schema, "id", order, f"{work}/t", f"{work}/cp2", buckets=4)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_revenue_follows_deals_out_of_the_won_stage(spark, tmp_path):
    schema = source_schema("deals")
    d = date(2024, 3, 1)
    rows = [
        (1, "a", 1, 6, "100.00", d, T0, T0, T0),
        (2, "b", 1, 6, "50.50", d, T0, T0, T0),
        (3, "c", 1, 6, "n/a", d, T0, T0, T0),
        (4, "d", 1, 5, "70.00", d, T0, T0, T0),
    ]
    later = [
        # deal 2 moves out of the won stage, deal 4 into it on another day
        (2, "b", 1, 7, "50.50", d, T0, T0 + timedelta(1), T0 + timedelta(1)),
        (4, "d", 1, 6, "70.00", d + timedelta(1), T0, T0 + timedelta(1), T0 + timedelta(1)),
        # an older version arriving late changes nothing
        (1, "a", 1, 4, "999.00", d, T0, T0 - timedelta(1), T0 + timedelta(2)),
    ]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    order = ["updated_at", "_loaded_at", "stage_id", "amount"]
    _deliver(spark, rows, schema, landing, 2)
    first = continuous_revenue(spark, landing, schema, f"{work}/s", f"{work}/cp", order, buckets=4)
    assert sorted(tuple(r) for r in first.collect()) == [(d, 2, 150.5)]
    _deliver(spark, later, schema, landing, 2)
    second = continuous_revenue(spark, landing, schema, f"{work}/s", f"{work}/cp", order, buckets=4)
    assert sorted(tuple(r) for r in second.collect()) == [(d, 1, 100.0), (d + timedelta(1), 1, 70.0)]


def test_ingest_quarantines_with_reasons_and_writes_each_id_once(spark, tmp_path):
    schema = source_schema("prescriptions")
    base = (1, 10, 20, 30, 2, date(2024, 1, 1), "tablet", 1.0, None, T0, T0)
    rows = [
        base,
        base,
        (2, None, 20, 30, 1, date(2024, 1, 1), "tablet", 1.0, None, T0, T0),
        (3, 10, None, 30, 1, date(2024, 1, 1), "TABLET", 1.0, None, T0, T0),
        (4, 10, 20, 30, 1, date(2024, 1, 1), " capsule", 1.0, None, T0, T0),
        (5, 10, 20, 30, 1, date(2024, 1, 1), None, 1.0, None, T0, T0),
    ]
    rules = [
        ("contact_id is null", F.col("contact_id").isNull()),
        ("owner_id is null", F.col("owner_id").isNull()),
        ("medication_type not accepted", F.col("medication_type").isNull() | ~F.col("medication_type").isin("tablet")),
    ]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(spark, rows, schema, landing, 3)
    args = (spark, landing, schema, "prescription_id", rules, f"{work}/ok", f"{work}/bad", f"{work}/cp", ["_loaded_at"])
    got = ingest_with_quarantine(*args, buckets=4, max_files_per_trigger=1)
    assert [r["prescription_id"] for r in got.collect()] == [1]
    reasons = sorted((r["prescription_id"], r["reason"]) for r in spark.read.parquet(f"{work}/bad").collect())
    assert reasons == [
        (2, "contact_id is null"),
        (3, "owner_id is null"),
        (4, "medication_type not accepted"),
        (5, "medication_type not accepted"),
    ]
    # Restarting with nothing new adds nothing.
    again = ingest_with_quarantine(*args, buckets=4)
    assert again.count() == 1 and spark.read.parquet(f"{work}/bad").count() == 4


def test_windowed_aggregate_matches_batch_counts_for_timely_rows(spark, tmp_path):
    from starmill.streaming.merge import windowed_aggregate

    schema = source_schema("prescriptions")
    rows = []
    for i in range(60):
        created = T0 + timedelta(hours=7 * i)
        rows.append((i, 1, 2, 3, i % 4, created.date(), "tablet", 1.0, None, created, created))
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(spark, rows[:30], schema, landing, 2)
    measures = {"prescriptions": F.count("*"), "quantity": F.sum("quantity")}
    args = (spark, landing, schema, "created_at", "1 day", "30 days", measures, f"{work}/t", f"{work}/cp")
    windowed_aggregate(*args, buckets=4)
    _deliver(spark, rows[30:], schema, landing, 2)
    got = {r["window_start"].date(): (r["prescriptions"], r["quantity"]) for r in windowed_aggregate(*args, buckets=4).collect()}
    want = {}
    for r in rows:
        d = r[9].date()
        n, q = want.get(d, (0, 0))
        want[d] = (n + 1, q + r[4])
    assert got == want


def test_streams_leave_no_query_running(spark, tmp_path):
    schema = source_schema("contacts")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(spark, _contact_rows(3, n=20), schema, landing, 1)
    stream_merge(spark, landing, schema, "id", ["updated_at"], f"{work}/t", f"{work}/cp", buckets=2)
    assert spark.streams.active == []


def test_a_run_that_fails_midway_loses_nothing(spark, tmp_path, monkeypatch):
    """Fail while batches are stored, while copies are written and before the manifest; then start again."""
    schema, landing, work = StructType.fromDDL("id bigint, at bigint, won int"), f"{tmp_path}/in", f"{tmp_path}/work"

    def deliver(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        return continuous_aggregate(
            spark, landing, schema, "id", ["at"], F.col("won") == 1, F.col("won"), {"n": F.count("*"), "latest": F.sum("at")}, f"{work}/t", f"{work}/cp", 3
        ).collect()

    deliver((1, 1, 1), (2, 1, 1), (3, 1, 0))
    assert [tuple(r) for r in run()] == [(1, 2, 2)]
    real = {n: getattr(KeyedTable, n) for n in ("append", "_write", "_copies")}
    for failing, after_parts in (("append", 0), ("_write", 0), ("_copies", 1)):
        deliver((1, 10 + after_parts, 1), (4, 5, 1), (2, 2, 0))
        calls = []

        def broken(self, *args, failing=failing, after_parts=after_parts, calls=calls):
            calls.append(1)
            if len(calls) > after_parts:
                raise RuntimeError("made to fail")
            return real[failing](self, *args)

        monkeypatch.setattr(KeyedTable, failing, broken)
        # A stream wraps what fails inside a batch.
        with pytest.raises((RuntimeError, StreamingQueryException)):
            run()
        assert len(calls) == after_parts + 1
        monkeypatch.setattr(KeyedTable, failing, real[failing])
        assert [tuple(r) for r in run()] == [(1, 2, 15 + after_parts)]
        assert {r.id: r.at for r in KeyedTable(spark, f"{work}/t", schema, "id", ["at"], 3).rows().collect()} == {1: 10 + after_parts, 2: 2, 3: 1, 4: 5}
