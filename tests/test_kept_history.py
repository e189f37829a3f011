"""A stored history grows by its new versions alone, and a run that stops early is done again."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from starmill.operators.kept_history import KeptHistory
from starmill.plans.history import SNAP_PATIENTS_SQL
from starmill.plans.history_jobs import build_snap_patients_daily_replay
from starmill.plans.model_jobs import build_snap_patients
from starmill.sources import source_schema
from tests.oracle import compare


def day(n):
    return datetime(2025, 8, n)


def contact(i, mail, updated, loaded):
    return (i, "x", "y", mail, "DE", 1, day(1), updated, loaded)


def add(spark, root, *rows):
    spark.createDataFrame(rows, source_schema("contacts")).coalesce(1).write.mode("append").parquet(f"{root}/contacts.parquet")


def run(spark, root):
    return sorted((r.contact_id, r.email, r.valid_from.day, r.valid_to and r.valid_to.day) for r in build_snap_patients(spark, root, folder=f"{root}/kept").collect())


def test_later_calls_add_only_new_versions(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    add(spark, root, contact(1, "a", day(1), day(2)), contact(2, "b", day(1), day(2)), contact(1, "a2", day(3), day(3)))
    first = [(1, "a", 1, 3), (1, "a2", 3, None), (2, "b", 1, None)]
    assert run(spark, root) == first == run(spark, root)
    add(spark, root, contact(1, "late", day(2), day(5)), contact(2, "b2", day(4), day(5)), contact(3, "c", day(5), day(5)))

    # A run that stops before its last line leaves the history as it was.
    real = type(spark.range(1)).coalesce

    def broken(frame, n):
        if frame.columns == ["mark"]:
            raise RuntimeError("made to fail")
        return real(frame, n)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(1)), "coalesce", broken)
        with pytest.raises(RuntimeError):
            run(spark, root)
    second = [(1, "a", 1, 3), (1, "a2", 3, None), (2, "b", 1, 4), (2, "b2", 4, None), (3, "c", 5, None)]
    assert run(spark, root) == second == run(spark, root)
    # The second run stored one closed version and the open ones, not the version closed before.
    stored = spark.read.parquet(f"{root}/kept/versions").where("run = 1")
    assert sorted((r.email, r.is_open) for r in stored.collect()) == [("a2", "true"), ("b", "false"), ("b2", "true"), ("c", "true")]


def test_history_before_any_run_is_empty(spark, tmp_path):
    kept = KeptHistory(spark, f"{tmp_path}/none", StructType.fromDDL("id int, valid_to timestamp_ntz"))
    assert kept.rows().count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_calls_match_sql(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    for _ in range(2):
        compare(build_snap_patients(spark, root, folder=str(tmp_path)), root, SNAP_PATIENTS_SQL)


def test_daily_replay_is_extended_by_later_days(spark, tmp_path):
    root = str(tmp_path)

    def replay():
        rows = build_snap_patients_daily_replay(spark, root, folder=f"{root}/kept").collect()
        return sorted((r.contact_id, r.email, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows)

    # Two changes on one load day open one version only.
    add(spark, root, contact(1, "a", day(1), day(2)), contact(1, "skipped", day(3), day(4)), contact(1, "a2", day(4), day(4)))
    first = [(1, "a", 1, 4), (1, "a2", 4, None)]
    assert replay() == first == replay()
    add(spark, root, contact(1, "late", day(2), day(6)), contact(1, "a3", day(6), day(6)), contact(2, "b", day(5), day(7)))
    second = [(1, "a", 1, 4), (1, "a2", 4, 6), (1, "a3", 6, None), (2, "b", 5, None)]
    assert replay() == second == replay()
    assert spark.read.parquet(f"{root}/kept/versions").where("run = 1 AND email = 'a'").count() == 0
