"""The build order, skipping of dependants and the publication gate."""

from datetime import datetime

from pyspark.sql import functions as F

from starmill.operators.quality import Check, RowRules
from starmill.plans import check_jobs
from starmill.plans.build import MODELS, build_models, publish_if_passing, silver_checks, warehouse_build
from starmill.plans.model_jobs import build_stg_owners
from starmill.sources import source_schema


def test_gate_keeps_the_last_good_version(spark, tmp_path):
    good = spark.createDataFrame([(1, "ok")], "k bigint, v string")
    bad = spark.createDataFrame([(2, "broken"), (3, "broken")], "k bigint, v string")
    base = str(tmp_path / "published")
    first = publish_if_passing({"mrt_example": good}, {}, base, schema="gate_test")
    assert first == [{"mart": "mrt_example", "failed_checks": 0, "published": True}]
    second = publish_if_passing({"mrt_example": bad}, {"mrt_example": 2}, base, schema="gate_test")
    assert second[0]["published"] is False
    assert [tuple(r) for r in spark.table("gate_test.mrt_example").collect()] == [(1, "ok")]
    publish_if_passing({"mrt_example": bad}, {}, base, schema="gate_test")
    assert spark.table("gate_test.mrt_example").count() == 2


def test_build_skips_only_dependants_of_failing_models(spark, data_dir, tmp_path):
    models, checks, _ = build_models(spark, f"{data_dir}/sf0.001", str(tmp_path / "build"))
    status = {m["model"]: m["status"] for m in models}
    failing = {c["model"] for c in checks if c["status"] == "fail"}
    assert failing <= {"fct_prescription"}
    if failing:
        assert status["mrt_patient_prescriptions"] == "skipped"
    assert all(s == "built" for name, s in status.items() if name != "mrt_patient_prescriptions")
    assert len(checks) == len(silver_checks())


def test_build_report_rows(spark, data_dir):
    report = {r["model"]: (r["rows"], r["status"]) for r in warehouse_build(spark, f"{data_dir}/sf0.001").collect()}
    assert len(report) == 16
    assert report["stg_contacts"][0] == spark.read.parquet(f"{data_dir}/sf0.001/contacts.parquet").count()


def test_failure_store_round_trips_every_violation(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    stored = check_jobs.store_check_failures(spark, root, str(tmp_path / "failures"))
    per_check = {r["check_name"]: r["count"] for r in stored.groupBy("check_name").count().collect()}
    assert per_check["accepted_values_fct_prescription_medication_type"] == check_jobs.check_medication_type_values(spark, root).count()
    assert per_check["not_null_prescriptions_dosage_amount"] > 0
    assert "unique_fct_deal_deal_key" not in per_check


def test_row_rules_are_counted_by_the_write_itself(spark, tmp_path):
    rule = Check("no_nulls", "t", "v", lambda t: t["t"].where("v IS NULL"), row_rule=F.col("v").isNull())
    rows = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "k bigint, v string").repartition(3)
    for frame, n, broken in ((rows, 3, 2), (rows.where("k > 9"), 0, 0), (rows.limit(0), 0, 0)):
        rules = RowRules([rule])
        rules.watch(frame).write.mode("overwrite").parquet(f"{tmp_path}/t")
        assert rules.rows() == n
        assert [(r["failures"], r["status"]) for r in rules.report()] == [(broken, "fail" if broken else "pass")]


def test_a_failing_table_stops_those_that_read_it(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    never = Check("impossible", "dim_patient", None, lambda t: t["dim_patient"], row_rule=F.lit(True))
    dependent = Check("later", "fct_deal", None, lambda t: t["fct_deal"])
    models = [m for m in MODELS if m.name in ("dim_patient", "dim_deal_stage", "fct_deal")]
    built, report, tables = build_models(spark, root, str(tmp_path), models, [never, dependent])
    assert {m["model"]: m["status"] for m in built} == {"dim_patient": "built", "dim_deal_stage": "built", "fct_deal": "skipped"}
    assert [(r["check_name"], r["status"]) for r in report] == [("impossible", "fail"), ("later", "skipped")]
    assert "fct_deal" not in tables and not (tmp_path / "fct_deal").exists()


def test_staging_views_show_rows_that_arrive_later(spark, tmp_path):
    rows = spark.createDataFrame([(7, "a", "b", "c", "d", datetime(2025, 1, 1))], source_schema("owners"))
    rows.write.parquet(f"{tmp_path}/owners.parquet")
    assert build_stg_owners(spark, str(tmp_path)).count() == 1
    rows.write.mode("append").parquet(f"{tmp_path}/owners.parquet")
    assert spark.table("stg_owners").count() == 2
