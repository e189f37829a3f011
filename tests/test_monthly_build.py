"""The monthly build equals a full rebuild after every run and passes late members on to older facts."""

from datetime import date, datetime

import pytest

from starmill.operators.change_log import ChangeLog
from starmill.plans.monthly_build import WAREHOUSE_INCREMENTAL_BUILD_SQL, MonthlyBuild, warehouse_incremental_build
from starmill.plans.warehouse import Warehouse
from starmill.sources import source_schema
from tests.oracle import compare

MARCH, APRIL, MAY = datetime(2025, 3, 5), datetime(2025, 4, 5), datetime(2025, 5, 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_report_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    compare(warehouse_incremental_build(spark, root), root, WAREHOUSE_INCREMENTAL_BUILD_SQL)


@pytest.fixture()
def raw(spark, tmp_path):
    """Made-up raw tables: a deal and a prescription whose patient, stage and doctor load later."""
    tables = {
        "contacts": [(1, "Ada", "A", "a@x.org", " de", 1, MARCH, MARCH, MARCH), (2, "Bo", "B", None, None, None, MARCH, MARCH, APRIL),
                     (1, "Ada", "A", "a@x.org", "DE", 1, MARCH, MARCH, APRIL), (1, "Ada", "A", "new@x.org", "DE", 1, MARCH, MAY, MAY)],
        "deals": [(10, "first", 2, 7, "5.00", None, MARCH, MARCH, MARCH), (11, "second", 1, 1, "9.00", None, MARCH, MARCH, MARCH),
                  (11, "second", 1, 1, "-1", None, MARCH, APRIL, APRIL), (12, "orphan", 99, 1, "1", None, MARCH, MARCH, MARCH),
                  (13, "none", None, 1, "1", None, MARCH, MARCH, MARCH)],
        "owners": [(5, "Cy", "C", "c@x.org", None, MAY)],
        "pipeline_stages": [(1, "open", 1, 1, 0.5, False, MARCH), (7, "lost", 1, 2, 0.0, True, MAY)],
        "prescriptions": [(20, 2, 5, 3, 1, date(2025, 3, 1), "tablet", 1.0, None, MARCH, MARCH)],
        "products": [(3, "pill", "rx", 2.0, MARCH, MARCH), (3, "pill", "RX", 2.0, MARCH, APRIL)],
        "product_categories": [("RX", "medicine", True)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, source_schema(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _counts(build):
    return {(r.loaded_until.month, r.model): (r.inserted, r.updated, r.removed, r.total_rows) for r in build.report().collect()}


def test_late_members_reach_older_facts_and_repeats_change_nothing(spark, raw, tmp_path):
    build = MonthlyBuild(spark, raw, f"{tmp_path}/state")
    runs = [(None, date(2025, 4, 1)), (date(2025, 4, 1), date(2025, 5, 1)), (date(2025, 5, 1), date(2025, 6, 1))]
    for run in runs:
        build.run(*run)
    expected = {
        (4, "dim_patient"): (1, 0, 0, 1), (5, "dim_patient"): (1, 0, 0, 2), (6, "dim_patient"): (0, 1, 0, 2),
        (4, "dim_product"): (1, 0, 0, 1), (5, "dim_product"): (0, 0, 0, 1), (6, "dim_product"): (0, 0, 0, 1),
        # April brings deal 10 its patient and takes deal 11 below zero; May brings deal 10 its stage.
        (4, "fct_deal"): (4, 0, 0, 4), (5, "fct_deal"): (0, 1, 1, 3), (6, "fct_deal"): (0, 1, 0, 3),
        (4, "fct_prescription"): (1, 0, 0, 1), (5, "fct_prescription"): (0, 1, 0, 1), (6, "fct_prescription"): (0, 1, 0, 1),
    }
    assert _counts(build) == expected
    # A new session that finds the stored state repeats two runs.
    again = MonthlyBuild(spark, raw, f"{tmp_path}/state")
    again.run(*runs[1])
    again.run(*runs[2])
    assert _counts(again) == expected
    full = Warehouse(spark, raw)
    for name, table in again.tables().items():
        assert sorted(map(str, table.collect())) == sorted(map(str, getattr(full, name).collect())), name


def test_last_state_equals_a_full_rebuild(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    build = MonthlyBuild(spark, root, str(tmp_path))
    build.run(None, date(2025, 7, 1))
    build.run(date(2025, 7, 1), date(2027, 1, 1))
    full = Warehouse(spark, root)
    for name, table in build.tables().items():
        assert sorted(map(str, table.collect())) == sorted(map(str, getattr(full, name).collect())), name


def test_start_must_begin_a_month(spark, data_dir):
    with pytest.raises(ValueError):
        warehouse_incremental_build(spark, f"{data_dir}/sf0.001", date(2025, 7, 2))


def test_stored_rows_stay_in_place_when_few_are_touched(spark, tmp_path):
    schema = source_schema("products")
    log = ChangeLog(spark, f"{tmp_path}/log", "product_id", schema)
    rows = spark.createDataFrame([(i, f"pill {i}", "RX", 1.0, MARCH, MARCH) for i in range(100)], schema)
    log.record(date(2025, 4, 1), rows.selectExpr("product_id", f"CAST(NULL AS {schema.simpleString()}) AS before", "struct(*) AS after"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "5000")
    try:
        touched = log.rows(date(2025, 5, 1), spark.range(98, 5000).toDF("product_id"))
        assert "SortMergeJoin" not in touched._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.product_id for r in touched.collect()) == [98, 99]
    finally:
        spark.conf.set(limit, before)
