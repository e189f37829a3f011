"""Physical plans: filters reach the scan, layouts prune, lookups broadcast, no Python runs."""

from pyspark.sql import functions as F

from starmill.plans import load_jobs
from starmill.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_clustered_fact_prunes_months(spark, data_dir):
    fact = load_jobs.prescriptions_clustered_write(spark, f"{data_dir}/sf0.001")
    files = fact.inputFiles()
    stored = spark.read.parquet(files[0].rsplit("/", 2)[0])
    one_month = stored.where(F.col("_period") == F.lit("2025-03-01").cast("date"))
    plan = _plan(one_month)
    assert "PartitionFilters: [isnotnull(_period" in plan
    # the scan lists only the folders of the filtered month
    scan = one_month._jdf.queryExecution().executedPlan().collectLeaves().head()
    metrics = {k: scan.metrics().apply(k).value() for k in ["numPartitions", "numFiles"]}
    assert metrics["numPartitions"] == 1


def test_fact_broadcasts_the_stage_lookup_and_prunes_columns(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    plan = _plan(wh.fct_deal)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<stage_id:bigint>" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_marts_aggregate_before_joining(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    plan = wh.mrt_patient_prescriptions._jdf.queryExecution().optimizedPlan().toString()
    # the fact is grouped by patient key below the join with the dimension
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [patient_key" in plan[join_at:]
