"""First load of a warehouse from seed files: typed tables and a profile of what was loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.session import run_dir
from starmill.sources import seed_load, source_schema, write_table

SEEDS = ("contacts", "deals", "owners", "pipeline_stages", "prescriptions", "products", "product_categories", "country_codes")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, the table's rows, its NULLs and its different values.

    Each column is read and counted by itself, so a task holds the different values of
    one column at a time. Equal values are counted together before the shuffle.
    """
    report, value = None, F.col("value")
    for f in table.schema.fields:
        counted = table.groupBy(F.col(f"`{f.name}`").cast("string").alias("value")).agg(F.count("*").alias("n"))
        row = counted.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_values"),
            F.count(value).alias("distinct_values"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            "*",
        )
        report = row if report is None else report.unionByName(row)
    return report


def load_seeds(spark: SparkSession, folder: str, tables: Sequence[str] = SEEDS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load ``<table>.csv`` of every declared table under ``folder`` with its declared types and store it.

    Returns the stored tables and a profile of their columns.
    """
    target, stored, report = run_dir(spark, "seed_tables"), {}, None
    for name in tables:
        types = {f.name: f.dataType.simpleString() for f in source_schema(name).fields}
        stored[name] = write_table(seed_load(spark, f"{folder}/{name}.csv", types), f"{target}/{name}")
        profile = column_profile(stored[name], name)
        report = profile if report is None else report.unionByName(profile)
    return stored, report
