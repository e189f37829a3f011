"""Sinks: views, rebuilt tables, clustered and partition-replacing writes.

Transformations never write and sinks never transform. Each write goes to a
folder of its own and is read back, so a job never overwrites the folder it
is reading from, and the read-back cuts the lineage for later steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def materialize_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a query under a name, as text that runs anew whenever the name is read.

    A view made from a DataFrame would keep the list of files found when it was made.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return spark.table(name)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> DataFrame:
    """Write a full table as Parquet and return it read back.

    With ``name`` the written folder is also published as a view of that
    name, so readers move to the new content only once it is complete.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    if name:
        out.createOrReplaceTempView(name)
    return out


def stored_files(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The named columns of the Parquet table at ``path``; empty if nothing has been written there yet."""
    try:
        table = spark.read.schema(schema).parquet(path)
        return table.select((StructType.fromDDL(schema) if isinstance(schema, str) else schema).names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def clustered_write(df: DataFrame, path: str, date_col: str, grain: str = "month", part_col: str = "_period") -> DataFrame:
    """Lay a large fact out by period so date-filtered reads skip other files.

    Rows are range-partitioned and sorted on the date, and written into one
    folder per period; a filter on the period column prunes whole folders and
    the sort keeps Parquet min/max statistics tight inside each file.
    """
    period = F.date_trunc(grain, F.col(date_col)).cast("date")
    laid_out = (
        df.withColumn(part_col, period)
        .repartitionByRange(F.col(part_col), F.col(date_col))
        .sortWithinPartitions(date_col)
    )
    laid_out.write.mode("overwrite").partitionBy(part_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; the others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def materialize_table(
    df: DataFrame,
    base: str,
    name: str,
    schema: str | None = None,
    alias: str | None = None,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    tags: Sequence[str] = (),
    default_schema: str = "analytics",
) -> DataFrame:
    """Rebuild a model as a catalog table over Parquet files under ``base``.

    A custom ``schema`` replaces the default one, and an ``alias`` renames
    only the stored object (the model keeps its name). Descriptions and tags
    become table properties and column comments. Every rebuild writes a new
    folder and repoints the table, so readers never see a half-written
    table and the previous folder stays intact.
    """
    spark = df.sparkSession
    db = schema or default_schema
    table = alias or name
    location = f"{base.rstrip('/')}/{db}/{table}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    qualified = f"`{db}`.`{table}`"
    exists = spark.catalog.tableExists(f"{db}.{table}")
    if exists and _columns(spark.table(f"{db}.{table}")) != _columns(df):
        # Dropping an external table leaves its files where they are.
        spark.sql(f"DROP TABLE {qualified}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{db}.{table}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    if comment:
        spark.sql(f"COMMENT ON TABLE {qualified} IS '{_quote(comment)}'")
    props = {"model": name}
    if tags:
        props["tags"] = ",".join(tags)
    assignments = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({assignments})")
    for col, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{col}` COMMENT '{_quote(text)}'")
    return spark.table(f"{db}.{table}")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
