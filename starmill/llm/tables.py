"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.session import run_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine find the package where this process did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


class Workspace:
    """Intermediate tables of one run, under the cluster's shared folder.

    Tables kept here cut the lineage: a lost executor costs only the tasks it was
    running, never the steps before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        share_package(spark)

    def keep(self, table: DataFrame) -> DataFrame:
        """Write the table as a checkpoint; Spark can remove it once nothing refers to it."""
        return table.checkpoint()

    def keep_small(self, table: DataFrame, name: str) -> DataFrame:
        """Write a small table as Parquet, so that Spark knows its size when it plans a join."""
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def text_frame(docs: DataFrame, id_col: str, text_col: str, id_type: str = "long") -> DataFrame:
    """Only the id, by default as a long, and the text, as a string; NULL text becomes empty."""
    return docs.select(
        F.col(id_col).cast(id_type).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
