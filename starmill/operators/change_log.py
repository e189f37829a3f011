"""Keyed tables kept between runs as a log of changes.

Every run adds one folder with the rows that it changed, each as it was before
and after. The table as it stands is the newest row of every key, so a run reads
the keys it touches and writes its changes, never the whole table. A repeated run
starts from the state before it and replaces its own folder: it changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.sources import stored_files

RUN = "run"


class ChangeLog:
    """One table of the log: a row per key, of the columns in ``schema``, with runs named by date."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.spark, self.path, self.key = spark, path, key
        row = schema.simpleString()
        self.columns = schema.names
        self.stored = f"{key} {schema[key].dataType.simpleString()}, before {row}, after {row}, {RUN} date"

    def _read(self, runs: Column) -> DataFrame:
        return stored_files(self.spark, self.path, self.stored).where(runs)

    def changes(self, run: date) -> DataFrame:
        """The rows that one run changed: (key, before, after), ``before`` being NULL for a new key."""
        return self._read(F.col(RUN) == F.lit(run)).drop(RUN)

    def rows(self, before: date = date.max, keys: DataFrame | None = None) -> DataFrame:
        """The table as it stood before a run, or as it stands; with ``keys`` only the rows of those keys."""
        log = self._read(F.col(RUN) < F.lit(before))
        if keys is not None:
            log = log.join(self._stored_keys(log, keys), self.key, "left_semi")
        return log.groupBy(self.key).agg(F.max_by("after", RUN).alias("row")).select("row.*")

    def _stored_keys(self, log: DataFrame, keys: DataFrame) -> DataFrame:
        """Those of ``keys`` that the log holds, found without moving its rows.

        They are written, so that Spark knows how few they are and can bring them to
        the log's rows instead of shuffling every row that was ever stored.
        """
        folder = f"{self.path}-keys/{uuid.uuid4().hex}"
        log.select(self.key).join(keys.select(self.key), self.key, "left_semi").distinct().write.parquet(folder)
        return self.spark.read.schema(log.select(self.key).schema).parquet(folder)

    def versions(self, until: date) -> DataFrame:
        """Every row written up to and including a run, outdated ones too: a cheap first look for keys of interest."""
        return self._read(F.col(RUN) <= F.lit(until)).select("after.*", RUN)

    def record(self, run: date, changed: DataFrame) -> None:
        """Store a run's rows (key, before, after), leaving out those that did not change."""
        kept = changed.where(~F.col("before").eqNullSafe(F.col("after")))
        kept.select(self.key, "before", "after").write.mode("overwrite").parquet(f"{self.path}/{RUN}={run}")


def fold_rows(stored: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The winning row of every key on either side, with its stored one: (key, before, after).

    The greatest row by ``order_by`` wins (NULL lowest), then by the remaining columns.
    ``stored`` has one row a key and may have more columns than ``batch``; ``after`` has
    the batch's. One grouped maximum finds both rows, combined before the shuffle.
    """
    cols = batch.columns
    missing = [F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in stored.columns if c not in cols]
    both = stored.withColumn("_stored", F.lit(True)).unionByName(batch.select("*", *missing).withColumn("_stored", F.lit(False)))
    best = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *[c for c in cols if c != key])
    folded = both.groupBy(key).agg(
        F.max(best).alias("_best"), F.max(F.when(F.col("_stored"), F.struct(*stored.columns))).alias("before")
    )
    after = F.struct(*[F.col(c) if c == key else F.col(f"_best.{c}").alias(c) for c in cols])
    return folded.select(key, "before", after.alias("after"))
