"""Type-2 histories kept between runs: each run adds versions and touches only open ones.

A run stores the versions it closed and all that are open after it. Closed versions
are never read or written again, so a run costs what its new rows and the open
versions cost, however long the history is. A run counts once its line is written,
which is the last thing it does; one that stops earlier is simply done again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.history import VALID_TO
from starmill.operators.incremental import mark_literal
from starmill.sources import stored_files


class KeptHistory:
    """A history under ``path`` with the columns of ``schema``, among them ``valid_to``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _last(self):
        return stored_files(self.spark, f"{self.path}/runs", "mark timestamp_ntz, run int").orderBy(F.desc("run")).first()

    def _versions(self) -> DataFrame:
        return stored_files(self.spark, f"{self.path}/versions", StructType([*self.schema, *StructType.fromDDL("run int, is_open boolean")]))

    def extend(self, feed: DataFrame, loaded_at: str, build: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
        """Apply the feed's rows loaded after the last run and return the whole history.

        ``build(rows, open_versions)`` gives those versions as they are after the new
        rows, with the new ones; there are no open versions before the first run.
        """
        last = self._last()
        fresh = feed if last is None else feed.where(F.col(loaded_at) > mark_literal(last["mark"]))
        mark = fresh.agg(F.max(loaded_at)).first()[0]
        if mark is None:
            return self.rows()
        run = 0 if last is None else last["run"] + 1
        still_open = None if last is None else self._versions().where(F.col("is_open") & (F.col("run") == last["run"])).select(*self.schema.names)
        after = build(fresh, still_open).select(*self.schema.names).withColumn("is_open", F.col(VALID_TO).isNull())
        after.write.mode("overwrite").partitionBy("is_open").parquet(f"{self.path}/versions/run={run}")
        line = self.spark.range(1).select(mark_literal(mark).alias("mark"))
        line.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/runs/run={run}")
        return self.rows()

    def rows(self) -> DataFrame:
        """Every closed version, and the versions open after the last run."""
        last = self._last()
        run = -1 if last is None else last["run"]
        current = F.when(F.col("is_open"), F.col("run") == run).otherwise(F.col("run") <= run)
        return self._versions().where(current).select(*self.schema.names)
