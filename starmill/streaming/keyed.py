"""Keyed tables that streams fold into without ever overwriting what they read.

A micro-batch is reduced to one row per key and stored in a folder named after it;
a replayed batch replaces its own folder. Once a run has taken all that arrived,
its batches are merged into new copies of only the hash buckets they touch, and a
manifest that names the current copy of every bucket is written last. A run that
stops anywhere leaves the old copies and the batches in place, and the next run
carries on from them. Copies that no manifest names any more are not read again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.relational import latest_per_key
from starmill.sources import stored_files

BUCKET = "_bucket"
DEFAULT_BUCKETS = 16
_MANIFEST = f"{BUCKET} int, copy int, generation int"


class KeyedTable:
    """One row per key: the greatest by ``order_by`` that ever arrived, whatever the order of arrival.

    Choose ``buckets`` so that one holds a few hundred MB; a table keeps the number it was created with.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, order_by: Sequence[Column | str], buckets: int = DEFAULT_BUCKETS
    ):
        self.spark, self.path, self.schema, self.key, self.order_by, self.buckets = spark, path, schema, key, order_by, buckets
        manifests = stored_files(spark, f"{path}/manifest", _MANIFEST)
        newest = manifests.agg(F.max("generation")).first()[0]
        #: The generation that new batches belong to, until they are merged.
        self.generation = 0 if newest is None else newest + 1
        self.copies = {r[BUCKET]: r["copy"] for r in manifests.where(F.col("generation") == newest).collect()} if self.generation else {}

    def append(self, batch: DataFrame, stream: str, number: int) -> None:
        """Store one micro-batch of the stream with this checkpoint, reduced to a row per key."""
        name = f"{zlib.crc32(stream.encode()):08x}-{number}"
        reduced = latest_per_key(batch.select(*self.schema.names), self.key, self.order_by)
        reduced.write.mode("overwrite").parquet(f"{self._waiting()}/batch={name}")

    def _waiting(self) -> str:
        return f"{self.path}/batches/generation={self.generation}"

    def _copies(self, buckets: Sequence[int]) -> DataFrame:
        paths = [f"{self.path}/rows/copy={self.copies[b]}/{BUCKET}={b}" for b in buckets if b in self.copies]
        full = StructType([*self.schema, *StructType.fromDDL(f"{BUCKET} int")])
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", f"{self.path}/rows").parquet(*paths).select(full.names)

    def rows(self) -> DataFrame:
        """The table as it stands, with batches that are still to be merged."""
        merged = self._copies(list(self.copies)).drop(BUCKET)
        waiting = stored_files(self.spark, self._waiting(), self.schema)
        return merged if waiting.isEmpty() else latest_per_key(merged.unionByName(waiting), self.key, self.order_by)

    def merge(self, derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge the waiting batches into new copies of the buckets they touch.

        ``derive`` makes further rows from the new copies, such as partial aggregates,
        with a bucket each; they are stored beside them and read with ``derived``.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        waiting = stored_files(self.spark, self._waiting(), self.schema).withColumn(BUCKET, bucket)
        touched = [r[0] for r in waiting.select(BUCKET).distinct().collect()]
        if not touched:
            return
        both = self._copies(touched).unionByName(waiting)
        self._write(latest_per_key(both, self.key, self.order_by))
        copies = self.copies | dict.fromkeys(touched, self.generation)
        self.copies = copies
        if derive is not None:
            parts = derive(self._copies(touched))
            parts.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/derived/copy={self.generation}")
        lines = self.spark.createDataFrame(sorted(copies.items()), f"{BUCKET} int, copy int")
        lines.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifest/generation={self.generation}")
        self.generation += 1

    def _write(self, rows: DataFrame) -> None:
        rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/rows/copy={self.generation}")

    def derived(self, schema: StructType) -> DataFrame:
        """The rows that ``merge`` derived from the current copies."""
        parts = stored_files(self.spark, f"{self.path}/derived", StructType([*schema, *StructType.fromDDL(f"{BUCKET} int, copy int")]))
        current = F.lit(False)
        for copy in sorted(set(self.copies.values())):
            current = current | ((F.col("copy") == copy) & F.col(BUCKET).isin([b for b, c in self.copies.items() if c == copy]))
        return parts.where(current).drop(BUCKET, "copy")
