"""Structured Streaming jobs that keep keyed tables current as files arrive.

Each job reads a folder of arriving Parquet files with a declared schema,
processes everything available with ``trigger(availableNow=True)`` and
stops; the checkpoint records which files are done, so the next start
resumes where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions import parse_amount, to_utc_instant, utc_wall
from starmill.streaming.keyed import BUCKET, DEFAULT_BUCKETS, KeyedTable


def _run(stream: DataFrame, fold, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def arriving(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_merge(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: str,
    order_by: Sequence[Column | str],
    target: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold newly arrived files into a keyed table; returns the table as stored."""
    table = KeyedTable(spark, target, schema, key, order_by, buckets)
    _run(arriving(spark, folder, schema, max_files_per_trigger), lambda batch, n: table.append(batch, checkpoint, n), checkpoint)
    table.merge()
    return table.rows()


def continuous_aggregate(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: str,
    order_by: Sequence[Column | str],
    keep: Column,
    group: Column,
    measures: dict[str, Column],
    state: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep an aggregate over the current version of each key current while versions stream in.

    Once the arrived versions are merged into the keyed state (one current row
    per key), the partial aggregates of only the buckets they touched are
    computed again and stored with them, so a key whose new version no longer
    qualifies leaves its old group. ``measures`` must be sums or counts, so
    partials add up. Returns one row per ``_group``.
    """
    table = KeyedTable(spark, state, schema, key, order_by, buckets)

    def partials(current: DataFrame) -> DataFrame:
        return current.where(keep).groupBy(BUCKET, group.alias("_group")).agg(*[m.alias(n) for n, m in measures.items()])

    _run(arriving(spark, folder, schema, max_files_per_trigger), lambda batch, n: table.append(batch, checkpoint, n), checkpoint)
    table.merge(partials)
    shape = partials(spark.createDataFrame([], schema).withColumn(BUCKET, F.lit(0))).drop(BUCKET).schema
    return table.derived(shape).groupBy("_group").agg(*[F.sum(m).alias(m) for m in measures])


def continuous_revenue(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    state: str,
    checkpoint: str,
    order_by: Sequence[Column | str],
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
    won_stage: int = 6,
) -> DataFrame:
    """Daily won-deal revenue kept current while deal versions stream in.

    A deal counts on its close date while its current version is in the won
    stage with a parsed, non-negative amount; money is summed as a decimal
    so partials add up exactly. An amount too large for it adds nothing.
    """
    amount = parse_amount("amount")
    keep = (F.col("stage_id") == won_stage) & amount.isNotNull() & (amount >= 0) & F.col("close_date").isNotNull()
    measures = {"won_deals": F.count("*"), "revenue": F.sum(amount.try_cast("decimal(38,6)"))}
    out = continuous_aggregate(
        spark, folder, schema, "deal_id", order_by, keep, F.col("close_date"), measures,
        state, checkpoint, buckets, max_files_per_trigger,
    )
    return out.select(
        F.col("_group").alias("close_date"),
        F.col("won_deals").cast("bigint").alias("won_deals"),
        F.col("revenue").cast("double").alias("revenue"),
    ).where(F.col("won_deals") > 0)


def ingest_with_quarantine(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: str,
    rules: Sequence[tuple[str, Column]],
    target: str,
    quarantine: str,
    checkpoint: str,
    order_by: Sequence[Column | str],
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest files: rows breaking a rule go to quarantine with the reason, valid rows once per key.

    ``rules`` are ``(reason, violation)`` pairs; the first violated rule is
    the reason. Quarantined rows are written per micro-batch into a folder
    of that batch's id, overwritten on replay, so a replay adds nothing;
    valid rows fold into a keyed table, so each key is stored once.
    """
    reason = None
    for text, violated in rules:
        reason = F.when(violated, F.lit(text)) if reason is None else reason.when(violated, F.lit(text))

    table = KeyedTable(spark, target, schema, key, order_by, buckets)

    def fold(batch: DataFrame, epoch_id: int) -> None:
        tagged = batch.withColumn("_reason", reason).persist()
        try:
            bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
            bad.withColumn("_batch", F.lit(epoch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("_batch").parquet(quarantine)
            table.append(tagged.where(F.col("_reason").isNull()), checkpoint, epoch_id)
        finally:
            tagged.unpersist()

    _run(arriving(spark, folder, schema, max_files_per_trigger), fold, checkpoint)
    table.merge()
    return table.rows()


def windowed_aggregate(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    event_time: str,
    window: str,
    watermark: str,
    measures: dict[str, Column],
    target: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tumbling-window aggregates of an append-only event stream, kept in a keyed table.

    Spark's stateful aggregation holds each window open until the
    watermark (the latest event time minus ``watermark``) passes its end;
    rows arriving after that are dropped by design, so choose the delay
    for the lateness the feed really has. Each micro-batch emits the
    windows it updated (update mode); they are folded into the keyed table
    by window start, the latest micro-batch winning, so a replay rewrites
    the same values. ``event_time`` is a naive UTC timestamp.
    """
    stream = arriving(spark, folder, schema, max_files_per_trigger).withColumn("_event", to_utc_instant(event_time))
    windows = (
        stream.withWatermark("_event", watermark)
        .groupBy(F.window("_event", window).alias("_w"))
        .agg(*[m.alias(n) for n, m in measures.items()])
        .select(
            utc_wall("_w.start").alias("window_start"),
            utc_wall("_w.end").alias("window_end"),
            *measures,
        )
    )

    stored = StructType([*windows.schema, *StructType.fromDDL("_epoch bigint")])
    table = KeyedTable(spark, target, stored, "window_start", ["_epoch"], buckets)
    query = (
        windows.writeStream.outputMode("update")
        .foreachBatch(lambda batch, n: table.append(batch.withColumn("_epoch", F.lit(n).cast("bigint")), checkpoint, n))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    table.merge()
    return table.rows().drop("_epoch")
