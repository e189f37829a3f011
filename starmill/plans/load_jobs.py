"""Incremental load jobs over the deal and prescription feeds.

Each job plays one scheduled run: the target as it stood before a load-time
cutoff is written and read back as state, the rows loaded since then are
the batch, and the new state is written as the target table. Marks read
from the target become literals, so the scans of the raw feeds skip files
by their statistics.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import parse_amount, to_utc_instant, utc_wall
from starmill.operators.incremental import (
    bounded_merge,
    delete_insert,
    evolve_schema,
    incremental_aggregate,
    mark_literal,
    lookback_delta,
    merge_upsert,
    watermark_delta,
)
from starmill.plans.silver import FCT_PRESCRIPTION_SQL, latest_deals
from starmill.plans.staging import stg_deals, stg_prescriptions
from starmill.plans.warehouse import Warehouse
from starmill.session import run_dir
from starmill.sources import clustered_write, replace_partitions, write_table

DEFAULT_CUTOFF = datetime(2025, 7, 1)


def _split(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    early = df.where(F.col("_loaded_at") < mark_literal(cutoff))
    late = df.where(F.col("_loaded_at") >= mark_literal(cutoff))
    return early, late


def _current(deals: DataFrame) -> DataFrame:
    """One staged row per deal id: its winning version."""
    return stg_deals(latest_deals(deals))


def deals_watermark_load(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Append the deal rows above the target's high-water mark on ``updated_at``."""
    deals = Warehouse(spark, root).source("deals")
    path = f"{run_dir(spark, 'deals_watermark_load')}/deals"
    early, _ = _split(deals, cutoff)
    target = write_table(stg_deals(early), path)
    delta = watermark_delta(deals, target, "updated_at")
    stg_deals(delta).write.mode("append").parquet(path)
    return spark.read.parquet(path)


class FullRefreshForbidden(RuntimeError):
    """Raised when a full refresh is asked for a table that must only grow incrementally."""


def deals_merge_upsert(
    spark: SparkSession,
    root: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    full_refresh: bool = False,
    allow_full_refresh: bool = True,
) -> DataFrame:
    """Upsert the current version of each deal loaded since the cutoff into the deal table.

    A full refresh ignores the stored state and rebuilds from every row,
    unless the table forbids it.
    """
    deals = Warehouse(spark, root).source("deals")
    folder = run_dir(spark, "deals_merge_upsert")
    if full_refresh and not allow_full_refresh:
        raise FullRefreshForbidden("deals table forbids a full refresh")
    if full_refresh:
        return write_table(_current(deals), f"{folder}/rebuilt")
    early, late = _split(deals, cutoff)
    target = write_table(_current(early), f"{folder}/v1")
    return write_table(merge_upsert(target, _current(late), "deal_id"), f"{folder}/v2")


def deals_lookback_load(
    spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF, lookback: timedelta = timedelta(days=3)
) -> DataFrame:
    """Re-read a lookback window below the high-water mark and upsert, catching late rows."""
    deals = Warehouse(spark, root).source("deals")
    folder = run_dir(spark, "deals_lookback_load")
    early, _ = _split(deals, cutoff)
    target = write_table(_current(early), f"{folder}/v1")
    delta = lookback_delta(deals, target, "updated_at", lookback)
    return write_table(merge_upsert(target, _current(delta), "deal_id"), f"{folder}/v2")


def deals_bounded_merge(
    spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF, window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Upsert in which only target rows updated in the last ``window`` before the cutoff may match.

    The target is stored partitioned by the month of ``updated_at``. Only the
    months that can hold matchable rows are read and written again, with the
    batch; every earlier month stays untouched on disk.
    """
    deals = Warehouse(spark, root).source("deals")
    path = f"{run_dir(spark, 'deals_bounded_merge')}/deals"
    early, late = _split(deals, cutoff)
    month = F.trunc(F.to_date(utc_wall("updated_at")), "month")
    _current(early).withColumn("_month", month).write.partitionBy("_month").parquet(path)
    target = spark.read.parquet(path)
    cols = [c for c in target.columns if c != "_month"]
    batch = _current(late)
    boundary = cutoff - window
    matchable = F.col("updated_at") >= to_utc_instant(F.lit(boundary.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    first_open = date(boundary.year, boundary.month, 1)
    merged = bounded_merge(target.where(F.col("_month") >= F.lit(first_open)).select(*cols), batch.select(*cols), "deal_id", matchable)
    # A folder of its own: a month whose rows all moved on leaves nothing behind.
    merged.withColumn("_month", month).write.partitionBy("_month").parquet(f"{path}-open")
    closed = target.where(F.col("_month") < F.lit(first_open)).select(*cols)
    return closed.unionByName(spark.read.schema(merged.schema).parquet(f"{path}-open").select(*cols))


def prescriptions_append_load(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    rx = Warehouse(spark, root).source("prescriptions")
    path = f"{run_dir(spark, 'prescriptions_append_load')}/prescriptions"
    early, late = _split(rx, cutoff)
    write_table(stg_prescriptions(early), path)
    stg_prescriptions(late).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def prescriptions_delete_insert(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Replace every stored row of each contact present in the batch with the batch's rows."""
    rx = Warehouse(spark, root).source("prescriptions")
    folder = run_dir(spark, "prescriptions_delete_insert")
    early, late = _split(rx, cutoff)
    target = write_table(stg_prescriptions(early), f"{folder}/v1")
    return write_table(delete_insert(target, stg_prescriptions(late), "contact_id"), f"{folder}/v2")


def prescriptions_month_overwrite(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Replace whole months of the prescription table with the months present in the batch."""
    rx = Warehouse(spark, root).source("prescriptions")
    path = f"{run_dir(spark, 'prescriptions_month_overwrite')}/prescriptions"
    early, late = _split(rx, cutoff)
    month = F.trunc("prescription_date", "month")
    staged = stg_prescriptions(early)
    staged.withColumn("_month", month).write.partitionBy("_month").parquet(path)
    replace_partitions(stg_prescriptions(late).withColumn("_month", month), path, ["_month"])
    return spark.read.parquet(path).select(*staged.columns)


def daily_deal_activity(deals: DataFrame) -> DataFrame:
    """Deal versions, distinct deals and parsed amount per day of ``updated_at``."""
    return deals.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count("*").alias("versions"),
        F.count_distinct("deal_id").alias("deals"),
        F.coalesce(F.sum(parse_amount("amount")), F.lit(0.0)).alias("amount_total"),
    )


def deals_microbatch_backfill(
    spark: SparkSession,
    root: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    start: date = date(2025, 5, 1),
    end: date = date(2025, 7, 1),
) -> DataFrame:
    """Recompute the day slices in ``[start, end)`` of the daily deal activity table.

    The table is stored partitioned by month. All slices of the range are
    computed in one job from a range-filtered scan; each month overlapping
    the range is rewritten with dynamic partition overwrite from its stored
    days outside the range plus the recomputed days, so every slice in the
    range is replaced as a unit (an emptied slice disappears), days outside
    the range keep their values, and other months stay untouched on disk.
    Rerunning the backfill changes nothing.
    """
    deals = Warehouse(spark, root).source("deals")
    path = f"{run_dir(spark, 'deals_microbatch_backfill')}/daily"
    early, _ = _split(deals, cutoff)
    month = F.trunc("day", "month")
    daily_deal_activity(early).withColumn("_month", month).write.partitionBy("_month").parquet(path)
    stored = spark.read.parquet(path)
    months = _months_between(start, end)
    lo = F.lit(datetime(start.year, start.month, start.day).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(datetime(end.year, end.month, end.day).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    in_range = deals.where((F.col("updated_at") >= lo) & (F.col("updated_at") < hi))
    fresh = daily_deal_activity(in_range)
    outside = (F.col("day") < F.lit(start)) | (F.col("day") >= F.lit(end))
    kept = stored.where(F.col("_month").isin(months) & outside).select(*fresh.columns)
    replace_partitions(kept.unionByName(fresh).withColumn("_month", month), path, ["_month"])
    return spark.read.parquet(path).select("day", "versions", "deals", "amount_total")


def _months_between(start: date, end: date) -> list[date]:
    """First days of the months overlapping ``[start, end)``."""
    out, m = [], date(start.year, start.month, 1)
    while m < end:
        out.append(m)
        m = date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def daily_prescription_counts(rx: DataFrame) -> DataFrame:
    return rx.groupBy("prescription_date").agg(F.count_distinct("prescription_id").alias("prescriptions"))


def daily_prescription_counts_incremental(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Count only the days after the last stored day and merge them on the day."""
    rx = Warehouse(spark, root).source("prescriptions")
    folder = run_dir(spark, "daily_prescription_counts")
    early, _ = _split(rx, cutoff)
    stored = write_table(daily_prescription_counts(early), f"{folder}/v1")
    updated = incremental_aggregate(stored, rx, "prescription_date", daily_prescription_counts)
    return write_table(updated, f"{folder}/v2")


def prescriptions_clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """The prescription fact laid out by month of prescription date."""
    fact = Warehouse(spark, root).fct_prescription
    path = f"{run_dir(spark, 'prescriptions_clustered')}/fct_prescription"
    return clustered_write(fact, path, "prescription_date", "month").select(*fact.columns)


# The loads in DuckDB SQL over the raw tables, stated as the state each run
# must end with.
CUTOFF_SQL = "TIMESTAMP '2025-07-01 00:00:00'"

_DEAL_WINNER_ORDER = (
    "updated_at DESC, _loaded_at DESC, stage_id DESC NULLS LAST, amount DESC NULLS LAST, deal_name DESC NULLS LAST, "
    "contact_id DESC NULLS LAST, close_date DESC NULLS LAST, created_at DESC NULLS LAST"
)


def _staged_deals_sql(src: str) -> str:
    return f"""SELECT deal_id, deal_name, contact_id, stage_id AS pipeline_stage_id,
       CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) END AS amount,
       close_date, _loaded_at AS loaded_at, created_at, updated_at FROM ({src})"""


def _winners_sql(where: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY {_DEAL_WINNER_ORDER}) AS rn
  FROM deals WHERE {where}) WHERE rn = 1"""


_STAGED_RX = """SELECT prescription_id, contact_id, owner_id, product_id, quantity, prescription_date, medication_type,
       dosage_amount, notes, created_at, _loaded_at AS loaded_at, _loaded_at FROM prescriptions"""

DEALS_WATERMARK_LOAD_SQL = f"""
WITH t AS ({_staged_deals_sql(f"SELECT * FROM deals WHERE _loaded_at < {CUTOFF_SQL}")}),
m AS (SELECT max(updated_at) AS mark FROM t)
SELECT * FROM t
UNION ALL
SELECT s.* FROM ({_staged_deals_sql("SELECT * FROM deals")}) s, m WHERE m.mark IS NULL OR s.updated_at > m.mark
"""

DEALS_MERGE_UPSERT_SQL = f"""
WITH t AS ({_staged_deals_sql(_winners_sql(f"_loaded_at < {CUTOFF_SQL}"))}),
b AS ({_staged_deals_sql(_winners_sql(f"_loaded_at >= {CUTOFF_SQL}"))})
SELECT * FROM t WHERE deal_id NOT IN (SELECT deal_id FROM b)
UNION ALL SELECT * FROM b
"""

DEALS_LOOKBACK_LOAD_SQL = f"""
WITH t AS ({_staged_deals_sql(_winners_sql(f"_loaded_at < {CUTOFF_SQL}"))}),
d AS ({_staged_deals_sql(_winners_sql(
    f"updated_at >= (SELECT max(updated_at) FROM deals WHERE _loaded_at < {CUTOFF_SQL}) - INTERVAL 3 DAY"))})
SELECT * FROM t WHERE deal_id NOT IN (SELECT deal_id FROM d)
UNION ALL SELECT * FROM d
"""

DEALS_BOUNDED_MERGE_SQL = f"""
WITH t AS ({_staged_deals_sql(_winners_sql(f"_loaded_at < {CUTOFF_SQL}"))}),
b AS ({_staged_deals_sql(_winners_sql(f"_loaded_at >= {CUTOFF_SQL}"))})
SELECT * FROM t WHERE updated_at < {CUTOFF_SQL} - INTERVAL 30 DAY
UNION ALL SELECT * FROM t WHERE updated_at >= {CUTOFF_SQL} - INTERVAL 30 DAY AND deal_id NOT IN (SELECT deal_id FROM b)
UNION ALL SELECT * FROM b
"""

PRESCRIPTIONS_APPEND_LOAD_SQL = f"""
SELECT * EXCLUDE (_loaded_at) FROM ({_STAGED_RX})
"""

PRESCRIPTIONS_DELETE_INSERT_SQL = f"""
WITH s AS ({_STAGED_RX})
SELECT * EXCLUDE (_loaded_at) FROM s WHERE _loaded_at < {CUTOFF_SQL}
  AND (contact_id IS NULL OR contact_id NOT IN
       (SELECT contact_id FROM s WHERE _loaded_at >= {CUTOFF_SQL} AND contact_id IS NOT NULL))
UNION ALL
SELECT * EXCLUDE (_loaded_at) FROM s WHERE _loaded_at >= {CUTOFF_SQL}
"""

PRESCRIPTIONS_MONTH_OVERWRITE_SQL = f"""
WITH s AS ({_STAGED_RX})
SELECT * EXCLUDE (_loaded_at) FROM s WHERE _loaded_at < {CUTOFF_SQL}
  AND date_trunc('month', prescription_date) NOT IN
      (SELECT date_trunc('month', prescription_date) FROM s WHERE _loaded_at >= {CUTOFF_SQL})
UNION ALL
SELECT * EXCLUDE (_loaded_at) FROM s WHERE _loaded_at >= {CUTOFF_SQL}
"""

_DAILY_ACTIVITY = """SELECT CAST(updated_at AS DATE) AS day, count(*) AS versions, count(DISTINCT deal_id) AS deals,
       coalesce(sum(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?')
                         THEN CAST(trim(amount) AS DOUBLE) END), 0) AS amount_total
FROM deals WHERE {where} GROUP BY 1"""

DEALS_MICROBATCH_BACKFILL_SQL = f"""
SELECT * FROM ({_DAILY_ACTIVITY.format(where=f"_loaded_at < {CUTOFF_SQL}")})
WHERE day < DATE '2025-05-01' OR day >= DATE '2025-07-01'
UNION ALL
SELECT * FROM ({_DAILY_ACTIVITY.format(where="updated_at >= TIMESTAMP '2025-05-01' AND updated_at < TIMESTAMP '2025-07-01'")})
"""

DAILY_PRESCRIPTION_COUNTS_INCREMENTAL_SQL = f"""
WITH stored AS (SELECT prescription_date, count(DISTINCT prescription_id) AS prescriptions FROM prescriptions
                WHERE _loaded_at < {CUTOFF_SQL} GROUP BY 1)
SELECT * FROM stored
UNION ALL
SELECT prescription_date, count(DISTINCT prescription_id) FROM prescriptions
WHERE (SELECT max(prescription_date) FROM stored) IS NULL OR prescription_date > (SELECT max(prescription_date) FROM stored)
GROUP BY 1
"""

PRESCRIPTIONS_CLUSTERED_WRITE_SQL = FCT_PRESCRIPTION_SQL


def contacts_schema_evolution_load(
    spark: SparkSession, target_rows: DataFrame, batch: DataFrame, on_schema_change: str = "append_new_columns"
) -> DataFrame:
    """Upsert a contact batch whose columns may have drifted, under a schema policy.

    The stored target is reconciled with the batch by ``on_schema_change``
    (``ignore``, ``fail``, ``append_new_columns`` or ``sync_all_columns``),
    then the batch is merged by ``contact_id`` and the new state written.
    """
    folder = run_dir(spark, "contacts_schema_evolution")
    target = write_table(target_rows, f"{folder}/v1")
    shaped_target, shaped_batch = evolve_schema(target, batch, on_schema_change, key="contact_id")
    return write_table(merge_upsert(shaped_target, shaped_batch, "contact_id"), f"{folder}/v2")
