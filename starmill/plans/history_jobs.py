"""History jobs: snapshots kept between runs, and readers of the contact history.

Histories that are "kept between runs" are built by a first run over the
rows loaded before a cutoff, stored, and extended by a second run over the
later rows, exactly as a scheduled job would do; the published result is
the stored history after the second run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.dimensional import join_as_of, join_current
from starmill.operators.history import current_rows, scd2_merge, scd2_merge_incremental, snapshot_daily_replay, version_counts
from starmill.operators.incremental import mark_literal
from starmill.operators.kept_history import KeptHistory
from starmill.operators.quality import check_one_current
from starmill.plans import history as H
from starmill.plans.warehouse import Warehouse
from starmill.session import history_dir, run_dir
from starmill.sources import write_table


def build_snap_patients_daily_replay(
    spark: SparkSession, root: str, cutoff: datetime = H.FIRST_RUN_UNTIL, folder: str | None = None
) -> DataFrame:
    """Contact history of a daily job over the deduplicated staging view, kept between runs; see ``build_snap_patients``.

    All load days of a run are replayed in one pass, in order.
    """
    contacts = Warehouse(spark, root).source("contacts")
    return H.keep_contact_history(contacts, folder or history_dir(spark, "snap_patients_daily_replay", root), cutoff, snapshot_daily_replay)


def build_product_price_history(
    spark: SparkSession, root: str, cutoff: datetime = H.FIRST_RUN_UNTIL, folder: str | None = None
) -> DataFrame:
    """Product history kept between runs, by the check rule; see ``build_snap_patients``."""
    revisions = H.product_revisions(Warehouse(spark, root).source("products"))
    schema = H.product_price_history(revisions).schema
    kept = KeptHistory(spark, folder or history_dir(spark, "product_price_history", root), schema)
    kept.extend(revisions.where(F.col("run_at") < mark_literal(cutoff)), "run_at", H.product_price_history)
    return H.product_history_view(kept.extend(revisions, "run_at", H.product_price_history))


def build_contacts_scd2_merge(spark: SparkSession, root: str, cutoff: datetime = H.FIRST_RUN_UNTIL) -> DataFrame:
    """Row-hash contact history: a first build, then a merge of the later rows."""
    contacts = Warehouse(spark, root).source("contacts")
    folder = run_dir(spark, "contacts_scd2_merge")
    tracked = H.contact_tracked()
    early = contacts.where(F.col("_loaded_at") < mark_literal(cutoff))
    first = write_table(
        scd2_merge(early, "id", tracked, "updated_at", "_loaded_at", H.CONTACT_PREFER), f"{folder}/run1"
    )
    batch = contacts.where(F.col("_loaded_at") >= mark_literal(cutoff))
    merged = scd2_merge_incremental(first, contacts, batch, "id", tracked, "updated_at", "_loaded_at", H.CONTACT_PREFER)
    return H.scd2_view(write_table(merged, f"{folder}/run2"))


def patients_as_of(spark: SparkSession, root: str, at: datetime = datetime(2025, 1, 1)) -> DataFrame:
    return H.patients_as_of(Warehouse(spark, root).snap_patients, at)


def current_patients(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(Warehouse(spark, root).snap_patients)


def contact_version_counts(spark: SparkSession, root: str) -> DataFrame:
    return version_counts(Warehouse(spark, root).snap_patients, "contact_id")


def contact_daily_stage(
    spark: SparkSession, root: str, start: date = date(2025, 12, 1), end: date = date(2025, 12, 31)
) -> DataFrame:
    return H.contact_daily_stage(Warehouse(spark, root).snap_patients, start, end)


def open_deal_backlog(
    spark: SparkSession, root: str, start: date = date(2025, 1, 1), end: date = date(2025, 12, 31)
) -> DataFrame:
    wh = Warehouse(spark, root)
    return H.open_deal_backlog(wh.source("deals"), wh.source("pipeline_stages"), start, end)


def monthly_conversions(spark: SparkSession, root: str, stage: int = 6) -> DataFrame:
    return H.monthly_conversions(Warehouse(spark, root).snap_patients, stage)


def check_one_current_version(spark: SparkSession, root: str) -> DataFrame:
    return check_one_current(Warehouse(spark, root).snap_patients, "contact_id")


def deals_with_country_at_creation(spark: SparkSession, root: str) -> DataFrame:
    """Each deal with its contact's country when the deal was created and now."""
    wh = Warehouse(spark, root)
    deals = wh.current_deals.where(F.col("contact_id").isNotNull()).select("deal_id", "contact_id", "created_at")
    versions = wh.snap_patients.select("contact_id", "valid_from", F.col("country_code").alias("country_at_creation"))
    at_creation = join_as_of(
        deals, versions, "contact_id", "created_at", "contact_id", "valid_from", ["country_at_creation"]
    )
    now = wh.dim_patient.select(F.col("contact_id").alias("_cid"), F.col("country_code").alias("country_now"))
    out = at_creation.join(now, at_creation["contact_id"] == now["_cid"], "left")
    return out.select("deal_id", "contact_id", "created_at", "country_at_creation", "country_now")


def prescriptions_current_patient(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    rx = wh.distinct_prescriptions.select("prescription_id", "contact_id")
    out = join_current(rx, wh.snap_patients, "contact_id", "contact_id", ["country_code"])
    return out.select("prescription_id", "contact_id", "country_code")
