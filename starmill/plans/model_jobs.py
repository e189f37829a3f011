"""Jobs that publish one model each, reading a folder of raw tables.

Every job takes the session and the folder holding the raw Parquet tables
and returns the published result: a view for staging models, the stored
table read back for everything else.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.build import run_checks, silver_checks
from starmill.plans.history import FIRST_RUN_UNTIL, keep_contact_history
from starmill.plans.staging import publish_view
from starmill.plans.warehouse import Warehouse
from starmill.session import history_dir, run_dir
from starmill.sources import write_table

log = logging.getLogger(__name__)


def _publish_checked(spark: SparkSession, name: str, df: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write a model as a table, then run its declared checks on the stored copy."""
    table = write_table(df, f"{run_dir(spark, name)}/{name}", name=name)
    tables = {name: table, **(parents or {})}
    for row in run_checks([c for c in silver_checks() if c.model == name], tables):
        if row["status"] != "pass":
            log.warning("check %s on %s: %s (%d failures)", row["check_name"], name, row["status"], row["failures"])
    return table


def build_stg_contacts(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(spark, root, "stg_contacts")


def build_stg_deals(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(spark, root, "stg_deals")


def build_stg_owners(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(spark, root, "stg_owners")


def build_stg_deal_stages(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(spark, root, "stg_deal_stages")


def build_stg_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(spark, root, "stg_prescriptions")


def build_stg_products(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(spark, root, "stg_products")


def build_dim_patient(spark: SparkSession, root: str) -> DataFrame:
    return _publish_checked(spark, "dim_patient", Warehouse(spark, root).dim_patient)


def build_dim_doctor(spark: SparkSession, root: str) -> DataFrame:
    return _publish_checked(spark, "dim_doctor", Warehouse(spark, root).dim_doctor)


def build_dim_deal_stage(spark: SparkSession, root: str) -> DataFrame:
    return _publish_checked(spark, "dim_deal_stage", Warehouse(spark, root).dim_deal_stage)


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _publish_checked(spark, "dim_product", Warehouse(spark, root).dim_product)


def build_fct_deal(spark: SparkSession, root: str, min_deal_amount: float = 0) -> DataFrame:
    wh = Warehouse(spark, root, min_deal_amount)
    parents = {"dim_patient": wh.dim_patient, "dim_deal_stage": wh.dim_deal_stage}
    return _publish_checked(spark, "fct_deal", wh.fct_deal, parents)


def build_fct_prescription(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    parents = {"dim_patient": wh.dim_patient, "dim_doctor": wh.dim_doctor}
    return _publish_checked(spark, "fct_prescription", wh.fct_prescription, parents)


def build_mrt_deals_funnel(spark: SparkSession, root: str, min_deal_amount: float = 0) -> DataFrame:
    mart = Warehouse(spark, root, min_deal_amount).mrt_deals_funnel
    return write_table(mart, f"{run_dir(spark, 'mrt_deals_funnel')}/mrt_deals_funnel", name="mrt_deals_funnel")


def build_mrt_country_summary(spark: SparkSession, root: str, min_deal_amount: float = 0) -> DataFrame:
    mart = Warehouse(spark, root, min_deal_amount).mrt_country_summary
    return write_table(mart, f"{run_dir(spark, 'mrt_country_summary')}/mrt_country_summary", name="mrt_country_summary")


def build_mrt_patient_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    mart = Warehouse(spark, root).mrt_patient_prescriptions
    return write_table(
        mart, f"{run_dir(spark, 'mrt_patient_prescriptions')}/mrt_patient_prescriptions", name="mrt_patient_prescriptions"
    )


def build_snap_patients(spark: SparkSession, root: str, cutoff: datetime = FIRST_RUN_UNTIL, folder: str | None = None) -> DataFrame:
    """Contact history kept between runs, by the timestamp rule.

    Each call applies the rows loaded since the last one to the stored open
    versions and only adds to the history; keys absent from a load stay open.
    The first call works in two runs, parted at ``cutoff``. The history lies in
    ``folder``, by default one for these raw tables under the shared folder.
    """
    contacts = Warehouse(spark, root).source("contacts")
    return keep_contact_history(contacts, folder or history_dir(spark, "snap_patients", root), cutoff)
