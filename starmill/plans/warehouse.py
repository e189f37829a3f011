"""The health-commerce warehouse wired together over one folder of raw tables.

``Warehouse`` builds each model lazily from the declared sources and reuses
the same DataFrame wherever a model is read again, so one job that needs a
dimension twice plans it once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.history import snapshot_by_timestamp
from starmill.plans import gold, silver, staging
from starmill.plans.history import CONTACT_PREFER, snap_patients_view
from starmill.sources import source_scan


class Warehouse:
    """Lazily built staging, silver and gold models of one raw-table folder."""

    def __init__(self, spark: SparkSession, root: str, min_deal_amount: float = 0):
        self.spark = spark
        self.root = root
        self.min_deal_amount = min_deal_amount
        self._sources: dict[str, DataFrame] = {}

    def source(self, table: str) -> DataFrame:
        if table not in self._sources:
            self._sources[table] = source_scan(self.spark, self.root, table)
        return self._sources[table]

    # staging
    @cached_property
    def stg_contacts(self) -> DataFrame:
        return staging.stg_contacts(self.source("contacts"))

    @cached_property
    def stg_deals(self) -> DataFrame:
        return staging.stg_deals(self.source("deals"))

    @cached_property
    def stg_owners(self) -> DataFrame:
        return staging.stg_owners(self.source("owners"))

    @cached_property
    def stg_deal_stages(self) -> DataFrame:
        return staging.stg_deal_stages(self.source("pipeline_stages"))

    @cached_property
    def stg_prescriptions(self) -> DataFrame:
        return staging.stg_prescriptions(self.source("prescriptions"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.source("products"))

    # silver
    @cached_property
    def dim_patient(self) -> DataFrame:
        return silver.dim_patient(self.source("contacts"))

    @cached_property
    def dim_doctor(self) -> DataFrame:
        return silver.dim_doctor(self.source("owners"))

    @cached_property
    def dim_deal_stage(self) -> DataFrame:
        return silver.dim_deal_stage(self.source("pipeline_stages"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return silver.dim_product(self.source("products"), self.source("product_categories"))

    @cached_property
    def current_deals(self) -> DataFrame:
        return silver.current_deals(self.source("deals"), self.min_deal_amount)

    @cached_property
    def fct_deal(self) -> DataFrame:
        return silver.fct_deal(self.source("deals"), self.dim_patient, self.dim_deal_stage, self.min_deal_amount)

    @cached_property
    def distinct_prescriptions(self) -> DataFrame:
        return silver.distinct_prescriptions(self.source("prescriptions"))

    @cached_property
    def fct_prescription(self) -> DataFrame:
        return silver.fct_prescription(self.source("prescriptions"), self.dim_patient, self.dim_doctor)

    # gold
    @cached_property
    def mrt_deals_funnel(self) -> DataFrame:
        return gold.mrt_deals_funnel(self.dim_deal_stage, self.fct_deal)

    @cached_property
    def mrt_country_summary(self) -> DataFrame:
        return gold.mrt_country_summary(self.source("country_codes"), self.dim_patient, self.fct_deal)

    @cached_property
    def mrt_patient_prescriptions(self) -> DataFrame:
        return gold.mrt_patient_prescriptions(self.dim_patient, self.fct_prescription)

    # history
    @cached_property
    def contact_history(self) -> DataFrame:
        """Timestamp-rule history of the raw contact feed, in one pass."""
        return snapshot_by_timestamp(self.source("contacts"), "id", "updated_at", "_loaded_at", CONTACT_PREFER)

    @cached_property
    def snap_patients(self) -> DataFrame:
        return snap_patients_view(self.contact_history)
