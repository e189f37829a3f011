"""The warehouse's streaming jobs over folders of arriving raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.build import MEDICATION_TYPES
from starmill.plans.silver import CONTACT_VERSION_ORDER, DEAL_VERSION_ORDER
from starmill.plans.staging import stg_contacts, stg_prescriptions
from starmill.sources import source_schema
from starmill.streaming.keyed import DEFAULT_BUCKETS
from starmill.streaming.merge import continuous_revenue, ingest_with_quarantine, stream_merge

# Files taken per micro-batch: bounds a batch's size when a backlog has built up.
MAX_FILES_PER_BATCH = 1000


def contacts_stream_merge(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Fold arriving contact files into the current-contacts table, staged.

    Per contact the newest version wins (updated_at, then load time, then
    content), so older arrivals never overwrite newer state.
    """
    table = stream_merge(
        spark,
        landing,
        source_schema("contacts"),
        "id",
        CONTACT_VERSION_ORDER,
        f"{work}/contacts_current",
        f"{work}/contacts_current_checkpoint",
        buckets=buckets,
        max_files_per_trigger=max_files_per_trigger,
    )
    return stg_contacts(table)


def deal_revenue_daily_stream(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Daily won-deal revenue kept current from arriving deal files."""
    return continuous_revenue(
        spark,
        landing,
        source_schema("deals"),
        f"{work}/deal_state",
        f"{work}/deal_revenue_checkpoint",
        DEAL_VERSION_ORDER,
        buckets=buckets,
        max_files_per_trigger=max_files_per_trigger,
    )


def prescription_rules() -> list:
    """Why a prescription row is refused, in the order the reasons are given."""
    return [
        ("contact_id is null", F.col("contact_id").isNull()),
        ("owner_id is null", F.col("owner_id").isNull()),
        (
            "medication_type not accepted",
            F.col("medication_type").isNull() | ~F.col("medication_type").isin(list(MEDICATION_TYPES)),
        ),
    ]


def prescriptions_stream_ingest(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Ingest arriving prescription files: valid rows once per id, the rest quarantined with a reason."""
    table = ingest_with_quarantine(
        spark,
        landing,
        source_schema("prescriptions"),
        "prescription_id",
        prescription_rules(),
        f"{work}/prescriptions_valid",
        f"{work}/prescriptions_quarantine",
        f"{work}/prescriptions_checkpoint",
        ("_loaded_at",),
        buckets=buckets,
        max_files_per_trigger=max_files_per_trigger,
    )
    return stg_prescriptions(table)
