"""The project's data-quality checks as jobs over the raw and built tables.

Each job returns its violations (no rows means pass) or, for report-style
checks, one report row per table or per check.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import to_utc_instant
from starmill.operators.quality import (
    Check,
    ContractViolation,
    Keep,
    check_accepted_values,
    check_between,
    check_expression,
    check_groups,
    check_no_future,
    check_no_nulls,
    check_not_null,
    check_orphan_rate,
    check_pair_equal,
    check_regex,
    check_relationships,
    check_row_count,
    check_row_count_match,
    check_rows,
    check_unique,
    check_unique_combination,
    enforce_contract,
    failing_rows,
    source_freshness,
)
from starmill.operators.relational import drop_copies
from starmill.plans.build import MEDICATION_TYPES, silver_checks
from starmill.plans.silver import DIM_PATIENT_SQL, DIM_PRODUCT_SQL, FCT_DEAL_SQL, FCT_PRESCRIPTION_SQL
from starmill.plans.warehouse import Warehouse
from starmill.session import run_dir
from starmill.sources import RAW_FEEDS, write_table

log = logging.getLogger(__name__)

DEFAULT_NOW = datetime(2025, 12, 31)
# Reference time of the freshness report when none is given.
FRESHNESS_NOW = datetime(2026, 1, 1, 12)

# A valid e-mail: no '@' or white space around one '@', a dot, then a
# lower-case top-level domain of two letters or more.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[a-z]{2,}$"

# The contract the deal fact must meet before it is written.
FCT_DEAL_CONTRACT = {
    "deal_key": "string",
    "deal_id": "bigint",
    "patient_key": "string",
    "pipeline_stage_key": "string",
    "amount": "double",
}


def _rx(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).source("prescriptions")


def check_unique_prescription_id(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(_rx(spark, root), "prescription_id")


def check_dose_not_null(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null(_rx(spark, root), "dosage_amount").select("prescription_id").distinct()


def check_medication_type_values(spark: SparkSession, root: str) -> DataFrame:
    bad = check_accepted_values(_rx(spark, root), "medication_type", MEDICATION_TYPES)
    return drop_copies(bad.select("prescription_id", "medication_type"), "prescription_id")


def check_prescription_relationships(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    rx = wh.source("prescriptions")
    contacts = check_relationships(rx, "contact_id", wh.source("contacts"), "id").select(
        "prescription_id", F.lit("contact_id").alias("column_name"), F.col("contact_id").alias("missing_id")
    )
    owners = check_relationships(rx, "owner_id", wh.source("owners"), "owner_id").select(
        "prescription_id", F.lit("owner_id").alias("column_name"), F.col("owner_id").alias("missing_id")
    )
    return contacts.unionByName(owners).distinct()


def check_zero_dose(spark: SparkSession, root: str) -> DataFrame:
    return check_rows(_rx(spark, root), F.col("dosage_amount") == 0).select("prescription_id").distinct()


def check_negative_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    prices = wh.dim_product.select("product_id", "price")
    lines = (
        wh.distinct_prescriptions.where(F.col("contact_id").isNotNull())
        .join(prices, "product_id")
        .select("contact_id", "product_id", "quantity", "price")
    )
    # Whole quantities add up exactly; a product has one price.
    revenue = F.sum("quantity") * F.first("price")
    return check_groups(lines, ["contact_id", "product_id"], {"net_revenue": revenue}, F.col("net_revenue") < 0)


def check_ticket_resolution_order(spark: SparkSession, root: str) -> DataFrame:
    tickets = Warehouse(spark, root).source("support_tickets")
    return check_expression(tickets, F.col("resolved_at") >= F.col("created_at")).select("ticket_id", "created_at", "resolved_at")


def check_deal_version_grain(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_combination(Warehouse(spark, root).source("deals"), ["deal_id", "updated_at"])


def check_quantity_range(spark: SparkSession, root: str, min_value: int = 1, max_value: int = 50) -> DataFrame:
    return check_between(_rx(spark, root), "quantity", min_value, max_value).select("prescription_id", "quantity").distinct()


def check_ticket_sla_days(spark: SparkSession, root: str) -> DataFrame:
    tickets = Warehouse(spark, root).source("support_tickets")
    micros = F.unix_micros(to_utc_instant("resolved_at")) - F.unix_micros(to_utc_instant("created_at"))
    elapsed = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    with_days = tickets.select("ticket_id", "sla_days", "resolved_at", elapsed.alias("elapsed_days"))
    return check_pair_equal(with_days.where(F.col("resolved_at").isNotNull()), "sla_days", "elapsed_days").select(
        "ticket_id", "sla_days", "elapsed_days"
    )


def check_table_row_counts(spark: SparkSession, root: str, min_value: int | None = 1, max_value: int | None = None) -> DataFrame:
    wh = Warehouse(spark, root)
    out = None
    for name in RAW_FEEDS:
        part = check_row_count(wh.source(name), min_value, max_value).select(F.lit(name).alias("table_name"), "row_count", "passed")
        out = part if out is None else out.unionByName(part)
    return out


def check_contact_columns_filled(spark: SparkSession, root: str) -> DataFrame:
    contacts = Warehouse(spark, root).source("contacts")
    return check_no_nulls(contacts, ["first_name", "email", "country_code", "pipeline_stage_id"], ["id", "updated_at"])


def check_future_timestamps(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    wh = Warehouse(spark, root)
    return check_no_future(
        {
            "contacts": (wh.source("contacts"), "id", ["updated_at"]),
            "deals": (wh.source("deals"), "deal_id", ["updated_at"]),
            "prescriptions": (wh.source("prescriptions"), "prescription_id", ["created_at"]),
            "support_tickets": (wh.source("support_tickets"), "ticket_id", ["resolved_at"]),
        },
        now,
    )


def check_ticket_owner_orphan_rate(spark: SparkSession, root: str, max_share: float = 0.01) -> DataFrame:
    wh = Warehouse(spark, root)
    return check_orphan_rate(wh.source("support_tickets"), "owner_id", wh.source("owners"), "owner_id", max_share)


def check_email_format(spark: SparkSession, root: str) -> DataFrame:
    patients = Warehouse(spark, root).dim_patient
    return check_regex(patients, "email", EMAIL_PATTERN).select("contact_id", "email")


def check_fact_row_count_match(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return check_row_count_match(
        wh.fct_prescription, wh.source("prescriptions").select("prescription_id").distinct(), "fact_rows", "source_ids"
    )


def enforce_fct_deal_contract(spark: SparkSession, root: str, min_deal_amount: float = 0) -> DataFrame:
    """Check the deal fact against its contract; write it only when nothing is violated."""
    fact = Warehouse(spark, root, min_deal_amount).fct_deal
    violations = enforce_contract(fact, FCT_DEAL_CONTRACT, required=list(FCT_DEAL_CONTRACT))
    found = [tuple(r) for r in violations.collect()]
    if found:
        log.warning("fct_deal not written: %s", ContractViolation(found))
    else:
        write_table(fact, f"{run_dir(spark, 'fct_deal')}/fct_deal", name="fct_deal")
    return spark.createDataFrame(found, "column_name string, problem string, null_rows bigint")


def source_freshness_report(spark: SparkSession, root: str, now: datetime = FRESHNESS_NOW) -> DataFrame:
    wh = Warehouse(spark, root)
    return source_freshness({name: wh.source(name) for name in RAW_FEEDS}, now)


def _store_checks(keep: Keep) -> list[Check]:
    """Every declared silver check plus the raw-feed checks, for the failure store."""
    raw = [
        Check("unique_prescriptions_prescription_id", "prescriptions", "prescription_id",
              lambda t: check_unique(t["prescriptions"], "prescription_id")),
        Check("unique_combination_deals_deal_id_updated_at", "deals", "deal_id",
              lambda t: check_unique_combination(t["deals"], ["deal_id", "updated_at"])),
        Check("relationships_prescriptions_contact_id", "prescriptions", "contact_id",
              lambda t: check_relationships(t["prescriptions"], "contact_id", t["contacts"], "id", keep)),
        Check("relationships_prescriptions_owner_id", "prescriptions", "owner_id",
              lambda t: check_relationships(t["prescriptions"], "owner_id", t["owners"], "owner_id", keep)),
        Check("accepted_values_prescriptions_medication_type", "prescriptions", "medication_type",
              lambda t: check_accepted_values(t["prescriptions"], "medication_type", MEDICATION_TYPES)),
        Check("not_null_prescriptions_dosage_amount", "prescriptions", "dosage_amount",
              lambda t: check_not_null(t["prescriptions"], "dosage_amount"), "warn"),
        Check("regex_dim_patient_email", "dim_patient", "email",
              lambda t: check_regex(t["dim_patient"], "email", EMAIL_PATTERN)),
    ]
    return silver_checks(keep) + raw


def store_check_failures(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the violating rows of every check, tagged with its name, one folder per check."""
    wh = Warehouse(spark, root)
    tables = {name: wh.source(name) for name in ("contacts", "deals", "owners", "prescriptions", "products")}
    tables.update(
        {
            "dim_patient": wh.dim_patient,
            "dim_doctor": wh.dim_doctor,
            "dim_deal_stage": wh.dim_deal_stage,
            "dim_product": wh.dim_product,
            "fct_deal": wh.fct_deal,
            "fct_prescription": wh.fct_prescription,
        }
    )
    folder = run_dir(spark, "check_failures")

    def keep(keys: DataFrame) -> DataFrame:
        return write_table(keys, f"{folder}/missing_keys/{uuid.uuid4().hex}")

    rows = failing_rows(_store_checks(keep), tables)
    return write_table(rows, path or f"{folder}/failures", partition_by=["check_name"])


# The checks in DuckDB SQL over the raw tables, written independently of
# the DataFrame code above.
CHECK_UNIQUE_PRESCRIPTION_ID_SQL = """
SELECT prescription_id, count(*) AS occurrences FROM prescriptions WHERE prescription_id IS NOT NULL
GROUP BY prescription_id HAVING count(*) > 1
"""

CHECK_DOSE_NOT_NULL_SQL = """
SELECT DISTINCT prescription_id FROM prescriptions WHERE dosage_amount IS NULL
"""

CHECK_MEDICATION_TYPE_VALUES_SQL = """
SELECT DISTINCT prescription_id, medication_type FROM prescriptions
WHERE medication_type IS NOT NULL
  AND medication_type NOT IN ('tablet', 'capsule', 'liquid', 'injection', 'topical', 'inhaler')
"""

CHECK_PRESCRIPTION_RELATIONSHIPS_SQL = """
SELECT DISTINCT prescription_id, 'contact_id' AS column_name, contact_id AS missing_id FROM prescriptions
WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT id FROM contacts WHERE id IS NOT NULL)
UNION
SELECT DISTINCT prescription_id, 'owner_id', owner_id FROM prescriptions
WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT owner_id FROM owners WHERE owner_id IS NOT NULL)
"""

CHECK_ZERO_DOSE_SQL = """
SELECT DISTINCT prescription_id FROM prescriptions WHERE dosage_amount = 0
"""

CHECK_NEGATIVE_NET_REVENUE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM prescriptions), dp AS ({DIM_PRODUCT_SQL})
SELECT f.contact_id, f.product_id, sum(f.quantity) * any_value(dp.price) AS net_revenue
FROM f JOIN dp ON dp.product_id = f.product_id
WHERE f.contact_id IS NOT NULL
GROUP BY f.contact_id, f.product_id HAVING sum(f.quantity) * any_value(dp.price) < 0
"""

CHECK_TICKET_RESOLUTION_ORDER_SQL = """
SELECT ticket_id, created_at, resolved_at FROM support_tickets WHERE resolved_at < created_at
"""

CHECK_DEAL_VERSION_GRAIN_SQL = """
SELECT deal_id, updated_at, count(*) AS occurrences FROM deals GROUP BY deal_id, updated_at HAVING count(*) > 1
"""

CHECK_QUANTITY_RANGE_SQL = """
SELECT DISTINCT prescription_id, quantity FROM prescriptions WHERE quantity < 1 OR quantity > 50
"""

CHECK_TICKET_SLA_DAYS_SQL = """
SELECT ticket_id, sla_days,
       CAST(floor((epoch_us(resolved_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS elapsed_days
FROM support_tickets
WHERE sla_days IS NOT NULL AND resolved_at IS NOT NULL
  AND sla_days <> CAST(floor((epoch_us(resolved_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT)
"""

CHECK_TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM {t}" for t in RAW_FEEDS
)

CHECK_CONTACT_COLUMNS_FILLED_SQL = """
SELECT id, updated_at,
       concat_ws(',', CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN email IS NULL THEN 'email' END,
                 CASE WHEN country_code IS NULL THEN 'country_code' END,
                 CASE WHEN pipeline_stage_id IS NULL THEN 'pipeline_stage_id' END) AS null_columns
FROM contacts
WHERE first_name IS NULL OR email IS NULL OR country_code IS NULL OR pipeline_stage_id IS NULL
"""

CHECK_FUTURE_TIMESTAMPS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'contacts' AS table_name, id AS row_id, 'updated_at' AS column_name, updated_at AS value FROM contacts
  UNION ALL SELECT 'deals', deal_id, 'updated_at', updated_at FROM deals
  UNION ALL SELECT 'prescriptions', prescription_id, 'created_at', created_at FROM prescriptions
  UNION ALL SELECT 'support_tickets', ticket_id, 'resolved_at', resolved_at FROM support_tickets)
WHERE value > TIMESTAMP '2025-12-31 00:00:00'
"""

CHECK_TICKET_OWNER_ORPHAN_RATE_SQL = """
WITH c AS (
  SELECT count(*) AS checked_rows,
         count(*) FILTER (WHERE owner_id NOT IN (SELECT owner_id FROM owners WHERE owner_id IS NOT NULL)) AS orphan_rows
  FROM support_tickets WHERE owner_id IS NOT NULL)
SELECT checked_rows, orphan_rows,
       CASE WHEN checked_rows = 0 THEN NULL ELSE orphan_rows / checked_rows END AS orphan_share,
       CASE WHEN checked_rows = 0 OR orphan_rows / checked_rows <= 0.01 THEN 'pass' ELSE 'fail' END AS status
FROM c
"""

CHECK_EMAIL_FORMAT_SQL = f"""
SELECT contact_id, email FROM ({DIM_PATIENT_SQL})
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[a-z]{{2,}}')
"""

CHECK_FACT_ROW_COUNT_MATCH_SQL = f"""
SELECT (SELECT count(*) FROM ({FCT_PRESCRIPTION_SQL})) AS fact_rows,
       (SELECT count(DISTINCT prescription_id) FROM prescriptions) AS source_ids,
       (SELECT count(*) FROM ({FCT_PRESCRIPTION_SQL})) = (SELECT count(DISTINCT prescription_id) FROM prescriptions)
           AS matches
"""

ENFORCE_FCT_DEAL_CONTRACT_SQL = f"""
WITH f AS ({FCT_DEAL_SQL}),
n AS (SELECT 'deal_key' AS column_name, count(*) FILTER (WHERE deal_key IS NULL) AS null_rows FROM f
      UNION ALL SELECT 'deal_id', count(*) FILTER (WHERE deal_id IS NULL) FROM f
      UNION ALL SELECT 'patient_key', count(*) FILTER (WHERE patient_key IS NULL) FROM f
      UNION ALL SELECT 'pipeline_stage_key', count(*) FILTER (WHERE pipeline_stage_key IS NULL) FROM f
      UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM f)
SELECT column_name, 'nulls' AS problem, null_rows FROM n WHERE null_rows > 0
"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, max(_loaded_at) AS max_loaded_at,
       (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max(_loaded_at))) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max(_loaded_at))) / 3600000000.0 > 48 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max(_loaded_at))) / 3600000000.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM {t}"""
    for t in RAW_FEEDS
)
