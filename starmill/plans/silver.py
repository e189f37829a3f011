"""Silver models: dimensions and facts of the star schema.

Every member carries an MD5 surrogate key of its business key. Dimensions
are built from each key's latest version; facts resolve business keys to
dimension keys with left joins, so orphans keep a NULL key instead of
disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions import surrogate_key
from starmill.operators.dimensional import lookup_enrich, resolve_key
from starmill.operators.relational import drop_copies, latest_per_key
from starmill.plans.staging import (
    stg_contacts,
    stg_deal_stages,
    stg_deals,
    stg_owners,
    stg_prescriptions,
    stg_products,
)

# Which raw row is a contact's current one: newest update, then newest load,
# then the greatest content (NULL lowest), so equal timestamps still pick
# one row deterministically.
CONTACT_VERSION_ORDER = ("updated_at", "_loaded_at", "email", "country_code", "pipeline_stage_id", "first_name")

# Which raw row is a deal's current one, by source time.
DEAL_VERSION_ORDER = ("updated_at", "_loaded_at", "stage_id", "amount")

# The same, by load time: the rule a load-ordered pipeline would follow.
DEAL_LOAD_ORDER = ("_loaded_at", "updated_at", "stage_id", "amount")

# A product's current catalogue revision is its last loaded one.
PRODUCT_REVISION_ORDER = ("_loaded_at",)


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """The newest raw row per contact id, raw columns unchanged."""
    return latest_per_key(contacts, "id", CONTACT_VERSION_ORDER)


def latest_deals(deals: DataFrame, order=DEAL_VERSION_ORDER) -> DataFrame:
    """The current raw row per deal id."""
    return latest_per_key(deals, "deal_id", order)


def dim_patient(contacts: DataFrame) -> DataFrame:
    return patient_members(latest_contacts(contacts))


def patient_members(latest: DataFrame) -> DataFrame:
    """Patient members from one raw row per contact."""
    return stg_contacts(latest).select(
        surrogate_key("contact_id").alias("patient_key"),
        "contact_id",
        "first_name",
        "last_name",
        "email",
        "country_code",
        "pipeline_stage_id",
        "created_at",
        "updated_at",
    )


def dim_doctor(owners: DataFrame) -> DataFrame:
    cur = stg_owners(drop_copies(owners, "owner_id"))
    return cur.select(
        surrogate_key("owner_id").alias("doctor_key"),
        F.col("owner_id").alias("doctor_id"),
        "first_name",
        "last_name",
        "email",
        "loaded_at",
    )


def dim_deal_stage(pipeline_stages: DataFrame) -> DataFrame:
    return stg_deal_stages(pipeline_stages).select(
        surrogate_key("pipeline_stage_id").alias("pipeline_stage_key"),
        "pipeline_stage_id",
        "stage_name",
        "pipeline_id",
        "sort_order",
        "probability",
        "is_closed",
    )


def dim_product(products: DataFrame, product_categories: DataFrame) -> DataFrame:
    return product_members(latest_per_key(products, "product_id", PRODUCT_REVISION_ORDER), product_categories)


def product_members(latest: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Product members from one raw row per product."""
    enriched = lookup_enrich(
        stg_products(latest), product_categories, "category_code", "category_code", ["category_label", "is_prescription_required"]
    )
    return enriched.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category_code",
        "category_label",
        "is_prescription_required",
        "price",
    )


def current_deals(deals: DataFrame, min_deal_amount: float = 0, order=DEAL_VERSION_ORDER) -> DataFrame:
    """Each deal's current version, staged, at or above the minimum amount.

    Unparsable and NULL amounts fail the comparison and drop out with the
    negative ones; zero stays.
    """
    return stg_deals(latest_deals(deals, order)).where(F.col("amount") >= F.lit(min_deal_amount))


def fct_deal(
    deals: DataFrame,
    patients: DataFrame,
    stages: DataFrame,
    min_deal_amount: float = 0,
    order=DEAL_VERSION_ORDER,
) -> DataFrame:
    cur = current_deals(deals, min_deal_amount, order)
    cur = resolve_key(cur, patients, "contact_id", "contact_id", "patient_key")
    cur = resolve_key(cur, stages, "pipeline_stage_id", "pipeline_stage_id", "pipeline_stage_key")
    return deal_facts(cur)


def deal_facts(resolved: DataFrame) -> DataFrame:
    """Deal facts from staged deals with their dimension keys."""
    return resolved.select(
        surrogate_key("deal_id").alias("deal_key"),
        "deal_id",
        "deal_name",
        "patient_key",
        "pipeline_stage_key",
        "amount",
        "close_date",
        "created_at",
        "updated_at",
    )


def distinct_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """One staged row per prescription id; repeated ids are exact copies."""
    return stg_prescriptions(drop_copies(prescriptions, "prescription_id"))


def fct_prescription(prescriptions: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    rows = distinct_prescriptions(prescriptions)
    rows = resolve_key(rows, patients, "contact_id", "contact_id", "patient_key")
    rows = resolve_key(rows, doctors, "owner_id", "doctor_id", "doctor_key")
    return prescription_facts(rows)


def prescription_facts(resolved: DataFrame) -> DataFrame:
    """Prescription facts from staged prescriptions with their dimension keys."""
    return resolved.select(
        surrogate_key("prescription_id").alias("prescription_key"),
        "prescription_id",
        "patient_key",
        "doctor_key",
        "prescription_date",
        "medication_type",
        "dosage_amount",
        "notes",
        "quantity",
        "created_at",
    )


# The dimensions and facts in DuckDB SQL over the raw tables, written
# independently of the DataFrame code above.
LATEST_CONTACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _loaded_at DESC,
      email DESC NULLS LAST, country_code DESC NULLS LAST, pipeline_stage_id DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM contacts) WHERE rn = 1
"""

DIM_PATIENT_SQL = f"""
SELECT md5(CAST(id AS VARCHAR)) AS patient_key, id AS contact_id, first_name, last_name, email,
       upper(trim(country_code)) AS country_code, pipeline_stage_id, created_at, updated_at
FROM ({LATEST_CONTACT_SQL})
"""

DIM_DOCTOR_SQL = """
SELECT DISTINCT md5(CAST(owner_id AS VARCHAR)) AS doctor_key, owner_id AS doctor_id, first_name, last_name,
       email, _loaded_at AS loaded_at
FROM owners
"""

DIM_DEAL_STAGE_SQL = """
SELECT md5(CAST(stage_id AS VARCHAR)) AS pipeline_stage_key, stage_id AS pipeline_stage_id, stage_name,
       pipeline_id, sort_order, probability, is_closed
FROM pipeline_stages
"""

DIM_PRODUCT_SQL = """
WITH cur AS (
  SELECT DISTINCT p.* FROM products p
  WHERE p._loaded_at = (SELECT max(q._loaded_at) FROM products q WHERE q.product_id = p.product_id))
SELECT md5(CAST(cur.product_id AS VARCHAR)) AS product_key, cur.product_id, cur.product_name,
       upper(trim(cur.category_code)) AS category_code, c.category_label, c.is_prescription_required, cur.price
FROM cur LEFT JOIN product_categories c ON c.category_code = upper(trim(cur.category_code))
"""

LATEST_DEAL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY updated_at DESC, _loaded_at DESC,
      stage_id DESC NULLS LAST, amount DESC NULLS LAST, deal_name DESC NULLS LAST,
      contact_id DESC NULLS LAST, close_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM deals) WHERE rn = 1
"""

FCT_DEAL_SQL = f"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?')
                 THEN CAST(trim(amount) AS DOUBLE) END AS amount_value
  FROM ({LATEST_DEAL_SQL}))
SELECT md5(CAST(deal_id AS VARCHAR)) AS deal_key, deal_id, deal_name,
       CASE WHEN contact_id IN (SELECT id FROM contacts) THEN md5(CAST(contact_id AS VARCHAR)) END AS patient_key,
       CASE WHEN stage_id IN (SELECT stage_id FROM pipeline_stages) THEN md5(CAST(stage_id AS VARCHAR)) END
           AS pipeline_stage_key,
       amount_value AS amount, close_date, created_at, updated_at
FROM parsed WHERE amount_value >= 0
"""

FCT_PRESCRIPTION_SQL = """
SELECT md5(CAST(prescription_id AS VARCHAR)) AS prescription_key, prescription_id,
       CASE WHEN contact_id IN (SELECT id FROM contacts) THEN md5(CAST(contact_id AS VARCHAR)) END AS patient_key,
       CASE WHEN owner_id IN (SELECT owner_id FROM owners) THEN md5(CAST(owner_id AS VARCHAR)) END AS doctor_key,
       prescription_date, medication_type, dosage_amount, notes, quantity, created_at
FROM (SELECT DISTINCT * FROM prescriptions)
"""
