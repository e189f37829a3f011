"""Reports and analyses over the warehouse: rankings, pivots, sequences and segments.

Each job takes the session and the folder of raw tables and returns its
result as a DataFrame. Facts are reduced to the join key before they meet a
dimension wherever the question allows it, so a hot patient or product
is summed map-side instead of being carried through the join row by row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import classify_deal, map_labels, normalize_label, safe_divide, sla_bucket, to_utc_instant, utc_date
from starmill.operators.scans import next_of, ordered_scan, previous_of, sum_so_far
from starmill.operators.dimensional import join_as_of, resolve_key, unknown_member
from starmill.operators.incremental import mark_literal
from starmill.operators.relational import (
    column_values,
    drop_copies,
    key_subset,
    latest_per_key,
    orphan_rows,
    pivot_values,
    relation_diff,
    top_k,
    top_n_per_group,
)
from starmill.plans import silver
from starmill.plans.silver import DIM_PATIENT_SQL, DIM_PRODUCT_SQL, FCT_DEAL_SQL, LATEST_CONTACT_SQL, LATEST_DEAL_SQL
from starmill.plans.staging import STG_DEALS_SQL
from starmill.plans.build import MEDICATION_TYPES
from starmill.plans.history import DEAL_VERSION_PICK
from starmill.plans.warehouse import Warehouse

# Reporting group of each medication code; anything else is 'Other'.
MEDICATION_GROUPS = {
    "tablet": "Oral solid",
    "capsule": "Oral solid",
    "liquid": "Oral liquid",
    "injection": "Injectable",
    "topical": "Topical",
    "inhaler": "Inhaled",
}

WON_STAGE = 6
DEFAULT_NOW = datetime(2025, 12, 31)


def deals_for_first_contacts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Every staged deal row of the ``n`` smallest contact ids, for development builds."""
    wh = Warehouse(spark, root)
    return key_subset(wh.stg_deals, wh.source("contacts"), "contact_id", n, keys_column="id").select(*wh.stg_deals.columns)


def doctor_category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Prescriptions per doctor and product category, zero-filled over the full grid.

    Counts are reduced to (owner, product) before meeting the catalogue, so
    the shared desk that signs a large share of prescriptions is summed
    map-side.
    """
    wh = Warehouse(spark, root)
    per_owner_product = (
        wh.distinct_prescriptions.where(F.col("owner_id").isNotNull())
        .groupBy("owner_id", "product_id")
        .agg(F.count("*").alias("_n"))
    )
    categories = wh.dim_product.select("product_id", "category_code").where(F.col("category_code").isNotNull())
    counts = (
        per_owner_product.join(categories, "product_id")
        .groupBy("owner_id", "category_code")
        .agg(F.sum("_n").alias("_n"))
    )
    # The report is the full grid of doctors and the hand-kept category list.
    codes = wh.source("product_categories").select("category_code").where("category_code IS NOT NULL").distinct()
    grid = wh.dim_doctor.select("doctor_id").crossJoin(codes)
    out = grid.join(
        counts,
        (grid["doctor_id"] == counts["owner_id"]) & (grid["category_code"] == counts["category_code"]),
        "left",
    )
    return out.select(
        grid["doctor_id"], grid["category_code"], F.coalesce(counts["_n"], F.lit(0)).cast("bigint").alias("prescriptions")
    )


def contacts_with_many_deals(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    deals = Warehouse(spark, root).source("deals")
    per_contact = deals.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.count_distinct("deal_id").alias("deal_count")
    )
    return per_contact.where(F.col("deal_count") > threshold)


def prescription_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row of feed totals; copies collapse first, in the same aggregation pass."""
    rx = Warehouse(spark, root).source("prescriptions")
    per_id = rx.groupBy("prescription_id").agg(
        F.count("*").alias("_copies"),
        F.first("quantity").alias("quantity"),
        F.min("prescription_date").alias("_first"),
        F.max("prescription_date").alias("_last"),
        F.max("created_at").alias("_created"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count("prescription_id").alias("prescriptions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.max("_created").alias("last_created_at"),
    )


def monthly_prescription_volume(spark: SparkSession, root: str) -> DataFrame:
    rx = drop_copies(Warehouse(spark, root).source("prescriptions"), "prescription_id")
    return rx.groupBy(F.trunc("prescription_date", "month").alias("month")).agg(
        F.count("*").alias("prescriptions"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def _prescriptions_with_country(wh: Warehouse) -> DataFrame:
    """Distinct prescriptions of known patients with the patient's current country."""
    patients = wh.dim_patient.select("contact_id", "country_code")
    return wh.distinct_prescriptions.join(patients, "contact_id")


def medication_quantity_by_country(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    per_contact = (
        wh.distinct_prescriptions.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id", normalize_label("medication_type").alias("_type"))
        .agg(F.sum("quantity").alias("_qty"))
    )
    rows = per_contact.join(wh.dim_patient.select("contact_id", "country_code"), "contact_id")
    pivoted = pivot_values(rows, ["country_code"], "_type", MEDICATION_TYPES, F.sum("_qty"), fill=0)
    return pivoted.select("country_code", *[F.col(t).cast("bigint").alias(t) for t in MEDICATION_TYPES])


def medication_type_values(spark: SparkSession, root: str) -> DataFrame:
    rx = Warehouse(spark, root).source("prescriptions")
    return column_values(rx, normalize_label("medication_type"), "medication_type")


def latest_contacts(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_contacts(Warehouse(spark, root).source("contacts"))


def top_products_per_country(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    wh = Warehouse(spark, root)
    per_contact = (
        wh.distinct_prescriptions.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id", "product_id")
        .agg(F.sum("quantity").alias("_qty"))
    )
    listed = wh.source("country_codes").select("country_code")
    rows = per_contact.join(wh.dim_patient.select("contact_id", "country_code"), "contact_id").join(
        listed, "country_code", "left_semi"
    )
    totals = rows.groupBy("country_code", "product_id").agg(
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("total_quantity")
    )
    ranked = top_n_per_group(totals, "country_code", "total_quantity", n)
    return ranked.select("country_code", "product_id", "total_quantity", F.col("rank").cast("int").alias("rank"))


def contact_deal_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each known contact's deals in creation order, with neighbours' amounts and a running total.

    The scans run per contact and creation day, so a contact with a large
    share of all deals is still spread over many tasks.
    """
    wh = Warehouse(spark, root)
    deals = wh.current_deals.join(wh.dim_patient.select("contact_id"), "contact_id", "left_semi")
    seq = deals.select("deal_id", "contact_id", "created_at", "amount")
    order = ["created_at", "deal_id"]
    day = utc_date("created_at")
    seq = ordered_scan(
        seq, "contact_id", order, day,
        prev_amount=previous_of("amount"), next_amount=next_of("amount"), running_amount=sum_so_far("amount"),
    )
    return seq.select("deal_id", "contact_id", "created_at", "amount", "prev_amount", "next_amount", "running_amount")


def fct_deal_change_diff(spark: SparkSession, root: str) -> DataFrame:
    """The deal fact by source time against the deal fact by load time."""
    wh = Warehouse(spark, root)
    old = wh.fct_deal
    new = silver.fct_deal(wh.source("deals"), wh.dim_patient, wh.dim_deal_stage, 0, silver.DEAL_LOAD_ORDER)
    compared = [c for c in old.columns if c != "deal_id"]
    diff = relation_diff(old, new, "deal_id", compared)
    return diff.select(
        "deal_id",
        "change",
        "old_amount",
        "new_amount",
        F.col("old_pipeline_stage_key").alias("old_stage_key"),
        F.col("new_pipeline_stage_key").alias("new_stage_key"),
    )


def largest_deals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    fct = Warehouse(spark, root).fct_deal
    top = top_k(fct, [F.col("amount").desc(), F.col("deal_id").asc()], k)
    return top.select("position", "deal_id", "deal_name", "amount")


def deal_segments(spark: SparkSession, root: str) -> DataFrame:
    cur = Warehouse(spark, root).current_deals
    return cur.select(
        "deal_id",
        F.col("pipeline_stage_id").alias("stage_id"),
        "amount",
        classify_deal("amount", "pipeline_stage_id", won_stages=[WON_STAGE]).alias("segment"),
    )


def ticket_sla_buckets(spark: SparkSession, root: str) -> DataFrame:
    tickets = Warehouse(spark, root).source("support_tickets")
    days = F.datediff(F.to_date("resolved_at"), F.to_date("created_at")).cast("int")
    return tickets.select("ticket_id", days.alias("resolution_days")).withColumn(
        "sla_bucket", sla_bucket("resolution_days")
    )


def country_win_rates(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    per_contact = (
        wh.current_deals.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.count("*").alias("_n"), F.count_if(F.col("pipeline_stage_id") == WON_STAGE).alias("_won"))
    )
    per_country = (
        per_contact.join(wh.dim_patient.select("contact_id", "country_code"), "contact_id")
        .groupBy("country_code")
        .agg(F.sum("_n").alias("_n"), F.sum("_won").alias("_won"))
    )
    listed = wh.source("country_codes").select("country_code")
    out = listed.join(per_country, "country_code", "left")
    deals = F.coalesce("_n", F.lit(0)).cast("bigint")
    won = F.coalesce("_won", F.lit(0)).cast("bigint")
    return out.select("country_code", deals.alias("deals"), won.alias("won_deals"), safe_divide(won, deals).alias("win_rate"))


def duplicate_contacts_by_email(spark: SparkSession, root: str) -> DataFrame:
    patients = Warehouse(spark, root).dim_patient
    return (
        patients.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email"))
        .agg(F.count("*").alias("contact_count"), F.min("contact_id").alias("first_contact_id"))
        .where(F.col("contact_count") >= 2)
    )


def recent_deals_window(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, days: int = 90) -> DataFrame:
    fct = Warehouse(spark, root).fct_deal
    since = to_utc_instant(mark_literal(now - timedelta(days=days)))
    return fct.where(F.col("created_at") >= since)


def deals_since_start_date(spark: SparkSession, root: str, start_date: date = date(2025, 1, 1)) -> DataFrame:
    return Warehouse(spark, root).fct_deal.where(F.col("close_date") >= F.lit(start_date))


def medication_groups(spark: SparkSession, root: str) -> DataFrame:
    rx = drop_copies(Warehouse(spark, root).source("prescriptions"), "prescription_id")
    group = map_labels(normalize_label("medication_type"), MEDICATION_GROUPS, "Other")
    return rx.select("prescription_id", "medication_type", group.alias("medication_group"))


def fct_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each prescription priced at the catalogue revision valid when it was created."""
    wh = Warehouse(spark, root)
    rx = drop_copies(wh.source("prescriptions"), "prescription_id").select(
        "prescription_id", "contact_id", "product_id", "quantity", "created_at"
    )
    revisions = drop_copies(wh.source("products"), ["product_id", "_loaded_at"]).select("product_id", "_loaded_at", "price")
    priced = join_as_of(rx, revisions, "product_id", "created_at", "product_id", "_loaded_at", ["price"])
    priced = resolve_key(priced, wh.dim_patient, "contact_id", "contact_id", "patient_key")
    priced = resolve_key(priced, wh.dim_product, "product_id", "product_id", "product_key")
    return priced.select(
        "prescription_id",
        "patient_key",
        "product_key",
        "quantity",
        F.col("price").alias("unit_price"),
        (F.col("quantity") * F.col("price")).alias("amount_net"),
    )


def orphan_deals(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    latest = silver.latest_deals(wh.source("deals")).select("deal_id", "contact_id")
    return orphan_rows(latest, "contact_id", wh.source("contacts"), "id", null_is_orphan=True)


def fct_prescription_unknown_member(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    rx = wh.distinct_prescriptions.select("prescription_id", "contact_id", "owner_id", "product_id")
    rx = resolve_key(rx, wh.dim_patient, "contact_id", "contact_id", "patient_key")
    rx = resolve_key(rx, wh.dim_doctor, "owner_id", "doctor_id", "doctor_key")
    rx = resolve_key(rx, wh.dim_product, "product_id", "product_id", "product_key")
    out = rx.select("prescription_id", "patient_key", "doctor_key", "product_key")
    return unknown_member(out, ["patient_key", "doctor_key", "product_key"])



def deal_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline velocity: how long deals stay in each stage.

    A deal's versions are its rows with distinct ``updated_at`` (the last
    loaded row counts when several share one). A version's span runs until
    the deal's next version; the last version is still running and has no
    duration. Per stage of the lookup: deals that had a version in it,
    completed spans, and their average length in days.
    """
    wh = Warehouse(spark, root)
    deals = wh.source("deals").select("deal_id", "updated_at", "_loaded_at", "stage_id")
    versions = latest_per_key(deals, ["deal_id", "updated_at"], DEAL_VERSION_PICK)
    spans = ordered_scan(versions, "deal_id", ["updated_at"], F.to_date("updated_at"), _next=next_of("updated_at"))
    seconds = F.unix_micros(to_utc_instant("_next")) - F.unix_micros(to_utc_instant("updated_at"))
    per_stage = spans.groupBy("stage_id").agg(
        F.count_distinct("deal_id").alias("deals"),
        F.count("_next").alias("completed_spans"),
        F.avg(seconds / F.lit(86_400_000_000.0)).alias("avg_days_in_stage"),
    )
    stages = wh.source("pipeline_stages").select("stage_id", "stage_name")
    out = stages.join(per_stage, "stage_id", "left")
    return out.select(
        F.col("stage_id").alias("pipeline_stage_id"),
        "stage_name",
        F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce("completed_spans", F.lit(0)).cast("bigint").alias("completed_spans"),
        "avg_days_in_stage",
    )


def ticket_sla_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Help-desk service levels per assignee and priority.

    Tickets, resolved tickets, resolved tickets that breached the service
    level (more than three calendar days), and the average resolution days
    of resolved tickets. Priority is compared trimmed and lower-cased;
    unassigned tickets form their own row with a NULL owner.
    """
    tickets = Warehouse(spark, root).source("support_tickets")
    days = F.datediff(F.to_date("resolved_at"), F.to_date("created_at"))
    rows = tickets.select("owner_id", normalize_label("priority").alias("priority"), days.alias("_days"))
    return rows.groupBy("owner_id", "priority").agg(
        F.count("*").alias("tickets"),
        F.count("_days").alias("resolved_tickets"),
        F.count_if(F.col("_days").isNotNull() & (sla_bucket("_days") == "breached")).alias("breached_tickets"),
        F.avg("_days").alias("avg_resolution_days"),
    )


# The reports in DuckDB SQL over the raw tables, written independently of
# the DataFrame code above.
DEALS_FOR_FIRST_CONTACTS_SQL = f"""
SELECT * FROM ({STG_DEALS_SQL})
WHERE contact_id IN (SELECT DISTINCT id FROM contacts ORDER BY id LIMIT 100)
"""

DOCTOR_CATEGORY_COVERAGE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM prescriptions), dp AS ({DIM_PRODUCT_SQL}),
cnt AS (SELECT f.owner_id, dp.category_code, count(*) AS n FROM f JOIN dp ON dp.product_id = f.product_id
        GROUP BY f.owner_id, dp.category_code)
SELECT o.owner_id AS doctor_id, c.category_code, coalesce(cnt.n, 0) AS prescriptions
FROM (SELECT DISTINCT owner_id FROM owners) o CROSS JOIN product_categories c
LEFT JOIN cnt ON cnt.owner_id = o.owner_id AND cnt.category_code = c.category_code
"""

CONTACTS_WITH_MANY_DEALS_SQL = """
SELECT contact_id, count(DISTINCT deal_id) AS deal_count FROM deals WHERE contact_id IS NOT NULL
GROUP BY contact_id HAVING count(DISTINCT deal_id) > 5
"""

PRESCRIPTION_TOTALS_SQL = """
SELECT (SELECT count(*) FROM prescriptions) AS raw_rows,
       (SELECT count(DISTINCT prescription_id) FROM prescriptions) AS prescriptions,
       (SELECT sum(quantity) FROM (SELECT DISTINCT prescription_id, quantity FROM prescriptions)) AS total_quantity,
       (SELECT min(prescription_date) FROM prescriptions) AS first_date,
       (SELECT max(prescription_date) FROM prescriptions) AS last_date,
       (SELECT max(created_at) FROM prescriptions) AS last_created_at
"""

MONTHLY_PRESCRIPTION_VOLUME_SQL = """
SELECT CAST(date_trunc('month', prescription_date) AS DATE) AS month, count(*) AS prescriptions,
       coalesce(sum(quantity), 0) AS total_quantity
FROM (SELECT DISTINCT * FROM prescriptions) GROUP BY 1
"""

MEDICATION_QUANTITY_BY_COUNTRY_SQL = f"""
WITH p AS ({DIM_PATIENT_SQL}),
f AS (SELECT DISTINCT prescription_id, contact_id, quantity, lower(trim(medication_type)) AS t FROM prescriptions)
SELECT p.country_code,
       coalesce(sum(CASE WHEN t = 'tablet' THEN quantity END), 0) AS tablet,
       coalesce(sum(CASE WHEN t = 'capsule' THEN quantity END), 0) AS capsule,
       coalesce(sum(CASE WHEN t = 'liquid' THEN quantity END), 0) AS liquid,
       coalesce(sum(CASE WHEN t = 'injection' THEN quantity END), 0) AS injection,
       coalesce(sum(CASE WHEN t = 'topical' THEN quantity END), 0) AS topical,
       coalesce(sum(CASE WHEN t = 'inhaler' THEN quantity END), 0) AS inhaler
FROM f JOIN p ON p.contact_id = f.contact_id
GROUP BY p.country_code
"""

MEDICATION_TYPE_VALUES_SQL = """
SELECT lower(trim(medication_type)) AS medication_type, count(*) AS rows FROM prescriptions
WHERE medication_type IS NOT NULL GROUP BY 1
"""

LATEST_CONTACTS_SQL = LATEST_CONTACT_SQL

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH p AS ({DIM_PATIENT_SQL}),
f AS (SELECT DISTINCT prescription_id, contact_id, product_id, quantity FROM prescriptions),
t AS (SELECT p.country_code, f.product_id, coalesce(sum(f.quantity), 0) AS total_quantity
      FROM f JOIN p ON p.contact_id = f.contact_id
      WHERE p.country_code IN (SELECT country_code FROM country_codes)
      GROUP BY p.country_code, f.product_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country_code ORDER BY total_quantity DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 3
"""

CONTACT_DEAL_SEQUENCE_SQL = f"""
WITH d AS (
  SELECT deal_id, contact_id, created_at,
         CAST(trim(amount) AS DOUBLE) AS amount
  FROM ({LATEST_DEAL_SQL})
  WHERE regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') AND CAST(trim(amount) AS DOUBLE) >= 0
    AND contact_id IN (SELECT id FROM contacts))
SELECT deal_id, contact_id, created_at, amount,
       lag(amount) OVER w AS prev_amount, lead(amount) OVER w AS next_amount,
       sum(amount) OVER (PARTITION BY contact_id ORDER BY created_at, deal_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM d WINDOW w AS (PARTITION BY contact_id ORDER BY created_at, deal_id)
"""

LARGEST_DEALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, deal_id) AS INTEGER) AS position, deal_id, deal_name, amount
FROM ({FCT_DEAL_SQL}) ORDER BY amount DESC, deal_id LIMIT 10
"""

DEAL_SEGMENTS_SQL = f"""
WITH d AS (
  SELECT deal_id, stage_id, CAST(trim(amount) AS DOUBLE) AS amount FROM ({LATEST_DEAL_SQL})
  WHERE regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') AND CAST(trim(amount) AS DOUBLE) >= 0)
SELECT deal_id, stage_id, amount,
       CASE WHEN stage_id = 6 AND amount > 50000 THEN 'enterprise-closed'
            WHEN stage_id = 6 AND amount > 10000 THEN 'mid-market-closed'
            WHEN stage_id IN (3, 4) AND amount > 50000 THEN 'enterprise-pipeline'
            ELSE 'other' END AS segment
FROM d
"""

TICKET_SLA_BUCKETS_SQL = """
SELECT ticket_id, CAST(date_diff('day', CAST(created_at AS DATE), CAST(resolved_at AS DATE)) AS INTEGER) AS resolution_days,
       CASE WHEN date_diff('day', CAST(created_at AS DATE), CAST(resolved_at AS DATE)) <= 1 THEN 'same_day'
            WHEN date_diff('day', CAST(created_at AS DATE), CAST(resolved_at AS DATE)) <= 3 THEN 'on_time'
            ELSE 'breached' END AS sla_bucket
FROM support_tickets
"""

COUNTRY_WIN_RATES_SQL = f"""
WITH p AS ({DIM_PATIENT_SQL}),
d AS (SELECT contact_id, stage_id FROM ({LATEST_DEAL_SQL})
      WHERE regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') AND CAST(trim(amount) AS DOUBLE) >= 0),
x AS (SELECT p.country_code, count(*) AS deals, count(*) FILTER (WHERE d.stage_id = 6) AS won
      FROM d JOIN p ON p.contact_id = d.contact_id GROUP BY p.country_code)
SELECT c.country_code, coalesce(x.deals, 0) AS deals, coalesce(x.won, 0) AS won_deals,
       CASE WHEN coalesce(x.deals, 0) = 0 THEN NULL ELSE x.won / x.deals END AS win_rate
FROM country_codes c LEFT JOIN x ON x.country_code = c.country_code
"""

DUPLICATE_CONTACTS_BY_EMAIL_SQL = f"""
SELECT lower(email) AS email, count(*) AS contact_count, min(contact_id) AS first_contact_id
FROM ({DIM_PATIENT_SQL}) WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

RECENT_DEALS_WINDOW_SQL = f"""
SELECT * FROM ({FCT_DEAL_SQL}) WHERE created_at >= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY
"""

DEALS_SINCE_START_DATE_SQL = f"""
SELECT * FROM ({FCT_DEAL_SQL}) WHERE close_date >= DATE '2025-01-01'
"""

MEDICATION_GROUPS_SQL = """
SELECT DISTINCT prescription_id, medication_type,
       CASE lower(trim(medication_type)) WHEN 'tablet' THEN 'Oral solid' WHEN 'capsule' THEN 'Oral solid'
            WHEN 'liquid' THEN 'Oral liquid' WHEN 'injection' THEN 'Injectable' WHEN 'topical' THEN 'Topical'
            WHEN 'inhaler' THEN 'Inhaled' ELSE 'Other' END AS medication_group
FROM prescriptions
"""

FCT_REVENUE_SQL = """
WITH f AS (SELECT DISTINCT prescription_id, contact_id, product_id, quantity, created_at FROM prescriptions),
priced AS (
  SELECT f.*, (SELECT max_by(r.price, r._loaded_at) FROM products r
               WHERE r.product_id = f.product_id AND r._loaded_at <= f.created_at) AS unit_price
  FROM f)
SELECT prescription_id,
       CASE WHEN contact_id IN (SELECT id FROM contacts) THEN md5(CAST(contact_id AS VARCHAR)) END AS patient_key,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN md5(CAST(product_id AS VARCHAR)) END AS product_key,
       quantity, unit_price, quantity * unit_price AS amount_net
FROM priced
"""

ORPHAN_DEALS_SQL = f"""
SELECT deal_id, contact_id FROM ({LATEST_DEAL_SQL})
WHERE contact_id IS NULL OR contact_id NOT IN (SELECT id FROM contacts)
"""

FCT_PRESCRIPTION_UNKNOWN_MEMBER_SQL = """
SELECT DISTINCT prescription_id,
       CASE WHEN contact_id IN (SELECT id FROM contacts) THEN md5(CAST(contact_id AS VARCHAR)) ELSE '-1' END AS patient_key,
       CASE WHEN owner_id IN (SELECT owner_id FROM owners) THEN md5(CAST(owner_id AS VARCHAR)) ELSE '-1' END AS doctor_key,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN md5(CAST(product_id AS VARCHAR)) ELSE '-1' END
           AS product_key
FROM prescriptions
"""

DEAL_STAGE_DURATIONS_SQL = """
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT deal_id, updated_at, stage_id,
           row_number() OVER (PARTITION BY deal_id, updated_at ORDER BY _loaded_at DESC, stage_id DESC NULLS LAST) AS rn
    FROM deals) WHERE rn = 1),
s AS (SELECT *, lead(updated_at) OVER (PARTITION BY deal_id ORDER BY updated_at) AS next_u FROM v),
agg AS (SELECT stage_id, count(DISTINCT deal_id) AS deals, count(next_u) AS completed_spans,
               avg((epoch_us(next_u) - epoch_us(updated_at)) / 86400000000.0) AS avg_days_in_stage
        FROM s GROUP BY stage_id)
SELECT p.stage_id AS pipeline_stage_id, p.stage_name, coalesce(agg.deals, 0) AS deals,
       coalesce(agg.completed_spans, 0) AS completed_spans, agg.avg_days_in_stage
FROM pipeline_stages p LEFT JOIN agg ON agg.stage_id = p.stage_id
"""

TICKET_SLA_BY_OWNER_SQL = """
WITH t AS (SELECT owner_id, lower(trim(priority)) AS priority,
                  date_diff('day', CAST(created_at AS DATE), CAST(resolved_at AS DATE)) AS d
           FROM support_tickets)
SELECT owner_id, priority, count(*) AS tickets, count(d) AS resolved_tickets,
       count(*) FILTER (WHERE d IS NOT NULL AND d > 3) AS breached_tickets, avg(d) AS avg_resolution_days
FROM t GROUP BY owner_id, priority
"""

_NEW_RULE_DEAL_SQL = LATEST_DEAL_SQL.replace(
    "ORDER BY updated_at DESC, _loaded_at DESC,", "ORDER BY _loaded_at DESC, updated_at DESC,"
)

FCT_DEAL_CHANGE_DIFF_SQL = f"""
WITH old AS ({FCT_DEAL_SQL}),
new AS ({FCT_DEAL_SQL.replace(LATEST_DEAL_SQL, _NEW_RULE_DEAL_SQL)})
SELECT coalesce(o.deal_id, n.deal_id) AS deal_id,
       CASE WHEN n.deal_id IS NULL THEN 'old_only' WHEN o.deal_id IS NULL THEN 'new_only' ELSE 'changed' END AS change,
       o.amount AS old_amount, n.amount AS new_amount,
       o.pipeline_stage_key AS old_stage_key, n.pipeline_stage_key AS new_stage_key
FROM old o FULL OUTER JOIN new n ON o.deal_id = n.deal_id
WHERE o.deal_id IS NULL OR n.deal_id IS NULL
   OR o.deal_key IS DISTINCT FROM n.deal_key OR o.deal_name IS DISTINCT FROM n.deal_name
   OR o.patient_key IS DISTINCT FROM n.patient_key OR o.pipeline_stage_key IS DISTINCT FROM n.pipeline_stage_key
   OR o.amount IS DISTINCT FROM n.amount OR o.close_date IS DISTINCT FROM n.close_date
   OR o.created_at IS DISTINCT FROM n.created_at OR o.updated_at IS DISTINCT FROM n.updated_at
"""
