"""Gold models: marts with a declared grain, preserving empty members.

Facts are aggregated to the join key before they meet a dimension, so the
join neither fans out nor needs a distinct count, and members without facts
survive the left join with zero measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.plans.silver import DIM_PATIENT_SQL, FCT_DEAL_SQL, FCT_PRESCRIPTION_SQL


def mrt_deals_funnel(stages: DataFrame, deals: DataFrame) -> DataFrame:
    per_stage = (
        deals.where(F.col("pipeline_stage_key").isNotNull())
        .groupBy("pipeline_stage_key")
        .agg(F.count("deal_key").alias("_n"), F.sum("amount").alias("_total"))
    )
    grain = ["stage_name", "sort_order", "probability", "is_closed"]
    joined = stages.join(per_stage, "pipeline_stage_key", "left")
    out = joined.groupBy(*grain).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("deal_count"),
        F.coalesce(F.sum("_total"), F.lit(0.0)).alias("total_amount"),
    )
    avg = F.coalesce(F.try_divide(F.col("total_amount"), F.col("deal_count")), F.lit(0.0))
    return out.select(*grain, "deal_count", "total_amount", avg.alias("avg_amount")).orderBy("sort_order", "stage_name")


def mrt_country_summary(country_codes: DataFrame, patients: DataFrame, deals: DataFrame) -> DataFrame:
    per_patient = (
        deals.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(F.count("*").alias("_n"), F.sum("amount").alias("_amount"))
    )
    per_country = (
        patients.where(F.col("country_code").isNotNull())
        .select("patient_key", "country_code")
        .join(per_patient, "patient_key", "left")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("contact_count"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("deal_count"),
            F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("total_deal_amount"),
        )
    )
    listed = country_codes.select("country_code", "country_name", "region")
    out = listed.join(per_country, "country_code", "left")
    return out.select(
        "country_code",
        "country_name",
        "region",
        F.coalesce("contact_count", F.lit(0)).cast("bigint").alias("contact_count"),
        F.coalesce("deal_count", F.lit(0)).cast("bigint").alias("deal_count"),
        F.coalesce("total_deal_amount", F.lit(0.0)).alias("total_deal_amount"),
    ).orderBy(F.col("contact_count").desc(), "country_code")


def mrt_patient_prescriptions(patients: DataFrame, prescriptions: DataFrame) -> DataFrame:
    per_patient = (
        prescriptions.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(F.count("*").alias("_n"), F.sum("quantity").alias("_qty"))
    )
    out = patients.join(per_patient, "patient_key", "left")
    return out.select(
        "patient_key",
        "contact_id",
        "first_name",
        "last_name",
        "email",
        "country_code",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("prescription_count"),
        F.coalesce("_qty", F.lit(0)).cast("bigint").alias("total_quantity"),
    )


# The marts in DuckDB SQL, stated the direct way (dimension first, left
# joins, distinct counts), over the SQL of the facts.
MRT_DEALS_FUNNEL_SQL = f"""
WITH f AS ({FCT_DEAL_SQL})
SELECT s.stage_name, s.sort_order, s.probability, s.is_closed,
       count(f.deal_key) AS deal_count, coalesce(sum(f.amount), 0) AS total_amount,
       coalesce(avg(f.amount), 0) AS avg_amount
FROM pipeline_stages s LEFT JOIN f ON f.pipeline_stage_key = md5(CAST(s.stage_id AS VARCHAR))
GROUP BY s.stage_name, s.sort_order, s.probability, s.is_closed
ORDER BY s.sort_order
"""

MRT_COUNTRY_SUMMARY_SQL = f"""
WITH p AS ({DIM_PATIENT_SQL}), f AS ({FCT_DEAL_SQL})
SELECT c.country_code, c.country_name, c.region,
       count(DISTINCT p.contact_id) AS contact_count, count(f.deal_key) AS deal_count,
       coalesce(sum(f.amount), 0) AS total_deal_amount
FROM country_codes c
LEFT JOIN p ON p.country_code = c.country_code
LEFT JOIN f ON f.patient_key = p.patient_key
GROUP BY c.country_code, c.country_name, c.region
ORDER BY contact_count DESC
"""

MRT_PATIENT_PRESCRIPTIONS_SQL = f"""
WITH p AS ({DIM_PATIENT_SQL}), f AS ({FCT_PRESCRIPTION_SQL})
SELECT p.patient_key, p.contact_id, p.first_name, p.last_name, p.email, p.country_code,
       count(f.prescription_key) AS prescription_count, coalesce(sum(f.quantity), 0) AS total_quantity
FROM p LEFT JOIN f ON f.patient_key = p.patient_key
GROUP BY ALL
"""
