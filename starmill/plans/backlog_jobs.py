"""Workload reports: overdue tickets and each doctor's share of prescriptions, and patients without an address."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmill.functions import normalize_label
from starmill.operators.quality import check_not_null_where
from starmill.plans.warehouse import Warehouse
from starmill.sources.declared import source_path

#: The tele-consultation desk that many doctors sign for.
SHARED_DESK = 1


def stale_open_tickets(spark: SparkSession, root: str, day: date = date(2025, 12, 31)) -> DataFrame:
    """Tickets open at the end of ``day`` for longer than their priority allows, per owner and channel.

    A ticket without a resolution time is open only while its status says so. A
    priority without a target is never late. Unassigned tickets have a NULL owner.
    """
    end = F.lit(day.isoformat()).cast("date")
    created, resolved = F.to_date("created_at"), F.to_date("resolved_at")
    is_open = (created <= end) & ((resolved > end) | (resolved.isNull() & (F.col("status") == "open")))
    targets = spark.read.parquet(source_path(root, "ticket_sla_targets")).select("priority", "target_days")
    tickets = Warehouse(spark, root).source("support_tickets").where(is_open)
    return (
        tickets.withColumn("age", F.datediff(end, created))
        .join(targets, "priority")
        .where("age > target_days")
        .groupBy("owner_id", normalize_label("channel").alias("channel"))
        .agg(F.count("*").alias("stale_tickets"), F.max("age").alias("oldest_age_days"))
    )


def doctor_prescription_share(spark: SparkSession, root: str) -> DataFrame:
    """Each doctor's prescriptions per month and their share of that month's; unknown doctors count together as NULL."""
    wh = Warehouse(spark, root)
    doctors = wh.source("owners").select(F.col("owner_id").alias("doctor_id")).distinct()
    month = F.trunc("prescription_date", "month").alias("month")
    # Counted before the doctors are looked up, so a busy one is a single row there.
    counted = wh.distinct_prescriptions.groupBy(month, "owner_id").agg(F.count("*").alias("n"))
    named = (
        counted.join(doctors, counted.owner_id == doctors.doctor_id, "left")
        .groupBy("month", "doctor_id")
        .agg(F.sum("n").alias("prescriptions"))
    )
    return named.select(
        "month",
        "doctor_id",
        "prescriptions",
        (F.col("prescriptions") / F.sum("prescriptions").over(W.partitionBy("month"))).alias("share"),
        F.coalesce(F.col("doctor_id") == SHARED_DESK, F.lit(False)).alias("is_shared_desk"),
    )


def check_open_version_email(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose open history version has no e-mail address; closed versions may lack one."""
    history = Warehouse(spark, root).snap_patients
    return check_not_null_where(history, "email", "valid_to IS NULL").select("contact_id", "valid_from")


STALE_OPEN_TICKETS_SQL = """
SELECT owner_id, lower(trim(channel)) AS channel, count(*) AS stale_tickets,
       max(date_diff('day', created_at::DATE, DATE '2025-12-31')) AS oldest_age_days
FROM support_tickets JOIN ticket_sla_targets USING (priority)
WHERE created_at::DATE <= DATE '2025-12-31'
  AND (resolved_at::DATE > DATE '2025-12-31' OR (resolved_at IS NULL AND status = 'open'))
  AND date_diff('day', created_at::DATE, DATE '2025-12-31') > target_days
GROUP BY ALL
"""

DOCTOR_PRESCRIPTION_SHARE_SQL = """
WITH rx AS (SELECT DISTINCT prescription_id, prescription_date, owner_id FROM prescriptions),
n AS (
  SELECT date_trunc('month', prescription_date)::DATE AS month,
         CASE WHEN owner_id IN (SELECT owner_id FROM owners) THEN owner_id END AS doctor_id, count(*) AS prescriptions
  FROM rx GROUP BY ALL
)
SELECT month, doctor_id, prescriptions, prescriptions / sum(prescriptions) OVER (PARTITION BY month) AS share,
       coalesce(doctor_id = 1, false) AS is_shared_desk
FROM n
"""
