"""Planning reports: revenue by region, sales forecast, patient retention, the calendar and load volumes.

Every month, day or region that should appear does, with zeros where nothing
happened: measures are added up first, and the small result is laid on a dense grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmill.functions import date_spine, month_start, safe_divide, surrogate_key
from starmill.operators.quality import check_not_null, check_unique
from starmill.plans.silver import FCT_DEAL_SQL, LATEST_CONTACT_SQL, LATEST_DEAL_SQL
from starmill.plans.warehouse import Warehouse
from starmill.session import run_dir
from starmill.sources import write_table

WON_STAGE = 6
UNKNOWN_REGION = "Unknown"


def _stored(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    return write_table(table, f"{run_dir(spark, name)}/{name}", name=name)


def mrt_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Won-deal revenue per month and sales region, beside the month before."""
    wh = Warehouse(spark, root)
    won = wh.current_deals.where((F.col("pipeline_stage_id") == WON_STAGE) & F.col("close_date").isNotNull())
    # Added up per contact before the regions are looked up: deals without a contact meet the join as one row a month.
    measures = [F.count("*").alias("won_deals"), F.sum("amount").alias("revenue")]
    per_contact = won.groupBy(month_start("close_date").alias("month"), "contact_id").agg(*measures)
    countries = wh.source("country_codes").select("country_code", "region")
    regions = wh.dim_patient.join(countries, "country_code").select("contact_id", "region")
    region = F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region")
    summed = (
        per_contact.join(regions, "contact_id", "left")
        .groupBy("month", region)
        .agg(F.sum("won_deals").alias("won_deals"), F.sum("revenue").alias("revenue"))
    )
    # One row with the span of months and the regions, spread over both.
    no_month, no_region = F.lit(None).cast("date").alias("month"), F.lit(None).cast("string").alias("region")
    axes = (
        summed.select("month", no_region)
        .union(countries.select(no_month, "region"))
        .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.collect_set("region").alias("regions"))
        .where("first IS NOT NULL")
    )
    months = axes.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"), "regions")
    grid = months.select("month", F.explode(F.array_union("regions", F.array(F.lit(UNKNOWN_REGION)))).alias("region"))
    dense = grid.join(summed, ["month", "region"], "left").fillna(0, ["won_deals", "revenue"])
    compared = dense.withColumn("previous_revenue", F.lag("revenue").over(W.partitionBy("region").orderBy("month")))
    ratio = F.when(F.col("previous_revenue") != 0, safe_divide("revenue", "previous_revenue"))
    return _stored(spark, "mrt_revenue", compared.withColumn("revenue_ratio", ratio))


def mrt_deal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Open deals per pipeline and expected close month, with amounts weighted by the stage's probability."""
    wh = Warehouse(spark, root)
    stages = wh.dim_deal_stage.where(~F.col("is_closed")).select("pipeline_stage_id", "pipeline_id", "probability")
    forecast = (
        wh.current_deals.join(stages, "pipeline_stage_id")
        .groupBy("pipeline_id", month_start("close_date").alias("close_month"))
        .agg(
            F.count("*").alias("open_deals"),
            F.sum("amount").alias("total_amount"),
            F.sum(F.col("amount") * F.col("probability")).alias("expected_amount"),
        )
    )
    return _stored(spark, "mrt_deal_forecast", forecast)


def patient_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the patients first seen in a month, how many have a prescription in each later month."""
    wh = Warehouse(spark, root)
    known = wh.source("contacts").select(F.col("id").alias("contact_id")).distinct()
    # A patient becomes one row with its active months, however many prescriptions it has.
    active = (
        wh.source("prescriptions")
        .select("contact_id", month_start("prescription_date").alias("month"))
        .groupBy("contact_id")
        .agg(F.collect_set("month").alias("months"))
        .join(known, "contact_id", "left_semi")
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    counted = active.groupBy("cohort_month", "month").agg(F.count("*").alias("patients"))
    # From here on there is at most a row for each pair of months.
    cohorts = (
        counted.withColumn("last", F.max("month").over(W.partitionBy()))
        .groupBy("cohort_month", "last")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "patients"))).alias("patients"))
    )
    months = F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))
    spread = cohorts.select("cohort_month", "patients", F.posexplode(months).alias("months_since", "month"))
    size, then = F.col("patients")[F.col("cohort_month")], F.coalesce(F.col("patients")[F.col("month")], F.lit(0))
    return spread.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_patients"),
        then.cast("bigint").alias("active_patients"),
        safe_divide(then, size).alias("retention"),
    )


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One row per day of the calendar years that deals and prescriptions touch, with a checked key."""
    wh = Warehouse(spark, root)
    days = wh.source("deals").select(F.col("close_date").alias("day")).union(wh.source("prescriptions").select("prescription_date"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    spine = date_spine(spark, first.replace(month=1, day=1), last.replace(year=last.year + 1, month=1, day=1)) if first else days.limit(0)
    calendar = spine.select(
        surrogate_key("day").alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        month_start("day").alias("month_start"),
        F.weekofyear("day").alias("iso_week"),
        (F.weekday("day") + 1).alias("day_of_week"),
        (F.weekday("day") >= 5).alias("is_weekend"),
    )
    table = _stored(spark, "dim_date", calendar)
    if not (check_unique(table, "date_key").isEmpty() and check_not_null(table, "date_key").isEmpty()):
        raise ValueError("date_key is not a key")
    return table


WATCHED_FEEDS = ("contacts", "deals", "prescriptions", "support_tickets")


def load_volume_anomalies(spark: SparkSession, root: str, days: int = 7, factor: float = 2) -> DataFrame:
    """Rows per feed and load day against the mean of the days before; warns if off by more than ``factor``.

    Days without a delivery appear with 0 rows. A feed's first ``days`` days have nothing to compare with and pass.
    """
    wh, counted = Warehouse(spark, root), None
    for feed in WATCHED_FEEDS:
        loads = wh.source(feed).groupBy(F.to_date("_loaded_at").alias("load_day")).agg(F.count("*").alias("loaded_rows"))
        loads = loads.select(F.lit(feed).alias("source_table"), "*")
        counted = loads if counted is None else counted.union(loads)
    span = counted.groupBy("source_table").agg(F.explode(F.sequence(F.min("load_day"), F.max("load_day"))).alias("load_day"))
    dense = span.join(counted, ["source_table", "load_day"], "left").fillna(0, ["loaded_rows"])
    before = W.partitionBy("source_table").orderBy("load_day").rowsBetween(-days, -1)
    expected = F.when(F.count("*").over(before) == days, F.avg("loaded_rows").over(before))
    off = (F.col("loaded_rows") * factor < F.col("expected_rows")) | (F.col("loaded_rows") > F.col("expected_rows") * factor)
    return dense.withColumn("expected_rows", expected).withColumn("status", F.when(off, F.lit("warn")).otherwise(F.lit("pass")))


# The same reports in DuckDB SQL over the raw tables.
MRT_REVENUE_SQL = f"""
WITH regions AS (SELECT DISTINCT region FROM country_codes UNION SELECT 'Unknown'),
won AS (
  SELECT CAST(date_trunc('month', f.close_date) AS DATE) AS month, coalesce(cc.region, 'Unknown') AS region, f.amount
  FROM ({FCT_DEAL_SQL}) f JOIN ({LATEST_DEAL_SQL}) d USING (deal_id)
  LEFT JOIN ({LATEST_CONTACT_SQL}) c ON c.id = d.contact_id
  LEFT JOIN country_codes cc ON cc.country_code = upper(trim(c.country_code))
  WHERE d.stage_id = 6 AND f.close_date IS NOT NULL),
grid AS (
  SELECT CAST(m AS DATE) AS month, region
  FROM (SELECT unnest(generate_series((SELECT min(month) FROM won)::TIMESTAMP, (SELECT max(month) FROM won)::TIMESTAMP, INTERVAL 1 MONTH)) AS m), regions),
summed AS (
  SELECT g.month, g.region, count(w.amount) AS won_deals, coalesce(sum(w.amount), 0) AS revenue
  FROM grid g LEFT JOIN won w ON w.month = g.month AND w.region = g.region GROUP BY ALL)
SELECT s.month, s.region, s.won_deals, s.revenue, p.revenue AS previous_revenue, s.revenue / nullif(p.revenue, 0) AS revenue_ratio
FROM summed s LEFT JOIN summed p ON p.region = s.region AND p.month = s.month - INTERVAL 1 MONTH
"""

MRT_DEAL_FORECAST_SQL = f"""
SELECT s.pipeline_id, CAST(date_trunc('month', f.close_date) AS DATE) AS close_month, count(*) AS open_deals,
       sum(f.amount) AS total_amount, sum(f.amount * s.probability) AS expected_amount
FROM ({FCT_DEAL_SQL}) f JOIN ({LATEST_DEAL_SQL}) d USING (deal_id) JOIN pipeline_stages s USING (stage_id)
WHERE NOT s.is_closed GROUP BY ALL
"""

PATIENT_RETENTION_COHORTS_SQL = """
WITH rx AS (
  SELECT DISTINCT contact_id, CAST(date_trunc('month', prescription_date) AS DATE) AS month
  FROM prescriptions WHERE contact_id IN (SELECT id FROM contacts)),
firsts AS (SELECT contact_id, min(month) AS cohort_month FROM rx GROUP BY contact_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_patients FROM firsts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_patients, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM rx)) + 1)) AS since FROM sizes),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS since, count(*) AS n FROM rx JOIN firsts USING (contact_id) GROUP BY ALL)
SELECT g.cohort_month, CAST(g.since AS INTEGER) AS months_since, cohort_patients, coalesce(n, 0) AS active_patients,
       coalesce(n, 0) / cohort_patients AS retention
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.since = g.since
"""

DIM_DATE_SQL = """
WITH days AS (SELECT close_date AS d FROM deals UNION ALL SELECT prescription_date FROM prescriptions),
spine AS (
  SELECT CAST(unnest(generate_series(date_trunc('year', min(d))::TIMESTAMP, date_trunc('year', max(d)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM days)
SELECT md5(strftime(day, '%Y-%m-%d')) AS date_key, day, year(day) AS year, quarter(day) AS quarter, month(day) AS month,
       CAST(date_trunc('month', day) AS DATE) AS month_start, weekofyear(day) AS iso_week, isodow(day) AS day_of_week, isodow(day) > 5 AS is_weekend
FROM spine
"""

LOAD_VOLUME_ANOMALIES_SQL = """
WITH loads AS (
  SELECT 'contacts' AS source_table, CAST(_loaded_at AS DATE) AS d FROM contacts UNION ALL SELECT 'deals', CAST(_loaded_at AS DATE) FROM deals
  UNION ALL SELECT 'prescriptions', CAST(_loaded_at AS DATE) FROM prescriptions
  UNION ALL SELECT 'support_tickets', CAST(_loaded_at AS DATE) FROM support_tickets),
spans AS (SELECT source_table, min(d) AS lo, CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS load_day FROM loads GROUP BY 1),
counted AS (
  SELECT s.source_table, s.lo, s.load_day, count(l.d) AS loaded_rows
  FROM spans s LEFT JOIN loads l ON l.source_table = s.source_table AND l.d = s.load_day GROUP BY ALL),
compared AS (
  SELECT c.source_table, c.load_day, c.loaded_rows,
         CASE WHEN c.load_day >= c.lo + INTERVAL 7 DAY THEN (
           SELECT avg(p.loaded_rows) FROM counted p
           WHERE p.source_table = c.source_table AND p.load_day BETWEEN c.load_day - INTERVAL 7 DAY AND c.load_day - INTERVAL 1 DAY) END AS expected_rows
  FROM counted c)
SELECT *, CASE WHEN loaded_rows < expected_rows / 2 OR loaded_rows > expected_rows * 2 THEN 'warn' ELSE 'pass' END AS status FROM compared
"""
