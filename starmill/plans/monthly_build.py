"""The monthly production build: dimensions and facts carried forward as new rows arrive.

Each run takes the raw rows loaded since the last one, folds them into the stored
rows of the keys they touch, and passes new members on to the facts: a contact that
arrives late fills the patient key of every older deal and prescription that waited
for it. Only those rows are read and written. What a run changed is kept as its
report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions import month_start, row_hash, surrogate_key
from starmill.operators.change_log import ChangeLog, fold_rows
from starmill.operators.relational import relation_diff
from starmill.plans import silver, staging
from starmill.session import run_dir
from starmill.sources import source_scan, source_schema

CARRIED = {"dim_patient": "contact_id", "dim_product": "product_id", "fct_deal": "deal_id", "fct_prescription": "prescription_id"}
REPORT = "inserted bigint, updated bigint, removed bigint, loaded_until date, model string"
FEEDS = ("contacts", "deals", "owners", "pipeline_stages", "prescriptions", "products")


class MonthlyBuild:
    """The stored state of the four carried models under one folder, extended run by run."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark, self.root, self.folder = spark, root, folder

        def log(table: str, key: str, resolved: str = "") -> ChangeLog:
            return ChangeLog(spark, f"{folder}/{table}", key, StructType([*source_schema(table), *StructType.fromDDL(resolved)]))

        self.contacts = log("contacts", "id")
        self.products = log("products", "product_id")
        self.deals = log("deals", "deal_id", "patient_known boolean, stage_known boolean")
        self.prescriptions = log("prescriptions", "prescription_id", "patient_known boolean, doctor_known boolean")

    def _loaded(self, table: str, since: date | None, until: date) -> DataFrame:
        at = F.col("_loaded_at")
        rows = source_scan(self.spark, self.root, table).where(at < F.lit(until).cast("timestamp_ntz"))
        return rows if since is None else rows.where(at >= F.lit(since).cast("timestamp_ntz"))

    def run(self, since: date | None, until: date) -> None:
        """Take in the rows loaded in ``[since, until)``; the first run has no ``since``."""
        def fold_dimension(model: str, table: str, order) -> None:
            log, batch = self.logs()[model], self._loaded(table, since, until)
            log.record(until, fold_rows(log.rows(until, batch), batch, log.key, order))
            self._report(model, until)

        # Models that do not read each other are built at the same time.
        with ThreadPoolExecutor(2) as side_by_side:
            dimensions = [
                side_by_side.submit(fold_dimension, "dim_patient", "contacts", silver.CONTACT_VERSION_ORDER),
                side_by_side.submit(fold_dimension, "dim_product", "products", silver.PRODUCT_REVISION_ORDER),
            ]
            for done in dimensions:
                done.result()

            new_patients = self.contacts.changes(until).where("before IS NULL").select("id")
            patients = self.contacts.versions(until).select("id").distinct()
            patient = ("contact_id", "patient_known", new_patients, patients)
            stage = ("stage_id", "stage_known", *self._members("pipeline_stages", "stage_id", since, until))
            doctor = ("owner_id", "doctor_known", *self._members("owners", "owner_id", since, until))
            facts = [
                side_by_side.submit(self._fold_fact, "fct_deal", "deals", silver.DEAL_VERSION_ORDER, since, until, [patient, stage]),
                side_by_side.submit(self._fold_fact, "fct_prescription", "prescriptions", (), since, until, [patient, doctor]),
            ]
            for done in facts:
                done.result()

    def _members(self, table: str, key: str, since: date | None, until: date) -> tuple[DataFrame, DataFrame]:
        """The members of a small dimension loaded in this run, and all so far."""
        return self._loaded(table, since, until).select(key), self._loaded(table, None, until).select(key).distinct()

    def _fold_fact(self, model: str, table: str, order, since: date | None, until: date, members: list[tuple]) -> None:
        """Fold a batch of facts, together with stored facts whose missing member has arrived."""
        log, batch = self.logs()[model], self._loaded(table, since, until)
        touched = batch.select(log.key)
        for column, resolved, new, _ in members:
            waiting = log.versions(until).where((F.col("run") < F.lit(until)) & F.col(resolved).isNull() & F.col(column).isNotNull())
            touched = touched.union(waiting.join(new.toDF(column), column, "left_semi").select(log.key))
        folded = fold_rows(log.rows(until, touched), batch, log.key, order)
        row = folded.select("before", "after.*")
        for column, resolved, _, known in members:
            found = known.toDF("_member").withColumn(resolved, F.lit(True))
            # Facts without a member id skip the join, so that they do not gather in one task.
            missing = row.where(F.col(column).isNull()).withColumn(resolved, F.lit(None).cast("boolean"))
            row = row.where(F.col(column).isNotNull()).join(found, F.col(column) == F.col("_member"), "left").drop("_member").unionByName(missing)
        log.record(until, row.select(log.key, "before", F.struct(*log.columns).alias("after")))
        self._report(model, until)

    def _published(self, model: str, rows: DataFrame) -> DataFrame:
        """The model's own columns from stored rows."""
        if model == "dim_patient":
            return silver.patient_members(rows)
        if model == "dim_product":
            return silver.product_members(rows, source_scan(self.spark, self.root, "product_categories"))
        # A fact stores only whether its members have arrived; their keys follow from its ids.
        rows = rows.withColumn("patient_key", F.when(F.col("patient_known"), surrogate_key("contact_id")))
        if model == "fct_deal":
            rows = rows.withColumn("pipeline_stage_key", F.when(F.col("stage_known"), surrogate_key("stage_id")))
            return silver.deal_facts(staging.stg_deals(rows, "patient_key", "pipeline_stage_key").where("amount >= 0"))
        rows = rows.withColumn("doctor_key", F.when(F.col("doctor_known"), surrogate_key("owner_id")))
        return silver.prescription_facts(staging.stg_prescriptions(rows, "patient_key", "doctor_key"))

    def logs(self) -> dict[str, ChangeLog]:
        return dict(zip(CARRIED, (self.contacts, self.products, self.deals, self.prescriptions), strict=True))

    def tables(self) -> dict[str, DataFrame]:
        """The four models as they stand after the last run."""
        return {model: self._published(model, log.rows()) for model, log in self.logs().items()}

    def _report(self, model: str, until: date) -> None:
        """Store how many of the model's published rows this run inserted, updated and removed."""
        key, changes = CARRIED[model], self.logs()[model].changes(until)
        sides = [changes.where("before IS NOT NULL").select("before.*"), changes.select("after.*")]
        old, new = [self._published(model, s) for s in sides]
        diff = relation_diff(*[t.select(key, row_hash(*t.columns).alias("row")) for t in (old, new)], key, ["row"])
        kinds = {"inserted": "new_only", "updated": "changed", "removed": "old_only"}
        counts = diff.agg(*[F.count_if(F.col("change") == kind).alias(n) for n, kind in kinds.items()])
        counts.write.mode("overwrite").parquet(f"{self.folder}/report/loaded_until={until}/model={model}")

    def report(self) -> DataFrame:
        """What each run changed in each model, with the rows the model then had."""
        runs = self.spark.read.schema(REPORT).parquet(f"{self.folder}/report")
        so_far = Window.partitionBy("model").orderBy("loaded_until").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return runs.withColumn("total_rows", F.sum(F.col("inserted") - F.col("removed")).over(so_far)).select(
            "loaded_until", "model", "inserted", "updated", "removed", "total_rows"
        )


def next_month(day: date) -> date:
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def warehouse_incremental_build(spark: SparkSession, root: str, start: date = date(2025, 7, 1)) -> DataFrame:
    """Build from the rows loaded before ``start``, then run month by month over the later ones; returns the change report."""
    if start.day != 1:
        raise ValueError("start must be the first day of a month")
    build = MonthlyBuild(spark, root, run_dir(spark, "monthly_build"))
    build.run(None, start)
    months = None
    for feed in FEEDS:
        later = source_scan(spark, root, feed).where(F.col("_loaded_at") >= F.lit(start).cast("timestamp_ntz"))
        found = later.select(month_start("_loaded_at").alias("month")).distinct()
        months = found if months is None else months.union(found)
    for row in months.distinct().orderBy("month").collect():
        build.run(row["month"], next_month(row["month"]))
    return build.report()


def _monthly_sql() -> str:
    """Every model rebuilt in full over the rows loaded before each run's end, then compared run by run."""
    winner = "row_number() OVER (PARTITION BY r.run, {key} ORDER BY {order}) AS rn"
    contact_order = silver.LATEST_CONTACT_SQL.split("ORDER BY")[1].split(") AS rn")[0]
    deal_order = silver.LATEST_DEAL_SQL.split("ORDER BY")[1].split(") AS rn")[0]
    return f"""
WITH loads AS (
  SELECT _loaded_at FROM contacts UNION ALL SELECT _loaded_at FROM deals UNION ALL SELECT _loaded_at FROM owners
  UNION ALL SELECT _loaded_at FROM pipeline_stages UNION ALL SELECT _loaded_at FROM prescriptions
  UNION ALL SELECT _loaded_at FROM products),
runs AS (
  SELECT until, row_number() OVER (ORDER BY until) AS run FROM (
    SELECT DATE '2025-07-01' AS until
    UNION SELECT CAST(date_trunc('month', _loaded_at) + INTERVAL 1 MONTH AS DATE) FROM loads WHERE _loaded_at >= DATE '2025-07-01')),
seen_contacts AS (SELECT DISTINCT r.run, c.id FROM contacts c JOIN runs r ON c._loaded_at < r.until),
seen_owners AS (SELECT DISTINCT r.run, o.owner_id FROM owners o JOIN runs r ON o._loaded_at < r.until),
seen_stages AS (SELECT DISTINCT r.run, s.stage_id FROM pipeline_stages s JOIN runs r ON s._loaded_at < r.until),
patients AS (
  SELECT run, 'dim_patient' AS model, id AS key, to_json([CAST(x AS VARCHAR) FOR x IN [first_name, last_name, email,
      upper(trim(country_code)), CAST(pipeline_stage_id AS VARCHAR), CAST(created_at AS VARCHAR), CAST(updated_at AS VARCHAR)]]) AS row
  FROM (SELECT contacts.*, r.run, {winner.format(key="id", order=contact_order)} FROM contacts JOIN runs r ON _loaded_at < r.until) WHERE rn = 1),
products_now AS (
  SELECT run, 'dim_product' AS model, product_id AS key,
         to_json([product_name, upper(trim(category_code)), CAST(price AS VARCHAR)]) AS row
  FROM (SELECT products.*, r.run, {winner.format(key="product_id", order="_loaded_at DESC")} FROM products JOIN runs r ON _loaded_at < r.until)
  WHERE rn = 1),
deals_now AS (
  SELECT d.run, 'fct_deal' AS model, d.deal_id AS key, to_json([deal_name, CAST(c.id AS VARCHAR), CAST(s.stage_id AS VARCHAR), trim(amount),
         CAST(close_date AS VARCHAR), CAST(created_at AS VARCHAR), CAST(updated_at AS VARCHAR)]) AS row
  FROM (SELECT deals.*, r.run, {winner.format(key="deal_id", order=deal_order)} FROM deals JOIN runs r ON _loaded_at < r.until) d
  LEFT JOIN seen_contacts c ON c.run = d.run AND c.id = d.contact_id
  LEFT JOIN seen_stages s ON s.run = d.run AND s.stage_id = d.stage_id
  WHERE rn = 1 AND CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) END >= 0),
prescriptions_now AS (
  SELECT p.run, 'fct_prescription' AS model, prescription_id AS key, to_json([CAST(c.id AS VARCHAR), CAST(o.owner_id AS VARCHAR)]) AS row
  FROM (SELECT DISTINCT r.run, prescription_id, contact_id, owner_id FROM prescriptions JOIN runs r ON _loaded_at < r.until) p
  LEFT JOIN seen_contacts c ON c.run = p.run AND c.id = p.contact_id
  LEFT JOIN seen_owners o ON o.run = p.run AND o.owner_id = p.owner_id),
states AS (
  SELECT * FROM patients UNION ALL SELECT * FROM products_now UNION ALL SELECT * FROM deals_now UNION ALL SELECT * FROM prescriptions_now),
steps AS (
  SELECT coalesce(n.run, o.run + 1) AS run, coalesce(n.model, o.model) AS model, o.key IS NULL AS added, n.key IS NULL AS gone, n.row <> o.row AS changed
  FROM states n FULL JOIN states o ON o.run + 1 = n.run AND o.model = n.model AND o.key = n.key),
counts AS (
  SELECT run, model, count(*) FILTER (added) AS inserted, count(*) FILTER (changed) AS updated, count(*) FILTER (gone) AS removed
  FROM steps GROUP BY run, model)
SELECT r.until AS loaded_until, m.model, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated, coalesce(removed, 0) AS removed,
       CAST(sum(coalesce(inserted, 0) - coalesce(removed, 0)) OVER (PARTITION BY m.model ORDER BY r.run) AS BIGINT) AS total_rows
FROM runs r CROSS JOIN (VALUES ('dim_patient'), ('dim_product'), ('fct_deal'), ('fct_prescription')) m(model)
LEFT JOIN counts c ON c.run = r.run AND c.model = m.model
"""


WAREHOUSE_INCREMENTAL_BUILD_SQL = _monthly_sql()
