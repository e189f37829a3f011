"""History models: contact and product type-2 histories and their readers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions import normalize_code, to_utc_instant, utc_date, version_id
from starmill.operators.history import (
    daily_state,
    open_per_day,
    point_in_time,
    scd2_merge,
    snapshot_by_timestamp,
    snapshot_check,
)
from starmill.operators.incremental import mark_literal
from starmill.operators.kept_history import KeptHistory
from starmill.operators.relational import drop_copies, latest_per_key
from starmill.operators.scans import lag_value, lead_value
from starmill.plans.silver import DIM_PATIENT_SQL, LATEST_DEAL_SQL

# Load time that parts the first run of a kept history from its second.
FIRST_RUN_UNTIL = datetime(2025, 7, 1)

# Among contact rows with equal timestamps, the greatest content goes first.
CONTACT_PREFER = ("email", "country_code", "pipeline_stage_id", "first_name")

SNAPSHOT_COLUMNS = (
    "contact_id",
    "first_name",
    "last_name",
    "email",
    "country_code",
    "pipeline_stage_id",
    "created_at",
    "updated_at",
    "valid_from",
    "valid_to",
    "scd_id",
    "source_updated_at",
)


def snap_patients_view(history: DataFrame) -> DataFrame:
    """Publish a raw-shaped contact history with staged columns and version ids.

    ``history`` has the raw contact columns plus naive ``valid_from`` and
    ``valid_to``; timestamps become zoned UTC instants and ``scd_id`` is the
    SHA-1 of the contact id and the version start.
    """
    return history.select(
        F.col("id").alias("contact_id"),
        "first_name",
        "last_name",
        "email",
        normalize_code("country_code").alias("country_code"),
        "pipeline_stage_id",
        to_utc_instant("created_at").alias("created_at"),
        to_utc_instant("updated_at").alias("updated_at"),
        to_utc_instant("valid_from").alias("valid_from"),
        to_utc_instant("valid_to").alias("valid_to"),
        version_id("id", "valid_from").alias("scd_id"),
        to_utc_instant("updated_at").alias("source_updated_at"),
    )


def keep_contact_history(
    contacts: DataFrame, folder: str, cutoff: datetime = FIRST_RUN_UNTIL, snapshot: Callable[..., DataFrame] = snapshot_by_timestamp
) -> DataFrame:
    """Extend the contact history stored in ``folder`` by the rows loaded since its last run.

    The first call works in two runs, parted at ``cutoff``. ``snapshot`` is the
    rule that opens and closes versions: row by row, or once per load day.
    """
    schema = StructType([*contacts.schema, *StructType.fromDDL("valid_from timestamp_ntz, valid_to timestamp_ntz")])
    kept = KeptHistory(contacts.sparkSession, folder, schema)

    def versions(rows: DataFrame, still_open: DataFrame | None) -> DataFrame:
        return snapshot(rows, "id", "updated_at", "_loaded_at", CONTACT_PREFER, history=still_open)

    kept.extend(contacts.where(F.col("_loaded_at") < mark_literal(cutoff)), "_loaded_at", versions)
    return snap_patients_view(kept.extend(contacts, "_loaded_at", versions))


def contact_tracked() -> list:
    """The tracked contact values, country normalised as staged."""
    return [F.col("first_name"), F.col("last_name"), F.col("email"), normalize_code("country_code"), F.col("pipeline_stage_id")]


def contacts_scd2(contacts: DataFrame) -> DataFrame:
    """Row-hash history of contacts from source time."""
    hist = scd2_merge(contacts, "id", contact_tracked(), "updated_at", "_loaded_at", CONTACT_PREFER)
    return scd2_view(hist)


def scd2_view(hist: DataFrame) -> DataFrame:
    return hist.select(
        F.col("id").alias("contact_id"),
        "first_name",
        "last_name",
        "email",
        normalize_code("country_code").alias("country_code"),
        "pipeline_stage_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "scd_key",
    )


def product_revisions(products: DataFrame) -> DataFrame:
    """One row per product and load time, with the category normalised."""
    revs = drop_copies(products, ["product_id", "_loaded_at"])
    return revs.select(
        "product_id",
        "product_name",
        normalize_code("category_code").alias("category_code"),
        "price",
        F.col("_loaded_at").alias("run_at"),
    )


def product_price_history(revisions: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Check-rule history of products on price and category, dated at run time."""
    hist = snapshot_check(revisions, "product_id", ["price", "category_code"], "run_at", history)
    return hist


def product_history_view(hist: DataFrame) -> DataFrame:
    return hist.select(
        "product_id",
        "product_name",
        "category_code",
        "price",
        "valid_from",
        "valid_to",
        version_id("product_id", "valid_from").alias("scd_id"),
    )


def monthly_conversions(snapshots: DataFrame, stage: int = 6) -> DataFrame:
    """Contacts entering a stage per month: a version at the stage whose previous version was elsewhere.

    A first version has no previous stage, so it counts as an entry too.
    """
    prev = lag_value(
        snapshots.select("contact_id", "valid_from", "pipeline_stage_id"),
        "contact_id",
        ["valid_from"],
        utc_date("valid_from"),
        "pipeline_stage_id",
        "_prev",
    )
    entered = prev.where(
        (F.col("pipeline_stage_id") == F.lit(stage)) & (F.col("_prev").isNull() | (F.col("_prev") != F.lit(stage)))
    )
    month = F.trunc(utc_date("valid_from"), "month").alias("month")
    return entered.groupBy(month).agg(F.count_distinct("contact_id").alias("converted_contacts"))


def contact_daily_stage(snapshots: DataFrame, start: date, end: date) -> DataFrame:
    days = daily_state(
        snapshots,
        "contact_id",
        start,
        end,
        utc_date("valid_from"),
        utc_date("valid_to"),
        ["pipeline_stage_id", "country_code"],
    )
    key = F.md5(F.concat(F.col("contact_id").cast("string"), F.lit("|"), F.date_format("day", "yyyy-MM-dd")))
    return days.select(key.alias("daily_key"), "contact_id", "day", "pipeline_stage_id", "country_code")


def patients_as_of(snapshots: DataFrame, at: datetime) -> DataFrame:
    """Each contact's version at a UTC instant given as a naive timestamp."""
    t = to_utc_instant(mark_literal(at))
    cols = [c for c in SNAPSHOT_COLUMNS]
    return point_in_time(snapshots, t).select(*cols)


# A deal version per deal and distinct update time: the last loaded row.
DEAL_VERSION_PICK = ("_loaded_at", "stage_id")


def open_deal_backlog(deals: DataFrame, stages: DataFrame, start: date, end: date) -> DataFrame:
    """Deals open at the end of each day by their stage's closed flag."""

    versions = latest_per_key(deals.select("deal_id", "updated_at", "_loaded_at", "stage_id"), ["deal_id", "updated_at"], DEAL_VERSION_PICK)
    spans = lead_value(versions, "deal_id", ["updated_at"], F.to_date("updated_at"), "updated_at", "_next")
    open_stages = stages.where(~F.col("is_closed")).select(F.col("stage_id").alias("_open_stage"))
    spans = spans.join(open_stages, spans["stage_id"] == open_stages["_open_stage"], "left_semi")
    return open_per_day(
        spans,
        start,
        end,
        F.to_date("updated_at"),
        F.date_sub(F.to_date("_next"), 1),
        out="open_deals",
    )


# The timestamp snapshot in DuckDB SQL, stated row by row: a row opens a
# version when its updated_at beats every row applied before it.
SNAP_PATIENTS_SQL = """
WITH ordered AS (
  SELECT *, max(updated_at) OVER (
      PARTITION BY id ORDER BY _loaded_at, updated_at, email DESC NULLS LAST, country_code DESC NULLS LAST,
               pipeline_stage_id DESC NULLS LAST, first_name DESC NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM contacts),
kept AS (SELECT * FROM ordered WHERE seen IS NULL OR updated_at > seen)
SELECT id AS contact_id, first_name, last_name, email, upper(trim(country_code)) AS country_code,
       pipeline_stage_id, created_at, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       sha1(CAST(id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       updated_at AS source_updated_at
FROM kept
"""

CONTACT_ORDER_DESC_SQL = (
    "email DESC NULLS LAST, country_code DESC NULLS LAST, pipeline_stage_id DESC NULLS LAST, "
    "first_name DESC NULLS LAST, last_name DESC NULLS LAST, created_at DESC NULLS LAST"
)

SNAP_PATIENTS_DAILY_REPLAY_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(_loaded_at AS DATE) AS d FROM contacts),
cand AS (
  SELECT days.d, c.*, row_number() OVER (
      PARTITION BY days.d, c.id ORDER BY c.updated_at DESC, c._loaded_at DESC,
      c.email DESC NULLS LAST, c.country_code DESC NULLS LAST, c.pipeline_stage_id DESC NULLS LAST,
      c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.created_at DESC NULLS LAST) AS rn
  FROM days JOIN contacts c ON c._loaded_at < days.d + INTERVAL 1 DAY),
steps AS (SELECT *, lag(updated_at) OVER (PARTITION BY id ORDER BY d) AS prev_u FROM cand WHERE rn = 1),
opened AS (SELECT * FROM steps WHERE prev_u IS NULL OR updated_at > prev_u)
SELECT id AS contact_id, first_name, last_name, email, upper(trim(country_code)) AS country_code,
       pipeline_stage_id, created_at, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       sha1(CAST(id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       updated_at AS source_updated_at
FROM opened
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT product_id, product_name, upper(trim(category_code)) AS category_code, price, _loaded_at
           FROM products),
s AS (SELECT *, lag(price) OVER w AS pp, lag(category_code) OVER w AS pc, row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY product_id ORDER BY _loaded_at)),
k AS (SELECT * FROM s WHERE n = 1 OR pp IS DISTINCT FROM price OR pc IS DISTINCT FROM category_code)
SELECT product_id, product_name, category_code, price, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY product_id ORDER BY _loaded_at) AS valid_to,
       sha1(CAST(product_id AS VARCHAR) || '|' || strftime(_loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM k
"""


def _escaped_sql(expr: str) -> str:
    return f"coalesce(replace(replace(CAST({expr} AS VARCHAR), '\\', '\\\\'), '|', '\\|'), '\\N')"


CONTACTS_SCD2_MERGE_SQL = f"""
WITH pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY _loaded_at DESC, {CONTACT_ORDER_DESC_SQL}) AS rn
    FROM contacts) WHERE rn = 1),
t AS (SELECT id, first_name, last_name, email, upper(trim(country_code)) AS cc, pipeline_stage_id, updated_at FROM pick),
s AS (SELECT *, lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe,
             lag(cc) OVER w AS pc, lag(pipeline_stage_id) OVER w AS ps, row_number() OVER w AS n
      FROM t WINDOW w AS (PARTITION BY id ORDER BY updated_at)),
k AS (SELECT * FROM s WHERE n = 1 OR pf IS DISTINCT FROM first_name OR pl IS DISTINCT FROM last_name
        OR pe IS DISTINCT FROM email OR pc IS DISTINCT FROM cc OR ps IS DISTINCT FROM pipeline_stage_id),
v AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to FROM k)
SELECT id AS contact_id, first_name, last_name, email, cc AS country_code, pipeline_stage_id,
       updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       md5({_escaped_sql('first_name')} || '|' || {_escaped_sql('last_name')} || '|' || {_escaped_sql('email')}
           || '|' || {_escaped_sql('cc')} || '|' || {_escaped_sql('pipeline_stage_id')}) AS scd_key
FROM v
"""

PATIENTS_AS_OF_SQL = f"""
SELECT * FROM ({SNAP_PATIENTS_SQL})
WHERE valid_from <= TIMESTAMP '2025-01-01 00:00:00'
  AND (valid_to > TIMESTAMP '2025-01-01 00:00:00' OR valid_to IS NULL)
"""

CURRENT_PATIENTS_SQL = f"""
SELECT *, true AS is_current FROM ({SNAP_PATIENTS_SQL}) WHERE valid_to IS NULL
"""

CONTACT_VERSION_COUNTS_SQL = f"""
SELECT contact_id, count(*) AS versions FROM ({SNAP_PATIENTS_SQL}) GROUP BY contact_id
ORDER BY versions DESC, contact_id
"""

CONTACT_DAILY_STAGE_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d))
SELECT md5(CAST(s.contact_id AS VARCHAR) || '|' || strftime(days.day, '%Y-%m-%d')) AS daily_key,
       s.contact_id, days.day, s.pipeline_stage_id, s.country_code
FROM ({SNAP_PATIENTS_SQL}) s JOIN days
  ON s.valid_from < days.day + INTERVAL 1 DAY AND (s.valid_to IS NULL OR s.valid_to >= days.day + INTERVAL 1 DAY)
"""

OPEN_DEAL_BACKLOG_SQL = """
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT deal_id, updated_at, stage_id,
           row_number() OVER (PARTITION BY deal_id, updated_at ORDER BY _loaded_at DESC, stage_id DESC NULLS LAST) AS rn
    FROM deals) WHERE rn = 1),
spans AS (SELECT *, lead(updated_at) OVER (PARTITION BY deal_id ORDER BY updated_at) AS next_u FROM v),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
hits AS (
  SELECT days.day, count(s.deal_id) AS n FROM days
  LEFT JOIN spans s ON s.updated_at <= days.day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
       AND (s.next_u IS NULL OR s.next_u > days.day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
       AND s.stage_id IN (SELECT stage_id FROM pipeline_stages WHERE NOT is_closed)
  GROUP BY days.day)
SELECT day, n AS open_deals FROM hits
"""

MONTHLY_CONVERSIONS_SQL = f"""
WITH s AS (SELECT contact_id, valid_from, pipeline_stage_id,
                  lag(pipeline_stage_id) OVER (PARTITION BY contact_id ORDER BY valid_from) AS prev,
                  row_number() OVER (PARTITION BY contact_id ORDER BY valid_from) AS n
           FROM ({SNAP_PATIENTS_SQL}))
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, count(DISTINCT contact_id) AS converted_contacts
FROM s WHERE pipeline_stage_id = 6 AND (n = 1 OR prev IS NULL OR prev <> 6)
GROUP BY 1
"""

CHECK_ONE_CURRENT_VERSION_SQL = f"""
SELECT contact_id, count(*) AS open_versions FROM ({SNAP_PATIENTS_SQL}) WHERE valid_to IS NULL
GROUP BY contact_id HAVING count(*) > 1
"""

DEALS_WITH_COUNTRY_AT_CREATION_SQL = f"""
WITH d AS (
  SELECT deal_id, contact_id, created_at FROM ({LATEST_DEAL_SQL})
  WHERE regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') AND CAST(trim(amount) AS DOUBLE) >= 0
    AND contact_id IS NOT NULL),
s AS ({SNAP_PATIENTS_SQL}), p AS ({DIM_PATIENT_SQL})
SELECT d.deal_id, d.contact_id, d.created_at, s.country_code AS country_at_creation, p.country_code AS country_now
FROM d
LEFT JOIN s ON s.contact_id = d.contact_id AND s.valid_from <= d.created_at
           AND (s.valid_to > d.created_at OR s.valid_to IS NULL)
LEFT JOIN p ON p.contact_id = d.contact_id
"""

PRESCRIPTIONS_CURRENT_PATIENT_SQL = f"""
SELECT f.prescription_id, f.contact_id, s.country_code
FROM (SELECT DISTINCT prescription_id, contact_id FROM prescriptions) f
LEFT JOIN ({SNAP_PATIENTS_SQL}) s ON s.contact_id = f.contact_id AND s.valid_to IS NULL
"""
