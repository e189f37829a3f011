"""Staging models: one cleaned, renamed and typed row per raw row.

Staging never deduplicates; it renames, casts, normalises join codes and
turns naive load-system timestamps (wall clock in UTC) into zoned instants.
Each model is a list of SQL expressions, so the same text serves a DataFrame,
where Catalyst folds it into whatever reads it, and a view stored as SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmill.sources import materialize_view, source_query


def _instant(column: str) -> str:
    """A naive timestamp whose wall clock means UTC, as a zoned timestamp in any session."""
    return f"CAST(concat(CAST(CAST({column} AS TIMESTAMP_NTZ) AS STRING), 'Z') AS TIMESTAMP)"


def _same(*columns: str) -> dict[str, str]:
    return {c: c for c in columns}


LOADED = {"loaded_at": _instant("_loaded_at")}
CREATED = {"created_at": _instant("created_at")}
UPDATED = {"updated_at": _instant("updated_at")}

# Each view's source table, and its columns as SQL expressions over that table.
STAGED: dict[str, tuple[str, dict[str, str]]] = {
    "stg_contacts": (
        "contacts",
        {"contact_id": "id"}
        | _same("first_name", "last_name", "email")
        | {"country_code": "upper(trim(country_code))"}
        | _same("pipeline_stage_id")
        | LOADED
        | CREATED
        | UPDATED,
    ),
    "stg_deals": (
        "deals",
        _same("deal_id", "deal_name", "contact_id")
        | {
            "pipeline_stage_id": "stage_id",
            # Free text that is no plain decimal number is NULL.
            "amount": "CASE WHEN trim(amount) RLIKE '^-?[0-9]+([.][0-9]+)?$' THEN try_cast(trim(amount) AS DOUBLE) END",
            "close_date": "CAST(close_date AS DATE)",
        }
        | LOADED
        | CREATED
        | UPDATED,
    ),
    "stg_owners": ("owners", _same("owner_id", "first_name", "last_name", "email") | LOADED),
    "stg_deal_stages": (
        "pipeline_stages",
        {"pipeline_stage_id": "stage_id"}
        | _same("stage_name", "pipeline_id", "sort_order")
        | {"probability": "CAST(probability AS DOUBLE)", "is_closed": "CAST(is_closed AS BOOLEAN)"}
        | LOADED,
    ),
    "stg_prescriptions": (
        "prescriptions",
        _same("prescription_id", "contact_id", "owner_id", "product_id", "quantity", "prescription_date", "medication_type")
        | {"dosage_amount": "CAST(dosage_amount AS DOUBLE)", "notes": "notes"}
        | CREATED
        | LOADED,
    ),
    "stg_products": (
        "products",
        _same("product_id", "product_name")
        | {"category_code": "upper(trim(category_code))", "price": "CAST(price AS DOUBLE)"}
        | CREATED,
    ),
}


def _select(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def publish_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Publish a staging model as a view that reads the source files as they are when it is queried."""
    table, columns = STAGED[name]
    return materialize_view(spark, name, f"SELECT {', '.join(_select(columns))} FROM ({source_query(spark, root, table)})")


def _staged(name: str, rows: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    return rows.selectExpr(*_select(STAGED[name][1]), *carried)


def stg_contacts(contacts: DataFrame) -> DataFrame:
    return _staged("stg_contacts", contacts)


def stg_deals(deals: DataFrame, *carried: str) -> DataFrame:
    """Staged deals; ``carried`` columns come along unchanged."""
    return _staged("stg_deals", deals, carried)


def stg_owners(owners: DataFrame) -> DataFrame:
    return _staged("stg_owners", owners)


def stg_deal_stages(pipeline_stages: DataFrame) -> DataFrame:
    return _staged("stg_deal_stages", pipeline_stages)


def stg_prescriptions(prescriptions: DataFrame, *carried: str) -> DataFrame:
    """Staged prescriptions; ``carried`` columns come along unchanged."""
    return _staged("stg_prescriptions", prescriptions, carried)


def stg_products(products: DataFrame) -> DataFrame:
    return _staged("stg_products", products)


# The staging views in DuckDB SQL over the raw tables, as an independent
# statement of what each view returns.
STG_CONTACTS_SQL = """
SELECT id AS contact_id, first_name, last_name, email, upper(trim(country_code)) AS country_code,
       pipeline_stage_id, _loaded_at AS loaded_at, created_at, updated_at
FROM contacts
"""

AMOUNT_SQL = "CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) END"

STG_DEALS_SQL = f"""
SELECT deal_id, deal_name, contact_id, stage_id AS pipeline_stage_id, {AMOUNT_SQL} AS amount,
       close_date, _loaded_at AS loaded_at, created_at, updated_at
FROM deals
"""

STG_OWNERS_SQL = """
SELECT owner_id, first_name, last_name, email, _loaded_at AS loaded_at FROM owners
"""

STG_DEAL_STAGES_SQL = """
SELECT stage_id AS pipeline_stage_id, stage_name, pipeline_id, sort_order,
       CAST(probability AS DOUBLE) AS probability, CAST(is_closed AS BOOLEAN) AS is_closed,
       _loaded_at AS loaded_at
FROM pipeline_stages
"""

STG_PRESCRIPTIONS_SQL = """
SELECT prescription_id, contact_id, owner_id, product_id, quantity, prescription_date, medication_type,
       CAST(dosage_amount AS DOUBLE) AS dosage_amount, notes, created_at, _loaded_at AS loaded_at
FROM prescriptions
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_name, upper(trim(category_code)) AS category_code, CAST(price AS DOUBLE) AS price, created_at
FROM products
"""
