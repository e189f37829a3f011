"""Declared raw sources and hand-kept lookups, read with their schemas.

A source is read with its declared schema, never an inferred one, so a feed
that drifts fails at the scan instead of deep inside a model. Reading a
table that is not declared is an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Raw feeds of the CRM, prescription feed, catalogue and help desk, and the
# three fixed lookups, as DDL schemas.
SOURCE_SCHEMAS: dict[str, str] = {
    "contacts": (
        "id bigint, first_name string, last_name string, email string, country_code string, "
        "pipeline_stage_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, _loaded_at timestamp_ntz"
    ),
    "deals": (
        "deal_id bigint, deal_name string, contact_id bigint, stage_id bigint, amount string, close_date date, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, _loaded_at timestamp_ntz"
    ),
    "owners": (
        "owner_id bigint, first_name string, last_name string, email string, specialty string, _loaded_at timestamp_ntz"
    ),
    "pipeline_stages": (
        "stage_id bigint, stage_name string, pipeline_id bigint, sort_order bigint, probability double, "
        "is_closed boolean, _loaded_at timestamp_ntz"
    ),
    "prescriptions": (
        "prescription_id bigint, contact_id bigint, owner_id bigint, product_id bigint, quantity bigint, "
        "prescription_date date, medication_type string, dosage_amount double, notes string, "
        "created_at timestamp_ntz, _loaded_at timestamp_ntz"
    ),
    "products": (
        "product_id bigint, product_name string, category_code string, price double, "
        "created_at timestamp_ntz, _loaded_at timestamp_ntz"
    ),
    "product_categories": "category_code string, category_label string, is_prescription_required boolean",
    "country_codes": "country_code string, country_name string, region string",
    "support_tickets": (
        "ticket_id bigint, contact_id bigint, owner_id bigint, channel string, priority string, status string, "
        "created_at timestamp_ntz, resolved_at timestamp_ntz, sla_days bigint, _loaded_at timestamp_ntz"
    ),
}

# Raw feeds that carry a load time, for freshness and row-count checks.
RAW_FEEDS = ("contacts", "deals", "owners", "pipeline_stages", "prescriptions", "products", "support_tickets")

# Fixed, hand-kept lookups; small enough to broadcast after a size check.
LOOKUPS = ("pipeline_stages", "product_categories", "country_codes")


#: How seed files write naive timestamps.
SEED_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


class UndeclaredSource(KeyError):
    """Raised when a job reads a table that no source declares."""


class MissingColumns(ValueError):
    """A stored table lacks declared columns."""


def source_schema(table: str) -> StructType:
    if table not in SOURCE_SCHEMAS:
        raise UndeclaredSource(f"source table {table!r} is not declared")
    return StructType.fromDDL(SOURCE_SCHEMAS[table])


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def source_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one declared raw table from a folder of Parquet tables; a declared column that is not stored is an error."""
    schema, path = source_schema(table), source_path(root, table)
    if missing := set(schema.names) - set(spark.read.parquet(path).columns):
        raise MissingColumns(f"source table {table!r} lacks {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def source_query(spark: SparkSession, root: str, table: str) -> str:
    """``source_scan`` as SQL text, for views: the files are listed each time the text is run."""
    source_scan(spark, root, table)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in source_schema(table))
    path = source_path(root, table).replace("`", "``")
    return f"SELECT {columns} FROM parquet.`{path}`"


def seed_load(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None, sep: str = ","
) -> DataFrame:
    """Load a hand-kept CSV lookup with a header.

    Listed columns get their declared type at read time, so codes such as
    ``01`` keep their leading zero; the others are inferred, and with all
    columns listed the file is read once. Quoted values may hold separators,
    doubled quotes and line breaks; spaces are kept. An empty field is NULL,
    quoted or not. A value that does not fit its type stops the load.
    """
    overrides = dict(column_types or {})
    reader = spark.read.options(
        header=True, sep=sep, multiLine=True, quote='"', escape='"', timestampNTZFormat=SEED_TIMESTAMP, mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    header = reader.option("inferSchema", False).csv(path).columns
    if set(header) - set(overrides):
        inferred = reader.option("inferSchema", True).csv(path).schema
        overrides = {c: inferred[c].dataType.simpleString() for c in header} | overrides
    seed = reader.schema(", ".join(f"`{c}` {overrides[c]}" for c in header)).csv(path)
    texts = {f.name for f in seed.schema.fields if f.dataType == StringType()}
    return seed.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in texts else F.col(f"`{c}`") for c in header])
