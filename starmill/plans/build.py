"""Building the warehouse: publishing models, the declared checks and the gate.

Staging models are published as views; everything else is written as a
table into a fresh folder and read back, so downstream models read the
stored result instead of recomputing it. Row rules are counted while a table is
written; the other declared checks run on the stored table right after.
An error-severity failure skips every model that depends on it; a warning
skips nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.quality import (
    REPORT_SCHEMA,
    Check,
    RowRules,
    check_accepted_values,
    check_not_null,
    Keep,
    check_relationships,
    check_suite,
    check_unique,
    report_row,
)
from starmill.plans import gold, silver, staging
from starmill.plans.history import keep_contact_history
from starmill.session import history_dir, run_dir, shared_dir
from starmill.sources import materialize_table, source_scan, write_table

log = logging.getLogger(__name__)

# The prescription vocabulary the feed promises, compared exactly.
MEDICATION_TYPES = ("tablet", "capsule", "liquid", "injection", "topical", "inhaler")


def _unique(model: str, column: str) -> Check:
    return Check(f"unique_{model}_{column}", model, column, lambda t: check_unique(t[model], column))


def _not_null(model: str, column: str, severity: str = "error") -> Check:
    return Check(
        f"not_null_{model}_{column}",
        model,
        column,
        lambda t: check_not_null(t[model], column),
        severity,
        row_rule=F.col(column).isNull(),
    )


def _relationship(model: str, column: str, parent: str, field: str, keep: Keep = None) -> Check:
    return Check(
        f"relationships_{model}_{column}",
        model,
        column,
        lambda t: check_relationships(t[model], column, t[parent], field, keep),
    )


def silver_checks(keep: Keep = None) -> list[Check]:
    """The declared checks on the dimensions and facts; for ``keep`` see ``check_relationships``."""
    checks: list[Check] = []
    for model, column in [
        ("dim_patient", "patient_key"),
        ("dim_patient", "contact_id"),
        ("dim_doctor", "doctor_key"),
        ("dim_deal_stage", "pipeline_stage_key"),
        ("dim_product", "product_key"),
        ("fct_deal", "deal_key"),
        ("fct_prescription", "prescription_key"),
    ]:
        checks += [_unique(model, column), _not_null(model, column)]
    checks += [
        _relationship("fct_deal", "patient_key", "dim_patient", "patient_key", keep),
        _relationship("fct_deal", "pipeline_stage_key", "dim_deal_stage", "pipeline_stage_key", keep),
        _relationship("fct_prescription", "patient_key", "dim_patient", "patient_key", keep),
        _relationship("fct_prescription", "doctor_key", "dim_doctor", "doctor_key", keep),
        Check(
            "accepted_values_fct_prescription_medication_type",
            "fct_prescription",
            "medication_type",
            lambda t: check_accepted_values(t["fct_prescription"], "medication_type", MEDICATION_TYPES),
            row_rule=F.col("medication_type").isNotNull() & ~F.col("medication_type").isin(list(MEDICATION_TYPES)),
        ),
        _not_null("fct_prescription", "dosage_amount", severity="warn"),
    ]
    return checks


@dataclass(frozen=True)
class Model:
    """One model of the build: how it is published, what it reads, how it is built.

    Tables are built anew by ``build``. Staging views and the kept contact
    history have a definition of their own.
    """

    name: str
    kind: str  # "view", "table" or "history"
    depends_on: tuple[str, ...]
    build: Callable[[Mapping[str, DataFrame], float], DataFrame] | None = None


# The warehouse models in dependency order. Builders read raw sources by
# table name and upstream models by model name.
MODELS: tuple[Model, ...] = (
    *(Model(name, "view", ()) for name in staging.STAGED),
    Model("dim_patient", "table", ("stg_contacts",), lambda t, m: silver.dim_patient(t["contacts"])),
    Model("dim_doctor", "table", ("stg_owners",), lambda t, m: silver.dim_doctor(t["owners"])),
    Model("dim_deal_stage", "table", ("stg_deal_stages",), lambda t, m: silver.dim_deal_stage(t["pipeline_stages"])),
    Model(
        "dim_product",
        "table",
        ("stg_products",),
        lambda t, m: silver.dim_product(t["products"], t["product_categories"]),
    ),
    Model(
        "fct_deal",
        "table",
        ("stg_deals", "dim_patient", "dim_deal_stage"),
        lambda t, m: silver.fct_deal(t["deals"], t["dim_patient"], t["dim_deal_stage"], m),
    ),
    Model(
        "fct_prescription",
        "table",
        ("stg_prescriptions", "dim_patient", "dim_doctor"),
        lambda t, m: silver.fct_prescription(t["prescriptions"], t["dim_patient"], t["dim_doctor"]),
    ),
    Model(
        "mrt_deals_funnel",
        "table",
        ("dim_deal_stage", "fct_deal"),
        lambda t, m: gold.mrt_deals_funnel(t["dim_deal_stage"], t["fct_deal"]),
    ),
    Model(
        "mrt_country_summary",
        "table",
        ("dim_patient", "fct_deal"),
        lambda t, m: gold.mrt_country_summary(t["country_codes"], t["dim_patient"], t["fct_deal"]),
    ),
    Model(
        "mrt_patient_prescriptions",
        "table",
        ("dim_patient", "fct_prescription"),
        lambda t, m: gold.mrt_patient_prescriptions(t["dim_patient"], t["fct_prescription"]),
    ),
    Model("snap_patients", "history", ("stg_contacts",)),
)

BUILD_SOURCES = (
    "contacts",
    "deals",
    "owners",
    "pipeline_stages",
    "prescriptions",
    "products",
    "product_categories",
    "country_codes",
)
# Loaded before any model, so that all models of a build join the same lookup rows.
BUILD_LOOKUPS = ("product_categories", "country_codes")


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> list[dict]:
    """Run checks in one job and return their report rows."""
    if not checks:
        return []
    return [r.asDict() for r in check_suite(checks, tables).collect()]


def build_models(
    spark: SparkSession,
    root: str,
    folder: str,
    models: Sequence[Model] = MODELS,
    checks: Sequence[Check] | None = None,
    min_deal_amount: float = 0,
) -> tuple[list[dict], list[dict], dict[str, DataFrame]]:
    """Build models in order, checking each one right after it is published.

    Returns the model report (name, rows, status), the check report and the
    published tables. A model whose upstream model failed an error-severity
    check, or was itself skipped, is skipped, and so are its checks.
    """
    checks = list(silver_checks() if checks is None else checks)
    tables: dict[str, DataFrame] = {s: source_scan(spark, root, s) for s in BUILD_SOURCES}
    tables |= {s: write_table(tables[s], f"{folder}/{s}") for s in BUILD_LOOKUPS}
    blocked: set[str] = set()
    model_rows: list[dict] = []
    check_rows: list[dict] = []
    for m in models:
        if any(d in blocked for d in m.depends_on):
            blocked.add(m.name)
            model_rows.append({"model": m.name, "rows": None, "status": "skipped"})
            check_rows += [report_row(c, None) for c in checks if c.model == m.name]
            log.warning("skipping %s: an upstream model failed its checks", m.name)
            continue
        mine = [c for c in checks if c.model == m.name]
        report: list[dict] = []
        if m.kind == "table":
            rules = RowRules(mine)
            tables[m.name] = write_table(rules.watch(m.build(tables, min_deal_amount)), f"{folder}/{m.name}", name=m.name)
            rows, report = rules.rows(), rules.report()
            mine = [c for c in mine if c.row_rule is None]
        else:
            if m.kind == "view":
                tables[m.name] = staging.publish_view(spark, root, m.name)
            else:
                tables[m.name] = keep_contact_history(tables["contacts"], history_dir(spark, m.name, root))
            rows = tables[m.name].count()
        report += run_checks(mine, tables)
        check_rows += report
        if any(r["status"] == "fail" for r in report):
            blocked.add(m.name)
        model_rows.append({"model": m.name, "rows": rows, "status": "built"})
    return model_rows, check_rows, tables


def warehouse_build(spark: SparkSession, root: str, min_deal_amount: float = 0) -> DataFrame:
    """Full build: staging views, dimensions, facts, marts and the snapshot, with checks.

    Writes the model and check reports next to the built tables and returns
    the model report.
    """
    folder = run_dir(spark, "warehouse_build")
    model_rows, check_rows, _ = build_models(spark, root, folder, min_deal_amount=min_deal_amount)
    models = spark.createDataFrame(model_rows, "model string, rows bigint, status string")
    checks = spark.createDataFrame(check_rows, REPORT_SCHEMA)
    write_table(checks, f"{folder}/_run_checks")
    return write_table(models, f"{folder}/_run_models")


def silver_test_suite(spark: SparkSession, root: str, min_deal_amount: float = 0) -> DataFrame:
    """Build the silver tables with their declared checks: one report row per check.

    A table is checked before those that read it are built. When it fails with
    error severity they are not built, and their checks are reported as skipped.
    """
    models = [m for m in MODELS if m.name.startswith(("dim_", "fct_"))]
    _, report, _ = build_models(spark, root, run_dir(spark, "silver_test_suite"), models, min_deal_amount=min_deal_amount)
    return spark.createDataFrame(report, REPORT_SCHEMA)


# Each mart and the models whose checks guard it.
MART_DEPENDENCIES = {
    "mrt_deals_funnel": ("dim_deal_stage", "fct_deal"),
    "mrt_country_summary": ("dim_patient", "fct_deal"),
    "mrt_patient_prescriptions": ("dim_patient", "fct_prescription"),
}


def publish_if_passing(
    staged: Mapping[str, DataFrame], failed_checks: Mapping[str, int], base: str, schema: str = "gold"
) -> list[dict]:
    """Publish each staged table whose guarding checks all pass.

    A published table is repointed to a new folder only after that folder
    is complete. A table with failing checks is not touched, so its last
    good version stays readable.
    """
    rows = []
    for name, df in staged.items():
        failed = int(failed_checks.get(name, 0))
        if failed == 0:
            materialize_table(df, base, name, schema=schema)
        else:
            log.warning("%s not published: %d failing checks on its inputs", name, failed)
        rows.append({"mart": name, "failed_checks": failed, "published": failed == 0})
    return rows


def gated_publish_marts(spark: SparkSession, root: str, published: str | None = None, min_deal_amount: float = 0) -> DataFrame:
    """Publish each mart only when every error check on its inputs passes.

    Dimensions and facts are built and checked first; marts are built into
    a staging folder, then published into the gold schema of the catalog.
    A mart whose inputs fail an error-severity check keeps its last good
    version; warnings do not block.
    """
    folder = run_dir(spark, "gated_publish")
    published = published or f"{shared_dir(spark)}/published"
    silver_models = [m for m in MODELS if m.name not in MART_DEPENDENCIES and m.name != "snap_patients"]
    _, check_rows, tables = build_models(spark, root, f"{folder}/silver", silver_models, min_deal_amount=min_deal_amount)
    failed = {
        mart: sum(1 for r in check_rows if r["model"] in deps and r["status"] == "fail")
        for mart, deps in MART_DEPENDENCIES.items()
    }
    # A mart that reads a table which was never built has nothing to stage.
    unbuilt = [mart for mart, deps in MART_DEPENDENCIES.items() if not set(deps) <= set(tables)]
    staged = {
        m.name: write_table(m.build(tables, min_deal_amount), f"{folder}/staging/{m.name}")
        for m in MODELS
        if m.name in MART_DEPENDENCIES and m.name not in unbuilt
    }
    rows = publish_if_passing(staged, failed, published)
    rows += [{"mart": mart, "failed_checks": failed[mart], "published": False} for mart in unbuilt]
    return spark.createDataFrame(rows, "mart string, failed_checks bigint, published boolean")


# The suite, the build report and the gate in DuckDB SQL, generated from the
# same list of checks and dependencies over the SQL of each model.
def _model_ctes() -> str:
    from starmill.plans.silver import (
        DIM_DEAL_STAGE_SQL,
        DIM_DOCTOR_SQL,
        DIM_PATIENT_SQL,
        DIM_PRODUCT_SQL,
        FCT_DEAL_SQL,
        FCT_PRESCRIPTION_SQL,
    )

    models = {
        "dim_patient": DIM_PATIENT_SQL,
        "dim_doctor": DIM_DOCTOR_SQL,
        "dim_deal_stage": DIM_DEAL_STAGE_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "fct_deal": FCT_DEAL_SQL,
        "fct_prescription": FCT_PRESCRIPTION_SQL,
    }
    return "WITH " + ",\n".join(f"m_{name} AS ({sql})" for name, sql in models.items())


_KEYED = [
    ("dim_patient", "patient_key"),
    ("dim_patient", "contact_id"),
    ("dim_doctor", "doctor_key"),
    ("dim_deal_stage", "pipeline_stage_key"),
    ("dim_product", "product_key"),
    ("fct_deal", "deal_key"),
    ("fct_prescription", "prescription_key"),
]
_RELATIONSHIPS = [
    ("fct_deal", "patient_key", "dim_patient", "patient_key"),
    ("fct_deal", "pipeline_stage_key", "dim_deal_stage", "pipeline_stage_key"),
    ("fct_prescription", "patient_key", "dim_patient", "patient_key"),
    ("fct_prescription", "doctor_key", "dim_doctor", "doctor_key"),
]


def _suite_rows_sql() -> str:
    rows = []
    for model, col in _KEYED:
        rows.append(
            f"SELECT 'unique_{model}_{col}' AS check_name, '{model}' AS model, '{col}' AS column_name, "
            f"(SELECT count(*) FROM (SELECT {col} FROM m_{model} WHERE {col} IS NOT NULL GROUP BY {col} "
            f"HAVING count(*) > 1)) AS failures, 'error' AS severity"
        )
        rows.append(
            f"SELECT 'not_null_{model}_{col}', '{model}', '{col}', "
            f"(SELECT count(*) FROM m_{model} WHERE {col} IS NULL), 'error'"
        )
    for model, col, parent, field in _RELATIONSHIPS:
        rows.append(
            f"SELECT 'relationships_{model}_{col}', '{model}', '{col}', "
            f"(SELECT count(*) FROM m_{model} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {field} FROM m_{parent} WHERE {field} IS NOT NULL)), 'error'"
        )
    accepted = ", ".join(f"'{v}'" for v in MEDICATION_TYPES)
    rows.append(
        "SELECT 'accepted_values_fct_prescription_medication_type', 'fct_prescription', 'medication_type', "
        f"(SELECT count(*) FROM m_fct_prescription WHERE medication_type IS NOT NULL AND medication_type NOT IN ({accepted})), "
        "'error'"
    )
    rows.append(
        "SELECT 'not_null_fct_prescription_dosage_amount', 'fct_prescription', 'dosage_amount', "
        "(SELECT count(*) FROM m_fct_prescription WHERE dosage_amount IS NULL), 'warn'"
    )
    return " UNION ALL ".join(rows)


SILVER_TEST_SUITE_SQL = f"""
{_model_ctes()},
r AS ({_suite_rows_sql()})
SELECT check_name, model, column_name, failures, severity,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM r
"""

GATED_PUBLISH_MARTS_SQL = f"""
{_model_ctes()},
r AS ({_suite_rows_sql()}),
deps(mart, model) AS (VALUES {", ".join(f"('{m}', '{d}')" for m, ds in MART_DEPENDENCIES.items() for d in ds)})
SELECT deps.mart, count(*) FILTER (WHERE r.failures > 0 AND r.severity = 'error') AS failed_checks,
       count(*) FILTER (WHERE r.failures > 0 AND r.severity = 'error') = 0 AS published
FROM deps JOIN r ON r.model = deps.model
GROUP BY deps.mart
"""


def _build_sql() -> str:
    from starmill.plans.gold import MRT_COUNTRY_SUMMARY_SQL, MRT_DEALS_FUNNEL_SQL, MRT_PATIENT_PRESCRIPTIONS_SQL
    from starmill.plans.history import SNAP_PATIENTS_SQL
    from starmill.plans.staging import (
        STG_CONTACTS_SQL,
        STG_DEAL_STAGES_SQL,
        STG_DEALS_SQL,
        STG_OWNERS_SQL,
        STG_PRESCRIPTIONS_SQL,
        STG_PRODUCTS_SQL,
    )

    sql = {
        "stg_contacts": STG_CONTACTS_SQL,
        "stg_deals": STG_DEALS_SQL,
        "stg_owners": STG_OWNERS_SQL,
        "stg_deal_stages": STG_DEAL_STAGES_SQL,
        "stg_prescriptions": STG_PRESCRIPTIONS_SQL,
        "stg_products": STG_PRODUCTS_SQL,
        "dim_patient": "SELECT * FROM m_dim_patient",
        "dim_doctor": "SELECT * FROM m_dim_doctor",
        "dim_deal_stage": "SELECT * FROM m_dim_deal_stage",
        "dim_product": "SELECT * FROM m_dim_product",
        "fct_deal": "SELECT * FROM m_fct_deal",
        "fct_prescription": "SELECT * FROM m_fct_prescription",
        "mrt_deals_funnel": MRT_DEALS_FUNNEL_SQL,
        "mrt_country_summary": MRT_COUNTRY_SUMMARY_SQL,
        "mrt_patient_prescriptions": MRT_PATIENT_PRESCRIPTIONS_SQL,
        "snap_patients": SNAP_PATIENTS_SQL,
    }
    deps = {m.name: m.depends_on for m in MODELS}

    def upstream(name: str) -> set[str]:
        out: set[str] = set()
        for d in deps[name]:
            out |= {d} | upstream(d)
        return out

    rows = []
    for name, body in sql.items():
        guards = sorted(upstream(name))
        failing = " + ".join(f"(SELECT count(*) FROM f WHERE model = '{g}')" for g in guards) or "0"
        rows.append(
            f"SELECT '{name}' AS model, CASE WHEN {failing} > 0 THEN NULL ELSE (SELECT count(*) FROM ({body})) END AS rows, "
            f"CASE WHEN {failing} > 0 THEN 'skipped' ELSE 'built' END AS status"
        )
    return f"""
{_model_ctes()},
r AS ({_suite_rows_sql()}),
f AS (SELECT model FROM r WHERE failures > 0 AND severity = 'error')
{" UNION ALL ".join(rows)}
"""


WAREHOUSE_BUILD_SQL = _build_sql()
