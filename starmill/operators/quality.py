"""Data-quality checks: each returns its violations as a DataFrame.

No rows means the check passes. A suite turns many checks into one report
row each, computed in a single job, and a gate uses that report to decide
what may be published.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starmill.functions import to_utc_instant
from starmill.operators.incremental import mark_literal

ColumnLike = Column | str
# Stores a table and returns it read back.
Keep = Callable[[DataFrame], DataFrame] | None


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# --- row and group checks --------------------------------------------------

def check_unique(df: DataFrame, columns: str | Sequence[str], ignore_nulls: bool = True, out: str = "occurrences") -> DataFrame:
    """One row per repeated value (or combination of values) with its count."""
    cols = _names(columns)
    src = df
    if ignore_nulls:
        for c in cols:
            src = src.where(F.col(c).isNotNull())
    return src.groupBy(*cols).agg(F.count("*").alias(out)).where(F.col(out) > 1)


def check_unique_combination(df: DataFrame, combination_of_columns: Sequence[str], out: str = "occurrences") -> DataFrame:
    """Repeated composite keys: verifies the grain of a table."""
    return check_unique(df, combination_of_columns, ignore_nulls=False, out=out)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_not_null_where(df: DataFrame, column_name: str, where: ColumnLike) -> DataFrame:
    """NULLs in a column among the rows of a subset, such as current versions."""
    cond = F.expr(where) if isinstance(where, str) else where
    return df.where(cond & F.col(column_name).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside the list, compared exactly."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str, keep: Keep = None) -> DataFrame:
    """Rows whose non-NULL foreign key is missing from the parent.

    For a wide table, ``keep`` may store a table and return it read back. The missing
    keys are then found from the keys alone and stored, and whole rows are only
    looked at if there are any.
    """
    parents = to.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    if keep is None:
        return df.where(F.col(column).isNotNull()).join(parents, F.col(column) == parents["_parent_key"], "left_anti")
    keys = df.select(F.col(column).alias("_missing_key")).where(F.col("_missing_key").isNotNull()).distinct()
    missing = keep(keys.join(parents, keys["_missing_key"] == parents["_parent_key"], "left_anti"))
    if missing.isEmpty():
        return df.where(F.lit(False))
    return df.join(missing, F.col(column) == missing["_missing_key"], "left_semi")


def check_rows(df: DataFrame, violation: ColumnLike) -> DataFrame:
    """Rows breaking a custom rule; ``violation`` is true on a bad row, NULL passes."""
    cond = F.expr(violation) if isinstance(violation, str) else violation
    return df.where(F.coalesce(cond, F.lit(False)))


def check_expression(df: DataFrame, expression: ColumnLike) -> DataFrame:
    """Rows where a cross-column rule is false; NULL passes."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~F.coalesce(cond, F.lit(True)))


def check_groups(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], violation: Column) -> DataFrame:
    """Groups whose aggregates break a rule."""
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()]).where(violation)


def check_between(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Non-NULL values outside an inclusive range; either bound may be left open."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | (c < F.lit(min_value))
    if max_value is not None:
        bad = bad | (c > F.lit(max_value))
    return df.where(c.isNotNull() & bad)


def check_pair_equal(df: DataFrame, a: ColumnLike, b: ColumnLike) -> DataFrame:
    """Rows where two non-NULL columns differ."""
    return df.where(_col(a).isNotNull() & _col(b).isNotNull() & (_col(a) != _col(b)))


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Non-NULL values that do not match a Java regular expression."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))


def check_no_nulls(df: DataFrame, columns: Sequence[str], keep: Sequence[str], out: str = "null_columns") -> DataFrame:
    """Rows with a NULL in any listed column, naming those columns, in one scan."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.where(any_null).select(*keep, names.alias(out))


def check_one_current(history: DataFrame, key: str, valid_to: str = "valid_to", out: str = "open_versions") -> DataFrame:
    """Keys with more than one open version."""
    return history.where(F.col(valid_to).isNull()).groupBy(key).agg(F.count("*").alias(out)).where(F.col(out) > 1)


def check_no_future(tables: Mapping[str, tuple[DataFrame, str, Sequence[str]]], now: datetime) -> DataFrame:
    """Timestamps later than ``now``, over several tables in one union.

    ``tables`` maps a table name to its DataFrame, its row id column and the
    timestamp columns to check. One row per distinct table, row, column and
    value.
    """
    parts = []
    for name, (df, row_id, cols) in tables.items():
        for c in cols:
            parts.append(
                df.where(F.col(c) > mark_literal(now, df.schema[c].dataType)).select(
                    F.lit(name).alias("table_name"),
                    F.col(row_id).cast("bigint").alias("row_id"),
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("value"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_row_count(df: DataFrame, min_value: int | None = 1, max_value: int | None = None) -> DataFrame:
    """One report row: the row count and whether it lies in bounds."""
    n = F.count("*")
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & (n >= F.lit(min_value))
    if max_value is not None:
        ok = ok & (n <= F.lit(max_value))
    return df.agg(n.alias("row_count"), ok.alias("passed"))


def check_row_count_match(a: DataFrame, b: DataFrame, a_name: str = "left_rows", b_name: str = "right_rows") -> DataFrame:
    """One row comparing the row counts of two tables, counted in one aggregate over both."""
    sides = a.select(F.lit(True).alias("_left")).unionByName(b.select(F.lit(False).alias("_left")))
    counts = sides.agg(F.count_if(F.col("_left")).alias(a_name), F.count_if(~F.col("_left")).alias(b_name))
    return counts.withColumn("matches", F.col(a_name) == F.col(b_name))


def check_orphan_rate(
    df: DataFrame, column: str, to: DataFrame, field: str, max_share: float, where: ColumnLike | None = None
) -> DataFrame:
    """Relationship check with a tolerance on the share of orphan rows.

    One row: rows checked (non-NULL key, within ``where`` when given),
    orphans, their share (NULL when nothing is checked) and ``pass`` or
    ``fail``.
    """
    parents = to.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    rows = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    checked = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("_k"))
    joined = checked.join(parents.withColumn("_found", F.lit(True)), F.col("_k") == F.col("_parent_key"), "left")
    agg = joined.agg(
        F.count("*").alias("checked_rows"),
        F.count_if(F.col("_found").isNull()).alias("orphan_rows"),
    )
    share = F.try_divide(F.col("orphan_rows").cast("double"), F.col("checked_rows").cast("double"))
    return agg.select(
        "checked_rows",
        "orphan_rows",
        share.alias("orphan_share"),
        F.when(share.isNull() | (share <= F.lit(max_share)), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


# --- freshness ---------------------------------------------------------------

def source_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    loaded_at_field: str = "_loaded_at",
    warn_after_hours: float | None = 24,
    error_after_hours: float | None = 48,
    overrides: Mapping[str, tuple[float | None, float | None] | None] | None = None,
) -> DataFrame:
    """Age of each table's newest load, judged pass, warn or error.

    A table may override the limits or opt out (``None``). An empty table has
    no newest load and is an error.
    """
    overrides = dict(overrides or {})
    parts = []
    for name, df in tables.items():
        limits = overrides.get(name, (warn_after_hours, error_after_hours))
        if name in overrides and limits is None:
            continue
        warn, err = limits
        latest = df.agg(F.max(loaded_at_field).cast("timestamp_ntz").alias("max_loaded_at"))
        age = (
            F.unix_micros(to_utc_instant(mark_literal(now)))
            - F.unix_micros(to_utc_instant(F.col("max_loaded_at")))
        ) / F.lit(3_600_000_000.0)
        status = F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        if err is not None:
            status = status.when(F.col("age_hours") > F.lit(float(err)), F.lit("error"))
        if warn is not None:
            status = status.when(F.col("age_hours") > F.lit(float(warn)), F.lit("warn"))
        parts.append(
            latest.select(F.lit(name).alias("source_table"), "max_loaded_at", age.alias("age_hours")).withColumn(
                "status", status.otherwise(F.lit("pass"))
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- contracts -------------------------------------------------------------

class ContractViolation(ValueError):
    """Raised when a table breaks its contract; nothing is written."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        super().__init__(f"contract violated: {violations}")


def enforce_contract(df: DataFrame, columns: Mapping[str, str | DataType], required: Sequence[str] = ()) -> DataFrame:
    """Contract violations of a table, before it is written.

    One row per problem: a declared column that is ``missing``, has the
    ``wrong_type``, or holds ``nulls`` while required (with their count).
    Parquet reads every column back as nullable, so NULLs are counted in one
    scan rather than trusted from the schema.
    """
    spark = df.sparkSession
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems: list[tuple[str, str, int]] = []
    for name, dtype in columns.items():
        want = dtype if isinstance(dtype, DataType) else _parse_type(spark, dtype)
        if name not in fields:
            problems.append((name, "missing", 0))
        elif fields[name] != want:
            problems.append((name, "wrong_type", 0))
    present = [c for c in required if c in fields]
    schema = "column_name string, problem string, null_rows bigint"
    static = spark.createDataFrame(problems, schema)
    if not present:
        return static
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in present])
        ).alias("s")
    ).select("s.column_name", F.lit("nulls").alias("problem"), "s.null_rows").where(F.col("null_rows") > 0)
    return static.unionByName(stacked)


def _parse_type(spark: SparkSession, ddl: str) -> DataType:
    return StructType.fromDDL(f"c {ddl}").fields[0].dataType


# --- suites ----------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """A named check on one model.

    ``violations`` receives the built tables by name and returns the
    violating rows; ``failures`` is their count. A check that judges each row
    on its own may also give ``row_rule``, true on a violating row; the
    suite then counts all such rules of a model in one scan.
    """

    name: str
    model: str
    column: str | None
    violations: Callable[[Mapping[str, DataFrame]], DataFrame]
    severity: str | None = "error"
    row_rule: Column | None = None
    warn_if: int = 0
    error_if: int = 0


# Default severity of a model's checks by layer, from the model's name prefix.
LAYER_PREFIXES = {"stg_": "staging", "dim_": "silver", "fct_": "silver", "mrt_": "gold", "snap_": "snapshots"}


def with_severity(
    checks: Sequence[Check], layers: Mapping[str, str] | None = None, project: str = "error"
) -> list[Check]:
    """Fill checks without a severity: the model's layer default, else the project default."""
    layers = dict(layers or {})
    out = []
    for c in checks:
        if c.severity is not None:
            out.append(c)
            continue
        layer = next((name for prefix, name in LAYER_PREFIXES.items() if c.model.startswith(prefix)), None)
        out.append(replace(c, severity=layers.get(layer, project)))
    return out


REPORT_SCHEMA = "check_name string, model string, column_name string, failures bigint, severity string, status string"


def check_suite(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One report row per check, all counted in a single job.

    Row rules of the same model are counted together in one aggregate over
    that model; the other checks each contribute a one-row count. ``status``
    is ``pass`` at zero failures, else ``warn`` or ``fail`` by severity.
    """
    parts = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.row_rule is not None:
            by_model.setdefault(c.model, []).append(c)
            continue
        v = c.violations(tables)
        parts.append(
            v.agg(F.count("*").alias("failures")).select(
                F.lit(c.name).alias("check_name"),
                F.lit(c.model).alias("model"),
                F.lit(c.column).cast("string").alias("column_name"),
                "failures",
                F.lit(c.severity or "error").alias("severity"),
            )
        )
    for model, rules in by_model.items():
        counts = tables[model].agg(*[F.count_if(F.coalesce(c.row_rule, F.lit(False))).alias(f"_r{i}") for i, c in enumerate(rules)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.model).alias("model"),
                    F.lit(c.column).cast("string").alias("column_name"),
                    F.col(f"_r{i}").cast("bigint").alias("failures"),
                    F.lit(c.severity or "error").alias("severity"),
                )
                for i, c in enumerate(rules)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # An error check fails above its error_if count and warns above its
    # warn_if count; a warn check only warns.
    warn_if = F.create_map(*[x for c in checks for x in (F.lit(c.name), F.lit(c.warn_if))])[F.col("check_name")]
    error_if = F.create_map(*[x for c in checks for x in (F.lit(c.name), F.lit(c.error_if))])[F.col("check_name")]
    status = (
        F.when((F.col("severity") == "error") & (F.col("failures") > error_if), F.lit("fail"))
        .when(F.col("failures") > warn_if, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.withColumn("status", status)


def report_row(check: Check, failures: int | None) -> dict:
    """The report row of a check with so many failures; ``None`` if its model was never built."""
    severity = check.severity or "error"
    if failures is None:
        status = "skipped"
    elif severity == "error" and failures > check.error_if:
        status = "fail"
    else:
        status = "warn" if failures > check.warn_if else "pass"
    return {"check_name": check.name, "model": check.model, "column_name": check.column, "failures": failures, "severity": severity, "status": status}


class RowRules:
    """Counts the rows of a model, and those that break its row rules, while the model is written.

    Put ``watch(df)`` right before a write: the counts then come with the
    write's own tasks, each counted once, and the table is not read again.
    """

    def __init__(self, checks: Sequence[Check]):
        self.checks = [c for c in checks if c.row_rule is not None]
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        broken = [F.count_if(F.coalesce(c.row_rule, F.lit(False))).alias(f"r{i}") for i, c in enumerate(self.checks)]
        return df.observe(self._seen, F.count(F.lit(1)).alias("n"), *broken)

    def rows(self) -> int:
        return self._seen.get["n"]

    def report(self) -> list[dict]:
        return [report_row(c, self._seen.get[f"r{i}"]) for i, c in enumerate(self.checks)]


def failing_rows(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """The violating rows of every check, tagged with the check name.

    Rows of different shapes are kept as JSON text, so one table holds them
    all; write it partitioned by check to inspect one check at a time.
    """
    parts = []
    for c in checks:
        v = c.violations(tables)
        parts.append(
            v.select(
                F.lit(c.name).alias("check_name"),
                F.lit(c.model).alias("model"),
                F.lit(c.severity).alias("severity"),
                F.to_json(F.struct(*[F.col(x) for x in v.columns])).alias("row_json"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
