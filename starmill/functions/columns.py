"""Column expressions used by the models: casts, codes, keys and labels.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnLike = Column | str

# A plain decimal number: optional minus sign, digits, optional point and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

# How parts of a multi-column key are written before hashing.
KEY_SEPARATOR = "|"
KEY_NULL = "\\N"

# Timestamp text used inside version ids.
VERSION_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- casts -----------------------------------------------------------------

def strict_cast(c: ColumnLike, to: str | DataType) -> Column:
    """Cast that fails the job on input that does not convert (ANSI cast)."""
    return _col(c).cast(to)


def safe_cast(c: ColumnLike, to: str | DataType, fallback=None) -> Column:
    """Cast that gives NULL on input that does not convert.

    A fallback also replaces genuine NULLs; ``0`` is a valid fallback.
    """
    out = _col(c).try_cast(to)
    if fallback is None:
        return out
    return F.coalesce(out, F.lit(fallback).cast(to))


def parse_amount(c: ColumnLike) -> Column:
    """Money typed as free text to a double, or NULL.

    Spaces around the text are ignored; the rest must be a plain decimal
    number (``149.99``, ``-20.00``). Comma decimals, currency prefixes, words
    and empty text give NULL instead of failing the job.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def to_utc_instant(c: ColumnLike) -> Column:
    """A naive timestamp whose wall clock means UTC, as a zoned timestamp.

    The result is the same instant whatever the session time zone is.
    """
    return F.concat(_col(c).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp")


def utc_wall(c: ColumnLike) -> Column:
    """A zoned timestamp back to its naive UTC wall clock."""
    seconds = F.unix_micros(_col(c).cast("timestamp")).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_date(c: ColumnLike) -> Column:
    """The UTC calendar date of a zoned timestamp."""
    return F.to_date(utc_wall(c))


# --- codes and text --------------------------------------------------------

def normalize_code(c: ColumnLike) -> Column:
    """Join codes compare trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def normalize_email(c: ColumnLike) -> Column:
    """E-mail compared without letter case; spaces are kept on purpose."""
    return F.lower(_col(c))


def normalize_label(c: ColumnLike) -> Column:
    """Free-typed vocabulary values: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


# --- keys and hashes -------------------------------------------------------

def key_text(c: ColumnLike) -> Column:
    """One key part as text, escaped so that joined parts never collide."""
    s = _col(c).cast("string")
    escaped = F.regexp_replace(F.regexp_replace(s, r"\\", r"\\\\"), r"\|", r"\\|")
    return F.coalesce(escaped, F.lit(KEY_NULL))


def surrogate_key(*cols: ColumnLike) -> Column:
    """Deterministic MD5 surrogate key, 32 lower-case hex digits.

    One column hashes its decimal text, so a NULL business key keeps a NULL
    key. Several columns hash their escaped texts joined by ``|`` with NULL
    written as ``\\N``, so a NULL part still changes the key. Never pass a
    raw double: its text form differs between engines.
    """
    if len(cols) == 1:
        return F.md5(_col(cols[0]).cast("string"))
    return row_hash(*cols)


def row_hash(*cols: ColumnLike) -> Column:
    """MD5 of several columns, NULL-safe, to detect a change of content."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[key_text(c) for c in cols]))


def version_id(key: ColumnLike, valid_from_ntz: ColumnLike) -> Column:
    """SHA-1 version id of a history row: key text, ``|``, start time."""
    return F.sha1(
        F.concat(
            _col(key).cast("string"),
            F.lit(KEY_SEPARATOR),
            F.date_format(_col(valid_from_ntz).cast("timestamp_ntz"), VERSION_TS_FORMAT),
        )
    )


# --- conditional and numeric ----------------------------------------------

def fill_default(c: ColumnLike, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def map_labels(c: ColumnLike, mapping: Mapping[str, str], default: str | None = "Other") -> Column:
    """Simple CASE from code to label; anything unmapped, NULL too, gets the default."""
    src = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(src == F.lit(code), F.lit(label)) if out is None else out.when(src == F.lit(code), F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def classify_deal(
    amount: ColumnLike,
    stage: ColumnLike,
    won_stages: Sequence[int] = (6,),
    proposal_stages: Sequence[int] = (3, 4),
    enterprise_above: float = 50000,
    mid_market_above: float = 10000,
) -> Column:
    """Deal segment, first matching rule wins; bounds are strict."""
    a, s = _col(amount), _col(stage)
    won = s.isin(list(won_stages))
    return (
        F.when(won & (a > enterprise_above), F.lit("enterprise-closed"))
        .when(won & (a > mid_market_above), F.lit("mid-market-closed"))
        .when(s.isin(list(proposal_stages)) & (a > enterprise_above), F.lit("enterprise-pipeline"))
        .otherwise(F.lit("other"))
    )


def sla_bucket(days: ColumnLike, same_day: int = 1, on_time: int = 3) -> Column:
    """Service-level bucket from resolution days; unknown days count as breached."""
    d = _col(days)
    return (
        F.when(d <= same_day, F.lit("same_day"))
        .when(d <= on_time, F.lit("on_time"))
        .otherwise(F.lit("breached"))
    )


def safe_divide(a: ColumnLike, b: ColumnLike) -> Column:
    """Ratio as a double that is NULL, not an error, when the divisor is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def month_start(c: ColumnLike) -> Column:
    """First day of the calendar month of a date or naive timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def date_spine(spark: SparkSession, start: date, end: date, column: str = "day") -> DataFrame:
    """One row per day in ``[start, end)``; a date dimension to join facts onto."""
    n = (end - start).days
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(column))
