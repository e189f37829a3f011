"""Dimensional joins: lookups, key resolution and history-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.scans import carry_last

UNKNOWN_MEMBER = "-1"


def lookup_enrich(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str, columns: Sequence[str]) -> DataFrame:
    """Add columns from a small hand-kept lookup; unmatched rows keep NULLs."""
    lk = lookup.select(F.col(right_on).alias("_lookup_key"), *columns)
    return df.join(lk, df[left_on] == lk["_lookup_key"], "left").drop("_lookup_key")


def resolve_key(df: DataFrame, dim: DataFrame, business_key: str, dim_business_key: str, dim_key: str, out: str | None = None) -> DataFrame:
    """Swap a business key for the dimension's surrogate key.

    A left join on the business key: rows without a matching member (orphans
    and NULL keys) get a NULL key and are never dropped. The dimension holds
    one row per business key, so the join cannot fan out.
    """
    d = dim.select(F.col(dim_business_key).alias("_dim_bk"), F.col(dim_key).alias(out or dim_key))
    return df.join(d, df[business_key] == d["_dim_bk"], "left").drop("_dim_bk")


def unknown_member(df: DataFrame, keys: Sequence[str], default: str = UNKNOWN_MEMBER) -> DataFrame:
    """Point unresolved surrogate keys at the placeholder member instead of NULL."""
    return df.select(*[F.coalesce(F.col(c), F.lit(default)).alias(c) if c in keys else F.col(c) for c in df.columns])


def join_current(df: DataFrame, history: DataFrame, left_on: str, right_on: str, columns: Sequence[str], valid_to: str = "valid_to") -> DataFrame:
    """Join only the open version of each key, so a history cannot fan rows out."""
    cur = history.where(F.col(valid_to).isNull()).select(F.col(right_on).alias("_cur_key"), *columns)
    return df.join(cur, df[left_on] == cur["_cur_key"], "left").drop("_cur_key")


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    left_key: str,
    left_ts: str,
    right_key: str,
    right_ts: str,
    columns: Sequence[str],
) -> DataFrame:
    """Give each row the latest version of its key that started at or before its time.

    Versions are ordered by ``right_ts``; a row gets the values of the last
    one with ``right_ts <= left_ts``, NULL when none. Both sides are merged
    into one time-ordered stream per key and the last version is carried
    forward, bucketed by day so that a hot key is scanned in parallel; the
    pairs of a key's rows and versions are never built.
    """
    vtypes = {c: versions.schema[c].dataType for c in columns}
    # Rows without a key match nothing; they skip the per-key stream so that
    # they do not gather in one task.
    keyless = df.where(F.col(left_key).isNull()).select(*df.columns, *[F.lit(None).cast(t).alias(c) for c, t in vtypes.items()])
    df = df.where(F.col(left_key).isNotNull())
    row_type = F.struct(*[F.col(c) for c in df.columns])
    left = df.select(
        F.col(left_key).alias("_k"),
        F.col(left_ts).alias("_t"),
        F.lit(1).alias("_side"),
        row_type.alias("_row"),
        F.lit(None).cast(versions.select(F.struct(*columns).alias("v")).schema["v"].dataType).alias("_ver"),
    )
    right = versions.select(
        F.col(right_key).alias("_k"),
        F.col(right_ts).alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(df.select(row_type.alias("r")).schema["r"].dataType).alias("_row"),
        F.struct(*[F.col(c) for c in columns]).alias("_ver"),
    )
    # Versions sort before rows at the same instant, so a version starting
    # exactly at a row's time applies to it.
    merged = carry_last(left.unionByName(right), "_k", ["_t", "_side"], F.to_date("_t"), "_ver", "_last")
    rows = merged.where(F.col("_side") == 1)
    keyed = rows.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns], *[F.col(f"_last.{c}").alias(c) for c in columns])
    return keyed.unionByName(keyless)
