"""Incremental loads: each returns the next state of a target table.

Parquet has no row-level writes, so every operator is a function
``(target, batch) -> new target`` and the caller writes the result to a new
folder (or replaces only the touched partitions). A watermark read from the
target becomes a literal, so the source scan can skip files by statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from starmill.functions import to_utc_instant, utc_wall

from starmill.operators.relational import latest_per_key

SCHEMA_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(ValueError):
    """Raised when a batch's columns break the target's schema policy."""


def high_water_mark(target: DataFrame | None, column: str):
    """The target's greatest value of ``column``; ``None`` for a missing or empty target.

    One row returns to the driver. A zoned timestamp comes back as its naive
    UTC wall clock, so the mark does not depend on any time zone setting.
    """
    if target is None:
        return None
    c = F.col(column)
    if isinstance(target.schema[column].dataType, TimestampType):
        c = utc_wall(c)
    return target.agg(F.max(c).alias("m")).first()["m"]


def mark_literal(value, like: DataType | None = None) -> Column:
    """A literal for a mark, typed like the column it is compared with.

    Timestamps are written out in full, so the comparison is exact and the
    filter can be pushed into the Parquet scan.
    """
    if isinstance(value, datetime):
        ntz = F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        return to_utc_instant(ntz) if isinstance(like, TimestampType) else ntz
    return F.lit(value)


def watermark_delta(source: DataFrame, target: DataFrame | None, column: str, source_column: str | None = None) -> DataFrame:
    """Source rows strictly above the target's high-water mark.

    The first run (no target, or an empty one) takes everything. The strict
    comparison skips rows tied with the mark and late rows below it; use
    ``lookback_delta`` to catch those.
    """
    mark = high_water_mark(target, column)
    if mark is None:
        return source
    src = source_column or column
    return source.where(F.col(src) > mark_literal(mark, source.schema[src].dataType))


def lookback_delta(
    source: DataFrame, target: DataFrame | None, column: str, lookback: timedelta, source_column: str | None = None
) -> DataFrame:
    """Source rows at or above the high-water mark minus a lookback window."""
    mark = high_water_mark(target, column)
    if mark is None:
        return source
    src = source_column or column
    return source.where(F.col(src) >= mark_literal(mark - lookback, source.schema[src].dataType))


def append_load(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keyless append: every batch row is added, copies kept."""
    return batch if target is None else target.unionByName(batch)


def merge_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    unique_key: str | Sequence[str],
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Upsert by key: matched keys take the batch row, new keys are inserted, nothing is deleted.

    Keys match with ``=``, so a NULL key always inserts. A batch with
    repeated keys is reduced to one row per key by ``order_by`` (greatest
    wins); without it, repeated keys are an error, because which row wins
    would be arbitrary. The target must hold one row per key.
    """
    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key)
    if order_by is not None:
        batch = latest_per_key(batch, keys, order_by)
    else:
        repeated = batch.where(_all_not_null(keys)).groupBy(*keys).count().where("count > 1")
        if repeated.limit(1).count():
            raise ValueError(f"batch repeats keys {keys}; pass order_by to choose a winner")
    if target is None:
        return batch
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys).where(_all_not_null(keys)), on=keys, how="left_anti")
    return kept.select(*target.columns).unionByName(batch)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def delete_insert(target: DataFrame | None, batch: DataFrame, unique_key: str | Sequence[str]) -> DataFrame:
    """Replace every target row of each key present in the batch with the batch's rows.

    The key may repeat on both sides. NULL keys never match, so target rows
    with a NULL key stay.
    """
    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key)
    if target is None:
        return batch
    present = batch.select(*keys).where(_all_not_null(keys)).distinct()
    kept = target.join(present, on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def replace_partitions(target: DataFrame | None, batch: DataFrame, partition_by: Sequence[Column | str]) -> DataFrame:
    """Replace whole partitions: target rows of partitions the batch touches are dropped.

    Partitions are given as expressions (such as a month of a date), and a
    partition touched by even one batch row loses all its earlier rows.
    """
    if target is None:
        return batch
    exprs = [F.col(p) if isinstance(p, str) else p for p in partition_by]
    names = [f"_part{i}" for i in range(len(exprs))]
    touched = batch.select(*[e.alias(n) for e, n in zip(exprs, names)]).distinct()
    tagged = target.select("*", *[e.alias(n) for e, n in zip(exprs, names)])
    kept = tagged.join(touched, on=names, how="left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def bounded_merge(
    target: DataFrame | None,
    batch: DataFrame,
    unique_key: str | Sequence[str],
    incremental_predicate: Column,
) -> DataFrame:
    """Upsert in which only target rows passing a predicate may match.

    Target rows outside the predicate are kept as they are, so a batch key
    whose target row lies outside the window is inserted a second time.
    Only the partitions inside the window need to be rewritten.
    """
    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key)
    if target is None:
        return batch
    inside = F.coalesce(incremental_predicate, F.lit(False))
    frozen = target.where(~inside)
    open_part = target.where(inside)
    present = batch.select(*keys).where(_all_not_null(keys)).distinct()
    kept = open_part.join(present, on=keys, how="left_anti").select(*target.columns)
    return frozen.unionByName(kept).unionByName(batch.select(*target.columns))


def evolve_schema(target: DataFrame | None, batch: DataFrame, on_schema_change: str = "sync_all_columns", key: str | None = None) -> tuple[DataFrame | None, DataFrame]:
    """Reconcile the columns of a target and a batch before a merge or append.

    ``ignore`` keeps the target's columns (new batch columns are dropped,
    missing ones become NULL); ``fail`` raises on any difference;
    ``append_new_columns`` adds new columns to the target (NULL for old
    rows); ``sync_all_columns`` also removes target columns the batch no
    longer has. A column whose type changed always raises. With ``key``, batch
    rows keep the target's values in columns that the batch lacks. Returns
    the reshaped ``(target, batch)``.
    """
    if on_schema_change not in SCHEMA_POLICIES:
        raise ValueError(f"unknown schema policy {on_schema_change!r}")
    if target is None:
        return None, batch
    t_fields = {f.name: f.dataType for f in target.schema.fields}
    b_fields = {f.name: f.dataType for f in batch.schema.fields}
    changed = [c for c in t_fields if c in b_fields and t_fields[c] != b_fields[c]]
    if changed:
        raise SchemaChangeError(f"column types changed: {changed}")
    added = [c for c in b_fields if c not in t_fields]
    removed = [c for c in t_fields if c not in b_fields]
    if on_schema_change == "fail" and (added or removed):
        raise SchemaChangeError(f"schema changed: added {added}, removed {removed}")
    if on_schema_change in ("ignore", "fail"):
        cols = list(t_fields)
    elif on_schema_change == "append_new_columns":
        cols = list(t_fields) + added
    else:
        cols = [c for c in t_fields if c not in removed] + added
    types = {**t_fields, **b_fields}

    def shape(df: DataFrame, have: dict) -> DataFrame:
        return df.select(*[F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in cols])

    kept = [c for c in removed if c in cols]
    if key and kept:
        batch = batch.join(target.select(key, *kept), key, "left")
        b_fields = {**b_fields, **{c: t_fields[c] for c in kept}}
    return shape(target, t_fields), shape(batch, b_fields)


def incremental_aggregate(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    source_key: Column | None = None,
) -> DataFrame:
    """Keep an aggregate current by computing only keys after the last stored one.

    Source rows whose key (for example a day) is strictly after the target's
    greatest key are aggregated and merged on the key; stored keys keep
    their values, so a partly loaded last key stays partial and late rows
    of stored keys are missed. An empty target aggregates everything.
    """
    mark = high_water_mark(target, key)
    k = source_key if source_key is not None else F.col(key)
    delta = source if mark is None else source.where(k > mark_literal(mark))
    fresh = aggregate(delta)
    if target is None:
        return fresh
    return merge_upsert(target, fresh.select(*target.columns), key)


def microbatch_backfill(
    existing: DataFrame | None,
    source: DataFrame,
    event_day: Column,
    start: date,
    end: date,
    aggregate: Callable[[DataFrame], DataFrame],
    day: str = "day",
) -> DataFrame:
    """Recompute the day slices in ``[start, end)`` from the source, idempotently.

    All slices are computed in one job: the source is filtered to the range
    (a literal filter that reaches the scan) and aggregated per day. Each
    slice in the range replaces the stored slice as a unit, including a
    stored slice that now has no rows; slices outside the range stay.
    Rerunning the backfill changes nothing.
    """
    in_range = (event_day >= F.lit(start)) & (event_day < F.lit(end))
    fresh = aggregate(source.where(in_range))
    if existing is None:
        return fresh
    kept = existing.where(~((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end))))
    return kept.unionByName(fresh.select(*existing.columns))

