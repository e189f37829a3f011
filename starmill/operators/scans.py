"""Ordered scans per key that stay parallel when one key is hot.

A window partitioned by key alone sends every row of a key to one task, so
a key holding a large share of the rows serialises the job. These scans
split each key into buckets that follow the row order (such as the day of
the ordering timestamp): the window runs per key and bucket, and a small
table with one row per key and bucket carries values across buckets. The
carried table has one row per bucket a key actually uses, so its per-key
windows stay small however many rows a key has.

The window, the per-bucket aggregate and the join that brings the carried
values back all use the same partition columns, so the large side is
shuffled once per scan; only the small carried table moves again. NULL
keys form one group, as in a window.

Every function takes the ordering columns and a date-valued bucket
expression that is non-decreasing along that order. ``ordered_scan`` takes
several values at once, for the shuffles of one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

ColumnLike = Column | str

BUCKET = "_scan_bucket"
# Stands in for a NULL bucket; it sorts before every real date, as NULL does.
NULL_BUCKET = date(1, 1, 1)


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _default(dtype) -> Column:
    if isinstance(dtype, NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    return F.lit(None).cast(dtype)


def _prepare(df: DataFrame, keys: list[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """Add non-NULL partition columns: each key with a NULL flag, and the bucket."""
    parts = []
    out = df
    for i, k in enumerate(keys):
        out = out.withColumn(f"_scan_k{i}", F.coalesce(F.col(k), _default(df.schema[k].dataType)))
        out = out.withColumn(f"_scan_n{i}", F.col(k).isNull())
        parts += [f"_scan_k{i}", f"_scan_n{i}"]
    out = out.withColumn(BUCKET, F.coalesce(bucket.cast("date"), F.lit(NULL_BUCKET.isoformat()).cast("date")))
    return out, parts


def _edge_row(order: Sequence[ColumnLike], value: ColumnLike) -> Column:
    return F.struct(*[_col(o) for o in order], _col(value).alias("_scan_v"))


def _so_far(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Scan:
    """How a row gets a value from the other rows of its key.

    ``inside`` finds it among the rows of the same bucket, ``summary`` reduces a
    bucket given the order, ``carry`` turns the summaries of a key's buckets into
    what each bucket receives, and ``result`` settles a row's value from both.
    """

    inside: Callable[[Window], Column]
    summary: Callable[[Sequence[ColumnLike]], Column]
    carry: Callable[[str, Window], Column]
    result: Callable[[Column, Column], Column]


def _neighbour(shift: Callable[..., Column], edge: Callable[[Column], Column], value: str) -> Scan:
    return Scan(
        inside=lambda w: F.struct(shift(value).over(w).alias("v"), shift(F.lit(1)).over(w).isNull().alias("edge")),
        summary=lambda order: edge(_edge_row(order, value)),
        carry=lambda s, w: shift(f"{s}._scan_v").over(w),
        result=lambda own, carried: F.when(own["edge"], carried).otherwise(own["v"]),
    )


def next_of(value: str) -> Scan:
    """``value`` of the next row, NULL for the last."""
    return _neighbour(F.lead, F.min, value)


def previous_of(value: str) -> Scan:
    """``value`` of the previous row, NULL for the first."""
    return _neighbour(F.lag, F.max, value)


def first_row() -> Scan:
    """True on the first row."""
    return Scan(
        inside=lambda w: F.row_number().over(w) == 1,
        summary=lambda order: F.count(F.lit(1)),
        carry=lambda s, w: F.row_number().over(w) == 1,
        result=lambda own, carried: own & carried,
    )


def sum_so_far(value: str) -> Scan:
    """Sum of ``value`` from the first row up to and including this one."""
    return Scan(
        inside=lambda w: F.sum(value).over(_so_far(w)),
        summary=lambda order: F.sum(value),
        carry=lambda s, w: F.sum(s).over(_before(w)),
        result=lambda own, carried: F.coalesce(carried + own, own, carried),
    )


def max_before(value: str) -> Scan:
    """Greatest ``value`` among the earlier rows, NULL for the first row."""
    return Scan(
        inside=lambda w: F.max(value).over(_before(w)),
        summary=lambda order: F.max(value),
        carry=lambda s, w: F.max(s).over(_before(w)),
        result=lambda own, carried: F.greatest(own, carried),
    )


def last_known(value: str) -> Scan:
    """The last ``value`` that is not NULL, up to and including this row."""
    return Scan(
        inside=lambda w: F.last(value, ignorenulls=True).over(_so_far(w)),
        summary=lambda order: F.max(F.when(F.col(value).isNotNull(), _edge_row(order, value))),
        carry=lambda s, w: F.last(f"{s}._scan_v", ignorenulls=True).over(_before(w)),
        result=lambda own, carried: F.coalesce(own, carried),
    )


def ordered_scan(df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, **scans: Scan) -> DataFrame:
    """Add a column for each named scan, all over the same key and order and in the same shuffles."""
    rows, parts = _prepare(df, _keys(key), bucket)
    block = Window.partitionBy(*parts, BUCKET).orderBy(*[_col(o) for o in order])
    over_key = Window.partitionBy(*parts).orderBy(BUCKET)
    each = list(enumerate(scans.items()))
    summaries = rows.groupBy(*parts, BUCKET).agg(*[s.summary(order).alias(f"_scan_s{i}") for i, (_, s) in each])
    carried = summaries.select(*parts, BUCKET, *[s.carry(f"_scan_s{i}", over_key).alias(f"_scan_c{i}") for i, (_, s) in each])
    inside = rows.select("*", *[s.inside(block).alias(f"_scan_i{i}") for i, (_, s) in each])
    joined = inside.join(carried, on=[*parts, BUCKET], how="left")
    results = {out: s.result(F.col(f"_scan_i{i}"), F.col(f"_scan_c{i}")) for i, (out, s) in each}
    return joined.withColumns(results).drop(*parts, BUCKET, *[f"_scan_{x}{i}" for i, _ in each for x in "ic"])


def lead_value(
    df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = ``value`` of the next row of the same key in order, NULL for the last."""
    return ordered_scan(df, key, order, bucket, **{out: next_of(value)})


def lag_value(
    df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key in order, NULL for the first."""
    return ordered_scan(df, key, order, bucket, **{out: previous_of(value)})


def is_first(df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, out: str) -> DataFrame:
    """``out`` is true on the first row of each key in order."""
    return ordered_scan(df, key, order, bucket, **{out: first_row()})


def running_sum(
    df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = sum of ``value`` from the key's first row up to and including this one."""
    return ordered_scan(df, key, order, bucket, **{out: sum_so_far(value)})


def prior_max(
    df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = greatest ``value`` among the key's earlier rows, NULL for the first row."""
    return ordered_scan(df, key, order, bucket, **{out: max_before(value)})


def carry_last(
    df: DataFrame, key: str | Sequence[str], order: Sequence[ColumnLike], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = the last non-NULL ``value`` of the key up to and including this row."""
    return ordered_scan(df, key, order, bucket, **{out: last_known(value)})
