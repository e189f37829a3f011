"""Relational operators: deduplication, lookups, rankings, windows and diffs.

The operators are written so that a hot key stays cheap: reductions go
through aggregates (which combine map-side before the shuffle) rather than
windows, and Spark picks each join by the sizes it knows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[ColumnLike]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, compared left to right.

    NULLs in an ordering column count as lowest. Rows equal in every ordering
    column are settled by the remaining columns, so the answer is
    deterministic. This is a grouped ``max`` over a struct, which Spark
    combines map-side, so a key holding a large share of the rows does not
    land whole in one task the way a ``row_number`` window would.
    """
    keys = _names(key)
    cols = df.columns
    order = [_col(c).alias(f"_ord{i}") for i, c in enumerate(order_by)]
    packed = F.struct(*order, *[F.col(c) for c in cols if c not in keys])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def first_in_order(df: DataFrame, key: str | Sequence[str], order_by: Sequence[ColumnLike]) -> DataFrame:
    """Keep one row per key: the least by ``order_by``; see ``latest_per_key``."""
    keys = _names(key)
    cols = df.columns
    order = [_col(c).alias(f"_ord{i}") for i, c in enumerate(order_by)]
    packed = F.struct(*order, *[F.col(c) for c in cols if c not in keys])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def drop_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key for feeds whose repeated keys are exact copies."""
    return df.dropDuplicates(_names(key))


def key_subset(df: DataFrame, keys: DataFrame, key: str, n: int, keys_column: str | None = None) -> DataFrame:
    """All rows of ``df`` whose key is among the ``n`` smallest keys of ``keys``.

    The key set has at most ``n`` rows, so it is broadcast into a semi join.
    """
    src = keys_column or key
    chosen = keys.select(F.col(src).alias(key)).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    return df.join(F.broadcast(chosen), on=key, how="left_semi")


def orphan_rows(df: DataFrame, column: str, parent: DataFrame, field: str, null_is_orphan: bool = True) -> DataFrame:
    """Rows whose foreign key has no parent, as an anti join.

    ``LEFT JOIN ... IS NULL`` stays an outer join in Spark; the anti join
    neither fans out nor carries parent columns. NULL keys count as orphans
    unless ``null_is_orphan`` is false.
    """
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    missing = df.join(parents, df[column] == parents["_parent_key"], "left_anti")
    return missing if null_is_orphan else missing.where(F.col(column).isNotNull())


def grouped_measures(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """``groupBy(keys).agg(measures)``; partial aggregation is automatic."""
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def group_having(df: DataFrame, keys: Sequence[str], measures: dict[str, Column], predicate: Column) -> DataFrame:
    """Groups whose aggregates pass ``predicate``."""
    return grouped_measures(df, keys, measures).where(predicate)


def period_volume(df: DataFrame, date_col: str, grain: str = "day", out: str = "period") -> DataFrame:
    """Rows per day, week, month or year of a date or timestamp column."""
    return df.groupBy(F.date_trunc(grain, F.col(date_col)).cast("date").alias(out)).count()


def column_values(df: DataFrame, column: ColumnLike, name: str = "value") -> DataFrame:
    """Distinct non-NULL values with their row counts, to drive a pivot."""
    return df.select(_col(column).alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("rows"))


class TooManyValues(ValueError):
    """Raised when a column has more distinct values than a pivot may take."""


def distinct_values(df: DataFrame, column: ColumnLike, limit: int = 100) -> list:
    """The distinct non-NULL values of a column, sorted, to name pivot columns.

    At most ``limit + 1`` values reach the driver; more than ``limit`` is an
    error rather than a silently truncated pivot.
    """
    values = [
        r[0]
        for r in df.select(_col(column).alias("_value"))
        .where(F.col("_value").isNotNull())
        .distinct()
        .orderBy("_value")
        .limit(limit + 1)
        .collect()
    ]
    if len(values) > limit:
        raise TooManyValues(f"more than {limit} distinct values; pass the values to pivot explicitly")
    return values


def pivot_values(
    df: DataFrame, keys: Sequence[str], pivot_col: ColumnLike, values: Sequence, measure: Column, fill=0
) -> DataFrame:
    """One measure column per listed value; the value list is explicit, so no extra scan runs."""
    pivoted = (
        df.withColumn("_pivot", _col(pivot_col))
        .groupBy(*keys)
        .pivot("_pivot", list(values))
        .agg(measure)
    )
    if fill is not None:
        pivoted = pivoted.fillna(fill, subset=[str(v) for v in values])
    return pivoted


def top_n_per_group(
    df: DataFrame, group: str | Sequence[str], measure: ColumnLike, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked within their group by a measure, descending; ties share a rank.

    Apply it to aggregated rows, so each group holds one row per ranked item.
    """
    w = Window.partitionBy(*_names(group)).orderBy(_col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def lag_lead_running(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[ColumnLike], value: str, prefix: str = ""
) -> DataFrame:
    """Previous and next value and running sum within each key.

    The windows are partitioned by key alone, which suits keys of bounded
    size; where one key may hold a large share of the rows, use the
    day-bucketed ``lag_value``, ``lead_value`` and ``running_sum`` of
    ``operators.scans`` instead.
    """
    w = Window.partitionBy(*_names(key)).orderBy(*[_col(c) for c in order_by])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn(f"{prefix}prev_{value}", F.lag(value).over(w))
        .withColumn(f"{prefix}next_{value}", F.lead(value).over(w))
        .withColumn(f"{prefix}running_{value}", F.sum(value).over(running))
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in order, numbered from 1.

    Spark keeps a top-``k`` heap per partition and merges the heaps, so only
    ``k`` rows per partition cross the network; the numbering then runs over
    ``k`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def relation_diff(old: DataFrame, new: DataFrame, key: str | Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keyed comparison of two relations.

    One row per key that exists on one side only or whose compared columns
    differ, NULL being equal to NULL, with ``change`` set to ``old_only``,
    ``new_only`` or ``changed`` and every compared column from both sides.
    """
    keys = _names(key)
    o = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in compare], F.lit(True).alias("_in_new"))
    joined = o.join(n, on=keys, how="full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_new").isNull(), F.lit("old_only"))
        .when(F.col("_in_old").isNull(), F.lit("new_only"))
        .when(~same, F.lit("changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).drop("_in_old", "_in_new")


def rows_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Unkeyed comparison: rows missing from either side, multiplicities counted."""
    missing = expected.exceptAll(actual).withColumn("side", F.lit("missing"))
    extra = actual.exceptAll(expected).withColumn("side", F.lit("unexpected"))
    return missing.unionByName(extra)
