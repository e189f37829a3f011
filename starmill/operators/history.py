"""Type-2 history: snapshots, row-hash merges and point-in-time reads.

A history holds one row per key and half-open interval
``[valid_from, valid_to)``; a NULL ``valid_to`` marks the open version.

The builders first reduce a feed to one candidate per key and timestamp
with a grouped aggregate (combined map-side, so re-deliveries and copies of
a hot key collapse before the shuffle). Only the candidates, one per real
change, reach the per-key windows that order them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from starmill.functions import row_hash, to_utc_instant
from starmill.operators.incremental import mark_literal
from starmill.operators.relational import latest_per_key
from starmill.operators.scans import lag_value, lead_value, prior_max

ColumnLike = Column | str

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(df: DataFrame, c: str) -> Column:
    """Microseconds since the epoch of a naive UTC or a zoned timestamp column."""
    if isinstance(df.schema[c].dataType, TimestampNTZType):
        return F.unix_micros(to_utc_instant(c))
    return F.unix_micros(F.col(c))


def _close_intervals(versions: DataFrame, key: str, valid_from: str = VALID_FROM, valid_to: str = VALID_TO) -> DataFrame:
    """Each version ends where the key's next version starts."""
    return lead_value(versions.drop(valid_to), key, [valid_from], F.to_date(valid_from), valid_from, valid_to)


def snapshot_by_timestamp(
    feed: DataFrame,
    key: str,
    updated_at: str,
    loaded_at: str,
    prefer: Sequence[ColumnLike] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """History by the timestamp rule, applying feed rows in load order.

    Rows apply in ``loaded_at`` order, then ``updated_at``; among rows with
    the same key and timestamps the greatest by ``prefer`` (NULL lowest)
    goes first. A row opens a version when its key has none open, or when
    its ``updated_at`` is strictly newer than the open version's; the open
    version then closes at that time. Older, equal and repeated rows change
    nothing, and keys absent from the feed stay open.

    With ``history`` (the output of an earlier run over rows loaded before
    this feed) the history is only extended: closed rows stay as they are,
    and an open row is closed only by a newer version.

    Returns the feed's columns with ``valid_from`` and ``valid_to``.
    """
    cols = feed.columns
    # One candidate per (key, updated_at): the first row in apply order.
    first = F.struct(
        (-_micros(feed, loaded_at)).alias("_neg_load"),
        *[_col(p).alias(f"_p{i}") for i, p in enumerate(prefer)],
        *[F.col(c) for c in cols if c not in (key, updated_at)],
    )
    cand = feed.groupBy(key, updated_at).agg(F.max(first).alias("_r"))
    cand = cand.select(*[F.col(c) if c in (key, updated_at) else F.col(f"_r.{c}").alias(c) for c in cols])

    if history is not None:
        open_mark = history.where(F.col(VALID_TO).isNull()).select(
            F.col(key).alias("_hk"), F.col(updated_at).alias("_open_u")
        )
        cand = (
            cand.join(open_mark, cand[key] == open_mark["_hk"], "left")
            .where(F.col("_open_u").isNull() | (F.col(updated_at) > F.col("_open_u")))
            .drop("_hk", "_open_u")
        )

    seen = prior_max(cand, key, [loaded_at, updated_at], F.to_date(loaded_at), updated_at, "_seen")
    kept = seen.where(F.col("_seen").isNull() | (F.col(updated_at) > F.col("_seen")))
    new_versions = kept.drop("_seen").withColumn(VALID_FROM, F.col(updated_at)).withColumn(VALID_TO, F.lit(None).cast(feed.schema[updated_at].dataType))

    if history is None:
        return _close_intervals(new_versions, key).select(*cols, VALID_FROM, VALID_TO)

    touched = new_versions.select(F.col(key).alias("_tk")).distinct()
    hist = history.select(*cols, VALID_FROM, VALID_TO)
    is_touched_open = hist.join(touched, hist[key] == touched["_tk"], "left").withColumn(
        "_t", F.col("_tk").isNotNull() & F.col(VALID_TO).isNull()
    ).drop("_tk")
    untouched = is_touched_open.where(~F.col("_t")).drop("_t")
    reopened = is_touched_open.where(F.col("_t")).drop("_t").unionByName(new_versions.select(*cols, VALID_FROM, VALID_TO))
    return untouched.unionByName(_close_intervals(reopened, key).select(*cols, VALID_FROM, VALID_TO))


def snapshot_daily_replay(
    feed: DataFrame,
    key: str,
    updated_at: str,
    loaded_at: str,
    prefer: Sequence[ColumnLike] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """History from running the timestamp snapshot once per load day.

    On each day the snapshot sees, per key, the newest row loaded by the
    end of that day (greatest ``updated_at``, then ``loaded_at``, then
    ``prefer``). A version opens on a day when that row is strictly newer
    than the open version, so at most one version per key opens per day.
    The per-key window runs over one row per key and load day.

    With ``history`` (the open versions that an earlier run left) each key starts
    from its open version, which is returned too, closed if a newer one opened.
    Rows that arrive for a day already replayed count as one more run.
    """
    cols = feed.columns
    best = F.struct(
        F.col(updated_at).alias("_u"),
        F.col(loaded_at).alias("_l"),
        *[_col(p).alias(f"_p{i}") for i, p in enumerate(prefer)],
        *[F.col(c).alias(c) for c in cols if c != key],
    )
    rows = feed.withColumn("_day", F.to_date(F.col(loaded_at)))
    if history is not None:
        # No day sorts before every day.
        still_open = history.where(F.col(VALID_TO).isNull()).select(*cols)
        rows = rows.unionByName(still_open.withColumn("_day", F.lit(None).cast("date")))
    daily = rows.groupBy(key, "_day").agg(F.max(best).alias("_best"))
    upto = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    view = daily.withColumn("_view", F.max("_best").over(upto))
    prev = F.lag(F.col("_view._u")).over(Window.partitionBy(key).orderBy("_day"))
    opened = view.withColumn("_prev_u", prev).where(F.col("_prev_u").isNull() | (F.col("_view._u") > F.col("_prev_u")))
    versions = opened.select(
        *[F.col(key) if c == key else F.col(f"_view.{c}").alias(c) for c in cols],
        F.col("_view._u").alias(VALID_FROM),
    )
    return _close_intervals(versions, key).select(*cols, VALID_FROM, VALID_TO)


def snapshot_check(
    revisions: DataFrame,
    key: str,
    check_cols: Sequence[str] | str,
    run_at: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """History by the check rule: a version opens when a checked column changes.

    Revisions apply in ``run_at`` order; each key's first revision opens a
    version, and a later one opens a new version, closing the open one at
    its ``run_at``, only when a checked column differs (NULL equals NULL).
    ``valid_from`` is the opening revision's ``run_at``. ``check_cols``
    may be ``"all"``: every column but the key and ``run_at``. With
    ``history`` the open versions of an earlier run are carried into the
    comparison.
    """
    cols = revisions.columns
    if check_cols == "all":
        check_cols = [c for c in cols if c not in (key, run_at)]
    out_cols = [c for c in cols if c != run_at]
    seq = revisions.withColumn("_old", F.lit(False))
    closed = None
    if history is not None:
        closed = history.where(F.col(VALID_TO).isNotNull()).select(*out_cols, VALID_FROM, VALID_TO)
        open_rows = (
            history.where(F.col(VALID_TO).isNull())
            .select(*out_cols, F.col(VALID_FROM).alias(run_at))
            .select(*cols)
            .withColumn("_old", F.lit(True))
        )
        seq = open_rows.unionByName(seq)
    # A carried open version goes before a revision run at the same time.
    hashed = seq.withColumn("_check", row_hash(*check_cols)).withColumn("_seq", F.when(F.col("_old"), 0).otherwise(1))
    prev = lag_value(hashed, key, [run_at, "_seq"], F.to_date(run_at), "_check", "_prev")
    kept = prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_check"))).drop("_prev", "_check", "_old", "_seq")
    versions = _close_intervals(kept.withColumn(VALID_FROM, F.col(run_at)), key)
    out = versions.select(*out_cols, VALID_FROM, VALID_TO)
    return out if closed is None else closed.unionByName(out)


def scd2_merge(
    feed: DataFrame,
    key: str,
    tracked: Sequence[ColumnLike],
    updated_at: str,
    loaded_at: str,
    prefer: Sequence[ColumnLike] = (),
    scd_key: str = "scd_key",
) -> DataFrame:
    """Row-hash history from source time, with version keys stable across rebuilds.

    Per key and ``updated_at`` the row loaded last counts (then the greatest
    by ``prefer``). In ``updated_at`` order, a row whose tracked values equal
    the previous row's adds nothing; every other row opens a version from
    its ``updated_at`` and closes the previous one. A change back (A to B to
    A) opens a third version. ``scd_key`` hashes the tracked values, NULLs
    included, and a version is identified by key and ``valid_from``.
    """
    cols = feed.columns
    pick = latest_per_key(feed, [key, updated_at], [loaded_at, *prefer])
    hashed = pick.withColumn(scd_key, row_hash(*tracked))
    prev = lag_value(hashed, key, [updated_at], F.to_date(updated_at), scd_key, "_prev")
    opened = prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(scd_key)))
    versions = _close_intervals(opened.drop("_prev").withColumn(VALID_FROM, F.col(updated_at)), key)
    return versions.select(*cols, VALID_FROM, VALID_TO, scd_key)


def scd2_merge_incremental(
    history: DataFrame,
    feed: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: Sequence[ColumnLike],
    updated_at: str,
    loaded_at: str,
    prefer: Sequence[ColumnLike] = (),
    scd_key: str = "scd_key",
) -> DataFrame:
    """Merge a batch into a row-hash history.

    Keys absent from the batch keep their versions untouched. Keys present
    are rebuilt from every feed row of those keys, found with a semi join,
    so a late row lands in its right place and the result equals a full
    rebuild, version keys included.
    """
    touched = batch.select(key).where(F.col(key).isNotNull()).distinct()
    keep = history.join(touched, key, "left_anti")
    rebuilt = scd2_merge(feed.join(touched, key, "left_semi"), key, tracked, updated_at, loaded_at, prefer, scd_key)
    return keep.unionByName(rebuilt.select(*history.columns))


def point_in_time(history: DataFrame, at: ColumnLike, valid_from: str = VALID_FROM, valid_to: str = VALID_TO) -> DataFrame:
    """Versions valid at ``at``; a read exactly on a boundary gets the version starting there."""
    t = at if isinstance(at, Column) else mark_literal(at, history.schema[valid_from].dataType)
    return history.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (F.col(valid_to) > t)))


def current_rows(history: DataFrame, valid_to: str = VALID_TO, flag: str = "is_current") -> DataFrame:
    """Open versions, flagged current."""
    return history.where(F.col(valid_to).isNull()).withColumn(flag, F.lit(True))


def version_counts(history: DataFrame, key: str, out: str = "versions") -> DataFrame:
    """Versions per key, most first."""
    return history.groupBy(key).agg(F.count("*").alias(out)).orderBy(F.col(out).desc(), key)


def daily_state(
    history: DataFrame,
    key: str,
    start: date,
    end: date,
    valid_from_date: Column,
    valid_to_date: Column,
    columns: Sequence[str],
    day: str = "day",
) -> DataFrame:
    """One row per key and day in ``[start, end]`` with the version holding at the end of the day.

    A version holds at the end of day ``d`` when it starts before ``d + 1``
    and ends at or after ``d + 1``, so its days run from the date it starts
    to the day before the date it ends. Each version is clipped to the range
    and expanded to its days, so the work is proportional to the output and
    no key meets a calendar in a cross join.
    """
    lo = F.greatest(valid_from_date, F.lit(start))
    hi = F.least(F.coalesce(F.date_sub(valid_to_date, 1), F.lit(end)), F.lit(end))
    spans = history.select(key, *columns, lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    return spans.select(key, F.explode(F.sequence("_lo", "_hi")).alias(day), *columns)


def open_per_day(
    spans: DataFrame,
    start: date,
    end: date,
    from_date: Column,
    to_date: Column,
    day: str = "day",
    out: str = "open_items",
) -> DataFrame:
    """Count per day in ``[start, end]`` of spans covering the end of that day.

    Span rows give the first and last covered day (``to_date`` NULL means
    still open). Each span adds +1 on its first day and -1 after its last,
    the deltas are summed per day, and a running sum over the calendar gives
    the count: the work is linear in spans plus days, never spans times days.
    """
    lo = F.greatest(from_date, F.lit(start))
    hi = F.least(F.coalesce(to_date, F.lit(end)), F.lit(end))
    s = spans.select(lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    deltas = s.select(F.col("_lo").alias(day), F.lit(1).alias("_d")).unionByName(
        s.select(F.date_add("_hi", 1).alias(day), F.lit(-1).alias("_d"))
    )
    per_day = deltas.groupBy(day).agg(F.sum("_d").alias("_d"))
    spark = spans.sparkSession
    n = (end - start).days + 1
    calendar = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(day))
    # The calendar has one row per day of the range, so a window over it
    # without partitioning is bounded by the range, not by the data.
    w = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(F.broadcast(per_day.where(F.col(day) <= F.lit(end))), day, "left")
    return joined.select(day, F.sum(F.coalesce("_d", F.lit(0))).over(w).cast("bigint").alias(out))
