"""History operators against sequential brute-force versions on invented feeds."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.operators.history import (
    current_rows,
    daily_state,
    open_per_day,
    point_in_time,
    scd2_merge,
    scd2_merge_incremental,
    snapshot_by_timestamp,
    snapshot_check,
    snapshot_daily_replay,
    version_counts,
)
from starmill.operators.quality import check_one_current

T0 = datetime(2024, 1, 1)
SCHEMA = "k bigint, u timestamp_ntz, l timestamp_ntz, p string, v bigint"


def _feed(seed, n=400, keys=12):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        k = rng.randint(1, keys)
        u = T0 + timedelta(hours=rng.randint(0, 300))
        late = rng.choice([0, 0, 0, 1, 30, 200])
        l_ = u + timedelta(hours=late)
        rows.append((k, u, l_, rng.choice([None, "a", "b"]), i % 5))
    # exact repeats and equal timestamps with other content
    rows += rows[:20]
    rows += [(r[0], r[1], r[2], "c", r[4]) for r in rows[20:30]]
    return rows


def _desc_null_lowest(x):
    return (x is not None, x or "")


def _apply_timestamp_rule(rows):
    # Stable multi-key sort: load asc, updated asc, then p greatest first (NULL lowest), then v greatest.
    order = sorted(rows, key=lambda r: (_desc_null_lowest(r[3]), r[4]), reverse=True)
    order = sorted(order, key=lambda r: (r[2], r[1]))
    open_u, versions = {}, []
    for r in order:
        k = r[0]
        if k not in open_u or r[1] > open_u[k]:
            open_u[k] = r[1]
            versions.append(r)
    return _close(versions)


def _close(versions):
    out = []
    by_key = {}
    for r in versions:
        by_key.setdefault(r[0], []).append(r)
    for k, vs in by_key.items():
        vs.sort(key=lambda r: r[1])
        for i, r in enumerate(vs):
            nxt = vs[i + 1][1] if i + 1 < len(vs) else None
            out.append((k, r[1], nxt, r[3]))
    return sorted(out, key=lambda x: (x[0], x[1]))


def _hours(n):
    return T0 + timedelta(hours=n)


def _keys(df):
    return sorted((r["k"], r["valid_from"], r["valid_to"], r["scd_key"]) for r in df.collect())


def _got(df):
    return sorted(((r["k"], r["valid_from"], r["valid_to"], r["p"]) for r in df.collect()), key=lambda x: (x[0], x[1]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_snapshot_by_timestamp_matches_sequential_application(spark, seed):
    rows = _feed(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = _got(snapshot_by_timestamp(df, "k", "u", "l", ["p", "v"]))
    assert got == _apply_timestamp_rule(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_snapshot_kept_between_runs_equals_one_run(spark, seed):
    rows = _feed(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    cut = T0 + timedelta(hours=150)
    first = snapshot_by_timestamp(df.where(F.col("l") < F.lit(cut)), "k", "u", "l", ["p", "v"])
    second = snapshot_by_timestamp(df.where(F.col("l") >= F.lit(cut)), "k", "u", "l", ["p", "v"], history=first)
    assert _got(second) == _apply_timestamp_rule(rows)
    assert check_one_current(second.withColumnRenamed("k", "key"), "key").count() == 0


def test_history_laws_and_readers(spark):
    rows = _feed(9)
    hist = snapshot_by_timestamp(spark.createDataFrame(rows, SCHEMA), "k", "u", "l", ["p"])
    versions = _got(hist)
    for (k1, f1, t1, _), (k2, f2, _, _) in zip(versions, versions[1:]):
        if k1 == k2:
            assert t1 == f2 and f1 < f2
    keys = {r[0] for r in rows}
    assert current_rows(hist).count() == len(keys)
    counts = {r["k"]: r["versions"] for r in version_counts(hist, "k").collect()}
    assert sum(counts.values()) == len(versions)
    # A read exactly on a boundary gets the version starting there.
    k, start = versions[1][0], versions[1][1]
    at = point_in_time(hist, F.lit(start).cast("timestamp_ntz")).where(F.col("k") == k).collect()
    assert len(at) == 1 and at[0]["valid_from"] == start


def _daily_replay(rows):
    days = sorted({r[2].date() for r in rows})
    open_u, versions = {}, []
    for d in days:
        end = datetime(d.year, d.month, d.day) + timedelta(days=1)
        view = {}
        for r in rows:
            if r[2] < end:
                key = (r[1], r[2], _desc_null_lowest(r[3]), r[4])
                if r[0] not in view or key > view[r[0]][0]:
                    view[r[0]] = (key, r)
        for k, (_, r) in view.items():
            if k not in open_u or r[1] > open_u[k]:
                open_u[k] = r[1]
                versions.append(r)
    return _close(versions)


def test_daily_replay_matches_brute_force(spark):
    rows = _feed(11, n=250)
    df = spark.createDataFrame(rows, SCHEMA)
    assert _got(snapshot_daily_replay(df, "k", "u", "l", ["p", "v"])) == _daily_replay(rows)


def test_scd2_merge_change_back_and_incremental_rebuild(spark):
    schema = "k bigint, u timestamp_ntz, l timestamp_ntz, p string, v bigint"
    h = _hours
    rows = [
        (1, h(1), h(1), "A", 0),
        (1, h(2), h(2), "B", 0),
        (1, h(3), h(3), "A", 0),
        (1, h(4), h(4), "A", 0),
        (2, h(1), h(1), None, 0),
        (2, h(2), h(2), None, 0),
        (2, h(3), h(3), "X", 0),
        # a later load of the same update time wins
        (2, h(3), h(9), "Y", 0),
        # a late row that lands between two versions
        (1, h(2) + timedelta(minutes=30), h(20), "C", 0),
    ]
    df = spark.createDataFrame(rows, schema)
    full = scd2_merge(df, "k", ["p"], "u", "l")
    got = sorted((r["k"], r["valid_from"], r["valid_to"], r["p"]) for r in full.collect())
    assert got == [
        (1, h(1), h(2), "A"),
        (1, h(2), h(2) + timedelta(minutes=30), "B"),
        (1, h(2) + timedelta(minutes=30), h(3), "C"),
        (1, h(3), None, "A"),
        (2, h(1), h(3), None),
        (2, h(3), None, "Y"),
    ]
    early = df.where(F.col("l") < F.lit(h(10)))
    first = scd2_merge(early, "k", ["p"], "u", "l")
    merged = scd2_merge_incremental(first, df, df.where(F.col("l") >= F.lit(h(10))), "k", ["p"], "u", "l")
    assert _keys(merged) == _keys(full)


def test_snapshot_check_opens_on_change_only_null_equals_null(spark):
    h = _hours
    revs = spark.createDataFrame(
        [(1, "n1", None, h(1)), (1, "n2", None, h(2)), (1, "n3", 5.0, h(3)), (1, "n4", 5.0, h(4)), (1, "n5", None, h(5))],
        "k bigint, name string, price double, run_at timestamp_ntz",
    )
    full = snapshot_check(revs, "k", ["price"], "run_at")
    got = sorted((r["valid_from"], r["valid_to"], r["name"]) for r in full.collect())
    assert got == [(h(1), h(3), "n1"), (h(3), h(5), "n3"), (h(5), None, "n5")]
    first = snapshot_check(revs.where(F.col("run_at") < F.lit(h(4))), "k", ["price"], "run_at")
    second = snapshot_check(revs.where(F.col("run_at") >= F.lit(h(4))), "k", ["price"], "run_at", history=first)
    assert sorted((r["valid_from"], r["valid_to"], r["name"]) for r in second.collect()) == got


def test_daily_state_and_open_per_day_match_brute_force(spark):
    rng = random.Random(5)
    start, end = date(2024, 1, 5), date(2024, 1, 25)
    spans = []
    for k in range(30):
        t = T0 + timedelta(hours=rng.randint(0, 500))
        for _ in range(rng.randint(1, 4)):
            nxt = t + timedelta(hours=rng.randint(1, 200))
            spans.append((k, t, nxt, rng.choice(["open", "closed"])))
            t = nxt
        spans.append((k, t, None, rng.choice(["open", "closed"])))
    df = spark.createDataFrame(spans, "k bigint, vf timestamp_ntz, vt timestamp_ntz, s string")
    got = sorted(tuple(r) for r in daily_state(df, "k", start, end, F.to_date("vf"), F.to_date("vt"), ["s"]).collect())
    want = []
    d = start
    while d <= end:
        eod = datetime(d.year, d.month, d.day) + timedelta(days=1)
        for k, vf, vt, s in spans:
            if vf < eod and (vt is None or vt >= eod):
                want.append((k, d, s))
        d += timedelta(days=1)
    assert got == sorted(want)
    opened = df.where(F.col("s") == "open")
    counts = {r["day"]: r["open_items"] for r in open_per_day(opened, start, end, F.to_date("vf"), F.date_sub(F.to_date("vt"), 1)).collect()}
    want_counts = {}
    for k, day, s in want:
        want_counts[day] = want_counts.get(day, 0) + (s == "open")
    assert counts == {d: want_counts.get(d, 0) for d in counts} and len(counts) == (end - start).days + 1


def test_snapshot_check_on_all_columns(spark):
    revs = spark.createDataFrame(
        [(1, "a", 1.0, _hours(1)), (1, "b", 1.0, _hours(2)), (1, "b", 1.0, _hours(3))],
        "k bigint, name string, price double, run_at timestamp_ntz",
    )
    got = sorted((r["valid_from"], r["name"]) for r in snapshot_check(revs, "k", "all", "run_at").collect())
    assert got == [(_hours(1), "a"), (_hours(2), "b")]
