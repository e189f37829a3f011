"""Column functions on small invented rows, odd values included."""

from datetime import datetime

from pyspark.sql import functions as F

from starmill.functions import (
    classify_deal,
    map_labels,
    normalize_code,
    parse_amount,
    row_hash,
    safe_cast,
    safe_divide,
    sla_bucket,
    surrogate_key,
    to_utc_instant,
    utc_wall,
    version_id,
)


def test_parse_amount_accepts_plain_decimals_only(spark):
    cases = {
        "149.99": 149.99,
        " 99.00 ": 99.0,
        "-20.00": -20.0,
        "0.00": 0.0,
        "7": 7.0,
        "1.299,00": None,
        "EUR 99.00": None,
        "": None,
        "n/a": None,
        "TBD": None,
        "--": None,
        "1e3": None,
        ".5": None,
        "5.": None,
        "ca. 200": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "amount string")
    got = {r["amount"]: r["v"] for r in df.select("amount", parse_amount("amount").alias("v")).collect()}
    assert got == cases


def test_surrogate_key_is_md5_of_decimal_text(spark):
    df = spark.createDataFrame([(1,), (None,)], "id bigint")
    keys = [r[0] for r in df.select(surrogate_key("id")).collect()]
    assert keys == ["c4ca4238a0b923820dcc509a6f75849b", None]


def test_multi_column_keys_escape_separators_and_nulls(spark):
    rows = [("a|b", "c"), ("a", "b|c"), (None, "x"), ("\\N", "x"), ("a\\", "|b")]
    df = spark.createDataFrame(rows, "p string, q string")
    keys = [r[0] for r in df.select(surrogate_key("p", "q")).collect()]
    assert len(set(keys)) == len(rows)
    assert all(k is not None for k in keys)


def test_row_hash_sees_null_changes(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "p string, q string")
    h = [r[0] for r in df.select(row_hash("p", "q")).collect()]
    assert h[0] != h[1]


def test_utc_instant_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 1, 30),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = df.select(F.unix_micros(to_utc_instant("t")), utc_wall(to_utc_instant("t"))).first()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select(F.unix_micros(to_utc_instant("t")), utc_wall(to_utc_instant("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert berlin[0] == ny[0] == 1711848600000000
    assert berlin[1] == ny[1] == datetime(2024, 3, 31, 1, 30)


def test_normalize_code_trims_and_upper_cases(spark):
    df = spark.createDataFrame([(" de ",), ("uk",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_code("c")).collect()] == ["DE", "UK", None]


def test_safe_cast_fallback_replaces_nulls_too(spark):
    df = spark.createDataFrame([("1.5",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(safe_cast("s", "double")).collect()] == [1.5, None, None]
    assert [r[0] for r in df.select(safe_cast("s", "double", 0)).collect()] == [1.5, 0.0, 0.0]


def test_classify_deal_first_rule_wins_and_bounds_are_strict(spark):
    rows = [(60000.0, 6), (50000.0, 6), (20000.0, 6), (10000.0, 6), (60000.0, 3), (50000.0, 4), (60000.0, 42), (None, 6)]
    df = spark.createDataFrame(rows, "a double, s bigint")
    got = [r[0] for r in df.select(classify_deal("a", "s")).collect()]
    assert got == [
        "enterprise-closed",
        "mid-market-closed",
        "mid-market-closed",
        "other",
        "enterprise-pipeline",
        "other",
        "other",
        "other",
    ]


def test_sla_bucket_treats_unknown_as_breached(spark):
    df = spark.createDataFrame([(-1,), (1,), (2,), (3,), (4,), (None,)], "d int")
    got = [r[0] for r in df.select(sla_bucket("d")).collect()]
    assert got == ["same_day", "same_day", "on_time", "on_time", "breached", "breached"]


def test_safe_divide_by_zero_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, 0.25, None]


def test_map_labels_defaults_unmapped_and_null(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    got = [r[0] for r in df.select(map_labels("c", {"a": "A"})).collect()]
    assert got == ["A", "Other", "Other"]


def test_version_id_format(spark):
    import hashlib

    df = spark.createDataFrame([(7, datetime(2024, 1, 2, 3, 4, 5, 6))], "k bigint, t timestamp_ntz")
    got = df.select(version_id("k", "t")).first()[0]
    assert got == hashlib.sha1(b"7|2024-01-02 03:04:05.000006").hexdigest()


def test_utc_conversion_keeps_both_hours_of_an_autumn_change(spark):
    from starmill.functions.columns import to_utc_instant, utc_wall

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        texts = ["2024-10-27 00:30:00", "2024-10-27 01:30:00.000001", "2024-03-31 02:30:00", "1969-12-31 23:59:59.5"]
        df = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("cast(t AS timestamp_ntz) AS t")
        instant = to_utc_instant("t")
        rows = df.select(F.unix_micros(instant).alias("m"), utc_wall(instant).eqNullSafe(F.col("t")).alias("same")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.m for r in rows] == [1729989000000000, 1729992600000001, 1711852200000000, -500000]
    assert all(r.same for r in rows)
