"""Every check has a passing and a failing case on invented rows."""

from datetime import datetime

from pyspark.sql import functions as F

from starmill.operators.quality import (
    Check,
    check_accepted_values,
    check_between,
    check_expression,
    check_groups,
    check_no_future,
    check_no_nulls,
    check_not_null,
    check_not_null_where,
    check_one_current,
    check_orphan_rate,
    check_pair_equal,
    check_regex,
    check_relationships,
    check_row_count,
    check_row_count_match,
    check_rows,
    check_suite,
    check_unique,
    check_unique_combination,
    enforce_contract,
    failing_rows,
    source_freshness,
)


def test_unique_reports_one_row_per_repeated_value(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [tuple(r) for r in check_unique(df, "k").collect()] == [(1, 2)]
    assert check_unique(df, "k", ignore_nulls=False).count() == 2
    assert check_unique(df.where("k = 2"), "k").count() == 0


def test_unique_combination_and_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "k bigint, v string")
    assert check_unique_combination(df, ["k", "v"]).count() == 1
    assert check_not_null(df, "k").count() == 1
    assert check_not_null_where(df, "k", F.col("v") == "c").count() == 1
    assert check_not_null_where(df, "k", F.col("v") == "a").count() == 0


def test_accepted_values_is_exact_and_ignores_nulls(spark):
    df = spark.createDataFrame([("tablet",), ("TABLET",), (" capsule",), (None,)], "t string")
    assert sorted(r[0] for r in check_accepted_values(df, "t", ["tablet", "capsule"]).collect()) == [" capsule", "TABLET"]


def test_relationships_and_orphan_rate(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (3,)], "k bigint")
    parent = spark.createDataFrame([(1,), (3,)], "id bigint")
    assert [r[0] for r in check_relationships(facts, "k", parent, "id").collect()] == [2]
    rate = check_orphan_rate(facts, "k", parent, "id", 0.5).first()
    assert (rate["checked_rows"], rate["orphan_rows"], rate["status"]) == (3, 1, "pass")
    assert check_orphan_rate(facts, "k", parent, "id", 0.1).first()["status"] == "fail"
    subset = check_orphan_rate(facts, "k", parent, "id", 0.1, where=F.col("k") != 2).first()
    assert (subset["checked_rows"], subset["orphan_rows"], subset["status"]) == (2, 0, "pass")
    none = check_orphan_rate(facts.where("k IS NULL"), "k", parent, "id", 0.1).first()
    assert none["orphan_share"] is None and none["status"] == "pass"


def test_row_rules_groups_ranges_pairs_and_patterns(spark):
    df = spark.createDataFrame([(1, 0.0, 5, 5), (2, None, 60, 4), (3, 1.0, None, None)], "k bigint, dose double, q bigint, s bigint")
    assert [r["k"] for r in check_rows(df, F.col("dose") == 0).collect()] == [1]
    assert [r["k"] for r in check_between(df, "q", 1, 50).collect()] == [2]
    assert [r["k"] for r in check_pair_equal(df, "q", "s").collect()] == [2]
    assert [r["k"] for r in check_expression(df, F.col("q") <= 50).collect()] == [2]
    grouped = check_groups(df, ["k"], {"total": F.sum("dose")}, F.col("total") < 0.5)
    assert [r["k"] for r in grouped.collect()] == [1]
    mails = spark.createDataFrame([("a@b.de",), ("A@B.DE",), ("jörg@x.example.org",), ("no-at.de",), (None,)], "e string")
    assert sorted(r[0] for r in check_regex(mails, "e", r"^[^@\s]+@[^@\s]+\.[a-z]{2,}$").collect()) == ["A@B.DE", "no-at.de"]


def test_no_nulls_names_the_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "x", None), (2, "a", "b", 1)], "id bigint, a string, b string, c bigint")
    assert [tuple(r) for r in check_no_nulls(df, ["a", "b", "c"], ["id"]).collect()] == [(1, "a,c")]


def test_row_counts_and_future_and_one_current(spark):
    df = spark.createDataFrame([(1, datetime(2030, 1, 1)), (2, datetime(2020, 1, 1)), (3, None)], "k bigint, t timestamp_ntz")
    assert tuple(check_row_count(df, 1).first()) == (3, True)
    assert tuple(check_row_count(df, 1, 2).first()) == (3, False)
    assert check_row_count_match(df, df.where("k < 3")).first()["matches"] is False
    future = check_no_future({"x": (df, "k", ["t"])}, datetime(2025, 1, 1)).collect()
    assert [(r["table_name"], r["row_id"]) for r in future] == [("x", 1)]
    hist = spark.createDataFrame([(1, None), (1, None), (2, None), (2, datetime(2024, 1, 1))], "k bigint, valid_to timestamp_ntz")
    assert [tuple(r) for r in check_one_current(hist, "k").collect()] == [(1, 2)]


def test_freshness_pass_warn_error_and_empty(spark):
    loaded = spark.createDataFrame([(datetime(2024, 1, 1),)], "_loaded_at timestamp_ntz")
    empty = spark.createDataFrame([], "_loaded_at timestamp_ntz")
    tables = {"seed": loaded, "empty": empty}
    for hours, status in [(12, "pass"), (30, "warn"), (49, "error")]:
        now = datetime(2024, 1, 1, 0) + __import__("datetime").timedelta(hours=hours)
        rows = {r["source_table"]: r for r in source_freshness(tables, now).collect()}
        assert rows["seed"]["status"] == status and rows["seed"]["age_hours"] == float(hours)
        assert rows["empty"]["status"] == "error" and rows["empty"]["age_hours"] is None
    opted = source_freshness(tables, datetime(2024, 1, 9), overrides={"seed": None, "empty": (1, None)}).collect()
    assert [(r["source_table"], r["status"]) for r in opted] == [("empty", "error")]


def test_contract_reports_missing_wrong_type_and_nulls(spark):
    df = spark.createDataFrame([(1, None), (None, "a")], "id bigint, name string")
    got = sorted(tuple(r) for r in enforce_contract(df, {"id": "string", "name": "string", "gone": "bigint"}, ["id", "name", "gone"]).collect())
    assert got == [("gone", "missing", 0), ("id", "nulls", 1), ("id", "wrong_type", 0), ("name", "nulls", 1)]
    clean = spark.createDataFrame([(1, "a")], "id bigint, name string")
    assert enforce_contract(clean, {"id": "bigint", "name": "string"}, ["id", "name"]).count() == 0


def test_suite_statuses_and_failure_store(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0)], "k bigint, dose double")
    checks = [
        Check("unique_t_k", "t", "k", lambda t: check_unique(t["t"], "k")),
        Check("not_null_t_dose", "t", "dose", lambda t: check_not_null(t["t"], "dose"), "warn"),
        Check("not_null_t_k", "t", "k", lambda t: check_not_null(t["t"], "k")),
    ]
    report = {r["check_name"]: (r["failures"], r["status"]) for r in check_suite(checks, {"t": df}).collect()}
    assert report == {"unique_t_k": (1, "fail"), "not_null_t_dose": (1, "warn"), "not_null_t_k": (0, "pass")}
    stored = failing_rows(checks, {"t": df}).collect()
    assert sorted(r["check_name"] for r in stored) == ["not_null_t_dose", "unique_t_k"]


def test_fused_row_rules_count_like_their_violations(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 2.0, None), (None, None, "y")], "k bigint, dose double, t string")
    checks = [
        Check("nn_k", "t", "k", lambda t: check_not_null(t["t"], "k"), row_rule=F.col("k").isNull()),
        Check("nn_dose", "t", "dose", lambda t: check_not_null(t["t"], "dose"), "warn", row_rule=F.col("dose").isNull()),
        Check(
            "av_t",
            "t",
            "t",
            lambda t: check_accepted_values(t["t"], "t", ["x"]),
            row_rule=F.col("t").isNotNull() & ~F.col("t").isin("x"),
        ),
        Check("u_k", "t", "k", lambda t: check_unique(t["t"], "k")),
    ]
    report = sorted((r["check_name"], r["failures"], r["status"]) for r in check_suite(checks, {"t": df}).collect())
    assert report == sorted([("nn_k", 1, "fail"), ("nn_dose", 2, "warn"), ("av_t", 1, "fail"), ("u_k", 0, "pass")])
    for c in checks:
        assert dict((n, f) for n, f, _ in report)[c.name] == c.violations({"t": df}).count()


def test_thresholds_and_layered_severity(spark):
    from starmill.operators.quality import with_severity

    df = spark.createDataFrame([(None,), (None,), (None,), (1,)], "k bigint")
    checks = [
        Check("a", "dim_t", "k", lambda t: check_not_null(t["dim_t"], "k"), warn_if=1, error_if=5),
        Check("b", "dim_t", "k", lambda t: check_not_null(t["dim_t"], "k"), warn_if=1, error_if=2),
        Check("c", "dim_t", "k", lambda t: check_not_null(t["dim_t"], "k"), severity=None),
        Check("d", "mrt_t", "k", lambda t: check_not_null(t["mrt_t"], "k"), severity=None),
    ]
    resolved = with_severity(checks, layers={"silver": "warn"}, project="error")
    assert [c.severity for c in resolved] == ["error", "error", "warn", "error"]
    report = {r["check_name"]: r["status"] for r in check_suite(resolved, {"dim_t": df, "mrt_t": df}).collect()}
    assert report == {"a": "warn", "b": "fail", "c": "warn", "d": "fail"}


def test_stored_missing_keys_give_the_same_orphans(spark, tmp_path):
    facts = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (4, None), (5, 8)], "id bigint, k bigint")
    parents = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    kept = []

    def keep(keys):
        kept.append(sorted(r[0] for r in keys.collect()))
        keys.write.parquet(f"{tmp_path}/{len(kept)}")
        return spark.read.parquet(f"{tmp_path}/{len(kept)}")

    found = check_relationships(facts, "k", parents, "k", keep)
    assert found.columns == facts.columns
    assert sorted(map(tuple, found.collect())) == [(2, 9), (3, 9), (5, 8)]
    assert check_relationships(facts.where("k = 1"), "k", parents, "k", keep).collect() == []
    assert kept == [[8, 9], []]
