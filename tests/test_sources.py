"""Sources and sinks on invented files."""

from datetime import date

import pytest

from starmill.functions import date_spine
from starmill.plans.seed_jobs import column_profile
from starmill.sources import (
    UndeclaredSource,
    materialize_table,
    materialize_view,
    seed_load,
    source_scan,
    write_table,
)


def test_undeclared_source_is_an_error(spark, tmp_path):
    with pytest.raises(UndeclaredSource):
        source_scan(spark, str(tmp_path), "not_a_table")


def test_declared_source_reads_with_its_schema(spark, data_dir):
    df = source_scan(spark, f"{data_dir}/sf0.001", "deals")
    assert dict(df.dtypes)["amount"] == "string"
    assert dict(df.dtypes)["updated_at"] == "timestamp_ntz"


def test_seed_load_keeps_leading_zeros_and_reads_empty_fields_as_null(spark, tmp_path):
    path = tmp_path / "country_codes.csv"
    path.write_text("code,name,population\n01,Alpha,10\n002,,20\n3,Gamma,\n", encoding="utf-8")
    df = seed_load(spark, str(path), {"code": "string"})
    assert dict(df.dtypes) == {"code": "string", "name": "string", "population": "int"}
    assert [tuple(r) for r in df.collect()] == [("01", "Alpha", 10), ("002", None, 20), ("3", "Gamma", None)]


def test_seed_values_survive_quotes_breaks_and_spaces(spark, tmp_path):
    # Made-up values that a careless reader would split, trim or retype.
    values = ["007", " padded ", 'say "hi"', "a,b", "two\nlines", "cr\r\nlf", "é😀", "back\\slash", '"', None, "", "1e5"]
    frame = spark.createDataFrame([(i, v, 0.1 * i) for i, v in enumerate(values)], "id bigint, code string, rate double")
    frame.write.options(header=True, quote='"', escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/s.csv")
    seed = seed_load(spark, f"{tmp_path}/s.csv", {"id": "bigint", "code": "string", "rate": "double"})
    assert sorted(seed.collect()) == [(i, v or None, 0.1 * i) for i, v in enumerate(values)]
    profile = {r.column_name: tuple(r)[2:] for r in column_profile(seed, "s").collect()}
    assert profile == {"id": ("bigint", 12, 0, 12), "code": ("string", 12, 2, 10), "rate": ("double", 12, 0, 12)}
    assert [tuple(r)[3:] for r in column_profile(seed.limit(0), "s").collect()] == [(0, 0, 0)] * 3


def test_seed_value_of_another_type_stops_the_load(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="MALFORMED|CANNOT_PARSE|FAILED_READ"):
        seed_load(spark, f"{tmp_path}/bad.csv", {"id": "bigint"}).collect()


def test_views_show_latest_rows_and_tables_are_written(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    df.write.parquet(f"{tmp_path}/rows")
    assert materialize_view(spark, "tmp_view", f"SELECT * FROM parquet.`{tmp_path}/rows`").count() == 1
    df.write.mode("append").parquet(f"{tmp_path}/rows")
    assert spark.table("tmp_view").count() == 2
    out = write_table(df, str(tmp_path / "t"), partition_by=["v"])
    assert out.columns == ["k", "v"] and out.count() == 1


def test_materialize_table_with_schema_alias_and_comments(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    first = materialize_table(df, str(tmp_path), "dim_x", schema="silver", alias="x_current", comment="it's x", column_comments={"k": "the key"}, tags=["daily"])
    assert first.count() == 1
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES silver.x_current").collect()}
    assert props["model"] == "dim_x" and props["tags"] == "daily"
    extended = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED silver.x_current").collect()}
    assert extended["Comment"] == "it's x"
    cols = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE silver.x_current").collect()}
    assert cols["k"] == "the key"
    again = materialize_table(df.union(df), str(tmp_path), "dim_x", schema="silver", alias="x_current")
    assert again.count() == 2
    wider = materialize_table(df.selectExpr("*", "k + 1 AS extra"), str(tmp_path), "dim_x", schema="silver", alias="x_current")
    assert wider.collect()[0].asDict() == {"k": 1, "v": "a", "extra": 2}


def test_date_spine_is_end_exclusive(spark):
    days = [r[0] for r in date_spine(spark, date(2024, 2, 27), date(2024, 3, 2)).collect()]
    assert days == [date(2024, 2, 27), date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


def test_missing_column_is_an_error(spark, tmp_path):
    from starmill.sources.declared import MissingColumns

    spark.sql("SELECT 1L AS owner_id, 'a' AS forename").write.parquet(f"{tmp_path}/owners.parquet")
    with pytest.raises(MissingColumns, match="first_name"):
        source_scan(spark, str(tmp_path), "owners")


def test_profile_counts_each_column_by_itself(spark):
    """Rows spread into one row a column would keep the values of all columns in one task at once."""
    table = spark.createDataFrame([(1, "a"), (2, "a"), (2, None)], "id bigint, code string")
    profile = column_profile(table, "t")
    assert "Generate" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, profile.collect())) == [("t", "code", "string", 3, 1, 1), ("t", "id", "bigint", 3, 0, 2)]
