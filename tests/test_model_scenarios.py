"""Model semantics on small invented raw tables, odd rows included."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.operators.history import current_rows, snapshot_by_timestamp
from starmill.operators.quality import check_relationships, check_unique
from starmill.plans import gold, silver
from starmill.plans.history import CONTACT_PREFER, snap_patients_view
from starmill.sources import source_schema

T0 = datetime(2024, 1, 1)


@pytest.fixture()
def raw(spark):
    # Invented rows shaped like the raw feeds.
    contacts = spark.createDataFrame(
        [
            (1, "Ana", "Ruiz", "ana@x.de", " de", 6, T0, T0, T0),
            (2, "Bo", "Li", "bo@x.fr", "fr", 2, T0, T0, T0),
            (3, None, "Kim", None, "UK", None, T0, T0, T0),
            (3, None, "Kim", None, "UK", None, T0, T0, T0),
            (4, "Öz", "Şen ", "oz@x.dk", None, 99, T0, T0, T0),
        ],
        source_schema("contacts"),
    )
    deals = spark.createDataFrame(
        [
            (10, "d10", 1, 6, "149.99", date(2024, 2, 1), T0, T0, T0),
            (10, "d10", 1, 5, "120.00", date(2024, 2, 1), T0, T0 - timedelta(1), T0),
            (11, "d11", 2, 3, " 99.00 ", None, T0, T0, T0),
            (12, "d12", 3, 42, "0.00", None, T0, T0, T0),
            (13, "d13", 77, 6, "-20.00", None, T0, T0, T0),
            (14, "d14", None, 6, "EUR 99.00", None, T0, T0, T0),
            (15, "d15", 2, 6, "1.299,00", None, T0, T0, T0),
            (16, "d16", 4, 4, "299.99", None, T0, T0, T0),
        ],
        source_schema("deals"),
    )
    stages = spark.createDataFrame(
        [(i, f"s{i}" + (" " if i == 9 else ""), 1, i, i / 10, i in (6, 7), T0) for i in range(1, 10)],
        source_schema("pipeline_stages"),
    )
    countries = spark.createDataFrame(
        [("DE", "Germany", "EU"), ("FR", "France", "EU"), ("AT", "Austria", "EU")], source_schema("country_codes")
    )
    return contacts, deals, stages, countries


def test_fact_keeps_current_versions_at_or_above_the_minimum(raw):
    contacts, deals, stages, _ = raw
    fact = silver.fct_deal(deals, silver.dim_patient(contacts), silver.dim_deal_stage(stages))
    rows = {r["deal_id"]: r for r in fact.collect()}
    # negative, unparsable and comma amounts drop; zero stays
    assert sorted(rows) == [10, 11, 12, 16]
    assert rows[10]["amount"] == 149.99
    assert rows[11]["amount"] == 99.0
    # unknown stage 42 gets no stage key; the contact exists
    assert rows[12]["pipeline_stage_key"] is None and rows[12]["patient_key"] is not None


def test_high_minimum_empties_the_fact_and_zero_fills_the_funnel(raw):
    contacts, deals, stages, _ = raw
    stage_dim = silver.dim_deal_stage(stages)
    fact = silver.fct_deal(deals, silver.dim_patient(contacts), stage_dim, min_deal_amount=500)
    assert fact.count() == 0
    funnel = gold.mrt_deals_funnel(stage_dim, fact).collect()
    assert len(funnel) == 9
    assert all(r["deal_count"] == 0 and r["total_amount"] == 0 and r["avg_amount"] == 0 for r in funnel)
    assert "s9 " in {r["stage_name"] for r in funnel}


def test_country_mart_counts_listed_codes_only(raw):
    contacts, deals, stages, countries = raw
    patients = silver.dim_patient(contacts)
    fact = silver.fct_deal(deals, patients, silver.dim_deal_stage(stages))
    mart = {r["country_code"]: (r["contact_count"], r["deal_count"], r["total_deal_amount"]) for r in gold.mrt_country_summary(countries, patients, fact).collect()}
    assert mart == {"DE": (1, 1, 149.99), "FR": (1, 1, 99.0), "AT": (0, 0, 0.0)}


def test_duplicate_fact_row_fails_uniqueness_and_swapped_keys_fail_relationships(spark, raw):
    contacts, deals, stages, _ = raw
    patients = silver.dim_patient(contacts)
    fact = silver.fct_deal(deals, patients, silver.dim_deal_stage(stages))
    doubled = fact.unionByName(fact.where("deal_id = 10"))
    assert [tuple(r) for r in check_unique(doubled, "deal_key").select("occurrences").collect()] == [(2,)]
    swapped = fact.withColumn("patient_key", F.col("deal_key"))
    assert check_relationships(swapped, "patient_key", patients, "patient_key").count() == fact.count()


def test_snapshot_first_run_and_a_changed_contact(spark, raw):
    contacts = raw[0]
    first = snapshot_by_timestamp(contacts, "id", "updated_at", "_loaded_at", CONTACT_PREFER)
    assert first.count() == 4 and current_rows(first).count() == 4
    later = T0 + timedelta(days=2)
    change = spark.createDataFrame(
        [(2, "Bo", "Li", "bo.li@x.fr", "fr", 3, T0, later, later)], source_schema("contacts")
    )
    second = snapshot_by_timestamp(change, "id", "updated_at", "_loaded_at", CONTACT_PREFER, history=first)
    view = snap_patients_view(second)
    assert view.count() == 5
    bo = sorted((r["email"], r["valid_to"] is None) for r in view.where("contact_id = 2").collect())
    assert bo == [("bo.li@x.fr", True), ("bo@x.fr", False)]
    # keys missing from the later load stay open
    assert current_rows(second).count() == 4
