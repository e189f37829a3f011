"""Planning reports against SQL, and their grids on rows with gaps."""

from datetime import date, datetime

import pytest

from starmill.plans import planning_jobs as P
from starmill.sources import source_schema
from tests.oracle import compare

CASES = [
    (P.mrt_revenue, P.MRT_REVENUE_SQL),
    (P.mrt_deal_forecast, P.MRT_DEAL_FORECAST_SQL),
    (P.patient_retention_cohorts, P.PATIENT_RETENTION_COHORTS_SQL),
    (P.dim_date, P.DIM_DATE_SQL),
    (P.load_volume_anomalies, P.LOAD_VOLUME_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    compare(job(spark, root), root, sql)


def _write(spark, root, **tables):
    """Made-up raw tables; those not named are empty."""
    for name in ("contacts", "deals", "prescriptions", "pipeline_stages", "country_codes", "support_tickets"):
        spark.createDataFrame(tables.get(name, []), source_schema(name)).write.parquet(f"{root}/{name}.parquet")


AT = datetime(2025, 1, 1)


def _prescription(i, contact, day):
    return (i, contact, None, 1, 1, day, None, None, None, AT, AT)


def test_retention_counts_quiet_months_as_zero(spark, tmp_path):
    rows = [(1, 1, date(2024, 11, 5)), (2, 1, date(2025, 1, 9)), (3, 2, date(2024, 11, 30)), (3, 2, date(2024, 11, 30)), (4, 3, date(2025, 2, 1)), (5, 9, date(2025, 6, 1))]
    contacts = [(i, "x", "y", None, None, None, AT, AT, AT) for i in (1, 2, 3)]
    _write(spark, tmp_path, contacts=contacts, prescriptions=[_prescription(*r) for r in rows])
    got = sorted(tuple(r) for r in P.patient_retention_cohorts(spark, str(tmp_path)).collect())
    nov = date(2024, 11, 1)
    assert got == [(nov, 0, 2, 2, 1.0), (nov, 1, 2, 0, 0.0), (nov, 2, 2, 1, 0.5), (nov, 3, 2, 0, 0.0), (date(2025, 2, 1), 0, 1, 1, 1.0)]


def test_revenue_shows_quiet_months_and_regions(spark, tmp_path):
    deals = [(1, "a", 1, 6, "10.0", date(2025, 1, 3), AT, AT, AT), (2, "b", None, 6, "4.0", date(2025, 3, 3), AT, AT, AT)]
    _write(spark, tmp_path, deals=deals, contacts=[(1, "x", "y", None, "de", 1, AT, AT, AT)], country_codes=[("DE", "Germany", "EMEA")])
    got = {(r.month.month, r.region): (r.won_deals, r.revenue, r.previous_revenue, r.revenue_ratio) for r in P.mrt_revenue(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "EMEA"): (1, 10.0, None, None), (2, "EMEA"): (0, 0.0, 10.0, 0.0), (3, "EMEA"): (0, 0.0, 0.0, None),
        (1, "Unknown"): (0, 0.0, None, None), (2, "Unknown"): (0, 0.0, 0.0, None), (3, "Unknown"): (1, 4.0, 0.0, None),
    }


def test_calendar_has_iso_weeks_at_year_ends(spark, tmp_path):
    _write(spark, tmp_path, prescriptions=[_prescription(1, 1, date(2020, 5, 1)), _prescription(2, 1, date(2023, 5, 1))])
    days = {r.day: r for r in P.dim_date(spark, str(tmp_path)).collect()}
    assert (min(days), max(days), len(days)) == (date(2020, 1, 1), date(2023, 12, 31), 1461)
    weeks = {date(2021, 1, 1): 53, date(2022, 1, 1): 52, date(2022, 12, 31): 52, date(2020, 12, 31): 53, date(2020, 1, 1): 1}
    assert {d: days[d].iso_week for d in weeks} == weeks
    assert (days[date(2023, 1, 1)].day_of_week, days[date(2023, 1, 1)].is_weekend, days[date(2023, 1, 2)].day_of_week) == (7, True, 1)


def test_missing_and_odd_deliveries_warn(spark, tmp_path):
    sizes = [4] * 7 + [2, 0, 8, 1]
    rows, n = [], 0
    for day, size in enumerate(sizes):
        for _ in range(size):
            n += 1
            rows.append((n, None, None, "chat", "low", "open", AT, None, None, datetime(2025, 1, 1 + day, 12)))
    _write(spark, tmp_path, support_tickets=rows)
    got = [(r.loaded_rows, r.expected_rows, r.status) for r in P.load_volume_anomalies(spark, str(tmp_path)).orderBy("load_day").collect()]
    assert got[:7] == [(4, None, "pass")] * 7
    # Exactly half of what is expected still passes.
    assert [g[0] for g in got[7:]] == [2, 0, 8, 1] and got[7] == (2, 4.0, "pass")
    assert [g[2] for g in got[8:]] == ["warn", "warn", "warn"]
