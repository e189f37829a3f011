"""Each report equals its SQL statement over the same raw tables."""

from datetime import datetime

import pytest

from starmill.plans import report_jobs as R
from starmill.sources import source_schema
from tests.oracle import compare

CASES = [
    (R.deals_for_first_contacts, R.DEALS_FOR_FIRST_CONTACTS_SQL),
    (R.doctor_category_coverage, R.DOCTOR_CATEGORY_COVERAGE_SQL),
    (R.contacts_with_many_deals, R.CONTACTS_WITH_MANY_DEALS_SQL),
    (R.prescription_totals, R.PRESCRIPTION_TOTALS_SQL),
    (R.monthly_prescription_volume, R.MONTHLY_PRESCRIPTION_VOLUME_SQL),
    (R.medication_quantity_by_country, R.MEDICATION_QUANTITY_BY_COUNTRY_SQL),
    (R.medication_type_values, R.MEDICATION_TYPE_VALUES_SQL),
    (R.latest_contacts, R.LATEST_CONTACTS_SQL),
    (R.top_products_per_country, R.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (R.contact_deal_sequence, R.CONTACT_DEAL_SEQUENCE_SQL),
    (R.fct_deal_change_diff, R.FCT_DEAL_CHANGE_DIFF_SQL),
    (R.largest_deals, R.LARGEST_DEALS_SQL),
    (R.deal_segments, R.DEAL_SEGMENTS_SQL),
    (R.ticket_sla_buckets, R.TICKET_SLA_BUCKETS_SQL),
    (R.country_win_rates, R.COUNTRY_WIN_RATES_SQL),
    (R.duplicate_contacts_by_email, R.DUPLICATE_CONTACTS_BY_EMAIL_SQL),
    (R.recent_deals_window, R.RECENT_DEALS_WINDOW_SQL),
    (R.deals_since_start_date, R.DEALS_SINCE_START_DATE_SQL),
    (R.medication_groups, R.MEDICATION_GROUPS_SQL),
    (R.fct_revenue, R.FCT_REVENUE_SQL),
    (R.orphan_deals, R.ORPHAN_DEALS_SQL),
    (R.fct_prescription_unknown_member, R.FCT_PRESCRIPTION_UNKNOWN_MEMBER_SQL),
    (R.deal_stage_durations, R.DEAL_STAGE_DURATIONS_SQL),
    (R.ticket_sla_by_owner, R.TICKET_SLA_BY_OWNER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    compare(job(spark, root), root, sql)


def test_stage_durations_end_with_the_next_version(spark, tmp_path):
    def day(n):
        return datetime(2025, 1, n)

    # Made-up deals: the first spends two days, then three, in stage 1 and is still in stage 2.
    deals = [(1, 1, day(1)), (1, 1, day(3)), (1, 2, day(6)), (2, 1, day(2))]
    tables = {
        "deals": [(deal, "d", None, stage, "1.0", None, at, at, at) for deal, stage, at in deals],
        "pipeline_stages": [(i, f"stage {i}", 1, i, 0.5, False, day(1)) for i in (1, 2, 3)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, source_schema(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(tuple(r) for r in R.deal_stage_durations(spark, str(tmp_path)).collect())
    assert got == [(1, "stage 1", 2, 2, 2.5), (2, "stage 2", 1, 0, None), (3, "stage 3", 0, 0, None)]
