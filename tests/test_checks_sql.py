"""Each check equals its SQL statement over the same raw tables."""

import pytest

from starmill.plans import check_jobs as C
from tests.oracle import compare

CASES = [
    (C.check_unique_prescription_id, C.CHECK_UNIQUE_PRESCRIPTION_ID_SQL),
    (C.check_dose_not_null, C.CHECK_DOSE_NOT_NULL_SQL),
    (C.check_medication_type_values, C.CHECK_MEDICATION_TYPE_VALUES_SQL),
    (C.check_prescription_relationships, C.CHECK_PRESCRIPTION_RELATIONSHIPS_SQL),
    (C.check_zero_dose, C.CHECK_ZERO_DOSE_SQL),
    (C.check_negative_net_revenue, C.CHECK_NEGATIVE_NET_REVENUE_SQL),
    (C.check_ticket_resolution_order, C.CHECK_TICKET_RESOLUTION_ORDER_SQL),
    (C.check_deal_version_grain, C.CHECK_DEAL_VERSION_GRAIN_SQL),
    (C.check_quantity_range, C.CHECK_QUANTITY_RANGE_SQL),
    (C.check_ticket_sla_days, C.CHECK_TICKET_SLA_DAYS_SQL),
    (C.check_table_row_counts, C.CHECK_TABLE_ROW_COUNTS_SQL),
    (C.check_contact_columns_filled, C.CHECK_CONTACT_COLUMNS_FILLED_SQL),
    (C.check_future_timestamps, C.CHECK_FUTURE_TIMESTAMPS_SQL),
    (C.check_ticket_owner_orphan_rate, C.CHECK_TICKET_OWNER_ORPHAN_RATE_SQL),
    (C.check_email_format, C.CHECK_EMAIL_FORMAT_SQL),
    (C.check_fact_row_count_match, C.CHECK_FACT_ROW_COUNT_MATCH_SQL),
    (C.enforce_fct_deal_contract, C.ENFORCE_FCT_DEAL_CONTRACT_SQL),
    (C.source_freshness_report, C.SOURCE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    compare(job(spark, root), root, sql)
