"""Each history job equals its SQL statement over the same raw tables."""

import pytest

from starmill.plans import history as H
from starmill.plans import history_jobs as J
from tests.oracle import compare

CASES = [
    (J.build_snap_patients_daily_replay, H.SNAP_PATIENTS_DAILY_REPLAY_SQL),
    (J.build_product_price_history, H.PRODUCT_PRICE_HISTORY_SQL),
    (J.build_contacts_scd2_merge, H.CONTACTS_SCD2_MERGE_SQL),
    (J.patients_as_of, H.PATIENTS_AS_OF_SQL),
    (J.current_patients, H.CURRENT_PATIENTS_SQL),
    (J.contact_version_counts, H.CONTACT_VERSION_COUNTS_SQL),
    (J.contact_daily_stage, H.CONTACT_DAILY_STAGE_SQL),
    (J.open_deal_backlog, H.OPEN_DEAL_BACKLOG_SQL),
    (J.monthly_conversions, H.MONTHLY_CONVERSIONS_SQL),
    (J.check_one_current_version, H.CHECK_ONE_CURRENT_VERSION_SQL),
    (J.deals_with_country_at_creation, H.DEALS_WITH_COUNTRY_AT_CREATION_SQL),
    (J.prescriptions_current_patient, H.PRESCRIPTIONS_CURRENT_PATIENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    compare(job(spark, root), root, sql)
