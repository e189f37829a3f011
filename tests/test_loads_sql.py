"""Each incremental load ends with the state its SQL statement describes."""

import pytest

from starmill.plans import load_jobs as L
from tests.oracle import compare

CASES = [
    (L.deals_watermark_load, L.DEALS_WATERMARK_LOAD_SQL),
    (L.deals_merge_upsert, L.DEALS_MERGE_UPSERT_SQL),
    (L.deals_lookback_load, L.DEALS_LOOKBACK_LOAD_SQL),
    (L.deals_bounded_merge, L.DEALS_BOUNDED_MERGE_SQL),
    (L.prescriptions_append_load, L.PRESCRIPTIONS_APPEND_LOAD_SQL),
    (L.prescriptions_delete_insert, L.PRESCRIPTIONS_DELETE_INSERT_SQL),
    (L.prescriptions_month_overwrite, L.PRESCRIPTIONS_MONTH_OVERWRITE_SQL),
    (L.deals_microbatch_backfill, L.DEALS_MICROBATCH_BACKFILL_SQL),
    (L.daily_prescription_counts_incremental, L.DAILY_PRESCRIPTION_COUNTS_INCREMENTAL_SQL),
    (L.prescriptions_clustered_write, L.PRESCRIPTIONS_CLUSTERED_WRITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    compare(job(spark, root), root, sql)
