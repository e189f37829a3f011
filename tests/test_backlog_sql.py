"""Workload reports against their SQL, on ordinary and odd tables."""

import pytest

from starmill.plans import backlog_jobs
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    compare(backlog_jobs.stale_open_tickets(spark, root), root, backlog_jobs.STALE_OPEN_TICKETS_SQL)
    compare(backlog_jobs.doctor_prescription_share(spark, root), root, backlog_jobs.DOCTOR_PRESCRIPTION_SHARE_SQL)


def test_only_open_versions_need_an_address(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = backlog_jobs.check_open_version_email(spark, root)
    history = backlog_jobs.Warehouse(spark, root).snap_patients
    assert found.count() == history.where("valid_to IS NULL AND email IS NULL").count() > 0
