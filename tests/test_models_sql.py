"""Each published model equals its SQL statement over the same raw tables."""

import pytest

from starmill.plans import gold, history, model_jobs, silver, staging
from tests.oracle import compare

CASES = [
    (model_jobs.build_stg_contacts, staging.STG_CONTACTS_SQL),
    (model_jobs.build_stg_deals, staging.STG_DEALS_SQL),
    (model_jobs.build_stg_owners, staging.STG_OWNERS_SQL),
    (model_jobs.build_stg_deal_stages, staging.STG_DEAL_STAGES_SQL),
    (model_jobs.build_stg_prescriptions, staging.STG_PRESCRIPTIONS_SQL),
    (model_jobs.build_stg_products, staging.STG_PRODUCTS_SQL),
    (model_jobs.build_dim_patient, silver.DIM_PATIENT_SQL),
    (model_jobs.build_dim_doctor, silver.DIM_DOCTOR_SQL),
    (model_jobs.build_dim_deal_stage, silver.DIM_DEAL_STAGE_SQL),
    (model_jobs.build_dim_product, silver.DIM_PRODUCT_SQL),
    (model_jobs.build_fct_deal, silver.FCT_DEAL_SQL),
    (model_jobs.build_fct_prescription, silver.FCT_PRESCRIPTION_SQL),
    (model_jobs.build_mrt_deals_funnel, gold.MRT_DEALS_FUNNEL_SQL),
    (model_jobs.build_mrt_country_summary, gold.MRT_COUNTRY_SUMMARY_SQL),
    (model_jobs.build_mrt_patient_prescriptions, gold.MRT_PATIENT_PRESCRIPTIONS_SQL),
    (model_jobs.build_snap_patients, history.SNAP_PATIENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    compare(job(spark, root), root, sql)
