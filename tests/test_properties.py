"""Properties over generated inputs, and laws that tie the marts to the facts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmill.functions import parse_amount, surrogate_key
from starmill.plans.warehouse import Warehouse

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")

amount_texts = st.one_of(
    st.from_regex(r"\A *-?[0-9]{1,7}(\.[0-9]{1,4})? *\Z"),
    st.text(alphabet=" -.,0123456789eEaT/", max_size=10),
    st.none(),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_texts, min_size=1, max_size=30))
def test_parse_amount_equals_a_plain_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    want = []
    for t in texts:
        s = None if t is None else t.strip(" ")
        want.append(float(s) if s is not None and PLAIN.fullmatch(s) else None)
    assert got == want


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="a|\\N", max_size=4)), st.one_of(st.none(), st.text(alphabet="a|\\N", max_size=4))), min_size=1, max_size=25, unique=True))
def test_multi_column_keys_are_injective(spark, pairs):
    df = spark.createDataFrame(pairs, "p string, q string")
    keys = [r[0] for r in df.select(surrogate_key("p", "q")).collect()]
    assert len(set(keys)) == len(pairs)


def test_mart_totals_equal_fact_totals(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    funnel = wh.mrt_deals_funnel.agg(F.sum("deal_count"), F.sum("total_amount")).first()
    facts = wh.fct_deal.where(F.col("pipeline_stage_key").isNotNull()).agg(F.count("*"), F.sum("amount")).first()
    assert funnel[0] == facts[0] and abs(funnel[1] - facts[1]) < 1e-6
    per_patient = wh.mrt_patient_prescriptions.agg(F.sum("prescription_count"), F.sum("total_quantity")).first()
    rx = wh.fct_prescription.where(F.col("patient_key").isNotNull()).agg(F.count("*"), F.sum("quantity")).first()
    assert tuple(per_patient) == tuple(rx)
    assert wh.mrt_patient_prescriptions.count() == wh.dim_patient.count()
