"""The study's cohort flow against reference SQL, and its stages on made-up admissions."""

import pytest

from cohortlens.plans import cohort_flow, cohort_flow_sql
from cohortlens.session import output_dir
from cohortlens.sources import read_latest
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data):
    root = request.getfixturevalue(data)
    flow = cohort_flow.study_cohort_flow(spark, root)
    assert_same_rows(flow, duck(cohort_flow_sql.STUDY_COHORT_FLOW_SQL, root))
    excluded = {r["name"]: r["excluded"] for r in flow.collect() if r["excluded"]}
    written = read_latest(spark, output_dir(spark, root) + "/aki_exclusions").groupBy("excluded_at").count().collect()
    assert {r["excluded_at"]: r["count"] for r in written} == excluded


def test_a_missed_stage_ends_the_way(spark):
    admissions = spark.createDataFrame([(i, i // 2, i % 2) for i in range(5)], "hadm_id long, subject_id long, hospital_expire_flag int")
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "hadm_id long")
    placed = cohort_flow.last_stages(admissions, {"b": ids(0, 1, 1, 2), "c": ids(1, 3), "d": ids(0, 3)})
    assert {r["hadm_id"]: r["reached"] for r in placed.collect()} == {0: 2, 1: 3, 2: 2, 3: 1, 4: 1}
    report = [tuple(r) for r in cohort_flow.flow_report(placed, list("abcd")).orderBy("stage").collect()]
    assert report == [(1, "a", 5, 3, 2, 0), (2, "b", 3, 2, 1, 2), (3, "c", 1, 1, 1, 2), (4, "d", 0, 0, 0, 1)]
