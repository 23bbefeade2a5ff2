import pytest

from civicledger.plans import measures
from tests.compare import assert_same

CASES = [
    (measures.api_latest_responses_job, measures.API_LATEST_RESPONSES_SQL),
    (measures.api_quarantine_job, measures.API_QUARANTINE_SQL),
    (measures.service_list_job, measures.SERVICE_LIST_SQL),
    (measures.service_catalog_job, measures.SERVICE_CATALOG_SQL),
    (measures.measure_catalog_job, measures.MEASURE_CATALOG_SQL),
    (measures.measure_values_long_job, measures.MEASURE_VALUES_LONG_SQL),
    (measures.measure_matrix_job, measures.MEASURE_MATRIX_SQL),
    (measures.results_extract_job, measures.RESULTS_EXTRACT_SQL),
    (measures.measure_results_extract_job, measures.RESULTS_EXTRACT_SQL),
    (measures.services_without_measures_job, measures.SERVICES_WITHOUT_MEASURES_SQL),
    (measures.measure_period_conflicts_job, measures.MEASURE_PERIOD_CONFLICTS_SQL),
    (measures.measure_coverage_job, measures.MEASURE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


RESP = ("response_id bigint, endpoint string, parent_id string, page int, fetched_at timestamp, "
        "status int, body string")


def test_strict_yearly_mean_and_latest_fetch(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 2, 1)
    # Made-up stored responses: a retried value page whose newest fetch is truncated JSON.
    rows = [
        (1, "services", None, 1, t, 200, '[{"id": "s1", "serviceId": "101", "name": "Service 101: Parks"}]'),
        (2, "measures", "s1", 1, t, 200, '[{"id": "m1", "serviceId": "s1", "type": "Outcome", "name": "Visits"}]'),
        (3, "values", "m1", 1, t, 200,
         '[{"timePeriod": "FY 2021", "actualValue": 10, "targetValue": 20},'
         ' {"timePeriod": "2021", "actualValue": 30},'
         ' {"timePeriod": "FY 2022", "actualValue": null, "targetValue": 50}]'),
        (4, "values", "m1", 1, later, 200, '[{"timePeriod": "FY 2021", "actual'),
        (5, "values", "m1", 1, later, 503, "<html>busy</html>"),
    ]
    df = spark.createDataFrame(rows, RESP)
    (r,) = measures.measure_matrix(df).collect()
    assert r.actual_2021 == 20.0 and r.target_2021 is None
    assert r.actual_2022 is None and r.target_2022 == 50.0
    q = {x.response_id: x.reason for x in measures.api_quarantine(df).collect()}
    assert q == {4: "malformed", 5: "status"}


def test_only_complete_json_arrays_are_usable(spark):
    from civicledger.functions.columns import period_year
    from civicledger.sources.api import record_count
    # Made-up bodies and their array lengths.
    bodies = {"[1, 2]": 2, "[]": 0, "[1]\n": 1, " [1]\r\n\t": 1, '[{"a": "x]"}]': 1, "[1]x]": None, "[1][2]": None,
              "[1]]": None, "[1": None, '{"a": [1]}': None, "": None, "<p>[1]": None}
    rows = spark.createDataFrame(list(bodies.items()), "body string, n int")
    assert {r.body: r.got for r in rows.select("body", record_count().alias("got")).collect()} == bodies
    periods = {"FY 2021": 2021, "2021": 2021, "20212022333": None, "Q1": None, "": None}
    rows = spark.createDataFrame([(p,) for p in periods], "p string")
    assert {r.p: r.got for r in rows.select("p", period_year("p").alias("got")).collect()} == periods


def test_stored_records_equal_those_of_each_endpoint(spark, odd_dir, scratch):
    from civicledger.sources import api
    from civicledger.sources.tables import read_table
    from tests.compare import _norm
    responses = read_table(spark, odd_dir, "api_responses")
    stored = api.store_records(responses, list(api.RECORD_SCHEMAS), scratch + "/records")
    for endpoint in api.RECORD_SCHEMAS:
        one, other = (api.records(table, endpoint, keep=["parent_id"]) for table in (responses, stored))
        assert one.columns == other.columns
        assert sorted([tuple(map(_norm, r)) for r in one.collect()]) == sorted([tuple(map(_norm, r)) for r in other.collect()])


def test_jobs_over_all_levels_scan_the_responses_once(spark, sf_small, monkeypatch):
    scans = []
    read = measures.read_table
    monkeypatch.setattr(measures, "read_table", lambda *a: scans.append(a[2]) or read(*a))
    plan = measures.measure_matrix_job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert scans == ["api_responses"] and "body" not in plan and "from_json" not in plan
