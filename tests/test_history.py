import pytest

from civicledger.plans import history, measures
from tests.compare import assert_same

CASES = [(history.year_to_date_spending_job, history.YEAR_TO_DATE_SPENDING_SQL),
         (history.year_end_projection_job, history.YEAR_END_PROJECTION_SQL),
         (history.program_history_job, history.PROGRAM_HISTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_a_name_that_returns_starts_a_new_period(spark):
    # Made-up lines: the program is renamed for 2021 only; 2022 has no lines.
    rows = [(1, 7, 2019, "Parks", 3), (2, 7, 2020, "Parks", 3), (3, 7, 2021, "Trails", 3), (4, 7, 2023, "Parks", 3),
            (5, 7, 2023, "Trails", 3), (6, 7, 2024, "Parks", 3), (7, 8, 2020, "Pools", None), (8, 8, 2022, "Pools", None)]
    lines = spark.createDataFrame(rows, "line_id long, program_id long, fy int, program_name string, agency_id long")
    got = sorted(tuple(r) for r in history.program_history(lines.union(lines)).collect())
    assert got == [(7, 2019, 2020, "Parks", 3, False), (7, 2021, 2021, "Trails", 3, False),
                   (7, 2023, 2024, "Parks", 3, True), (8, 2020, 2022, "Pools", None, True)]


def test_refetch_list_names_failed_and_missing_requests(spark):
    # Made-up fetches: a later failure doesn't undo a usable one, and copies count once.
    services = '[{"id": "s1", "serviceId": "101", "name": "A"}, {"id": "s2"}, {"id": "s3"}, {"id": null}]'
    found = '[{"id": "m1", "serviceId": "s1", "type": "Outcome", "name": "x"}]'
    rows = [(1, "services", None, 1, 200, services), (2, "services", None, 1, 500, None),
            (3, "services", None, 2, 500, None), (4, "measures", "s1", 1, 200, found),
            (5, "measures", "s2", 1, 200, "[{"), (6, "measures", "s2", 1, 429, None), (6, "measures", "s2", 1, 429, None),
            (7, "measures", "unlisted", 1, 500, None), (8, "values", None, 1, 500, None)]
    fetches = spark.createDataFrame(rows, "response_id long, endpoint string, parent_id string, page int, "
                                          "status int, body string").selectExpr("*", "timestamp '2024-01-01' AS fetched_at")
    got = {tuple(r) for r in measures.results_refetch_list(fetches).collect()}
    assert got == {("services", None, 2, "failed", 1), ("measures", "s2", 1, "failed", 2),
                   ("measures", "s3", None, "never_fetched", 0), ("values", "m1", None, "never_fetched", 0)}
