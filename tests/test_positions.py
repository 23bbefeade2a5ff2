import math

import pytest

from civicledger.plans import positions
from tests.compare import assert_same, duck

CASES = [
    (positions.salary_cost_job, positions.SALARY_COST_SQL),
    (positions.headcount_change_job, positions.HEADCOUNT_CHANGE_SQL),
    (positions.position_turnover_job, positions.POSITION_TURNOVER_SQL),
    (positions.job_history_job, positions.JOB_HISTORY_SQL),
    (positions.unfunded_positions_job, positions.UNFUNDED_POSITIONS_SQL),
    (positions.position_cost_vs_budget_job, positions.POSITION_COST_VS_BUDGET_SQL),
    (positions.roster_validation_job, positions.ROSTER_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_distinct_jobs_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, exact = duck(data_dir, "SELECT agency_id, COUNT(DISTINCT job_number) FROM roster_positions "
                              "WHERE job_number IS NOT NULL AND agency_id IS NOT NULL GROUP BY 1")
    got = {r.agency_id: r.approx_jobs for r in positions.approx_distinct_jobs_job(spark, data_dir).collect()}
    assert set(got) == {a for a, _ in exact}
    for agency, n in exact:
        assert abs(got[agency] - n) <= 0.05 * n


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values) - 1e-12))
    return values[k - 1]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_salary_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck(data_dir, "SELECT class_title, CAST(annual_salary AS DOUBLE) FROM "
                             "(SELECT DISTINCT * FROM roster_positions) WHERE fy = 2024")
    by_title = {}
    for t, s in rows:
        by_title.setdefault(t, []).append(s)
    got = positions.approx_salary_quantiles_job(spark, data_dir).collect()
    assert {r.class_title for r in got} == set(by_title)
    for r in got:
        vals = by_title[r.class_title]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = _exact_quantile(vals, max(q - 0.01, 0.0)) if q - 0.01 > 0 else min(vals)
            hi = _exact_quantile(vals, min(q + 0.01, 1.0))
            assert lo <= v <= hi, (r.class_title, q, v, lo, hi)
