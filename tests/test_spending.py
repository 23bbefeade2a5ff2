import re

import pytest

from civicledger.plans import spending
from tests.compare import assert_same

CASES = [
    (spending.budget_vs_actual_job, spending.BUDGET_VS_ACTUAL_SQL),
    (spending.appropriation_vs_actual_job, spending.APPROPRIATION_VS_ACTUAL_SQL),
    (spending.program_spend_trend_job, spending.PROGRAM_SPEND_TREND_SQL),
    (spending.late_postings_job, spending.LATE_POSTINGS_SQL),
    (spending.object_spend_breakdown_job, spending.OBJECT_SPEND_BREAKDOWN_SQL),
    (spending.fund_mix_job, spending.FUND_MIX_SQL),
    (spending.agency_rollup_job, spending.AGENCY_ROLLUP_SQL),
    (spending.reversal_summary_job, spending.REVERSAL_SUMMARY_SQL),
    (spending.cls_change_job, spending.CLS_CHANGE_SQL),
    (spending.agency_name_canonical_job, spending.AGENCY_NAME_CANONICAL_SQL),
    (spending.name_variants_job, spending.NAME_VARIANTS_SQL),
    (spending.duplicate_lines_job, spending.DUPLICATE_LINES_SQL),
    (spending.ledger_validation_job, spending.LEDGER_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_trend_uses_previous_fiscal_year_not_previous_row(spark):
    from decimal import Decimal
    # Made-up actual lines for one program with a gap year.
    rows = [(1, 2021, "Actual", 7, Decimal("10.00")), (2, 2023, "Actual", 7, Decimal("30.00")),
            (3, 2024, "Actual", 7, Decimal("0.00")), (4, 2025, "Actual", 7, Decimal("5.00"))]
    df = spark.createDataFrame(rows, "line_id bigint, fy int, ledger string, program_id bigint, "
                                     "amount decimal(18,2)")
    got = {r.fy: r for r in spending.program_spend_trend(df).collect()}
    assert got[2023].prior_actual is None and got[2023].change is None
    assert got[2024].prior_actual == Decimal("30.00") and got[2024].pct_change == -1.0
    assert got[2025].pct_change is None


def test_object_breakdown_tells_null_texts_apart(spark):
    from decimal import Decimal
    # Made-up lines; the second is there twice.
    rows = [(1, "Rent", None, Decimal("1.00")), (2, None, "Rent", Decimal("2.00")), (2, None, "Rent", Decimal("2.00")),
            (3, "", "Rent", None), (4, None, None, Decimal("-4.00")), (5, "Rent", None, None), (None, "Rent", None, Decimal("8.00"))]
    df = spark.createDataFrame(rows, "line_id bigint, object_name string, subobject_name string, amount decimal(18,2)") \
        .selectExpr("*", "2024 AS fy", "IF(line_id = 4, NULL, 'Actual') AS ledger")
    got = {tuple(r)[1:4]: (r.lines, r.amount) for r in spending.object_spend_breakdown(df).collect()}
    assert got == {("Actual", "Rent", None): (3, Decimal("9.00")), ("Actual", None, "Rent"): (1, Decimal("2.00")),
                   ("Actual", "", "Rent"): (1, Decimal("0.00")), (None, None, None): (1, Decimal("-4.00"))}
    assert spending.object_spend_breakdown(df.limit(0)).count() == 0


def test_object_breakdown_moves_lines_without_texts(spark, sf_small):
    plan = spending.object_spend_breakdown_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    by_line = [keys for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan) if "line_id" in keys]
    assert len(by_line) == 1 and "name" not in by_line[0] and "ledger" not in by_line[0]
