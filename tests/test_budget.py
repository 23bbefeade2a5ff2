from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger.config import FiscalCalendar
from civicledger.plans import budget
from tests.compare import assert_same

CASES = [
    (budget.expenditure_summary_job, budget.EXPENDITURE_SUMMARY_SQL),
    (budget.expenditure_matrix_job, budget.EXPENDITURE_MATRIX_SQL),
    (budget.dollars_from_wide_job, budget.DOLLARS_FROM_WIDE_SQL),
    (budget.position_counts_job, budget.POSITION_COUNTS_SQL),
    (budget.position_matrix_job, budget.POSITION_MATRIX_SQL),
    (budget.budget_ledger_job, budget.BUDGET_LEDGER_SQL),
    (budget.control_totals_job, budget.CONTROL_TOTALS_SQL),
    (budget.budget_position_summary_job, budget.BUDGET_LEDGER_SQL),
    (budget.budget_bundle_publish_job, budget.BUDGET_BUNDLE_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


SPEND = ("line_id bigint, fy int, ledger string, agency_id bigint, agency_name string, "
         "program_id bigint, program_name string, fund_id bigint, amount decimal(18,2)")


def test_expenditure_matrix_worked_example(spark):
    # Made-up ledger lines: a NULL amount, a NULL fund and a line without an agency.
    rows = [
        (1, 2022, "Actual", 1000, "A", 100, "P", 1001, Decimal("100.00")),
        (2, 2022, "Actual", 1000, "A", 100, "P", 1001, None),
        (3, 2022, "Actual", 1000, "A", 100, "P", None, Decimal("40.00")),
        (4, 2022, "Actual", None, "A", 100, "P", 1001, Decimal("999.00")),
        (5, 2023, "Adopted", 1000, "A", 100, "P", 1001, Decimal("110.00")),
        (5, 2023, "Adopted", 1000, "A", 100, "P", 1001, Decimal("110.00")),
    ]
    out = budget.expenditure_matrix(spark.createDataFrame(rows, SPEND), FiscalCalendar(2024)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.agency_id == 1000
    assert (r.actual_general_fund, r.actual_other_funds) == (Decimal("100.00"), Decimal("40.00"))
    assert (r.budget_general_fund, r.budget_other_funds) == (Decimal("110.00"), Decimal("0.00"))
    assert (r.cls_general_fund, r.cls_other_funds) == (Decimal("0.00"), Decimal("0.00"))


def test_bundle_new_mode_refuses_existing_tables(spark, sf_small, scratch):
    from civicledger.sinks.publish import BundleNotEmptyError
    bundle = f"{scratch}/bundle"
    budget.budget_bundle_publish_job(spark, sf_small, bundle_dir=bundle).collect()
    with pytest.raises(BundleNotEmptyError):
        budget.budget_bundle_publish_job(spark, sf_small, bundle_dir=bundle)
    again = budget.budget_bundle_publish_job(spark, sf_small, bundle_dir=bundle, replace=True)
    assert {r.table_name for r in again.collect()} == {"position_matrix", "expenditure_matrix",
                                                        "budget_ledger"}


def test_bundle_existing_mode_keeps_other_tables(spark, sf_small, scratch):
    from civicledger.sinks.publish import read_bundle_table, write_bundle
    bundle = f"{scratch}/bundle"
    write_bundle(spark, {"notes": spark.range(3)}, bundle)
    budget.budget_bundle_publish_job(spark, sf_small, bundle_dir=bundle, mode="existing").collect()
    assert read_bundle_table(spark, bundle, "notes").count() == 3
    assert read_bundle_table(spark, bundle, "budget_ledger").count() > 0


def test_expenditure_matrix_is_sorted(spark, sf_small):
    rows = budget.expenditure_matrix_job(spark, sf_small).collect()
    keys = [(r.agency_id, r.agency_name, r.program_id, r.program_name) for r in rows]
    assert keys == sorted(keys)


def test_position_counts_worked_example(spark):
    from civicledger.sources.tables import schema_of
    # Made-up roster rows in one program and fund, repeated for each cycle year:
    # funded full time, unfunded full time, funded permanent part-time,
    # funded without a job number, funded without a status.
    kinds = [("00000001", "Funded", "Full Time"), ("00000002", "Unfunded", "Full Time"),
             ("00000003", "Funded", "PPT (Perm PT)"), (None, "Funded", "Full Time"),
             ("00000005", "Funded", None)]
    rows, i = [], 0
    for fy in (2022, 2023, 2024):
        for job, funding, status in kinds:
            i += 1
            rows.append((i, fy, job, funding, status, "Clerk", 1001, "General", 1, "Health", 101,
                         "Clinics", None, Decimal("1.00"), None))
    out = budget.position_counts(spark.createDataFrame(rows, schema_of("roster_positions")),
                                 FiscalCalendar(2024)).collect()
    assert {r.fy: r.positions for r in out} == {2022: 1, 2023: 1, 2024: 2}
    assert {r.fund_class for r in out} == {"General Fund"}


def test_matrix_years_follow_the_planning_year(spark, sf_small):
    from civicledger.sources.tables import read_table
    roster = read_table(spark, sf_small, "roster_positions")
    matrix = budget.position_matrix(roster, FiscalCalendar(2023))
    assert matrix.columns[4:] == ["general_fund_2021", "other_funds_2021", "general_fund_2022",
                                  "other_funds_2022", "general_fund_2023", "other_funds_2023"]
    counts = {r.fy: r.n for r in budget.position_counts(roster, FiscalCalendar(2023))
              .groupBy("fy").agg(F.sum("positions").alias("n")).collect()}
    for y in (2021, 2022, 2023):
        spread = matrix.agg(F.sum(F.col(f"general_fund_{y}") + F.col(f"other_funds_{y}"))).first()[0]
        assert spread == counts.get(y, 0)


def test_summary_job_replaces_a_bundle_only_when_asked(spark, sf_small, scratch):
    from civicledger.sinks.publish import BundleNotEmptyError, read_bundle_table, write_bundle
    bundle = f"{scratch}/bundle"
    write_bundle(spark, {"position_matrix": spark.range(1)}, bundle)
    with pytest.raises(BundleNotEmptyError):
        budget.budget_position_summary_job(spark, sf_small, bundle_dir=bundle)
    out = budget.budget_position_summary_job(spark, sf_small, bundle_dir=bundle, replace=True)
    assert out.count() > 0
    assert read_bundle_table(spark, bundle, "position_matrix").columns[0] == "agency_id"
    assert read_bundle_table(spark, bundle, "control_totals").count() == 5
