"""Physical-plan checks over every batch job of the library.

Each job's plan must stay on the JVM (no Python UDF or pandas evaluation) and contain
no cartesian product or nested-loop join, whose cost grows with the product of the
inputs. Aggregations over row-level data must be hash-based: a sort aggregate sorts
its whole input. Publishing jobs are checked on the plan that reads back what they wrote; their
writing plans are built from the same functions, which are checked directly here too.
"""

import inspect
import re

import pytest

from civicledger.plans import (budget, history, ledger, measures, pages, position_files, positions, review, services,
                               spending, target_log, targets)

MODULES = (budget, spending, positions, targets, measures, services, ledger, history, review, pages, position_files,
           target_log)
JOBS = sorted(((m.__name__.rsplit(".", 1)[-1], name, fn) for m in MODULES
               for name, fn in inspect.getmembers(m, inspect.isfunction)
               if name.endswith("_job") and fn.__module__ == m.__name__), key=lambda t: t[:2])

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs whose sort-based aggregation runs only over already-aggregated rows (text
# minimums over a few thousand service rows or a year's headers, or per-spelling counts).
SORT_AGGREGATE_ON_SMALL_ROWS = {"services.service_budget_job", "services.service_html_job",
                                "spending.agency_name_canonical_job", "review.service_review_packet_job",
                                "position_files.header_report_job"}


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_stays_on_the_jvm_and_aggregates_by_hash(spark, sf_small, module, name, job):
    plan = plan_text(job(spark, sf_small))
    forbidden = FORBIDDEN if f"{module}.{name}" in SORT_AGGREGATE_ON_SMALL_ROWS else (*FORBIDDEN, "SortAggregate")
    found = [op for op in forbidden if op in plan]
    assert not found, f"{module}.{name}: {found}\n{plan}"


@pytest.mark.parametrize("job", [targets.consecutive_target_changes_job, targets.target_history_job])
def test_no_rows_are_shuffled_by_snapshot_alone(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    # The list of labels itself comes from a subquery without a shuffle by key.
    assert keys and all("pmid" in k or "target_row_id" in k or "service_id" in k for k in keys), keys


def test_every_plan_module_has_jobs():
    assert {m for m, _, _ in JOBS} == {m.__name__.rsplit(".", 1)[-1] for m in MODULES}
    assert len(JOBS) > 50


def test_the_check_sees_cartesian_steps_and_python(spark):
    from pyspark.sql import functions as F
    a, b = spark.range(3), spark.range(4).withColumnRenamed("id", "j")
    assert any(op in plan_text(a.crossJoin(b)) for op in FORBIDDEN)
    plus_one = F.udf(lambda x: x + 1, "long")
    assert any(op in plan_text(a.select(plus_one("id"))) for op in FORBIDDEN)


def test_ledger_scan_gets_the_filters_and_only_the_needed_columns(spark, sf_small):
    from civicledger.plans import budget
    from civicledger.sources.tables import read_table
    df = budget.expenditure_matrix(read_table(spark, sf_small, "spend_lines"))
    # The formatted explanation lists each scan's pushed filters and read schema in full.
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters:"))
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema:"))
    assert "EqualTo(ledger,Actual)" in pushed and "EqualTo(fy,2022)" in pushed
    assert "IsNotNull(agency_id)" in pushed
    for unused in ("memo", "posted_at", "object_name", "activity_name"):
        assert unused not in read_schema, unused
