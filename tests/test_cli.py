"""The command line runs each whole job and leaves its outputs under --out."""

import os

import pytest

from civicledger.__main__ import JOBS, main
from civicledger.sinks.publish import bundle_tables, read_bundle_table

OUTPUTS = {
    "budget-summary": ["position_matrix", "expenditure_matrix", "budget_ledger", "control_totals"],
    "target-comparison": ["diff_targets"],
    "service-report": ["service_dollars", "numbers_check", "service_budget", "service_html_csv",
                       "api_quarantine"],
    "results-extract": ["extracts", "api_quarantine"],
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_writes_its_outputs(spark, sf_small, scratch, job, capsys):
    out = f"{scratch}/{job}"
    assert main([job, "--data", sf_small, "--out", out]) == 0
    assert f"outputs written under {out}" in capsys.readouterr().out
    bundle = bundle_tables(spark, out)
    for name in OUTPUTS[job]:
        path = bundle.get(name, f"{out}/{name}")
        assert os.path.isdir(path), name
        assert spark.read.format("csv" if name.endswith("_csv") else "parquet").load(path).count() > 0


def test_two_exports_are_compared(spark, scratch, sf_small):
    # Made-up exports: a changed target, one that stays, and a new measure.
    header = "Service ID,Service Name,Type,PMID,Priority Measure,2024,FY 2024\n"
    for name, text in {"old": "x,Service 101: Parks,Output,1,Visits,5,6\n,Service 101: Parks,Output,2,Trees,1,1\n",
                       "new": "x,Service 101: Parks,Output,1,Visits,5,7\n,Service 101: Parks,Output,2,Trees,1,1\n"
                              ",Service 102: Roads,Output,3,\"Miles, paved\",9,\n"}.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(header + text)
    main(["target-comparison", "--data", sf_small, "--out", f"{scratch}/out",
          "--old-export", f"{scratch}/old.csv", "--new-export", f"{scratch}/new.csv"])
    rows = spark.read.parquet(f"{scratch}/out/diff_targets").select("pmid", "measure_new", "diff", "diff_fy").distinct()
    assert sorted(map(tuple, rows.collect())) == [
        ("1", "Visits", False, True), ("2", "Trees", False, False), ("3", "Miles paved", True, False)]
    with pytest.raises(SystemExit):
        main(["target-comparison", "--data", sf_small, "--out", "y", "--old-export", "x"])


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no-such-job", "--data", "x", "--out", "y"])


def test_budget_summary_rerun_needs_replace(spark, sf_small, scratch):
    from civicledger.sinks.publish import BundleNotEmptyError
    out = f"{scratch}/bundle"
    assert main(["budget-summary", "--data", sf_small, "--out", out]) == 0
    with pytest.raises(BundleNotEmptyError):
        main(["budget-summary", "--data", sf_small, "--out", out])
    assert main(["budget-summary", "--data", sf_small, "--out", out, "--replace"]) == 0
    assert read_bundle_table(spark, out, "control_totals").count() == 5
