"""Run the four whole jobs from the command line.

    python -m civicledger budget-summary --data /data/budget --out /shared/fy2024/budget
    spark-submit civicledger/__main__.py service-report --data /data/budget --out /shared/fy2024/services

Each job reads the input tables (``<data>/<table>.parquet``), writes its
outputs under ``--out`` and prints where they went. The session comes from
``spark-submit`` (or a local one when run with plain ``python``).
"""

from __future__ import annotations

import argparse
import sys

from civicledger.plans import budget, measures, services, targets
from civicledger.session import build_session
from civicledger.sinks.publish import read_bundle_table


def _budget_summary(spark, a):
    budget.budget_position_summary_job(spark, a.data, planning_year=a.planning_year,
                                       bundle_dir=a.out, replace=a.replace)
    read_bundle_table(spark, a.out, "control_totals").show(truncate=False)


def _target_comparison(spark, a):
    if a.old_export:
        targets.compare_export_files(spark, a.data, a.old_export, a.new_export, a.export_year, a.out)
        return
    targets.target_comparison_job(spark, a.data, old=a.old, new=a.new, out_dir=a.out)


def _service_report(spark, a):
    services.service_budget_report_job(spark, a.data, planning_year=a.planning_year, out_dir=a.out)


def _results_extract(spark, a):
    measures.measure_results_extract_job(spark, a.data, base_year=a.base_year, out_dir=a.out)


JOBS = {
    "budget-summary": (_budget_summary, "positions and dollars by program and fund class, "
                                        "matrices, ledger and control totals as one bundle"),
    "target-comparison": (_target_comparison, "changed performance targets between two snapshots"),
    "service-report": (_service_report, "per-service dollars and positions with totals, and "
                                        "HTML fragments"),
    "results-extract": (_results_extract, "per-measure actuals and targets, one extract per service"),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="civicledger", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v[1]}" for k, v in JOBS.items()))
    p.add_argument("--data", required=True, help="folder holding the input tables")
    p.add_argument("--out", required=True, help="folder for the job's outputs")
    p.add_argument("--planning-year", type=int, default=2024)
    p.add_argument("--base-year", type=int, default=2021)
    p.add_argument("--old", default="2024-01", help="older target snapshot label")
    p.add_argument("--new", default="2024-07", help="newer target snapshot label")
    p.add_argument("--old-export", help="target-comparison: older CSV export, in place of a snapshot label")
    p.add_argument("--new-export", help="target-comparison: newer CSV export")
    p.add_argument("--export-year", type=int, default=2024, help="year in the exports' target headers")
    p.add_argument("--replace", action="store_true",
                   help="budget-summary: replace the tables of a bundle that already holds some")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if bool(args.old_export) != bool(args.new_export):
        parser().error("--old-export and --new-export go together")
    spark = build_session(f"civicledger-{args.job}")
    JOBS[args.job][0](spark, args)
    print(f"{args.job}: outputs written under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
