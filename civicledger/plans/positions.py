"""Staffing analytics over the yearly position rosters.

A roster row is one budgeted position in one fiscal year; exported copies share
a ``roster_row_id`` and are taken once. A *counted* position has a job number,
a status other than permanent part-time and, unless stated otherwise, funding
of exactly 'Funded'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import config
from civicledger.config import FiscalCalendar
from civicledger.functions.columns import count_when, fund_class, sum_or_zero
from civicledger.session import work_dir
from civicledger.sources.tables import conform, distinct_rows, read_table


def _eligible() -> Column:
    return (F.col("job_number").isNotNull() & F.col("si_name").isNotNull()
            & (F.col("si_name") != config.PERMANENT_PART_TIME))


def _funded() -> Column:
    return F.col("funding") == config.FUNDED


def funded_positions(roster: DataFrame, columns: list[str]) -> DataFrame:
    """Counted positions of every year, funding exactly 'Funded'."""
    return distinct_rows(roster, "roster_positions",
                         columns + ["job_number", "si_name", "funding"], _eligible() & _funded())


def cycle_positions(roster: DataFrame, cal: FiscalCalendar, columns: list[str]) -> DataFrame:
    """Counted positions of Y-1 (funded) and Y (no funding test)."""
    where = _eligible() & (((F.col("fy") == cal.projection_year) & _funded())
                           | (F.col("fy") == cal.planning_year))
    return distinct_rows(roster, "roster_positions",
                         list(dict.fromkeys(columns + ["fy", "job_number", "si_name", "funding"])), where)


def salary_cost(roster: DataFrame) -> DataFrame:
    """Salary cost and headcount of counted positions per year, program and fund class."""
    rows = funded_positions(roster, ["fy", "program_id", "fund_id", "annual_salary"])
    out = rows.withColumn("fund_class", fund_class()).groupBy("fy", "program_id", "fund_class").agg(
        F.count(F.lit(1)).alias("positions"), sum_or_zero("annual_salary").alias("salary_total")) \
        .withColumn("salary_avg", F.col("salary_total").cast("double") / F.col("positions"))
    return conform(out, "fy int, program_id bigint, fund_class string, positions bigint, "
                        "salary_total decimal(28,2), salary_avg double")


def headcount_change(roster: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Counted positions per program in Y-1 and Y, and the change."""
    rows = cycle_positions(roster, cal, ["program_id"])
    out = rows.groupBy("program_id").agg(
        count_when(F.col("fy") == cal.projection_year).alias("positions_projection"),
        count_when(F.col("fy") == cal.planning_year).alias("positions_planning")) \
        .withColumn("change", F.col("positions_planning") - F.col("positions_projection"))
    return conform(out, "program_id bigint, positions_projection bigint, positions_planning bigint, "
                        "change bigint")


def position_turnover(roster: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Jobs added to and removed from each program between Y-1 and Y.

    First one row per (program, job) with presence flags for both years, then
    counts per program: two aggregations and no join.
    """
    rows = cycle_positions(roster, cal, ["program_id", "job_number"])
    per_job = rows.groupBy("program_id", "job_number").agg(
        F.max(F.col("fy") == cal.projection_year).alias("p"),
        F.max(F.col("fy") == cal.planning_year).alias("n"))
    out = per_job.groupBy("program_id").agg(
        count_when(F.col("p")).alias("jobs_projection"), count_when(F.col("n")).alias("jobs_planning"),
        count_when(F.col("n") & ~F.col("p")).alias("added"),
        count_when(F.col("p") & ~F.col("n")).alias("removed"))
    return conform(out, "program_id bigint, jobs_projection bigint, jobs_planning bigint, "
                        "added bigint, removed bigint")


def job_history(roster: DataFrame) -> DataFrame:
    """Per job number: first and last year, years present, programs held, whether it moved.

    Two hash-aggregated paths joined on the job number: one row per (job,
    year) with its smallest program, then per job the years and the program of
    the last year (``max_by`` ordered by the integer year); and the distinct
    (job, program) pairs counted per job. No row-level sort is needed.
    """
    rows = roster.filter(F.col("job_number").isNotNull())
    per_year = rows.groupBy("job_number", "fy").agg(F.min("program_id").alias("min_program"))
    years = per_year.groupBy("job_number").agg(
        F.min("fy").alias("first_fy"), F.max("fy").alias("last_fy"),
        F.count(F.lit(1)).alias("years"), F.max_by("min_program", "fy").alias("last_program_id"))
    programs = rows.select("job_number", "program_id").distinct() \
        .groupBy("job_number").agg(F.count("program_id").alias("programs"))
    out = years.join(programs, "job_number").withColumn("moved", F.col("programs") > 1)
    return conform(out, "job_number string, first_fy int, last_fy int, years bigint, programs bigint, "
                        "last_program_id bigint, moved boolean")


def unfunded_positions(roster: DataFrame) -> DataFrame:
    """Per year and program: positions with a job number, unfunded ones and unclear ones."""
    rows = distinct_rows(roster, "roster_positions", ["fy", "program_id", "funding"],
                         F.col("job_number").isNotNull())
    f = F.col("funding")
    out = rows.groupBy("fy", "program_id").agg(
        F.count(F.lit(1)).alias("positions"), count_when(f == config.UNFUNDED).alias("unfunded"),
        count_when(~F.coalesce(f.isin(config.FUNDED, config.UNFUNDED), F.lit(False))).alias("unclear"))
    return conform(out, "fy int, program_id bigint, positions bigint, unfunded bigint, unclear bigint")


def position_cost_vs_budget(roster: DataFrame, spend: DataFrame) -> DataFrame:
    """Salary cost of counted positions against the adopted 'Salaries' budget, per program
    and year. Both sides share the keys, so they are stacked and aggregated once."""
    keys = ["program_id", "fy"]
    cost = funded_positions(roster, keys + ["annual_salary"]) \
        .select(*keys, F.col("annual_salary").alias("cost"), F.lit(None).cast("decimal(18,2)").alias("budget"))
    budget = distinct_rows(spend, "spend_lines", keys + ["ledger", "object_name", "amount"],
                           (F.col("ledger") == config.LEDGER_ADOPTED) & (F.col("object_name") == "Salaries")) \
        .select(*keys, F.lit(None).cast("decimal(18,2)").alias("cost"), F.col("amount").alias("budget"))
    out = cost.unionByName(budget).groupBy(*keys).agg(
        sum_or_zero("cost").alias("salary_cost"), sum_or_zero("budget").alias("salaries_budget")) \
        .withColumn("gap", F.col("salaries_budget") - F.col("salary_cost"))
    return conform(out, "program_id bigint, fy int, salary_cost decimal(28,2), "
                        "salaries_budget decimal(28,2), gap decimal(28,2)")


def roster_validation(roster: DataFrame) -> DataFrame:
    """One row per (roster row, broken rule).

    Copies are exact, so grouping by the row key and the checked columns is a
    hash aggregation that gives the copy count and the row's values at once.
    Jobs repeated within a year are found by counting rows per (job, year) and
    joining those keys back: an equi-join, no row lists.
    """
    rows = roster.groupBy("roster_row_id", "job_number", "fy", "funding", "si_name", "fund_id") \
        .agg(F.count(F.lit(1)).alias("copies"))
    flags = {
        "repeated_row": F.col("copies") > 1,
        "no_job_number": F.col("job_number").isNull(),
        "funding_unclear": ~F.coalesce(F.col("funding").isin(config.FUNDED, config.UNFUNDED), F.lit(False)),
        "unknown_status": ~F.coalesce(F.col("si_name").isin(*config.KNOWN_STATUSES), F.lit(False)),
        "no_fund": F.col("fund_id").isNull(),
    }
    reasons = rows.select("roster_row_id", F.explode(F.array(
        *[F.when(c, F.lit(r)) for r, c in flags.items()])).alias("reason")) \
        .filter(F.col("reason").isNotNull())
    repeated_jobs = rows.filter(F.col("job_number").isNotNull()).groupBy("job_number", "fy") \
        .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("job_number", "fy")
    job_rows = rows.join(repeated_jobs, ["job_number", "fy"]) \
        .select("roster_row_id", F.lit("job_repeated").alias("reason"))
    return conform(reasons.unionByName(job_rows), "roster_row_id bigint, reason string")


def approx_distinct_jobs(roster: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct job numbers per agency (HyperLogLog++, mergeable partial states)."""
    out = roster.filter(F.col("job_number").isNotNull() & F.col("agency_id").isNotNull()) \
        .groupBy("agency_id").agg(F.approx_count_distinct("job_number", relative_sd).alias("approx_jobs"))
    return conform(out, "agency_id bigint, approx_jobs double")


def approx_salary_quantiles(roster: DataFrame, fiscal_year: int = 2024,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile salary per class title in one year.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; with this accuracy the rank error is 1/10,000.
    """
    rows = distinct_rows(roster, "roster_positions", ["fy", "class_title", "annual_salary"],
                         F.col("fy") == fiscal_year)
    q = F.percentile_approx(F.col("annual_salary").cast("double"), [0.5, 0.9], accuracy)
    out = rows.groupBy("class_title").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")) \
        .select("class_title", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    return conform(out, "class_title string, rows bigint, p50 double, p90 double")


# ---------------------------------------------------------------- jobs

def _roster(spark, data_dir):
    return read_table(spark, data_dir, "roster_positions")


def salary_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_cost(_roster(spark, data_dir))


def headcount_change_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return headcount_change(_roster(spark, data_dir), FiscalCalendar(planning_year))


def position_turnover_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return position_turnover(_roster(spark, data_dir), FiscalCalendar(planning_year))


def job_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_history(_roster(spark, data_dir))


def unfunded_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unfunded_positions(_roster(spark, data_dir))


def position_cost_vs_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_cost_vs_budget(_roster(spark, data_dir), read_table(spark, data_dir, "spend_lines"))


def roster_validation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate roster rows and write the quarantined (row, reason) pairs to their own table."""
    path = f"{out_dir or work_dir(spark, 'roster_validation')}/roster_quarantine"
    roster_validation(_roster(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_jobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_jobs(_roster(spark, data_dir))


def approx_salary_quantiles_job(spark: SparkSession, data_dir: str, fiscal_year: int = 2024) -> DataFrame:
    return approx_salary_quantiles(_roster(spark, data_dir), fiscal_year)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROWS = "(SELECT DISTINCT * FROM roster_positions)"
_FUNDED = ("job_number IS NOT NULL AND si_name IS NOT NULL AND si_name <> 'PPT (Perm PT)' "
           "AND funding = 'Funded'")
_CYCLE = ("job_number IS NOT NULL AND si_name IS NOT NULL AND si_name <> 'PPT (Perm PT)' "
          "AND ((fy = 2023 AND funding = 'Funded') OR fy = 2024)")

SALARY_COST_SQL = f"""
SELECT fy, program_id, CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       COUNT(*) AS positions, SUM(annual_salary) AS salary_total,
       CAST(SUM(annual_salary) AS DOUBLE) / COUNT(*) AS salary_avg
FROM {_ROWS} WHERE {_FUNDED} GROUP BY 1, 2, 3
"""

HEADCOUNT_CHANGE_SQL = f"""
SELECT program_id, COUNT(*) FILTER (WHERE fy = 2023) AS positions_projection,
       COUNT(*) FILTER (WHERE fy = 2024) AS positions_planning,
       COUNT(*) FILTER (WHERE fy = 2024) - COUNT(*) FILTER (WHERE fy = 2023) AS change
FROM {_ROWS} WHERE {_CYCLE} GROUP BY 1
"""

POSITION_TURNOVER_SQL = f"""
WITH p AS (SELECT DISTINCT program_id, job_number FROM {_ROWS} WHERE {_CYCLE} AND fy = 2023),
n AS (SELECT DISTINCT program_id, job_number FROM {_ROWS} WHERE {_CYCLE} AND fy = 2024),
progs AS (SELECT program_id FROM p UNION SELECT program_id FROM n)
SELECT program_id,
       (SELECT COUNT(*) FROM p WHERE p.program_id = progs.program_id) AS jobs_projection,
       (SELECT COUNT(*) FROM n WHERE n.program_id = progs.program_id) AS jobs_planning,
       (SELECT COUNT(*) FROM n WHERE n.program_id = progs.program_id AND NOT EXISTS
          (SELECT 1 FROM p WHERE p.program_id = n.program_id AND p.job_number = n.job_number)) AS added,
       (SELECT COUNT(*) FROM p WHERE p.program_id = progs.program_id AND NOT EXISTS
          (SELECT 1 FROM n WHERE n.program_id = p.program_id AND n.job_number = p.job_number)) AS removed
FROM progs
"""

JOB_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM {_ROWS} WHERE job_number IS NOT NULL),
g AS (SELECT job_number, MIN(fy) AS first_fy, MAX(fy) AS last_fy, COUNT(DISTINCT fy) AS years,
             COUNT(DISTINCT program_id) AS programs FROM r GROUP BY 1)
SELECT g.job_number, first_fy, last_fy, years, programs,
       (SELECT MIN(program_id) FROM r WHERE r.job_number = g.job_number AND r.fy = g.last_fy)
         AS last_program_id,
       programs > 1 AS moved
FROM g
"""

UNFUNDED_POSITIONS_SQL = f"""
SELECT fy, program_id, COUNT(*) AS positions, COUNT(*) FILTER (WHERE funding = 'Unfunded') AS unfunded,
       COUNT(*) FILTER (WHERE funding IS NULL OR funding NOT IN ('Funded', 'Unfunded')) AS unclear
FROM {_ROWS} WHERE job_number IS NOT NULL GROUP BY 1, 2
"""

POSITION_COST_VS_BUDGET_SQL = f"""
WITH c AS (SELECT program_id, fy, SUM(annual_salary) AS salary_cost FROM {_ROWS}
           WHERE {_FUNDED} GROUP BY 1, 2),
b AS (SELECT program_id, fy, COALESCE(SUM(amount), 0) AS salaries_budget
      FROM (SELECT DISTINCT * FROM spend_lines) WHERE ledger = 'Adopted' AND object_name = 'Salaries'
      GROUP BY 1, 2)
SELECT COALESCE(c.program_id, b.program_id) AS program_id, COALESCE(c.fy, b.fy) AS fy,
       COALESCE(salary_cost, 0) AS salary_cost, COALESCE(salaries_budget, 0) AS salaries_budget,
       COALESCE(salaries_budget, 0) - COALESCE(salary_cost, 0) AS gap
FROM c FULL OUTER JOIN b ON c.program_id = b.program_id AND c.fy = b.fy
"""

ROSTER_VALIDATION_SQL = f"""
WITH c AS (SELECT roster_row_id, COUNT(*) AS n FROM roster_positions GROUP BY 1),
r AS (SELECT * FROM {_ROWS})
SELECT roster_row_id, 'repeated_row' AS reason FROM c WHERE n > 1
UNION SELECT roster_row_id, 'no_job_number' FROM r WHERE job_number IS NULL
UNION SELECT roster_row_id, 'funding_unclear' FROM r
  WHERE funding IS NULL OR funding NOT IN ('Funded', 'Unfunded')
UNION SELECT roster_row_id, 'unknown_status' FROM r
  WHERE si_name IS NULL OR si_name NOT IN ('Full Time', 'PPT (Perm PT)', 'Contractual', 'Part Time')
UNION SELECT roster_row_id, 'no_fund' FROM r WHERE fund_id IS NULL
UNION SELECT r.roster_row_id, 'job_repeated' FROM r JOIN (
  SELECT job_number, fy FROM r WHERE job_number IS NOT NULL GROUP BY 1, 2
  HAVING COUNT(DISTINCT roster_row_id) > 1) j ON r.job_number = j.job_number AND r.fy = j.fy
"""
