"""Budget summary: positions and dollars per program by fund class over a budget cycle.

For a planning year Y the cycle is Y-2 actuals, Y-1 adopted budget and Y CLS
(current level of service). Positions come from the yearly rosters, dollars
from the ledger. Every job reads only the columns and rows it needs, removes
exported copies by row key, aggregates once, and only then reshapes, so the
shuffles carry partial aggregates of a few thousand programs, not ledger lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import config
from civicledger.config import FiscalCalendar
from civicledger.functions.columns import format_amount, fund_class, sum_when
from civicledger.session import work_dir
from civicledger.sinks.publish import read_bundle_table, write_bundle
from civicledger.sources.tables import conform, distinct_rows, read_table

PROGRAM_KEYS = ["agency_id", "agency_name", "program_id", "program_name"]
STAGES = (("actual", config.LEDGER_ACTUAL, 2), ("budget", config.LEDGER_ADOPTED, 1),
          ("cls", config.LEDGER_CLS, 0))
CLASS_SUFFIX = {config.GENERAL_FUND: "general_fund", config.OTHER_FUNDS: "other_funds"}


# ---------------------------------------------------------------- shared row sets

def stage_filter(cal: FiscalCalendar) -> Column:
    """Ledger lines of the cycle: Actual of Y-2, Adopted of Y-1, CLS of Y."""
    cond = None
    for _, ledger, back in STAGES:
        c = (F.col("ledger") == ledger) & (F.col("fy") == cal.planning_year - back)
        cond = c if cond is None else cond | c
    return cond


def stage_lines(spend: DataFrame, cal: FiscalCalendar, columns: list[str],
                where: Column | None = None) -> DataFrame:
    """Distinct ledger lines of the cycle's three stages, pruned to ``columns``."""
    cond = stage_filter(cal) if where is None else stage_filter(cal) & where
    return distinct_rows(spend, "spend_lines", list(dict.fromkeys(columns + ["ledger", "fy", "amount"])), cond)


def stage_amount(stage: str, cond: Column | None = None) -> Column:
    """Sum of the amounts of one stage's lines (ledger identifies the stage)."""
    ledger = {s: lg for s, lg, _ in STAGES}[stage]
    c = F.col("ledger") == ledger
    return sum_when(c if cond is None else c & cond, "amount")


def counted_filter(cal: FiscalCalendar, years: tuple[int, ...] | None = None) -> Column:
    """Countable positions: a job number, a status other than permanent part-time,
    and, before the planning year, funding exactly 'Funded'."""
    years = years or cal.years
    return (F.col("fy").isin(*years) & F.col("job_number").isNotNull()
            & F.col("si_name").isNotNull() & (F.col("si_name") != config.PERMANENT_PART_TIME)
            & ((F.col("fy") == cal.planning_year) | (F.col("funding") == config.FUNDED)))


def counted_positions(roster: DataFrame, cal: FiscalCalendar, columns: list[str],
                      years: tuple[int, ...] | None = None) -> DataFrame:
    cols = list(dict.fromkeys(columns + ["fy"]))
    return distinct_rows(roster, "roster_positions", cols + ["job_number", "si_name", "funding"],
                         counted_filter(cal, years)).select("roster_row_id", *cols)


# ---------------------------------------------------------------- dollars

EXPENDITURE_SUMMARY_COLUMNS = (
    "agency_id bigint, agency_name string, program_id bigint, program_name string, "
    "fund_class string, actual decimal(28,2), budget decimal(28,2), cls decimal(28,2)")


def expenditure_summary(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Actual (Y-2), adopted (Y-1) and CLS (Y) dollars per program and fund class.

    NULL agency IDs form their own group; names compare exactly, so a renamed
    program gives two rows.
    """
    lines = stage_lines(spend, cal, PROGRAM_KEYS + ["fund_id"])
    out = lines.withColumn("fund_class", fund_class()).groupBy(*PROGRAM_KEYS, "fund_class").agg(
        *[stage_amount(s).alias(s) for s, _, _ in STAGES])
    return conform(out, EXPENDITURE_SUMMARY_COLUMNS)


EXPENDITURE_MATRIX_COLUMNS = (
    "agency_id bigint, agency_name string, program_id bigint, program_name string, "
    "actual_general_fund decimal(28,2), actual_other_funds decimal(28,2), "
    "budget_general_fund decimal(28,2), budget_other_funds decimal(28,2), "
    "cls_general_fund decimal(28,2), cls_other_funds decimal(28,2)")


def expenditure_matrix(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """One row per program: the three amounts spread by fund class, zero-filled, sorted.

    Lines without an agency ID are dropped (never shown as agency 0).
    """
    return expenditure_matrix_from_summary(expenditure_summary(spend, cal))


def _spread_dollars(summary: DataFrame) -> DataFrame:
    """The summary's classes spread onto one row per program with an agency ID."""
    aggs = [sum_when(F.col("fund_class") == cls, s).alias(f"{s}_{suffix}")
            for s, _, _ in STAGES for cls, suffix in CLASS_SUFFIX.items()]
    out = summary.filter(F.col("agency_id").isNotNull()).groupBy(*PROGRAM_KEYS).agg(*aggs)
    return conform(out, EXPENDITURE_MATRIX_COLUMNS)


def expenditure_matrix_from_summary(summary: DataFrame) -> DataFrame:
    """The expenditure matrix from ``expenditure_summary`` rows: a conditional
    aggregation over at most two rows per program, so any number of outputs can
    share one pass over the ledger lines."""
    return _spread_dollars(summary).orderBy(*[F.asc_nulls_last(k) for k in PROGRAM_KEYS])


DOLLARS_FROM_WIDE_COLUMNS = (
    "agency_id bigint, agency_name string, service_id string, program_name string, "
    "fund_class string, actual decimal(28,2), budget decimal(28,2), cls decimal(28,2)")


def dollars_from_wide(matrix: DataFrame) -> DataFrame:
    """Rebuild per-fund-class rows from the wide expenditure matrix (two rows per program)."""
    rows = F.array(*[
        F.struct(F.lit(cls).alias("fund_class"),
                 *[F.col(f"{s}_{suffix}").alias(s) for s, _, _ in STAGES])
        for cls, suffix in CLASS_SUFFIX.items()])
    out = matrix.select(*PROGRAM_KEYS, F.inline(rows)) \
        .withColumn("service_id", F.col("program_id").cast("string"))
    return conform(out, DOLLARS_FROM_WIDE_COLUMNS)


# ---------------------------------------------------------------- positions

POSITION_COUNTS_COLUMNS = (
    "fy int, agency_id bigint, agency_name string, program_id bigint, program_name string, "
    "fund_class string, positions bigint")


def position_counts(roster: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Countable positions per fiscal year, program and fund class (rows, not jobs)."""
    rows = counted_positions(roster, cal, PROGRAM_KEYS + ["fund_id"])
    out = rows.withColumn("fund_class", fund_class()) \
        .groupBy("fy", *PROGRAM_KEYS, "fund_class").agg(F.count(F.lit(1)).alias("positions"))
    return conform(out, POSITION_COUNTS_COLUMNS)


def position_matrix_columns(cal: FiscalCalendar) -> str:
    counts = ", ".join(f"{suffix}_{y} bigint" for y in cal.years for suffix in CLASS_SUFFIX.values())
    return "agency_id bigint, agency_name string, program_id bigint, program_name string, " + counts


def position_matrix(roster: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """One row per program with a count per year and fund class, zero-filled."""
    return position_matrix_from_counts(position_counts(roster, cal), cal)


def position_matrix_from_counts(counts: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """The position matrix from ``position_counts`` rows (NULL agency kept as a key)."""
    aggs = [sum_when((F.col("fy") == y) & (F.col("fund_class") == cls), "positions").alias(f"{suffix}_{y}")
            for y in cal.years for cls, suffix in CLASS_SUFFIX.items()]
    return conform(counts.groupBy(*PROGRAM_KEYS).agg(*aggs), position_matrix_columns(cal))


# ---------------------------------------------------------------- ledger and checks

BUDGET_LEDGER_COLUMNS = (
    "type string, agency_id bigint, agency_name string, program_id bigint, "
    "program_name string, fy int, general_fund string, other_funds string")


def budget_ledger(roster: DataFrame, spend: DataFrame,
                  cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Positions and dollars stacked: one formatted row per type, program and year.

    Positions give a row for each year a program has counted positions. Dollars
    give three rows per program (Y-2 actual, Y-1 adopted, Y CLS), zero where a
    stage has no lines. Amounts are rounded half to even after summing.
    """
    return budget_ledger_from(position_counts(roster, cal), expenditure_summary(spend, cal), cal)


def budget_ledger_from(counts: DataFrame, summary: DataFrame,
                       cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """The budget ledger from ``position_counts`` and ``expenditure_summary`` rows."""
    gf = F.col("fund_class") == config.GENERAL_FUND
    pos = counts.filter(F.col("agency_id").isNotNull()).groupBy(*PROGRAM_KEYS, "fy") \
        .agg(sum_when(gf, "positions").alias("gf"), sum_when(~gf, "positions").alias("of")) \
        .select(F.lit("Positions").alias("type"), *PROGRAM_KEYS, "fy",
                F.format_number(F.col("gf"), 0).alias("general_fund"),
                F.format_number(F.col("of"), 0).alias("other_funds"))
    per_year = F.array(*[
        F.struct(F.lit(cal.planning_year - back).alias("fy"),
                 format_amount(F.col(f"{s}_general_fund")).alias("general_fund"),
                 format_amount(F.col(f"{s}_other_funds")).alias("other_funds"))
        for s, _, back in STAGES])
    dollars = _spread_dollars(summary).select(F.lit("Dollars").alias("type"), *PROGRAM_KEYS,
                                              F.inline(per_year))
    return conform(pos.unionByName(dollars), BUDGET_LEDGER_COLUMNS)


def control_totals(roster: DataFrame, spend: DataFrame,
                   cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Five checks a reviewer compares with the inputs (rows without an agency included)."""
    return control_totals_from(position_counts(roster, cal), expenditure_summary(spend, cal), cal)


def control_totals_from(counts: DataFrame, summary: DataFrame,
                        cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """The five control totals from ``position_counts`` and ``expenditure_summary`` rows."""
    y, y1, y2 = cal.planning_year, cal.projection_year, cal.prior_year
    gf = F.col("fund_class") == config.GENERAL_FUND
    pos = counts.agg(
        sum_when(gf & (F.col("fy") == y2), "positions").cast("decimal(28,2)")
        .alias(f"general_fund_positions_{y2}"),
        sum_when(gf & (F.col("fy") == y1), "positions").cast("decimal(28,2)")
        .alias(f"general_fund_positions_{y1}"),
        sum_when(F.col("fy") == y1, "positions").cast("decimal(28,2)").alias(f"all_positions_{y1}"))
    money = summary.agg(
        sum_when(gf, "budget").cast("decimal(28,2)").alias(f"general_fund_budget_{y1}"),
        sum_when(gf, "cls").cast("decimal(28,2)").alias(f"general_fund_cls_{y}"))
    rows = [pos.unpivot([], pos.columns, "check", "value"),
            money.unpivot([], money.columns, "check", "value")]
    return conform(rows[0].unionByName(rows[1]), "check string, value decimal(28,2)")


def stage_cycle_aggregates(spark: SparkSession, roster: DataFrame, spend: DataFrame,
                           cal: FiscalCalendar, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``position_counts`` and ``expenditure_summary`` once and read them back.

    Every output of the budget summary derives from these two small tables, so
    the roster and the ledger are each scanned, de-duplicated and aggregated
    once however many tables are published, and the outputs' plans start from
    files in the shared folder rather than from the raw inputs' lineage.
    """
    position_counts(roster, cal).write.mode("overwrite").parquet(f"{folder}/position_counts")
    expenditure_summary(spend, cal).write.mode("overwrite").parquet(f"{folder}/expenditure_summary")
    return (spark.read.parquet(f"{folder}/position_counts"),
            spark.read.parquet(f"{folder}/expenditure_summary"))


# ---------------------------------------------------------------- jobs

def expenditure_summary_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return expenditure_summary(read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))


def dollars_from_wide_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    cal = FiscalCalendar(planning_year)
    # The matrix's sort order does not survive the row generation, so it is not asked for.
    summary = expenditure_summary(read_table(spark, data_dir, "spend_lines"), cal)
    return dollars_from_wide(_spread_dollars(summary))


def position_counts_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return position_counts(read_table(spark, data_dir, "roster_positions"), FiscalCalendar(planning_year))


def budget_ledger_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return budget_ledger(read_table(spark, data_dir, "roster_positions"),
                         read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))


def control_totals_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return control_totals(read_table(spark, data_dir, "roster_positions"),
                          read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))


def expenditure_matrix_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                           out_dir: str | None = None) -> DataFrame:
    """Compute the expenditure matrix, publish it as a named table, return what was written."""
    out_dir = out_dir or work_dir(spark, "expenditure_matrix")
    matrix = expenditure_matrix(read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))
    write_bundle(spark, {"expenditure_matrix": matrix}, out_dir, mode="existing")
    return read_bundle_table(spark, out_dir, "expenditure_matrix") \
        .orderBy(*[F.asc_nulls_last(k) for k in PROGRAM_KEYS])


def position_matrix_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                        out_dir: str | None = None) -> DataFrame:
    """Compute the position matrix, publish it as a named table, return what was written."""
    out_dir = out_dir or work_dir(spark, "position_matrix")
    matrix = position_matrix(read_table(spark, data_dir, "roster_positions"), FiscalCalendar(planning_year))
    write_bundle(spark, {"position_matrix": matrix}, out_dir, mode="existing")
    return read_bundle_table(spark, out_dir, "position_matrix")


def budget_bundle_publish_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                              bundle_dir: str | None = None, mode: str = "new",
                              replace: bool = False) -> DataFrame:
    """Publish position matrix, expenditure matrix and budget ledger as one bundle."""
    cal = FiscalCalendar(planning_year)
    roster = read_table(spark, data_dir, "roster_positions")
    spend = read_table(spark, data_dir, "spend_lines")
    bundle_dir = bundle_dir or work_dir(spark, "budget_bundle")
    counts, summary = stage_cycle_aggregates(spark, roster, spend, cal, work_dir(spark, "budget_stage"))
    return write_bundle(spark, {
        "position_matrix": position_matrix_from_counts(counts, cal),
        "expenditure_matrix": expenditure_matrix_from_summary(summary),
        "budget_ledger": budget_ledger_from(counts, summary, cal),
    }, bundle_dir, mode=mode, replace=replace)


def budget_position_summary_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                                bundle_dir: str | None = None, replace: bool = False) -> DataFrame:
    """The whole budget summary job.

    Reads roster and ledger with declared schemas, aggregates each once, then
    publishes the position matrix, expenditure matrix, budget ledger and the
    five control totals into one bundle, and returns the published budget ledger.
    A bundle that already holds tables is refused unless ``replace`` is set
    (e.g. to publish corrected figures).
    """
    cal = FiscalCalendar(planning_year)
    roster = read_table(spark, data_dir, "roster_positions")
    spend = read_table(spark, data_dir, "spend_lines")
    bundle_dir = bundle_dir or work_dir(spark, "budget_position_summary")
    counts, summary = stage_cycle_aggregates(spark, roster, spend, cal, work_dir(spark, "budget_stage"))
    write_bundle(spark, {
        "position_matrix": position_matrix_from_counts(counts, cal),
        "expenditure_matrix": expenditure_matrix_from_summary(summary),
        "budget_ledger": budget_ledger_from(counts, summary, cal),
        "control_totals": control_totals_from(counts, summary, cal),
    }, bundle_dir, mode="new", replace=replace)
    return read_bundle_table(spark, bundle_dir, "budget_ledger")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STAGE_LINES_SQL = """
  SELECT DISTINCT * FROM spend_lines
  WHERE (ledger = 'Actual' AND fy = 2022) OR (ledger = 'Adopted' AND fy = 2023)
     OR (ledger = 'CLS' AND fy = 2024)"""

_COUNTED_SQL = """
  SELECT DISTINCT * FROM roster_positions
  WHERE fy IN (2022, 2023, 2024) AND job_number IS NOT NULL AND si_name IS NOT NULL
    AND si_name <> 'PPT (Perm PT)' AND (fy = 2024 OR funding = 'Funded')"""

EXPENDITURE_SUMMARY_SQL = f"""
WITH l AS ({_STAGE_LINES_SQL})
SELECT agency_id, agency_name, program_id, program_name,
       CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       COALESCE(SUM(CASE WHEN ledger = 'Actual' THEN amount END), 0) AS actual,
       COALESCE(SUM(CASE WHEN ledger = 'Adopted' THEN amount END), 0) AS budget,
       COALESCE(SUM(CASE WHEN ledger = 'CLS' THEN amount END), 0) AS cls
FROM l GROUP BY 1, 2, 3, 4, 5
"""

EXPENDITURE_MATRIX_SQL = f"""
WITH s AS ({EXPENDITURE_SUMMARY_SQL})
SELECT agency_id, agency_name, program_id, program_name,
       SUM(CASE WHEN fund_class = 'General Fund' THEN actual ELSE 0 END) AS actual_general_fund,
       SUM(CASE WHEN fund_class = 'Other Funds' THEN actual ELSE 0 END) AS actual_other_funds,
       SUM(CASE WHEN fund_class = 'General Fund' THEN budget ELSE 0 END) AS budget_general_fund,
       SUM(CASE WHEN fund_class = 'Other Funds' THEN budget ELSE 0 END) AS budget_other_funds,
       SUM(CASE WHEN fund_class = 'General Fund' THEN cls ELSE 0 END) AS cls_general_fund,
       SUM(CASE WHEN fund_class = 'Other Funds' THEN cls ELSE 0 END) AS cls_other_funds
FROM s WHERE agency_id IS NOT NULL GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3, 4
"""

DOLLARS_FROM_WIDE_SQL = f"""
WITH m AS ({EXPENDITURE_MATRIX_SQL})
SELECT agency_id, agency_name, CAST(program_id AS VARCHAR) AS service_id, program_name,
       'General Fund' AS fund_class, actual_general_fund AS actual,
       budget_general_fund AS budget, cls_general_fund AS cls FROM m
UNION ALL
SELECT agency_id, agency_name, CAST(program_id AS VARCHAR), program_name,
       'Other Funds', actual_other_funds, budget_other_funds, cls_other_funds FROM m
"""

POSITION_COUNTS_SQL = f"""
WITH c AS ({_COUNTED_SQL})
SELECT fy, agency_id, agency_name, program_id, program_name,
       CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       COUNT(*) AS positions
FROM c GROUP BY 1, 2, 3, 4, 5, 6
"""

POSITION_MATRIX_SQL = f"""
WITH c AS ({POSITION_COUNTS_SQL})
SELECT agency_id, agency_name, program_id, program_name,
       SUM(CASE WHEN fy = 2022 AND fund_class = 'General Fund' THEN positions ELSE 0 END) AS general_fund_2022,
       SUM(CASE WHEN fy = 2022 AND fund_class = 'Other Funds' THEN positions ELSE 0 END) AS other_funds_2022,
       SUM(CASE WHEN fy = 2023 AND fund_class = 'General Fund' THEN positions ELSE 0 END) AS general_fund_2023,
       SUM(CASE WHEN fy = 2023 AND fund_class = 'Other Funds' THEN positions ELSE 0 END) AS other_funds_2023,
       SUM(CASE WHEN fy = 2024 AND fund_class = 'General Fund' THEN positions ELSE 0 END) AS general_fund_2024,
       SUM(CASE WHEN fy = 2024 AND fund_class = 'Other Funds' THEN positions ELSE 0 END) AS other_funds_2024
FROM c GROUP BY 1, 2, 3, 4
"""

BUDGET_LEDGER_SQL = f"""
WITH c AS ({POSITION_COUNTS_SQL}),
pos AS (
  SELECT 'Positions' AS type, agency_id, agency_name, program_id, program_name, fy,
         format('{{:,}}', SUM(CASE WHEN fund_class = 'General Fund' THEN positions ELSE 0 END)) AS general_fund,
         format('{{:,}}', SUM(CASE WHEN fund_class = 'Other Funds' THEN positions ELSE 0 END)) AS other_funds
  FROM c WHERE agency_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6),
m AS ({EXPENDITURE_MATRIX_SQL}),
d AS (
  SELECT agency_id, agency_name, program_id, program_name, 2022 AS fy,
         actual_general_fund AS g, actual_other_funds AS o FROM m
  UNION ALL SELECT agency_id, agency_name, program_id, program_name, 2023,
         budget_general_fund, budget_other_funds FROM m
  UNION ALL SELECT agency_id, agency_name, program_id, program_name, 2024,
         cls_general_fund, cls_other_funds FROM m)
SELECT * FROM pos
UNION ALL
SELECT 'Dollars', agency_id, agency_name, program_id, program_name, fy,
       format('{{:,}}', CAST(round_even(g, 0) AS HUGEINT)),
       format('{{:,}}', CAST(round_even(o, 0) AS HUGEINT))
FROM d
"""

CONTROL_TOTALS_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
l AS (SELECT DISTINCT * FROM spend_lines)
SELECT 'general_fund_positions_2022' AS "check",
       CAST((SELECT COUNT(*) FROM c WHERE fy = 2022 AND fund_id = 1001) AS DECIMAL(28,2)) AS value
UNION ALL SELECT 'general_fund_positions_2023',
       CAST((SELECT COUNT(*) FROM c WHERE fy = 2023 AND fund_id = 1001) AS DECIMAL(28,2))
UNION ALL SELECT 'all_positions_2023', CAST((SELECT COUNT(*) FROM c WHERE fy = 2023) AS DECIMAL(28,2))
UNION ALL SELECT 'general_fund_budget_2023', CAST((SELECT COALESCE(SUM(amount), 0) FROM l
       WHERE ledger = 'Adopted' AND fy = 2023 AND fund_id = 1001) AS DECIMAL(28,2))
UNION ALL SELECT 'general_fund_cls_2024', CAST((SELECT COALESCE(SUM(amount), 0) FROM l
       WHERE ledger = 'CLS' AND fy = 2024 AND fund_id = 1001) AS DECIMAL(28,2))
"""

BUDGET_BUNDLE_PUBLISH_SQL = f"""
SELECT 'position_matrix' AS table_name, (SELECT COUNT(*) FROM ({POSITION_MATRIX_SQL})) AS rows
UNION ALL SELECT 'expenditure_matrix', (SELECT COUNT(*) FROM ({EXPENDITURE_MATRIX_SQL}))
UNION ALL SELECT 'budget_ledger', (SELECT COUNT(*) FROM ({BUDGET_LEDGER_SQL}))
"""
