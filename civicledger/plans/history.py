"""Programs over time: spending through the fiscal year and its likely end, names and agencies over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger import config
from civicledger.functions.columns import count_when, safe_ratio, sum_when
from civicledger.sources.tables import conform, distinct_rows, read_table


def month_end(fy: Column, month: int) -> Column:
    """The first instant after a month of fiscal year ``fy``, UTC; month 1 is July."""
    years, next_month = divmod(month + 6, 12)
    return F.make_timestamp(fy - 1 + years, F.lit(next_month + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def year_to_date_spending(spend: DataFrame) -> DataFrame:
    """Spending up to the end of each month of the fiscal year against the adopted budget.

    Twelve rows per program and fiscal year, July to June. Lines posted before the year
    began count from its first month, lines posted after its close in none. All months
    are summed in one aggregation, then spread into rows.
    """
    lines = distinct_rows(spend, "spend_lines", ["program_id", "fy", "ledger", "amount", "posted_at"],
                          F.col("ledger").isin(config.LEDGER_ACTUAL, config.LEDGER_ADOPTED))

    def posted_by(month: int):
        return (F.col("ledger") == config.LEDGER_ACTUAL) & (F.col("posted_at") < month_end(F.col("fy"), month))

    sums = lines.groupBy("program_id", "fy").agg(
        sum_when(F.col("ledger") == config.LEDGER_ADOPTED, "amount").alias("adopted"),
        F.array(*[sum_when(posted_by(m), "amount") for m in range(1, 13)]).alias("months"))
    out = (sums.select("program_id", "fy", "adopted", F.posexplode("months").alias("month", "ytd_actual"))
           .withColumn("month", F.col("month") + 1)
           .withColumn("ytd_share", F.when(F.col("adopted") != 0, F.col("ytd_actual").cast("double")
                                           / F.col("adopted").cast("double"))))
    return conform(out, "program_id bigint, fy int, month int, ytd_actual decimal(28,2), "
                        "adopted decimal(28,2), ytd_share double")


def year_end_projection(spend: DataFrame, year: int = 2025, month: int = 6) -> DataFrame:
    """Each program's likely spending by the end of fiscal year ``year``, as seen after ``month``.

    Of the three years before, the share that was posted by the same month's end tells how
    much of a year is usually spent by then; this year's spending so far is scaled up by
    it. Only lines posted by then are known. One aggregation gives all sums.
    """
    known = F.col("posted_at") < month_end(F.lit(year), month)
    lines = distinct_rows(spend, "spend_lines", ["program_id", "fy", "ledger", "amount", "posted_at"],
                          F.col("fy").between(year - 3, year) & known
                          & F.col("ledger").isin(config.LEDGER_ACTUAL, config.LEDGER_ADOPTED))
    actual, now = F.col("ledger") == config.LEDGER_ACTUAL, F.col("fy") == year
    sums = lines.groupBy("program_id").agg(
        count_when(now).alias("lines"), sum_when(now & actual, "amount").alias("ytd_actual"),
        sum_when(now & ~actual, "amount").alias("adopted"),
        sum_when(~now & actual & (F.col("posted_at") < month_end(F.col("fy"), month)), "amount").alias("early"),
        sum_when(~now & actual, "amount").alias("whole")).filter("lines > 0")
    share = sums.withColumn("usual_share", safe_ratio(F.col("early"), F.col("whole")))
    projected = share.withColumn("projected", F.when(
        F.col("usual_share") > 0, F.col("ytd_actual").cast("double") / F.col("usual_share")))
    return conform(projected.withColumn("projected_rate", safe_ratio(F.col("projected"), F.col("adopted"))),
                   "program_id bigint, ytd_actual decimal(28,2), adopted decimal(28,2), usual_share double, "
                   "projected double, projected_rate double")


def program_history(spend: DataFrame) -> DataFrame:
    """Periods of fiscal years in which a program kept its name and agency.

    The name and agency on most of a year's lines stand for the year. Years without lines
    don't end a period; a name that returns later begins a new one. Windows run over
    counted rows, a few per program and year.
    """
    pair = ["program_name", "agency_id"]
    counts = (distinct_rows(spend, "spend_lines", ["program_id", "fy", *pair])
              .groupBy("program_id", "fy", *pair).count())
    most = Window.partitionBy("program_id", "fy").orderBy(
        F.desc("count"), F.asc_nulls_last("program_name"), F.asc_nulls_last("agency_id"))
    years = counts.withColumn("place", F.row_number().over(most)).filter("place = 1")
    in_order = Window.partitionBy("program_id").orderBy("fy")
    same = F.lag(F.struct(*pair)).over(in_order).eqNullSafe(F.struct(*pair))
    periods = (years.withColumn("starts", F.when(same, 0).otherwise(1))
               .withColumn("period", F.sum("starts").over(in_order))
               .groupBy("program_id", "period", *pair)
               .agg(F.min("fy").alias("first_fy"), F.max("fy").alias("last_fy")))
    latest = F.max("period").over(Window.partitionBy("program_id"))
    return conform(periods.withColumn("current", F.col("period") == latest),
                   "program_id bigint, first_fy int, last_fy int, program_name string, agency_id bigint, "
                   "current boolean")


def year_to_date_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_to_date_spending(read_table(spark, data_dir, "spend_lines"))


def program_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_history(read_table(spark, data_dir, "spend_lines"))


def year_end_projection_job(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    return year_end_projection(read_table(spark, data_dir, "spend_lines"), year, month)


# DuckDB statements of the same results, compared with the jobs in the tests.
YEAR_TO_DATE_SPENDING_SQL = """
WITH l AS (SELECT DISTINCT line_id, program_id, fy, ledger, amount, posted_at FROM spend_lines
           WHERE ledger IN ('Actual', 'Adopted')),
p AS (SELECT program_id, fy, COALESCE(SUM(amount) FILTER (ledger = 'Adopted'), 0) AS adopted FROM l GROUP BY 1, 2),
m AS (SELECT p.*, CAST(month AS INTEGER) AS month,
             make_timestamptz(fy - 1, 7, 1, 0, 0, 0, 'UTC') + to_months(CAST(month AS INTEGER)) AS month_end
      FROM p, range(1, 13) r(month)),
s AS (SELECT m.program_id, m.fy, m.month, COALESCE(SUM(l.amount), 0) AS ytd_actual, m.adopted
      FROM m LEFT JOIN l ON l.program_id IS NOT DISTINCT FROM m.program_id AND l.fy = m.fy
        AND l.ledger = 'Actual' AND l.posted_at < m.month_end
      GROUP BY m.program_id, m.fy, m.month, m.adopted)
SELECT *, CASE WHEN adopted <> 0 THEN CAST(ytd_actual AS DOUBLE) / CAST(adopted AS DOUBLE) END AS ytd_share
FROM s
"""

PROGRAM_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT line_id, program_id, fy, program_name, agency_id FROM spend_lines),
c AS (SELECT program_id, fy, program_name, agency_id, COUNT(*) AS n FROM l GROUP BY ALL),
y AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY program_id, fy ORDER BY n DESC, program_name NULLS LAST, agency_id NULLS LAST) = 1),
-- Years of one period have the same distance between their place among all years and
-- their place among the years with the same name and agency.
g AS (SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY fy)
             - row_number() OVER (PARTITION BY program_id, program_name, agency_id ORDER BY fy) AS island FROM y)
SELECT program_id, MIN(fy) AS first_fy, MAX(fy) AS last_fy, program_name, agency_id,
       MAX(fy) = MAX(MAX(fy)) OVER (PARTITION BY program_id) AS current
FROM g GROUP BY program_id, program_name, agency_id, island
"""

YEAR_END_PROJECTION_SQL = """
WITH l AS (SELECT DISTINCT line_id, program_id, fy, ledger, amount, posted_at FROM spend_lines
           WHERE posted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ledger IN ('Actual', 'Adopted')),
n AS (SELECT program_id, COALESCE(SUM(amount) FILTER (ledger = 'Actual'), 0) AS ytd_actual,
             COALESCE(SUM(amount) FILTER (ledger = 'Adopted'), 0) AS adopted
      FROM l WHERE fy = 2025 GROUP BY 1),
u AS (SELECT program_id, SUM(amount) FILTER (posted_at < make_timestamptz(fy, 1, 1, 0, 0, 0, 'UTC')) AS early,
             SUM(amount) AS whole
      FROM l WHERE fy IN (2022, 2023, 2024) AND ledger = 'Actual' GROUP BY 1),
s AS (SELECT n.*, CASE WHEN whole <> 0 THEN CAST(COALESCE(early, 0) AS DOUBLE) / CAST(whole AS DOUBLE) END AS usual_share
      FROM n LEFT JOIN u USING (program_id)),
p AS (SELECT *, CASE WHEN usual_share > 0 THEN CAST(ytd_actual AS DOUBLE) / usual_share END AS projected FROM s)
SELECT *, CASE WHEN adopted <> 0 THEN projected / CAST(adopted AS DOUBLE) END AS projected_rate FROM p
"""
