"""Ledger analytics: budget execution, appropriations, trends, late postings and reversals.

Every job takes each ledger line once (exported copies share a ``line_id``),
filters and prunes before that de-duplication, and aggregates with Spark's
partial (map-side) aggregation, so a program holding a large share of the
lines never concentrates raw rows in one task. Joins, where needed, happen
between aggregated sides only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger import config
from civicledger.config import FiscalCalendar
from civicledger.functions.columns import (count_when, digests, fiscal_year_close, fund_class, is_late,
                                           safe_ratio, sum_or_zero, sum_when)
from civicledger.session import work_dir
from civicledger.sources.tables import conform, distinct_rows, read_table


def _actual():
    return F.col("ledger") == config.LEDGER_ACTUAL


def _adopted():
    return F.col("ledger") == config.LEDGER_ADOPTED


def _cls():
    return F.col("ledger") == config.LEDGER_CLS


def budget_vs_actual(spend: DataFrame) -> DataFrame:
    """Adopted budget against actual spending per program, fiscal year and fund class."""
    lines = distinct_rows(spend, "spend_lines", ["program_id", "fy", "ledger", "fund_id", "amount"],
                          F.col("ledger").isin(config.LEDGER_ACTUAL, config.LEDGER_ADOPTED))
    out = lines.withColumn("fund_class", fund_class()).groupBy("program_id", "fy", "fund_class") \
        .agg(sum_when(_adopted(), "amount").alias("adopted"), sum_when(_actual(), "amount").alias("actual")) \
        .withColumn("variance", F.col("actual") - F.col("adopted")) \
        .withColumn("execution_rate", safe_ratio(F.col("actual"), F.col("adopted")))
    return conform(out, "program_id bigint, fy int, fund_class string, adopted decimal(28,2), "
                        "actual decimal(28,2), variance decimal(28,2), execution_rate double")


def appropriation_vs_actual(approps: DataFrame, spend: DataFrame) -> DataFrame:
    """Appropriations against actual spending per program, fiscal year and fund.

    The two sides share their grouping keys, so instead of a full outer join of
    two aggregates the rows are stacked and aggregated once: a key present on
    either side appears, a NULL fund is its own group, a missing side sums to 0.
    """
    keys = ["program_id", "fy", "fund_id"]
    a = distinct_rows(approps, "appropriations", keys + ["appropriation"]) \
        .select(*keys, F.col("appropriation"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    s = distinct_rows(spend, "spend_lines", keys + ["ledger", "amount"], _actual()) \
        .select(*keys, F.lit(None).cast("decimal(18,2)").alias("appropriation"), F.col("amount"))
    out = a.unionByName(s).groupBy(*keys).agg(
        sum_or_zero("appropriation").alias("appropriation"), sum_or_zero("amount").alias("actual")) \
        .withColumn("unspent", F.col("appropriation") - F.col("actual"))
    return conform(out, "program_id bigint, fy int, fund_id bigint, appropriation decimal(28,2), "
                        "actual decimal(28,2), unspent decimal(28,2)")


def program_spend_trend(spend: DataFrame) -> DataFrame:
    """Actual spending per program and year with the change from the previous fiscal year.

    The window runs over the aggregated (program, year) rows, a few per program,
    never over ledger lines.
    """
    yearly = distinct_rows(spend, "spend_lines", ["program_id", "fy", "ledger", "amount"], _actual()) \
        .groupBy("program_id", "fy").agg(sum_or_zero("amount").alias("actual"))
    w = Window.partitionBy("program_id").orderBy("fy")
    prev_fy, prev = F.lag("fy").over(w), F.lag("actual").over(w)
    out = yearly.withColumn("prior_actual", F.when(prev_fy == F.col("fy") - 1, prev)) \
        .withColumn("change", F.col("actual") - F.col("prior_actual")) \
        .withColumn("pct_change", safe_ratio(F.col("change"), F.col("prior_actual")))
    return conform(out, "program_id bigint, fy int, actual decimal(28,2), prior_actual decimal(28,2), "
                        "change decimal(28,2), pct_change double")


def late_postings(spend: DataFrame) -> DataFrame:
    """Actual lines posted on or after 1 July of their fiscal year, per year and program."""
    lines = distinct_rows(spend, "spend_lines", ["fy", "program_id", "ledger", "amount", "posted_at"],
                          _actual() & is_late())
    days = F.floor((F.unix_micros("posted_at") - F.unix_micros(fiscal_year_close()))
                   / F.lit(86_400_000_000)).cast("int")
    out = lines.groupBy("fy", "program_id").agg(
        F.count(F.lit(1)).alias("late_lines"), sum_or_zero("amount").alias("late_amount"),
        F.max(days).alias("max_days_late"))
    return conform(out, "fy int, program_id bigint, late_lines bigint, late_amount decimal(28,2), "
                        "max_days_late int")


def object_spend_breakdown(spend: DataFrame) -> DataFrame:
    """Lines and dollars per fiscal year, ledger, object and subobject.

    Removing copies moves every line, so the lines carry digests of their group instead of
    its texts. The texts are joined to the sums, which are one row per group.
    """
    keys = ["fy", "ledger", "object_name", "subobject_name"]
    group = digests(*keys)
    spend = spend.withColumns(group)
    names = spend.select(*group, *keys).distinct()
    sums = distinct_rows(spend, "spend_lines", [*group, "amount"]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))
    return conform(names.join(sums, [*group]), "fy int, ledger string, object_name string, subobject_name string, "
                                               "lines bigint, amount decimal(28,2)")


def fund_mix(spend: DataFrame) -> DataFrame:
    """Share of each agency's actual spending paid from the General Fund, per year."""
    lines = distinct_rows(spend, "spend_lines", ["agency_id", "fy", "ledger", "fund_id", "amount"],
                          _actual() & F.col("agency_id").isNotNull())
    out = lines.groupBy("agency_id", "fy").agg(
        sum_when(F.col("fund_id") == config.GENERAL_FUND_ID, "amount").alias("general_fund"),
        sum_or_zero("amount").alias("total")) \
        .withColumn("general_share", safe_ratio(F.col("general_fund"), F.col("total")))
    return conform(out, "agency_id bigint, fy int, general_fund decimal(28,2), total decimal(28,2), "
                        "general_share double")


def agency_rollup(spend: DataFrame, fiscal_year: int = 2023) -> DataFrame:
    """One year's actuals by program, with agency subtotals and a grand total.

    ``grouping_id`` names the level, so a real NULL agency is never confused with a
    subtotal. A year without lines has a grand total of 0.
    """
    lines = distinct_rows(spend, "spend_lines", ["agency_id", "program_id", "ledger", "fy", "amount"],
                          _actual() & (F.col("fy") == fiscal_year))
    out = lines.rollup("agency_id", "program_id").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("lines"),
        sum_or_zero("amount").alias("actual"))
    out = out.withColumn("level", F.when(F.col("gid") == 0, "program")
                         .when(F.col("gid") == 1, "agency").otherwise("all"))
    # A rollup of no rows has no grand total; a sum without groups always has a row.
    total = out.filter("level = 'program'").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), sum_or_zero("actual").alias("actual"))
    out = out.filter("level <> 'all'").unionByName(total.withColumn("level", F.lit("all")), allowMissingColumns=True)
    return conform(out, "level string, agency_id bigint, program_id bigint, lines bigint, "
                        "actual decimal(28,2)")


def reversal_summary(spend: DataFrame) -> DataFrame:
    """Negative postings per fiscal year, ledger and program, and their share of lines."""
    keys = ["fy", "ledger", "program_id"]
    neg = F.col("amount") < 0
    out = distinct_rows(spend, "spend_lines", keys + ["amount"]).groupBy(*keys).agg(
        count_when(neg).alias("reversals"), sum_when(neg, "amount").alias("reversed_amount"),
        F.count(F.lit(1)).alias("all_lines")) \
        .filter(F.col("reversals") > 0) \
        .withColumn("reversal_share", F.col("reversals") / F.col("all_lines"))
    return conform(out, "fy int, ledger string, program_id bigint, reversals bigint, "
                        "reversed_amount decimal(28,2), reversal_share double")


def cls_change(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Adopted budget of Y-1 against CLS of Y per program and fund class."""
    where = (_adopted() & (F.col("fy") == cal.projection_year)) | (_cls() & (F.col("fy") == cal.planning_year))
    lines = distinct_rows(spend, "spend_lines", ["program_id", "ledger", "fy", "fund_id", "amount"], where)
    out = lines.withColumn("fund_class", fund_class()).groupBy("program_id", "fund_class").agg(
        sum_when(_adopted(), "amount").alias("adopted"), sum_when(_cls(), "amount").alias("cls")) \
        .withColumn("change", F.col("cls") - F.col("adopted")) \
        .withColumn("pct_change", safe_ratio(F.col("change"), F.col("adopted")))
    return conform(out, "program_id bigint, fund_class string, adopted decimal(28,2), "
                        "cls decimal(28,2), change decimal(28,2), pct_change double")


def agency_name_canonical(spend: DataFrame) -> DataFrame:
    """The most used exact spelling of each agency's name (ties: smallest by code point)."""
    per_name = distinct_rows(spend, "spend_lines", ["agency_id", "agency_name"],
                             F.col("agency_id").isNotNull()) \
        .groupBy("agency_id", "agency_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_name.groupBy("agency_id").agg(
        F.min_by("agency_name", F.struct((-F.col("n")).alias("neg"), F.col("agency_name"))).alias("agency_name"),
        F.count(F.lit(1)).alias("spellings"))
    return conform(out, "agency_id bigint, agency_name string, spellings bigint")


def name_variants(spend: DataFrame, roster: DataFrame, approps: DataFrame) -> DataFrame:
    """Agency and program IDs that carry more than one exact name across the three sources.

    Each source contributes its distinct (kind, id, name) triples; the partial
    aggregation shrinks them to the handful of names per ID before any shuffle.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return df.select(F.array(
            F.struct(F.lit("agency").alias("kind"), F.col("agency_id").alias("id"),
                     F.col("agency_name").alias("name")),
            F.struct(F.lit("program").alias("kind"), F.col("program_id").alias("id"),
                     F.col("program_name").alias("name"))).alias("p")) \
            .select(F.inline("p")).filter(F.col("id").isNotNull()).distinct()

    names = pairs(spend).unionByName(pairs(roster)).unionByName(pairs(approps)).distinct()
    out = names.groupBy("kind", "id").agg(F.sort_array(F.collect_list("name")).alias("names")) \
        .withColumn("variants", F.size("names")).filter(F.col("variants") > 1)
    return conform(out, "kind string, id bigint, variants bigint, names array<string>")


def duplicate_lines(spend: DataFrame) -> DataFrame:
    """Line IDs exported more than once, with their number of copies."""
    out = spend.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return conform(out, "line_id bigint, copies bigint")


LEDGER_RULES = ("repeated_row", "null_amount", "null_fund", "null_agency", "unknown_ledger",
                "late_posting")


def ledger_validation(spend: DataFrame) -> DataFrame:
    """One row per (line, broken rule). Copies are exact, so one grouped pass on
    ``line_id`` gives both the copy count and the row's values."""
    g = spend.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("amount").isNull()).alias("null_amount"),
        F.max(F.col("fund_id").isNull()).alias("null_fund"),
        F.max(F.col("agency_id").isNull()).alias("null_agency"),
        F.max(~F.coalesce(F.col("ledger").isin(*config.LEDGERS), F.lit(False))).alias("unknown_ledger"),
        F.max(F.coalesce(_actual() & is_late(), F.lit(False))).alias("late_posting"))
    flags = {"repeated_row": F.col("copies") > 1, **{r: F.col(r) for r in LEDGER_RULES[1:]}}
    reasons = F.array(*[F.when(c, F.lit(r)) for r, c in flags.items()])
    out = g.select("line_id", F.explode(reasons).alias("reason")).filter(F.col("reason").isNotNull())
    return conform(out, "line_id bigint, reason string")


# ---------------------------------------------------------------- jobs

def _spend(spark, data_dir):
    return read_table(spark, data_dir, "spend_lines")


def budget_vs_actual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_vs_actual(_spend(spark, data_dir))


def appropriation_vs_actual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appropriation_vs_actual(read_table(spark, data_dir, "appropriations"), _spend(spark, data_dir))


def program_spend_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_spend_trend(_spend(spark, data_dir))


def late_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_postings(_spend(spark, data_dir))


def object_spend_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_spend_breakdown(_spend(spark, data_dir))


def fund_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fund_mix(_spend(spark, data_dir))


def agency_rollup_job(spark: SparkSession, data_dir: str, fiscal_year: int = 2023) -> DataFrame:
    return agency_rollup(_spend(spark, data_dir), fiscal_year)


def reversal_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reversal_summary(_spend(spark, data_dir))


def cls_change_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return cls_change(_spend(spark, data_dir), FiscalCalendar(planning_year))


def agency_name_canonical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency_name_canonical(_spend(spark, data_dir))


def name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_variants(_spend(spark, data_dir), read_table(spark, data_dir, "roster_positions"),
                         read_table(spark, data_dir, "appropriations"))


def duplicate_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lines(_spend(spark, data_dir))


def ledger_validation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate ledger lines and write the quarantined (line, reason) rows to their own table."""
    path = f"{out_dir or work_dir(spark, 'ledger_validation')}/ledger_quarantine"
    ledger_validation(_spend(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINES = "(SELECT DISTINCT * FROM spend_lines)"
_FUND_CLASS = "CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END"

BUDGET_VS_ACTUAL_SQL = f"""
WITH s AS (
  SELECT program_id, fy, {_FUND_CLASS} AS fund_class,
         COALESCE(SUM(CASE WHEN ledger = 'Adopted' THEN amount END), 0) AS adopted,
         COALESCE(SUM(CASE WHEN ledger = 'Actual' THEN amount END), 0) AS actual
  FROM {_LINES} WHERE ledger IN ('Actual', 'Adopted') GROUP BY 1, 2, 3)
SELECT program_id, fy, fund_class, adopted, actual, actual - adopted AS variance,
       CASE WHEN adopted <> 0 THEN CAST(actual AS DOUBLE) / CAST(adopted AS DOUBLE) END AS execution_rate
FROM s
"""

APPROPRIATION_VS_ACTUAL_SQL = f"""
WITH a AS (SELECT program_id, fy, fund_id, SUM(appropriation) AS appropriation
           FROM (SELECT DISTINCT * FROM appropriations) GROUP BY 1, 2, 3),
s AS (SELECT program_id, fy, fund_id, COALESCE(SUM(amount), 0) AS actual
      FROM {_LINES} WHERE ledger = 'Actual' GROUP BY 1, 2, 3)
SELECT COALESCE(a.program_id, s.program_id) AS program_id, COALESCE(a.fy, s.fy) AS fy,
       COALESCE(a.fund_id, s.fund_id) AS fund_id,
       COALESCE(a.appropriation, 0) AS appropriation, COALESCE(s.actual, 0) AS actual,
       COALESCE(a.appropriation, 0) - COALESCE(s.actual, 0) AS unspent
FROM a FULL OUTER JOIN s ON a.program_id = s.program_id AND a.fy = s.fy
  AND a.fund_id IS NOT DISTINCT FROM s.fund_id
"""

PROGRAM_SPEND_TREND_SQL = f"""
WITH y AS (SELECT program_id, fy, COALESCE(SUM(amount), 0) AS actual
           FROM {_LINES} WHERE ledger = 'Actual' GROUP BY 1, 2)
SELECT c.program_id, c.fy, c.actual, p.actual AS prior_actual, c.actual - p.actual AS change,
       CASE WHEN p.actual <> 0 THEN CAST(c.actual - p.actual AS DOUBLE) / CAST(p.actual AS DOUBLE) END
         AS pct_change
FROM y c LEFT JOIN y p ON p.program_id = c.program_id AND p.fy = c.fy - 1
"""

LATE_POSTINGS_SQL = f"""
WITH l AS (
  SELECT *, make_timestamptz(fy, 7, 1, 0, 0, 0, 'UTC') AS closed FROM {_LINES}
  WHERE ledger = 'Actual')
SELECT fy, program_id, COUNT(*) AS late_lines, COALESCE(SUM(amount), 0) AS late_amount,
       CAST(MAX(floor((epoch_us(posted_at) - epoch_us(closed)) / 86400000000.0)) AS INTEGER)
         AS max_days_late
FROM l WHERE posted_at >= closed GROUP BY 1, 2
"""

OBJECT_SPEND_BREAKDOWN_SQL = f"""
SELECT fy, ledger, object_name, subobject_name, COUNT(*) AS lines,
       COALESCE(SUM(amount), 0) AS amount
FROM {_LINES} GROUP BY 1, 2, 3, 4
"""

FUND_MIX_SQL = f"""
WITH s AS (
  SELECT agency_id, fy, COALESCE(SUM(CASE WHEN fund_id = 1001 THEN amount END), 0) AS general_fund,
         COALESCE(SUM(amount), 0) AS total
  FROM {_LINES} WHERE ledger = 'Actual' AND agency_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN total <> 0 THEN CAST(general_fund AS DOUBLE) / CAST(total AS DOUBLE) END
         AS general_share
FROM s
"""

AGENCY_ROLLUP_SQL = f"""
WITH l AS (SELECT * FROM {_LINES} WHERE ledger = 'Actual' AND fy = 2023)
SELECT 'program' AS level, agency_id, program_id, COUNT(*) AS lines, COALESCE(SUM(amount), 0) AS actual
FROM l GROUP BY 2, 3
UNION ALL
SELECT 'agency', agency_id, NULL, COUNT(*), COALESCE(SUM(amount), 0) FROM l GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), COALESCE(SUM(amount), 0) FROM l
"""

REVERSAL_SUMMARY_SQL = f"""
SELECT fy, ledger, program_id, COUNT(*) FILTER (WHERE amount < 0) AS reversals,
       COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS reversed_amount,
       CAST(COUNT(*) FILTER (WHERE amount < 0) AS DOUBLE) / COUNT(*) AS reversal_share
FROM {_LINES} GROUP BY 1, 2, 3 HAVING COUNT(*) FILTER (WHERE amount < 0) > 0
"""

CLS_CHANGE_SQL = f"""
WITH s AS (
  SELECT program_id, {_FUND_CLASS} AS fund_class,
         COALESCE(SUM(CASE WHEN ledger = 'Adopted' THEN amount END), 0) AS adopted,
         COALESCE(SUM(CASE WHEN ledger = 'CLS' THEN amount END), 0) AS cls
  FROM {_LINES} WHERE (ledger = 'Adopted' AND fy = 2023) OR (ledger = 'CLS' AND fy = 2024)
  GROUP BY 1, 2)
SELECT *, cls - adopted AS change,
       CASE WHEN adopted <> 0 THEN CAST(cls - adopted AS DOUBLE) / CAST(adopted AS DOUBLE) END AS pct_change
FROM s
"""

AGENCY_NAME_CANONICAL_SQL = f"""
WITH n AS (SELECT agency_id, agency_name, COUNT(*) AS c FROM {_LINES}
           WHERE agency_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY agency_id ORDER BY c DESC, agency_name COLLATE "binary") AS rk,
             COUNT(*) OVER (PARTITION BY agency_id) AS spellings FROM n)
SELECT agency_id, agency_name, spellings FROM r WHERE rk = 1
"""

NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT 'agency' AS kind, agency_id AS id, agency_name AS name FROM spend_lines
  UNION SELECT 'program', program_id, program_name FROM spend_lines
  UNION SELECT 'agency', agency_id, agency_name FROM roster_positions
  UNION SELECT 'program', program_id, program_name FROM roster_positions
  UNION SELECT 'agency', agency_id, agency_name FROM appropriations
  UNION SELECT 'program', program_id, program_name FROM appropriations)
SELECT kind, id, COUNT(*) AS variants, list_sort(list(name)) AS names
FROM p WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

DUPLICATE_LINES_SQL = """
SELECT line_id, COUNT(*) AS copies FROM spend_lines GROUP BY 1 HAVING COUNT(*) > 1
"""

LEDGER_VALIDATION_SQL = f"""
WITH c AS (SELECT line_id, COUNT(*) AS n FROM spend_lines GROUP BY 1),
l AS (SELECT * FROM {_LINES})
SELECT line_id, 'repeated_row' AS reason FROM c WHERE n > 1
UNION SELECT line_id, 'null_amount' FROM l WHERE amount IS NULL
UNION SELECT line_id, 'null_fund' FROM l WHERE fund_id IS NULL
UNION SELECT line_id, 'null_agency' FROM l WHERE agency_id IS NULL
UNION SELECT line_id, 'unknown_ledger' FROM l
  WHERE ledger IS NULL OR ledger NOT IN ('Actual', 'Adopted', 'CLS')
UNION SELECT line_id, 'late_posting' FROM l
  WHERE ledger = 'Actual' AND posted_at >= make_timestamptz(fy, 7, 1, 0, 0, 0, 'UTC')
"""
