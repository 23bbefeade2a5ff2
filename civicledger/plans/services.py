"""Service report: per catalog service, dollars and positions of a budget cycle by fund
class, with totals, published as a table and as HTML fragments for the service pages.

Three programs are reported in lettered sub-services chosen by activity name
(see ``config.SUBSERVICE_RULES``). Dollars and positions are each reduced to
one row per (service, fund class) before any join, so the joins pair a few
thousand rows regardless of how many ledger lines or roster rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import config
from civicledger.config import FiscalCalendar
from civicledger.functions.columns import format_amount, fund_class, fund_class_by_name, service_id
from civicledger.operators.rows import filter_all_positive, filter_any_nonzero
from civicledger.plans.budget import STAGES, stage_amount, stage_lines
from civicledger.plans.measures import api_quarantine, service_catalog
from civicledger.session import work_dir
from civicledger.sources.csv_text import write_csv_file
from civicledger.sources.tables import conform, distinct_rows, read_table

SERVICE_DOLLARS_COLUMNS = (
    "agency_id bigint, agency_name string, service_id string, program_name string, "
    "fund_class string, actual decimal(28,2), budget decimal(28,2), cls decimal(28,2)")
SERVICE_POSITIONS_COLUMNS = (
    "service_id string, fund_class string, agency_name string, service_name string, "
    "prior_positions bigint, projection_positions bigint, planning_positions bigint")
SERVICE_BUDGET_COLUMNS = (
    "id string, title string, service_id string, fund string, agency_name string, actual string, "
    "budget string, cls string, actual_positions string, budget_positions string, cls_positions string")
#: Columns that tell service pages apart, and the headers under which pages are uploaded.
PAGE_KEYS = ["id", "title", "service_id"]
PAGE_HEADERS = ["id", "title", "Service ID", "HTML"]
AMOUNTS = ("actual", "budget", "cls")
COUNTS = (("actual_positions", "prior_positions"), ("budget_positions", "projection_positions"),
          ("cls_positions", "planning_positions"))


def subservice_recode(spend: DataFrame) -> DataFrame:
    """The reported service ID of every (program, activity) in the ledger."""
    pairs = spend.select("program_id", "activity_name").distinct()
    return conform(pairs.withColumn("service_id", service_id()),
                   "program_id bigint, activity_name string, service_id string")


def service_dollars(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Actual, adopted and CLS dollars per agency, reported service, program name and fund class."""
    lines = stage_lines(spend, cal, ["agency_id", "agency_name", "program_id", "program_name",
                                     "activity_name", "fund_id"])
    out = lines.withColumn("service_id", service_id()).withColumn("fund_class", fund_class()) \
        .groupBy("agency_id", "agency_name", "service_id", "program_name", "fund_class") \
        .agg(*[stage_amount(s).alias(s) for s, _, _ in STAGES])
    return conform(out, SERVICE_DOLLARS_COLUMNS)


DOLLARS_BY_ACTIVITY_COLUMNS = (
    "agency_id bigint, agency_name string, program_id bigint, program_name string, "
    "activity_name string, service_id string, fund_class string, actual decimal(28,2), "
    "budget decimal(28,2), cls decimal(28,2)")


def dollars_by_activity(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Actual, adopted and CLS dollars per program activity and fund class, with the
    service ID the activity is reported under.

    This is the activity-level table the service report starts from: summing it
    per (agency, service, program name, fund class) gives ``service_dollars``.
    A NULL activity name is a group of its own and keeps the plain program ID.
    """
    keys = ["agency_id", "agency_name", "program_id", "program_name", "activity_name"]
    lines = stage_lines(spend, cal, keys + ["fund_id"])
    out = lines.withColumn("fund_class", fund_class()) \
        .groupBy(*keys, "fund_class").agg(*[stage_amount(s).alias(s) for s, _, _ in STAGES]) \
        .withColumn("service_id", service_id())
    return conform(out, DOLLARS_BY_ACTIVITY_COLUMNS)


def active_service_funds(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Service dollar rows with any non-zero amount."""
    return filter_any_nonzero(service_dollars(spend, cal), AMOUNTS)


def fully_funded_services(spend: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Service dollar rows whose three amounts are all positive."""
    return filter_all_positive(service_dollars(spend, cal), AMOUNTS)


def service_positions(roster: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Positions per service and fund class for the three stages, anchored on planning.

    Counts per (service, fund name) keep only pairs that have planning rows;
    fund names then collapse into fund classes and the counts are re-summed, so
    no join can repeat a count.
    """
    rows = distinct_rows(roster, "roster_positions",
                         ["fy", "program_id", "activity_name", "fund_name", "agency_name", "program_name"],
                         F.col("fy").isin(*cal.years))
    planning = F.col("fy") == cal.planning_year
    per_fund = rows.withColumn("service_id", service_id()).groupBy("service_id", "fund_name").agg(
        F.count(F.when(F.col("fy") == cal.prior_year, 1)).alias("prior_positions"),
        F.count(F.when(F.col("fy") == cal.projection_year, 1)).alias("projection_positions"),
        F.count(F.when(planning, 1)).alias("planning_positions"),
        F.min(F.when(planning, F.col("agency_name"))).alias("agency_name"),
        F.min(F.when(planning, F.col("program_name"))).alias("service_name")) \
        .filter(F.col("planning_positions") > 0)
    out = per_fund.withColumn("fund_class", fund_class_by_name()).groupBy("service_id", "fund_class").agg(
        F.min("agency_name").alias("agency_name"), F.min("service_name").alias("service_name"),
        *[F.sum(c).alias(c) for c in ("prior_positions", "projection_positions", "planning_positions")])
    return conform(out, SERVICE_POSITIONS_COLUMNS)


def _class_value(cls: str, c: str) -> Column:
    return F.max(F.when(F.col("fund_class") == cls, F.col(c)))


def service_budget(spend: DataFrame, roster: DataFrame, responses: DataFrame,
                   cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Three rows per catalog service with dollars: General Fund, Other Funds and Total."""
    return service_budget_from(service_dollars(spend, cal), service_positions(roster, cal),
                               service_catalog(responses))


def service_budget_from(service_dollar_rows: DataFrame, service_position_rows: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """The service budget from ``service_dollars``, ``service_positions`` and
    ``service_catalog`` rows.

    Dollars are summed per (service, class) and positions attached to the
    classes that have dollars; one conditional aggregation spreads both classes
    onto one row per service, the inner join with the catalog keeps matched
    entries, and a generator emits the three output rows. Amounts are rounded
    half to even only after the total is summed.
    """
    dollars = service_dollar_rows.groupBy("service_id", "fund_class").agg(
        *[F.sum(a).alias(a) for a in AMOUNTS], F.min("agency_name").alias("agency_name"))
    positions = service_position_rows.select(
        "service_id", "fund_class", *[src for _, src in COUNTS])
    classes = dollars.join(positions, ["service_id", "fund_class"], "left")
    cols = list(AMOUNTS) + [src for _, src in COUNTS] + ["agency_name"]
    suffix = {config.GENERAL_FUND: "gf", config.OTHER_FUNDS: "of"}
    wide = classes.groupBy("service_id").agg(
        *[_class_value(cls, c).alias(f"{c}_{s}") for cls, s in suffix.items() for c in cols],
        *[F.max(F.col("fund_class") == cls).alias(f"has_{s}") for cls, s in suffix.items()])
    entries = catalog.join(wide, "service_id")

    def amount(c: str, s: str) -> Column:
        return F.coalesce(F.col(f"{c}_{s}"), F.lit(0))

    def row(label: str, s: str | None) -> Column:
        fields = [F.lit(label).alias("fund"),
                  (F.col(f"agency_name_{s}") if s else F.lit(None).cast("string")).alias("agency_name")]
        for c in AMOUNTS:
            v = amount(c, s) if s else amount(c, "gf") + amount(c, "of")
            fields.append(format_amount(v).alias(c))
        for out_name, src in COUNTS:
            v = amount(src, s) if s else amount(src, "gf") + amount(src, "of")
            fields.append(F.format_number(v, 0).alias(out_name))
        return F.struct(*fields)

    rows = F.array(row(config.GENERAL_FUND, "gf"), row(config.OTHER_FUNDS, "of"), row("Total", None))
    out = entries.select("id", "title", "service_id", F.inline(rows))
    return conform(out, SERVICE_BUDGET_COLUMNS)


def service_html(budget: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """One HTML fragment per catalog entry from its three service-budget rows.

    A lead sentence names the service; then each budget stage is a captioned table
    with a row per fund class and a last row for all funds, showing dollars and
    staffed jobs. Titles are escaped.
    """
    money, jobs = list(AMOUNTS), [o for o, _ in COUNTS]
    stages = {"spent": cal.prior_year, "approved": cal.projection_year, "proposed": cal.planning_year}
    funds = {config.GENERAL_FUND: "general", config.OTHER_FUNDS: "other", "Total": "all"}
    cells = budget.groupBy("id", "title", "service_id").agg(*[
        F.coalesce(F.max(F.when(F.col("fund") == fund, F.col(c))), F.lit("0")).alias(f"{c}_{short}")
        for c in money + jobs for fund, short in funds.items()])
    name = F.col("title")
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        name = F.replace(name, F.lit(plain), F.lit(escaped))
    tables = []
    for (stage, year), dollars, staff in zip(stages.items(), money, jobs):
        body = "".join(f'<tr class="{short}"><th scope="row">{short.capitalize()} funds</th><td>%s</td><td>%s</td></tr>'
                       for short in funds.values())
        tables.append(F.format_string(
            f'<table class="budget-{stage}"><caption>{stage.capitalize()}, FY{year}</caption>'
            f'<thead><tr><th></th><th>Dollars</th><th>Jobs</th></tr></thead><tbody>{body}</tbody></table>',
            *[F.col(f"{c}_{short}") for short in funds.values() for c in (dollars, staff)]))
    lead = F.concat(F.lit("<p>What "), F.coalesce(name, F.lit("this service")), F.lit(" costs, and who works for it:</p>"))
    html = F.concat(F.lit("<section>"), lead, *tables, F.lit("</section>"))
    return conform(cells.select("id", "title", "service_id", html.alias("html")),
                   "id string, title string, service_id string, html string")


# ---------------------------------------------------------------- jobs

def _tables(spark, data_dir):
    return (read_table(spark, data_dir, "spend_lines"), read_table(spark, data_dir, "roster_positions"),
            read_table(spark, data_dir, "api_responses"))


def subservice_recode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subservice_recode(read_table(spark, data_dir, "spend_lines"))


def service_dollars_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                        out_dir: str | None = None) -> DataFrame:
    """Compute and write the service dollars table; return what was written."""
    path = f"{out_dir or work_dir(spark, 'service_dollars')}/service_dollars"
    service_dollars(read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year)) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dollars_by_activity_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return dollars_by_activity(read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))


def active_service_funds_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return active_service_funds(read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))


def fully_funded_services_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return fully_funded_services(read_table(spark, data_dir, "spend_lines"), FiscalCalendar(planning_year))


def service_positions_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                          out_dir: str | None = None) -> DataFrame:
    """Compute the staged position counts and write them as the numbers-check table."""
    path = f"{out_dir or work_dir(spark, 'service_positions')}/numbers_check"
    service_positions(read_table(spark, data_dir, "roster_positions"), FiscalCalendar(planning_year)) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def service_budget_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    spend, roster, responses = _tables(spark, data_dir)
    return service_budget(spend, roster, responses, FiscalCalendar(planning_year))


def service_html_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    cal = FiscalCalendar(planning_year)
    spend, roster, responses = _tables(spark, data_dir)
    return service_html(service_budget(spend, roster, responses, cal), cal)


def service_budget_report_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                              out_dir: str | None = None) -> DataFrame:
    """The whole service report job.

    Writes the service dollars table, the staged position counts (numbers
    check), the service budget table, the HTML fragments as one CSV file for
    the performance site, and the quarantined API fetches; returns the service
    budget table as written. Each table is built from the written copies of
    the ones before it, so the ledger and the roster are each aggregated once
    and the joins run once.
    """
    cal = FiscalCalendar(planning_year)
    out_dir = out_dir or work_dir(spark, "service_report")
    spend, roster, responses = _tables(spark, data_dir)
    service_dollars(spend, cal).write.mode("overwrite").parquet(f"{out_dir}/service_dollars")
    service_positions(roster, cal).write.mode("overwrite").parquet(f"{out_dir}/numbers_check")
    api_quarantine(responses).write.mode("overwrite").parquet(f"{out_dir}/api_quarantine")
    service_budget_from(spark.read.parquet(f"{out_dir}/service_dollars"),
                        spark.read.parquet(f"{out_dir}/numbers_check"),
                        service_catalog(responses)) \
        .write.mode("overwrite").parquet(f"{out_dir}/service_budget")
    budget = spark.read.parquet(f"{out_dir}/service_budget")
    write_csv_file(service_html(budget, cal), f"{out_dir}/service_html_csv", PAGE_HEADERS, order=PAGE_KEYS)
    return budget


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECODE = """CASE
    WHEN program_id = 385 AND contains(activity_name, 'Pre and Postnatal') THEN '385a'
    WHEN program_id = 385 AND contains(activity_name, 'Legal Aid') THEN '385b'
    WHEN program_id = 493 AND contains(activity_name, 'Baltimore Museum') THEN '493a'
    WHEN program_id = 493 AND contains(activity_name, 'Walters Art') THEN '493b'
    WHEN program_id = 493 AND contains(activity_name, 'Baltimore Symphony') THEN '493c'
    WHEN program_id = 493 AND contains(activity_name, 'Maryland Zoo') THEN '493d'
    WHEN program_id = 590 AND contains(activity_name, 'Baltimore Public Markets') THEN '590a'
    WHEN program_id = 590 AND contains(activity_name, 'Lexington Market') THEN '590b'
    WHEN program_id = 590 AND contains(activity_name, 'Baltimore Heritage Area') THEN '590c'
    ELSE CAST(program_id AS VARCHAR) END"""

SUBSERVICE_RECODE_SQL = f"""
SELECT program_id, activity_name, {_RECODE} AS service_id
FROM (SELECT DISTINCT program_id, activity_name FROM spend_lines)
"""

SERVICE_DOLLARS_SQL = f"""
SELECT agency_id, agency_name, {_RECODE} AS service_id, program_name,
       CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       COALESCE(SUM(CASE WHEN ledger = 'Actual' THEN amount END), 0) AS actual,
       COALESCE(SUM(CASE WHEN ledger = 'Adopted' THEN amount END), 0) AS budget,
       COALESCE(SUM(CASE WHEN ledger = 'CLS' THEN amount END), 0) AS cls
FROM (SELECT DISTINCT * FROM spend_lines)
WHERE (ledger = 'Actual' AND fy = 2022) OR (ledger = 'Adopted' AND fy = 2023) OR (ledger = 'CLS' AND fy = 2024)
GROUP BY 1, 2, 3, 4, 5
"""

DOLLARS_BY_ACTIVITY_SQL = f"""
SELECT agency_id, agency_name, program_id, program_name, activity_name, {_RECODE} AS service_id,
       CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       COALESCE(SUM(CASE WHEN ledger = 'Actual' THEN amount END), 0) AS actual,
       COALESCE(SUM(CASE WHEN ledger = 'Adopted' THEN amount END), 0) AS budget,
       COALESCE(SUM(CASE WHEN ledger = 'CLS' THEN amount END), 0) AS cls
FROM (SELECT DISTINCT * FROM spend_lines)
WHERE (ledger = 'Actual' AND fy = 2022) OR (ledger = 'Adopted' AND fy = 2023) OR (ledger = 'CLS' AND fy = 2024)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

ACTIVE_SERVICE_FUNDS_SQL = f"""
SELECT * FROM ({SERVICE_DOLLARS_SQL}) WHERE actual <> 0 OR budget <> 0 OR cls <> 0
"""

FULLY_FUNDED_SERVICES_SQL = f"""
SELECT * FROM ({SERVICE_DOLLARS_SQL}) WHERE actual > 0 AND budget > 0 AND cls > 0
"""

SERVICE_POSITIONS_SQL = f"""
WITH r AS (SELECT *, {_RECODE} AS service_id FROM (SELECT DISTINCT * FROM roster_positions)
           WHERE fy IN (2022, 2023, 2024)),
pl AS (SELECT service_id, fund_name, COUNT(*) AS planning_positions,
              MIN(agency_name) AS agency_name, MIN(program_name) AS service_name
       FROM r WHERE fy = 2024 GROUP BY 1, 2),
pr AS (SELECT service_id, fund_name, COUNT(*) AS n FROM r WHERE fy = 2022 GROUP BY 1, 2),
pj AS (SELECT service_id, fund_name, COUNT(*) AS n FROM r WHERE fy = 2023 GROUP BY 1, 2),
j AS (SELECT pl.*, COALESCE(pr.n, 0) AS prior_positions, COALESCE(pj.n, 0) AS projection_positions
      FROM pl
      LEFT JOIN pr ON pr.service_id = pl.service_id AND pr.fund_name IS NOT DISTINCT FROM pl.fund_name
      LEFT JOIN pj ON pj.service_id = pl.service_id AND pj.fund_name IS NOT DISTINCT FROM pl.fund_name)
SELECT service_id, CASE WHEN fund_name = 'General' THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       MIN(agency_name) AS agency_name, MIN(service_name) AS service_name,
       SUM(prior_positions) AS prior_positions, SUM(projection_positions) AS projection_positions,
       SUM(planning_positions) AS planning_positions
FROM j GROUP BY 1, 2
"""

_CATALOG_SQL = """
SELECT id, title, regexp_extract(title, 'Service ([0-9]{3}[a-z]?):', 1) AS service_id
FROM (
  SELECT unnest(from_json(body, '[{"id":"VARCHAR","title":"VARCHAR"}]'), recursive := true)
  FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, parent_id, page
                                     ORDER BY fetched_at DESC, response_id DESC) AS rk
        FROM api_responses
        WHERE endpoint = 'catalog' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')
  WHERE rk = 1)
WHERE regexp_matches(title, 'Service [0-9]{3}[a-z]?:') AND NOT regexp_matches(title, 'Copy|MOSS')
"""

_F = "format('{{:,}}', CAST(round_even({x}, 0) AS HUGEINT))"

SERVICE_BUDGET_SQL = f"""
WITH dc AS (SELECT service_id, fund_class, SUM(actual) AS a, SUM(budget) AS b, SUM(cls) AS c,
                   MIN(agency_name) AS agency_name
            FROM ({SERVICE_DOLLARS_SQL}) GROUP BY 1, 2),
p AS ({SERVICE_POSITIONS_SQL}),
cat AS ({_CATALOG_SQL}),
m AS (SELECT * FROM cat WHERE service_id IN (SELECT service_id FROM dc)),
f AS (SELECT * FROM (VALUES ('General Fund'), ('Other Funds')) t(fund)),
r AS (
  SELECT m.id, m.title, m.service_id, f.fund, dc.agency_name,
         COALESCE(dc.a, 0) AS a, COALESCE(dc.b, 0) AS b, COALESCE(dc.c, 0) AS c,
         CASE WHEN dc.service_id IS NULL THEN 0 ELSE COALESCE(p.prior_positions, 0) END AS pa,
         CASE WHEN dc.service_id IS NULL THEN 0 ELSE COALESCE(p.projection_positions, 0) END AS pb,
         CASE WHEN dc.service_id IS NULL THEN 0 ELSE COALESCE(p.planning_positions, 0) END AS pc
  FROM m CROSS JOIN f
  LEFT JOIN dc ON dc.service_id = m.service_id AND dc.fund_class = f.fund
  LEFT JOIN p ON p.service_id = m.service_id AND p.fund_class = f.fund),
t AS (SELECT id, title, service_id, 'Total' AS fund, CAST(NULL AS VARCHAR) AS agency_name,
             SUM(a) AS a, SUM(b) AS b, SUM(c) AS c, SUM(pa) AS pa, SUM(pb) AS pb, SUM(pc) AS pc
      FROM r GROUP BY 1, 2, 3)
SELECT id, title, service_id, fund, agency_name,
       {_F.format(x="a")} AS actual, {_F.format(x="b")} AS budget, {_F.format(x="c")} AS cls,
       format('{{:,}}', pa) AS actual_positions, format('{{:,}}', pb) AS budget_positions,
       format('{{:,}}', pc) AS cls_positions
FROM (SELECT * FROM r UNION ALL SELECT * FROM t)
"""
