"""Jobs over all sources together: the review packet of each service, and what reaches the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import config
from civicledger.config import FiscalCalendar
from civicledger.functions.columns import count_when, fund_class_by_name, id_text, strict_mean, sum_or_zero
from civicledger.plans.budget import (EXPENDITURE_SUMMARY_SQL, POSITION_COUNTS_SQL, STAGES, position_counts,
                                      stage_amount, stage_lines)
from civicledger.plans.measures import (MEASURE_COVERAGE_SQL, MEASURE_VALUES_LONG_SQL, measure_coverage,
                                        measure_values_long, service_catalog)
from civicledger.plans.services import service_dollars, service_positions
from civicledger.plans.targets import CLEAN_TARGETS_SQL, TARGET_CHANGES_SQL, clean_targets, compare_snapshots
from civicledger.sources.tables import conform, distinct_rows, read_table

AMOUNTS = [stage for stage, _, _ in STAGES]
STAGE_POSITIONS = dict(zip(AMOUNTS, ["prior_positions", "projection_positions", "planning_positions"]))


def service_review_packet(spend: DataFrame, roster: DataFrame, responses: DataFrame, targets: DataFrame,
                          cal: FiscalCalendar = FiscalCalendar(), base_year: int = 2021,
                          old: str = "2024-01", new: str = "2024-07") -> DataFrame:
    """Money, positions, measures and changed targets of every service that any source names.

    Each source is summed per service first; then the few rows are stacked and added up,
    so a service missing from a source counts 0 there.
    """
    names = stage_lines(spend, cal, ["program_id", "program_name"]).groupBy("program_id", "program_name").agg(
        *[stage_amount(s).alias(s) for s in AMOUNTS],
        count_when(F.col("ledger") == config.LEDGER_CLS).alias("planned"))
    money = names.select(id_text("program_id").alias("service_id"), *AMOUNTS,
                         F.when(F.col("planned") > 0, F.col("program_name")).alias("service_name"))
    staff = position_counts(roster, cal).filter(F.col("fy") == cal.planning_year).select(
        id_text("program_id").alias("service_id"), "positions")
    covered = measure_coverage(responses, base_year).select("service_id", "measures", "with_actual")
    changed = (compare_snapshots(clean_targets(targets, old), clean_targets(targets, new))
               .filter(F.col("diff") | F.col("diff_fy")).select("service_id", "type", "pmid").distinct()
               .select("service_id", F.lit(1).alias("targets_changed")))
    stacked = money
    for part in (staff, covered, changed):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    out = stacked.filter("service_id IS NOT NULL").groupBy("service_id").agg(
        F.min("service_name").alias("service_name"),
        *[sum_or_zero(c).alias(c) for c in (*AMOUNTS, "positions", "measures", "with_actual", "targets_changed")])
    return conform(out, "service_id string, service_name string, actual decimal(28,2), budget decimal(28,2), "
                        "cls decimal(28,2), positions bigint, measures bigint, with_actual bigint, "
                        "targets_changed bigint")


def site_target_check(targets: DataFrame, responses: DataFrame, snapshot: str = "2024-07", year: int = 2024) -> DataFrame:
    """The exported targets of a snapshot against those that the site holds.

    Each exported measure is checked for the calendar and for the fiscal year, by the site's
    own labels for them. Several records of one label count by their mean, which is missing
    if one of them is. A missing target and 0 are the same.
    """
    periods = F.array(*[F.struct(F.lit(label).alias("period"), F.col(c).alias("exported_target"))
                        for label, c in ((f"{year}", "target_cy"), (f"FY {year}", "target_fy"))])
    exported = clean_targets(targets, snapshot).select("target_row_id", "service_id", "pmid", F.inline(periods))
    site = (measure_values_long(responses).filter(F.col("time_period").isin(f"{year}", f"FY {year}"))
            .groupBy(F.col("sc_pm_id").alias("pmid"), F.col("time_period").alias("period"))
            .agg(strict_mean("target").alias("site_target"), F.lit(True).alias("found")))
    zero = F.lit(0.0)
    same = F.coalesce("exported_target", zero) == F.coalesce("site_target", zero)
    return conform(exported.join(site, ["pmid", "period"], "left").withColumn(
        "status", F.when(F.col("found").isNull(), "not_on_site").when(same, "same").otherwise("different")),
        "target_row_id bigint, period string, service_id string, pmid string, exported_target double, "
        "site_target double, status string")


def site_target_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_target_check(read_table(spark, data_dir, "target_snapshots"), read_table(spark, data_dir, "api_responses"))


def publish_reconciliation(spend: DataFrame, roster: DataFrame, responses: DataFrame,
                           cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Dollars and positions of the budget that the published service pages show or leave out.

    Always one row per stage and fund class. A service is published if the catalog names it.
    """
    keys = ["service_id", "fund_class"]
    listed = service_catalog(responses).select("service_id").distinct().withColumn("listed", F.lit(True))
    services = (service_dollars(spend, cal).groupBy(*keys).agg(*[F.sum(s).alias(s) for s in AMOUNTS])
                .join(service_positions(roster, cal).select(*keys, *STAGE_POSITIONS.values()), keys, "left")
                .join(listed, "service_id", "left"))
    shown = services.select("fund_class", "listed", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("dollars"), F.col(p).alias("placed"))
        for s, p in STAGE_POSITIONS.items()])).alias("of")).select(
            "of.stage", "fund_class", "of.dollars", F.when(F.col("listed"), F.col("of.dollars")).alias("dollars_published"),
            F.when(F.col("listed"), F.col("of.placed")).alias("positions_published"))
    years = {cal.planning_year - back: stage for stage, _, back in STAGES}
    stage = F.coalesce(*[F.when(F.col("fy") == y, s) for y, s in years.items()])
    held = (distinct_rows(roster, "roster_positions", ["fy", "fund_name"], F.col("fy").isin(*years))
            .groupBy(stage.alias("stage"), fund_class_by_name().alias("fund_class"))
            .agg(F.count("*").alias("positions")))
    every = spend.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, AMOUNTS))).alias("stage"),
        F.lit(config.GENERAL_FUND).alias("general"), F.lit(config.OTHER_FUNDS).alias("other")).select(
            "stage", F.explode(F.array("general", "other")).alias("fund_class"))
    sums = ["dollars", "dollars_published", "positions", "positions_published"]
    out = (shown.unionByName(held, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)
           .groupBy("stage", "fund_class").agg(*[sum_or_zero(c).alias(c) for c in sums])
           .withColumn("dollars_left_out", F.col("dollars") - F.col("dollars_published"))
           .withColumn("positions_left_out", F.col("positions") - F.col("positions_published")))
    return conform(out, "stage string, fund_class string, dollars decimal(28,2), dollars_published decimal(28,2), "
                        "dollars_left_out decimal(28,2), positions bigint, positions_published bigint, "
                        "positions_left_out bigint")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("spend_lines", "roster_positions", "api_responses", *names)]


def service_review_packet_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return service_review_packet(*_tables(spark, data_dir, "target_snapshots"), FiscalCalendar(planning_year))


def publish_reconciliation_job(spark: SparkSession, data_dir: str, planning_year: int = 2024) -> DataFrame:
    return publish_reconciliation(*_tables(spark, data_dir), FiscalCalendar(planning_year))


# A DuckDB statement of the packet, compared with the job in the tests.
SERVICE_REVIEW_PACKET_SQL = f"""
WITH m AS (SELECT CAST(program_id AS VARCHAR) AS id, SUM(actual) AS actual, SUM(budget) AS budget, SUM(cls) AS cls
           FROM ({EXPENDITURE_SUMMARY_SQL}) GROUP BY 1),
n AS (SELECT CAST(program_id AS VARCHAR) AS id, MIN(program_name) AS service_name FROM spend_lines
      WHERE ledger = 'CLS' AND fy = 2024 GROUP BY 1),
p AS (SELECT CAST(program_id AS VARCHAR) AS id, SUM(positions) AS positions
      FROM ({POSITION_COUNTS_SQL}) WHERE fy = 2024 GROUP BY 1),
c AS (SELECT service_id AS id, measures, with_actual FROM ({MEASURE_COVERAGE_SQL})),
t AS (SELECT id, COUNT(*) AS changed FROM (SELECT DISTINCT service_id AS id, type, pmid
      FROM ({TARGET_CHANGES_SQL})) GROUP BY 1),
ids AS (SELECT id FROM m UNION SELECT id FROM p UNION SELECT id FROM c UNION SELECT id FROM t)
SELECT id AS service_id, service_name, COALESCE(actual, 0) AS actual, COALESCE(budget, 0) AS budget,
       COALESCE(cls, 0) AS cls, COALESCE(positions, 0) AS positions, COALESCE(measures, 0) AS measures,
       COALESCE(with_actual, 0) AS with_actual, COALESCE(changed, 0) AS targets_changed
FROM ids LEFT JOIN m USING (id) LEFT JOIN n USING (id) LEFT JOIN p USING (id) LEFT JOIN c USING (id)
LEFT JOIN t USING (id) WHERE id IS NOT NULL
"""

SITE_TARGET_CHECK_SQL = f"""
WITH c AS ({CLEAN_TARGETS_SQL}),
e AS (SELECT target_row_id, '2024' AS period, service_id, pmid, target_cy AS exported_target FROM c
      UNION ALL SELECT target_row_id, 'FY 2024', service_id, pmid, target_fy FROM c),
s AS (SELECT sc_pm_id, time_period, CASE WHEN COUNT(*) = COUNT(target) THEN AVG(target) END AS site_target
      FROM ({MEASURE_VALUES_LONG_SQL}) GROUP BY 1, 2)
SELECT e.*, site_target,
       CASE WHEN sc_pm_id IS NULL THEN 'not_on_site'
            WHEN COALESCE(exported_target, 0) = COALESCE(site_target, 0) THEN 'same' ELSE 'different' END AS status
FROM e LEFT JOIN s ON s.sc_pm_id = e.pmid AND s.time_period = e.period
"""
