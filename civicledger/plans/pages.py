"""Published service pages: the file to upload, and the pages that have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.config import FiscalCalendar
from civicledger.plans.services import (AMOUNTS, COUNTS, PAGE_HEADERS, PAGE_KEYS, SERVICE_BUDGET_SQL, service_budget,
                                        service_html)
from civicledger.session import work_dir
from civicledger.sources.csv_text import csv_records, write_csv_file
from civicledger.sources.tables import conform, read_table

PRINTED = [*AMOUNTS, *(count for count, _ in COUNTS)]


def changed_pages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pages whose printed values differ between two ``service_budget`` tables.

    Both tables are stacked and aggregated once, so keys match as they are, NULL
    included. A page that only one of them has differs in all its values.
    """
    sides = old.withColumn("newer", F.lit(False)).unionByName(new.withColumn("newer", F.lit(True)))
    differs = sum(F.when(F.max(F.when(~F.col("newer"), F.col(c))).eqNullSafe(F.max(F.when(F.col("newer"), F.col(c)))), 0)
                  .otherwise(1) for c in PRINTED)
    funds = sides.groupBy(*PAGE_KEYS, "fund").agg(
        differs.alias("differs"), F.bool_and("newer").alias("added"), F.bool_and(~F.col("newer")).alias("removed"))
    pages = funds.groupBy(*PAGE_KEYS).agg(F.sum("differs").alias("values_changed"), F.bool_and("added").alias("added"),
                                          F.bool_and("removed").alias("removed")).filter("values_changed > 0")
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").otherwise("changed")
    return conform(pages.withColumn("change", change),
                   "id string, title string, service_id string, change string, values_changed bigint")


# ---------------------------------------------------------------- jobs

def page_upload_file_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                         out_dir: str | None = None) -> DataFrame:
    """Write all service pages as one CSV file for the performance site; returns its records."""
    cal = FiscalCalendar(planning_year)
    path = f"{out_dir or work_dir(spark, 'page_upload')}/pages_csv"
    tables = [read_table(spark, data_dir, t) for t in ("spend_lines", "roster_positions", "api_responses")]
    write_csv_file(service_html(service_budget(*tables, cal), cal), path, PAGE_HEADERS, order=PAGE_KEYS)
    return csv_records(spark, path).select("record")


def changed_service_pages_job(spark: SparkSession, data_dir: str, planning_year: int = 2024, old: str = "2022-12-10",
                              new: str = "2023-03-20", out_dir: str | None = None) -> DataFrame:
    """Find the pages to send again, and write them as an upload file.

    Page figures are worked out from what the ledger and the rosters held before each of
    two dates (midnight UTC). Returns the list of changed pages; the upload file has those
    that were added or changed.
    """
    cal = FiscalCalendar(planning_year)
    out_dir = out_dir or work_dir(spark, "page_update")
    spend, roster, responses = (read_table(spark, data_dir, t) for t in ("spend_lines", "roster_positions", "api_responses"))
    for name, date in (("old", old), ("new", new)):
        before = F.lit(f"{date}T00:00:00Z").cast("timestamp")
        service_budget(spend.filter(F.col("posted_at") < before), roster.filter(F.col("loaded_at") < before), responses,
                       cal).write.mode("overwrite").parquet(f"{out_dir}/{name}_budget")
    budgets = [spark.read.parquet(f"{out_dir}/{name}_budget") for name in ("old", "new")]
    changed_pages(*budgets).write.mode("overwrite").parquet(f"{out_dir}/changed_pages")
    changes = spark.read.parquet(f"{out_dir}/changed_pages")
    to_send = changes.filter("change != 'removed'").select(F.struct(*PAGE_KEYS).alias("page"))
    pages = service_html(budgets[1], cal)
    write_csv_file(pages.join(to_send, F.struct(*PAGE_KEYS).eqNullSafe(F.col("page")), "left_semi"),
                   f"{out_dir}/pages_csv", PAGE_HEADERS, order=PAGE_KEYS)
    return changes


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _budget_before(date: str) -> str:
    """The service budget from what was posted and loaded before a date."""
    return (SERVICE_BUDGET_SQL
            .replace("FROM spend_lines", f"FROM spend_lines WHERE posted_at < TIMESTAMPTZ '{date} 00:00:00+00'")
            .replace("FROM roster_positions", f"FROM roster_positions WHERE loaded_at < TIMESTAMPTZ '{date} 00:00:00+00'"))


_PRINTED = " || ".join(f"(CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN 'x' ELSE '' END)" for c in PRINTED)
CHANGED_SERVICE_PAGES_SQL = f"""
WITH o AS ({_budget_before("2022-12-10")}), n AS ({_budget_before("2023-03-20")}),
d AS (SELECT COALESCE(o.id, n.id) AS id, COALESCE(o.title, n.title) AS title,
             COALESCE(o.service_id, n.service_id) AS service_id, o.fund IS NULL AS added, n.fund IS NULL AS removed,
             length({_PRINTED}) AS differs
      FROM o FULL JOIN n ON o.id IS NOT DISTINCT FROM n.id AND o.title IS NOT DISTINCT FROM n.title
                        AND o.service_id IS NOT DISTINCT FROM n.service_id AND o.fund = n.fund)
SELECT id, title, service_id,
       CASE WHEN bool_and(added) THEN 'added' WHEN bool_and(removed) THEN 'removed' ELSE 'changed' END AS change,
       SUM(differs) AS values_changed
FROM d GROUP BY 1, 2, 3 HAVING SUM(differs) > 0
"""
