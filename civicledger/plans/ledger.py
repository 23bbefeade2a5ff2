"""Ledger tables maintained from repeated exports: a keyed ledger and a partitioned publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.plans.budget import expenditure_summary
from civicledger.session import work_dir
from civicledger.sinks.bucketed import append_export, read_stored
from civicledger.sinks.keyed import read_keyed, upsert
from civicledger.sinks.publish import publish_partitions
from civicledger.sources.tables import SCHEMAS, conform, read_table, schema_of


def ledger_merge(spark: SparkSession, spend: DataFrame, table_path: str,
                 buckets: int | None = None) -> DataFrame:
    """Upsert ledger lines into a ledger table keyed by ``line_id``.

    A new line is inserted and a known one replaced by the incoming row, also if it
    has moved to another year or ledger; the table is created when absent. Exported
    copies share a line ID, so the result holds each line once, and running the merge
    again with the same input leaves the table identical. ``buckets`` may set the
    number of key buckets when the table is created.
    """
    upsert(spark, spend, table_path, ["line_id"], buckets=buckets)
    return read_keyed(spark, table_path, SCHEMAS["spend_lines"])


def ledger_publish_partitioned(spark: SparkSession, spend: DataFrame, table_path: str,
                               num_partitions: int | None = None) -> DataFrame:
    """Publish each distinct line once, partitioned by fiscal year and ledger.

    Partitions present in the input replace the same partitions of the table;
    all others stay. Returns the lines now stored in each written partition.
    Exported copies are exact, so a hash ``distinct`` removes them.
    """
    lines = spend.distinct()
    publish_partitions(lines, table_path, ["fy", "ledger"], num_partitions=num_partitions)
    written = lines.select("fy", "ledger").distinct()
    # An inner join, as Spark would move a semi-join below the count, over every stored line.
    stored = spark.read.schema(schema_of("spend_lines")).parquet(table_path)
    out = stored.groupBy("fy", "ledger").agg(F.count(F.lit(1)).alias("rows")) \
        .join(written, ["fy", "ledger"])
    return conform(out, "fy int, ledger string, rows bigint")


def ledger_merge_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    table_path = table_path or f"{work_dir(spark, 'ledger_merge')}/ledger"
    return ledger_merge(spark, read_table(spark, data_dir, "spend_lines"), table_path)


def ledger_publish_partitioned_job(spark: SparkSession, data_dir: str,
                                   table_path: str | None = None) -> DataFrame:
    table_path = table_path or f"{work_dir(spark, 'ledger_publish')}/ledger_by_year"
    return ledger_publish_partitioned(spark, read_table(spark, data_dir, "spend_lines"), table_path)


def stored_ledger_summary_job(spark: SparkSession, data_dir: str, table_path: str | None = None,
                              buckets: int = 64) -> DataFrame:
    """Add a ledger export to the stored ledger and summarize the stored lines.

    The store keeps every export as it came, in buckets by line, so this and every later
    report removes repeated lines without moving any; only sums per program are shuffled.
    """
    table_path = table_path or f"{work_dir(spark, 'stored_ledger')}/ledger"
    append_export(read_table(spark, data_dir, "spend_lines"), table_path, "line_id", buckets)
    return expenditure_summary(read_stored(spark, table_path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEDGER_MERGE_SQL = """
SELECT DISTINCT line_id, fy, ledger, agency_id, agency_name, program_id, program_name, activity_id,
       activity_name, fund_id, fund_name, object_name, subobject_name, amount, posted_at, memo
FROM spend_lines
"""

LEDGER_PUBLISH_PARTITIONED_SQL = """
SELECT fy, ledger, COUNT(DISTINCT line_id) AS rows FROM spend_lines GROUP BY 1, 2
"""
