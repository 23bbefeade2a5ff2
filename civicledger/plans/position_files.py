"""Yearly position files as received: which headers they use, and what their workbooks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.config import FiscalCalendar
from civicledger.functions.columns import fund_class
from civicledger.plans.budget import PROGRAM_KEYS, counted_filter, position_matrix_from_counts
from civicledger.session import cut_lineage, work_dir
from civicledger.sinks.publish import read_bundle_table, write_bundle
from civicledger.sources.tables import conform, table_path
from civicledger.sources.workbook import (POSITION_COLUMNS, opened_workbooks, standard_name, workbook_positions,
                                          workbook_problems)

#: Letters by which a header may differ from a column's name and still be a likely misspelling.
MISSPELT = 2


def header_report(exports: DataFrame) -> DataFrame:
    """How each year's position file names its columns.

    One row per year and header as typed: the column that it names, how many records have
    it and how many a value under it. An unknown header gets the nearest of the year's
    missing columns as a suggestion, if a few letters make the difference. Columns that no
    header of a year names follow as ``missing``.
    """
    # Each record counts its own headers once, so only counts are shuffled.
    cells = F.arrays_zip(F.col("headers").alias("header"), F.col("cells").alias("cell"))
    per_record = F.transform(F.array_distinct("headers"), lambda h: F.struct(
        h.alias("header"), F.exists(cells, lambda c: c["header"].eqNullSafe(h) & F.coalesce(c["cell"] != "", F.lit(False))).alias("filled")))
    headers = (exports.select("fy", F.explode(per_record).alias("h")).groupBy("fy", F.col("h.header").alias("header"))
               .agg(F.count("*").alias("records"), F.count_if("h.filled").alias("filled")))
    name = standard_name(F.col("header"))
    # A few rows a year, which all that follows is worked out from.
    headers = cut_lineage(headers.withColumn("column_name", F.when(name.isin(*POSITION_COLUMNS), name)))
    known = headers.filter("column_name IS NOT NULL").select("fy", "column_name").distinct()
    missing = (exports.select("fy").distinct()
               .select("fy", F.explode(F.array(*map(F.lit, POSITION_COLUMNS))).alias("column_name"))
               .join(known, ["fy", "column_name"], "left_anti"))
    letters = F.regexp_replace(F.lower("header"), r"[\s_]", "")
    distance = F.levenshtein(letters, F.replace("missed", F.lit("_"), F.lit("")))
    near = (headers.filter("column_name IS NULL AND header IS NOT NULL")
            .join(missing.withColumnRenamed("column_name", "missed"), "fy").filter(distance <= MISSPELT)
            .groupBy("fy", "header").agg(F.min(F.struct(distance.alias("distance"), "missed"))["missed"].alias("suggestion")))
    status = F.when(F.col("column_name").isNull(), "unknown").otherwise("known")
    return conform(headers.join(near, ["fy", "header"], "left").withColumn("status", status).unionByName(
        missing.withColumn("status", F.lit("missing")), allowMissingColumns=True).fillna(0, ["records", "filled"]),
        "fy int, header string, column_name string, status string, records bigint, filled bigint, suggestion string")


def position_counts_in_workbooks(positions: DataFrame, cal: FiscalCalendar = FiscalCalendar()) -> DataFrame:
    """Each program's countable positions per year and fund class; equal rows count each."""
    counts = (positions.filter(counted_filter(cal)).groupBy("fy", *PROGRAM_KEYS, fund_class().alias("fund_class"))
              .agg(F.count("*").alias("positions")))
    return position_matrix_from_counts(counts, cal)


# ---------------------------------------------------------------- jobs

def header_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_report(spark.read.parquet(table_path(data_dir, "roster_exports")))


def position_workbook_summary_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                                  out_dir: str | None = None) -> DataFrame:
    """The whole position job on workbooks as received.

    Every workbook is opened once. The matrix of positions and the workbooks that cannot
    be read, with the reason, are published together; returns the matrix.
    """
    cal = FiscalCalendar(planning_year)
    out_dir = out_dir or work_dir(spark, "position_workbooks")
    opened = f"{work_dir(spark, 'opened_workbooks')}/records"
    workbooks = spark.read.parquet(table_path(data_dir, "position_workbooks"))
    opened_workbooks(workbooks.filter(F.col("fy").isin(*cal.years))).write.parquet(opened)
    records = spark.read.parquet(opened)
    write_bundle(spark, {"position_matrix": position_counts_in_workbooks(workbook_positions(records), cal),
                         "rejected_workbooks": workbook_problems(records)}, out_dir, mode="existing")
    return read_bundle_table(spark, out_dir, "position_matrix")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COLUMNS = ", ".join(f"('{c}')" for c in POSITION_COLUMNS)
HEADER_REPORT_SQL = f"""
WITH c AS (SELECT export_row_id, fy, unnest(headers) AS header, unnest(cells) AS cell FROM roster_exports),
h AS (SELECT fy, header, count(DISTINCT export_row_id) AS records,
             count(DISTINCT CASE WHEN cell <> '' THEN export_row_id END) AS filled,
             trim(regexp_replace(lower(header), '[^0-9a-z]+', '_', 'g'), '_') AS folded
      FROM c GROUP BY fy, header),
n AS (SELECT *, CASE folded WHEN 'si_id_name' THEN 'si_name' WHEN 'service_id' THEN 'program_id'
                            WHEN 'service_name' THEN 'program_name' ELSE folded END AS name FROM h),
cols AS (SELECT * FROM (VALUES {_COLUMNS}) t(column_name)),
k AS (SELECT n.fy, n.header, cols.column_name, records, filled FROM n LEFT JOIN cols ON n.name = cols.column_name),
m AS (SELECT y.fy, cols.column_name FROM (SELECT DISTINCT fy FROM roster_exports) y CROSS JOIN cols
      WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.fy = y.fy AND k.column_name = cols.column_name)),
s AS (SELECT k.fy, k.header, m.column_name,
             levenshtein(regexp_replace(lower(k.header), '[\\s_]', '', 'g'), replace(m.column_name, '_', '')) AS d
      FROM k JOIN m ON k.fy = m.fy WHERE k.column_name IS NULL AND k.header IS NOT NULL),
b AS (SELECT fy, header, arg_min(column_name, (d, column_name)) AS suggestion FROM s WHERE d <= 2 GROUP BY fy, header)
SELECT k.fy, k.header, k.column_name, CASE WHEN k.column_name IS NULL THEN 'unknown' ELSE 'known' END AS status,
       records, filled, suggestion
FROM k LEFT JOIN b ON k.fy = b.fy AND k.header = b.header
UNION ALL SELECT fy, NULL, column_name, 'missing', 0, 0, NULL FROM m
"""
