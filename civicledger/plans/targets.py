"""Performance-target snapshots: cleaning, comparison between snapshots, history and checks.

The performance site is exported several times a year. Each export is a
*snapshot* of every measure's calendar-year and fiscal-year targets. The jobs
here clean snapshots, align two of them by (service, type, measure ID) and flag
the targets that changed, so analysts can audit the site before publication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import config
from civicledger.functions.columns import (DECIMAL_NUMBER, contains_text, extract_service_digits,
                                           id_text, matches, strip_commas, strip_service_prefix,
                                           to_number)
from civicledger.operators.joins import merged_join
from civicledger.session import work_dir
from civicledger.sources.csv_text import read_csv_table, write_csv_table
from civicledger.sources.headers import read_target_export
from civicledger.sources.tables import conform, distinct_rows, read_table, schema_of

TEXT_COLUMNS = ("snapshot", "service_name", "type", "pmid", "measure", "priority", "target_cy",
                "target_fy")
CLEAN_COLUMNS = (
    "target_row_id bigint, snapshot string, service_id string, service_name string, type string, "
    "pmid string, measure string, priority string, target_cy double, target_fy double")
DIFF_KEYS = ["service_id", "type", "pmid"]
SIDE_COLUMNS = ["service_name", "measure", "priority", "target_cy", "target_fy"]
DIFF_COLUMNS = (
    "service_id string, type string, pmid string, service_name_old string, measure_old string, "
    "priority_old string, target_cy_old double, target_fy_old double, service_name_new string, "
    "measure_new string, priority_new string, target_cy_new double, target_fy_new double, "
    "diff boolean, diff_fy boolean, agency_id string, agency_name string")


def agency_dimension(approps: DataFrame, fiscal_year: int = 2023) -> DataFrame:
    """Distinct (agency, service) pairs of one year's appropriations, IDs as whole-number text."""
    out = approps.filter(F.col("fy") == fiscal_year).select(
        id_text("agency_id").alias("agency_id"), F.col("agency_name"),
        id_text("program_id").alias("service_id")).distinct()
    return conform(out, "agency_id string, agency_name string, service_id string")


def _reportable() -> Column:
    return (F.col("type").isin(*config.REPORTABLE_TYPES)
            & ~matches("measure", config.EXCLUDED_MARKS_PATTERN)
            & ~matches("service_name", config.EXCLUDED_MARKS_PATTERN)
            & ~contains_text("measure", config.RETIRED_MARK))


def clean_targets(targets: DataFrame, snapshot: str | None = "2024-07") -> DataFrame:
    """Clean one snapshot (or all, with ``snapshot=None``).

    Keeps reportable measure types; drops copied, MOSS and retired measures
    (missing text is kept); removes every comma from text; parses targets that
    are plain decimal numbers; takes the service ID from the service name and
    then strips the 'Service NNN:' prefix.
    """
    where = _reportable() if snapshot is None else (F.col("snapshot") == snapshot) & _reportable()
    return cleaned_rows(distinct_rows(targets, "target_snapshots", list(TEXT_COLUMNS), where))


def cleaned_rows(rows: DataFrame) -> DataFrame:
    """Target rows with plain text, parsed targets and the service ID of their service name."""
    rows = rows.select("target_row_id", *[strip_commas(c).alias(c) for c in TEXT_COLUMNS])
    out = rows.select(
        "target_row_id", "snapshot",
        extract_service_digits("service_name").alias("service_id"),
        strip_service_prefix("service_name").alias("service_name"),
        "type", "pmid", "measure", "priority",
        to_number("target_cy").alias("target_cy"), to_number("target_fy").alias("target_fy"))
    return conform(out, CLEAN_COLUMNS)


def compare_snapshots(old: DataFrame, new: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Full outer join of two cleaned snapshots on (service ID, type, measure ID).

    A NULL service ID matches a NULL one; repeated keys multiply rows; keys come
    from whichever side exists. Targets are zero-filled before comparison, so a
    missing target and 0 compare equal.
    """
    keys = list(extra_keys) + DIFF_KEYS
    o = old.select(*keys, *SIDE_COLUMNS)
    n = new.select(*keys, *SIDE_COLUMNS)
    joined = merged_join(o, n, keys, how="full", null_safe=True, suffixes=("_old", "_new"))
    for side in ("old", "new"):
        for t in ("target_cy", "target_fy"):
            joined = joined.withColumn(f"{t}_{side}", F.coalesce(F.col(f"{t}_{side}"), F.lit(0.0)))
    return joined.withColumn("diff", F.col("target_cy_old") != F.col("target_cy_new")) \
        .withColumn("diff_fy", F.col("target_fy_old") != F.col("target_fy_new"))


def target_diff(targets: DataFrame, approps: DataFrame, old: str = "2024-01",
                new: str = "2024-07") -> DataFrame:
    """Two cleaned snapshots aligned by measure, with change flags and the agency.

    The agency comes from the fiscal 2023 appropriation dimension by plain
    equality (a NULL service ID matches nothing); several agencies repeat a row.
    The dimension does not grow with the data, so Spark can broadcast it once
    its measured size is under the broadcast threshold.
    """
    diff = compare_snapshots(clean_targets(targets, old), clean_targets(targets, new))
    agencies = agency_dimension(approps, 2023)
    out = diff.join(agencies, "service_id", "left")
    return conform(out, DIFF_COLUMNS)


def target_changes(targets: DataFrame, approps: DataFrame, old: str = "2024-01",
                   new: str = "2024-07") -> DataFrame:
    """Only the changed measures of a known service."""
    d = target_diff(targets, approps, old, new)
    return d.filter((F.col("diff") | F.col("diff_fy")) & F.col("service_id").isNotNull())


def compare_exports(old: DataFrame, new: DataFrame, approps: DataFrame) -> DataFrame:
    """Two exports of the performance site aligned by measure, as ``target_diff`` aligns snapshots.

    An export names no row key and no priority, so every record counts as it is.
    """
    old, new = (cleaned_rows(export.filter(_reportable())) for export in (old, new))
    out = compare_snapshots(old, new).join(agency_dimension(approps, 2023), "service_id", "left")
    return conform(out, DIFF_COLUMNS).drop("priority_old", "priority_new")


def snapshot_labels(targets: DataFrame) -> Column:
    """The few snapshot labels in time order, as one array that every task is given.

    Rows find a neighbouring label or their label's rank in it, so growing tables are
    not shuffled by a handful of labels.
    """
    return targets.agg(F.array_sort(F.collect_set("snapshot"))).scalar()


def consecutive_target_changes(targets: DataFrame) -> DataFrame:
    """Changed targets for every pair of consecutive snapshots, in one plan.

    Cleaned rows are tagged with the pairs they belong to (as the old side and
    as the new side), and one full outer join keyed by (pair, measure) compares
    all pairs at once.
    """
    labels = snapshot_labels(targets)
    clean = clean_targets(targets, None).withColumn("rank", F.array_position(labels, F.col("snapshot")).cast("int"))
    old = clean.withColumn("old_snapshot", F.col("snapshot")) \
        .withColumn("new_snapshot", F.get(labels, F.col("rank"))).filter("new_snapshot IS NOT NULL")
    new = clean.withColumn("old_snapshot", F.get(labels, F.col("rank") - 2)) \
        .withColumn("new_snapshot", F.col("snapshot")).filter("old_snapshot IS NOT NULL")
    out = compare_snapshots(old, new, extra_keys=["old_snapshot", "new_snapshot"]) \
        .filter(F.col("diff") | F.col("diff_fy"))
    return conform(out, "old_snapshot string, new_snapshot string, service_id string, type string, "
                        "pmid string, target_cy_old double, target_fy_old double, "
                        "target_cy_new double, target_fy_new double, diff boolean, diff_fy boolean")


def target_history(targets: DataFrame) -> DataFrame:
    """Per measure key over all cleaned snapshots: presence, first and last snapshot,
    whether the calendar-year target ever changed, and its latest value.

    First one row per (key, snapshot), then one per key. Snapshots are handled
    by their integer rank in time order, so both aggregations are hash
    aggregations with map-side partial steps.
    """
    labels = snapshot_labels(targets)
    clean = clean_targets(targets, None).select(
        *DIFF_KEYS, F.array_position(labels, F.col("snapshot")).cast("int").alias("rank"),
        F.coalesce("target_cy", F.lit(0.0)).alias("cy")).filter("rank > 0")
    per_snap = clean.groupBy(*DIFF_KEYS, "rank").agg(F.min("cy").alias("lo"), F.max("cy").alias("hi"))
    per_key = per_snap.groupBy(*DIFF_KEYS).agg(
        F.count(F.lit(1)).alias("snapshots_present"),
        F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank"),
        (F.min("lo") != F.max("hi")).alias("ever_changed"),
        F.max_by("hi", "rank").alias("latest_target_cy"))
    out = per_key.withColumn("first_snapshot", F.get(labels, F.col("first_rank") - 1)) \
        .withColumn("last_snapshot", F.get(labels, F.col("last_rank") - 1))
    return conform(out, "service_id string, type string, pmid string, snapshots_present bigint, "
                        "first_snapshot string, last_snapshot string, ever_changed boolean, "
                        "latest_target_cy double")


def priority_measure_counts(targets: DataFrame, snapshot: str = "2024-07") -> DataFrame:
    """Per service in one snapshot: reportable measures, priority ones, ones with a target."""
    per_measure = clean_targets(targets, snapshot).groupBy("service_id", "pmid").agg(
        F.max(F.col("priority") == "Yes").alias("prio"),
        F.max(F.col("target_cy").isNotNull()).alias("has_target"))
    out = per_measure.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("measures"),
        F.count(F.when(F.col("prio"), 1)).alias("priority_measures"),
        F.count(F.when(F.col("has_target"), 1)).alias("with_target"))
    return conform(out, "service_id string, measures bigint, priority_measures bigint, with_target bigint")


TARGET_RULES = ("repeated_row", "unknown_type", "no_service_id", "bad_target")


def target_validation(targets: DataFrame) -> DataFrame:
    """One row per (target row, broken rule); copies are exact, so one hash aggregation
    on the row key and the checked columns counts copies and keeps the values."""
    def bad(c: str) -> Column:
        v = strip_commas(F.col(c))
        return v.isNotNull() & (v != "") & ~v.rlike(DECIMAL_NUMBER)

    g = targets.groupBy("target_row_id", "type", "service_name", "target_cy", "target_fy") \
        .agg(F.count(F.lit(1)).alias("copies")).select(
            "target_row_id", (F.col("copies") > 1).alias("repeated_row"),
            (~F.coalesce(F.col("type").isin(*config.KNOWN_TYPES), F.lit(False))).alias("unknown_type"),
            extract_service_digits("service_name").isNull().alias("no_service_id"),
            (bad("target_cy") | bad("target_fy")).alias("bad_target"))
    reasons = F.array(*[F.when(F.col(r), F.lit(r)) for r in TARGET_RULES])
    out = g.select("target_row_id", F.explode(reasons).alias("reason")).filter(F.col("reason").isNotNull())
    return conform(out, "target_row_id bigint, reason string")


# ---------------------------------------------------------------- jobs

def _targets(spark, data_dir):
    return read_table(spark, data_dir, "target_snapshots")


def _approps(spark, data_dir):
    return read_table(spark, data_dir, "appropriations")


def agency_dimension_job(spark: SparkSession, data_dir: str, fiscal_year: int = 2023) -> DataFrame:
    return agency_dimension(_approps(spark, data_dir), fiscal_year)


def clean_targets_job(spark: SparkSession, data_dir: str, snapshot: str = "2024-07") -> DataFrame:
    return clean_targets(_targets(spark, data_dir), snapshot)


def target_diff_job(spark: SparkSession, data_dir: str, old: str = "2024-01",
                    new: str = "2024-07") -> DataFrame:
    return target_diff(_targets(spark, data_dir), _approps(spark, data_dir), old, new)


def target_changes_job(spark: SparkSession, data_dir: str, old: str = "2024-01",
                       new: str = "2024-07") -> DataFrame:
    return target_changes(_targets(spark, data_dir), _approps(spark, data_dir), old, new)


def target_comparison_job(spark: SparkSession, data_dir: str, old: str = "2024-01",
                          new: str = "2024-07", out_dir: str | None = None) -> DataFrame:
    """The whole target comparison job: build the agency dimension, clean both
    snapshots, compare them, and publish the 'Diff Targets' table."""
    path = f"{out_dir or work_dir(spark, 'target_comparison')}/diff_targets"
    target_diff(_targets(spark, data_dir), _approps(spark, data_dir), old, new) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_export_files(spark: SparkSession, data_dir: str, old_export: str, new_export: str, year: int,
                          out_dir: str) -> DataFrame:
    """Compare two CSV exports of the performance site and publish the 'Diff Targets' table.

    ``year`` is the year that the exports' target columns are named after.
    """
    old, new = (read_target_export(spark, path, "", year) for path in (old_export, new_export))
    path = f"{out_dir}/diff_targets"
    compare_exports(old, new, _approps(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def consecutive_target_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consecutive_target_changes(_targets(spark, data_dir))


def target_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_history(_targets(spark, data_dir))


def priority_measure_counts_job(spark: SparkSession, data_dir: str, snapshot: str = "2024-07") -> DataFrame:
    return priority_measure_counts(_targets(spark, data_dir), snapshot)


def target_validation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate target rows and write the quarantined (row, reason) pairs to their own table."""
    path = f"{out_dir or work_dir(spark, 'target_validation')}/target_quarantine"
    target_validation(_targets(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def target_csv_roundtrip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every target snapshot row as CSV with a header and read it back."""
    path = f"{out_dir or work_dir(spark, 'target_csv')}/target_snapshots_csv"
    write_csv_table(_targets(spark, data_dir), path)
    return read_csv_table(spark, path, schema_of("target_snapshots"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _clean_sql(where: str) -> str:
    return f"""
  SELECT target_row_id, replace(snapshot, ',', '') AS snapshot,
         regexp_extract(replace(service_name, ',', ''), '[0-9]{{3}}') AS sid_raw,
         regexp_replace(replace(service_name, ',', ''), '(?s)Service .*:', '') AS service_name,
         replace(type, ',', '') AS type, replace(pmid, ',', '') AS pmid,
         replace(measure, ',', '') AS measure, replace(priority, ',', '') AS priority,
         CASE WHEN regexp_full_match(replace(target_cy, ',', ''), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(replace(target_cy, ',', '') AS DOUBLE) END AS target_cy,
         CASE WHEN regexp_full_match(replace(target_fy, ',', ''), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(replace(target_fy, ',', '') AS DOUBLE) END AS target_fy
  FROM (SELECT DISTINCT * FROM target_snapshots)
  WHERE {where} type IN ('Outcome', 'Effectiveness', 'Efficiency', 'Output')
    AND NOT coalesce(regexp_matches(measure, 'Copy|MOSS'), false)
    AND NOT coalesce(regexp_matches(service_name, 'Copy|MOSS'), false)
    AND NOT coalesce(contains(measure, '[No Longer Reported]'), false)"""


def _clean_view(where: str) -> str:
    return f"""(SELECT target_row_id, snapshot, NULLIF(sid_raw, '') AS service_id, service_name, type,
        pmid, measure, priority, target_cy, target_fy FROM ({_clean_sql(where)}))"""


AGENCY_DIMENSION_SQL = """
SELECT DISTINCT CAST(agency_id AS VARCHAR) AS agency_id, agency_name,
       CAST(program_id AS VARCHAR) AS service_id
FROM appropriations WHERE fy = 2023
"""

CLEAN_TARGETS_SQL = "SELECT * FROM " + _clean_view("snapshot = '2024-07' AND")

_DIFF_CORE = f"""
  SELECT COALESCE(o.service_id, n.service_id) AS service_id, COALESCE(o.type, n.type) AS type,
         COALESCE(o.pmid, n.pmid) AS pmid,
         o.service_name AS service_name_old, o.measure AS measure_old, o.priority AS priority_old,
         COALESCE(o.target_cy, 0) AS target_cy_old, COALESCE(o.target_fy, 0) AS target_fy_old,
         n.service_name AS service_name_new, n.measure AS measure_new, n.priority AS priority_new,
         COALESCE(n.target_cy, 0) AS target_cy_new, COALESCE(n.target_fy, 0) AS target_fy_new
  FROM {_clean_view("snapshot = '2024-01' AND")} o
  FULL OUTER JOIN {_clean_view("snapshot = '2024-07' AND")} n
    ON o.service_id IS NOT DISTINCT FROM n.service_id AND o.type = n.type AND o.pmid = n.pmid"""

TARGET_DIFF_SQL = f"""
WITH d AS ({_DIFF_CORE}), a AS ({AGENCY_DIMENSION_SQL})
SELECT d.*, target_cy_old <> target_cy_new AS diff, target_fy_old <> target_fy_new AS diff_fy,
       a.agency_id, a.agency_name
FROM d LEFT JOIN a ON d.service_id = a.service_id
"""

TARGET_CHANGES_SQL = f"""
SELECT * FROM ({TARGET_DIFF_SQL}) WHERE (diff OR diff_fy) AND service_id IS NOT NULL
"""

CONSECUTIVE_TARGET_CHANGES_SQL = f"""
WITH c AS {_clean_view("")},
l AS (SELECT snapshot AS old_snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS new_snapshot
      FROM (SELECT DISTINCT snapshot FROM target_snapshots)),
p AS (SELECT * FROM l WHERE new_snapshot IS NOT NULL),
o AS (SELECT p.*, c.* FROM p JOIN c ON c.snapshot = p.old_snapshot),
n AS (SELECT p.*, c.* FROM p JOIN c ON c.snapshot = p.new_snapshot),
d AS (
  SELECT COALESCE(o.old_snapshot, n.old_snapshot) AS old_snapshot,
         COALESCE(o.new_snapshot, n.new_snapshot) AS new_snapshot,
         COALESCE(o.service_id, n.service_id) AS service_id, COALESCE(o.type, n.type) AS type,
         COALESCE(o.pmid, n.pmid) AS pmid,
         COALESCE(o.target_cy, 0) AS target_cy_old, COALESCE(o.target_fy, 0) AS target_fy_old,
         COALESCE(n.target_cy, 0) AS target_cy_new, COALESCE(n.target_fy, 0) AS target_fy_new
  FROM o FULL OUTER JOIN n ON o.old_snapshot = n.old_snapshot AND o.new_snapshot = n.new_snapshot
    AND o.service_id IS NOT DISTINCT FROM n.service_id AND o.type = n.type AND o.pmid = n.pmid)
SELECT *, target_cy_old <> target_cy_new AS diff, target_fy_old <> target_fy_new AS diff_fy
FROM d WHERE target_cy_old <> target_cy_new OR target_fy_old <> target_fy_new
"""

TARGET_HISTORY_SQL = f"""
WITH c AS (SELECT *, COALESCE(target_cy, 0) AS cy FROM {_clean_view("")}),
k AS (SELECT service_id, type, pmid, COUNT(DISTINCT snapshot) AS snapshots_present,
             MIN(snapshot) AS first_snapshot, MAX(snapshot) AS last_snapshot,
             COUNT(DISTINCT cy) > 1 AS ever_changed
      FROM c GROUP BY 1, 2, 3)
SELECT k.*, (SELECT MAX(cy) FROM c WHERE c.service_id IS NOT DISTINCT FROM k.service_id
             AND c.type = k.type AND c.pmid = k.pmid AND c.snapshot = k.last_snapshot) AS latest_target_cy
FROM k
"""

PRIORITY_MEASURE_COUNTS_SQL = f"""
SELECT service_id, COUNT(DISTINCT pmid) AS measures,
       COUNT(DISTINCT CASE WHEN priority = 'Yes' THEN pmid END) AS priority_measures,
       COUNT(DISTINCT CASE WHEN target_cy IS NOT NULL THEN pmid END) AS with_target
FROM {_clean_view("snapshot = '2024-07' AND")} GROUP BY 1
"""

TARGET_VALIDATION_SQL = """
WITH c AS (SELECT target_row_id, COUNT(*) AS n FROM target_snapshots GROUP BY 1),
r AS (SELECT DISTINCT * FROM target_snapshots)
SELECT target_row_id, 'repeated_row' AS reason FROM c WHERE n > 1
UNION SELECT target_row_id, 'unknown_type' FROM r WHERE type IS NULL OR type NOT IN
  ('Outcome', 'Effectiveness', 'Efficiency', 'Output', 'Input', 'Story Behind the Curve')
UNION SELECT target_row_id, 'no_service_id' FROM r
  WHERE service_name IS NULL OR NOT regexp_matches(service_name, '[0-9]{3}')
UNION SELECT target_row_id, 'bad_target' FROM r WHERE
  (target_cy IS NOT NULL AND target_cy <> '' AND
   NOT regexp_full_match(replace(target_cy, ',', ''), '[+-]?[0-9]+(\\.[0-9]+)?'))
  OR (target_fy IS NOT NULL AND target_fy <> '' AND
   NOT regexp_full_match(replace(target_fy, ',', ''), '[+-]?[0-9]+(\\.[0-9]+)?'))
"""

TARGET_CSV_ROUNDTRIP_SQL = """
SELECT target_row_id, snapshot, exported_at, service_code, service_name, type, pmid, measure,
       priority, target_cy, target_fy FROM target_snapshots
"""
