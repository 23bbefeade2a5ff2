"""Performance measures from stored API responses: services, measures, yearly values.

The site is read as services -> measures (per service) -> values (per
measure). Instead of one call per parent, every level is a table of stored
fetches, and each "for every parent" step is a join between levels. Only the
latest usable fetch of each request counts (see ``sources.api``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger import config
from civicledger.functions.columns import count_when, period_year, strip_through_last_colon
from civicledger.session import work_dir
from civicledger.sinks.publish import read_groups, update_per_group
from civicledger.sources import api
from civicledger.sources.tables import conform, read_table

MEASURE_KEYS = ["service_id", "service_name", "type", "measure"]


def api_latest_responses(responses: DataFrame) -> DataFrame:
    """Per request, the fetch that counts and its number of records."""
    out = api.latest_usable(responses)
    return conform(out, "endpoint string, parent_id string, page int, response_id bigint, "
                        "fetched_at timestamp, records bigint")


def api_quarantine(responses: DataFrame) -> DataFrame:
    """Fetches that cannot be used, with the reason."""
    out = responses.withColumn("reason", api.quarantine_reason()).filter(F.col("reason").isNotNull())
    return conform(out, "response_id bigint, endpoint string, parent_id string, page int, reason string")


def service_list(responses: DataFrame) -> DataFrame:
    """The site's services: site key, three-digit service ID and name, as given."""
    out = api.records(responses, "services").select(
        F.col("id").alias("sc_service_id"), F.col("serviceId").alias("service_id"),
        F.col("name").alias("service_name"))
    return conform(out, "sc_service_id string, service_id string, service_name string")


def service_catalog(responses: DataFrame) -> DataFrame:
    """Catalog entries that name a reportable service, with the (lettered) service ID."""
    rec = api.records(responses, "catalog")
    title = F.col("title")
    keep = title.rlike(config.SERVICE_TITLE_PATTERN) & ~title.rlike(config.EXCLUDED_MARKS_PATTERN)
    out = rec.filter(keep).select(
        "id", "title", F.regexp_extract(title, "Service ([0-9]{3}[a-z]?):", 1).alias("service_id"))
    return conform(out, "id string, title string, service_id string")


def measure_catalog(responses: DataFrame) -> DataFrame:
    """Reportable measures with their service's columns attached, everything as text.

    The service list does not grow with the data; the join is an equi-join that
    Spark broadcasts when the list's measured size is under the threshold.
    """
    measures = api.records(responses, "measures").filter(F.col("type").isin(*config.REPORTABLE_TYPES)) \
        .select(F.col("serviceId").alias("sc_service_id"), F.col("id").alias("sc_pm_id"),
                "type", F.col("name").alias("measure"))
    out = measures.join(service_list(responses), "sc_service_id", "left")
    return conform(out, "sc_service_id string, sc_pm_id string, type string, measure string, "
                        "service_id string, service_name string")


def measure_values_long(responses: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Value records of catalog measures, one row per array element, with the merged year."""
    catalog = catalog if catalog is not None else measure_catalog(responses)
    vals = api.records(responses, "values", keep=["parent_id"])
    out = vals.join(catalog.select(F.col("sc_pm_id").alias("parent_id")).distinct(), "parent_id", "left_semi") \
        .select(F.col("parent_id").alias("sc_pm_id"), F.col("timePeriod").alias("time_period"),
                period_year("timePeriod").alias("year"),
                F.col("actualValue").alias("actual"), F.col("targetValue").alias("target"))
    return conform(out, "sc_pm_id string, time_period string, year int, actual double, target double")


def results_refetch_list(responses: DataFrame) -> DataFrame:
    """Requests that the results job needs and that have no usable response yet.

    All ``services`` requests are needed, ``measures`` of every listed service and
    ``values`` of every measure in the catalog. A request that only failed has its number
    of fetches; a service or measure never asked for has none and no page.
    """
    fetches = responses.select("response_id", *api.REQUEST_KEYS,
                               F.coalesce(api.is_usable(), F.lit(False)).alias("usable")).distinct()
    requests = fetches.groupBy(*api.REQUEST_KEYS).agg(
        F.count("*").alias("attempts"), F.bool_or("usable").alias("usable"))
    needed = (service_list(responses).select(F.lit("measures").alias("endpoint"), F.col("sc_service_id").alias("parent_id"))
              .union(measure_catalog(responses).select(F.lit("values"), "sc_pm_id"))
              .filter("parent_id IS NOT NULL").distinct())
    failed = requests.filter(~F.col("usable"))
    failed = (failed.filter(F.col("endpoint") == "services")
              .unionByName(failed.join(needed, ["endpoint", "parent_id"], "left_semi"))
              .withColumn("reason", F.lit("failed")))
    missing = needed.join(requests, ["endpoint", "parent_id"], "left_anti").select(
        "*", F.lit(None).cast("int").alias("page"), F.lit("never_fetched").alias("reason"), F.lit(0).alias("attempts"))
    return conform(failed.drop("usable").unionByName(missing),
                   "endpoint string, parent_id string, page int, reason string, attempts bigint")


def _matrix_columns(years) -> str:
    cols = ", ".join([f"actual_{y} double" for y in years] + [f"target_{y} double" for y in years])
    return "service_id string, service_name string, type string, measure string, " + cols


def measure_matrix(responses: DataFrame, years=config.MEASURE_YEARS) -> DataFrame:
    """One row per distinct measure description with a strict mean per year.

    Value records join their parent measure; measures equal in (service ID,
    service name, type, measure) merge. The year spread is one conditional
    aggregation: a year's mean is NULL when it has no records or any record
    lacks the value.
    """
    catalog = measure_catalog(responses)
    values = measure_values_long(responses, catalog)
    owners = catalog.select("sc_pm_id", *MEASURE_KEYS).distinct()
    rows = values.join(owners, "sc_pm_id")
    aggs = []
    for m in ("actual", "target"):
        for y in years:
            in_year = F.col("year") == y
            v = F.when(in_year, F.col(m))
            aggs.append(F.when((count_when(in_year) > 0) & (count_when(in_year) == F.count(v)), F.avg(v))
                        .alias(f"{m}_{y}"))
    return conform(rows.groupBy(*MEASURE_KEYS).agg(*aggs), _matrix_columns(years))


def results_columns(base_year: int) -> str:
    return ("service_name string, service_id string, type string, measure string, "
            f"target_{base_year} double, actual_{base_year} double, "
            f"target_{base_year + 1} double, target_{base_year + 2} double")


def results_extract(responses: DataFrame, base_year: int = 2021) -> DataFrame:
    """Base-year target and actual and the next two years' targets per measure."""
    years = tuple(sorted(set(config.MEASURE_YEARS) | {base_year, base_year + 1, base_year + 2}))
    m = measure_matrix(responses, years).filter(F.col("service_id").isNotNull())
    out = m.withColumn("service_name", strip_through_last_colon("service_name"))
    return conform(out, results_columns(base_year))


def services_without_measures(responses: DataFrame) -> DataFrame:
    """Services with no measure of any type in the latest usable measure responses."""
    owners = api.records(responses, "measures").select(F.col("serviceId").alias("sc_service_id")).distinct()
    return service_list(responses).join(owners, "sc_service_id", "left_anti")


def measure_period_conflicts(responses: DataFrame) -> DataFrame:
    """Measures reporting one year under both 'FY YYYY' and 'YYYY' labels."""
    fy = F.col("time_period").startswith("FY ")
    out = measure_values_long(responses).groupBy("sc_pm_id", "year").agg(
        count_when(fy).alias("fy_labels"), count_when(~fy).alias("plain_labels"),
        F.count(F.lit(1)).alias("records")) \
        .filter((F.col("fy_labels") > 0) & (F.col("plain_labels") > 0))
    return conform(out, "sc_pm_id string, year int, records bigint")


def measure_coverage(responses: DataFrame, base_year: int = 2021) -> DataFrame:
    """Per service: catalog measures, ones with any values, ones with a base-year actual."""
    catalog = measure_catalog(responses)
    per_pm = measure_values_long(responses, catalog).groupBy("sc_pm_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.coalesce((F.col("year") == base_year) & F.col("actual").isNotNull(), F.lit(False)))
        .alias("has_actual"))
    pms = catalog.select("service_id", "sc_pm_id").distinct().join(per_pm, "sc_pm_id", "left")
    out = pms.groupBy("service_id").agg(
        F.count("sc_pm_id").alias("measures"),
        F.count(F.when(F.col("records") > 0, F.col("sc_pm_id"))).alias("with_values"),
        F.count(F.when(F.col("has_actual"), F.col("sc_pm_id"))).alias("with_actual"))
    return conform(out, "service_id string, measures bigint, with_values bigint, with_actual bigint")


# ---------------------------------------------------------------- jobs

def _responses(spark, data_dir):
    return read_table(spark, data_dir, "api_responses")


def _stored_levels(spark, responses):
    """The records of all levels, for jobs that join them: one scan instead of one per level."""
    return api.store_records(responses, ["services", "measures", "values"], work_dir(spark, "api_records"))


def api_latest_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_latest_responses(_responses(spark, data_dir))


def results_refetch_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return results_refetch_list(read_table(spark, data_dir, "api_responses"))


def api_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unusable fetches, with reasons, to their own table."""
    path = f"{out_dir or work_dir(spark, 'api_quarantine')}/api_quarantine"
    api_quarantine(_responses(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def service_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_list(_responses(spark, data_dir))


def service_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_catalog(_responses(spark, data_dir))


def measure_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_catalog(_responses(spark, data_dir))


def measure_values_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_values_long(_responses(spark, data_dir))


def measure_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_matrix(_stored_levels(spark, _responses(spark, data_dir)))


def results_extract_job(spark: SparkSession, data_dir: str, base_year: int = 2021) -> DataFrame:
    return results_extract(_stored_levels(spark, _responses(spark, data_dir)), base_year)


def services_without_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return services_without_measures(_responses(spark, data_dir))


def measure_period_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_period_conflicts(_responses(spark, data_dir))


def measure_coverage_job(spark: SparkSession, data_dir: str, base_year: int = 2021) -> DataFrame:
    return measure_coverage(_stored_levels(spark, _responses(spark, data_dir)), base_year)


def measure_results_extract_job(spark: SparkSession, data_dir: str, base_year: int = 2021,
                                out_dir: str | None = None) -> DataFrame:
    """The whole results job.

    Parses stored responses with declared record schemas, quarantines unusable
    fetches, and writes one extract per service ID (a ``service_id=<ID>`` folder
    each); returns the extract rows as written. Run again into the same folder, it
    writes only the extracts of services whose results have changed.
    """
    out_dir = out_dir or work_dir(spark, "measure_results")
    responses = _responses(spark, data_dir)
    api_quarantine(responses).write.mode("overwrite").parquet(f"{out_dir}/api_quarantine")
    extract = results_extract(_stored_levels(spark, responses), base_year)
    staged = f"{work_dir(spark, 'results_extract')}/extract"
    extract.write.parquet(staged)
    update_per_group(spark.read.parquet(staged), f"{out_dir}/extracts", "service_id", order=["type", "measure"])
    back = read_groups(spark, f"{out_dir}/extracts", "service_id", _extract_read_schema(base_year))
    return conform(back, results_columns(base_year))


def _extract_read_schema(base_year: int) -> T.StructType:
    # The partition folder holds the service ID; read it as text so '007' stays '007'.
    return T._parse_datatype_string(results_columns(base_year))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = """
  SELECT * FROM (
    SELECT *, json_array_length(body) AS records,
           row_number() OVER (PARTITION BY endpoint, parent_id, page
                              ORDER BY fetched_at DESC, response_id DESC) AS rk
    FROM api_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')
  WHERE rk = 1"""


def _records(endpoint: str, structure: str, keep: str = "") -> str:
    return f"""
  SELECT {keep} unnest(from_json(body, '{structure}'), recursive := true)
  FROM ({_LATEST}) WHERE endpoint = '{endpoint}'"""


_SERVICES = _records("services", '[{"id":"VARCHAR","serviceId":"VARCHAR","name":"VARCHAR"}]')
_MEASURES = _records("measures", '[{"id":"VARCHAR","serviceId":"VARCHAR","type":"VARCHAR","name":"VARCHAR"}]')
_VALUES = _records("values", '[{"timePeriod":"VARCHAR","actualValue":"DOUBLE","targetValue":"DOUBLE"}]',
                   "parent_id,")

API_LATEST_RESPONSES_SQL = f"""
SELECT endpoint, parent_id, page, response_id, fetched_at, records FROM ({_LATEST})
"""

API_QUARANTINE_SQL = """
SELECT response_id, endpoint, parent_id, page,
       CASE WHEN status <> 200 THEN 'status' WHEN body IS NULL THEN 'no_body' ELSE 'malformed' END AS reason
FROM api_responses
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
"""

SERVICE_LIST_SQL = f"""
SELECT id AS sc_service_id, serviceId AS service_id, name AS service_name FROM ({_SERVICES})
"""

SERVICE_CATALOG_SQL = f"""
SELECT id, title, regexp_extract(title, 'Service ([0-9]{{3}}[a-z]?):', 1) AS service_id
FROM ({_records("catalog", '[{"id":"VARCHAR","title":"VARCHAR"}]')})
WHERE regexp_matches(title, 'Service [0-9]{{3}}[a-z]?:') AND NOT regexp_matches(title, 'Copy|MOSS')
"""

MEASURE_CATALOG_SQL = f"""
SELECT m.serviceId AS sc_service_id, m.id AS sc_pm_id, m.type, m.name AS measure,
       s.service_id, s.service_name
FROM ({_MEASURES}) m LEFT JOIN ({SERVICE_LIST_SQL}) s ON m.serviceId = s.sc_service_id
WHERE m.type IN ('Outcome', 'Effectiveness', 'Efficiency', 'Output')
"""

_YEAR = ("CASE WHEN regexp_full_match(regexp_replace(timePeriod, '^FY ', ''), '[0-9]+') "
         "THEN CAST(regexp_replace(timePeriod, '^FY ', '') AS INTEGER) END")

MEASURE_VALUES_LONG_SQL = f"""
SELECT parent_id AS sc_pm_id, timePeriod AS time_period, {_YEAR} AS year,
       actualValue AS actual, targetValue AS target
FROM ({_VALUES}) WHERE parent_id IN (SELECT sc_pm_id FROM ({MEASURE_CATALOG_SQL}))
"""


def _strict(m: str, y: int) -> str:
    return (f"CASE WHEN COUNT(*) FILTER (WHERE year = {y}) > 0 AND COUNT(*) FILTER (WHERE year = {y}) = "
            f"COUNT({m}) FILTER (WHERE year = {y}) THEN AVG({m}) FILTER (WHERE year = {y}) END AS {m}_{y}")


MEASURE_MATRIX_SQL = f"""
WITH c AS (SELECT DISTINCT sc_pm_id, service_id, service_name, type, measure FROM ({MEASURE_CATALOG_SQL})),
v AS ({MEASURE_VALUES_LONG_SQL})
SELECT service_id, service_name, type, measure,
       {", ".join(_strict("actual", y) for y in config.MEASURE_YEARS)},
       {", ".join(_strict("target", y) for y in config.MEASURE_YEARS)}
FROM v JOIN c USING (sc_pm_id) GROUP BY 1, 2, 3, 4
"""

RESULTS_EXTRACT_SQL = f"""
SELECT regexp_replace(service_name, '(?s)^.*:', '') AS service_name, service_id, type, measure,
       target_2021, actual_2021, target_2022, target_2023
FROM ({MEASURE_MATRIX_SQL}) WHERE service_id IS NOT NULL
"""

SERVICES_WITHOUT_MEASURES_SQL = f"""
SELECT * FROM ({SERVICE_LIST_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({_MEASURES}) m WHERE m.serviceId = s.sc_service_id)
"""

MEASURE_PERIOD_CONFLICTS_SQL = f"""
SELECT sc_pm_id, year, COUNT(*) AS records FROM ({MEASURE_VALUES_LONG_SQL})
GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE starts_with(time_period, 'FY ')) > 0
   AND COUNT(*) FILTER (WHERE NOT starts_with(time_period, 'FY ')) > 0
"""

MEASURE_COVERAGE_SQL = f"""
WITH c AS (SELECT DISTINCT service_id, sc_pm_id FROM ({MEASURE_CATALOG_SQL})),
v AS ({MEASURE_VALUES_LONG_SQL})
SELECT service_id, COUNT(DISTINCT sc_pm_id) AS measures,
       COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.sc_pm_id = c.sc_pm_id)
                           THEN sc_pm_id END) AS with_values,
       COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.sc_pm_id = c.sc_pm_id
                                        AND v.year = 2021 AND v.actual IS NOT NULL)
                           THEN sc_pm_id END) AS with_actual
FROM c GROUP BY 1
"""
