"""Readers for the raw input tables, each with a declared schema.

Reading with a declared schema means no inference pass and a fixed contract:
a file whose columns drift fails loudly instead of changing types downstream.
Only the columns a job needs are selected right after the scan, so Parquet
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "spend_lines": (
        "line_id bigint, fy int, ledger string, agency_id bigint, agency_name string, "
        "program_id bigint, program_name string, activity_id bigint, activity_name string, "
        "fund_id bigint, fund_name string, object_name string, subobject_name string, "
        "amount decimal(18,2), posted_at timestamp, memo string"
    ),
    "roster_positions": (
        "roster_row_id bigint, fy int, job_number string, funding string, si_name string, "
        "class_title string, fund_id bigint, fund_name string, agency_id bigint, "
        "agency_name string, program_id bigint, program_name string, activity_name string, "
        "annual_salary decimal(18,2), loaded_at timestamp"
    ),
    "appropriations": (
        "approp_row_id bigint, fy int, agency_id bigint, agency_name string, "
        "program_id bigint, program_name string, fund_id bigint, appropriation decimal(18,2)"
    ),
    "target_snapshots": (
        "target_row_id bigint, snapshot string, exported_at timestamp, service_code string, "
        "service_name string, type string, pmid string, measure string, priority string, "
        "target_cy string, target_fy string"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, parent_id string, page int, "
        "fetched_at timestamp, status int, body string"
    ),
}

# The column whose value identifies a row; rows equal in it are exact copies.
ROW_KEYS: dict[str, str] = {
    "spend_lines": "line_id",
    "roster_positions": "roster_row_id",
    "appropriations": "approp_row_id",
    "target_snapshots": "target_row_id",
    "api_responses": "response_id",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_versions(spark: SparkSession, versions: dict[str, str], name: str,
                  label: str = "snapshot") -> DataFrame:
    """Several labelled versions of one table (e.g. two exports kept in separate
    folders) as one DataFrame, with the version's label in column ``label``.

    Each version is scanned with the declared schema; a label column already in
    the schema is overwritten. One plan covers all versions, so a job over them
    groups or joins by the label instead of looping over tables.
    """
    frames = [read_table(spark, d, name).withColumn(label, F.lit(v)) for v, d in versions.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_rows(df: DataFrame, table: str, columns: list[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Each row key once, after filtering and pruning to the needed columns.

    Rows that share a key are exact copies, so the filter and projection may run
    before the de-duplication, and a plain ``distinct`` over the pruned columns
    (key included) removes exactly the copies. That keeps the de-duplication a
    hash aggregation with a map-side partial step, instead of the sort-based
    ``first()`` aggregation that ``dropDuplicates(key)`` plans for text columns.
    """
    key = ROW_KEYS[table]
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    return df.distinct()


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the output columns, in order, to a declared schema."""
    schema = T._parse_datatype_string(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
