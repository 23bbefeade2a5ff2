"""Tables of exports stored in buckets by row key, so that copies are found without a shuffle.

Exports are appended as they come. All rows with one key lie in one bucket, whatever
export they came with, and Spark knows it: removing copies, or joining another table
in the same buckets, reads each bucket where it lies.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicledger.sinks import files

#: Hidden file in the table's folder: its columns, key and number of buckets.
LAYOUT_FILE = "_buckets.json"


def stored_table(spark: SparkSession, path: str) -> str:
    """The name under which this session knows the table stored at ``path``."""
    layout = json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}") or "null")
    if layout is None:
        raise ValueError(f"no bucketed table at {path}")
    name = f"stored_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({layout['columns']}) USING parquet CLUSTERED BY ({layout['key']}) "
                  f"SORTED BY ({layout['key']}) INTO {layout['buckets']} BUCKETS LOCATION '{path}'")
    return name


def append_export(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Add an export's rows to the bucketed table at ``path``, which is created when absent.

    The export is shuffled once, by its key, and never again. ``buckets`` counts for a new
    table only; a few times the cluster's cores suit most ledgers.
    """
    spark = df.sparkSession
    stored = files.read_text(spark, f"{path}/{LAYOUT_FILE}")
    if stored is None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        files.write_text(spark, f"{path}/{LAYOUT_FILE}", json.dumps({"columns": columns, "key": key, "buckets": buckets}))
    else:
        layout = json.loads(stored)
        if layout["key"] != key:
            raise ValueError(f"{path} is stored by {layout['key']}, not {key}")
        df, buckets = df.select(T._parse_datatype_string(layout["columns"]).names), layout["buckets"]
    df.repartition(buckets, key).write.insertInto(stored_table(spark, path))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all exports, copies included, with their buckets known to Spark."""
    name = stored_table(spark, path)
    spark.catalog.refreshTable(name)
    return spark.table(name)
