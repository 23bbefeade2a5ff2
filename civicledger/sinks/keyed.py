"""Keyed upserts into a Parquet table laid out by a hash bucket of the key.

A key lives in one bucket whatever its other columns say, so a row whose year or
ledger changes replaces the stored one. An upsert reads and rewrites only the
buckets of its incoming rows. The merged buckets are first written to a new folder
under the shared checkpoint folder, and the table notes that folder before its own
files are replaced. An upsert that finds such a note finishes that replacement
first, so a stop in between loses nothing. Buckets that the table does not have yet
are moved into it, not copied. Applying the same input again gives the same table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.session import work_dir
from civicledger.sinks import files
from civicledger.sinks.publish import rebalanced

BUCKET = "key_bucket"
# A new table gets a bucket for so many incoming rows, and at least so many buckets.
ROWS_PER_BUCKET, LEAST_BUCKETS = 4_000_000, 8
# Parts of a bucket that different tasks of a first input can write.
PIECES = 8
# Hidden files in the table folder: its keys and bucket count; the folder of merged
# buckets that are about to replace the table's, or nothing.
LAYOUT_FILE, PENDING_FILE = "_keyed_layout.json", "_keyed_pending"


def _bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _layout(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str], buckets: int | None) -> dict:
    """The table's layout, recorded before its first data is written and reused by
    every later upsert, so a key always hashes to the same bucket. A different
    explicit request is an error."""
    text = files.read_text(spark, f"{path}/{LAYOUT_FILE}")
    if text is None:
        if files.child_dirs(spark, path):
            raise ValueError(f"{path} holds data but no {LAYOUT_FILE}; it was not written by upsert")
        layout = {"keys": keys, "buckets": buckets or max(LEAST_BUCKETS, incoming.count() // ROWS_PER_BUCKET)}
        files.write_text(spark, f"{path}/{LAYOUT_FILE}", json.dumps(layout))
        return layout
    stored = json.loads(text)
    for field, value in (("keys", keys), ("buckets", buckets)):
        if value is not None and stored[field] != value:
            raise ValueError(f"{path} was created with {field}={stored[field]!r}, not {value!r}")
    return stored


def _finish_pending(spark: SparkSession, path: str) -> None:
    """Replace the table's buckets by merged ones that an upsert has noted, if any."""
    merged = files.read_text(spark, f"{path}/{PENDING_FILE}")
    if merged:
        # Nothing is left there if all buckets were new and have been moved.
        if files.child_dirs(spark, merged):
            (spark.read.parquet(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET).parquet(path))
        files.write_text(spark, f"{path}/{PENDING_FILE}", "")


def upsert(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
           buckets: int | None = None, order_by: Sequence[str] | None = None) -> None:
    """Merge ``incoming`` into the table at ``path`` by ``keys`` (NULL matches NULL).

    Without ``order_by`` an incoming row replaces the stored row with its key
    (rows sharing a key within ``incoming`` must be exact copies). With ``order_by``
    the row with the greatest ordering wins, whether stored or incoming.
    The table is created when absent; its number of buckets, unless given, follows
    the size of that first input, and later upserts reuse it. An empty input changes
    nothing. ``incoming`` is read more than once, so it must be deterministic (a table
    scan, or a cached micro-batch).
    """
    keys = list(keys)
    table = _layout(spark, path, incoming, keys, buckets)
    _finish_pending(spark, path)
    inc = incoming.withColumn(BUCKET, _bucket(keys, table["buckets"]))
    staged = work_dir(spark, "upsert")
    if order_by is None and not files.child_dirs(spark, path):
        # Copies have one key and so meet in one piece of a bucket: the shuffle that
        # removes them also gives each bucket to few tasks, which write it.
        piece = _bucket(keys, table["buckets"] * PIECES)
        merged = inc.withColumn("__piece", piece).repartition("__piece").distinct().drop("__piece")
        merged.write.partitionBy(BUCKET).parquet(staged)
    else:
        _write_merged(spark, inc, path, staged, keys, order_by)
    if files.child_dirs(spark, staged):
        files.write_text(spark, f"{path}/{PENDING_FILE}", staged)
        stored = files.child_dirs(spark, path)
        for bucket in files.child_dirs(spark, staged):
            if bucket not in stored:
                files.move_own(spark, f"{staged}/{bucket}", f"{path}/{bucket}")
        _finish_pending(spark, path)
    files.delete_own(spark, staged)


def _write_merged(spark: SparkSession, inc: DataFrame, path: str, staged: str, keys: list[str],
                  order_by: Sequence[str] | None) -> None:
    """Write the buckets of ``inc``, merged with the table's rows, to ``staged``."""
    if order_by is None:
        # Rows sharing a key are exact copies, so a hash distinct removes them; a
        # pick of one row per key (dropDuplicates) would sort the whole input.
        inc = inc.distinct()
    merged = inc
    if files.child_dirs(spark, path):
        touched = inc.select(BUCKET).distinct()
        current = spark.read.schema(inc.schema).parquet(path).join(touched, BUCKET, "left_semi").select(*inc.columns)
        if order_by is None:
            incoming_keys = inc.select(*keys)
            current = current.join(incoming_keys, _key_match(current, incoming_keys, keys), "left_anti")
        merged = current.unionByName(inc)
    if order_by is not None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
        merged = merged.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")
    # Rebalancing splits a large bucket over several writer tasks and merges small ones.
    rebalanced(merged, [BUCKET]).write.partitionBy(BUCKET).parquet(staged)


def read_keyed(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table's rows with the declared ``columns``; none if nothing was merged yet."""
    if not files.child_dirs(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(T._parse_datatype_string(columns)).parquet(path).drop(BUCKET)
