"""Publishing: named-table bundles, per-group extracts and partitioned tables.

A bundle is a folder of named Parquet tables that are published together. Writes go
straight from the executors; nothing passes through the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicledger.sinks import files


class BundleNotEmptyError(RuntimeError):
    pass


#: The file of a bundle that names the folder of each current table.
MANIFEST = "_manifest.json"


def bundle_tables(spark: SparkSession, bundle: str) -> dict[str, str]:
    """The folders of a bundle's current tables, by name."""
    text = files.read_text(spark, f"{bundle.rstrip('/')}/{MANIFEST}")
    return {name: f"{bundle.rstrip('/')}/{folder}" for name, folder in json.loads(text).items()} if text else {}


def write_bundle(spark: SparkSession, tables: dict[str, DataFrame], bundle: str,
                 mode: str = "new", replace: bool = False) -> DataFrame:
    """Publish named tables together: readers get all of them or none.

    Each publication writes a folder of its own in the bundle. Only when all tables are
    written does the manifest name them, in one step, so a job that stops before leaves
    the last publication as it was. Earlier folders stay for readers that still use them.

    ``mode='new'`` refuses a bundle that already has tables unless ``replace`` is set,
    and then has the new tables only; ``mode='existing'`` adds or replaces the named
    tables and keeps the others. Returns (table_name, rows) counted from the written files.
    """
    if mode not in ("new", "existing"):
        raise ValueError(f"unknown bundle mode {mode!r}")
    root = bundle.rstrip("/")
    present = bundle_tables(spark, bundle)
    if mode == "new" and present and not replace:
        raise BundleNotEmptyError(f"bundle {bundle} already holds tables: {sorted(present)}")
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.parquet(f"{root}/{version}/{name}")
    kept = {n: folder.removeprefix(f"{root}/") for n, folder in present.items()} if mode == "existing" else {}
    files.replace_text(spark, f"{root}/{MANIFEST}", json.dumps(kept | {n: f"{version}/{n}" for n in tables}))
    return written_counts(spark, {n: f"{root}/{version}/{n}" for n in tables})


def read_bundle_table(spark: SparkSession, bundle: str, name: str) -> DataFrame:
    """A table of the last complete publication."""
    return spark.read.parquet(bundle_tables(spark, bundle)[name])


def written_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, rows) for written Parquet tables, counted by the executors."""
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), F.col("rows"))
              for n, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rebalanced(df: DataFrame, columns: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Shuffle rows by ``columns`` for a write, letting adaptive execution size the tasks.

    The rebalance hint hash-partitions on the columns; adaptive execution then
    splits any partition larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    over several tasks (a group holding a third of the rows is written in
    parallel) and merges small ones (few files per small group). It uses the
    shuffle's own statistics, so unlike range partitioning it needs no sampling
    pass that would compute the upstream plan twice. The splitting needs
    adaptive execution (``build_session`` turns it on); without it the hint is
    a plain hash repartition.
    """
    args = ([num_partitions] if num_partitions else []) + list(columns)
    return df.hint("rebalance", *args)


def write_per_group(df: DataFrame, path: str, key: str, order: Sequence[str] = (),
                    fmt: str = "parquet", options: dict[str, str] | None = None,
                    num_partitions: int | None = None) -> None:
    """One extract per key value, under ``key=<value>`` folders.

    Rows are rebalanced on the key, so a small group is written by one task into
    one file while a large group is split over several tasks; each file is
    sorted by ``order``.
    """
    out = rebalanced(df, [key], num_partitions).sortWithinPartitions(key, *order)
    # The folder holds exactly this run's groups: a group gone from the data loses its extract.
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .format(fmt).partitionBy(key)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)


#: The file of an extract set that names the table of its groups' digests.
DIGESTS = "_digests.json"


def update_per_group(df: DataFrame, path: str, key: str, order: Sequence[str] = ()) -> DataFrame:
    """Bring one extract per key value up to date, writing only those that have changed.

    A digest of each group's rows is kept beside the extracts. Groups whose rows are the same
    as at the last run keep their files; a group that has gone keeps its files too, but
    ``read_groups`` no longer reads them. Stopped in between, the next run writes the same
    extracts again. ``df`` is read twice. Returns the key with ``change``: ``added``,
    ``changed``, ``removed`` or ``unchanged``.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    last = files.read_text(spark, f"{root}/{DIGESTS}")
    table = f"_digests/{uuid.uuid4().hex}"
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    df.groupBy(key).agg(F.count("*").alias("rows"), F.sum(row).alias("digest")).write.parquet(f"{root}/{table}")
    sides = spark.read.parquet(f"{root}/{table}").withColumn("newer", F.lit(True))
    if last:
        sides = sides.unionByName(spark.read.parquet(f"{root}/{json.loads(last)['table']}").withColumn("newer", F.lit(False)))
    same = (F.min("rows") == F.max("rows")) & (F.min("digest") == F.max("digest"))
    changes = sides.groupBy(key).agg(
        F.when(F.bool_and("newer"), "added").when(F.bool_and(~F.col("newer")), "removed")
        .when(same, "unchanged").otherwise("changed").alias("change"))
    written = changes.filter(F.col("change").isin("added", "changed")).select(F.col(key).alias("group_to_write"))
    publish_partitions(df.join(written, F.col(key).eqNullSafe(F.col("group_to_write")), "left_semi"), root, [key], order=order)
    files.replace_text(spark, f"{root}/{DIGESTS}", json.dumps({"table": table}))
    return changes


def read_groups(spark: SparkSession, path: str, key: str, schema: StructType) -> DataFrame:
    """The rows of all current extracts that ``update_per_group`` keeps at ``path``."""
    root = path.rstrip("/")
    table = json.loads(files.read_text(spark, f"{root}/{DIGESTS}"))["table"]
    groups = spark.read.parquet(f"{root}/{table}").select(F.col(key).alias("current_group"))
    return spark.read.schema(schema).parquet(root).join(groups, F.col(key).eqNullSafe(F.col("current_group")), "left_semi")


def publish_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       num_partitions: int | None = None, order: Sequence[str] = ()) -> None:
    """Write a table partitioned by columns, replacing only the partitions present in ``df``.

    Dynamic partition overwrite leaves every other partition of the table
    untouched. Rows are rebalanced on the partition columns, so each table
    partition gets files of about the advisory size, and a large one is written
    by as many tasks as its size calls for. Each file is sorted by ``order``, if given.
    """
    rows = rebalanced(df, partition_by, num_partitions)
    ((rows.sortWithinPartitions(*partition_by, *order) if order else rows)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
