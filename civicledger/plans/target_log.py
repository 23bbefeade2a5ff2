"""A log of target snapshots that grows by one snapshot at a time.

Comparing all exports of the performance site again for every new one costs more each
time. The log keeps each cleaned snapshot, the targets that changed from one to the next,
and what is known of every measure so far. A new snapshot is read once and compared with
the last one. A corrected or late snapshot is compared with its two neighbours.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.plans.targets import DIFF_KEYS, SIDE_COLUMNS, clean_targets, compare_snapshots
from civicledger.session import work_dir
from civicledger.sinks import files
from civicledger.sources.tables import conform, read_table

#: The file that names the log's current folders; it is replaced in one step.
LOG_FILE = "_snapshots.json"
CHANGE_COLUMNS = ("old_snapshot string, new_snapshot string, service_id string, type string, pmid string, "
                  "target_cy_old double, target_fy_old double, target_cy_new double, target_fy_new double, "
                  "diff boolean, diff_fy boolean")
HISTORY_COLUMNS = ("service_id string, type string, pmid string, snapshots_present bigint, first_snapshot string, "
                   "last_snapshot string, ever_changed boolean, latest_target_cy double")


def log_folders(spark: SparkSession, path: str) -> dict:
    """The log's folders: ``snapshots`` by label, ``changes`` by the newer label, ``history``."""
    text = files.read_text(spark, f"{path}/{LOG_FILE}")
    return json.loads(text) if text else {"snapshots": {}, "changes": {}, "history": None}


def stored(spark: SparkSession, path: str, folder: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{folder}")


def _presence(rows: DataFrame, place: int) -> DataFrame:
    """What one snapshot, the ``place``-th in time order, tells about each measure."""
    target = F.coalesce("target_cy", F.lit(0.0))
    return rows.groupBy(*DIFF_KEYS).agg(F.min(target).alias("lowest"), F.max(target).alias("highest")).select(
        *DIFF_KEYS, F.lit(1).cast("long").alias("present"), F.lit(place).alias("first"), F.lit(place).alias("last"),
        "lowest", "highest", F.col("highest").alias("latest"))


def record_snapshot(targets: DataFrame, path: str, snapshot: str) -> None:
    """Add one snapshot of ``targets`` to the log at ``path``, or replace it there.

    A snapshot later than all others is compared with the last one, and its measures are
    merged into the history. For any other, the changes from and to its neighbours are
    found again, and the history is put together from the stored snapshots. If the job stops
    before its end, readers still see the log as it was, and the next run starts over.
    """
    spark, version = targets.sparkSession, uuid.uuid4().hex
    log = log_folders(spark, path)
    latest = all(label < snapshot for label in log["snapshots"])
    log["snapshots"][snapshot] = f"{version}/measures"
    clean_targets(targets, snapshot).select(*DIFF_KEYS, *SIDE_COLUMNS).write.parquet(f"{path}/{version}/measures")

    labels = sorted(log["snapshots"])
    for old, new in pairwise(labels):
        if snapshot in (old, new):
            log["changes"][new] = f"{version}/{'from_last' if new == snapshot else 'to_next'}"
            sides = (stored(spark, path, log["snapshots"][label]) for label in (old, new))
            changes = compare_snapshots(*sides).filter(F.col("diff") | F.col("diff_fy"))
            conform(changes.withColumns({"old_snapshot": F.lit(old), "new_snapshot": F.lit(new)}),
                    CHANGE_COLUMNS).write.parquet(f"{path}/{log['changes'][new]}")

    parts = [_presence(stored(spark, path, log["snapshots"][label]), place)
             for place, label in enumerate(labels) if label == snapshot or not latest]
    if latest and log["history"]:
        parts.append(stored(spark, path, log["history"]))
    log["history"] = f"{version}/history"
    (reduce(DataFrame.unionByName, parts).groupBy(*DIFF_KEYS).agg(
        F.sum("present").alias("present"), F.min("first").alias("first"), F.max_by("latest", "last").alias("latest"),
        F.max("last").alias("last"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
     .write.parquet(f"{path}/{log['history']}"))
    files.replace_text(spark, f"{path}/{LOG_FILE}", json.dumps(log))


def record_new_snapshots(targets: DataFrame, path: str) -> list[str]:
    """Record every snapshot of ``targets`` that the log lacks; returns their labels in time order."""
    known = log_folders(targets.sparkSession, path)["snapshots"]
    # There are a few exports a year, so their labels are few.
    labels = sorted({r.snapshot for r in targets.select("snapshot").distinct().collect()} - {None, *known})
    for label in labels:
        record_snapshot(targets, path, label)
    return labels


def recorded_changes(spark: SparkSession, path: str) -> DataFrame:
    """The targets that changed from each recorded snapshot to the next."""
    folders = log_folders(spark, path)["changes"].values()
    if not folders:
        return spark.createDataFrame([], CHANGE_COLUMNS)
    return spark.read.schema(CHANGE_COLUMNS).parquet(*[f"{path}/{folder}" for folder in folders])


def recorded_history(spark: SparkSession, path: str) -> DataFrame:
    """Per measure, the recorded snapshots that hold it, and whether its calendar-year target ever changed."""
    log = log_folders(spark, path)
    if not log["history"]:
        return spark.createDataFrame([], HISTORY_COLUMNS)
    labels = F.array(*map(F.lit, sorted(log["snapshots"])))
    return conform(stored(spark, path, log["history"]).select(
        *DIFF_KEYS, F.col("present").alias("snapshots_present"), F.get(labels, "first").alias("first_snapshot"),
        F.get(labels, "last").alias("last_snapshot"), (F.col("lowest") != F.col("highest")).alias("ever_changed"),
        F.col("latest").alias("latest_target_cy")), HISTORY_COLUMNS)


def recorded_target_changes_job(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Bring the log up to date with the stored exports and read its changes."""
    log = log or work_dir(spark, "target_log")
    record_new_snapshots(read_table(spark, data_dir, "target_snapshots"), log)
    return recorded_changes(spark, log)


def recorded_target_history_job(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Bring the log up to date with the stored exports and read each measure's history."""
    log = log or work_dir(spark, "target_log")
    record_new_snapshots(read_table(spark, data_dir, "target_snapshots"), log)
    return recorded_history(spark, log)
