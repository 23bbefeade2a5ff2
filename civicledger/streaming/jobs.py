"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a file stream, keeps exactly-once progress in
a checkpoint folder (restart with the same folder and it resumes where it
stopped), and after every micro-batch upserts the changed result rows into a
keyed Parquet table (``sinks.keyed``). Re-running a batch after a failure
re-applies the same full values for the same keys, so nothing is counted twice.

Row keys repeated across batches are removed by Spark's streaming
de-duplication, whose state is kept per key in the state store (RocksDB when
available, so the state is not bounded by executor memory).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger import config
from civicledger.config import FiscalCalendar
from civicledger.functions.columns import count_when, fund_class, is_late, sum_or_zero
from civicledger.plans.budget import counted_filter
from civicledger.session import checkpoint_root, work_dir
from civicledger.sinks.keyed import read_keyed, upsert
from civicledger.sources import api
from civicledger.sources.tables import schema_of

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of one table in ``folder``.

    Files named ``<table>.parquet`` or ``<table>*.parquet`` are picked up as they
    arrive; the declared schema means no inference on each batch.
    """
    reader = spark.readStream.schema(schema_of(table)).option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(spark: SparkSession, stream: DataFrame, mode: str, checkpoint: str,
         on_batch: Callable[[DataFrame, int], None]) -> None:
    """Run a query over everything available now, then stop."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    q.awaitTermination()


def _upsert_batches(spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 8,
                    order_by: Sequence[str] | None = None):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the batch more than once (key sampling, merge, write);
        # keeping it cached runs the stateful part of the plan once per batch.
        batch = batch.persist()
        try:
            upsert(spark, batch, path, keys, buckets=buckets, order_by=order_by)
        finally:
            batch.unpersist()
    return on_batch


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/result"


# ---------------------------------------------------------------- ledger totals

LEDGER_TOTALS_KEYS = ["fy", "ledger", "program_id", "fund_class"]


def ledger_stream_totals(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lines and dollars per fiscal year, ledger, program and fund class.

    A line ID repeated in a later batch is dropped by streaming de-duplication;
    the aggregation emits the changed groups' full totals (update mode), which
    are upserted into the totals table after each batch.
    """
    checkpoint, result = _dirs(spark, "ledger_stream_totals", state_dir)
    lines = stream_table(spark, folder, "spend_lines", max_files_per_trigger) \
        .select("line_id", "fy", "ledger", "program_id", "fund_id", "amount") \
        .dropDuplicates(["line_id"])
    totals = lines.withColumn("fund_class", fund_class()).groupBy(*LEDGER_TOTALS_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))
    _run(spark, totals, "update", checkpoint, _upsert_batches(spark, result, LEDGER_TOTALS_KEYS))
    return read_keyed(spark, result, "fy int, ledger string, program_id bigint, "
                                              "fund_class string, lines bigint, amount decimal(28,2)")


def monthly_spend_stream(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Actual lines per calendar month of posting (UTC) and fiscal year.

    No watermark is set: a line posted long after others of its month still
    updates that month. The aggregation state is one row per (month, year).
    """
    checkpoint, result = _dirs(spark, "monthly_spend_stream", state_dir)
    lines = stream_table(spark, folder, "spend_lines", max_files_per_trigger) \
        .filter(F.col("ledger") == config.LEDGER_ACTUAL) \
        .select("line_id", "fy", "amount", "posted_at").dropDuplicates(["line_id"])
    months = lines.withColumn("month", F.trunc(F.to_date("posted_at"), "month")) \
        .groupBy("month", "fy").agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"),
                                    count_when(is_late()).alias("late_lines"))
    _run(spark, months, "update", checkpoint, _upsert_batches(spark, result, ["month", "fy"]))
    return read_keyed(spark, result, "month date, fy int, lines bigint, amount decimal(28,2), "
                                              "late_lines bigint")


# ---------------------------------------------------------------- roster counts

ROSTER_COUNT_KEYS = ["fy", "agency_id", "agency_name", "program_id", "program_name", "fund_class"]


def roster_incremental_counts(spark: SparkSession, folder: str, planning_year: int = 2024,
                              state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Position counts per year, program and fund class, kept up to date as roster loads arrive.

    Only counted rows of the three cycle years enter the state; a roster row ID
    seen before is dropped, and the changed groups are upserted into the counts table.
    """
    cal = FiscalCalendar(planning_year)
    checkpoint, result = _dirs(spark, "roster_incremental_counts", state_dir)
    rows = stream_table(spark, folder, "roster_positions", max_files_per_trigger) \
        .filter(counted_filter(cal)) \
        .select("roster_row_id", "fy", "agency_id", "agency_name", "program_id", "program_name", "fund_id") \
        .dropDuplicates(["roster_row_id"])
    counts = rows.withColumn("fund_class", fund_class()).groupBy(*ROSTER_COUNT_KEYS) \
        .agg(F.count(F.lit(1)).alias("positions"))
    _run(spark, counts, "update", checkpoint, _upsert_batches(spark, result, ROSTER_COUNT_KEYS))
    return read_keyed(spark, result, "fy int, agency_id bigint, agency_name string, "
                                              "program_id bigint, program_name string, "
                                              "fund_class string, positions bigint")


# ---------------------------------------------------------------- API responses

def response_stream_ingest(spark: SparkSession, folder: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest usable fetch per request, maintained as fetches arrive.

    Stateless on the stream side: each batch ranks its own usable fetches per
    request and upserts them with "greatest (fetched_at, response_id) wins", so
    a late-arriving older fetch never replaces a newer one. Unusable fetches are
    appended to a quarantine table with their reason.
    """
    checkpoint, result = _dirs(spark, "response_stream_ingest", state_dir)
    quarantine = f"{result}_quarantine"
    fetches = stream_table(spark, folder, "api_responses", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*api.REQUEST_KEYS, "response_id", "fetched_at", api.quarantine_reason().alias("reason"),
                             api.record_count().cast("bigint").alias("records")).persist()
        bad = batch.filter(F.col("reason").isNotNull()).drop("fetched_at", "records")
        upsert(spark, bad, quarantine, ["response_id"], buckets=4)
        w = Window.partitionBy(*api.REQUEST_KEYS).orderBy(F.col("fetched_at").desc(),
                                                          F.col("response_id").desc())
        best = batch.filter(F.col("reason").isNull()).withColumn("__rank", F.row_number().over(w)) \
            .filter("__rank = 1").drop("__rank", "reason")
        upsert(spark, best, result, api.REQUEST_KEYS, buckets=8, order_by=["fetched_at", "response_id"])
        batch.unpersist()

    _run(spark, fetches, "append", checkpoint, on_batch)
    return read_keyed(spark, result, "endpoint string, parent_id string, page int, "
                                              "response_id bigint, fetched_at timestamp, records bigint")


# ---------------------------------------------------------------- jobs

def stream_state(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which a job keeps its progress over one input folder, the same
    for every run, so that a later run takes only files that have arrived since."""
    return f"{checkpoint_root(spark)}/civicledger/streams/{job}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def ledger_stream_totals_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return ledger_stream_totals(spark, data_dir, state_dir or stream_state(spark, "ledger_totals", data_dir))


def monthly_spend_stream_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return monthly_spend_stream(spark, data_dir, state_dir or stream_state(spark, "monthly_spend", data_dir))


def roster_incremental_counts_job(spark: SparkSession, data_dir: str, planning_year: int = 2024,
                                  state_dir: str | None = None) -> DataFrame:
    return roster_incremental_counts(spark, data_dir, planning_year, state_dir or stream_state(
        spark, f"roster_counts_{planning_year}", data_dir))


def response_stream_ingest_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return response_stream_ingest(spark, data_dir, state_dir or stream_state(spark, "responses", data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEDGER_STREAM_TOTALS_SQL = """
SELECT fy, ledger, program_id, CASE WHEN fund_id = 1001 THEN 'General Fund' ELSE 'Other Funds' END AS fund_class,
       COUNT(*) AS lines, COALESCE(SUM(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM spend_lines) GROUP BY 1, 2, 3, 4
"""

MONTHLY_SPEND_STREAM_SQL = """
SELECT CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, fy, COUNT(*) AS lines,
       COALESCE(SUM(amount), 0) AS amount,
       COUNT(*) FILTER (WHERE posted_at >= make_timestamptz(fy, 7, 1, 0, 0, 0, 'UTC')) AS late_lines
FROM (SELECT DISTINCT * FROM spend_lines) WHERE ledger = 'Actual' GROUP BY 1, 2
"""
