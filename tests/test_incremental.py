import os
import shutil

import pytest
from pyspark.sql import functions as F

from civicledger.plans import budget, ledger, measures
from civicledger.streaming import jobs
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ledger_merge_and_rerun(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    spend = ledger.read_table(spark, data_dir, "spend_lines")
    table = f"{scratch}/ledger"
    first = ledger.ledger_merge(spark, spend, table, buckets=4)
    assert_same(first, data_dir, ledger.LEDGER_MERGE_SQL)
    first_rows = sorted(first.collect(), key=repr)
    again = ledger.ledger_merge(spark, spend, table, buckets=4)
    assert sorted(again.collect(), key=repr) == first_rows


def test_ledger_merge_replaces_by_key(spark, scratch):
    from civicledger.sources.tables import schema_of
    # Made-up ledger line exported twice with a corrected amount.
    base = (1, 2024, "Actual", 1, "A", 100, "P", 1, "x", 1001, "General", "o", "s", None, None, None)
    df1 = spark.createDataFrame([base], schema_of("spend_lines"))
    row2 = list(base)
    row2[13] = __import__("decimal").Decimal("5.00")
    df2 = spark.createDataFrame([tuple(row2), (2,) + base[1:]], schema_of("spend_lines"))
    table = f"{scratch}/ledger"
    ledger.ledger_merge(spark, df1, table, buckets=2)
    out = {r.line_id: r.amount for r in ledger.ledger_merge(spark, df2, table, buckets=2).collect()}
    assert out == {1: __import__("decimal").Decimal("5.00"), 2: None}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_publish_partitioned(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    spend = ledger.read_table(spark, data_dir, "spend_lines")
    table = f"{scratch}/by_year"
    out = ledger.ledger_publish_partitioned(spark, spend, table, num_partitions=2)
    assert_same(out, data_dir, ledger.LEDGER_PUBLISH_PARTITIONED_SQL)
    # A second publish of one partition leaves the others untouched.
    ledger.ledger_publish_partitioned(spark, spend.filter("fy = 2024 AND ledger = 'CLS'").limit(3), table)
    stored = spark.read.parquet(table)
    assert stored.filter("fy = 2024 AND ledger = 'CLS'").count() == 3
    assert stored.filter("fy = 2023").count() == spend.filter("fy = 2023").dropDuplicates(["line_id"]).count()


STREAMS = [
    (jobs.ledger_stream_totals, jobs.LEDGER_STREAM_TOTALS_SQL, "spend_lines"),
    (jobs.monthly_spend_stream, jobs.MONTHLY_SPEND_STREAM_SQL, "spend_lines"),
    (jobs.roster_incremental_counts, budget.POSITION_COUNTS_SQL, "roster_positions"),
    (jobs.response_stream_ingest, measures.API_LATEST_RESPONSES_SQL, "api_responses"),
]


@pytest.mark.parametrize("fn,sql,table", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_stream_matches_batch_and_survives_restart(spark, odd_dir, scratch, fn, sql, table):
    """Rows arrive in two files (the second repeats part of the first) across a restart."""
    src = f"{scratch}/incoming"
    os.makedirs(src)
    df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    key = df.columns[0]
    first = df.filter(f"{key} % 2 = 0")
    second = df.filter(f"{key} % 3 = 0 OR {key} % 2 = 1")
    first.coalesce(1).write.parquet(f"{scratch}/a")
    second.coalesce(1).write.parquet(f"{scratch}/b")
    part_a = [f for f in os.listdir(f"{scratch}/a") if f.endswith(".parquet")][0]
    part_b = [f for f in os.listdir(f"{scratch}/b") if f.endswith(".parquet")][0]
    shutil.copy(f"{scratch}/a/{part_a}", f"{src}/{table}_1.parquet")
    state = f"{scratch}/state"
    fn(spark, src, state_dir=state).collect()
    shutil.copy(f"{scratch}/b/{part_b}", f"{src}/{table}_2.parquet")
    assert_same(fn(spark, src, state_dir=state), odd_dir, sql)


def test_ledger_merge_replaces_lines_that_move(spark, sf_small, scratch):
    from civicledger.plans import ledger
    from civicledger.sources.tables import read_table
    spend, table = read_table(spark, sf_small, "spend_lines"), f"{scratch}/ledger"
    assert ledger.ledger_merge(spark, spend.limit(0), table).count() == 0
    lines = spend.select("line_id").distinct().count()
    assert ledger.ledger_merge(spark, spend, table).count() == lines
    moved = spend.filter("fy = 2023").limit(3).withColumn("fy", F.lit(2030)).withColumn("ledger", F.lit("")).collect()
    out = ledger.ledger_merge(spark, spark.createDataFrame(moved, spend.schema), table)
    assert out.count() == lines
    assert {(r.line_id, r.ledger) for r in out.filter("fy = 2030").collect()} == {(r.line_id, "") for r in moved}


def test_upsert_finishes_a_replacement_that_stopped(spark, scratch):
    from civicledger.sinks import files
    from civicledger.sinks.keyed import PENDING_FILE, read_keyed, upsert
    table, columns = f"{scratch}/keyed", "k bigint, v string"
    upsert(spark, spark.createDataFrame([(1, "a"), (2, "b")], columns), table, ["k"], buckets=1)
    # The merged bucket and the note are written; the table's own files are gone.
    spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], columns).withColumn("key_bucket", F.lit(0)) \
        .write.partitionBy("key_bucket").parquet(f"{scratch}/merged")
    files.write_text(spark, f"{table}/{PENDING_FILE}", f"{scratch}/merged")
    shutil.rmtree(f"{table}/key_bucket=0")
    upsert(spark, spark.createDataFrame([(4, "e")], columns), table, ["k"])
    assert sorted(read_keyed(spark, table, columns).collect()) == [(1, "a"), (2, "c"), (3, "d"), (4, "e")]


def test_upsert_finishes_a_creation_that_stopped_while_moving(spark, scratch):
    from civicledger.sinks import files
    from civicledger.sinks.keyed import PENDING_FILE, read_keyed, upsert
    table, columns = f"{scratch}/keyed", "k bigint, v string"
    rows = [(i, str(i)) for i in range(20)]
    upsert(spark, spark.createDataFrame(rows, columns), table, ["k"], buckets=2)
    # One bucket is back in the noted folder, then all are in the table and only the note is left.
    os.makedirs(f"{scratch}/merged")
    shutil.move(f"{table}/key_bucket=1", f"{scratch}/merged/key_bucket=1")
    for _ in range(2):
        files.write_text(spark, f"{table}/{PENDING_FILE}", f"{scratch}/merged")
        upsert(spark, spark.createDataFrame(rows[:1], columns), table, ["k"])
        assert sorted(read_keyed(spark, table, columns).collect()) == rows
        shutil.rmtree(f"{scratch}/merged/key_bucket=1", ignore_errors=True)


def test_new_keyed_table_is_shuffled_and_written_once(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter
    from civicledger.sinks.keyed import read_keyed, upsert
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    rows = spark.range(1000).selectExpr("id % 700 AS k", "CAST(id % 700 AS string) AS v")
    upsert(spark, rows, f"{scratch}/keyed", ["k"], buckets=3)
    assert len(plans) == 1 and plans[0].count("Exchange") == 1
    assert read_keyed(spark, f"{scratch}/keyed", "k bigint, v string").distinct().count() == 700
    assert read_keyed(spark, f"{scratch}/keyed", "k bigint, v string").count() == 700


def test_registered_streams_resume_and_may_find_nothing(spark, sf_small, scratch):
    src = f"{scratch}/landing"
    os.makedirs(src)
    shutil.copy(f"{sf_small}/spend_lines.parquet", f"{src}/spend_lines.parquet")
    first = sorted(map(str, jobs.monthly_spend_stream_job(spark, src).collect()))
    state = jobs.stream_state(spark, "monthly_spend", src)
    batches = len(os.listdir(f"{state.removeprefix('file:')}/checkpoint/commits"))
    assert first == sorted(map(str, jobs.monthly_spend_stream_job(spark, src).collect()))
    assert len(os.listdir(f"{state.removeprefix('file:')}/checkpoint/commits")) == batches
    os.makedirs(f"{scratch}/none")
    spark.read.parquet(f"{sf_small}/spend_lines.parquet").limit(0).coalesce(1).write.parquet(f"{scratch}/empty")
    part = [f for f in os.listdir(f"{scratch}/empty") if f.endswith(".parquet")][0]
    shutil.copy(f"{scratch}/empty/{part}", f"{scratch}/none/spend_lines.parquet")
    assert jobs.monthly_spend_stream_job(spark, f"{scratch}/none").count() == 0


def test_upsert_keeps_the_recorded_layout(spark, scratch):
    from civicledger.sinks.keyed import read_keyed, upsert
    # Made-up keyed rows.
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    table = f"{scratch}/keyed"
    upsert(spark, first, table, ["k"], buckets=3)
    with pytest.raises(ValueError):
        upsert(spark, first, table, ["k"], buckets=5)
    upsert(spark, spark.createDataFrame([(2, "c"), (3, "d")], "k bigint, v string"), table, ["k"])
    assert sorted(read_keyed(spark, table, "k bigint, v string").collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_resumes_after_a_creation_that_stopped_before_its_data(spark, scratch):
    from civicledger.sinks import files
    from civicledger.sinks.keyed import LAYOUT_FILE, read_keyed, upsert
    table = f"{scratch}/keyed"
    # The layout is recorded, then the job stops before writing any data.
    files.write_text(spark, f"{table}/{LAYOUT_FILE}",
                     '{"keys": ["k"], "partition_by": [], "buckets": 2}')
    upsert(spark, spark.createDataFrame([(1, "a")], "k bigint, v string"), table, ["k"])
    upsert(spark, spark.createDataFrame([(1, "b"), (2, "c")], "k bigint, v string"), table, ["k"])
    assert sorted(read_keyed(spark, table, "k bigint, v string").collect()) == [(1, "b"), (2, "c")]
    assert {d for d in files.child_dirs(spark, table)} <= {"key_bucket=0", "key_bucket=1"}


def test_response_stream_keeps_the_latest_usable_fetch_across_batches(spark, scratch):
    import datetime as dt
    from civicledger.sources.tables import schema_of
    src = f"{scratch}/incoming"
    os.makedirs(src)
    t0, t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    # Made-up fetches of one request: the newest usable one arrives first; an older
    # usable one and a newer failed one arrive in the next batch.
    first = [(2, "values", "m1", 1, t1, 200, '[{"timePeriod": "2021"}, {"timePeriod": "2022"}]')]
    second = [(1, "values", "m1", 1, t0, 200, "[]"),
              (3, "values", "m1", 1, t2, 503, "<html>busy</html>"),
              (4, "values", "m1", 1, t2, 200, '[{"timePeriod": "20')]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema_of("api_responses")).coalesce(1) \
            .write.parquet(f"{scratch}/part{i}")
    state = f"{scratch}/state"
    for i in (0, 1):
        part = [f for f in os.listdir(f"{scratch}/part{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/part{i}/{part}", f"{src}/api_responses_{i}.parquet")
        out = jobs.response_stream_ingest(spark, src, state_dir=state).collect()
        assert [(r.response_id, r.records) for r in out] == [(2, 2)]
    quarantined = spark.read.parquet(f"{state}/result_quarantine").collect()
    assert sorted((r.response_id, r.reason) for r in quarantined) == [(3, "status"), (4, "malformed")]
