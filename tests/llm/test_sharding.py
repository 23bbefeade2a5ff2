from collections import defaultdict

from pyspark.sql import functions as F

from civicledger.llm.sharding import shard_documents, shard_rows


def check(rows, shards, most):
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["bytes"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    wanted = sum(sizes.values()) / shards
    assert all(abs(sizes[i] - wanted) <= most for i in range(shards))


def test_equal_bytes_and_gapless_slots(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"),
        (F.col("id") % 90 + 8).alias("bytes"))
    got = shard_rows(rows, 7, ["text", "doc_id"], "bytes").collect()
    assert len(got) == 4000
    check(got, 7, 2 * 98)
    assert sorted(map(str, got)) == sorted(map(str, shard_rows(
        rows.repartition(5), 7, ["text", "doc_id"], "bytes").collect()))


def test_documents(spark, sf_small):
    got = shard_documents(spark, sf_small).withColumnRenamed("size", "bytes").collect()
    check(got, 24, max(r["bytes"] for r in got))


def test_odd_rows_and_empty_tables(odd_documents):
    sized = odd_documents.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    got = shard_rows(sized, 3, ["text", "doc_id"], "bytes")
    assert got.columns == [c for c in sized.columns if c != "shard"] + ["shard", "slot"]
    assert got.count() == sized.count()
    assert shard_rows(sized.limit(0), 3, ["text", "doc_id"], "bytes").count() == 0
