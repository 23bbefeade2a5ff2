"""Publishing sinks: per-group extracts, partitioned tables and bundles, with a hot key."""

import os

import pytest
from pyspark.sql import functions as F

from civicledger.sinks import publish


def _skewed(spark):
    # Made-up rows: key 'hot' holds 3,000 of them, one row has no key, 40 small groups hold 5 each.
    hot = spark.range(0, 3000, numPartitions=6).select(F.lit("hot").alias("g"), F.col("id"))
    small = spark.range(3000, 3200, numPartitions=2).select(
        (F.col("id") % 40).cast("string").alias("g"), F.col("id"))
    none = spark.createDataFrame([(None, 9000)], "g string, id bigint")
    return hot.unionByName(small).unionByName(none)


def _data_files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


@pytest.fixture()
def small_advisory_size(spark):
    """Make the test data big enough, relative to the target task size, to show a split."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")
    yield
    spark.conf.set(key, before)


def test_write_per_group_splits_a_hot_group_and_keeps_every_row(spark, scratch, small_advisory_size):
    df = _skewed(spark)
    path = f"{scratch}/extracts"
    publish.write_per_group(df, path, "g", order=["id"])
    back = spark.read.schema("id bigint, g string").parquet(path)
    assert sorted(back.collect(), key=repr) == sorted(df.select("id", "g").collect(), key=repr)
    assert len(_data_files(f"{path}/g=hot")) > 1
    fragmented = [g for g in range(40) if len(_data_files(f"{path}/g={g}")) > 1]
    assert len(fragmented) < 20
    # Each file of the hot group is a sorted run.
    for name in _data_files(f"{path}/g=hot"):
        ids = [r.id for r in spark.read.parquet(f"{path}/g=hot/{name}").collect()]
        assert ids == sorted(ids)


def test_publish_partitions_spreads_a_large_partition_and_replaces_only_written_ones(
        spark, scratch, small_advisory_size):
    df = _skewed(spark).withColumn("part", F.when(F.col("g") == "hot", "big").otherwise("rest"))
    path = f"{scratch}/table"
    publish.publish_partitions(df, path, ["part"])
    assert len(_data_files(f"{path}/part=big")) > 1
    assert spark.read.parquet(path).count() == df.count()
    publish.publish_partitions(df.filter("part = 'rest'").limit(2), path, ["part"], num_partitions=2)
    stored = spark.read.parquet(path)
    assert stored.filter("part = 'rest'").count() == 2
    assert stored.filter("part = 'big'").count() == 3000


def test_bundle_new_refuses_a_non_empty_bundle(spark, scratch):
    bundle = f"{scratch}/bundle"
    one = spark.range(3)
    out = publish.write_bundle(spark, {"a": one}, bundle, mode="new")
    assert {r.table_name: r.rows for r in out.collect()} == {"a": 3}
    with pytest.raises(publish.BundleNotEmptyError):
        publish.write_bundle(spark, {"b": one}, bundle, mode="new")
    publish.write_bundle(spark, {"b": spark.range(5)}, bundle, mode="existing")
    assert publish.read_bundle_table(spark, bundle, "a").count() == 3
    assert publish.read_bundle_table(spark, bundle, "b").count() == 5


def test_write_per_group_replaces_the_whole_extract_set(spark, scratch):
    path = f"{scratch}/extracts"
    # Made-up groups: the second run no longer has group 'b'.
    publish.write_per_group(spark.createDataFrame([("a", 1), ("b", 2)], "g string, v bigint"), path, "g")
    publish.write_per_group(spark.createDataFrame([("a", 3)], "g string, v bigint"), path, "g")
    assert sorted(spark.read.parquet(path).collect()) == [(3, "a")]


def test_a_stop_between_two_tables_leaves_the_old_bundle(spark, scratch):
    bundle = f"{scratch}/bundle"
    publish.write_bundle(spark, {"a": spark.range(3), "b": spark.range(4), "old": spark.range(1)}, bundle)
    stops = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish.write_bundle(spark, {"a": spark.range(30), "b": stops}, bundle, replace=True)
    read = lambda name: publish.read_bundle_table(spark, bundle, name).count()
    assert (read("a"), read("b")) == (3, 4)
    publish.write_bundle(spark, {"a": spark.range(30), "b": spark.range(40)}, bundle, replace=True)
    assert (read("a"), read("b")) == (30, 40)
    assert set(publish.bundle_tables(spark, bundle)) == {"a", "b"}


def test_only_changed_extracts_are_written_again(spark, scratch):
    path = f"{scratch}/extracts"
    # Made-up groups, one of them without a key; then 'b' changes, 'c' goes and 'd' comes.
    first = [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)]
    second = [("a", 1), ("a", 1), ("b", 5), ("d", 6), (None, 4)]
    schema = spark.createDataFrame(first, "g string, v bigint").schema
    files_of = lambda: {g: sorted(_data_files(f"{path}/{g}")) for g in os.listdir(path) if g.startswith("g=")}
    publish.update_per_group(spark.createDataFrame(first, schema), path, "g", order=["v"])
    before = files_of()
    changes = publish.update_per_group(spark.createDataFrame(second, schema), path, "g", order=["v"])
    assert {r.g: r.change for r in changes.collect()} == {
        "a": "unchanged", "b": "changed", "c": "removed", "d": "added", None: "unchanged"}
    after = files_of()
    assert {g for g in after if before.get(g) != after[g]} == {"g=b", "g=d"}
    assert sorted(map(str, publish.read_groups(spark, path, "g", schema).select("g", "v").collect())) == sorted(
        map(str, spark.createDataFrame(second, schema).collect()))
