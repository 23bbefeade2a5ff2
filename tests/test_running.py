"""Places in groups that lie in several blocks."""

from civicledger.operators.running import numbered


def test_places_in_a_large_group(spark):
    """Rows of one key lie in several blocks and are still numbered without gaps."""
    rows = spark.range(20000).selectExpr("IF(id % 3 = 0, id, 1) AS key", "hash(id) AS turn", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = numbered(rows, "key", ["turn", "id"], "place").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got[got["key"] == 1]["block"].nunique() > 2
    wanted = got.sort_values(["key", "turn", "id"]).groupby("key").cumcount() + 1
    assert (got["place"] == wanted.reindex(got.index)).all()
