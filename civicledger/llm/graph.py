"""Connected components of a link table, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one orderable type, the linked nodes. The
    result has ``node`` and ``component``; nodes without a link to another node,
    and component minima themselves, are not in it. Links with a null end are
    ignored.

    Every pass hangs the larger neighbours of each node, then its smaller ones,
    onto the smallest node next to it, until every node hangs on its component's
    minimum; the passes needed grow with the logarithm of the component size.
    The links of each pass are kept in the shared checkpoint folder. Both joins
    pair the links with one row per node, so a node with very many links is
    split by the skew handling of adaptive execution.
    """
    a, b = links.columns
    links = cut_lineage(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    while True:
        stray = (links.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").select("node")
                 .union(links.select("node").join(links.select(F.col("to").alias("node")),
                                                  "node", "left_semi")))
        if stray.isEmpty():
            return links.withColumnRenamed("to", "component")
        both = links.union(links.select("to", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        links = (both.filter("to > node").join(lowest, "node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = links.groupBy("node").agg(F.min("to").alias("low"))
        links = cut_lineage(
            links.join(lowest, "node")
            .select(F.explode(F.array(F.struct(F.col("to").alias("node"), F.col("low").alias("to")),
                                      F.struct("node", F.col("low").alias("to")))).alias("link"))
            .select("link.*").filter("node != to").distinct())
