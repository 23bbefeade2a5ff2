"""A prefix trie of conversations: what many conversations share from their first turn on.

A node stands for a distinct sequence of first turns. Its identity is a hash over the
turns and their places, so a turn's node and its parent are known without the other
turns at hand. Sums over subtrees are taken in bands of a fixed height: a node adds
to its ancestors in its own band only, and what the top nodes of the bands have gathered
is summed in the same way, one level up, before it goes to the band above. Neither the
copies of a node nor the number of levels follows the length of the conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.operators.running import accumulated, numbered
from civicledger.session import cut_lineage

#: Levels of nodes in a band.
BAND = 16
NODE = ["node_high", "node_low"]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes on the way of each conversation: ``conv_id``, ``depth``, the node, its
    parent and the bytes of the node's last text. The root has depth 0."""
    digests = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", "turn", F.octet_length("text").cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(i), "role", "text").alias(name) for i, name in enumerate(("turn_high", "turn_low"))])
    order = ["turn", "turn_high", "turn_low"]
    placed = numbered(digests, "conv_id", order, "depth")
    steps = {n: F.xxhash64(F.lit(i), "depth", "turn_high", "turn_low") for i, n in enumerate(NODE)}
    nodes = accumulated(placed, "conv_id", order, steps, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    roots = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = F.lit(0).cast("long")
    return nodes.select(
        "conv_id", F.col("depth").cast("int").alias("depth"), *NODE,
        *[F.col(n).bitwiseXOR(step).alias(f"parent_{n}") for n, step in steps.items()], "bytes").union(
        roots.select("conv_id", F.lit(0), *[none] * 2, *[F.lit(None).cast("long")] * 2, none))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Sums of the ``values`` of each node and all nodes below it.

    ``nodes`` have the node, ``conv_id`` (the smallest of its conversations), ``depth``
    and the values; ``paths`` have the nodes on the way of each conversation.
    """
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                       *[F.sum(v).alias(v) for v in values])

    band = F.floor(F.col("depth") / BAND).alias("band")
    above = paths.select("conv_id", band, "depth", *NODE)
    inner = cut_lineage(summed(
        nodes.select("conv_id", band, F.col("depth").alias("from"), *values)
        .join(above, ["conv_id", "band"]).filter("depth <= from")))
    if inner.filter(F.col("depth") >= BAND).isEmpty():
        return inner

    def tops(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("depth") % BAND == 0).withColumn("depth", (F.col("depth") / BAND).cast("int"))

    whole = subtree_totals(tops(inner), tops(paths), values).filter("depth > 0")
    handed = whole.select("conv_id", (F.col("depth") - 1).cast("long").alias("band"), *values).join(above, ["conv_id", "band"])
    columns = [*NODE, "conv_id", "depth", *values]
    return summed(inner.select(columns).union(handed.select(columns)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A conversation's turns are taken by ``turn``, nulls first. A null role or text is an
    empty one. Turns with one number are put into the same order in every conversation, and
    repeated rows are turns of their own. Rows without ``conv_id`` are left out.
    ``conversations`` may name more ``conv_id``s: those without turns end at the root.

    Nodes: ``node_high`` and ``node_low`` (the node's identity), ``depth``, ``conv_id`` (the
    smallest of its conversations), ``parent_conv_id`` (that of its parent, null for the root),
    ``n_convs`` (conversations that start with it), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree) and ``saved_bytes`` (text that its subtree would not store again).
    Ends: ``conv_id``, ``node_high`` and ``node_low``. No conversation at all gives no node.
    """
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = cut_lineage(conversation_paths(turns, named))
    parent = [f"parent_{n}" for n in NODE]
    nodes = cut_lineage(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("bytes").alias("bytes"), *[F.max(p).alias(p) for p in parent]))
    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(parent, NODE)]).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = subtree_totals(
        nodes.select(*NODE, "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")),
        paths, ["n_leaves", "saved_bytes"])
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(parent, NODE)], F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.join(totals.select(*NODE, "n_leaves", "saved_bytes"), NODE).join(parents, parent, "left")
            .select(*NODE, "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"))
    ends = paths.groupBy("conv_id").agg(*[F.max_by(n, "depth").alias(n) for n in NODE])
    return trie, ends
