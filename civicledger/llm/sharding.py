"""Deals a table into shards of equal size along a key order.

Shard boundaries come from a histogram sort: exact bytes below candidate keys
are counted over all partitions, the candidates around each wanted boundary are
refined until the boundary is near enough, and only then do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.session import cut_lineage
from civicledger.sources.tables import table_path

#: Hexadecimal digits of a sort key; the digits by which the first count tells
#: keys apart, and by how many each later count refines them.
KEY_DIGITS, FIRST_DIGITS, MORE_DIGITS = 32, 3, 2
#: How far a boundary may lie from its place, as a share of a shard's size.
TOLERANCE = 0.001
#: Bytes that are numbered together in one task.
CHUNK_BYTES = 16 << 20


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards - 1`` keys at which shards 1, 2, ... begin.

    ``keys`` has ``key`` (hexadecimal text of fixed length) and ``size``. Each
    count returns at most ``16 ** MORE_DIGITS`` sums per open boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    slack = tolerance * total / shards
    below, width, found = {"": 0}, FIRST_DIGITS, {}
    while goals:
        rows = keys if "" in below else keys.filter(
            F.substring("key", 1, len(next(iter(below)))).isin(list(below)))
        cells = (rows.groupBy(F.substring("key", 1, width).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
                 .orderBy("cell").collect())
        refined = {}
        for outer, start in below.items():
            inner = [c for c in cells if c.cell.startswith(outer)] if outer else cells
            starts = list(accumulate((c.size for c in inner), initial=start))
            for i in [i for i, goal in goals.items()
                      if starts[0] <= goal < starts[-1] or goal >= starts[-1] == total]:
                at = min(bisect_right(starts, goals[i]) - 1, len(inner) - 1)
                if at < 0:
                    found[i] = ""
                elif min(goals[i] - starts[at], starts[at + 1] - goals[i]) <= slack or inner[at].low == inner[at].high:
                    after = starts[at + 1] - goals[i] < goals[i] - starts[at]
                    found[i] = inner[at].high + "~" if after else inner[at].low
                else:
                    refined[inner[at].cell] = starts[at]
        goals = {i: goal for i, goal in goals.items() if i not in found}
        below, width = refined, min(width + MORE_DIGITS, KEY_DIGITS)
    return [found[i] for i in range(1, shards)]


def shard_of(spark: SparkSession, splitters: list[str]) -> DataFrame:
    """For each leading part of a key (``cell``), the shard in which it begins
    (``base``) and the later boundaries inside it (``inside``): 4096 rows."""
    cells = [f"{i:0{FIRST_DIGITS}x}" for i in range(16 ** FIRST_DIGITS)]
    inside = {}
    for s in splitters:
        inside.setdefault(s[:FIRST_DIGITS], []).append(s)
    rows, base = [], len(inside.get("", []))
    for cell in cells:
        rows.append((cell, base, inside.get(cell, [])))
        base += len(rows[-1][2])
    return spark.createDataFrame(rows, "cell string, base int, inside array<string>")


def shard_rows(rows: DataFrame, shards: int, key_columns: list[str], size: str,
               tolerance: float = TOLERANCE) -> DataFrame:
    """Every row with its ``shard`` (0 to ``shards - 1``) and ``slot`` in it.

    ``size`` names a column of non-null sizes. Rows are ordered by the hash of
    the first key column, then of all of them, so rows equal in the first one lie
    together unless a boundary falls between them; a value that many rows share
    is split like any other range. Slots count from 0 without gaps. Nulls are
    values like others. Rows equal in all key columns stay in one shard. An empty
    table gives an empty one. Columns already named ``shard`` or ``slot`` are
    replaced.
    """
    spark = rows.sparkSession
    digits = [F.lpad(F.hex(F.xxhash64(*columns)), 16, "0") for columns in (key_columns[:1], key_columns)]
    keyed = rows.select(F.struct("*").alias("row"), F.lower(F.concat(*digits)).alias("key"),
                        F.col(size).cast("long").alias("size"))
    keys = cut_lineage(keyed.select("key", "size"))
    cells = F.broadcast(shard_of(spark, find_splitters(keys, shards, tolerance)))
    chunks = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // (shards * CHUNK_BYTES)

    def placed(df: DataFrame) -> DataFrame:
        return (df.withColumn("cell", F.substring("key", 1, FIRST_DIGITS)).join(cells, "cell")
                .withColumn("shard", (F.col("base") + F.size(F.filter(
                    "inside", lambda s: s <= F.col("key")))).cast("int"))
                .withColumn("chunk", F.pmod(F.crc32(F.encode("key", "UTF-8")), F.lit(chunks)))
                .drop("cell", "base", "inside"))

    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed(keys).groupBy("shard", "chunk").count()
              .select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "chunk").orderBy("key")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    return (placed(keyed).withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "chunk"])
            .select(*[F.col("row")[c].alias(c) for c in kept], "shard",
                    (F.col("start") + F.col("place")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal bytes: sizes, checksums and places.

    A document's size is its text's UTF-8 bytes (none for a null text) plus 8.
    Documents with equal texts lie together.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"))
    return (shard_rows(documents, shards, ["text", "doc_id"], "size")
            .select("doc_id", "size", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
                    F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
