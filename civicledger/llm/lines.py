"""Removes lines that nearly repeat, keeping one of each group over all documents.

Lines are compared by the sets of their shingles of ``SHINGLE`` characters. MinHash
signatures in bands propose which lines to compare, the exact Jaccard similarity of
the sets decides, and linked lines form groups. Spark spreads the lines and deals the
buckets of the bands to tasks; signatures and comparisons run in numpy there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.blocks import deal_blocks, merge_labels, sent_if_small
from civicledger.llm.graph import connected_components
from civicledger.session import bound_batches, cut_lineage, shuffles_freed
from civicledger.sources.tables import table_path

SIMILARITY = 0.8
#: Characters in a shingle: lines of 50 characters are still similar with one changed.
SHINGLE = 5
#: Bands of a signature and minima in a band: 99.8% of the pairs just at the similarity
#: agree in a band.
BANDS, MINIMA = 12, 4
#: Bytes that are hashed at a time.
PIECE_BYTES = 1 << 20
#: Bytes of lines that are compared with as many others in one task, what a line weighs
#: beside its bytes, and shingles that are counted at a time.
BLOCK_BYTES, LINE_BYTES, COLUMNS = 2 << 20, 1024, 4096
#: Lines of a bucket up to which its pairs are compared one by one.
FEW = 32
#: Minima of which a sketch has four bits each, and in how many of them two lines of a bucket
#: may differ: less than one in 1,000 pairs just at the similarity differs in more.
SKETCHED, DIFFERENT = 16, 8
#: Lines whose sketches are compared with as many others in one task, and pairs at a time.
BLOCK_MEMBERS, SKETCH_PAIRS = 50_000, 1 << 20
#: Buckets or lines whose numbers are sent to every task; more are joined by shuffling.
BUCKETS = 1_000_000
#: Bytes of marks that are sent to every task; more are joined by shuffling.
MARK_BYTES = 32 << 20


def spread_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``place``, ``line`` (binary) and its hash ``key``, for every line
    that is not blank."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .filter(F.trim("line") != "")
            .select("doc_id", "place", F.xxhash64("line").alias("key"),
                    F.encode(F.make_valid_utf8("line"), "UTF-8").alias("line")))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread hashes of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def characters(data: bytes) -> np.ndarray:
    """The characters of UTF-8 text, as numbers."""
    return np.frombuffer(data, np.uint8) if data.isascii() else np.frombuffer(data.decode().encode("utf-32-le"), "<u4")


def shingles(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the shingle that begins at each character."""
    count = len(text) - SHINGLE + 1
    hashes = text[:count].astype(np.uint64)
    for i in range(1, SHINGLE):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += text[i:i + count]
    return hashes


def shingle_set(line: bytes) -> np.ndarray:
    """The different shingles of a line, sorted. For one line, this is faster than ``np.unique``."""
    hashes = shingles(characters(line))
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def signatures(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bands of each line's MinHash signature, and a sketch of it in 64 bits.

    Lines are no shorter than a shingle.
    """
    data = b"".join(lines)
    text, ends = characters(data), np.cumsum([len(line) for line in lines])
    if len(text) < len(data):
        ends = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[ends - 1]
    # Segments alternate between a line's shingles and those that reach into the next line.
    cuts = np.column_stack([np.append(0, ends[:-1]), ends - SHINGLE + 1]).ravel()[:-1]
    hashes = np.empty(len(text) - SHINGLE + 1, np.uint32)
    for i in range(0, len(hashes), PIECE_BYTES):
        hashes[i:i + PIECE_BYTES] = mixed(shingles(text[i:i + PIECE_BYTES + SHINGLE - 1])) >> np.uint64(32)
    # Odd factors order the hashes anew each time. Exclusive or would keep neighbours
    # together, and the minima of a short line would often be the same shingle.
    draws = np.random.default_rng(0).integers(0, 1 << 32, (BANDS, MINIMA), np.uint32) | np.uint32(1)
    bands = np.empty((len(lines), BANDS), np.uint64)
    sketch = np.zeros(len(lines), np.uint64)
    turned = np.empty_like(hashes)
    for b in range(BANDS):
        band = np.full(len(lines), b, np.uint64)
        for i, draw in enumerate(draws[b]):
            np.multiply(hashes, draw, out=turned)
            least = np.minimum.reduceat(turned, cuts)[::2]
            band = mixed(band ^ least)
            # The sketch takes the first minimum of every band, then the second ones.
            if (place := i * BANDS + b) < SKETCHED:
                sketch |= mixed(least.astype(np.uint64)) >> np.uint64(60) << np.uint64(4 * place)
        bands[:, b] = band
    return bands.view(np.int64), sketch.view(np.int64)


def signed_lines(lines: DataFrame) -> DataFrame:
    """``key``, ``bytes``, ``sketch`` and ``bands`` of every different line that has a shingle."""
    names = [f"band{b}" for b in range(BANDS)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["line"].str.len().to_numpy(np.int64)
            piece = np.cumsum(size) // PIECE_BYTES
            for _, rows in batch.groupby(piece):
                bands, sketch = signatures(rows["line"].tolist())
                yield pd.DataFrame(bands, rows.index, names).assign(key=rows["key"], bytes=size[rows.index], sketch=sketch)

    signed = (lines.filter(F.length(F.decode("line", "UTF-8")) >= SHINGLE).select("key", "line")
              .mapInPandas(run, ", ".join(f"{n} long" for n in [*names, "key", "bytes", "sketch"])))
    return signed.distinct().select("key", "bytes", "sketch", F.array(*names).alias("bands"))


def alike(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of shingle sets at the similarity or above it."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one line only adds to no pair.
    repeats = times > 1
    owner, column = owner[repeats[column]], (np.cumsum(repeats) - 1)[column[repeats[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(repeats.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(repeats.sum()) - start)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    # Shared / (one + other - shared) >= similarity, without a division that rounds.
    return np.nonzero(np.triu(shared * (1 + SIMILARITY) >= SIMILARITY * (sizes[:, None] + sizes) - 1e-3, 1))


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted shingle sets are at the similarity or above it."""
    size = len(one) + len(other)
    if min(len(one), len(other)) * (1 + SIMILARITY) < SIMILARITY * size - 1e-3:
        return False
    both = np.concatenate((one, other))
    both.sort(kind="stable")
    return np.count_nonzero(both[1:] == both[:-1]) * (1 + SIMILARITY) >= SIMILARITY * size - 1e-3


def linked_lines(block: pd.DataFrame) -> pd.DataFrame:
    """Links that join all similar lines of a block that share a ``band``.

    In small buckets, only pairs that nothing has joined yet are compared, and each once.
    """
    number, keys = pd.factorize(block["key"])
    first = np.unique(number, return_index=True)[1]
    sets = [shingle_set(line) for line in block["line"].iloc[first]]
    order = np.argsort(block["band"].to_numpy(), kind="stable")
    starts = np.flatnonzero(np.diff(block["band"].to_numpy()[order])) + 1
    buckets = np.split(number[order], starts)
    trees, apart = list(range(len(keys))), set()
    for pair in chain.from_iterable(combinations(sorted(b.tolist()), 2) for b in buckets if len(b) <= FEW):
        one, other = pair
        while trees[one] != one:
            one = trees[one]
        while trees[other] != other:
            other = trees[other]
        if one != other and pair not in apart:
            if similar(sets[pair[0]], sets[pair[1]]):
                trees[max(one, other)] = min(one, other)
            else:
                apart.add(pair)
    labels = np.arange(len(keys))
    merge_labels(labels, labels.copy(), np.array(trees))
    for members in buckets:
        if len(members) > FEW and (labels[members] != labels[members[0]]).any():
            a, b = alike([sets[i] for i in members])
            merge_labels(labels, members[a], members[b])
    moved = labels != np.arange(len(keys))
    return pd.DataFrame({"a": keys[moved], "b": keys[labels[moved]]})


def line_groups(lines: DataFrame) -> DataFrame:
    """``key`` and ``group`` of lines that are similar to another line.

    All lines of a band's bucket are compared. Buckets of the same lines count once.
    A bucket too large for a task is compared in blocks. Lines that only happen to agree
    in a band are known by their sketches and left out, so their texts stay where they are.
    """
    signed = cut_lineage(signed_lines(lines))
    bands = signed.select("key", "bytes", "sketch", F.explode("bands").alias("band"))
    # For two lines, exclusive or leaves the bits in which their sketches differ.
    unlike = reduce(Column.bitwiseOR, [F.shiftrightunsigned(F.bit_xor("sketch"), i) for i in range(4)])
    unlike = F.bit_count(unlike.bitwiseAND(F.lit(0x1111111111111111)))
    buckets = (bands.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor("key").alias("lines"), unlike.alias("unlike"))
               .filter((F.col("n") > 2) | (F.col("n") == 2) & (F.col("unlike") <= DIFFERENT)).groupBy("n", "lines").agg(F.min("band").alias("band")).select("band"))
    # Sent to the tasks, they spare the many bands of lines that are like no other a second shuffle.
    buckets = sent_if_small(cut_lineage(buckets), BUCKETS)
    members = cut_lineage(like_members(cut_lineage(bands.join(buckets, "band"))))
    return connected_components(compared_lines(members, lines)).toDF("key", "group")


def like_members(members: DataFrame) -> DataFrame:
    """The lines of each bucket whose sketch is like that of another line in it."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(block), bool)
        sketch = block["sketch"].to_numpy().view(np.uint64)
        for places in block.groupby("band").indices.values():
            step = 1 + SKETCH_PAIRS // len(places)
            for i in range(0, len(places), step):
                unlike = sketch[places[i:i + step], None] ^ sketch[places]
                unlike |= unlike >> np.uint64(1)
                unlike |= unlike >> np.uint64(2)
                like = np.bitwise_count(unlike & np.uint64(0x1111111111111111)) <= DIFFERENT
                # Each line is like itself.
                found[places[i:i + step]] = like.sum(axis=1) > 1
        return block.loc[found, ["band", "key", "bytes"]]

    cells = 1 + members.count() // BLOCK_MEMBERS
    dealt = deal_blocks(members.withColumn("cell", F.pmod("band", F.lit(cells))), ["cell"], "key", 2 * BLOCK_MEMBERS)
    return (dealt.select("cell", "first", "second", "band", "key", "bytes", "sketch").groupBy("cell", "first", "second")
            .applyInPandas(run, "band long, key long, bytes long").distinct()
            .withColumn("weight", F.col("bytes") + LINE_BYTES))


def compared_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all similar lines of each bucket.

    Only texts that a bucket waits for are shuffled.
    """
    cells = 1 + (members.agg(F.sum("weight")).first()[0] or 0) // BLOCK_BYTES
    dealt = deal_blocks(members.select("band", "key", "weight", F.pmod("band", F.lit(cells)).alias("cell")),
                        ["cell"], "key", 2 * BLOCK_BYTES, "weight")
    wanted = sent_if_small(members.select("key").distinct(), BUCKETS)
    texts = lines.select("key", "line").join(wanted, "key", "left_semi").dropDuplicates(["key"])
    return (dealt.select("cell", "first", "second", "band", "key").join(texts, "key")
            .groupBy("cell", "first", "second").applyInPandas(linked_lines, "a long, b long"))


def marked_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``_marks`` (one character for each line up to the last that goes: 1 if
    it goes) and ``_gone`` (their number) of documents that lose lines."""
    lines = spread_lines(documents)
    places = cut_lineage(lines.select("doc_id", "place", "key").filter("doc_id IS NOT NULL"))
    groups = sent_if_small(line_groups(lines))
    placed = places.join(groups, "key", "left").select(
        "doc_id", "place", F.coalesce("group", "key").alias("group"))
    first = (placed.groupBy("group").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("group", "first"))
    repeats = (placed.join(first, "group").filter(F.struct("doc_id", "place") != F.col("first"))
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("gone")))
    marks = F.array_join(F.transform("gone", lambda place, i: F.concat(
        F.repeat(F.lit("0"), place - F.when(i > 0, F.element_at("gone", i)).otherwise(-1) - 1), F.lit("1"))), "")
    marked = cut_lineage(repeats.select("doc_id", F.encode(marks, "UTF-8").alias("_marks"),
                                        F.size("gone").alias("_gone")))
    small = (marked.agg(F.sum(F.length("_marks") + 32)).first()[0] or 0) <= MARK_BYTES
    return F.broadcast(marked) if small else marked


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that nearly repeat an earlier one, and ``dropped``,
    the number of lines that went.

    Of a group of similar lines, the one with the smallest ``doc_id``, and the first
    in that document, stays. Lines shorter than a shingle repeat only if they are
    equal. Blank lines, null texts and the order of lines stay as they are. A document
    may end up with an empty text. Rows that share a ``doc_id`` are copies of one
    document and are treated alike; rows without one keep their lines. A column named
    ``dropped`` is replaced.
    """
    bound_batches(documents.sparkSession)
    with shuffles_freed(documents.sparkSession):
        marked = marked_lines(documents.select("doc_id", "text"))
    # Names that no column of the documents has.
    marks, gone = (f"{name}_{uuid.uuid4().hex}" for name in ("marks", "gone"))
    marked = marked.withColumnsRenamed({"_marks": marks, "_gone": gone})
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i:
                                 F.substring(marks, i + 1, F.lit(1)) != F.lit(b"1")), "\n")
    columns = [c for c in documents.columns if c != "dropped"]
    return documents.join(marked, "doc_id", "left").select(
        *[F.when(F.col(marks).isNull(), F.col(c)).otherwise(kept).alias(c) if c == "text" else c for c in columns],
        F.coalesce(gone, F.lit(0)).alias("dropped"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without nearly repeated lines."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_lines(documents.select("doc_id", "text"))
