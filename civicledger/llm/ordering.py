"""Writes token sequences in training order, for sequential reading.

Documents become sequences of one length, numbered without gaps. A keyed permutation of
these numbers gives every sequence its slot in the training order. Slots are cut into
shards of equal length, so a slot alone tells the shard and the row, and a reader that
stopped can go on from any slot.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.llm.bpe import PATTERN, RANKS_FILE
from civicledger.session import shuffles_freed, work_dir
from civicledger.sources.tables import table_path

#: Tokens in a sequence, and sequences in a shard (32 MiB of token IDs).
SEQUENCE_TOKENS, SHARD_ROWS = 256, 65_536
#: Stored after every document and in free places. The vocabulary leaves it free.
END_OF_TEXT = 50256
TOKEN = np.dtype("<u2")
#: Turns in which the shards are written, so that only a part of all sequences is in shuffle files at a time.
TURNS = 3
ROUNDS = 4


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count - 1``, applied to ``numbers``.

    A Feistel network permutes the numbers of the next even count of bits; those
    that it leads beyond ``count`` go through it again until they are below.
    """
    half = np.uint64(max(1, -(-(count - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, beyond = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while beyond.any():
        left, right = out[beyond] >> half, out[beyond] & low
        for i in range(ROUNDS):
            mixed = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[beyond] = (left << half) | right
        beyond = out >= count
    return out.astype(np.int64)


def sequences(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Each text's token IDs and an end mark, cut into sequences.

    The result has ``doc_id``, ``part`` (its place in the document), ``n_tokens``,
    ``tokens`` (binary), and the ``task`` that made the sequence with its ``place``
    among those of the task. A null text is an end mark only.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    stride = SEQUENCE_TOKENS * TOKEN.itemsize

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = []
                for doc_id, text in batch.iloc[i:i + 256].itertuples(index=False):
                    data = np.array([*encoding.encode_ordinary(text or ""), END_OF_TEXT], TOKEN).tobytes()
                    rows += [(doc_id, at // stride, data[at:at + stride]) for at in range(0, len(data), stride)]
                out = pd.DataFrame(rows, columns=["doc_id", "part", "tokens"])
                yield out.assign(n_tokens=out["tokens"].str.len() // TOKEN.itemsize, task=task,
                                 place=np.arange(made, made + len(out)))
                made += len(out)

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, part long, n_tokens int, tokens binary, task int, place long")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard:08d}.tokens"


def write_shards(numbered: DataFrame, count: int, folder: str, key: int) -> None:
    """Write ``count`` sequences (``number``, ``tokens``) to the shards of their slots.

    What a task sends to a shard travels as one compressed piece. A shard is put
    together in memory, which its fixed length bounds, and gets its name when it is
    complete, so a repeated attempt only writes the same file again. Every turn writes
    its share of the shards and then frees its shuffle files.
    """
    shards = -(-count // SHARD_ROWS)
    turns = min(TURNS, shards)
    filling = np.array([END_OF_TEXT], TOKEN)
    rows_in_shard, width = SHARD_ROWS, SEQUENCE_TOKENS

    def deal(turn: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            slots = permute(batch["number"].to_numpy(), count, key)
            order = np.argsort(slots)
            order = order[slots[order] // rows_in_shard % turns == turn]
            if not len(order):
                continue
            slots, tokens = slots[order], batch["tokens"].to_numpy()[order]
            found, starts = np.unique(slots // rows_in_shard, return_index=True)
            pieces = []
            for shard, a, b in zip(found.tolist(), starts, [*starts[1:], len(slots)]):
                lengths = np.array([len(t) // TOKEN.itemsize for t in tokens[a:b]], "<i4")
                places = (slots[a:b] - shard * rows_in_shard).astype("<i4")
                pieces.append((shard, b - a, pack(places.tobytes() + lengths.tobytes() + b"".join(tokens[a:b]))))
            yield pd.DataFrame(pieces, columns=["shard", "sequences", "piece"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, table, written = zstandard.ZstdDecompressor().decompress, None, 0
        for batch in batches:
            for shard, held, piece in batch.itertuples(index=False):
                if table is None:
                    own = shard
                    table = np.full((min(rows_in_shard, count - own * rows_in_shard), width), filling, TOKEN)
                data = unpack(piece)
                places, lengths = np.frombuffer(data, "<i4", 2 * held).reshape(2, held)
                inside = np.arange(width) < lengths[:, None]
                block = np.full((held, width), filling, TOKEN)
                block[inside] = np.frombuffer(data, TOKEN, offset=8 * held)
                table[places] = block
                written += held
        if table is not None:
            store, root = fs.FileSystem.from_uri(folder)
            store.create_dir(root, recursive=True)
            draft = f"{root}/.{own:08d}-{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(table)
            store.move(draft, shard_path(root, own))
            yield pd.DataFrame({"sequences": [written]})

    written = 0
    with shuffles_freed(numbered.sparkSession):
        for turn in range(turns):
            dealt = numbered.mapInPandas(partial(deal, turn), "shard int, sequences int, piece binary")
            written += (dealt.repartitionById(-(-shards // turns), F.floor(F.col("shard") / turns).cast("int"))
                        .mapInPandas(write, "sequences long").agg(F.sum("sequences")).first()[0])
    if written != count:
        raise RuntimeError(f"{written} of {count} sequences were written to {folder}")


def write_in_order(documents: DataFrame, folder: str, ranks_path: str, key: int = 0) -> DataFrame:
    """Write all documents (``doc_id``, ``text``) as shards in ``folder``; returns where
    each sequence is.

    The result has ``slot``, ``doc_id``, ``part`` (its place in the document),
    ``n_tokens`` without filling, ``path`` and ``row``. Slot s is row
    ``s % SHARD_ROWS`` of shard ``s // SHARD_ROWS``. A table read in the same
    partitions and the same ``key`` give the same order. Rows that share an ID, or
    have none, are documents of their own; a very long text is many sequences, spread
    over all shards; an empty table writes nothing. Executors write the files through
    the folder's file system. Sequences are encoded once and kept in the shared
    checkpoint folder, as their number must be known before the first slot is.
    """
    spark = documents.sparkSession
    staged = f"{work_dir(spark, 'encoded')}/sequences"
    sequences(documents, ranks_path).write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = encoded.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = encoded.join(F.broadcast(starts), "task").withColumn("number", F.col("start") + F.col("place"))
    count = encoded.count()
    if count:
        write_shards(numbered.select("number", "tokens"), count, folder, key)

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, key))

    shard = F.floor(F.col("slot") / SHARD_ROWS)
    return numbered.select(slot("number").alias("slot"), "doc_id", "part", "n_tokens").select(
        "*", F.format_string("%s/%08d.tokens", F.lit(folder), shard).alias("path"), (F.col("slot") % SHARD_ROWS).alias("row"))


def read_slots(folder: str, first: int = 0) -> Iterator[np.ndarray]:
    """Token IDs of all sequences from slot ``first`` on, in order, a shard at a time."""
    store, root = fs.FileSystem.from_uri(folder)
    shard, row = divmod(first, SHARD_ROWS)
    while store.get_file_info(shard_path(root, shard)).type == fs.FileType.File:
        yield read_rows(shard_path(folder, shard), row)
        shard, row = shard + 1, 0


def read_rows(path: str, first: int = 0, count: int | None = None) -> np.ndarray:
    """Token IDs of ``count`` sequences of a shard from row ``first`` on, in order."""
    store, inner = fs.FileSystem.from_uri(path)
    stride = SEQUENCE_TOKENS * TOKEN.itemsize
    with store.open_input_file(inner) as file:
        rows = file.size() // stride - first
        data = file.read_at(stride * (rows if count is None else min(count, rows)), stride * first)
    return np.frombuffer(data, TOKEN).reshape(-1, SEQUENCE_TOKENS)


def ordered_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents in training order and say where each sequence is.

    The shards go to ``folder``, by default a new one under the shared checkpoint
    folder; the vocabulary is the ranks file in the folder ``TOKENIZER_DIR``.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return write_in_order(documents, folder or work_dir(spark, "sequences"),
                          os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
