import os
import tempfile

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from civicledger.llm import ordering
from civicledger.llm.bpe import PATTERN, RANKS_FILE, Vocabulary


def test_permutation():
    for count in (1, 2, 3, 1000, 4097):
        got = ordering.permute(np.arange(count), count, 5)
        assert sorted(got.tolist()) == list(range(count))
    assert (ordering.permute(np.arange(4097), 4097, 5) != ordering.permute(np.arange(4097), 4097, 6)).any()


def test_round_trip(odd_documents, monkeypatch):
    monkeypatch.setattr(ordering, "SHARD_ROWS", 100)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = Vocabulary.load(ranks).tokens | {ordering.END_OF_TEXT: b""}
    folder = f"file://{tempfile.mkdtemp()}"
    placed = ordering.write_in_order(odd_documents, folder, ranks).collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    texts, wanted = {}, {}
    for r in sorted(placed, key=lambda r: r.part):
        row = ordering.read_rows(r.path, r.row, 1)[0]
        assert (row[r.n_tokens:] == ordering.END_OF_TEXT).all()
        texts[r.doc_id] = texts.get(r.doc_id, b"") + b"".join(tokens[t] for t in row.tolist())
    for r in odd_documents.collect():
        wanted[r.doc_id] = wanted.get(r.doc_id, "") + (r.text or "")
    assert {k: len(v) for k, v in texts.items()} == {k: len(v.encode()) for k, v in wanted.items()}
    assert all(texts[k].decode() == wanted[k] for k in wanted if k != 6)
    paths = sorted({r.path for r in placed})
    assert len(paths) > 1 and all(len(ordering.read_rows(p)) == 100 for p in paths[:-1])
    assert all(r.path == paths[r.slot // 100] and r.row == r.slot % 100 for r in placed)
    whole = np.concatenate([ordering.read_rows(p) for p in paths])
    for first in (0, 99, 100, 157, len(placed) - 1):
        assert np.array_equal(np.concatenate(list(ordering.read_slots(folder, first))), whole[first:])


def slow_slot(number, count, key):
    """The permutation of one number, in plain integers."""
    half = max(1, -(-(count - 1).bit_length() // 2))
    low, whole = 2 ** half - 1, 2 ** 64
    while True:
        left, right = number >> half, number & low
        for i in range(ordering.ROUNDS):
            mixed = (right + key + i * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 % whole
            mixed = (mixed ^ mixed >> 29) * 0x94D049BB133111EB % whole
            left, right = right, left ^ (mixed >> 32 & low)
        number = left << half | right
        if number < count:
            return number


def test_order_is_that_of_a_plain_loop(table, sentence, monkeypatch):
    monkeypatch.setattr(ordering, "SHARD_ROWS", 64)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    words = {word: rank for rank, word in Vocabulary.load(ranks).tokens.items()}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=words, special_tokens={}).encode_ordinary
    documents = table([(i, sentence(i, 1 + i * 37 % 400), "en", "a") for i in range(150)]).coalesce(1)
    wanted = []
    for r in documents.collect():
        tokens = [*encode(r.text), ordering.END_OF_TEXT]
        wanted += [(r.doc_id, at // 256, tokens[at:at + 256]) for at in range(0, len(tokens), 256)]
    order = {slow_slot(i, len(wanted), 9): w for i, w in enumerate(wanted)}
    folder = f"file://{tempfile.mkdtemp()}"
    placed = ordering.write_in_order(documents, folder, ranks, key=9).collect()
    assert {r.slot: (r.doc_id, r.part, r.n_tokens) for r in placed} == {s: (d, p, len(t)) for s, (d, p, t) in order.items()}
    rows = np.concatenate(list(ordering.read_slots(folder)))
    assert all(rows[s, :len(t)].tolist() == t for s, (_, _, t) in order.items())


def test_a_shuffle_holds_a_part_of_the_sequences(table, sentence, monkeypatch):
    monkeypatch.setattr(ordering, "SHARD_ROWS", 20)
    documents = table([(i, sentence(i, 5), "en", "a") for i in range(190)])
    held, frame, deal = [], type(documents), type(documents).repartitionById

    def counted(pieces, *args):
        held.append(pieces.agg(F.sum("sequences")).first()[0])
        return deal(pieces, *args)

    monkeypatch.setattr(frame, "repartitionById", counted)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    assert ordering.write_in_order(documents, f"file://{tempfile.mkdtemp()}", ranks).count() == 190
    assert sum(held) == 190 and max(held) <= 80


def test_empty_table(odd_documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    assert ordering.write_in_order(odd_documents.limit(0), f"file://{tempfile.mkdtemp()}", ranks).count() == 0
