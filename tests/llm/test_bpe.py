import os
import sys

import numpy as np
import pytest
import tiktoken

from civicledger.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def peer(vocabulary):
    return tiktoken.Encoding("peer", pat_str=bpe.PATTERN, special_tokens={},
                             mergeable_ranks={w: r for r, w in vocabulary.tokens.items()})


def test_perfect_hash_is_minimal(vocabulary):
    places = {vocabulary.words.place(w) for w in vocabulary.tokens.values()}
    assert places == set(range(len(vocabulary.tokens)))


def run(spark, vocabulary, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode(rows, vocabulary, ["doc_id"])
    got = encoded.select("*", bpe.decode(vocabulary, spark)("token_ids").alias("back")).orderBy("doc_id").collect()
    return [(np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.back).decode()) for r in got]


def test_same_ids_as_the_peer_library(spark, vocabulary, peer, sentence):
    texts = [None, "", "a", "don't  stop\n\n  now ", "<|endoftext|>", "x" * 3000, "é漢字🙂   ١٢٣ ½", sentence(1, 3000),
             "\x1c\x1d\x1e\x1f\x85 \x0b\x0c", "日本語" * 400]
    for text, (ids, back) in zip(texts, run(spark, vocabulary, texts)):
        assert ids == peer.encode_ordinary(text or "") and back == (text or "")


def test_every_character(spark, vocabulary, peer):
    points = [c for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}1 {chr(c)} " for c in points[i:i + 500]) for i in range(0, len(points), 500)]
    wrong = [i for i, (text, (ids, back)) in enumerate(zip(texts, run(spark, vocabulary, texts)))
             if ids != peer.encode_ordinary(text) or back != text]
    assert not wrong
