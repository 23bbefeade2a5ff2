import math
import re
from collections import Counter, defaultdict

import pytest

from civicledger.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def slow_ranks(documents, items, best=10):
    counts = [(i, Counter(terms_of(text))) for i, text in documents]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        if item is not None:
            wanted[item] |= set(terms_of(text))
    out = []
    for item, terms in wanted.items():
        found = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, rank, None if missing else i, -score)
                for rank, (score, missing, i) in enumerate(sorted(found)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows(sentence):
    texts = [sentence(i, 3 + i % 40) for i in range(150)]
    documents = [*enumerate(texts), *((200 + i, texts[i % 3]) for i in range(30)), (None, texts[5]), (7, texts[7]),
                 (300, None), (301, ""), (302, "!? \n"), (303, "Été été ÉTÉ naïve—naïve 日本語\x00日本語 a_b \u00a0x"),
                 (304, " ".join(texts) * 20)]
    items = [(1, texts[3]), (2, "STONE5 stone5, river7 lamp3!"), (3, None), (4, ""), (5, "absent terms"), (6, "été NAÏVE 日本語 B"),
             (None, texts[1]), (2, "needle1"), (7, texts[0]), (7, texts[0]), (8, "é—naïve")]
    return documents, items


@pytest.mark.parametrize("item_bytes", [4 << 20, 100])
def test_ranks_against_brute_force(spark, rows, monkeypatch, item_bytes):
    """Also where the items are searched in several groups."""
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)
    documents, items = rows
    got = search.rank_documents(spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").repartition(5),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == slow_ranks(documents, items)


def test_empty_tables(spark, rows):
    documents = spark.createDataFrame(rows[0], "doc_id long, text string")
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    assert search.rank_documents(documents.limit(0), items).count() == 0
    assert search.rank_documents(documents, items.limit(0)).count() == 0


def test_documents_for_items(spark, sf_small):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf_small}/{name}.parquet").collect()]
    got = search.documents_for_items(spark, sf_small).collect()
    assert sorted(map(tuple, got), key=str) == slow_ranks(read("documents", "doc_id"), read("benchmark", "item_id"))
