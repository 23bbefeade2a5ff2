import numpy as np
import xxhash

from civicledger.llm import simhash


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(codes, distance):
    parent = list(range(len(codes)))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= distance:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(codes))]


def test_fingerprint(sentence):
    for text in (None, "", " \n", "One", "One two", "É a A\tb\nc  d", sentence(1, 200), "a b c a b c a b c"):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def near_codes(count, seed):
    draws = np.random.default_rng(seed)
    codes = draws.integers(0, 2 ** 64, count // 4, np.uint64)
    codes = np.concatenate([codes, np.repeat(codes[:3], count // 4)])
    for _ in range(3):
        codes = codes ^ (np.uint64(1) << draws.integers(0, 64, len(codes)).astype(np.uint64)) * draws.integers(0, 2, len(codes)).astype(np.uint64)
    return codes


def test_groups_are_complete(spark, monkeypatch):
    """All links are found, also where groups are cut into many blocks."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 32)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 50)
    codes = near_codes(1200, 1)
    rows = spark.createDataFrame(list(enumerate(codes.view(np.int64).tolist())), "doc_id long, fingerprint long")
    for distance in (0, 3):
        got = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows, distance).collect()}
        assert [got[i] for i in range(len(codes))] == slow_components(codes.tolist(), distance)


def test_odd_rows(odd_documents, spark):
    got = simhash.near_duplicates(simhash.fingerprints_of(odd_documents)).collect()
    groups = {r.doc_id: r.component_id for r in got}
    assert len(got) == 10 and groups[None] is None
    assert groups == {None: None, 1: 1, 2: 1, 8: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert simhash.keep_one_per_group(odd_documents).columns == odd_documents.columns
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0
