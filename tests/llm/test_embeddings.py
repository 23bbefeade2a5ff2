import re

import numpy as np
import pandas as pd

from civicledger.llm import embeddings, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, node int"
ODD = [(9001, None, 1, 0), (9002, [0.0] * 16, 1, 0), (9003, [float("nan")] + [1.0] * 15, 1, 0), (9004, [None] + [1.0] * 15, 1, 0),
       (9005, [float("inf")] + [1.0] * 15, 1, 0), (9006, [1.0, 2.0], 1, 0), (9007, [1.0, 2.0], 1, 0), (9008, [1.0] * 16, None, 0),
       (9009, [1.0] * 16, None, 0), (9010, [], 1, 0)]


def clustered(count, seed):
    draws = np.random.default_rng(seed)
    centres = draws.standard_normal((count // 20, 16))
    vectors = centres[draws.integers(len(centres), size=count)] + 0.12 * draws.standard_normal((count, 16)) * draws.integers(0, 3, (count, 1))
    vectors[: count // 5] = vectors[0]
    return [(i, v.tolist(), i % 2, 0) for i, v in enumerate(vectors.astype(np.float32))]


def test_all_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 60)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rows = clustered(1500, 1)
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(1500)[:, None] % 2 == np.arange(1500) % 2)
    np.fill_diagonal(linked, False)
    group = np.arange(1500)
    while not np.array_equal(lower := np.minimum(group, np.where(linked, group, 1500).min(1)), group):
        group = lower
    assert [got[i].n_links for i in range(1500)] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(1500)] == group.tolist()
    assert all(got[i].kept == (group[i] == i) for i in range(1500))
    assert {i: got[i].n_links for i in range(9001, 9011)} == dict.fromkeys(range(9001, 9011), 0) | {9006: 1, 9007: 1}
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_vectors_are_met_by_digest(spark):
    rows = [(1, [0.0, 1.0], 1, 0), (2, [-0.0, 1.0], 1, 0), (3, [0.0, 1.0], None, 0), (4, None, None, 0), (5, [1.0, 0.0], 2, 0),
            (5, [1.0, 0.0], 2, 0), (6, [0.0, 1.0], 2, 0), (6, [1.0, 0.1], 2, 0), (None, [1.0, 0.0], 2, 0)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 2, 5, True), (5, 2, 5, True),
        (6, 2, 5, False), (6, 2, 5, False), (None, 2, 5, True)]
    joins = re.findall(r"Join \[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    by_vector = [keys for keys in joins if "embedding" in keys]
    assert by_vector and all(keys.startswith("digest") for keys in by_vector)


def test_links_of_a_block_lead_to_the_smallest_vector():
    angles = np.radians([40, 0, 90, 20, 60, 200, 0])
    block = pd.DataFrame({"node": [7, 9, 3, 5, 4, 1, 8], "embedding": list(np.stack([np.cos(angles), np.sin(angles)], 1)),
                          "copies": [1, 1, 1, 2, 1, 1, 3], "home": [True, True, False, True, False, True, True],
                          "part": 0, "first": 0, "second": 0})
    found = embeddings.link_block(block, 0.93).sort_values("node")
    # Vectors up to 21 degrees apart link.
    assert found.to_dict("list") == {"node": [4, 5, 7, 8, 9], "to": [4] * 5, "links": [1, 5, 3, 3, 5]}
    parts = block.assign(part=[1, 2, 1, 2, 2, 1, 1], first=1, second=2)
    found = embeddings.link_block(parts, 0.93).sort_values("node")
    assert found.to_dict("list") == {"node": [4, 5, 7, 8, 9], "to": [7] * 5, "links": [1, 4, 3, 3, 3]}


def test_nearest_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 500)
    rows = clustered(3000, 2)
    vectors = spark.createDataFrame(rows + ODD, SCHEMA)
    queries = vectors.filter("vec_id % 50 = 0 OR vec_id > 9000")
    got = {}
    for r in neighbours.nearest(vectors, queries, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    matrix = np.array([r[1] for r in rows + [ODD[7], ODD[8]]])
    ids = np.array([*range(3000), 9008, 9009])
    hits = []
    for query in range(0, 3000, 50):
        apart = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, apart)) if i != query][:10]
        assert len(got[query]) == 10 and got[query] == sorted(got[query], key=lambda x: (x[1], x[0]))
        assert all(abs(apart[np.flatnonzero(ids == i)[0]] - s) < 1e-9 for i, s in got[query])
        hits.append(len({i for i, _ in got[query]} & {int(ids[i]) for i in best}))
    assert np.mean(hits) >= 9.5
    assert got[9006] == [(9007, 0.0)] and not {9001, 9002, 9003, 9004, 9005, 9010} & got.keys()
    assert neighbours.nearest(vectors.limit(0), queries, 10).count() == 0


def test_recall_on_given_embeddings(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/embeddings.parquet").orderBy("vec_id").collect()
    matrix = np.array([r.embedding for r in rows], np.float64)
    hits = []
    found = neighbours.nearest_embeddings(spark, sf_mid).collect()
    for i, row in enumerate(rows):
        if row.vec_id % 100 == 0:
            best = [rows[j].vec_id for j in np.argsort(((matrix - matrix[i]) ** 2).sum(1), kind="stable") if j != i][:10]
            hits.append(len({r.vec_id for r in found if r.query_id == row.vec_id} & set(best)))
    assert np.mean(hits) >= 9
