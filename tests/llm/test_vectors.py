"""Components, similar embeddings and shards against brute force over small rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vitrine.llm import components, embeddings, sharding


def reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("links", [[], [(4, 4)], [(i, i + 1) for i in range(40)] + [(90, 70), (70, 80), (60, 90)], [(100, i) for i in range(50)]])
def test_components(spark, links):
    found = {r.id: r.component_id for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert found == reachable(ids, [x for x in links if x[0] != x[1]])


def test_similar_embeddings(spark, small_vectors=1500):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = []
    for i in range(small_vectors):
        v = centres[i % 40] + rng.standard_normal(16) * rng.choice([0.02, 0.12, 0.5])
        rows.append((i, [float(x) for x in v], i % 3 if i % 11 else None))
    rows += [(5000 + i, rows[7][1], rows[7][2]) for i in range(20)]  # equal vectors
    rows += [(6000, None, 1), (6001, [0.0] * 16, 1), (6002, [float("nan")] * 16, 1), (6003, [None, 1.0], 1), (6004, [1.0, 2.0], 1), (6005, [2.0, 4.0], 1), (6006, [], 1), (6007, [math.inf, 1.0], 1), (6008, [1e200, 2e200], 1)]
    found = embeddings.similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = []
    good = [(i, np.array(v, float) / np.abs(v).max(), lab) for i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for k, (i, v, lab) in enumerate(good):
        for j, w, other in good[:k]:
            if lab == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links.append((i, j))
    root = reachable([r[0] for r in rows], links)
    count = {i: 0 for i in root}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    assert {tuple(r) for r in found.collect()} == {(i, count[i], root[i], root[i] == i) for i in root}


def test_similar_embeddings_of_nothing(spark):
    assert embeddings.similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_shards_fit_and_only_full_ones_split(spark):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(7000, "y" * 5000), (7001, None)] + [(7002, "z" * 400)] * 5
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1000).collect()
    assert len(found) == len(rows)
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    for shard, own in by_shard.items():
        assert sum(r.bytes for r in own) == own[0].shard_bytes and len(own) == own[0].shard_docs
        assert own[0].fits == (own[0].shard_bytes <= 1000)
        assert own[0].fits or len({r.doc_id for r in own}) == 1
        if shard:  # its parent was over the limit
            assert sum(r.bytes for s, o in by_shard.items() if s.startswith(shard[:-1]) for r in o) > 1000
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_written_shards_keep_all_rows(spark, small_documents, scratch):
    sharding.write_shards(small_documents, f"{scratch}/shards", 100_000)
    back = spark.read.parquet(f"{scratch}/shards").drop("shard").select(small_documents.columns)
    assert back.count() == small_documents.count() and back.exceptAll(small_documents).isEmpty()


def test_written_shards_keep_null_and_repeated_ids(spark, scratch):
    rows = [(None, "a" * 300), (None, "b" * 300), (1, "c" * 300), (1, "c" * 300), (1, "d" * 200), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, part in (("some", docs), ("none", docs.limit(0))):
        sharding.write_shards(part, f"{scratch}/{name}", 700)
        found = sharding.read_shards(spark, f"{scratch}/{name}", 700).collect()
        assert sorted(map(str, found)) == sorted(map(str, sharding.shard_documents(part, 700).collect()))
        assert len(found) == part.count()
    back = spark.read.parquet(f"{scratch}/some").select("doc_id", "text")
    assert back.exceptAll(docs).isEmpty() and docs.exceptAll(back).isEmpty()
