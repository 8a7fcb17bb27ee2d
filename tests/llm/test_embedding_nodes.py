"""The embedding search over several nodes and blocks, against all pairs at once."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from gatewarden.llm import embedding_dedup


def clustered(rng, count, centres, spread):
    middle = rng.normal(size=(centres, 16))
    return middle[rng.integers(0, centres, count)] + spread * rng.normal(size=(count, 16))


def brute_force(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(unit)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(unit)).min(axis=1)
    return {i: (int(n) - 1, int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), label))}


@pytest.mark.parametrize(("centres", "spread"), [(40, 0.15), (900, 0.1)])
def test_nodes_equal_all_pairs(spark, centres, spread):
    rng = np.random.default_rng(7)
    vectors = clustered(rng, 900, centres, spread)
    vectors[500:800] = vectors[3]  # a third are copies
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, [1.0, 2.0]), (5001, [2.0, 4.1]), (5002, None)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(rows.repartition(5), block_rows=50).collect()}
    assert found == brute_force(vectors, 0.95) | {5000: (1, 5000), 5001: (1, 5000), 5002: (0, 5002)}


def test_clustered_vectors_visit_few_nodes():
    rng = np.random.default_rng(3)
    vectors = clustered(rng, 4000, 64, 0.05)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distance = float(np.sqrt(0.1))
    nodes = embedding_dedup.upper_nodes(unit[:1000].astype(np.float32), 64, distance)
    batch = pa.RecordBatch.from_pydict({"vector": pa.array(vectors.tolist()), "size": pa.array([16] * len(vectors), pa.int32())})
    reach = np.full(len(nodes), -np.inf)
    for part in embedding_dedup.measure_nodes(SimpleNamespace(value={16: nodes}))([batch]):
        reach[part.column("node").to_numpy()] = part.column("reach").to_numpy()
    placed = next(embedding_dedup.place_vectors(SimpleNamespace(value={16: nodes}), SimpleNamespace(value={16: reach}), distance)([batch]))
    assert np.mean([len(v) for v in placed.column("visits").to_pylist()]) < 4


def test_spread_out_vectors_are_stored_once(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 16))
    rows = spark.createDataFrame([(i, v.tolist(), 16, 1) for i, v in enumerate(vectors)], "vec_id long, vector array<double>, size int, copies long")
    blocks = embedding_dedup.in_blocks(embedding_dedup.in_nodes(rows, rows, 0.95, 60), 60)
    keys = [np.frombuffer(row["keys"], dtype=np.int64) for row in blocks.select("keys").collect()]
    assert len(keys) >= 10 and sorted(np.concatenate(keys).tolist()) == list(range(600))
    # tasks read both blocks where they are; nothing is sent to each of them
    plan = embedding_dedup.block_pairs(blocks)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
