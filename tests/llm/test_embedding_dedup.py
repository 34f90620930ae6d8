import math

import numpy as np
import pytest

from creditloom.llm import embedding_dedup, queries
from creditloom.llm.embedding_dedup import find_embedding_duplicates, table_shape
from creditloom.sources.tables import read_table
from tests.llm.corpus import connected_components, embeddings


def brute_force_dedup(ids: list[int], matrix: np.ndarray) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return sorted(
        (v, n, roots[v], roots[v] == v) for v, n in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("tile", [512, 40])
def test_neighbor_counts_and_components_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", tile)
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=24) + 0.22 * rng.normal(size=(150, 24))
    chain = rng.normal(size=24) + np.cumsum(0.2 * rng.normal(size=(40, 24)), axis=0)
    matrix = np.vstack(
        [cluster, chain, rng.normal(size=(200, 24)), [cluster[0]] * 30, [3 * chain[0]]]
    )
    ids = rng.permutation(len(matrix)).tolist()
    result_df = find_embedding_duplicates(
        embeddings(spark, zip(ids, matrix.tolist())), miss_rate=1e-8
    )
    assert sorted(result_df.collect()) == brute_force_dedup(ids, matrix)


def test_dense_cluster_counts_are_exact_without_comparing_core_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 60)
    monkeypatch.setattr(embedding_dedup, "OVERFULL_BUCKET", 150)
    captured_dfs = []
    original_tiled = embedding_dedup._tiled
    monkeypatch.setattr(
        embedding_dedup,
        "_tiled",
        lambda df: captured_dfs.append(df) or original_tiled(df),
    )
    rng = np.random.default_rng(1)
    centre = rng.normal(size=24)
    noise = rng.uniform(0.02, 0.22, (900, 1)) * rng.normal(size=(900, 24))
    clusters = np.repeat([centre, -centre], [600, 300], axis=0) + noise
    matrix = np.vstack([clusters, clusters[:20], rng.normal(size=(100, 24))])
    ids = rng.permutation(len(matrix)).tolist()
    result_df = find_embedding_duplicates(
        embeddings(spark, zip(ids, matrix.tolist())), miss_rate=1e-8
    )
    assert sorted(result_df.collect()) == brute_force_dedup(ids, matrix)
    assert captured_dfs[0].where("core >= 0").count() > 400


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (22, [1e-300, 0.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (None, [1.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    assert sorted(find_embedding_duplicates(embeddings(spark, rows)).collect()) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]


def test_empty_table_has_no_duplicates(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [0, 10**4, 10**10])
def test_lsh_parameters_meet_recall_target_at_every_size(count):
    tables, bits = table_shape(count, 0.95, 1e-4)
    assert (1 - (1 - math.acos(0.95) / math.pi) ** bits) ** tables <= 1e-4
    assert count / 2**bits <= embedding_dedup.BUCKET_VECTORS


def test_duplicate_embeddings_query_matches_brute_force(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    ids, vectors = zip(*embeddings_df.select("vec_id", "embedding").collect())
    result_df = queries.duplicate_embeddings(spark, sample_dir)
    assert sorted(result_df.collect()) == brute_force_dedup(
        list(ids), np.array(vectors)
    )
