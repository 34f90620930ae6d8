import math

import numpy as np
import pytest

from creditloom.llm import top_k
from creditloom.llm.top_k import quantize_embeddings, top_inner_products
from tests.llm.corpus import embeddings


def run_top_k(spark, vectors: dict, query_ids, k: int, slices: int = 2) -> list[tuple]:
    queries = embeddings(
        spark, {query_id: vectors[query_id] for query_id in query_ids}, "long"
    )
    candidates = embeddings(spark, vectors, "long")
    return sorted(top_inner_products(queries, candidates, k, slices).collect())


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {
            v: sum(a * b for a, b in zip(vectors[query_id], x))
            for v, x in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda v: (-scores[v], v))[:k]
        results += [(query_id, rank, v, scores[v]) for rank, v in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize(("slices", "k"), [(1, 5), (2, 20), (3, 250), (9, 1)])
def test_top_k_matches_brute_force_with_ties(spark, monkeypatch, slices, k):
    monkeypatch.setattr(top_k, "TILE_QUERIES", 25)
    monkeypatch.setattr(top_k, "TILE_CANDIDATES", 100)
    rng = np.random.default_rng(slices)
    rows = rng.integers(-3, 4, (200, 7)).tolist() + [[2, 1, 0, 0, -1, 3, 1]] * 100
    rows += [[0] * 7, [5], []]
    vectors = dict(enumerate(rows))
    query_ids = [*range(0, 300, 7), 300, 301, 302]
    assert run_top_k(spark, vectors, query_ids, k, slices) == brute_force_top_k(
        vectors, query_ids, k
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors = {0: [2**28 + 1, 1], 1: [2**29 + 1, 0], 2: [2**29 + 1, 1], 3: [1, -1]}
    assert run_top_k(spark, vectors, [0], 20) == brute_force_top_k(vectors, [0], 20)
    assert run_top_k(spark, vectors, [3], 2) == brute_force_top_k(vectors, [3], 2)


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    assert run_top_k(spark, {}, [], 3) == []
    assert run_top_k(spark, {0: [1, 2]}, [0], 3) == []


def test_quantization_rounds_down_and_drops_invalid_rows(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (None, [1.0]),
        (2, None),
        (3, [None]),
    ]
    rows += [(4, [math.nan]), (5, [-math.inf]), (6, [0.0])]
    assert sorted(quantize_embeddings(embeddings(spark, rows)).collect()) == [
        (1, [32, -1]),
        (6, [0]),
    ]
