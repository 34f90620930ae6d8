import random

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.kernels.block_max import BLOCK_SLOTS, BlockMaxIndex, SparseRows
from creditloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from creditloom.runtime import create_local_df
from creditloom.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ("blorgface", "snarfwit", "grumpok", "zyxxel")


def generate_toxic_text(rng: random.Random, num_words: int = 60) -> str:
    words = generate_text(rng, num_words).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        np.nonzero(matrix)[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where IDs below 50 and near duplicates sharing a benign word are toxic."""
    rng = random.Random(0)
    texts = [generate_toxic_text(rng) for _ in range(50)] + [
        generate_text(rng, 60) for _ in range(250)
    ]
    base_text = generate_toxic_text(rng, 200) + " marigold"
    texts += [apply_random_edits(rng, base_text, 1) for _ in range(150)] + [None, ""]
    rows = [
        (doc_id, int(doc_id < 50 or 300 <= doc_id < 450))
        for doc_id in range(len(texts))
    ]
    rows += [(0, 0), (60, None), (999, 1), (None, 1)]
    docs = documents(spark, [*enumerate(texts), (1, texts[1])])
    return fit_toxicity(docs, labels(spark, rows))


@pytest.mark.parametrize("k", [1, 15, 2000])
def test_index_returns_exact_nearest_neighbors(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 3, (1100, 30)) * (rng.random((1100, 30)) < 0.08)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    indexed_vectors = matrix[:1000]
    query_vectors = matrix[900:]
    slots, cosines = BlockMaxIndex(to_sparse_rows(indexed_vectors), 30).nearest(
        to_sparse_rows(query_vectors), k
    )
    exact_scores = (query_vectors @ indexed_vectors.T).round(9)
    assert (
        slots.tolist()
        == np.argsort(-exact_scores, axis=1, kind="stable")[:, :k].tolist()
    )
    assert cosines == pytest.approx(
        np.take_along_axis(exact_scores, slots, 1), abs=1e-8
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    angles = np.linspace(0.1, 1.4, 50 * BLOCK_SLOTS)
    index = BlockMaxIndex(
        to_sparse_rows(np.stack([np.cos(angles), np.sin(angles)], axis=1)), 2
    )
    calls, score_block = [], index._block_scores
    monkeypatch.setattr(
        index, "_block_scores", lambda *args: calls.append(1) or score_block(*args)
    )
    slots, _ = index.nearest(to_sparse_rows(np.array([[0.0, 1.0]])), 3)
    assert slots.tolist() == [[len(angles) - 1, len(angles) - 2, len(angles) - 3]]
    assert len(calls) == 1


def test_unseen_texts_are_scored_with_evidence(spark, model):
    rng = random.Random(1)
    texts = [generate_toxic_text(rng) for _ in range(30)] + [
        generate_text(rng, 60) for _ in range(60)
    ]
    rows = sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())
    assert len(rows) == 90
    assert all(row.score > 0.9 for row in rows[:30]) and all(
        row.score < 0.1 for row in rows[30:]
    )
    cosines = [example.cosine for example in rows[0].evidence]
    assert len(cosines) == 3 and cosines == sorted(cosines, reverse=True)
    assert all(example.toxic for example in rows[0].evidence)


def test_only_toxic_rows_are_dropped(spark, model):
    rng = random.Random(2)
    clean_rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "ka lo"),
        (3, generate_text(rng, 30) + " marigold"),
    ]
    toxic_rows = [
        (4, "«BLORGFACES», snarfwitted!"),
        (5, generate_text(rng, 150_000) + " grumpok zyxxel" * 9),
    ]
    docs = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.select("doc_id", "text").collect(), key=str) == sorted(
        documents(spark, clean_rows).select("doc_id", "text").collect(), key=str
    )


def test_filtering_does_not_shuffle(spark, sample_dir, model, capsys):
    drop_toxic(read_table(spark, sample_dir, "documents"), model).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Exchange" not in plan


@pytest.mark.parametrize(("texts", "known"), [({}, []), ({1: "ka", 2: "lo"}, [(1, 0)])])
def test_scores_are_zero_without_toxic_examples(spark, texts, known):
    docs = documents(spark, texts)
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels(spark, known)))
    assert dict(scored_df.select("doc_id", "score").collect()) == dict.fromkeys(
        texts, 0.0
    )


def test_training_sample_respects_max_examples(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(
        with_conflicting_columns(docs), labels_df, ToxicitySettings(max_examples=20)
    )
    assert 10 < len(model.ids) <= 20


def test_toxicity_scores_query_does_not_leak_held_out_labels(spark, sample_dir):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    evidence_ids = {example.example_id for row in rows for example in row.evidence}
    assert (
        len(rows) == 200
        and evidence_ids
        and not evidence_ids & {row.doc_id for row in rows if row.held_out}
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
