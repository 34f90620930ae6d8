import random

import pytest

from creditloom.llm import exchange, frames, jaccard_join, shingle_counts
from creditloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    cluster_by_jaccard,
    generate_text,
)


def classes(docs, words=5, threshold=0.8) -> dict:
    rows = cluster_near_duplicates(docs, words, threshold).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {doc_id: (size, component) for doc_id, size, component in rows}


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate near duplicates above and below the threshold, chained edits and edge cases."""
    rng = random.Random(seed)
    boilerplate, chain_text = generate_text(rng, 40), generate_text(rng, 90)
    texts = [None, "", " \n", "One", "oNE\t", "É", "é"] * 2
    texts += ["one\xa0two", "one two", "a a a a a a a"] * 2
    for size, copies, max_edits in [
        (100, 90, 3),
        (60, 40, 2),
        (300, 20, 9),
        (12, 10, 1),
    ]:
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(copies)
        ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 12))} {boilerplate}" for _ in range(50)
    ]
    texts += [generate_text(rng, 50)] * 30
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_threshold_is_inclusive(spark):
    texts = {1: "a b c d", 2: "A B C D e", 3: "p q r", 4: "p q r s"}
    expected = {1: (4, 1), 2: (5, 1), 3: (3, 3), 4: (4, 4)}
    assert classes(documents(spark, texts), words=1, threshold=0.8) == expected


@pytest.mark.parametrize(("words", "threshold"), [(5, 0.8), (2, 0.5), (3, 1.0)])
def test_clusters_match_brute_force(spark, words, threshold):
    texts = generate_near_duplicates(words)
    expected = cluster_by_jaccard(texts, words, threshold)
    assert classes(documents(spark, texts), words, threshold) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_paged_groups_sampled_ranks_and_salted_joins_preserve_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PAGE_DOCUMENTS", 3)
    monkeypatch.setattr(shingle_counts, "COMMON_SAMPLE", 0.5)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = generate_near_duplicates(0)
    assert classes(documents(spark, texts), 4, 0.85) == cluster_by_jaccard(
        texts, 4, 0.85
    )


def test_multi_hop_shingle_counting_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(shingle_counts, "BUCKET_BYTES", 20_000)
    texts = generate_near_duplicates(1)
    assert exchange.Routing.for_texts(documents(spark, texts), 20_000).hops > 1
    assert classes(documents(spark, texts)) == cluster_by_jaccard(texts, 5, 0.8)


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 60_000)
    suffix = generate_text(rng, 60_000)
    full_text = f"{prefix} {suffix}"
    texts = {
        1: full_text,
        2: apply_random_edits(rng, full_text, 500),
        3: f"{prefix} {generate_text(rng, 60_000)}",
    }
    assert classes(documents(spark, texts)) == cluster_by_jaccard(texts, 5, 0.8)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, "same text"),
        *[(3, "Same  text")] * 2,
        (None, "x"),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 5]


def test_empty_table_has_no_clusters(spark):
    assert classes(documents(spark, [])) == {}
