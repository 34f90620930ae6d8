import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from creditloom.llm import queries
from creditloom.llm.mixing import MixConfig, compute_leaf_budgets, mix_sources
from creditloom.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns

UNITS_SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"
BLOG = ("web", "en", "blog")
NEWS = ("web", "en", "news")
FORUM = ("web", "de", "forum")
NOVELS = ("books", "en", "novels")


def compute_token_budgets(blog: int, news: int, forum: int, **overrides) -> list[int]:
    available_tokens = {BLOG: blog, NEWS: news, FORUM: forum, NOVELS: 1000}
    return list(
        compute_leaf_budgets(
            available_tokens, MixConfig(**{"tokens": 800} | overrides)
        ).values()
    )


def test_unused_budget_is_reallocated_to_siblings_before_ancestors():
    assert compute_token_budgets(1000, 1000, 1000) == [100, 100, 200, 400]
    assert compute_token_budgets(10, 1000, 1000) == [10, 190, 200, 400]
    assert compute_token_budgets(10, 50, 1000) == [10, 50, 340, 400]
    assert compute_token_budgets(10, 50, 100) == [10, 50, 100, 640]


def test_weights_epochs_and_rounding():
    assert compute_token_budgets(
        1000, 1000, 1000, weights={("books",): 0, ("*", "en"): 3}
    ) == [300, 300, 200, 0]
    assert compute_token_budgets(1000, 1000, 1000, weights={FORUM: 0}) == [
        200,
        200,
        0,
        400,
    ]
    assert compute_token_budgets(10, 1000, 1000, max_epochs=4) == [40, 160, 200, 400]
    assert compute_token_budgets(10, 50, 100, tokens=10**9) == [10, 50, 100, 1000]
    assert sum(compute_token_budgets(1000, 1000, 1000, tokens=7)) == 7
    with pytest.raises(ValueError, match="negative"):
        MixConfig({("web",): -1})


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fills_each_leaf_budget_in_epoch_and_hash_order(spark):
    rng = random.Random(0)
    leaves = [BLOG] * 300 + [NEWS] * 10 + [FORUM] * 40 + [NOVELS] * 150
    rows = [(doc_id, *leaf, rng.randint(1, 200)) for doc_id, leaf in enumerate(leaves)]
    docs = create_local_df(spark, rows, UNITS_SCHEMA)
    config = MixConfig(max_epochs=3, seed=7)
    available_tokens = {
        leaf: sum(row[4] for row in rows if row[1:4] == leaf) for leaf in set(leaves)
    }

    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    remaining_budgets = compute_leaf_budgets(available_tokens, config)
    expected = []
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect():
        if allocated := min(remaining_budgets[row[1:4]], row.n_tokens):
            remaining_budgets[row[1:4]] -= allocated
            expected.append((row.doc_id, row.epoch, allocated))

    sampled_df = mix_sources(with_conflicting_columns(docs).repartition(5), config)
    assert sorted(
        sampled_df.select("doc_id", "epoch", "budgeted_tokens").collect()
    ) == sorted(expected)
    assert sum(allocated for *_, allocated in expected) == sum(
        available_tokens.values()
    )


def test_handles_nulls_duplicates_and_extreme_token_counts(spark):
    rows = [(1, None, None, None, 5), (1, None, None, None, 5), (None, *BLOG, 9)]
    rows += [(2, *BLOG, None), (3, *BLOG, 0), (4, *NEWS, 10**12)]
    sampled_df = mix_sources(create_local_df(spark, rows, UNITS_SCHEMA), MixConfig())
    assert sorted(
        sampled_df.select("doc_id", "source", "budgeted_tokens").collect()
    ) == [
        (1, "unknown", 5),
        (4, "news", 10**12),
    ]
    assert mix_sources(create_local_df(spark, [], UNITS_SCHEMA), MixConfig()).isEmpty()


def test_training_mix_query_matches_weights_for_domains_with_enough_tokens(
    spark, sample_dir
):
    tokens = Counter()
    for row in queries.training_mix(spark, sample_dir).collect():
        tokens[row.domain] += row.budgeted_tokens
    assert tokens["article"] / tokens["long_form"] == pytest.approx(
        0.65 / 0.30, rel=1e-3
    )
