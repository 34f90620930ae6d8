"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

Only the token count of each leaf is collected to the driver. Each leaf then fills its budget from
consecutive epochs, where each epoch is a new seeded permutation of its documents.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from creditloom.llm.frames import deduplicate_by_key, running_totals
from creditloom.runtime import checkpoint, collect_bounded, create_local_df

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
MAX_LEAVES = 200_000

Path = tuple[str, ...]


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and token budget for a data mix.

    ``weights`` maps a node's path, such as ``("web",)`` or ``("web", "en")``, to its weight
    relative to its siblings. A path like ``("*", "en")`` matches any ancestors. The default weight
    is 1, and weight 0 excludes a node. The budget is ``tokens`` if set, otherwise ``share`` times
    the available tokens. Each document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError(
                "weights and budgets cannot be negative, and one epoch is the least"
            )

    def weight(self, node: Path) -> Fraction:
        wildcard_path = ("*",) * (len(node) - 1) + node[-1:]
        return Fraction(str(self.weights.get(node, self.weights.get(wildcard_path, 1))))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample rows of ``doc_id, domain, lang, source, n_tokens``, returning one row per sample.

    The result adds ``epoch`` (zero-based), ``sort_key`` (the order within that epoch) and
    ``budgeted_tokens``. The latter equals ``n_tokens`` except for the sample that is truncated to
    fit a leaf's budget, so it sums to the budgets exactly.

    A null domain, language or source becomes ``unknown``. Rows with no tokens or a null id are
    dropped. Duplicate ids are resolved by keeping the row with the most tokens.
    """
    candidates_df = docs.select(
        "doc_id",
        *(
            coalesce(col(level).cast("string"), lit(UNKNOWN)).alias(level)
            for level in LEVELS
        ),
        col("n_tokens").cast("long"),
    )
    candidates_df = deduplicate_by_key(
        checkpoint(candidates_df).where("n_tokens > 0"), value="n_tokens"
    )
    totals = collect_bounded(
        candidates_df.groupBy(*LEVELS).sum("n_tokens"), MAX_LEAVES, "leaves"
    )
    token_counts = {tuple(path): tokens for *path, tokens in sorted(totals)}
    budgets = compute_leaf_budgets(token_counts, config)
    budgets_df = create_local_df(
        docs.sparkSession,
        [
            (*leaf, start, *divmod(budgets[leaf], token_counts[leaf]))
            for leaf, start in zip(
                token_counts, accumulate(token_counts.values(), initial=0)
            )
        ],
        "domain string, lang string, source string, leaf_start long, last_epoch int, rest long",
    )

    def build_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(config.seed), epoch_col, "doc_id")

    # Earlier epochs include every document, so only the last epoch needs sorting.
    keyed_df = candidates_df.join(broadcast(budgets_df), list(LEVELS))
    keyed_df = keyed_df.withColumn("sort_key", build_sort_key("last_epoch"))
    ordered_df = running_totals(
        keyed_df, ["leaf_start", "sort_key", "doc_id"], reach="n_tokens"
    )
    remaining = col("leaf_start") + col("rest") - (col("reach") - col("n_tokens"))
    budgeted_tokens = least(
        "n_tokens", when(col("epoch") == col("last_epoch"), remaining)
    )
    return (
        ordered_df.withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumns(
            {"sort_key": build_sort_key("epoch"), "budgeted_tokens": budgeted_tokens}
        )
        .where("budgeted_tokens > 0")
        .select("doc_id", *LEVELS, "epoch", "sort_key", "n_tokens", "budgeted_tokens")
    )


def compute_leaf_budgets(
    token_counts: Mapping[Path, int], config: MixConfig
) -> dict[Path, int]:
    """Return the number of tokens to sample from each leaf.

    Each node is capped at the total capacity of its subtree. Any shortfall is therefore
    redistributed to siblings, and propagates to an ancestor only when they are also at capacity.
    """
    capacity = {
        leaf: tokens * config.max_epochs
        for leaf, tokens in token_counts.items()
        if all(config.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
    }
    budgets = dict.fromkeys(token_counts, 0)

    def allocate_subtree(budget: int, leaves: list[Path], depth: int) -> None:
        children = defaultdict(list)
        for leaf in leaves:
            children[leaf[:depth]].append(leaf)
        caps = {
            child: sum(map(capacity.get, subtree))
            for child, subtree in children.items()
        }
        for child, amount in _allocate_budget(budget, caps, config).items():
            if child in capacity:
                budgets[child] = amount
            else:
                allocate_subtree(amount, children[child], depth + 1)

    total_budget = (
        round(config.share * sum(token_counts.values()))
        if config.tokens is None
        else config.tokens
    )
    allocate_subtree(total_budget, list(capacity), 1)
    return budgets


def _allocate_budget(
    budget: int, caps: Mapping[Path, int], config: MixConfig
) -> dict[Path, int]:
    """Split a budget among capped siblings by weight, using the largest remainder method."""
    weights = {node: config.weight(node) for node in caps}
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights.values())
    quotas = {}
    for node in sorted(caps, key=lambda node: caps[node] / weights[node]):
        quotas[node] = min(
            caps[node], remaining_budget * weights[node] / remaining_weight
        )
        remaining_budget = remaining_budget - quotas[node]
        remaining_weight = remaining_weight - weights[node]
    amounts = {node: int(amount) for node, amount in quotas.items()}
    unallocated = int(sum(quotas.values())) - sum(amounts.values())
    for node in sorted(caps, key=lambda node: (amounts[node] - quotas[node], node))[
        :unallocated
    ]:
        amounts[node] += 1
    return amounts
