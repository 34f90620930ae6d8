"""Synthetic test documents and single-machine reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.runtime import create_local_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score size count group row spans kept shard slot node parent bucket salt toxic draw key rank "
    "tokens token_ids epoch slice path turns"
).split()

_SYLLABLES = "ka lo mi ter sun ra po éz in du"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def embeddings(
    spark: SparkSession, vectors: Mapping | Iterable[tuple], element_type="double"
) -> DataFrame:
    rows = vectors.items() if isinstance(vectors, Mapping) else vectors
    return with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = _SYLLABLES
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def cluster_by_jaccard(
    texts: Mapping[int, str | None], shingle_size: int, threshold: float
) -> dict:
    shingle_sets = {doc: shingles(text, shingle_size) for doc, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    )
    return {
        doc: (len(shingle_sets[doc]), root)
        for doc, root in connected_components(shingle_sets, edges).items()
    }


def remove_duplicate_spans(
    texts: Mapping[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed duplicate spans and the remaining bytes of each document."""
    seen, result = set(), {}
    for doc in sorted(texts):
        content = (texts[doc] or "").encode()
        windows = [
            content[offset : offset + length]
            for offset in range(len(content) - length + 1)
        ]
        duplicate_mask = [False] * len(content)
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + length] = [True] * length
        seen.update(windows)
        runs = groupby(range(len(content)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        result[doc] = [(run[0], run[-1] + 1) for run in duplicate_runs], remaining
    return result
