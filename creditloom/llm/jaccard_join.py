"""Exact Jaccard self-join on word shingles using a token-group matrix (Li et al., 2021).

1. Similar documents are partitioned into groups. Large groups are split into pages of bounded size,
   and each page is stored with the union of its members' tokens.
2. The matrix records which groups contain which tokens. Its rows for the documents' rarest tokens
   give the candidate group pairs (prefix filtering).
3. A document's overlap with a page's token union is an upper bound on its overlap with any member.
   Exact intersections are computed only for documents whose bound meets the threshold.

Tasks return spanning edges instead of all pairs. The first pass probes only the first page of a
large group; a second pass probes the other pages, only for documents not yet connected to them.
A cluster of near-duplicates therefore takes linear time, and no link is lost.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from creditloom.llm import exchange
from creditloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from creditloom.llm.frames import join_lookup, deduplicate_by_key, select_texts
from creditloom.llm.kernels.arrays import flatten_values, lengths_to_row_indices
from creditloom.llm.shingle_counts import LEVEL_SHIFT, find_shared_shingles
from creditloom.runtime import checkpoint

PAGE_DOCUMENTS = 256
PAGE_TOKENS = 200_000

_MAX_DENSE_CELLS = 1 << 22


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id`` per document, where ``component_id`` is the smallest
    id in its connected component.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``threshold``. ASCII letters are lowercased, words are split on ASCII whitespace, and
    shingles are compared by 64-bit fingerprint. A text with fewer words yields one shingle. A null
    or blank text yields none and is never linked. Rows with a null id are dropped; for duplicate
    ids, the greatest text is used.
    """
    token_sets, components = _similarity_join(
        deduplicate_by_key(select_texts(docs)), words, threshold
    )
    clusters = _with_component(token_sets.drop("tokens"), components)
    return clusters.select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id per cluster; see :func:`cluster_near_duplicates`."""
    docs = deduplicate_by_key(docs)
    _, components = _similarity_join(select_texts(docs), words, threshold)
    return docs.join(components, docs["doc_id"] == components["node"], "left_anti")


def _similarity_join(
    texts: DataFrame, words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' token sets and the connected components of the similarity graph."""
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    if words < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    token_sets = find_shared_shingles(texts, words, min_jaccard)
    members = _group_by_prefix(token_sets.where(size("tokens") > 0), min_jaccard)
    neighbours = checkpoint(_find_neighbouring_groups(members))

    members = members.drop("prefix")
    pages = checkpoint(_split_into_pages(members.withColumn("part", lit(0))))
    parts = pages.where("page = 0").select("group", "part", "pages")
    first_page_pairs = _pair_pages_with_parts(neighbours, parts).withColumn(
        "other_page", lit(0)
    )
    components = connected_components(
        _find_links(pages, first_page_pairs, min_jaccard, own_pages=True)
    )

    large_groups = parts.where("pages > 1").select(col("group").alias("other_group"))
    if large_groups.isEmpty():
        return token_sets, components
    links = _find_remaining_links(
        members, neighbours.join(large_groups, "other_group"), components, min_jaccard
    )
    return token_sets, (
        components if links.isEmpty() else connected_components(components.union(links))
    )


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = docs.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component_id", coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _group_by_prefix(token_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Add the ``prefix`` of rarest tokens, where linked sets must overlap, and the ``group`` key.

    The key is the first token at the same frequency level as the last prefix token. This skips rare
    tokens from a document's own edits and common boilerplate tokens, so near-duplicates usually
    share a key.
    """
    min_overlap = expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
    )
    prefix_length = greatest(size("tokens") - min_overlap + 1, lit(0)).cast("int")
    level = shiftright(get("tokens", prefix_length - 1), LEVEL_SHIFT)
    prefix = F.slice("tokens", 1, prefix_length)
    group_key = get(
        F.filter(prefix, lambda token: shiftright(token, LEVEL_SHIFT) == level), 0
    )
    return token_sets.withColumns({"prefix": prefix, "group": group_key})


def _find_neighbouring_groups(members: DataFrame) -> DataFrame:
    """Return the ``group, other_group`` pairs that share a prefix token, including self-pairs.

    The group with the greater key is the probe side, as it holds the few near-duplicates that lack
    the earlier token.
    """
    token_groups = members.select(explode("prefix").alias("token"), "group").distinct()
    group_pairs = token_groups.join(
        token_groups.withColumnRenamed("group", "other_group"), "token"
    )
    return (
        group_pairs.where("other_group <= group")
        .select("group", "other_group")
        .distinct()
    )


def _split_into_pages(members: DataFrame) -> DataFrame:
    """Split each ``group, part`` into pages, one row per page with its members and token union."""
    pages_needed = greatest(
        count("*") / PAGE_DOCUMENTS, F.sum(size("tokens")) / PAGE_TOKENS
    )
    page_counts = members.groupBy("group", "part").agg(
        ceil(pages_needed).cast("int").alias("pages"), F.min("doc_id").alias("leader")
    )
    members = join_lookup(
        members, page_counts.where("pages > 1"), ["group", "part"], "doc_id"
    )
    hashed_page = pmod(xxhash64("doc_id"), "pages").cast("int")
    page = when(col("doc_id") != col("leader"), hashed_page).otherwise(0)
    return (
        members.groupBy("group", "part", page.alias("page"))
        .agg(
            coalesce(F.max("pages"), lit(1)).alias("pages"),
            collect_list(struct("doc_id", "size", "tokens")).alias("members"),
        )
        .withColumn("union", sort_array(array_distinct(flatten("members.tokens"))))
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{column}" for column in rows.columns))


def _explode_page_numbers(page_count_col: str) -> Column:
    return explode(sequence(lit(0), col(page_count_col) - 1))


def _pair_pages_with_parts(neighbours: DataFrame, parts: DataFrame) -> DataFrame:
    """Pair each page of a group with each part of the groups it probes."""
    pairs = neighbours.join(parts, "group").join(
        _with_other_prefix(parts), "other_group"
    )
    return pairs.withColumn("page", _explode_page_numbers("pages"))


def _find_remaining_links(
    members: DataFrame,
    neighbours: DataFrame,
    components: DataFrame,
    min_jaccard: Fraction,
) -> DataFrame:
    """Find links into large groups that probing only their first pages may have missed.

    Each group is split into its core (its largest component so far) and the remainder. Pairs of
    cores in the same component are already connected and are skipped. All other pages are probed.
    """
    involved_groups = neighbours.select("group", lit(True).alias("involved")).distinct()
    members = join_lookup(members, involved_groups, ["group"], "doc_id").where(
        "involved"
    )
    members = checkpoint(_with_component(members, components))
    component_sizes = members.groupBy("group", "component_id").count()
    largest_component = max_by("component_id", struct("count", "component_id")).alias(
        "core"
    )
    cores = checkpoint(component_sizes.groupBy("group").agg(largest_component))
    members = join_lookup(members, cores, ["group"], "doc_id")
    outside_core = col("component_id") != col("core")
    pages = checkpoint(
        _split_into_pages(members.withColumn("part", outside_core.cast("int")))
    )

    parts = (
        pages.where("page = 0").select("group", "part", "pages").join(cores, "group")
    )
    page_pairs = _pair_pages_with_parts(neighbours, parts).where(
        "part + other_part > 0 OR core != other_core"
    )
    page_pairs = page_pairs.withColumn(
        "other_page", _explode_page_numbers("other_pages")
    )
    return checkpoint(
        _find_links(pages, page_pairs, min_jaccard, own_pages=col("part") == 1)
    )


def _find_links(
    pages: DataFrame,
    page_pairs: DataFrame,
    min_jaccard: Fraction,
    own_pages: Column | bool,
) -> DataFrame:
    """Return spanning edges for links across ``page_pairs`` and in pages matching ``own_pages``."""
    keys = ["group", "part", "page"]
    other_keys = [f"other_{key}" for key in keys]
    page_pairs = page_pairs.where(array(*other_keys) < array(*keys)).select(
        *keys, *other_keys
    )
    cross_page_df = page_pairs.join(pages.select(*keys, "members"), keys).join(
        _with_other_prefix(pages), other_keys
    )
    same_page_df = pages.where((size("members") > 1) & own_pages)

    def probe_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        edges = (
            _probe_page(
                (probes or members).values,
                members.values,
                token_union.values.to_numpy(),
                min_jaccard,
            )
            for probes, members, token_union in rows
        )
        for columns in exchange.coalesce_parts(edges, 100_000):
            yield pa.record_batch(
                list(build_star_edges(*columns)), names=["node", "parent"]
            )

    # An empty probe list means the page is compared with itself.
    comparisons = cross_page_df.select("members", "other_members", "other_union")
    comparisons = comparisons.union(
        same_page_df.select(F.slice("members", 1, 0), "members", "union")
    )
    return comparisons.mapInArrow(probe_pages, EDGE_SCHEMA)


def _probe_page(
    probes: pa.StructArray,
    members: pa.StructArray,
    token_union: np.ndarray,
    min_jaccard: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune probes by overlap with the page's token union, then verify the rest against its members."""

    def meets_threshold(overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * min_jaccard.denominator
            >= (combined_sizes - overlap) * min_jaccard.numerator
        )

    probe_sizes = probes.field("size").to_numpy()
    member_sizes = members.field("size").to_numpy()
    tokens, lengths = flatten_values(probes.field("tokens"))
    rows = lengths_to_row_indices(lengths)
    columns = token_union.searchsorted(tokens) % len(token_union)
    in_union = token_union[columns] == tokens
    max_overlap = np.bincount(rows[in_union], minlength=len(probe_sizes)).clip(
        max=member_sizes.max()
    )
    is_candidate = meets_threshold(
        max_overlap, probe_sizes + max_overlap.clip(min=member_sizes.min())
    )
    candidate_ids = probes.field("doc_id").to_numpy()[is_candidate]
    if not len(candidate_ids):
        return candidate_ids, candidate_ids

    in_union &= is_candidate[rows]
    tokens, lengths = flatten_values(members.field("tokens"))
    overlaps = _count_overlaps(
        ((np.cumsum(is_candidate) - 1)[rows[in_union]], columns[in_union]),
        (lengths_to_row_indices(lengths), token_union.searchsorted(tokens)),
        len(token_union),
    )
    candidate_idx, member_idx = np.nonzero(
        meets_threshold(overlaps, probe_sizes[is_candidate, None] + member_sizes)
    )
    return build_star_edges(
        candidate_ids[candidate_idx], members.field("doc_id").to_numpy()[member_idx]
    )


def _count_overlaps(left: tuple, right: tuple, width: int) -> np.ndarray:
    """Compute ``left @ right.T`` in dense column chunks, for 0/1 matrices given as (rows, columns)."""
    row_counts = left[0][-1] + 1, right[0][-1] + 1
    chunk_width = min(width, max(1, _MAX_DENSE_CELLS // max(row_counts)))
    overlaps = np.zeros(row_counts, np.int64)
    for start in range(0, width, chunk_width):
        dense = [
            np.zeros((num_rows, chunk_width), np.float32) for num_rows in row_counts
        ]
        for matrix, (rows, columns) in zip(dense, (left, right)):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (dense[0] @ dense[1].T).astype(np.int64)
    return overlaps
