"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

Identical vectors are deduplicated first. Each distinct vector gets one signature per hash table,
and candidates that share a signature are verified by exact cosine similarity, as a matrix product.
Skewed buckets are split into tiles that are compared in separate tasks. Tasks return link counts
and spanning edges instead of all pairs; a pair is counted only in the first table it collides in.

By the triangle inequality, vectors within half the threshold angle of an oversized bucket's
centroid are all linked. These form a core: its internal link counts follow from its size, and it is
compared only with vectors outside it. This avoids quadratic cost on large near-duplicate clusters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    struct,
    transform,
    unhex,
    xxhash64,
)

from creditloom.llm.components import connected_components, build_star_edges
from creditloom.llm.frames import join_lookup
from creditloom.llm.kernels.arrays import (
    to_list_column,
    to_padded_matrix,
    lookup_positions,
)
from creditloom.llm.vectors import count_and_width, prepare_vectors
from creditloom.runtime import checkpoint, create_local_df

# Target bucket size for unrelated vectors. Signature length grows with the input to maintain it.
BUCKET_VECTORS = 256
TILE_VECTORS = 512

# Only the largest buckets of the first table get a core. The rest are compared pairwise, which is
# equally exact.
OVERFULL_BUCKET = 4096
MAX_CORES = 256

_LINK_SCHEMA = "node long, parent long, links long"
_NO_CORE = -1
_ANGLE_MARGIN = 1e-6


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id, n_links, component_id, kept`` per vector, where ``kept`` marks the smallest id
    in each component.

    Pairs with a double-precision cosine below ``threshold`` are never linked. Enough hash tables are
    used to bound the false negative rate by ``miss_rate`` at the threshold; it is lower for more
    similar pairs.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Rows with a null id are dropped; for duplicate ids, the greatest
    vector is used.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    vectors = prepare_vectors(embeddings)
    valid_df = vectors.where(exists("embedding", lambda x: x != 0))
    valid_df = valid_df.withColumn(
        "digest", unhex(sha2(col("embedding").cast("string"), 256))
    )
    distinct_df = valid_df.groupBy("digest", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = checkpoint(distinct_df)

    links = checkpoint(
        _find_verified_links(distinct_df.drop("digest"), threshold, miss_rate, seed)
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.where("node != parent"))
    clusters = distinct_df.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    clusters = clusters.select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("parent", "node").alias("component_id"),
    )
    members = valid_df.select("vec_id", "digest")
    linked_df = join_lookup(
        members, clusters.where("n_links > 0"), ["digest"], "vec_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return vectors.join(linked_df, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def table_shape(count: int, threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the number of hash tables and hyperplanes per table for ``count`` vectors."""
    num_bits = max(2, math.ceil(math.log2(max(count, 1) / BUCKET_VECTORS)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), num_bits


def _find_verified_links(
    vectors: DataFrame, threshold: float, miss_rate: float, seed: int
) -> DataFrame:
    """Return spanning edges with partial link counts, as ``node, parent, links``."""
    count, width = count_and_width(vectors)
    num_tables, num_bits = table_shape(count, threshold, miss_rate)
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (width, num_tables * num_bits)
    )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sign_bits = (
                _normalize_vectors(batch["embedding"], width) @ hyperplanes > 0
            ).reshape(-1, num_bits)
            signatures = to_list_column(
                sign_bits @ (1 << np.arange(num_bits)), np.full(len(batch), num_tables)
            )
            yield batch.append_column("signatures", signatures)

    def compare_tile_pair(key: tuple, rows: pa.Table) -> pa.Table:
        table, _, low, high = (field.as_py() for field in key)
        return _compare_tiles(rows, table, low, high, width, threshold)

    hashed_df = vectors.mapInArrow(
        add_signatures, f"{vectors.schema.toDDL()}, signatures array<long>"
    )
    assigned_df, core_links = _assign_cores(checkpoint(hashed_df), width, threshold)
    tile_pairs = _tiled(assigned_df).groupBy("table", "bucket", "low", "high")
    return tile_pairs.applyInArrow(compare_tile_pair, _LINK_SCHEMA).union(core_links)


def _assign_cores(
    hashed_df: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with a ``core`` column added, and the links within each core."""
    first_table = hashed_df.withColumn("bucket", col("signatures")[0])
    oversized_df = (
        first_table.groupBy("bucket").count().where(col("count") >= OVERFULL_BUCKET)
    )
    buckets = [
        row.bucket
        for row in oversized_df.orderBy(desc("count"), "bucket").take(MAX_CORES)
    ]
    if not buckets:
        empty_links = create_local_df(hashed_df.sparkSession, [], _LINK_SCHEMA)
        return hashed_df.withColumn("core", lit(_NO_CORE)), empty_links

    def sum_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(buckets), width))
        for batch in batches:
            bucket_indices = lookup_positions(batch["bucket"], buckets)
            np.add.at(
                totals, bucket_indices, _normalize_vectors(batch["embedding"], width)
            )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = first_table.where(col("bucket").isin(buckets)).mapInArrow(
        sum_by_bucket, "cell long, total double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .sum("total")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    centroids = _normalize_vectors(
        to_list_column(totals, np.full(len(buckets), width)), width
    )
    core_threshold = math.cos(max(math.acos(threshold) / 2 - _ANGLE_MARGIN, 0))

    @arrow_udf("int")
    def find_core(embeddings: pa.Array) -> pa.Array:
        in_core = _normalize_vectors(embeddings, width) @ centroids.T > core_threshold
        return pa.array(
            np.where(in_core.any(axis=1), in_core.argmax(axis=1), _NO_CORE), pa.int32()
        )

    assigned_df = checkpoint(hashed_df.withColumn("core", find_core("embedding")))
    core_members = assigned_df.where(col("core") != _NO_CORE)
    cores = core_members.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    links = core_members.join(broadcast(cores), "core")
    return assigned_df, links.selectExpr("node", "parent", "size - copies AS links")


def _tiled(vectors: DataFrame) -> DataFrame:
    """Replicate each vector once per ``(low, high)`` tile pair it is compared in.

    A regular bucket is a single tile, 0. A skewed bucket has separate tiles for each core and for
    the vectors outside any core.
    """
    bucketed_df = vectors.select("*", posexplode("signatures").alias("table", "bucket"))
    num_tiles = ceil(col("count") / TILE_VECTORS)
    skewed_buckets = (
        bucketed_df.groupBy("table", "bucket", "core")
        .count()
        .groupBy("table", "bucket")
        .agg(
            F.sum("count").alias("size"),
            map_from_entries(collect_list(struct("core", num_tiles))).alias("tiles"),
        )
        .where(col("size") > 2 * TILE_VECTORS)
    )
    bucketed_df = join_lookup(bucketed_df, skewed_buckets, ["table", "bucket"], "node")

    def get_first_tile_id(core: Column) -> Column:
        return shiftleft(core.cast("long"), 32)

    def get_tile_ids(core: Column) -> Column:
        return sequence(
            get_first_tile_id(core), get_first_tile_id(core) + col("tiles")[core] - 1
        )

    own_core = col("core")
    tile_id = get_first_tile_id(own_core) + pmod(
        xxhash64("node"), col("tiles")[own_core]
    )
    partner_cores = F.filter(
        map_keys("tiles"), lambda core: (core != own_core) | (own_core == _NO_CORE)
    )
    partner_tiles = flatten(transform(partner_cores, get_tile_ids))
    return bucketed_df.select(
        *("node", "copies", "embedding", "core", "table", "bucket"),
        F.slice("signatures", 1, col("table")).alias("earlier"),
        coalesce(tile_id, lit(0)).alias("tile"),
        explode(coalesce(partner_tiles, array(lit(0)))).alias("partner"),
    ).withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )


def _compare_tiles(
    rows: pa.Table, table: int, low: int, high: int, width: int, threshold: float
) -> pa.Table:
    nodes, copies, core_ids, tile_ids = (
        rows[c].to_numpy() for c in ("node", "copies", "core", "tile")
    )
    unit_vectors = _normalize_vectors(rows["embedding"].combine_chunks(), width)
    left = np.flatnonzero(tile_ids == low)
    right = np.flatnonzero(tile_ids == high)
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    is_linked &= (core_ids[left, None] != core_ids[right]) | (
        core_ids[right] == _NO_CORE
    )
    if low == high:
        is_linked = np.triu(is_linked, 1)
    pairs = np.nonzero(is_linked)
    left, right = left[pairs[0]], right[pairs[1]]
    for signatures in to_padded_matrix(
        rows["earlier"].combine_chunks(), table, np.int64
    ).T:
        no_collision = signatures[left] != signatures[right]
        left = left[no_collision]
        right = right[no_collision]

    link_counts = np.zeros(len(nodes), np.int64)
    parents = nodes.copy()
    np.add.at(link_counts, np.r_[left, right], copies[np.r_[right, left]])
    children, roots = build_star_edges(nodes[left], nodes[right])
    parents[lookup_positions(children, nodes)] = roots
    return pa.table({"node": nodes, "parent": parents, "links": link_counts}).filter(
        link_counts > 0
    )


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors, scaling by the largest absolute value first to avoid overflow."""
    matrix = to_padded_matrix(vectors, width, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
