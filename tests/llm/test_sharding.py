import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from creditloom.llm import queries, sharding
from creditloom.llm.sharding import assign_shards, shard_documents, write_shards
from creditloom.runtime import create_local_df
from tests.llm.corpus import documents, generate_text


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimize the largest shard size by dynamic programming over all contiguous splits."""
    offsets = np.cumsum([0, *sizes])
    best = offsets
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - offsets)[: i + 1].min()
                for i, end in enumerate(offsets)
            ]
        )
    return best[-1]


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (8, 0), (2, 400), (31, 10)])
def test_minimizes_max_shard_size(spark, monkeypatch, shards, hot_rows):
    monkeypatch.setattr(sharding, "SUMMARY_BITS", 5)
    monkeypatch.setattr(sharding, "ZOOM_BITS", 3)
    rng = random.Random(shards)
    groups = [rng.randrange(600) for _ in range(800)] + [300] * hot_rows
    rows = [(doc_id, group, rng.randint(1, 900)) for doc_id, group in enumerate(groups)]
    sizes = [
        sum(size for _, g, size in rows if g == group) for group in sorted(set(groups))
    ]

    df = create_local_df(spark, rows, "doc_id long, group int, size long")
    rows_by_shard = group_by_shard(assign_shards(df, shards).collect())
    ordered_rows = [row for shard in rows_by_shard.values() for row in shard]
    assert [row[:3] for row in ordered_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    assert len({(row.group, row.shard) for row in ordered_rows}) == len(sizes)
    assert set(rows_by_shard) <= set(range(shards))
    max_shard_size = max(
        sum(row.size for row in shard) for shard in rows_by_shard.values()
    )
    assert max_shard_size == optimal_max_shard_size(sizes, shards)


def test_edge_case_documents_have_sizes_and_identical_texts_share_a_shard(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "é"), (4, "é"), (5, "é"), (None, "x")]
    rows.append((6, "y" * 10**6))
    rows_by_id = {
        row.doc_id: row for row in shard_documents(documents(spark, rows), 8).collect()
    }
    sizes = {doc_id: row.size for doc_id, row in rows_by_id.items()}
    assert sizes == {1: 1, 2: 1, 3: 1, 4: 3, 5: 3, 6: 10**6 + 1}
    assert [rows_by_id[doc_id].text_crc32 for doc_id in (1, 3, 4)] == [
        0,
        0,
        zlib.crc32("é".encode()),
    ]
    assert (
        rows_by_id[1].shard == rows_by_id[2].shard
        and rows_by_id[4].shard == rows_by_id[5].shard
    )
    assert shard_documents(documents(spark, []), 8).isEmpty()


def test_written_shards_contain_all_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 20) for doc_id in range(40)}
    write_shards(documents(spark, texts), 4, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert set(group_by_shard(written_rows)) == {0, 1, 2, 3}
    assert {row.doc_id: row.text for row in written_rows} == texts


def test_balanced_shards_query_produces_eight_shards(spark, sample_dir):
    rows_by_shard = group_by_shard(queries.balanced_shards(spark, sample_dir).collect())
    assert set(rows_by_shard) == set(range(8))
    assert sum(map(len, rows_by_shard.values())) == 200
