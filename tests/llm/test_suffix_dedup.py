import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import exchange, queries, suffix_dedup
from creditloom.llm.kernels.arrays import lengths_to_offsets
from creditloom.llm.kernels.loser_tree import as_strings, merge_runs
from creditloom.llm.kernels.suffixes import compute_lcp_array
from creditloom.llm.suffix_dedup import remove_repeats, repeated_spans, strip_repeats
from creditloom.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    remove_duplicate_spans,
)


def run_suffix_dedup(docs, length=50) -> dict:
    rows = remove_repeats(docs, length).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: ([tuple(span) for span in row.spans], row.kept) for row in rows}


def generate_overlapping_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    original = generate_text(rng, 300)
    periodic = ["a" * 49, "a" * 50, "a" * 400, "ab" * 150, "abc" * 90, "\0" * 120]
    texts = [None, "", "short", *periodic] * 2
    texts += [apply_random_edits(rng, original, rng.randint(0, 30)) for _ in range(15)]
    texts += [
        generate_text(rng, 9) + passage[rng.randint(0, 60) : rng.randint(90, 200)]
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(20)]
    texts += [generate_text(rng, 25_000) + original, 2 * generate_text(rng, 30)]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 300), max_size=9), st.integers(1, 30), st.integers(0, 99)
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(sizes, width, seed):
    rng, sizes = np.random.default_rng(seed), [*sizes, 1]
    runs = [
        rng.choice(np.uint8([0, 7, 255]), (n, width), p=[0.9, 0.05, 0.05])
        for n in sizes
    ]
    runs = [run[np.argsort(as_strings(run))] for run in runs]
    strings = np.concatenate(runs)
    run_lcps = np.concatenate([compute_lcp_array(run) for run in runs])
    order, merged_lcp = merge_runs(
        strings, run_lcps, lengths_to_offsets(np.array(sizes))
    )
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))
    assert merged_lcp.tolist() == compute_lcp_array(strings[order]).tolist()


def test_duplicate_span_requires_min_length_match_in_earlier_document(spark):
    texts = {
        1: "0123456789",
        2: "xx01234yy0123zz",
        3: "abcde-abcde",
        4: "789xx",
        5: "x0123456",
    }
    assert dict(repeated_spans(documents(spark, texts), 5).collect()) == {
        2: [(2, 7)],
        5: [(0, 8)],
    }


@pytest.mark.parametrize("length", [2, 15, 50, 130])
def test_spans_match_brute_force(spark, length):
    texts = generate_overlapping_texts(length)
    assert run_suffix_dedup(documents(spark, texts), length) == remove_duplicate_spans(
        texts, length
    )


def test_multi_hop_routing_and_hot_seeds_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)
    reduced_limits = {"BUCKET_BYTES": 10_000, "RUN_SUFFIXES": 500, "CROWD_SIZE": 3}
    for name, value in (reduced_limits | {"CROWD_SAMPLE": 1.0}).items():
        monkeypatch.setattr(suffix_dedup, name, value)
    texts = generate_overlapping_texts(1)
    assert run_suffix_dedup(documents(spark, texts)) == remove_duplicate_spans(
        texts, 50
    )


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    text = generate_text(random.Random(0), 30)
    rows = [(1, text), (1, text), (None, text), (2, "a lesser text"), (2, text)]
    assert run_suffix_dedup(documents(spark, rows)) == remove_duplicate_spans(
        {1: text, 2: text}, 50
    )
    assert run_suffix_dedup(documents(spark, [])) == {}
    assert run_suffix_dedup(documents(spark, {1: None})) == {1: ([], b"")}


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    # The accented characters in docs 1 and 2 share a leading byte, so the span ends mid-character.
    texts = {
        1: "0123456789é",
        2: "own 0123456789è end",
        3: "0123456789é",
        4: None,
        5: "",
    }
    docs = documents(spark, texts)
    stripped_df = strip_repeats(docs, 10)
    assert stripped_df.columns == docs.columns
    assert dict(stripped_df.select("doc_id", "text").collect()) == {
        1: "0123456789é",
        2: "own  end",
        4: None,
        5: "",
    }


def test_strip_repeats_removes_only_characters_overlapping_a_span(spark):
    # Synthetic texts whose characters share leading or trailing UTF-8 bytes, including U+FFFD.
    rng = random.Random(0)
    alphabet = "a\néèĩ€₭ガ😀😁𐘀\N{REPLACEMENT CHARACTER}"
    texts = {doc_id: "".join(rng.choices(alphabet, k=40)) for doc_id in range(40)}
    expected = {}
    for doc_id, (spans, _) in remove_duplicate_spans(texts, 9).items():
        byte_to_char_index = [
            i for i, char in enumerate(texts[doc_id]) for _ in char.encode()
        ]
        removed_indices = {
            i for start, end in spans for i in byte_to_char_index[start:end]
        }
        expected[doc_id] = "".join(
            char for i, char in enumerate(texts[doc_id]) if i not in removed_indices
        )
    stripped_df = strip_repeats(documents(spark, texts), 9)
    assert dict(stripped_df.select("doc_id", "text").collect()) == expected


def test_repeated_passages_query_returns_stats_and_hash_per_document(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in remove_duplicate_spans(texts, 50).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected
