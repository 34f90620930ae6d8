import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import presets, queries
from creditloom.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from creditloom.runtime import create_local_df
from creditloom.sources.tables import read_table
from tests.llm.corpus import documents, generate_text

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], presets.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\xa0\u3000\0'stlrevé漢字😀19².!") | st.text(), max_size=6
    )
)
def test_encoding_matches_tiktoken(tokenizer, expected_ids, texts):
    encoded = tokenizer.encode(texts)
    assert encoded.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("size", [700, 2048, 2049, 20_000])
def test_long_pieces_match_tiktoken(tokenizer, expected_ids, size):
    texts = [
        "a" * size,
        " " * size,
        generate_text(random.Random(size), size).replace(" ", "")[:size],
    ]
    assert tokenizer.encode(texts).to_pylist() == [expected_ids(text) for text in texts]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    tokenizer = Tokenizer(
        BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    assert tokenizer.encode(["abc", "aaa", "xyz", "xyzx"]).to_pylist() == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 120],
    ]
    assert Tokenizer(BYTE_VOCAB).encode(["ab"]).to_pylist() == [[97, 98]]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_decode_skips_unknown_and_null_ids(spark):
    ids = pa.array([[104, None, 999, -1, 105], None, []], pa.list_(pa.int32()))
    df = create_local_df(
        spark, enumerate(ids.to_pylist()), "doc_id long, token_ids array<int>"
    )
    assert dict(decode_documents(df, Tokenizer(BYTE_VOCAB)).collect()) == {
        0: b"hi",
        1: b"",
        2: b"",
    }


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "it's 42"), (3, "it's 42"), (None, "<|endoftext|>")]
    rows.append((4, generate_text(random.Random(0), 200_000)))
    decoded = decode_documents(
        encode_documents(documents(spark, rows), tokenizer), tokenizer
    )
    assert decoded.collect() == [(doc, (text or "").encode()) for doc, text in rows]
    assert encode_documents(documents(spark, []), tokenizer).isEmpty()


def test_token_digests_match_reference_for_every_document(
    spark, sample_dir, expected_ids
):
    def sha256_hex(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids = {doc: expected_ids(text) for doc, text in texts.items()}
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == [
        (
            doc,
            len(ids[doc]),
            sha256_hex(",".join(map(str, ids[doc]))),
            sha256_hex(texts[doc]),
        )
        for doc in sorted(texts)
    ]
