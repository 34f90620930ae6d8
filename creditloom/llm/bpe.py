"""Byte-level BPE encoding and decoding with a given rank file. No shuffle is needed.

Each task pre-tokenizes its texts with the split pattern, deduplicates the pieces, and applies BPE
merges in length-bucketed matrices (see :mod:`creditloom.llm.kernels.pair_merging`).
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.llm.frames import spread, select_texts
from creditloom.llm.kernels.arrays import (
    flatten_bytes,
    flatten_values,
    to_list_column,
    lengths_to_offsets,
    lookup_positions,
    concat_ranges,
    split_text_batches,
)
from creditloom.llm.kernels.pair_merging import PairTable, merge_pieces

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 4 << 20


class Tokenizer:
    """Byte-level BPE tokenizer whose token ids are also merge ranks. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Read a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        split_texts = (self._pattern.findall(text, concurrent=False) for text in texts)
        pieces = pa.chunked_array(
            [pa.array(matches, pa.large_binary()) for matches in split_texts],
            pa.large_binary(),
        )
        piece_offsets = lengths_to_offsets(
            np.array([len(chunk) for chunk in pieces.chunks], np.int64)
        )
        dict_array = pieces.combine_chunks().dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(piece_offsets), encoded.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        # A piece in the vocabulary maps directly to its id, even if merging would not produce it.
        vocab_ids = lookup_positions(pieces, self._tokens)
        lengths = np.where(vocab_ids >= 0, 1, np.diff(offsets))
        ids = self._byte_ids[data[concat_ranges(offsets[:-1], lengths)]]
        ids[lengths_to_offsets(lengths)[:-1][vocab_ids >= 0]] = vocab_ids[
            vocab_ids >= 0
        ]
        return to_list_column(*merge_pieces(ids, lengths, self._pairs))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null and unknown ids are skipped."""
        ids, lengths = flatten_values(token_ids)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        indices = pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
        data, offsets = flatten_bytes(self._tokens.take(indices))
        buffers = [
            None,
            pa.py_buffer(offsets[lengths_to_offsets(lengths)]),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Encode the full ``text`` of every row and return ``doc_id, token_ids``.

    With ``verify``, an extra ``decoded`` column holds the round-tripped bytes. A null or empty
    text produces no tokens. Rows with duplicate or null ids are encoded like any other.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            token_ids = tokenizer.encode(batch["text"].to_pylist())
            decoded = {"decoded": tokenizer.decode(token_ids)} if verify else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if verify else ""
    )
    return spread(select_texts(docs)).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``doc_id, token_ids`` rows to ``doc_id, decoded``; null token ids produce no bytes.

    The result is binary because an arbitrary token sequence may end inside a multi-byte character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = tokenizer.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    tokens_df = encoded_df.select(col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
