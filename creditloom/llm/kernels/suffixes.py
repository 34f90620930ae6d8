"""Minimizer-based suffix sampling that detects every repeated substring of a given length.

Each window of ``length`` bytes is anchored at its minimizer: the leftmost seed (a short substring)
with the smallest hash. The minimizer depends only on the window's bytes, so equal windows are
anchored at the same offset and their anchored suffixes share a prefix. Adjacent windows usually
share an anchor, so about one suffix in twenty is enough to cover all windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.kernels.arrays import (
    changes,
    flatten_bytes,
    concat_ranges,
    min_per_key,
)
from creditloom.llm.kernels.hashing import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    hash_spans,
    read_uint64_windows,
)
from creditloom.llm.kernels.loser_tree import as_strings

SEED_BYTES = 14
PIECE_BYTES = 1 << 16

# This byte never occurs in valid UTF-8.
_PAD = 0xFF


class Spans(NamedTuple):
    """Half-open byte ranges of documents."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent ranges and return them sorted by document and start."""
        doc_ids, doc_idx = np.unique(self.doc, return_inverse=True)
        starts = np.sort(doc_idx << 32 | self.start)
        ends = np.sort(doc_idx << 32 | self.end)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        return Spans(
            doc_ids[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)
        )


class Suffixes(NamedTuple):
    """Anchored suffixes, each truncated to the windows it represents.

    Those windows cover ``lead`` bytes before ``position``, right-aligned in ``before``, and
    ``reach`` bytes starting at ``position``, stored in ``after``. In periodic text, one suffix also
    represents identical overlapping suffixes up to ``stretch`` bytes later. ``keyed`` is the number
    of leading bytes used as the partition key.
    """

    doc: np.ndarray
    position: np.ndarray
    stretch: np.ndarray
    lead: np.ndarray
    reach: np.ndarray
    keyed: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(*(column.take(rows, axis=0) for column in self))

    def routes(self) -> np.ndarray:
        """Return partition hashes, which are equal for suffixes that may share a window."""
        num_suffixes, length = self.after.shape
        starts = np.arange(num_suffixes) * length
        return hash_spans(self.after.ravel(), starts, self.keyed.astype(np.int64))


def get_seed_length(length: int) -> int:
    return min(SEED_BYTES, length - 1)


def anchored(
    batch: pa.RecordBatch, length: int, crowded: np.ndarray
) -> Iterator[Suffixes]:
    """Yield the anchored suffixes of a batch in bounded chunks, regardless of text length.

    ``crowded`` is a sorted array of hot seed hashes. A window with a hot seed becomes its own
    suffix, keyed by all its bytes. This avoids skew by spreading the seed's distinct contexts
    across partitions.
    """
    data, offsets = flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    seed_length = get_seed_length(length)
    max_lead = length - seed_length
    for chunk_start in range(0, len(data) - length + 1, PIECE_BYTES):
        chunk = data[chunk_start : chunk_start + PIECE_BYTES + length - 1]
        doc_bounds = np.clip(offsets - chunk_start, 0, len(chunk))
        windows = concat_ranges(
            doc_bounds[:-1], np.maximum(np.diff(doc_bounds) - length + 1, 0)
        )
        minimizers = _find_minimizers(chunk, seed_length, max_lead + 1)[windows]
        run_starts = np.flatnonzero(changes(minimizers))
        counts = np.diff(run_starts, append=len(windows))
        anchors = minimizers[run_starts]

        seed_hashes = hash_spans(chunk, anchors, np.full(len(anchors), seed_length))
        is_hot = crowded.searchsorted(seed_hashes, "right") > crowded.searchsorted(
            seed_hashes, "left"
        )
        hot_windows = windows[concat_ranges(run_starts[is_hot], counts[is_hot])]
        anchors = np.r_[anchors[~is_hot], hot_windows]
        lead = anchors - np.r_[windows[run_starts[~is_hot]], hot_windows]
        reach = length - 1 - lead + np.r_[counts[~is_hot], np.ones_like(hot_windows)]
        key_lengths = np.repeat(
            [seed_length, length], [len(anchors) - len(hot_windows), len(hot_windows)]
        )

        padded = np.pad(chunk, (max_lead, length))
        doc_idx = offsets.searchsorted(chunk_start + anchors, "right") - 1
        yield Suffixes(
            doc_ids[doc_idx],
            (chunk_start + anchors - offsets[doc_idx]).astype(np.int32),
            np.zeros(len(anchors), np.int32),
            *(column.astype(np.int16) for column in (lead, reach, key_lengths)),
            sliding_window_view(padded, max_lead)[anchors]
            | _build_prefix_mask(max_lead, max_lead - lead),
            sliding_window_view(padded, length)[anchors + max_lead]
            | ~_build_prefix_mask(length, reach),
        )


def _find_minimizers(
    data: np.ndarray, seed_length: int, window_size: int
) -> np.ndarray:
    """Return the position of the leftmost minimum-hash seed in each ``window_size``-seed window."""
    words = read_uint64_windows(data)
    num_seeds = len(data) - seed_length + 1
    hashes = np.zeros(num_seeds, np.uint64)
    for offset in range(0, seed_length, 8):
        hashes ^= (
            words[offset : offset + num_seeds]
            & LOW_BYTE_MASKS[min(seed_length - offset, 8)]
        )
        hashes *= GOLDEN_GAMMA
    position_bits = num_seeds.bit_length()
    hashes = (hashes >> position_bits << position_bits) | np.arange(
        num_seeds, dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes.view(np.int64) & ((1 << position_bits) - 1)


def _build_prefix_mask(width: int, prefix_lengths: np.ndarray) -> np.ndarray:
    """Build rows with padding in the first ``prefix_lengths`` bytes and zeros elsewhere."""
    return (np.tri(width + 1, width, -1, np.uint8) * _PAD).take(prefix_lengths, axis=0)


def deduplicate_suffixes(suffixes: Suffixes) -> tuple[Suffixes, Spans]:
    """Deduplicate suffixes locally so that each task shuffles a common passage only once.

    Returns the suffixes from the lowest document id containing them, and the spans of their
    duplicates in all other documents.
    """
    context = np.hstack([suffixes.before, suffixes.after])
    buffers = [None, pa.py_buffer(context)]
    strings = pa.Array.from_buffers(pa.binary(context.shape[1]), len(context), buffers)
    context_ids = strings.dictionary_encode().indices
    doc_ids = suffixes.doc
    position = suffixes.position
    last_position = position + suffixes.stretch
    is_dup = doc_ids > min_per_key(context_ids, doc_ids)
    spans = Spans(
        doc_ids[is_dup],
        (position - suffixes.lead)[is_dup],
        (last_position + suffixes.reach)[is_dup],
    )

    gap = position[1:] - last_position[:-1]
    is_run_start = changes(doc_ids, context_ids.to_numpy())
    is_run_start[1:] |= (gap < 0) | (gap > suffixes.after.shape[1])
    stretch = suffixes.stretch.copy()
    stretch[is_run_start] = (
        last_position[np.roll(is_run_start, -1)] - position[is_run_start]
    )
    return (
        suffixes._replace(stretch=stretch).take(np.flatnonzero(is_run_start & ~is_dup)),
        spans,
    )


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.int16)


def front_encode(run: Suffixes) -> list[np.ndarray]:
    """Encode a sorted run as flat columns, omitting each prefix shared with the previous suffix."""
    lcp = compute_lcp_array(run.after)
    tails = run.after | _build_prefix_mask(run.after.shape[1], lcp)
    return [*run[:-2], run.before[run.before != _PAD], tails[tails != _PAD], lcp]


def decoded(columns: Sequence[np.ndarray], length: int) -> tuple[Suffixes, np.ndarray]:
    """Decode concatenated front-coded runs into suffixes and their LCP array."""
    encoded = Suffixes(*columns[:-1])
    lcp = columns[-1]
    max_lead = length - get_seed_length(length)
    before = _build_prefix_mask(max_lead, max_lead - encoded.lead)
    before[before == 0] = encoded.before
    after = _build_prefix_mask(length, lcp) | ~_build_prefix_mask(length, encoded.reach)
    after[after == 0] = encoded.after
    rows = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        rows = rows[lcp[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcp[rows - 1] > column, 0, rows - 1)
        )
        after[:, column][rows] = after[:, column][source_rows]
    return encoded._replace(before=before, after=after), lcp


def find_repeated_windows(
    suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
) -> Spans:
    """Find windows that also occur in a document with a lower id, using the suffix and LCP arrays.

    The window that starts ``lead`` bytes before an anchor is equal in two suffixes if they lie in
    one LCP interval of depth ``length - lead`` and match on the ``lead`` bytes before the anchor.
    """
    length = suffixes.after.shape[1]
    max_lead = suffixes.before.shape[1]
    right_match = np.minimum(_max_neighbour_lcp(lcp), suffixes.reach[order])
    candidate_idx = np.flatnonzero(right_match >= length - max_lead)
    candidates = suffixes.take(order[candidate_idx])
    lcp = lcp[candidate_idx]
    right_match = right_match[candidate_idx]

    # Sort again by seed and then by reversed left context to get the left match length.
    left_keys = np.hstack(
        [candidates.after[:, : length - max_lead], candidates.before[:, ::-1]]
    )
    left_order = np.argsort(as_strings(left_keys), kind="stable")
    left_lcp = compute_lcp_array(left_keys[left_order]) - (length - max_lead)
    left_rank = np.argsort(left_order)
    left_match = np.minimum(_max_neighbour_lcp(left_lcp)[left_rank], candidates.lead)

    first_lead = np.full(len(candidate_idx), length)
    last_lead = np.full(len(candidate_idx), -1)
    for lead in range(max_lead + 1):
        rows = np.flatnonzero((left_match >= lead) & (right_match >= length - lead))
        window_keys = np.cumsum(lcp < length - lead)[rows] << 32
        window_keys |= np.cumsum(left_lcp < lead)[left_rank[rows]]
        doc_ids = candidates.doc[rows]
        rows = rows[doc_ids > min_per_key(pa.array(window_keys), doc_ids)]
        first_lead[rows], last_lead[rows] = np.minimum(first_lead[rows], lead), lead

    # All windows of a suffix contain its seed, so the repeated ones form a single span.
    start = candidates.position - last_lead
    end = candidates.position + candidates.stretch - first_lead + length
    return Spans(*(column[last_lead >= 0] for column in (candidates.doc, start, end)))


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each sorted string shares with any other."""
    return np.maximum(lcp, np.roll(lcp, -1))
