"""K-way merge of sorted byte-string runs using LCP-aware loser trees.

Each candidate has an offset-value code: the length of its longest common prefix (LCP) with the
string it last lost to, plus the next word. Two codes relative to the same string can be ordered
with one integer comparison. The strings are only read when the codes tie, starting at the first
word not yet known to be equal (Ng and Kakehi, 2008; Bingmann, Eberle and Sanders, 2017).

Splitters range-partition the runs into independent lanes with one tree each. The merge is
vectorized across lanes with NumPy.
"""

import numpy as np

from creditloom.llm.kernels.arrays import lengths_to_row_indices

# Strings are compared seven bytes at a time; the eighth byte of a code holds the offset.
WORD_BYTES = 7
LANE_LENGTH = 128

_OVERSAMPLING = 16
_VALUE_BITS = 8 * WORD_BYTES
_EXHAUSTED = np.iinfo(np.uint64).max


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the sort indices and the LCP array of the merged order.

    ``strings`` is a non-empty byte matrix of concatenated runs. ``lcp`` holds the number of leading
    bytes that each string shares with its predecessor in the same run.
    """
    num_strings, width = strings.shape
    codes = _compute_offset_value_codes(strings)
    num_words = codes.shape[1] - 1
    starts, ends = _compute_lane_bounds(as_strings(strings), run_offsets)
    lengths = (ends - starts).sum(axis=0)
    output_offsets = np.cumsum(lengths) - lengths
    # Sort lanes by descending length so that the active lanes always form a prefix.
    by_length = np.argsort(-lengths)
    starts = starts[:, by_length]
    ends = ends[:, by_length]
    lengths = lengths[by_length]
    output_offsets = output_offsets[by_length]
    num_leaves, num_lanes = starts.shape

    # The next string in the winner's run reuses the LCP from front coding for its initial code.
    lcp_words = np.where(lcp == width, num_words, lcp // WORD_BYTES)
    successor_code = np.roll(codes[np.arange(num_strings), lcp_words], -1)
    successor_code[ends[ends > starts] - 1] = _EXHAUSTED
    leaf_nodes = num_leaves + lengths_to_row_indices(np.diff(run_offsets))

    losers = np.zeros(num_leaves * num_lanes, np.int64)
    loser_codes = np.zeros(num_leaves * num_lanes, np.uint64)
    winner = starts.ravel()
    code = np.where(starts < ends, codes[starts % num_strings, 0], _EXHAUSTED).ravel()
    while len(winner) > num_lanes:
        nodes = slice(len(winner) // 2, len(winner))
        pairs = winner.reshape(-1, 2, num_lanes), code.reshape(-1, 2, num_lanes)
        operands = [paired[:, side].ravel() for side in (0, 1) for paired in pairs]
        winner, code, losers[nodes], loser_codes[nodes] = _compare_codes(
            codes, *operands
        )

    order = np.empty(num_strings, np.int64)
    order_codes = np.empty(num_strings, np.uint64)
    for step in range(lengths[0]):
        active_lanes = np.arange(np.count_nonzero(lengths > step))
        winner = winner[: len(active_lanes)]
        output_idx = output_offsets[: len(active_lanes)] + step
        order[output_idx], order_codes[output_idx] = winner, code[: len(active_lanes)]
        node = leaf_nodes[winner]
        code = successor_code[winner]
        winner = winner + 1
        for level in range(1, num_leaves.bit_length()):
            node_idx = (node >> level) * num_lanes + active_lanes
            result = _compare_codes(
                codes, winner, code, losers[node_idx], loser_codes[node_idx]
            )
            winner, code, losers[node_idx], loser_codes[node_idx] = result
    return order, np.minimum(_compute_lcp_bytes(codes, order, order_codes), width)


def _compute_offset_value_codes(strings: np.ndarray) -> np.ndarray:
    """Return each string's code for an LCP of j words in column j. Longer LCPs sort first."""
    num_strings, width = strings.shape
    num_words = -(-width // WORD_BYTES)
    padded = np.zeros((num_strings, num_words * WORD_BYTES + 1), np.uint8)
    padded[:, :width] = strings
    codes = np.zeros((num_strings, num_words + 1), np.uint64)
    codes[:, :num_words] = np.ndarray(
        (num_strings, num_words), ">u8", padded, strides=(padded.shape[1], WORD_BYTES)
    )
    codes >>= 8
    codes |= np.arange(num_words, -1, -1).astype(np.uint64) << _VALUE_BITS
    return codes


def _compute_lane_bounds(
    strings: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's start and end in each run, padded with empty runs to a power of two."""
    num_runs = len(run_offsets) - 1
    num_leaves = 1 << (num_runs - 1).bit_length()
    num_lanes = 1 + len(strings) // max(LANE_LENGTH, num_leaves)
    sample = np.sort(
        np.random.default_rng(0).integers(len(strings), size=num_lanes * _OVERSAMPLING)
    )
    splitters = sample[np.argsort(strings[sample], kind="stable")][
        _OVERSAMPLING::_OVERSAMPLING
    ]
    values = strings[splitters]
    bounds = np.zeros((num_leaves, num_lanes + 1), np.int64)
    for run, (start, end) in enumerate(zip(run_offsets, run_offsets[1:])):
        run_strings = strings[start:end]
        equal_range = [
            start + run_strings.searchsorted(values, side) for side in ("left", "right")
        ]
        # Split equal strings by position so that duplicates cannot skew the lane sizes.
        bounds[run] = np.r_[start, np.clip(splitters, *equal_range), end]
    return bounds[:, :-1], bounds[:, 1:]


def _compare_codes(
    codes: np.ndarray,
    a: np.ndarray,
    a_code: np.ndarray,
    b: np.ndarray,
    b_code: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return winners, their unchanged codes, losers, and their codes relative to the winners."""
    b_wins = b_code < a_code
    winner_code = np.minimum(a_code, b_code)
    loser_code = np.maximum(a_code, b_code)
    tied = np.flatnonzero((a_code == b_code) & (a_code != _EXHAUSTED) & (a_code != 0))
    flat_codes, stride = codes.ravel(), codes.shape[1]
    next_word = stride - (a_code[tied] >> _VALUE_BITS).view(np.int64)
    a_idx = a[tied] * stride + next_word
    b_idx = b[tied] * stride + next_word
    while len(tied):
        a_next = flat_codes[a_idx]
        b_next = flat_codes[b_idx]
        b_wins[tied], loser_code[tied] = b_next < a_next, np.maximum(a_next, b_next)
        still_tied = np.flatnonzero((a_next == b_next) & (a_next != 0))
        tied = tied[still_tied]
        a_idx = a_idx[still_tied] + 1
        b_idx = b_idx[still_tied] + 1
    return np.where(b_wins, b, a), winner_code, np.where(b_wins, a, b), loser_code


def _compute_lcp_bytes(
    codes: np.ndarray, order: np.ndarray, order_codes: np.ndarray
) -> np.ndarray:
    """Convert LCP lengths from words to bytes using each adjacent pair's first differing word."""
    lcp_words = codes.shape[1] - 1 - (order_codes >> _VALUE_BITS).view(np.int64)
    previous = np.roll(order, 1)
    # A lane's first string was never compared with its predecessor, so its offset is not final yet.
    unresolved = np.flatnonzero(
        (order_codes == codes[previous, lcp_words]) & (order_codes != 0)
    )
    equal = codes[order[unresolved], :-1] == codes[previous[unresolved], :-1]
    lcp_words[unresolved] = np.logical_and.accumulate(equal, axis=1).sum(axis=1)
    diff_bits = codes[order, lcp_words] ^ codes[previous, lcp_words]
    lcp = WORD_BYTES * lcp_words + sum(
        diff_bits < 1 << 8 * i for i in range(1, WORD_BYTES)
    )
    lcp[0] = 0
    return lcp
