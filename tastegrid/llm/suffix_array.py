"""NumPy construction of suffix arrays and longest common prefix (LCP) arrays for a single shard of bytes."""

from __future__ import annotations

import numpy as np

from tastegrid.llm.ragged import uint64_windows, run_starts

_INITIAL_DEPTH = 7
_LANE_LENGTH = 32


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic byte order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes tied so far form a group whose rank is its first index in the array. Each pass sorts a group
    by the ranks of the suffixes ``depth`` bytes ahead, and skips singleton groups.
    """
    size = len(data)
    # The key is a 7-byte prefix plus its unpadded length, so a suffix sorts before those that extend it with zeros.
    keys = uint64_windows(data, ">")[:size] & ~np.uint64(255)
    keys |= np.minimum(np.arange(size, 0, -1), _INITIAL_DEPTH).view(np.uint64)
    suffix_order = np.arange(size)
    unsorted = np.arange(size)
    ranks = np.full(size + 1, -1)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        key_order = np.argsort(keys)
        suffixes = suffix_order[unsorted[key_order]]
        is_group_start = run_starts(keys[key_order])
        new_ranks = np.maximum.accumulate(unsorted * is_group_start)
        suffix_order[unsorted], ranks[suffixes] = suffixes, new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        keys = new_ranks[tied] * (size + 1) + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffix_order


def lcp_array(data: np.ndarray, suffix_order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at ``limit``.

    As in Kasai et al. (2001), suffixes are visited in text order and each comparison resumes from the previous
    LCP minus one. The text is split into lanes that are processed in lockstep for vectorization.
    """
    size, words = len(data), uint64_windows(data)
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, limit + 1)), limit + 1
    )
    predecessors = np.full(size, size)
    predecessors[suffix_order[1:]] = suffix_order[:-1]
    lcp = np.zeros(size, np.int64)
    lane_lcp = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        offsets = np.arange(step, size, _LANE_LENGTH)
        prev_offsets = predecessors[step::_LANE_LENGTH].copy()
        max_lcp = np.minimum(size - np.maximum(offsets, prev_offsets), limit)
        lane_lcp = np.minimum(np.maximum(lane_lcp[: len(offsets)] - 1, 0), max_lcp)
        # Comparing the next 8 bytes resolves nearly all lanes; the rest are compared up to the limit in one step.
        diff_bits = words[offsets + lane_lcp] ^ words[prev_offsets + lane_lcp]
        lane_lcp += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        unresolved = np.flatnonzero((diff_bits == 0) & (lane_lcp < max_lcp))
        mismatches = prefixes[offsets[unresolved]] != prefixes[prev_offsets[unresolved]]
        mismatches[:, limit] = True
        lane_lcp[unresolved] = mismatches.argmax(axis=1)
        lcp[step::_LANE_LENGTH] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffix_order]
