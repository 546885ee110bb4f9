"""Exact forward and Viterbi scores over segmentations of unbroken runs, such as gene sequences or rows of dashes.

Scanning such a run byte by byte cannot be vectorized, so it is split into parts that are processed together.
A segmentation's *entry offset* in a part is its first piece boundary there, less than one piece length from the
start. Each part yields a transfer matrix from its entry offsets to the next part's, and the matrices are chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

from tastegrid.llm.pieces import Vocabulary
from tastegrid.llm.ragged import RaggedArray
from tastegrid.operators.blocks import expand_spans, iter_slices

PART_BYTES = 512

_SCORES_PER_BATCH = 2**21
# Pads a run's last part. This byte never occurs in UTF-8, so no multi-byte piece contains it.
_PADDING_BYTE = 0xFF


def marginal_log_probabilities(
    vocabulary: Vocabulary, runs: RaggedArray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each run's log-probability, marginalized over all segmentations, per column of ``log_probs``."""
    transfers = _transfer_matrices(vocabulary, runs, log_probs, np.logaddexp)
    totals = np.zeros((len(runs), log_probs.shape[1]))
    for run_idx, length in enumerate(runs.lengths):
        scores = next(transfers)[0]
        for transfer in islice(transfers, length // PART_BYTES):
            scores = np.logaddexp.reduce(scores[:, None] + transfer)
        totals[run_idx] = scores[0]
    return totals


def split_on_best_path(vocabulary: Vocabulary, words: RaggedArray) -> RaggedArray:
    """Split long words about every ``PART_BYTES`` at piece boundaries on the Viterbi path, keeping all bytes."""
    long_idx = np.flatnonzero(words.lengths > PART_BYTES)
    split_offsets = []
    if not len(long_idx):
        return words
    transfers = _transfer_matrices(
        vocabulary,
        words.take(long_idx),
        np.append(vocabulary.scores, -np.inf),
        np.maximum,
    )
    for start, length in zip(words.offsets[long_idx], words.lengths[long_idx]):
        scores = next(transfers)[0]
        backpointers = []
        entry_offset = 0
        for transfer in islice(transfers, length // PART_BYTES):
            path_scores = scores[:, None] + transfer
            scores = path_scores.max(axis=0)
            backpointers.append(path_scores.argmax(axis=0))
        for part_idx, best_offsets in reversed(list(enumerate(backpointers, 1))):
            entry_offset = best_offsets[entry_offset]
            split_offsets.append(start + part_idx * PART_BYTES + entry_offset)
    return RaggedArray(words.values, np.union1d(words.offsets, split_offsets))


def _transfer_matrices(
    vocabulary: Vocabulary, runs: RaggedArray, log_probs: np.ndarray, combine: np.ufunc
) -> Iterator[np.ndarray]:
    """Yield combined path scores for each part of each run, indexed by its entry offset and the next part's."""
    surfaces = vocabulary.surfaces
    is_absent = np.bincount(runs.values, minlength=256) == 0
    max_piece_len = surfaces.lengths[
        surfaces.where(is_absent[surfaces.values]).lengths == 0
    ].max()
    padded_lengths = (runs.lengths // PART_BYTES + 1) * PART_BYTES
    padded = np.full(padded_lengths.sum() + max_piece_len - 1, _PADDING_BYTE, np.uint8)
    padded[expand_spans(padded_lengths.cumsum() - padded_lengths, runs.lengths)[1]] = (
        runs.values
    )
    parts = np.lib.stride_tricks.sliding_window_view(
        padded, PART_BYTES + max_piece_len - 1
    )[::PART_BYTES]
    log_probs = log_probs.copy()
    log_probs[
        next(vocabulary.pieces_ending(np.full((1, 1), _PADDING_BYTE, np.uint8)))
    ] = 0

    for batch in iter_slices(
        len(parts),
        max(1, _SCORES_PER_BATCH // (PART_BYTES * max_piece_len * log_probs[0].size)),
    ):
        unique_parts, inverse = np.unique(parts[batch], axis=0, return_inverse=True)
        prefix_scores = np.full(
            (
                PART_BYTES + max_piece_len,
                len(unique_parts),
                max_piece_len,
                *log_probs.shape[1:],
            ),
            -np.inf,
        )
        prefix_scores[np.arange(max_piece_len), :, np.arange(max_piece_len)] = 0
        for end, ids in enumerate(vocabulary.pieces_ending(unique_parts.T), 1):
            starts = np.arange(end - len(ids), end)
            is_valid = (starts < PART_BYTES) & (ids < len(vocabulary)).any(axis=1)
            path_scores = (
                prefix_scores[starts[is_valid]] + log_probs[ids[is_valid]][:, :, None]
            )
            prefix_scores[end] = combine(
                prefix_scores[end], combine.reduce(path_scores, initial=-np.inf)
            )
        yield from np.moveaxis(prefix_scores[PART_BYTES:], 0, 2)[inverse]
