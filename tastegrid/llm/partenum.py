"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of 64-bit hashes.

Sets with a high Jaccard similarity have similar sizes and a small Hamming distance. Within a size band, the
hash range is partitioned into groups and each group into ``parts``. Every leave-one-out subset of a group's
parts yields a signature: a hash of the set's elements in those parts. At least two elements must differ to
change all signatures of a group, so with enough groups two similar sets are guaranteed to share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastegrid.llm.ragged import GOLDEN_RATIO_64, RaggedArray, mix64
from tastegrid.operators.blocks import expand_spans

# Added to the Hamming distance bound when choosing the group count, since small sets have higher variance.
_EXTRA_DIFFERENCES = 6


@dataclass(frozen=True)
class Signatures:
    """Columnar signatures for a block of sets, with one entry per signature.

    ``key`` is odd if the signature covers only empty parts. ``siblings`` counts the set's signatures in the
    same group. ``slack`` is how far the Hamming distance needed to change all of the set's signatures in the
    band can drop while a similar set is still guaranteed to share one. It is 0 for a set that needs odd keys.
    """

    row: np.ndarray
    key: np.ndarray
    band: np.ndarray
    group: np.ndarray
    siblings: np.ndarray
    slack: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold of ``percent``, using ``headroom`` times the required groups."""

    percent: int
    parts: int
    headroom: float

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.parts < 2 or self.headroom < 1:
            raise ValueError(
                "percent must be from 1 to 100, parts at least 2 and headroom at least 1"
            )

    def signatures(self, sets: RaggedArray) -> Signatures:
        """Compute each set's signatures in every band that can contain the larger set of a similar pair.

        Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``. Signatures of empty parts are not selective,
        so they are omitted unless needed to avoid false negatives.
        """
        rows, bands, max_distances = self._bands(sets.lengths)
        distance_bounds = self._differences(2 << bands) + _EXTRA_DIFFERENCES
        n_groups = np.ceil(distance_bounds * self.headroom / 2).astype(np.int64)
        entry, group = expand_spans(np.zeros_like(n_groups), n_groups)

        elements = sets.take(rows)
        n_parts = n_groups * self.parts
        high_bits = (elements.values >> np.uint64(32)).view(np.int64)
        part_offsets = np.repeat(n_parts.cumsum() - n_parts, elements.lengths)
        part_idx = part_offsets + (
            high_bits * np.repeat(n_parts, elements.lengths) >> 32
        )
        part_sums = np.zeros((len(group), self.parts), np.uint64)
        np.add.at(part_sums.reshape(-1), part_idx, elements.values)
        subset_sums = sum(part_sums.T)[:, None] - part_sums

        n_nonempty = sum(subset_sums.T != 0)
        min_edits = np.bincount(
            entry, np.minimum(n_nonempty, 1) + (n_nonempty == self.parts), len(rows)
        ).astype(np.int64)
        needs_empty = min_edits <= max_distances
        slack = np.maximum(min_edits - max_distances - 1, 0)

        selected = np.flatnonzero((subset_sums != 0) | needs_empty[entry, None])
        sums, (group_idx, subset) = subset_sums.reshape(-1)[selected], np.divmod(
            selected, self.parts
        )
        entry, group = entry[group_idx], group[group_idx]
        salt = (group * self.parts + subset << 6 | bands[entry]).view(np.uint64)
        key = (mix64(sums + salt * GOLDEN_RATIO_64) & ~np.uint64(1) | (sums == 0)).view(
            np.int64
        )
        siblings = np.where(needs_empty[entry], self.parts, n_nonempty[group_idx])
        return Signatures(rows[entry], key, bands[entry], group, siblings, slack[entry])

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, band and maximum Hamming distance to a similar set for each (set, band) pair."""
        max_match_sizes = sizes * 100 // self.percent
        first_band = np.frexp(sizes - 1)[1].astype(np.int64)
        last_band = np.frexp(max_match_sizes - 1)[1]
        rows, bands = expand_spans(
            first_band, np.where(sizes > 0, last_band - first_band + 1, 0)
        )
        return (
            rows,
            bands,
            self._differences(
                sizes[rows] + np.minimum(max_match_sizes[rows], 1 << bands)
            ),
        )

    def _differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (100 - self.percent) // (100 + self.percent)
