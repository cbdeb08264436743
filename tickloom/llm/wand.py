"""An inverted index for batched threshold queries using block-max WAND.

Documents are grouped into blocks of eight, and each term stores its maximum impact per block (Ding
and Suel, 2011; with blocks aligned across terms as in Dimopoulos et al., 2013). A query skips every
block whose maxima sum to less than the threshold, and advances its cursors from pivot to pivot in
the rest. The cursors of all queries advance in lockstep so the search can be vectorised with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_batch_slices,
    concat_ranges,
    run_offsets,
)

_BLOCK_SIZE = 8
_POSTINGS_BATCH_SIZE = 1 << 19
# A cursor is a bitmask of a term's remaining documents in a block, positioned at its lowest set bit.
_LOWEST_SET_BIT = np.array(
    [(bits & -bits).bit_length() - 1 for bits in range(1 << _BLOCK_SIZE)]
)


class BlockMaxIndex(NamedTuple):
    """Posting lists stored as one run per (term, block), sorted by ``keys``."""

    keys: np.ndarray
    members: np.ndarray
    maxima: np.ndarray
    impacts: np.ndarray
    # Each block's score bound for common terms, then the runs that can add to it, grouped by term.
    common: np.ndarray
    telling_offsets: np.ndarray
    telling_blocks: np.ndarray
    telling_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        common_budget: float,
    ) -> BlockMaxIndex:
        """Build an index from postings with contiguous, zero-based document and term ids.

        Block pruning assumes that each document's lowest-impact postings match, up to a total of
        ``common_budget``. The long posting lists of common terms are then read only in the
        remaining blocks.
        """
        order = np.lexsort((impacts, doc_ids))
        doc_ids = doc_ids[order]
        terms = terms[order]
        impacts = impacts[order]
        cumulative = np.cumsum(impacts)
        is_common = (
            cumulative - (cumulative - impacts)[run_offsets(doc_ids)[doc_ids]]
            <= common_budget
        )
        block, slot = np.divmod(doc_ids, _BLOCK_SIZE)
        common_bounds = np.zeros(block.max() + 1)
        np.maximum.at(
            common_bounds, block, np.bincount(doc_ids, impacts * is_common)[doc_ids]
        )

        keys, run_ids = np.unique(
            terms * len(common_bounds) + block, return_inverse=True
        )
        slot_impacts = np.zeros((len(keys), _BLOCK_SIZE), np.float32)
        essential_max = np.zeros(len(keys))
        slot_impacts[run_ids, slot] = impacts
        np.maximum.at(essential_max, run_ids, impacts * ~is_common)
        essential_terms, essential_blocks = np.divmod(
            keys[essential_max > 0], len(common_bounds)
        )
        return cls(
            keys,
            np.packbits(slot_impacts > 0, bitorder="little"),
            slot_impacts.max(axis=1),
            slot_impacts,
            common_bounds,
            lengths_to_offsets(np.bincount(essential_terms, minlength=terms.max() + 1)),
            essential_blocks,
            essential_max[essential_max > 0],
        )

    def search(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query, document, score) for all scores at or above the threshold.

        Query ``n`` is the set of ``terms[starts[n]:ends[n]]``. Both ``starts`` and ``ends`` must be
        in ascending order.
        """
        for queries, blocks in self._live_blocks(terms, starts, ends, threshold):
            lengths = (ends - starts)[queries]
            for batch in iter_batch_slices(lengths, _POSTINGS_BATCH_SIZE):
                pair_ids = offsets_to_row_indices(lengths_to_offsets(lengths[batch]))
                lookup_keys = terms[
                    concat_ranges(starts[queries[batch]], lengths[batch])
                ] * len(self.common)
                lookup_keys += blocks[batch][pair_ids]
                run_ids = np.searchsorted(self.keys, lookup_keys).clip(
                    max=len(self.keys) - 1
                )
                cursors = np.sort(
                    (pair_ids * len(self.keys) + run_ids)[
                        self.keys[run_ids] == lookup_keys
                    ]
                )
                pair_ids, run_ids = np.divmod(
                    cursors[run_offsets(cursors)[:-1]], len(self.keys)
                )
                for hits, slots, scores in self._pivot(pair_ids, run_ids, threshold):
                    yield queries[batch][hits], blocks[batch][
                        hits
                    ] * _BLOCK_SIZE + slots, scores

    def _live_blocks(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, block) pairs whose score upper bound reaches the threshold."""
        first_run = self.telling_offsets[terms]
        run_counts = self.telling_offsets[terms + 1] - first_run
        offsets = lengths_to_offsets(run_counts)
        sizes = offsets[ends] - offsets[starts]
        num_blocks = len(self.common)
        for batch in iter_batch_slices(sizes + num_blocks, _POSTINGS_BATCH_SIZE):
            term_slice = slice(starts[batch][0], ends[batch][-1])
            run_ids = concat_ranges(first_run[term_slice], run_counts[term_slice])
            run_ids = run_ids[
                concat_ranges(
                    offsets[starts[batch]] - offsets[term_slice.start], sizes[batch]
                )
            ]
            flat_indices = (
                offsets_to_row_indices(lengths_to_offsets(sizes[batch])) * num_blocks
                + self.telling_blocks[run_ids]
            )
            bounds = np.bincount(
                flat_indices,
                self.telling_maxima[run_ids],
                len(sizes[batch]) * num_blocks,
            )
            query, block = np.nonzero(
                bounds.reshape(-1, num_blocks) + self.common >= threshold
            )
            yield query + batch.start, block

    def _pivot(
        self, pair_ids: np.ndarray, run_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND for each (query, block) pair, with one cursor per posting run."""
        cursors = self.members[run_ids].astype(np.int64)
        while len(pair_ids):
            num_pairs = pair_ids[-1] + 1
            flat_indices = pair_ids * _BLOCK_SIZE + _LOWEST_SET_BIT[cursors]
            bounds = np.bincount(
                flat_indices, self.maxima[run_ids], num_pairs * _BLOCK_SIZE
            ).reshape(-1, _BLOCK_SIZE)
            # The pivot is the first document whose cumulative upper bound reaches the threshold.
            pivots = (bounds.cumsum(axis=1) < threshold).sum(axis=1)
            pivot = pivots[pair_ids]
            on_pivot = np.flatnonzero(cursors >> pivot & 1)
            scores = np.bincount(
                pair_ids[on_pivot], self.impacts[run_ids[on_pivot], pivot[on_pivot]]
            )
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivots[hits], scores[hits]
            cursors &= -2 << pivot
            pair_ids = pair_ids[cursors > 0]
            run_ids = run_ids[cursors > 0]
            cursors = cursors[cursors > 0]
