"""Apply ranked BPE merges to words represented as token ids.

The adjacent token pair with the lowest rank is merged first. Ties go to the leftmost pair.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

NO_MERGE = np.iinfo(np.int32).max
NO_PART = -1


class MergeTable:
    """BPE merge rules in rank order, each given as (left id, right id, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = np.array([merged_id for _, _, merged_id in merges], np.int32)
        self._pair_index = pd.Index(list(self._ranks), dtype=np.int64)
        # `get_indexer` returns -1 for unknown pairs, which selects the trailing `NO_MERGE`.
        self._indexed_ranks = np.array([*self._ranks.values(), NO_MERGE], np.int32)

    def merge_short(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to each row of a `NO_PART`-padded matrix using a contiguous rank array.

        `ranks` has one entry per adjacent token pair. For every unfinished word, each iteration
        merges the lowest-ranked pair, deletes its entry and recomputes the two adjacent ranks.
        """
        merged = np.full_like(ids, NO_PART)
        word_indices = np.arange(len(ids))
        # Pad both ends so that every merged token has two adjacent ranks to recompute.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=NO_PART)
        ranks = self._ranks_between(ids[:, :-1], ids[:, 1:])
        while len(word_indices):
            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_indices)), pos] != NO_MERGE
            merged[word_indices[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
            word_indices, ids, ranks, pos = (
                array[can_merge] for array in (word_indices, ids, ranks, pos)
            )

            rows = np.arange(len(word_indices))
            ids[rows, pos] = self._results[ranks[rows, pos]]
            ids, ranks = _delete_per_row(ids, pos + 1), _delete_per_row(ranks, pos)
            for pair_pos in (pos - 1, pos):
                ranks[rows, pair_pos] = self._ranks_between(
                    ids[rows, pair_pos], ids[rows, pair_pos + 1]
                )
        return merged

    def merge_long(self, word: Sequence[int]) -> list[int]:
        """Apply the same merges as `merge_short`, using a heap to avoid quadratic scans."""
        ids = [NO_PART, *word, NO_PART]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))

        def get_pair_rank(pos: int) -> int:
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]], NO_MERGE)

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(ids) - 1))
        while heap[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._results[rank]), NO_PART
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for pair_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(pair_pos), pair_pos))
        return [token_id for token_id in ids if token_id != NO_PART]

    def _ranks_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._indexed_ranks[self._pair_index.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )


def _delete_per_row(matrix: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
    """Return the matrix with one entry removed per row and later entries shifted left."""
    num_rows, num_cols = matrix.shape
    return matrix[np.arange(num_cols) != col_indices[:, None]].reshape(
        num_rows, num_cols - 1
    )
