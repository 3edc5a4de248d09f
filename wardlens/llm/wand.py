"""An inverted index searched by block-max WAND (Ding and Suel, 2011).

The threshold is fixed rather than set by a top-k heap, so every item that reaches it is found.
Search is vectorised across queries: each step advances every query by one pivot in a few array
operations. Impacts are integers, so results do not depend on summation order.
"""

import numpy as np
import pandas as pd

from wardlens.llm.batches import expand_group_indices, sizes_to_offsets, run_starts


class BlockMaxIndex:
    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        """Index (term hash, item id, impact) postings. Each (term, item) pair must be unique."""
        vocabulary = np.unique(terms)
        self._vocabulary = pd.Index(vocabulary)
        self._end = int(items.max(initial=-1)) + 1
        # Each posting list ends with a sentinel past the last item, so seeks stay within the list.
        list_ids = np.append(vocabulary.searchsorted(terms), np.arange(len(vocabulary)))
        items = np.append(items, np.full(len(vocabulary), self._end))
        order = np.lexsort((items, list_ids))
        self._lists = list_ids[order] << 32
        self._items = items[order]
        self._impacts = np.append(impacts, np.zeros(len(vocabulary), np.int64))[order]
        self._keys, self._firsts = self._lists | self._items, run_starts(self._lists)

        # The maximum impact from each posting to the end of its list.
        reversed_impacts = (self._impacts - self._lists)[::-1]
        self._rest_max = np.maximum.accumulate(reversed_impacts)[::-1] + self._lists

        _, positions = expand_group_indices(np.diff(self._firsts, append=len(order)))
        block_starts = np.flatnonzero(positions % block_size == 0)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

        self._by_item = np.argsort(self._items, kind="stable")
        self._item_rank = np.argsort(self._by_item)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the posting list index of each term hash, or -1 if it is not indexed."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, item, score) rows for all scores at or above a positive threshold.

        Queries are given as (query, term number) pairs. Duplicate terms count once.
        """
        cursors = np.sort(queries << 32 | self._item_rank[self._firsts[terms]])
        cursors = cursors[run_starts(cursors)]
        hits = [np.zeros((0, 3), np.int64)]
        while len(cursors):
            cursors, step_hits = self._step(cursors, threshold)
            hits.append(step_hits)
        return np.concatenate(hits)

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance past one pivot. Cursors pack (query, posting), sorted by query and item."""
        queries = cursors >> 32
        postings = self._by_item[cursors & 0xFFFFFFFF]
        items = self._items[postings]
        starts = run_starts(queries)
        ends = np.append(starts[1:], len(cursors))

        # The pivot is the first item at which the cumulative upper bound reaches the threshold.
        cumulative_bounds = sizes_to_offsets(self._rest_max[postings])
        threshold_indices = cumulative_bounds.searchsorted(
            cumulative_bounds[starts] + threshold
        )
        has_pivot = threshold_indices <= ends
        is_active = np.repeat(has_pivot, ends - starts)
        starts = starts[has_pivot]
        ends = ends[has_pivot]
        pivots = items[threshold_indices[has_pivot] - 1]
        pivot_ends = (queries << 32 | items).searchsorted(
            queries[starts] << 32 | pivots, "right"
        )
        group_ids, offsets = expand_group_indices(pivot_ends - starts)
        cursor_indices = starts[group_ids] + offsets
        group_starts = sizes_to_offsets(pivot_ends - starts)[:-1]
        list_keys = self._lists[postings[cursor_indices]]

        # If the pivot's block maxima sum below the threshold, skip to the earliest block end or
        # the next list's current item, whichever comes first.
        blocks = self._block_last.searchsorted(list_keys | pivots[group_ids])
        is_candidate = (
            np.add.reduceat(self._block_max[blocks], group_starts) >= threshold
        )
        block_end = (
            np.minimum.reduceat(self._block_last[blocks] - list_keys, group_starts) + 1
        )
        next_list_item = np.where(
            pivot_ends < ends, items.take(pivot_ends, mode="clip"), self._end
        )
        targets = np.where(is_candidate, pivots, np.minimum(block_end, next_list_item))

        next_postings = self._keys.searchsorted(list_keys | targets[group_ids])
        on_pivot = self._items[next_postings] == pivots[group_ids]
        scores = np.add.reduceat(self._impacts[next_postings] * on_pivot, group_starts)
        next_postings += on_pivot
        cursors[cursor_indices] = (
            queries[cursor_indices] << 32 | self._item_rank[next_postings]
        )
        is_active[cursor_indices] = self._items[next_postings] < self._end
        hits = np.column_stack([queries[starts], pivots, scores])[scores >= threshold]
        return np.sort(cursors[is_active]), hits
