"""Suffix array and longest common prefix (LCP) construction for one shard.

Suffixes are ordered by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and LCP values are
computed in text order (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.llm.batches import expand_group_indices, run_starts

_UNFILLED = -1
_MIN_SCAN_BATCH_SIZE = 192
_MAX_SCAN_BATCH_SIZE = 1 << 14


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data.astype(np.int32) + 1
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffixes``, in text order.

    If both suffixes are preceded by the same byte, the value is the previous one minus one. Bytes
    are compared only at the remaining (irreducible) positions.
    """
    size = len(data)
    positions = np.arange(len(data), dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:-1] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each suffix pair's LCP length, doubling the comparison window while they match."""
    padded = np.concatenate([data, np.zeros(len(data) + 16, np.uint8)])
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    offset = 0
    width = 16
    while len(active):
        windows = sliding_window_view(padded, width)
        differs = windows[left[active] + offset] != windows[right[active] + offset]
        first_mismatch = differs.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~differs[:, 0]
        lengths[active] = offset + np.where(all_equal, width, first_mismatch)
        offset, width = offset + width, 2 * width
        active = active[all_equal & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)

    # A suffix is S-type if it sorts before the next one; a run of one symbol has a single type.
    runs = run_starts(text)
    is_s_run = np.append(np.diff(text[runs]) > 0, True)
    is_s_type = np.repeat(is_s_run, np.diff(runs, append=len(text)))
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    induce = _InducedSorter(text, is_s_type, counts)
    lms_by_symbol = (
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    initial_order = induce(lms_by_symbol)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    return induce(
        lms_positions[
            _sort_suffixes(_rank_lms_substrings(text, lms_positions, lms_order))
        ]
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring; equal ones share a rank."""
    starts = lms_positions[lms_order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = sizes[1:] != sizes[:-1]
    candidates = np.flatnonzero(~differs)
    pairs, offsets = expand_group_indices(sizes[candidates])
    is_mismatch = (
        text[starts[candidates][pairs] + offsets]
        != text[starts[candidates + 1][pairs] + offsets]
    )
    differs[candidates[pairs[is_mismatch]]] = True
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray):
        self._text, self._ends = text, np.cumsum(counts)
        self._starts = self._ends - counts
        self._smaller_before = np.roll(text * is_s_type, 1)
        self._larger_before = np.roll(text * ~is_s_type, 1)
        l_type_counts = np.bincount(self._larger_before, minlength=len(counts))
        l_type_counts[0] = 0
        sub_bucket_sizes = np.column_stack(
            [l_type_counts, counts - l_type_counts]
        ).ravel()
        self._holds_larger = np.repeat(
            np.tile([True, False], len(counts)), sub_bucket_sizes
        )

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        # Position 0 has no predecessor, so it is a placeholder for slots that a scan should skip.
        suffixes = self._holds_larger * np.int32(_UNFILLED)
        symbols = self._text[lms_suffixes]
        lms_ends = np.cumsum(np.bincount(symbols, minlength=len(self._ends)))
        suffixes[(self._ends - lms_ends)[symbols] + np.arange(len(lms_suffixes))] = (
            lms_suffixes
        )
        _induce_scan(suffixes, self._larger_before, self._starts.copy())
        reversed_suffixes = np.where(self._holds_larger, suffixes, np.int32(_UNFILLED))[
            ::-1
        ].copy()
        _induce_scan(
            reversed_suffixes, self._smaller_before, len(suffixes) - self._ends
        )
        return reversed_suffixes[::-1]


def _induce_scan(
    suffixes: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``suffixes``, writing each suffix's predecessor to its bucket's next free slot.

    ``prev_symbols`` holds the predecessor's symbol, or 0 if this scan does not place it. All slots
    up to the first unfilled one are final and are processed as one vectorised batch. Small batches
    fall back to a scalar loop.
    """
    slots = memoryview(suffixes)
    prev_symbols_view = memoryview(prev_symbols)
    next_free = memoryview(bucket_heads)
    start, batch_size = 0, _MIN_SCAN_BATCH_SIZE
    while start < len(suffixes):
        batch = suffixes[start : start + min(4 * batch_size, _MAX_SCAN_BATCH_SIZE)]
        min_index = int(batch.argmin())
        batch_size = min_index if batch[min_index] == _UNFILLED else len(batch)
        if batch_size < _MIN_SCAN_BATCH_SIZE:
            batch_size = _MIN_SCAN_BATCH_SIZE
            for suffix in slots[start : start + batch_size]:
                if symbol := prev_symbols_view[suffix]:
                    slots[next_free[symbol]] = suffix - 1
                    next_free[symbol] += 1
        else:
            symbols = prev_symbols.take(batch[:batch_size])
            source_indices = (symbols != 0).nonzero()[0]
            keys = symbols.take(source_indices).astype(np.int64) << 32 | source_indices
            keys.sort()
            symbols = keys >> 32
            offsets = np.arange(len(keys))
            symbol_starts = run_starts(symbols)
            bucket_heads[symbols.take(symbol_starts)] -= symbol_starts
            targets = bucket_heads.take(symbols) + offsets
            suffixes[targets] = batch.take(keys & 0xFFFFFFFF) - 1
            bucket_heads[symbols] = targets + 1
        start += batch_size
