"""Split texts into overlapping segments so that identical windows get the same key.

The anchor of each ``window``-byte sliding window is its ``anchor_bytes``-byte substring with the
lowest hash (a minimiser; Roberts et al., 2004), so it depends only on the window's content.
Consecutive windows that share an anchor form a segment, and each window is in exactly one segment.
"""

import numpy as np

from wardlens.llm.batches import run_starts

_BLOCK_WINDOWS = 1 << 15
_BASE = 0x9E3779B97F4A7C15


class SegmentCutter:
    def __init__(self, window: int, anchor_bytes: int):
        self._window = window
        self._anchor_bytes = anchor_bytes
        size = _BLOCK_WINDOWS + window
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverses = (
            np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)) * _BASE
        )
        self._places = np.arange(size, dtype=np.uint64)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, start and end in ``data``, anchor and anchor count.

        Segments never cross the text boundaries in ``offsets``. A segment whose anchor occurs
        more than once, as in periodic text, may itself contain duplicate windows.
        """
        block_starts = range(0, len(data) - self._window + 1, _BLOCK_WINDOWS)
        if not block_starts:
            return (np.zeros(0, np.int64),) * 5
        block_results = zip(*(self._anchors(data, start) for start in block_starts))
        change_points, positions, anchors = map(np.concatenate, block_results)
        distinct_indices = run_starts(positions)
        change_points = change_points[distinct_indices]
        anchors = anchors[distinct_indices]

        starts = np.union1d(change_points, offsets[offsets < len(data)])
        text_indices = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + self._window <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        anchors = anchors[change_points.searchsorted(starts, "right") - 1]

        # Split periodic text once per window length, so most of its segments are duplicates.
        first_indices = run_starts(
            text_indices, anchors, (starts - offsets[text_indices]) // self._window
        )
        anchor_counts = np.diff(first_indices, append=len(starts))
        starts = starts[first_indices]
        text_indices = text_indices[first_indices]
        anchors = anchors[first_indices]
        next_starts = starts + np.diff(starts, append=len(data))
        ends = np.minimum(next_starts + self._window - 1, offsets[text_indices + 1])
        return text_indices, starts, ends, anchors.view(np.int64), anchor_counts

    def _anchors(self, data: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        """Return the window start, anchor position and hash for each anchor change in a block."""
        block = data[start : start + _BLOCK_WINDOWS + self._window - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes *= self._inverses[: len(hashes)]

        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minima = hashes & 0xFFFFFFFF00000000 | self._places[: len(hashes)]
        span = 1
        num_candidates = self._window - self._anchor_bytes + 1
        while step := min(span, num_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        change_points = run_starts(minima)
        positions = (minima[change_points] & 0xFFFFFFFF).view(np.int64)
        return start + change_points, start + positions, hashes[positions]
