"""Document fingerprints that can be subtracted to identify changed paragraphs.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011). Each
paragraph's digest is added to three cells, which store a count, a sum of digests and a sum of
checksums. Subtracting two tables cancels the shared paragraphs, regardless of document length. A
pure cell (one with a single digest left) reveals that digest, and peeling it off exposes more.

A paragraph is a non-blank line with surrounding whitespace stripped. Duplicates count once per
occurrence, and order is ignored. A line over 256 bytes is split into several paragraphs by
content-defined chunking, so that an edit changes only nearby digests even in a text without line
breaks.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from wardlens.llm.batches import list_array, mix64, apply_text_udf

NUM_SUBTABLES = 3
DEFAULT_NUM_CELLS = 24
SHORTEST_CUT, LONGEST_PARAGRAPH = 64, 256
CHUNK_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_CELL_DTYPE = np.dtype([("count", "<u4"), ("digests", "<u8"), ("checks", "<u4")])
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double, cells int"


class _Entries(NamedTuple):
    """Digests, each with its table index (``owners``) and a sign of 1 or -1."""

    owners: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def where(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*(column[selector] for column in self))


def fingerprint(text: Column | str, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a text's fixed-size IBLT in Base64. Null, empty and blank texts give all zeros."""
    _validate_cell_count(num_cells)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tables = _build_tables(_extract_entries(texts), len(texts), num_cells)
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return apply_text_udf(compute_fingerprints, "string", text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints without their texts; see :func:`compare_versions`.

    Returns null if the diff is too large for the tables, their sizes differ, or either is null.
    """

    def diff_fingerprints(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        sides = [
            [base64.b64decode(encoded) for encoded in side.to_pylist()]
            for side in (old_batch, new_batch)
        ]
        sizes = np.array(
            [
                len(a) // _CELL_DTYPE.itemsize * (len(a) == len(b))
                for a, b in zip(*sides)
            ]
        )
        collector = _DiffCollector(len(sizes))
        for num_cells in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == num_cells)
            buffers = (b"".join(side[row] for row in rows) for side in sides)
            tables = (
                np.frombuffer(data, _CELL_DTYPE).reshape(-1, num_cells)
                for data in buffers
            )
            collector.attempt(rows, *tables)
        return collector.to_arrow()

    return apply_text_udf(diff_fingerprints, _DIFF_SCHEMA, old, new)


def compare_versions(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Subtract two texts' fingerprints, doubling the table size until the diff can be decoded.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, the
    number of ``cells`` needed, and ``likeness``: the Jaccard similarity of the paragraphs, or 1
    if neither text has any.
    """
    _validate_cell_count(num_cells)

    def diff_versions(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        sides, collector, size = (
            [_extract_entries(old_batch), _extract_entries(new_batch)],
            _DiffCollector(len(old_batch)),
            num_cells,
        )
        while (is_pending := collector.cells == 0).any():
            rows = np.flatnonzero(is_pending)
            sides = [side.where(is_pending[side.owners]) for side in sides]
            reindexed = (
                side._replace(owners=rows.searchsorted(side.owners)) for side in sides
            )
            collector.attempt(
                rows, *(_build_tables(side, len(rows), size) for side in reindexed)
            )
            size *= 2
        return collector.to_arrow()

    return apply_text_udf(diff_versions, _DIFF_SCHEMA, old, new)


def paragraph_digests(text: Column | str) -> Column:
    """Return a text's paragraph digests in order, for mapping a diff back to its position."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        row_indices, digests, _ = _extract_entries(texts)
        return list_array(row_indices, digests.view(np.int64), len(texts))

    return apply_text_udf(compute_digests, "array<long>", text)


class _DiffCollector:
    """Collects the diff for each pair in a batch over one or more decoding attempts."""

    def __init__(self, num_pairs: int):
        self.cells = np.zeros(num_pairs, np.int32)
        self._paragraphs = np.zeros(num_pairs, np.int64)
        self._found = [_extract_entries(pa.array([]))]

    def attempt(self, rows: np.ndarray, old: np.ndarray, new: np.ndarray) -> None:
        residual = old.copy()
        for field in _CELL_DTYPE.names:
            residual[field] -= new[field]
        peeled = _peel_tables(residual)
        is_decoded = ~residual.view(np.uint8).any(axis=1)
        self.cells[rows[is_decoded]] = residual.shape[1]
        self._paragraphs[rows] = old["count"].sum(axis=1) // NUM_SUBTABLES
        for entries in peeled:
            decoded = entries.where(is_decoded[entries.owners])
            self._found.append(decoded._replace(owners=rows[decoded.owners]))

    def to_arrow(self) -> pa.Array:
        entries, num_pairs = _Entries(*map(np.concatenate, zip(*self._found))), len(
            self.cells
        )
        entries = entries.where(
            np.lexsort((entries.digests.view(np.int64), entries.owners))
        )
        sides = [entries.where(entries.signs == sign) for sign in (1, -1)]
        num_removed, num_added = (
            np.bincount(side.owners, minlength=num_pairs) for side in sides
        )
        similarity = 1 - (num_removed + num_added) / np.maximum(
            self._paragraphs + num_added, 1
        )
        digest_lists = (
            list_array(side.owners, side.digests.view(np.int64), num_pairs)
            for side in sides
        )
        return pa.StructArray.from_arrays(
            [*digest_lists, similarity, self.cells],
            ["removed", "added", "likeness", "cells"],
            mask=pa.array(self.cells == 0),
        )


def _validate_cell_count(num_cells: int) -> None:
    if num_cells < 1 or num_cells % NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {NUM_SUBTABLES}"
        )


def _paragraphs(text: bytes) -> Iterator[bytes]:
    """Yield paragraphs, splitting long lines after the first lowest-hash 8-byte window in range."""
    num_windows = LONGEST_PARAGRAPH - SHORTEST_CUT + 1
    for line in filter(None, map(bytes.strip, text.split(b"\n"))):
        start = 0
        while len(line) - start > LONGEST_PARAGRAPH:
            windows = np.ndarray(
                num_windows, "<u8", line, start + SHORTEST_CUT - 8, (1,)
            )
            end = start + SHORTEST_CUT + int((windows * CHUNK_HASH_MULTIPLIER).argmin())
            yield line[start:end]
            start = end
        yield line[start:]


def _extract_entries(texts: pa.Array) -> _Entries:
    row_indices, digests = [], []
    for row_idx, text in enumerate(texts.to_pylist()):
        occurrences = defaultdict(count)
        for paragraph in _paragraphs(text):
            row_indices.append(row_idx)
            digests.append(
                xxhash.xxh64_intdigest(paragraph, next(occurrences[paragraph]))
            )
    signs = np.ones(len(row_indices), np.int64)
    return _Entries(
        np.array(row_indices, np.int64), np.array(digests, np.uint64), signs
    )


def _build_tables(entries: _Entries, num_tables: int, num_cells: int) -> np.ndarray:
    tables = np.zeros((num_tables, num_cells), _CELL_DTYPE)
    _add(tables, entries)
    return tables


def _add(tables: np.ndarray, entries: _Entries) -> None:
    """Add each entry to one cell in every subtable. The sums wrap around on overflow."""
    table_indices, digests, signs = entries
    cells = tables.reshape(-1)
    subtable_size = tables.shape[1] // NUM_SUBTABLES
    values = {"count": 1, "digests": digests, "checks": mix64(~digests)}
    for subtable in range(NUM_SUBTABLES):
        # Seed the hash with the table size so that a retry does not repeat the same collisions.
        buckets = (mix64(digests + (tables.shape[1] + subtable)) % subtable_size).view(
            np.int64
        )
        cell_indices = (
            table_indices * NUM_SUBTABLES + subtable
        ) * subtable_size + buckets
        for field, value in values.items():
            np.add.at(
                cells[field],
                cell_indices,
                (signs.view(np.uint64) * value).astype(_CELL_DTYPE[field]),
            )


def _peel_tables(tables: np.ndarray) -> list[_Entries]:
    """Peel pure cells until none remain. Each peel empties a cell, which bounds the iterations."""
    peeled = []
    for _ in range(tables.shape[1]):
        counts = tables["count"].view(np.int32)
        table_indices, cell_indices = np.nonzero(np.abs(counts) == 1)
        signs = counts[table_indices, cell_indices].astype(np.int64)
        candidates = tables[table_indices, cell_indices]
        digests = candidates["digests"] * signs.view(np.uint64)
        is_pure = (mix64(~digests) * signs.view(np.uint64)).astype(
            np.uint32
        ) == candidates["checks"]
        pure_entries = _Entries(table_indices, digests, signs).where(is_pure)
        if not len(pure_entries.owners):
            break
        _, unique_indices = np.unique(
            pure_entries.digests + mix64(pure_entries.owners.view(np.uint64)),
            return_index=True,
        )
        peeled.append(pure_entries.where(unique_indices))
        _add(tables, peeled[-1]._replace(signs=-peeled[-1].signs))
    return peeled
