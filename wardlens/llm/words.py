"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wardlens.llm.batches import flatten_bytes, mix64

_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Parallel arrays of each word's text index, hash and first eight bytes, in text order."""

    owners: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray


def split_words(texts: pa.Array, keep_marks: bool = False) -> Words:
    """Split texts into alphanumeric runs, plus punctuation runs if ``keep_marks`` is set.

    Each Chinese or Japanese character is a word, as those scripts have no spaces.
    """
    data, offsets = flatten_bytes(texts)
    data = np.concatenate([data, np.zeros(16, np.uint8)])
    kinds = _BYTE_KINDS[data]
    is_boundary = np.zeros(len(data), bool)

    # Classify by the first two UTF-8 bytes: Latin-1 symbols, general and CJK punctuation, kana
    # and ideographs.
    lead_indices = np.flatnonzero(data >= 0xC2)
    blocks = data[lead_indices].astype(np.uint16) << 8 | data[lead_indices + 1]
    kinds[lead_indices[blocks < 0xC300, None] + np.arange(2)] = _MARK
    kinds[
        lead_indices[np.isin(blocks, [0xE280, 0xE281, 0xE380]), None] + np.arange(3)
    ] = _MARK
    is_boundary[
        lead_indices[(blocks > 0xE380) & (blocks < 0xEA00), None] + np.array([0, 3])
    ] = True

    is_boundary[1:] |= kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary[: offsets[-1] + 1])
    run_kinds = kinds[boundaries[:-1]]
    word_runs = np.flatnonzero(
        run_kinds != _SPACE if keep_marks else run_kinds == _LETTER
    )
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    prefixes = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(prefixes)
    over_8_bytes = np.flatnonzero(sizes > 8)
    tails = (
        uint64_windows[starts[over_8_bytes] + 8]
        & _LOW_BYTE_MASKS[np.minimum(sizes[over_8_bytes] - 8, 8)]
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes] + tails)
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    view = memoryview(data)
    spans = zip(
        starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist(), strict=True
    )
    hashes[over_16_bytes] = np.array(
        [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(offsets))
    )
    return Words(text_indices, hashes, prefixes)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for every sequence of ``n`` consecutive words."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, n):
        ngrams = ngrams * 0x9E3779B97F4A7C15 + hashes[offset : offset + count]
    return ngrams
