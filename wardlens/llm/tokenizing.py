"""Cached tokenisation whose cost scales with the number of distinct words in a corpus.

The supported tokenizers never merge across a boundary where whitespace follows non-whitespace.
Texts are split at those boundaries, and the library is called only on a worker's cache misses.
"""

import os
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from wardlens.llm.batches import WorkerValue, binary_array, flatten_bytes, mix64

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 64
WORD_CHUNK_BYTES = 2 << 20

_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_WIDE_SPACE_TAILS = [
    int.from_bytes(space[-2:], "big") for space in _SPACES if len(space) > 1
]
# No word can contain this separator, because texts are split before such a space.
_SEPARATOR = "\x7f "
_WORDS_PER_CALL = 32
_VALIDATION_TEXT = (
    "It's  a\tprobe:\n\n Über 12 345 words,    too. \r\n(end).\nNew line  "
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, defaulting to ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file. A tokenizer whose tokens span whitespace
    boundaries is rejected with a ``ValueError``.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    token_ids, _ = Encoder(definition).encode(pa.array([_VALIDATION_TEXT.encode()]))
    if (
        token_ids.tolist()
        != load_tokenizer(definition)
        .encode(_VALIDATION_TEXT, add_special_tokens=False)
        .ids
    ):
        raise ValueError(
            f"{name} does not tokenise words independently of their neighbours"
        )
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, using only its task's core by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading whitespace, and each text's word offset."""
    data, offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = (
        data[np.maximum(space_indices - 2, 0)].astype(np.uint16) << 8
        | data[space_indices - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_indices[
            (data[space_indices - 1] > ord(" "))
            & ~np.isin(prev_bytes, _WIDE_SPACE_TAILS)
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), boundaries.searchsorted(offsets)


class WordCache:
    """Caches a function's result per word, for a bounded number of short words.

    Words and values are stored in flat arrays in insertion order. A sorted hash index locates a
    row whose bytes are then compared, so collisions cost time but never affect the result.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list], return_type: pa.DataType
    ):
        self._compute = compute
        # Row 0 is a sentinel: no word is empty, so it never matches. Its hash bounds every search.
        self._words = pa.array([b""], pa.large_binary())
        self._values = pa.nulls(1, return_type)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._words) - 1

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every word in the texts, and each text's word offset."""
        words, word_offsets = pre_tokenize(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        hashes = _sampled_byte_hashes(dict_encoded.dictionary)
        positions = self._hashes.searchsorted(hashes)
        rows = self._rows[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), distinct_words))
        new_words = distinct_words.take(misses)
        new_values = pa.array(self._compute(new_words.to_pylist()), self._values.type)

        values = pa.concat_arrays([self._values.take(rows), new_values])
        value_indices = np.arange(len(distinct_words))
        value_indices[misses] = np.arange(len(distinct_words), len(values))

        is_short = pc.binary_length(new_words).to_numpy() <= MAX_CACHED_WORD_BYTES
        cacheable = np.flatnonzero(
            is_short & (self._hashes[positions] != hashes)[misses]
        )
        new_hashes, unique_indices = np.unique(
            hashes[misses[cacheable]], return_index=True
        )
        if len(new_hashes):
            self._remember(
                new_hashes,
                new_words.take(cacheable[unique_indices]),
                new_values.take(cacheable[unique_indices]),
            )
        return values.take(value_indices[dict_encoded.indices.to_numpy()]), word_offsets

    def _remember(self, hashes: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        """Insert cache entries. ``hashes`` must be ascending and not already cached."""
        positions = self._hashes.searchsorted(hashes)
        pool = pa.system_memory_pool()
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._rows = np.insert(
            self._rows, positions, len(self._words) + np.arange(len(words))
        )
        self._words = pa.concat_arrays([self._words, words], memory_pool=pool)
        self._values = pa.concat_arrays([self._values, values], memory_pool=pool)
        if len(self) > REMEMBERED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            end = 1 + REMEMBERED_WORDS * 2 // 3
            is_retained = self._rows < end
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
            self._words, self._values = self._words[:end], self._values[:end]


class Encoder:
    """Encodes texts to the same token ids as the library, without adding special tokens."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._memo = WordCache(partial(_encode_words, tokenizer), pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encoded, word_offsets = self._memo.look_up(texts)
        data, offsets = flatten_bytes(encoded)
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[word_offsets] // TOKEN_ID_DTYPE.itemsize,
        )


def shared_encoder(spark: SparkSession, definition: str) -> WorkerValue[Encoder]:
    return WorkerValue(spark, lambda: Encoder(definition))


def _sampled_byte_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first, middle and last eight bytes."""
    data, offsets = flatten_bytes(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    tail_offsets = np.maximum(sizes - 8, 0)
    excess_bits = 8 * np.maximum(8 - sizes, 0).view(np.uint64)
    hashes = sizes.view(np.uint64)
    for sample_offset in (0, tail_offsets // 2, tail_offsets):
        hashes = mix64(hashes + (uint64_windows[starts + sample_offset] << excess_bits))
    return hashes


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode words in batches, since per-call overhead exceeds the cost of encoding a word."""
    ids = array("I")
    encode = tokenizer.encode_batch_fast
    for start in range(0, len(words), _WORDS_PER_CALL):
        joined = _SEPARATOR.encode().join(
            [*words[start : start + _WORDS_PER_CALL], b""]
        )
        ids.extend(
            encode([joined.decode(errors="replace")], add_special_tokens=False)[0].ids
        )
    ids = np.array(ids, TOKEN_ID_DTYPE)
    is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
    offsets = (
        np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        * TOKEN_ID_DTYPE.itemsize
    )
    packed = binary_array(ids[~is_separator].view(np.uint8), offsets)
    return packed.to_numpy(zero_copy_only=False).tolist()
