"""Fuzzy match keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, so decoding maps
most similar words to the same 12-bit index. Words on opposite sides of a decoding boundary are
matched by also decoding their one-bit neighbours: words within distance 2 share such a neighbour.
A word gets one index if it is close to its codeword, and six if it is on the boundary.
"""

from itertools import combinations

import numpy as np

from wardlens.llm.batches import run_starts

MAX_DISTANCE = 2
SEGMENT_BITS = (22, 21, 21)

_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_INDICES = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class GolayKeys:
    def __init__(self):
        patterns = [
            bits
            for weight in range(4)
            for bits in combinations(range(_WORD_BITS), weight)
        ]
        errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
        self._errors = errors[np.argsort(_syndromes(errors))]
        # The code is linear, so XOR offsets to neighbouring codewords depend only on the syndrome.
        neighbours = np.arange(len(errors))[:, None] ^ np.append(
            0, 1 << np.arange(_WORD_BITS)
        )
        unique_indices = (
            list(dict.fromkeys(row)) for row in self.decode(neighbours).tolist()
        )
        self._steps = np.array(
            [(row * _MOST_INDICES)[:_MOST_INDICES] for row in unique_indices]
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of each word's nearest codeword."""
        return (words ^ self._errors[_syndromes(words)]) >> _CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index, then those of its one-bit neighbours, padded with repeats."""
        return words[:, None] >> _CHECK_BITS ^ self._steps[_syndromes(words)]

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (fingerprint index, key) pairs as two parallel arrays.

        Fingerprints within Hamming distance 2 share a key. Two bit errors leave one of the three
        segments unchanged, so a key combines that exact segment with a codeword index for each of
        the others, 45 bits in total. Some word between the two fingerprints is one bit from both,
        so only one index at a time needs to come from a neighbour.
        """
        shifts = np.cumsum([0, *SEGMENT_BITS[:-1]])
        segments = [
            fingerprints >> shift & (1 << bits) - 1
            for shift, bits in zip(shifts, SEGMENT_BITS)
        ]
        indices = [self.nearby(segment) for segment in segments]
        keys = []
        for i, exact_segment in enumerate(segments):
            left = indices[i - 1] << _INDEX_BITS
            right = indices[i - 2]
            fuzzy_bits = np.hstack([left | right[:, :1], left[:, :1] | right[:, 1:]])
            keys.append(
                (i << _WORD_BITS | exact_segment[:, None]) << 2 * _INDEX_BITS
                | fuzzy_bits
            )
        keys = np.sort(np.hstack(keys))
        row_indices = np.repeat(np.arange(len(fingerprints)), keys.shape[1])
        first_occurrences = run_starts(row_indices, keys.ravel())
        return row_indices[first_occurrences], keys.ravel()[first_occurrences]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words
