"""Tests that WordCache returns correct values across cache hits, hash collisions and eviction."""

import pyarrow as pa
import pytest

from tests.llm.support import to_binary_array, edge_case_rows, generate_text
from wardlens.llm import tokenizing


@pytest.fixture
def asked():
    return []


@pytest.fixture
def memo(asked):
    def identity_spy(words):
        asked.extend(words)
        return words

    return tokenizing.WordCache(identity_spy, pa.large_binary())


def assert_round_trip(cache, texts):
    values, offsets = cache.look_up(to_binary_array(texts))
    words = values.to_pylist()
    assert [
        b"".join(words[start:end]).decode() for start, end in zip(offsets, offsets[1:])
    ] == texts


def test_each_word_is_computed_once_regardless_of_context(memo, asked):
    for seed in [1, 2, 1, 3, 2]:
        assert_round_trip(memo, [generate_text(seed, 2_000)])
    assert len(asked) == len(set(asked)) == len(memo)


def test_hash_collisions_return_correct_values(memo):
    colliding_words = [f"{'a' * 9}{letter}{'a' * 40}" for letter in "xyz"]
    for texts in (colliding_words, colliding_words[::-1], colliding_words[1:]):
        assert_round_trip(memo, texts)
    assert len(memo) == 1


def test_eviction_bounds_cache_size_and_keeps_lookups_correct(memo, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    edge_cases = [text or "" for _, text in edge_case_rows()]
    for texts in [
        [],
        [""],
        *([generate_text(seed % 7, 150)] for seed in range(20)),
        edge_cases,
        edge_cases,
    ]:
        assert_round_trip(memo, texts)
        assert len(memo) <= 300
