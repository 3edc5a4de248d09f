"""Tests for token counting and sequence packing, using the tokenizers library as a reference."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import (
    to_binary_array,
    collect_and_check_extra_columns,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    load_sample_texts,
)
from wardlens.llm import packing, queries, tokenizing
from wardlens.llm.token_counts import count_tokens, find_round_trip_tokens
from wardlens.llm.tokenizing import Encoder, read_tokenizer

FRAGMENTS = [*" \n\t\r\x0b\x1c\x7f\x85  　́'sé1.Σİ漢🙂", "  ", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def definition(request):
    return read_tokenizer(request.param)


def reference_token_ids(definition, texts):
    encoded = Tokenizer.from_str(definition).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def generate_edge_case_texts(count):
    rng = np.random.default_rng(1)
    return ["".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(count)]


def test_per_word_encoding_matches_reference_ids(definition, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    texts = generate_edge_case_texts(20_000)
    encoder = Encoder(definition)
    actual = []
    for start in range(0, len(texts), 50):
        ids, offsets = encoder.encode(to_binary_array(texts[start : start + 50]))
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(definition, texts)


def test_round_trip_tokens_exclude_entries_that_merge_differently():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_round_trip_tokens(tokenizer) == vocabulary.keys() - {"abc"}


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer("t.json", str(tmp_path))


def test_token_counts_match_reference(spark, definition):
    rows = (
        edge_case_rows()
        + list(enumerate(generate_edge_case_texts(3_000)))
        + [(0, " a" * 512), (0, " a" * 513)]
    )
    actual = collect_and_check_extra_columns(
        count_tokens(create_documents_df(spark, rows), definition)
    )
    texts = [row["text"] or "" for row in actual]
    assert len(actual) == len(rows)
    for row, text, ids in zip(actual, texts, reference_token_ids(definition, texts)):
        expected = len(text.encode()), len(ids), len(ids) > 512
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


def test_packing_plan_is_compact_and_complete_for_billions_of_pieces():
    length_counts = {length: 10**10 // (length + 40) for length in range(1, 257)}
    plan = list(packing.plan_sequences(length_counts, 256))
    packed_counts = Counter()
    for lengths, repeats in plan:
        assert sum(lengths.elements()) <= 256
        packed_counts.update(
            {length: copies * repeats for length, copies in lengths.items()}
        )
    assert packed_counts == length_counts and len(plan) < 1_000
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert sum(repeats for _, repeats in plan) < 1.0001 * total_tokens / 256


def expected_pieces(rows, capacity):
    encoded = reference_token_ids(
        read_tokenizer(queries.WORD_TOKENIZER), (text or "" for _, text in rows)
    )
    for (doc_id, _), ids in zip(rows, encoded):
        for piece_index, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_tokens = np.array([*ids, 0][start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_sizes(pieces):
    """Yield the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        yield sum(lengths)


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark):
    rows = (
        edge_case_rows()
        + [(7, "a " * 299), (8, "a " * 300)]
        + [(9, "copied text")] * 400
    )
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(spark, rows), read_tokenizer(queries.WORD_TOKENIZER), 300
    )
    packed_df = packing.pack_pieces(pieces_df, 300)
    actual = packed_df.collect()
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(
        expected_pieces(rows, 300)
    )
    assert max(sequence_sizes(actual)) == 300
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    tokenizer = read_tokenizer(queries.WORD_TOKENIZER)
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(create_documents_df(spark, []), tokenizer)
    ).isEmpty()
    assert count_tokens(create_documents_df(spark, []), tokenizer).isEmpty()
    with pytest.raises(ValueError, match="1 to 8"):
        packing.pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_sample_corpus_packs_with_minimal_padding(spark, small_dir):
    actual = queries.packed_pieces(spark, small_dir).collect()
    expected = expected_pieces(list(load_sample_texts(small_dir).items()), 2048)
    expected_with_crc = ((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(expected_with_crc)
    sizes = list(sequence_sizes(actual))
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) / 2048 + 2
