"""Tests for suffix arrays and duplicate substring removal against brute-force references."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_and_check_extra_columns,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    generate_text,
    load_sample_texts,
)
from wardlens.llm import queries
from wardlens.llm.anchors import SegmentCutter
from wardlens.llm.repeats import remove_duplicate_substrings
from wardlens.llm.suffix_array import permuted_lcp_array, suffix_array


def brute_force(rows, window):
    """Yield (doc_id, removed spans, remaining bytes) by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result = collect_and_check_extra_columns(
        remove_duplicate_substrings(create_documents_df(spark, rows), window, **options)
    )
    assert all(row["n_bytes"] == row["n_removed"] + len(row["kept"]) for row in result)
    actual = (
        (r["doc_id"], [(s["start"], s["end"]) for s in r["spans"]], r["kept"])
        for r in result
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, window))


def assert_valid_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_array = permuted_lcp_array(data, suffix_order)[suffix_order].tolist()
    for prev_start, start, lcp in zip(
        [len(text), *suffix_order], suffix_order, lcp_array
    ):
        prefixes = [
            text[prev_start : prev_start + lcp + 1],
            text[start : start + lcp + 1],
        ]
        assert len(os.path.commonprefix(prefixes)) == lcp


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=80).map(bytes))
def test_suffix_and_lcp_arrays_are_valid_for_short_texts(text):
    assert_valid_suffix_and_lcp_arrays(text)


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 2_000), generate_text(2, 100) * 4, "ab" * 900, "a" * 1_500],
    ids=["prose", "copies", "periodic", "one run"],
)
def test_suffix_and_lcp_arrays_are_valid_for_long_texts(text):
    assert_valid_suffix_and_lcp_arrays(text.encode())


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        generate_text(1, 9_000),
        "short",
        generate_text(2, 7) + generate_text(1, 9_000),
        "",
        "xy" * 20_000,
    ]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    _, starts, ends, anchors, _ = SegmentCutter(40, 10).cut(
        np.frombuffer(data, np.uint8), offsets
    )
    windows = [
        (i, anchor)
        for start, end, anchor in zip(starts, ends, anchors)
        for i in range(start, end - 39)
    ]
    expected = [
        i for start, end in zip(offsets, offsets[1:]) for i in range(start, end - 39)
    ]
    assert [i for i, _ in windows] == expected
    window_anchor_pairs = {(data[i : i + 40], anchor) for i, anchor in windows}
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


def test_removal_is_byte_exact_and_respects_document_boundaries(spark):
    passage = generate_text(10, 200).encode("ascii", "ignore").decode()
    rows = edge_case_rows() + [
        (10, f"A{passage[:400]}B"),
        (11, f"C{passage[:400]}D"),
        (12, f"E{passage[401:800]}F"),
        (13, f"G{passage[401:800]}H"),
        (14, generate_text(11, 100)[:300]),
        (15, generate_text(11, 100)[300:600]),
        (16, generate_text(11, 100)),
        (
            17,
            "é"
            + generate_text(12, 80)
            + "é"
            + generate_text(13, 20)
            + "©"
            + generate_text(12, 80)
            + "è",
        ),
        (18, "q" * 401),
        (19, "w" * 400),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_resplits_oversized_shard_caused_by_frequent_passage(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(0, 3 + n % 5)} {generate_text(-n - 999, 12)}",
        )
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 20, shard_bytes=300)


def test_removal_scales_to_long_text_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    parts = [f"{rng.bytes(60).hex()}{n:05d}" for n in range(20_000)]
    boilerplate = "-" * 25 + "<the same line again>" + "=" * 25
    (result,) = collect_and_check_extra_columns(
        remove_duplicate_substrings(
            create_documents_df(spark, [(1, boilerplate.join(parts))]), 64
        )
    )
    assert len(result["spans"]) == len(parts) - 1 and b"-" not in result["kept"]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_deduplication_matches_brute_force(spark, small_dir):
    texts = load_sample_texts(small_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force(list(texts.items()), 400)
    ]
    result = queries.repeated_strings(spark, small_dir).collect()
    assert sorted_rows(result) == sorted_rows(expected)
