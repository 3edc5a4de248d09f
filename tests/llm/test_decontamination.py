"""Tests for benchmark decontamination. The items and contaminated documents are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    collect_and_check_extra_columns,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    generate_text,
    load_sample_texts,
)
from wardlens.llm import queries
from wardlens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from wardlens.llm.wand import BlockMaxIndex

ITEMS = {n: generate_text(100 + n, 16 + 3 * n) for n in range(20)}


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10**6])
def test_block_max_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = 1 / np.arange(1, 301) ** 0.7
    impacts = (rng.random((150, 300)) < term_probs) * rng.integers(1, 100, (150, 300))
    query_matrix = rng.random((200, 300)) < term_probs
    items, terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        terms.astype(np.uint64), items, impacts[items, terms], block_size
    )
    passages, query_terms = np.nonzero(query_matrix)
    term_ids = index.term_numbers(query_terms.astype(np.uint64))
    result = index.search(passages[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = query_matrix @ impacts.T
    expected = [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert sorted(result.tolist()) == expected


def contaminated_rows():
    """Return contaminated documents (doc_id = item_id + 1000) along with clean ones."""
    edited = ITEMS[12].split(" ")
    edited[9] = edited[30] = "changed"
    return edge_case_rows() + [
        (1000, ITEMS[0]),
        (1000, ITEMS[0]),
        (1005, f"{generate_text(5, 9_000)} “{ITEMS[5].upper().replace(' ', '!!  ')}”"),
        (1012, " ".join(edited)),
        *(
            (1019, f"{generate_text(6, offset)} {ITEMS[19]} {generate_text(7, 200)}")
            for offset in range(0, 160, 9)
        ),
        (50, " ".join(reversed(ITEMS[3].split()))),
        (51, " ".join(ITEMS[8].split()[:7])),
    ]


def test_detects_contamination_regardless_of_offset_and_index_count(spark):
    items = [*ITEMS.items(), (0, ITEMS[0]), (30, None), (31, ""), (None, "the")]
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = contaminated_rows()
    docs = create_documents_df(spark, rows)
    single_index_rows = collect_and_check_extra_columns(
        find_contamination(docs, benchmark)
    )
    for row in single_index_rows:
        expected_item_ids = (
            [row["doc_id"] - 1000] if row["doc_id"] in range(1000, 1020) else []
        )
        assert [leak["item_id"] for leak in row["leaks"]] == expected_item_ids
        assert row["contaminated"] == bool(expected_item_ids)
    assert {
        row["leaks"][0]["score"] for row in single_index_rows if row["doc_id"] == 1019
    } == {1}

    multi_index_rows = collect_and_check_extra_columns(
        find_contamination(docs, benchmark, index_words=400)
    )
    assert sorted(multi_index_rows, key=repr) == sorted(single_index_rows, key=repr)
    clean_rows = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_extra_columns(drop_contaminated(docs, benchmark))
    ]
    assert sorted_rows(clean_rows) == sorted_rows(
        r for r in rows if r[0] not in range(1000, 1020)
    )


def test_short_question_is_flagged_only_with_its_answer(spark):
    question = "Which river flows through the town of Kalomi?"
    answer = "The Senber"
    schema = "item_id long, question string, answer string"
    benchmark = spark.createDataFrame(
        [(1, question, answer), (2, ITEMS[9], None)], schema
    )
    rows = [
        (1, f"{question} {answer}."),
        (2, f"{question} No idea."),
        (3, answer),
        (4, ITEMS[9]),
    ]
    result = find_contamination(create_documents_df(spark, rows), benchmark)
    leaks = result.selectExpr("doc_id", "inline(leaks)").collect()
    assert sorted(leaks) == [(1, 1, 1, 1, 1), (4, 2, 1, 1, None)]


def reference_split_words(text):
    return re.findall(r"\w+", text)


def reference_shared_word_count(words, text, ngram_size):
    ngram_size = min(ngram_size, len(words))
    starts = [
        n
        for n in range(len(words) - ngram_size + 1)
        if f" {' '.join(words[n : n + ngram_size])} " in text
    ]
    return len({start + offset for start in starts for offset in range(ngram_size)})


def reference_is_contaminated(question, answer, text, rules):
    overlaps = [
        (reference_shared_word_count(part, text, rules.run_words), len(part))
        for part in (question, answer)
    ]
    matched_counts = [n for n, length in overlaps if n >= rules.min_overlap * length]
    long_ngram_overlap = reference_shared_word_count(
        question + answer, text, rules.telling_words
    )
    return (
        len(matched_counts) == 2
        or max([*matched_counts, long_ngram_overlap]) >= rules.telling_words
    )


@pytest.mark.parametrize(
    "rules", [MatchConfig(), MatchConfig(min_overlap=0.3, run_words=3, telling_words=8)]
)
def test_contamination_matches_brute_force(spark, rules):
    rng = random.Random(1)
    stopwords = ["the", "of", "and", "in", "to", "is"]

    def generate_words(seed, length):
        return [
            rng.choice([w, w, rng.choice(stopwords)])
            for w in reference_split_words(generate_text(seed, length))
        ]

    sizes = [
        (13, 60),
        (60, 14),
        (26, 26),
        (30, 29),
        (20, 2),
        (2, 2),
        (3, 3),
        (0, 40),
        (8, 8),
    ]
    items = [
        (generate_words(300 + n, q), generate_words(400 + n, a))
        for n, (q, a) in enumerate(sizes)
    ]
    items.append((["the", "of"] * 8, generate_words(500, 50)))
    quotes = []
    for question, answer in items:
        words = question + answer
        quotes += [question, answer, words]
        quotes += [
            words[i : i + n] for n in range(12, 21) for i in range(0, len(words), 3)
        ]
        quotes += [
            [w if rng.random() > 0.15 else "changed" for w in words] for _ in range(30)
        ]
    padded_quotes = (
        generate_words(n, n % 150) + quote + generate_words(n + 1, 20)
        for n, quote in enumerate(quotes, 1000)
    )
    texts = [f" {' '.join(words)} " for words in padded_quotes]
    benchmark = spark.createDataFrame(
        [(n, *map(" ".join, item)) for n, item in enumerate(items)],
        "item_id long, question string, answer string",
    )
    result = find_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark, rules
    )
    assert dict(result.select("doc_id", "leaks.item_id").collect()) == {
        doc_id: [
            n
            for n, item in enumerate(items)
            if reference_is_contaminated(*item, text, rules)
        ]
        for doc_id, text in enumerate(texts)
    }


def test_flags_13_gram_overlap_from_any_position_in_item(spark):
    words = reference_split_words(generate_text(600, 59))
    quotes = [
        (n, words[i : i + n])
        for n in (12, 13, 20, 28)
        for i in range(len(words) - n + 1)
    ]
    quotes.append((7, [*words[23:30], "interrupted", *words[30:37]]))
    benchmark = create_documents_df(spark, [(1, " ".join(words))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    rows = [
        (n, " ".join(["filler"] * offset + quote))
        for offset, (n, quote) in enumerate(quotes)
    ]
    result = find_contamination(create_documents_df(spark, rows), benchmark).select(
        "doc_id", "contaminated"
    )
    assert sorted_rows(result.collect()) == sorted_rows((n, n >= 13) for n, _ in rows)


def test_detects_contamination_spanning_multiple_passages(spark):
    words = [f"word{n}" for n in range(40)]
    scattered_text = (" filler" * 30 + " ").join(
        " ".join(words[i : i + 4]) for i in (20, 24, 28, 32)
    )
    benchmark = create_documents_df(spark, [(1, " ".join(words))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    docs = create_documents_df(
        spark, [(offset, "filler " * offset + scattered_text) for offset in range(120)]
    )
    assert drop_contaminated(docs, benchmark).count() == 0


def test_long_item_does_not_cause_false_positives_on_scattered_phrases(spark):
    long_item = generate_text(200, 6_000)
    words = ITEMS[8].split()
    phrases = [" ".join(words[i : i + 4]) for i in range(0, len(words), 4)]
    scattered_text = (" filler" * 500 + " ").join(phrases)
    items = [*ITEMS.items(), (99, long_item)]
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    docs = create_documents_df(
        spark, [(1, scattered_text), (2, f"{ITEMS[8]} {long_item}"), (3, None)]
    )
    result = find_contamination(docs, benchmark).select("doc_id", "leaks.item_id")
    assert dict(result.collect()) == {1: [], 2: [8, 99], 3: []}


def test_empty_benchmark_flags_nothing(spark):
    benchmark = create_documents_df(spark, []).withColumnRenamed("doc_id", "item_id")
    assert drop_contaminated(
        create_documents_df(spark, edge_case_rows()), benchmark
    ).count() == len(edge_case_rows())


def test_sample_corpus_flags_match_substring_search(spark, sample_dir):
    items = load_sample_texts(sample_dir, "benchmark").values()
    texts = load_sample_texts(sample_dir)
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated")
    assert any(expected.values()) and dict(result.collect()) == expected
