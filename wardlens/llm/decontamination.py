"""Detect training documents that contain items from a test benchmark.

Spark computes BM25 weights for the items' terms, and tasks load them into an inverted index, with
questions and answers as separate entries. Every passage of every document is a query against it.
An entry's retrieval threshold is the minimum weight that a leak of it can have, so retrieval has
no false negatives. Candidates are verified by the n-gram overlap of the surrounding text with the
item's question and answer, or by one long n-gram from the whole item, which also has an entry.
Case, whitespace and punctuation are ignored. The documents are never shuffled, so duplicates and
skewed sources add no extra cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm.batches import (
    WorkerValue,
    list_array,
    sizes_to_offsets,
    apply_text_udf,
)
from wardlens.llm.wand import BlockMaxIndex
from wardlens.llm.words import Words, ngram_hashes, split_words
from wardlens.runtime.workspace import materialize

_SCORE_SCALE = 1 << 24
# Items are tiered by length (up to 256, 2,048, 16,384, ... words), with a passage size per tier.
_SHORT_ITEM_WORDS, _TIER_GROWTH = 256, 8.0
_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"
_LEAK_FIELDS = [
    ("item_id", pa.int64()),
    *((name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")),
]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    A question or answer matches if ``min_overlap`` of its words are covered by n-grams of length
    ``run_words`` that also occur in the text around a passage. Both must match, unless one alone
    shares ``telling_words`` words. That many consecutive words from anywhere in the item also count
    as a leak. An item shorter than one n-gram is indistinguishable from chance and never matches.
    """

    min_overlap: float = 0.5
    run_words: int = 4
    telling_words: int = 13
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self):
        if not 0 < self.min_overlap <= 1:
            raise ValueError("min_overlap must be above 0 and at most 1")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``: each matched item with its best score and both overlaps.

    ``benchmark`` has an integer ``item_id`` and either ``question`` and ``answer``, or a ``text``
    whose first half is used as the question and second half as the answer. Null parts are treated
    as empty, items are deduplicated, and an empty benchmark flags nothing.

    The benchmark's size is computed first. If it exceeds ``index_words`` words, it is hash
    partitioned into indexes of about that size, and the documents are checked against each in
    turn, with the same result. Very long items are indexed separately, so that they do not
    increase the passage size for short ones.
    """
    result_df = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    pending_words = 0
    for items, num_words, max_item_words in _partition_index_items(
        _build_weighted_items(benchmark, config), index_words
    ):
        if pending_words and pending_words + num_words > index_words:
            result_df = materialize(result_df)
            pending_words = 0
        leaks = concat("leaks", _build_leaks_column(items, max_item_words, config))
        result_df = result_df.withColumn("leaks", leaks)
        pending_words = pending_words + num_words
    result_df = result_df.withColumn("leaks", sort_array("leaks"))
    return result_df.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged."""
    nested_df = docs.select("text", struct("*").alias("row"))
    return (
        find_contamination(nested_df, benchmark, config)
        .where("NOT contaminated")
        .select("row.*")
    )


def _build_weighted_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each item's hashed ``words`` and ``postings`` (distinct terms with BM25 weights)."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        return list_array(words.owners, words.hashes.view(np.int64), len(texts))

    def tokenize_column(name: str) -> Column:
        return apply_text_udf(hash_words, "array<long>", make_valid_utf8(name))

    if {"question", "answer"} <= set(benchmark.columns):
        words = concat(tokenize_column("question"), tokenize_column("answer"))
        question_length = size(tokenize_column("question"))
    else:
        words = tokenize_column("text")
        question_length = ceil(size(words) / 2)
    item_id = col("item_id").cast("long")
    tokenized_df = benchmark.select(
        item_id, words.alias("words"), question_length.alias("asked")
    )
    items = materialize(tokenized_df.distinct().withColumn("item", xxhash64("*")))
    items = items.where(size("words") >= config.run_words)
    num_items, mean_length = items.agg(count("*"), avg(size("words"))).first()

    terms_df = items.select(
        "item", size("words").alias("length"), explode("words").alias("term")
    )
    postings_df = terms_df.groupBy("item", "length", "term").agg(
        count("*").alias("times")
    )
    doc_freqs_df = postings_df.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((num_items - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = config.k1 * (
        1 - config.b + config.b * col("length") / (mean_length or 1)
    )
    weight = idf * col("times") * (config.k1 + 1) / (col("times") + length_norm)
    weighted_df = postings_df.join(doc_freqs_df, "term").withColumn(
        "weight", ceil(weight * _SCORE_SCALE)
    )
    item_postings_df = weighted_df.groupBy("item").agg(
        collect_list(struct("term", "weight")).alias("postings")
    )
    return materialize(items.join(item_postings_df, "item"))


def _partition_index_items(
    items: DataFrame, index_words: int
) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield each index shard's items, approximate word count and its tier's maximum item length."""
    length = size("words")
    tier = ceil(log(_TIER_GROWTH, greatest(length / _SHORT_ITEM_WORDS, lit(1))))
    tier_stats = items.groupBy(tier).agg(F.sum(length), F.max(length)).collect()
    for tier_id, num_words, max_item_words in sorted(tier_stats):
        num_shards = math.ceil(num_words / index_words)
        for shard_id in range(num_shards):
            shard_df = items.where(
                (tier == tier_id) & (pmod("item", num_shards) == shard_id)
            )
            yield shard_df, math.ceil(num_words / num_shards), max_item_words


def _build_leaks_column(
    items: DataFrame, max_item_words: int, config: MatchConfig
) -> Column:
    table = items.select("item_id", "words", "asked", "postings").toArrow()
    checker = WorkerValue(
        items.sparkSession, lambda: _ContaminationChecker(table, max_item_words, config)
    )

    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(checker.get().leaks(texts), pa.list_(pa.struct(_LEAK_FIELDS)))

    return apply_text_udf(find_leaks, _LEAKS_SCHEMA, make_valid_utf8("text"))


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.large_string())))


class _IndexEntry(NamedTuple):
    """A span of an item. A leak matches at least ``least_weight`` in n-grams of length ``run``."""

    words: np.ndarray
    run: int
    least_weight: int


class _BenchmarkItem(NamedTuple):
    """An item's words, question length (``asked``), and sorted distinct terms with weights."""

    item_id: int | None
    words: np.ndarray
    asked: int
    terms: np.ndarray
    weights: np.ndarray

    def entries(self, config: MatchConfig) -> Iterator[_IndexEntry]:
        """Yield index entries such that every leak reaches the minimum weight of at least one."""
        shorter, longer = sorted(np.split(self.words, [self.asked]), key=len)
        # The longer part retrieves leaks of both, so the shorter only matters if it leaks alone.
        for part, min_words in (longer, 1), (shorter, config.telling_words):
            required_words = max(math.ceil(config.min_overlap * len(part)), min_words)
            if 0 < required_words <= len(part):
                # A repeated term scores once, so divide its weight among its occurrences.
                terms, term_freqs = np.unique(part, return_counts=True)
                word_weights = np.sort(
                    np.repeat(self._weights_of(terms) // term_freqs, term_freqs)
                )
                yield _IndexEntry(
                    part,
                    min(config.run_words, len(part)),
                    max(word_weights[:required_words].sum(), 1),
                )
        if len(self.words) >= config.telling_words:
            term_indices = self.terms.searchsorted(self.words)
            ngrams = np.sort(sliding_window_view(term_indices, config.telling_words))
            weights = (self.weights[ngrams] * (np.diff(ngrams, prepend=-1) > 0)).sum(
                axis=1
            )
            yield _IndexEntry(
                self.words, min(config.run_words, config.telling_words), weights.min()
            )

    def impacts(self, terms: np.ndarray, full_weight: int) -> np.ndarray:
        """Scale the terms' weights so that ``full_weight`` equals a full score, rounding up."""
        return -(-self._weights_of(terms) * _SCORE_SCALE // full_weight)

    def score(self, passage: np.ndarray) -> int:
        """Return a passage's BM25 score, normalized so that the item itself gets a full score."""
        return int(
            self.impacts(np.intersect1d(self.terms, passage), self.weights.sum()).sum()
        )

    def _weights_of(self, terms: np.ndarray) -> np.ndarray:
        return self.weights[self.terms.searchsorted(terms)]


def _unpack_items(items: pa.Table) -> Iterator[_BenchmarkItem]:
    rows = zip(
        items["item_id"], items["words"].to_numpy(), items["asked"], items["postings"]
    )
    for item_id, words, question_length, postings in rows:
        terms, weights = (field.to_numpy() for field in postings.values.flatten())
        words = words.view(np.uint64)
        terms = terms.view(np.uint64)
        order = terms.argsort()
        yield _BenchmarkItem(
            item_id.as_py(),
            words,
            question_length.as_py(),
            terms[order],
            weights[order],
        )


class _ContaminationChecker:
    """Retrieves and verifies candidate items from one index shard."""

    def __init__(self, items: pa.Table, max_item_words: int, config: MatchConfig):
        self._stride = max_item_words
        self._matching = config
        self._items = list(_unpack_items(items))
        entries = [
            (i, e) for i, item in enumerate(self._items) for e in item.entries(config)
        ]
        # Low-weight entries have the highest impacts. Sort them first so score bounds drop quickly.
        entries.sort(key=lambda pair: pair[1].least_weight)
        self._item_of = np.array([item_idx for item_idx, _ in entries], np.int64)
        postings = [[np.zeros(0, dtype) for dtype in (np.uint64, np.int64, np.int64)]]
        ngrams_by_size = {}
        for entry_idx, (item_idx, entry) in enumerate(entries):
            terms = np.unique(entry.words)
            impacts = self._items[item_idx].impacts(terms, entry.least_weight)
            postings.append(
                [
                    terms,
                    np.full(len(terms), entry_idx),
                    np.minimum(impacts, _SCORE_SCALE),
                ]
            )
            ngrams_by_size.setdefault(entry.run, []).append(
                ngram_hashes(entry.words, entry.run)
            )
        self._index = BlockMaxIndex(*map(np.concatenate, zip(*postings)))
        self._runs = {
            n: pd.Index(np.concatenate(ngrams)).unique()
            for n, ngrams in ngrams_by_size.items()
        }

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = _split_lowercase_words(texts)
        stride = self._stride
        doc_offsets = words.owners.searchsorted(np.arange(len(texts) + 1))
        hashes = np.split(words.hashes, doc_offsets[1:-1])
        candidates = [
            (
                self._items[item_idx].score(
                    hashes[doc_idx][start : start + 2 * stride]
                ),
                doc_idx,
                start,
                item_idx,
            )
            for doc_idx, start, item_idx in self._retrieve(words, doc_offsets)
        ]
        leaks = [{} for _ in range(len(texts))]
        for score, doc_idx, start, item_idx in sorted(candidates, reverse=True):
            context = hashes[doc_idx][max(start - stride, 0) : start + 3 * stride]
            if item_idx not in leaks[doc_idx] and (
                overlaps := self._verify(context, item_idx)
            ):
                normalized_score = min(score / _SCORE_SCALE, 1.0)
                leaks[doc_idx][item_idx] = (
                    self._items[item_idx].item_id,
                    normalized_score,
                    *overlaps,
                )
        return [list(doc_leaks.values()) for doc_leaks in leaks]

    def _retrieve(self, words: Words, doc_offsets: np.ndarray) -> list[list[int]]:
        """Return the document index, passage start and item index of each candidate match.

        Passages are two strides long and start at every stride, so any item fits inside one. The
        search uses the same window as verification, with one extra stride on either side.
        """
        passage_counts = np.maximum(-(-np.diff(doc_offsets) // self._stride) - 1, 1)
        passage_offsets = sizes_to_offsets(passage_counts)
        positions = self._in_known_runs(words.hashes)
        terms = self._index.term_numbers(words.hashes[positions])
        positions = positions[terms >= 0]
        terms = terms[terms >= 0]
        doc_indices = words.owners[positions]
        stride_indices = (positions - doc_offsets[doc_indices]) // self._stride
        nearby_passages = [
            np.clip(stride_indices + step, 0, passage_counts[doc_indices] - 1)
            for step in (-2, -1, 0, 1)
        ]
        queries = np.concatenate(
            [passage_offsets[doc_indices] + indices for indices in nearby_passages]
        )
        hit_queries, hit_entries, _ = self._index.search(
            queries, np.tile(terms, len(nearby_passages)), _SCORE_SCALE
        ).T
        hit_docs = passage_offsets.searchsorted(hit_queries, "right") - 1
        starts = (hit_queries - passage_offsets[hit_docs]) * self._stride
        return np.unique(
            np.column_stack([hit_docs, starts, self._item_of[hit_entries]]), axis=0
        ).tolist()

    def _in_known_runs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of words in an indexed n-gram. Only these can count as overlap."""
        is_covered = np.zeros(len(hashes), bool)
        for n, indexed_ngrams in self._runs.items():
            starts = np.flatnonzero(
                indexed_ngrams.get_indexer(ngram_hashes(hashes, n)) >= 0
            )
            is_covered[starts[:, None] + np.arange(n)] = True
        return np.flatnonzero(is_covered)

    def _verify(self, text: np.ndarray, item_idx: int) -> list[float] | None:
        """Return the question and answer overlaps if the text leaks the item, otherwise None."""
        config = self._matching
        words = self._items[item_idx].words
        parts = np.split(words, [self._items[item_idx].asked])
        shared_counts = [
            _count_shared_words(part, text, config.run_words) for part in parts
        ]
        matched_counts = [
            n
            for n, part in zip(shared_counts, parts)
            if n >= config.min_overlap * len(part)
        ]
        parts_match = (
            len(matched_counts) == len(parts)
            or max(matched_counts, default=0) >= config.telling_words
        )
        if (
            not parts_match
            and _count_shared_words(words, text, config.telling_words)
            < config.telling_words
        ):
            return None
        return [
            n / len(part) if len(part) else None
            for n, part in zip(shared_counts, parts)
        ]


def _count_shared_words(part: np.ndarray, text: np.ndarray, ngram_size: int) -> int:
    """Count a part's words covered by n-grams shared with the text. A short part is one n-gram."""
    if not (n := min(ngram_size, len(part))):
        return 0
    matched = np.isin(ngram_hashes(part, n), ngram_hashes(text, n))
    return int(np.count_nonzero(np.convolve(matched, np.ones(n))))
