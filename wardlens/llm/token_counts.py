"""Exact token counting that skips byte-pair encoding (BPE) merges where possible.

A vocabulary entry does not always encode as one token, because the merges may split it
differently. Entries that do encode on their own as one token are therefore verified once, before
the job. A pre-token in that set counts as one token without running the merges.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from wardlens.llm.batches import WorkerValue, sizes_to_offsets, apply_text_udf, utf8
from wardlens.llm.tokenizing import WORD_CHUNK_BYTES, WordCache, load_tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, in one pass without a shuffle.

    ``tokenizer`` comes from :func:`wardlens.llm.tokenizing.read_tokenizer`. A special token in a
    text counts as one token, and none are added. Null and empty texts have no tokens, and long
    ones are not truncated. Each row is counted independently, regardless of ids or duplicates.
    """
    round_trip_tokens = find_round_trip_tokens(load_tokenizer(tokenizer))
    cache = WorkerValue(
        docs.sparkSession,
        lambda: _build_token_count_cache(tokenizer, round_trip_tokens),
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts, word_offsets = cache.get().look_up(texts)
        token_offsets = sizes_to_offsets(counts.to_numpy())[word_offsets]
        return pa.array(token_offsets[1:] - token_offsets[:-1])

    counts_df = docs.withColumns(
        {
            "n_bytes": length(utf8("text")).cast("long"),
            "n_tokens": apply_text_udf(
                count_batch_tokens, "long", "text", chunk_bytes=WORD_CHUNK_BYTES
            ),
        }
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def find_round_trip_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode as exactly one token."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


def _build_token_count_cache(
    definition: str, round_trip_tokens: frozenset[str]
) -> WordCache:
    tokenizer = load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, reverse=True))) or "(?!)"
    )

    def count_word_tokens(word: bytes) -> int:
        parts = special_pattern.split(word.decode(errors="replace"))
        total = len(parts) - 1
        for part in parts:
            for pre_token, _ in pre_tokenize(normalize(part)):
                total += (
                    1 if pre_token in round_trip_tokens else len(tokenize(pre_token))
                )
        return total

    return WordCache(lambda words: list(map(count_word_tokens, words)), pa.int64())
