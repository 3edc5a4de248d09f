"""Exact substring deduplication: remove all long repeated strings using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, and arrays over arbitrary shards
would miss duplicates across shards. The data is therefore partitioned by content:

1. Split texts into segments such that identical windows get the same anchor.
2. Drop segments whose anchor occurs only once in the corpus, since they cannot hold duplicates.
3. Deduplicate segments into weighted rows, so a frequently copied passage is sorted only once.
4. Shuffle segments by anchor into shards and build a suffix array for each. A window is a
   duplicate if the suffixes that start with it have a total weight of at least two.
5. For skewed anchors with too many distinct segments for one shard, split again with longer
   anchors. Recursion ends at the latest when the anchor is the whole window, since windows that
   share an anchor are then identical.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from wardlens.llm.anchors import SegmentCutter
from wardlens.llm.batches import flatten_bytes, sizes_to_offsets, utf8, rebatch_by_key
from wardlens.llm.frames import document_key, temp_column_names
from wardlens.llm.suffix_array import permuted_lcp_array, suffix_array
from wardlens.runtime.parallel import repartition_across_cores
from wardlens.runtime.workspace import materialize, materialized

# Fraction of a shard that one anchor's segments may occupy before they are split again.
_SKEW_THRESHOLD = 1 / 8

_SOURCE_KEY = ["high", "low"]
_SEGMENT_KEY = ["anchor", "digest"]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, within or across documents and including overlapping ones, but a
    match never crosses a document boundary. Duplicate rows count as separate occurrences. Texts
    that are null, empty or shorter than the window have nothing removed.

    Adds ``spans`` (the maximal removed ranges, as end-exclusive byte offsets), ``kept`` (the
    remaining bytes, which may start or end mid-character), ``n_bytes`` and ``n_removed``.
    """
    if window < 1:
        raise ValueError("The window must be at least one byte")
    keys = [key.alias(name) for name, key in document_key(*_SOURCE_KEY).items()]
    sources = docs.select(
        *keys, lit(1).cast("long").alias("weight"), utf8("text").alias("data")
    )

    high_col, low_col, spans_col = temp_cols = temp_column_names(
        docs, *_SOURCE_KEY, "found"
    )
    duplicates = _find_duplicate_spans(
        sources, window, max(window // 4, 1), shard_bytes
    ).toDF(*temp_cols)
    joined = docs.withColumns(document_key(high_col, low_col)).join(
        duplicates, [high_col, low_col], "left"
    )

    data = utf8("text")
    spans = coalesce(spans_col, array())
    affected_data = when(isnotnull(spans_col), data)
    remaining_data = coalesce(
        arrow_udf(_remove_spans, "binary")(affected_data, spans), data
    )
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return joined.withColumns(
        {
            "spans": spans,
            "kept": remaining_data,
            "n_bytes": length(data).cast("long"),
            "n_removed": n_removed.cast("long"),
        }
    ).drop(*temp_cols)


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    rows = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [text and strip_spans(text, spans) for text, spans in rows], pa.binary()
    )


def _find_duplicate_spans(
    sources: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Materialize the key and merged ``spans`` of each source that has a duplicate substring."""
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        with materialized(
            _split_into_segments(sources, window, anchor_bytes)
        ) as all_occurrences:
            anchor_counts = all_occurrences.groupBy("anchor").agg(
                F.sum("sightings").alias("sightings")
            )
            duplicate_anchors = materialize_temp(
                anchor_counts.where("sightings > 1").select("anchor")
            )
            occurrences = materialize_temp(
                all_occurrences.drop("sightings").join(
                    duplicate_anchors, "anchor", "left_semi"
                )
            )

        segments = materialize_temp(_deduplicate_segments(occurrences, sources))
        sizes = segments.groupBy("anchor").agg(F.sum("length").alias("size"))
        skewed_anchors = materialize_temp(
            sizes.where(col("size") > _SKEW_THRESHOLD * shard_bytes).select("anchor")
        )
        if anchor_bytes == window or skewed_anchors.isEmpty():
            segment_spans = _find_segment_duplicate_spans(segments, window, shard_bytes)
        else:
            non_skewed = segments.join(skewed_anchors, "anchor", "left_anti")
            skewed = segments.join(skewed_anchors, "anchor", "left_semi").select(
                *_SEGMENT_KEY, "weight", "data"
            )
            next_anchor_bytes = window - (window - anchor_bytes) // 4
            skewed_sources = materialize_temp(skewed.toDF(*sources.columns))
            skewed_spans = _find_duplicate_spans(
                skewed_sources, window, next_anchor_bytes, shard_bytes
            )
            segment_spans = _find_segment_duplicate_spans(
                non_skewed, window, shard_bytes
            ).union(skewed_spans.select(*_SOURCE_KEY, inline("spans")))

        span = struct(
            *((col("at") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        by_source = occurrences.join(
            materialize_temp(segment_spans), _SEGMENT_KEY
        ).groupBy(*_SOURCE_KEY)
        source_spans = by_source.agg(sort_array(collect_set(span)).alias("spans"))
        return materialize(_merge_spans(source_spans))


def _split_into_segments(
    sources: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split sources into segments and return their positions and keys, without their bytes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = SegmentCutter(window, anchor_bytes)
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            row_indices, starts, ends, anchors, anchor_counts = cutter.cut(
                data, offsets
            )
            view, bounds = memoryview(data), zip(
                starts.tolist(), ends.tolist(), strict=True
            )
            digests = np.array(
                [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds], np.uint64
            )
            source_cols = {
                name: batch[name].to_numpy()[row_indices]
                for name in [*_SOURCE_KEY, "weight"]
            }
            yield pa.record_batch(
                {
                    **source_cols,
                    "at": (starts - offsets[row_indices]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors,
                    "digest": digests.view(np.int64),
                    "sightings": anchor_counts * source_cols["weight"],
                }
            )

    return sources.mapInArrow(
        split_batches,
        "high long, low long, weight long, at int, length int,"
        " anchor long, digest long, sightings long",
    )


def _deduplicate_segments(occurrences: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its total weight and the bytes of one copy."""
    distinct = occurrences.groupBy(*_SEGMENT_KEY).agg(
        F.sum("weight").alias("weight"),
        F.min(struct(*_SOURCE_KEY, "at", "length")).alias("copy"),
    )
    source_segments = distinct.groupBy("copy.high", "copy.low").agg(
        collect_list(struct(*_SEGMENT_KEY, "weight", "copy.at", "copy.length")).alias(
            "wanted"
        )
    )
    joined = (
        sources.drop("weight")
        .join(source_segments, _SOURCE_KEY)
        .dropDuplicates(_SOURCE_KEY)
    )
    content = substring("data", col("at") + 1, col("length")).alias("data")
    return joined.select("data", inline("wanted")).select(
        *_SEGMENT_KEY, "weight", "length", content
    )


def _find_segment_duplicate_spans(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the spans of each segment that are covered by runs of duplicate windows."""

    def find_shard_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", shard_bytes):
            data, offsets = flatten_bytes(shard["data"])
            is_duplicate = _duplicate_window_mask(
                data, offsets, shard["weight"].to_numpy(), window
            )
            run_bounds = np.flatnonzero(
                np.diff(is_duplicate, prepend=False, append=False)
            )
            splits = offsets[1:-1][
                is_duplicate[offsets[1:-1]] & is_duplicate[offsets[1:-1] - 1]
            ]
            starts, ends = (
                np.sort(np.concatenate([run_bounds, splits, splits])).reshape(-1, 2).T
            )
            row_indices = offsets.searchsorted(starts, "right") - 1
            yield pa.record_batch(
                {
                    **{name: shard[name].take(row_indices) for name in _SEGMENT_KEY},
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "end": (ends + window - 1 - offsets[row_indices]).astype(np.int32),
                }
            )

    shards = repartition_across_cores(
        segments.drop("length"), "anchor"
    ).sortWithinPartitions("anchor")
    return shards.mapInArrow(
        find_shard_spans, "anchor long, digest long, start int, end int"
    )


def _duplicate_window_mask(
    data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, window: int
) -> np.ndarray:
    """Return a boolean mask of the byte positions in a shard where a duplicate window starts.

    Windows that cross a segment boundary get zero weight, so no separators are needed.
    """
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, suffixes)[suffixes] < window)
    sizes = np.diff(offsets)
    run_lengths = np.column_stack(
        [sizes - window + 1, np.full_like(sizes, window - 1)]
    ).ravel()
    run_weights = np.column_stack(
        [np.minimum(weights, 2), np.zeros_like(weights)]
    ).ravel()
    window_weights = np.repeat(run_weights.astype(np.int8), run_lengths)

    bounds = np.append(group_starts, len(data))
    group_weights = np.diff(sizes_to_offsets(window_weights[suffixes])[bounds])
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = np.repeat(group_weights > 1, np.diff(bounds))
    return is_duplicate & (window_weights > 0)


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    spans = col("spans")
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i + 1).start > span.end, lit(True))
    )
    merged = zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )
    return df.withColumn("spans", merged)
