"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code keys.

Fingerprints are deduplicated before any comparison, so a text copied a billion times becomes one
row. Distinct fingerprints are bucketed by their fuzzy keys and verified by Hamming distance. A
key fixes 45 bits, which bounds the bucket size regardless of corpus size, and each task emits
only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct

from wardlens.llm.batches import (
    WorkerValue,
    mix64,
    run_starts,
    apply_text_udf,
    rebatch_by_key,
)
from wardlens.llm.components import connected_components, union_sets
from wardlens.llm.frames import document_key, sortable_columns, temp_column_names
from wardlens.llm.golay import MAX_DISTANCE, GolayKeys
from wardlens.runtime.workspace import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000
_BUCKET_CHUNK_BYTES = 4 << 20
_LARGE_BUCKET_THRESHOLD = 64
_MEMBERS_PER_PROBE = 20_000


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit fingerprint. A bit is set if over half of the shingle hashes set it.

    Only A to Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count
    each time. A text with fewer words than a shingle is one shingle, and one with none gives 0.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_text_udf(compute_simhashes, "long", text)


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's minimum id.

    Fingerprints are connected if at most ``max_distance`` bits differ, which may be 0, 1 or 2.
    Texts without words are matched like any others. Rows with null ids are matched too but never
    supply the ``component_id``, which is null if a component contains only such rows.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    representatives_df = _component_representatives(
        fingerprints_df, col("doc_id"), max_distance
    )
    components_df = fingerprints_df.join(materialize(representatives_df), "fingerprint")
    return components_df.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the lowest id, nulls last."""
    high_col, low_col, rank_col = temp_cols = temp_column_names(
        docs, "high", "low", "rank"
    )
    keyed_df = docs.withColumns(document_key(high_col, low_col))
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        keyed_df.select("doc_id", high_col, low_col, fingerprint)
    )
    sort_key = struct(isnull("doc_id"), "doc_id", high_col, low_col)
    representatives_df = _component_representatives(
        fingerprints_df, sort_key, max_distance
    ).where("own = leader")
    retained_df = keyed_df.join(
        representatives_df.select("leader.*"), [high_col, low_col], "left_semi"
    )
    dedup_window = Window.partitionBy(high_col, low_col).orderBy(
        *sortable_columns(docs)
    )
    return (
        retained_df.withColumn(rank_col, row_number().over(dedup_window))
        .where(f"{rank_col} = 1")
        .drop(*temp_cols)
    )


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > num_shingles


def _component_representatives(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint's minimum key (``own``) and its component's (``leader``)."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find every link only up to {MAX_DISTANCE} differing bits"
        )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    roots_df = connected_components(
        _build_edges(nodes_df.select("fingerprint"), max_distance)
    )
    components_df = nodes_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    representatives_df = materialize(
        components_df.groupBy("root").agg(F.min("own").alias("leader"))
    )
    return components_df.join(representatives_df, "root").drop("root")


def _build_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build a reduced edge list with the same connected components as the verified pairs."""
    golay = WorkerValue(fingerprints_df.sparkSession, GolayKeys)

    def generate_golay_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            row_indices, keys = golay.get().of(fingerprints)
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(batches, "key", _BUCKET_CHUNK_BYTES):
            keys, fingerprints = (column.to_numpy() for column in buckets.columns)
            yield pa.record_batch(
                find_spanning_edges(keys, fingerprints, max_distance),
                ["node", "parent"],
            )

    keyed_df = fingerprints_df.mapInArrow(
        generate_golay_keys, "key long, fingerprint long"
    )
    partitioned_df = keyed_df.repartition("key").sortWithinPartitions("key")
    return partitioned_df.mapInArrow(find_bucket_edges, "node long, parent long")


def find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Match fingerprints within each bucket and link each to the minimum of its component.

    Large buckets are not compared pairwise. Their members are rekeyed by the undecoded bit
    patterns within one bit, which at most 65 can share, so work stays linear and no match is lost.
    """
    bucket_sizes = np.diff(run_starts(keys), append=len(keys))
    bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    has_candidates = bucket_sizes > 1
    nodes, members = np.unique(fingerprints[has_candidates], return_inverse=True)
    keys, in_large_bucket = (
        keys[has_candidates],
        bucket_sizes[has_candidates] > _LARGE_BUCKET_THRESHOLD,
    )
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))

    def union_matching_pairs(keys: np.ndarray, members: np.ndarray) -> None:
        left_indices = np.arange(len(keys))
        for offset in count(1):
            left_indices = left_indices[left_indices + offset < len(keys)]
            left_indices = left_indices[
                keys[left_indices] == keys[left_indices + offset]
            ]
            if not len(left_indices):
                return
            left = members[left_indices]
            right = members[left_indices + offset]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_sets(roots, left[is_match], right[is_match])

    union_matching_pairs(keys[~in_large_bucket], members[~in_large_bucket])
    for probe_keys, probe_members in _hamming_neighbours(
        bits, np.unique(members[in_large_bucket])
    ):
        union_matching_pairs(probe_keys, probe_members)
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]


def _hamming_neighbours(
    bits: np.ndarray, members: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded partitions of sorted keys within one bit of a member, paired with it."""
    num_partitions = -(-len(members) // _MEMBERS_PER_PROBE)
    for partition in range(num_partitions):
        probe_keys, probe_members = [], []
        for flip_mask in [0, *(1 << bit for bit in range(64))]:
            flipped = bits[members] ^ flip_mask
            in_partition = mix64(flipped) % num_partitions == partition
            probe_keys.append(flipped[in_partition])
            probe_members.append(members[in_partition])
        probe_keys = np.concatenate(probe_keys)
        probe_members = np.concatenate(probe_members)
        order = np.argsort(probe_keys)
        yield probe_keys[order], probe_members[order]
