"""Pack documents into training sequences with as little padding as possible.

Uses minimum bin slack (Gupta and Ho, 1999): each sequence takes the fullest combination of the
remaining pieces, found by a bitset subset-sum. Pieces of equal length are interchangeable, so the
search needs only a histogram of lengths. The histogram has at most ``capacity`` rows regardless of
corpus size, and the packing is planned for the whole corpus at once.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from wardlens.llm.batches import (
    binary_array,
    chunk_bounds,
    expand_group_indices,
    sizes_to_offsets,
    utf8,
)
from wardlens.llm.frames import allocate_rows, count_by_key, temp_column_names
from wardlens.llm.tokenizing import TOKEN_ID_DTYPE, WORD_CHUNK_BYTES, shared_encoder
from wardlens.runtime.workspace import materialize
from wardlens.schemas import BINARY, INT, LONG, struct_of

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = struct_of(piece=INT, start=LONG, length=LONG, ids=BINARY)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it only if it exceeds ``capacity``.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which holds
    little-endian uint32 values. A null or empty text yields one piece with just the EOS token.
    Every row produces its own pieces, even if its id is null or the row is a duplicate.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    schema = struct_of(docs.select("doc_id").schema, _PIECE_SCHEMA)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.get().encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        row_indices, piece_indices = expand_group_indices(-(-doc_lengths // capacity))
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        id_bytes = binary_array(
            ids_with_eos.view(np.uint8),
            sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
        )
        piece_columns = [
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
            id_bytes.cast(pa.binary()),
        ]
        return pa.record_batch(
            [batch.column(0).take(row_indices), *piece_columns], schema.names
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds([batch["text"]], WORD_CHUNK_BYTES):
                yield tokenize_batch(batch[start:end])
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in the sequence, both contiguous from 0.

    Pieces of equal length are assigned by a hash of ``doc_id`` and ``piece``, with ties broken by
    their other columns. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    materialized_df = materialize(pieces)
    length = col("length")
    length_counts = count_by_key(
        materialized_df, when(length.between(1, capacity), length)
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces are not 1 to {capacity} tokens long"
        )

    allocations, num_sequences = [], 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for size, copies in pattern.items():
            allocations.append((size, copies * repeats, num_sequences, copies, offset))
            offset += size * copies
        num_sequences += repeats

    (temp_col,) = temp_column_names(materialized_df, "share")
    fields = ["sequence", "copies", "offset"]
    allocated_df = allocate_rows(
        materialized_df, length, ["doc_id", "piece"], allocations, fields, temp_col
    )
    allocation = col(temp_col)
    return allocated_df.withColumns(
        {
            "sequence_id": allocation["sequence"]
            + expr(f"{temp_col}.place DIV {temp_col}.copies"),
            "offset": allocation["offset"]
            + allocation["place"] % allocation["copies"] * length,
        }
    ).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    piece = struct("offset", "doc_id", "length", "ids")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of sequences that use it.

    A sequence starts with the longest remaining piece, which is the hardest to place. A pattern
    stays optimal until too few pieces of one of its lengths remain, so it is applied as often as
    possible. That at least halves some length's count, which bounds the number of patterns.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest, *solve_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum that does not exceed ``capacity``.

    Lengths earlier in ``length_counts`` are preferred. Bit ``s`` of ``sums`` is set if a subset of
    the pieces considered so far adds up to ``s``.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            next_sums = sums | (sums << length) & capacity_mask
            if next_sums == sums:
                break
            history.append((length, sums))
            sums = next_sums
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, []
    for length, prev_sums in reversed(history):
        if not prev_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected
