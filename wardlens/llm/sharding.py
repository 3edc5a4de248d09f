"""Balanced sharding that moves few rows when shards or documents are added.

This is consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018). Each
shard has many virtual nodes on a hash ring. A document is assigned to the first node clockwise
from its hash whose shard is not full. Documents on the same arc probe the same nodes in the same
order, so the allocation is planned from per-arc row counts and then applied with a join.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, xxhash64

from wardlens.llm.frames import allocate_rows, count_by_key, temp_column_names
from wardlens.runtime.workspace import materialize


def assign_shards(
    docs: DataFrame, shards: int = 16, slack: float = 0.0, virtual_nodes: int = 256
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack the
    counts differ by at most one; with positive slack, fewer rows move when the input changes.

    Only ``doc_id`` is hashed, so texts may be null or of any length, and duplicate texts are spread
    across shards. Rows with duplicate or null ids share an arc and overflow like any others.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative"
        )
    positions, owners = build_ring(shards, virtual_nodes)
    arc_col, allocation_col = temp_column_names(docs, "arc", "share")
    docs_with_arc = materialize(
        docs.withColumn(arc_col, _find_ring_arc(xxhash64("doc_id"), positions))
    )
    loads = count_by_key(docs_with_arc, col(arc_col))
    allocations = list(
        allocate_ring_arcs(
            loads, owners, _shard_capacities(sum(loads.values()), shards, slack)
        )
    )

    order_keys = [lit("order on the arc"), "doc_id"]
    assigned = allocate_rows(
        docs_with_arc,
        col(arc_col),
        order_keys,
        allocations,
        ["shard", "slot"],
        allocation_col,
    )
    allocation = col(allocation_col)
    return assigned.withColumns(
        {
            "shard": allocation["shard"].cast("int"),
            "slot": allocation["slot"] + allocation["place"],
        }
    ).drop(arc_col, allocation_col)


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to a new directory, partitioned by shard. Many tasks can write to one shard."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_docs = assigned.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def build_ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, list[int]]:
    """Return the virtual node positions in ascending order, and the shard that owns each."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    return np.array([position for position, _ in nodes], np.int64), [
        shard for _, shard in nodes
    ]


def allocate_ring_arcs(
    loads: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(arc, row count, shard, first slot)`` until every arc's rows are allocated.

    All arcs try their own node before any tries the next, so overflow never displaces a row from
    its preferred shard. Each allocation empties an arc or fills a shard, which bounds their number.
    """
    shard_sizes, pending, step = [0] * len(capacities), dict(sorted(loads.items())), 0
    while pending:
        for arc, n_rows in pending.items():
            shard = owners[(arc + step) % len(owners)]
            if n_allocated := min(n_rows, capacities[shard] - shard_sizes[shard]):
                yield arc, n_allocated, shard, shard_sizes[shard]
                shard_sizes[shard] += n_allocated
                pending[arc] -= n_allocated
        pending, step = {
            arc: n_rows for arc, n_rows in pending.items() if n_rows
        }, step + 1


def _shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.floor(n_rows * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _find_ring_arc(position: Column, node_positions: np.ndarray) -> Column:
    def find_next_node(positions: pa.Array) -> pa.Array:
        return pa.array(
            node_positions.searchsorted(positions.to_numpy()) % len(node_positions)
        )

    return arrow_udf(find_next_node, "long")(position)
