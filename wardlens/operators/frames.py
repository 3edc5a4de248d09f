"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    first,
    inline,
    lit,
    struct,
    xxhash64,
)

from wardlens.runtime.workspace import local_table
from wardlens.schemas import select_fields


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that downstream filters read them instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. A single-row generator blocks that predicate pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values)))


def group_by_with_empty_groups(
    rows: DataFrame, key: str, values: Iterable[str | int]
) -> GroupedData:
    """Group by ``key``, ensuring a group for each of ``values`` even if no row matches.

    Each listed group gets one extra row of nulls, so count columns rather than rows.
    """
    placeholders = local_table(
        rows.sparkSession, zip(values), select_fields(rows.schema, [key])
    )
    return rows.unionByName(placeholders, allowMissingColumns=True).groupBy(key)


def join_as_structs(
    join_keys: Sequence[str], num_partitions: int | None, **tables: DataFrame
) -> DataFrame:
    """Return every row of each table, paired with one matching row from each of the others.

    Each table's non-key columns form a struct named after the table, null if it has no match.
    ``side`` names the row's source table, and ``key_rows`` counts the key's rows across all tables.
    Unlike a full outer join, this does not shuffle a table already partitioned into
    ``num_partitions`` by the first join key, and it preserves that partitioning.
    """
    partition_key, *other_keys = join_keys

    def pack_table(name: str, rows: DataFrame) -> DataFrame:
        payload = struct(*rows.drop(*join_keys).columns).alias(name)
        partitioned = (
            rows.repartition(num_partitions, partition_key) if num_partitions else rows
        )
        # Alias the key: a union loses partitioning on a column that still has a table qualifier.
        return partitioned.select(
            col(partition_key).alias("_key"),
            *other_keys,
            lit(name).alias("side"),
            payload,
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    key_window = Window.partitionBy("_key", *other_keys)
    struct_exprs = {
        t: coalesce(t, first(t, ignorenulls=True).over(key_window)) for t in tables
    }
    unioned = reduce(union_by_name, (pack_table(*table) for table in tables.items()))
    count_exprs = {"key_rows": F.count("*").over(key_window)}
    return unioned.withColumns(struct_exprs | count_exprs).withColumnRenamed(
        "_key", partition_key
    )


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum for change detection. Rows must be distinct."""
    count, digest = rows.agg(F.count("*"), bit_xor(xxhash64(*rows.columns))).first()
    return f"{count}:{digest}"
