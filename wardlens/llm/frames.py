"""DataFrame helpers shared by the corpus operators."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardlens.runtime.workspace import local_table
from wardlens.schemas import LONG, struct_of


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with existing columns."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def sortable_columns(df: DataFrame) -> list[Column]:
    """Return the primitive-typed columns for tie-breaking. Names may contain dots or quotes."""
    names = [
        name for name, dtype in df.dtypes if "<" not in dtype and dtype != "variant"
    ]
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def flatten_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    (temp_col,) = temp_column_names(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key(id_hash_col: str, text_hash_col: str) -> dict[str, Column]:
    """Return two non-null join keys that distinguish documents even with null or duplicate ids."""
    return {id_hash_col: xxhash64("doc_id"), text_hash_col: xxhash64("text")}


def count_by_key(df: DataFrame, key: Column) -> dict[int, int]:
    """Collect the row count for each value of a key known to have low cardinality."""
    return dict(df.groupBy(key).agg(F.count("*")).collect())


def allocate_rows(
    df: DataFrame,
    key: Column,
    order_cols: Sequence[Column | str],
    allocations: Sequence[Sequence[int]],
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Assign rows to allocations that were planned from :func:`count_by_key` alone.

    Each allocation is ``(key, count, *fields)`` and takes the next ``count`` rows of its key,
    ordered by a hash of ``order_cols`` and then by all primitive columns. Each row gets the struct
    ``output_col``, with its allocation's fields and its zero-based position there, ``place``.

    A key's rows are ranked within hash-range buckets, as many as are needed to spread out the
    most frequent key, and bucket offsets are computed separately. The ranks are independent of
    the bucket count and the partitioning, so they are deterministic across task retries.
    """
    allocated_counts, plan = Counter(), []
    for key_value, count, *field_values in allocations:
        plan.append(
            (
                key_value,
                allocated_counts[key_value],
                allocated_counts[key_value] + count,
                *field_values,
            )
        )
        allocated_counts[key_value] += count
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = math.ceil(
        2
        * num_partitions
        * max(allocated_counts.values(), default=1)
        / max(allocated_counts.total(), 1)
    )

    group_col, salt_col, offset_col, rank_col = temp_cols = temp_column_names(
        df, "group", "salt", "before", "rank"
    )
    order_hash = shiftrightunsigned(xxhash64(*order_cols), 32)
    salted_df = df.withColumns(
        {
            group_col: key.cast("long"),
            salt_col: shiftright(order_hash * num_buckets, 32),
        }
    )
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy(salt_col))
    bucket_counts_df = salted_df.groupBy(group_col, salt_col).count()
    offsets_df = bucket_counts_df.select(
        group_col, salt_col, (running_count - col("count")).alias(offset_col)
    )
    tie_breakers = sortable_columns(df)
    bucket_rank = row_number().over(
        Window.partitionBy(group_col, salt_col).orderBy(
            order_hash, *order_cols, *tie_breakers
        )
    )
    ranked_df = salted_df.withColumn(rank_col, bucket_rank - 1).join(
        offsets_df, [group_col, salt_col]
    )

    schema = struct_of(**dict.fromkeys([group_col, "first", "end", *fields], LONG))
    plan_df = local_table(df.sparkSession, plan, schema).select(
        group_col, struct("*").alias(output_col)
    )
    allocation = col(output_col)
    position = col(offset_col) + col(rank_col)
    allocated_df = ranked_df.join(broadcast(plan_df), group_col).where(
        (allocation["first"] <= position) & (position < allocation["end"])
    )
    output_struct = allocation.withField("place", position - allocation["first"])
    return allocated_df.withColumn(output_col, output_struct).drop(*temp_cols)
