"""Utilities for partitioning, skew detection and concurrent Spark actions."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

ROWS_PER_TASK = 250_000
"""Target number of rows for one task to sort, assuming a few dozen numeric columns."""

_MIN_ROWS_PER_TASK = 10_000
_STATS_HASH_BUCKETS = 4_096
_COLLIDING_KEYS = 20


class KeyStats(NamedTuple):
    """Row count (``rows``) and the largest hash bucket's excess over the mean (``surplus``)."""

    rows: int
    surplus: float


def collect_key_stats(rows: DataFrame, key: str) -> KeyStats:
    """Compute the row count and the skew of ``key`` in a single pass over that column."""
    sizes = [
        size for _, size in _partition_sizes(rows, key, _STATS_HASH_BUCKETS).collect()
    ]
    return KeyStats(
        sum(sizes), max(sizes, default=0) - sum(sizes) / _STATS_HASH_BUCKETS
    )


def estimate_partitions(rows: DataFrame, census: KeyStats | None = None) -> int:
    """Estimate the partitions needed to use the cores with at most ``ROWS_PER_TASK`` per task."""
    row_count = census.rows if census else rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(row_count // _MIN_ROWS_PER_TASK + 1, cores),
    )


def is_skewed(
    rows: DataFrame, key: str, partitions: int, census: KeyStats | None = None
) -> bool:
    """Return whether shuffling by ``key`` would give any task over twice ``ROWS_PER_TASK``.

    Skips the scan if the key statistics in ``census`` show that an average partition would stay
    within the limit even if many of the hottest keys hashed to it.
    """
    limit = 2 * ROWS_PER_TASK
    if census and census.rows / partitions + _COLLIDING_KEYS * census.surplus <= limit:
        return False
    return (
        not _partition_sizes(rows, key, partitions)
        .where(col("count") > limit)
        .isEmpty()
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core.

    Use this for small but compute-intensive data, which adaptive query execution (AQE)
    would otherwise coalesce into a few tasks.
    """
    return rows.repartition(_partition_count(rows.sparkSession), *keys)


def group_round_robin(
    rows: DataFrame, by: Sequence[str], number: Column, *keys: str
) -> GroupedData:
    """Group by ``by`` and ``keys``, assigning the groups to partitions round-robin.

    ``number`` is a zero-based index over the values of ``keys``. With only a few groups per core,
    hash partitioning would leave some cores idle while others process several groups. The first
    column of the grouping key is the partition ID.
    """
    partitions = _partition_count(rows.sparkSession)
    offset = F.hash(*by).cast("bigint") if by else lit(0)
    with_partition_id = rows.withColumn(
        "hand", pmod(offset + number, lit(partitions)).cast("int")
    )
    return with_partition_id.repartitionById(partitions, "hand").groupBy(
        "hand", *by, *keys
    )


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run independent Spark actions concurrently and return their results by name.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def map_concurrently(
    spark: SparkSession, action: Callable[[str], Any], names: Iterable[str]
) -> dict[str, Any]:
    """Call ``action`` once per name using :func:`run_concurrently`."""
    return run_concurrently(spark, **{name: partial(action, name) for name in names})


def _partition_sizes(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    return rows.groupBy(pmod(F.hash(key), lit(partitions))).count()


def _partition_count(spark: SparkSession) -> int:
    """Return the larger of the core count and the configured number of shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
