"""Materialization of intermediate results so they survive executor loss.

Reused DataFrames are written as Parquet under ``spark.checkpoint.dir``. This truncates the
lineage, enables column pruning for each consumer, and gives Spark accurate size statistics for
choosing between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.runtime.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_ROWS = 2_000


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for outputs with no explicit location."""
    return f"{shared_folder(spark)}/wardlens-{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary table that is deleted when the application exits."""
    temp_dir = ManagedFolder(rows.sparkSession, shared_folder(rows.sparkSession))
    materialized_df = _write_and_read(rows, str(temp_dir))
    temp_dir.remove_on_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary table that is deleted when the context exits."""
    temp_dir = ManagedFolder(rows.sparkSession, shared_folder(rows.sparkSession))
    try:
        yield _write_and_read(rows, str(temp_dir))
    finally:
        temp_dir.remove()


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize a summary, returning a local relation if it is small and a table otherwise."""
    materialized_df = materialize(rows)
    head = materialized_df.coalesce(1).limit(SMALL_TABLE_ROWS + 1).toArrow()
    if head.num_rows > SMALL_TABLE_ROWS:
        return materialized_df
    return rows.sparkSession.createDataFrame(head, materialized_df.schema)


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Prepare a summary for joining back to its source rows, which may have skewed keys.

    A small summary is broadcast. A large one is read from a materialized table, which produces
    a join plan whose skewed partitions adaptive query execution (AQE) can split.
    """
    lookup = summary if summary.isLocal() else materialize_summary(summary)
    return broadcast(lookup) if lookup.isLocal() else lookup


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation from a few Python rows, readable without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
