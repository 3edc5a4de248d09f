"""Writer for plain Parquet tables."""

from pyspark.sql import DataFrame

COMPRESSION = "zstd"
"""Compression codec for persistent tables."""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting ``path``, and read it back."""
    df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
