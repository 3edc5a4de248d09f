"""Read a directory tree of downloaded files as the ``report_files`` table."""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, substr, unix_millis, when

from wardlens.runtime.files import Location
from wardlens.runtime.parallel import repartition_across_cores
from wardlens.runtime.workspace import local_table, materialize
from wardlens.schemas import STRING, struct_of
from wardlens.sources.tables import read_table, table_path

TOP_LEVEL_BATCH = "."

_HADOOP_CHECKSUM_PATTERN = r"(\A|/)\.[^/]*\.crc\z"
_LISTING_SCHEMA = "relative string, millis long, is_folder boolean"
_FILE_CONTENT_SCHEMA = "relative string, millis long, content binary"


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``report_files`` table if it exists, otherwise read its raw files."""
    if Location(spark, table_path(folder, "report_files")).exists():
        return read_table(spark, folder, "report_files")
    return read_report_folder(spark, folder)


def read_report_folder(
    spark: SparkSession, folder: str, single_batch: bool = False
) -> DataFrame:
    """Recursively read all files in a folder, including hidden and empty files.

    Each subfolder is one download batch, and top-level files belong to batch '.'.
    With ``single_batch``, all files belong to batch '.'.
    """
    location = Location(spark, folder)
    root = str(location).rstrip("/")
    visible_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Use the modification time from the file listing so filters can prune files without opening them.
    source_dfs = [
        visible_df.select(
            substr("path", lit(len(root) + 2)).alias("relative"),
            unix_millis("_metadata.file_modification_time").alias("millis"),
            "content",
        )
    ]
    if visible_df.count() != location.file_count():
        source_dfs.append(_read_skipped_files(root, source_dfs[0]))

    relative_path = col("relative")
    in_subfolder_batch = relative_path.contains("/") & lit(not single_batch)
    top_level_path = concat(lit(f"{TOP_LEVEL_BATCH}/"), relative_path)
    return reduce(DataFrame.union, source_dfs).select(
        when(in_subfolder_batch, relative_path)
        .otherwise(top_level_path)
        .alias("file_path"),
        expr("timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970')").alias(
            "modified_at"
        ),
        col("content").alias("file_bytes"),
    )


def _read_skipped_files(root: str, visible_df: DataFrame) -> DataFrame:
    """Read the files Spark's file sources skip: empty files and hidden paths such as '_x' or '.x'.

    Executors list the tree breadth-first and read the files through Arrow filesystems. An
    unreadable file fails the job with an error that names the file.
    """
    spark = visible_df.sparkSession
    uri = quote(root, safe=":/@")

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for folder in (
            name for batch in batches for name in batch["relative"].to_pylist()
        ):
            entries = [
                {
                    "relative": entry.path[len(base_path) :].lstrip("/"),
                    "millis": (entry.mtime_ns or 0) // 1_000_000,
                    "is_folder": entry.type == fs.FileType.Directory,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}")
                )
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(
                f"{base_path}/{file['relative']}"
            ) as stream:
                yield pa.RecordBatch.from_pylist([file | {"content": stream.read()}])

    listing_dfs = []
    folders_df = local_table(spark, [("",)], struct_of(relative=STRING))
    while not folders_df.isEmpty():
        repartitioned_df = repartition_across_cores(folders_df, "relative")
        listing_dfs.append(
            materialize(repartitioned_df.mapInArrow(list_folders, _LISTING_SCHEMA))
        )
        folders_df = listing_dfs[-1].where("is_folder")
    files_df = (
        reduce(DataFrame.union, listing_dfs).where("NOT is_folder").drop("is_folder")
    )
    downloads_df = files_df.where(~col("relative").rlike(_HADOOP_CHECKSUM_PATTERN))
    skipped_df = downloads_df.join(visible_df, "relative", "left_anti")
    return repartition_across_cores(skipped_df, "relative").mapInArrow(
        read_files, _FILE_CONTENT_SCHEMA
    )
