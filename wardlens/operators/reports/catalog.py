"""Classify reports by their title lines and select which ones to load.

File names are unreliable: they are typed by hand and archive tools corrupt accented characters.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    split,
    split_part,
    substring_index,
    when,
)

from wardlens.functions.text import decode_text, lower_letters, strip_white_space
from wardlens.operators.frames import with_pushdown_barrier
from wardlens.runtime.workspace import materialize
from wardlens.vocabulary import METRICS, OPTIONAL_METRICS, POPULATION

# Regex for each data set, matched against the lower-cased title. The first match is used.
DATA_SET_PATTERNS = {
    "census": "tabela 6579|população residente",
    "activity": "morbidade hospitalar",
    "icu": r"(?s)\A(?=.*leitos)(?=.*complementares)",
    "ward": "leitos",
}

# Maps each metric to its data set and lower-cased subtitle prefix.
REPORT_TITLES = {
    "admissions": ("activity", "aih aprovadas"),
    "stays": ("activity", "internações"),
    "bed_days": ("activity", "dias permanência"),
    "published_avg_stay": ("activity", "média permanência"),
    "amount": ("activity", "valor total"),
    "deaths": ("activity", "óbitos"),
    "ward_public": ("ward", "quantidade sus"),
    "ward_all": ("ward", "quantidade existente"),
    "icu_public": ("icu", "quantidade sus"),
    "icu_all": ("icu", "quantidade existente"),
    POPULATION: ("census", ""),
}

_TITLE_LETTERS = string.ascii_lowercase + "áàâãçéêíóôõúü"

REPORT_KEY = ("batch", "metric")
"""Deduplication key: at most one report is loaded per batch and metric."""


def batch_from_path(path_column: str = "file_path") -> Column:
    """Extract the batch name, which is the file's top-level download folder."""
    return substring_index(path_column, "/", 1)


def path_order(path_column: str = "file_path") -> Column:
    """Return a sort key that compares paths segment by segment."""
    return split(path_column, "/")


def is_csv() -> Column:
    return col("file_path").endswith(".csv")


def identify_files(files: DataFrame) -> DataFrame:
    """Add each file's batch, decoded text, title, subtitle and metric (null if unrecognised)."""
    decoded = with_pushdown_barrier(
        files, text=decode_text(when(is_csv(), col("file_bytes")))
    )
    title_lines = substring_index("text", "\n", 2)
    with_titles = with_pushdown_barrier(
        decoded.drop("file_bytes"),
        title=strip_white_space(split_part(title_lines, lit("\n"), lit(1))),
        subtitle=strip_white_space(split_part(title_lines, lit("\n"), lit(2))),
    )
    lower_title = lower_letters(col("title"), _TITLE_LETTERS)
    data_set = coalesce(
        *(
            when(lower_title.rlike(pattern), name)
            for name, pattern in DATA_SET_PATTERNS.items()
        )
    )
    lower_subtitle = lower_letters(col("subtitle"), _TITLE_LETTERS)
    classified = with_pushdown_barrier(
        with_titles, data_set=data_set, topic=lower_subtitle
    )
    when_clauses = " ".join(
        f"WHEN data_set = '{source}' AND startswith(topic, '{prefix}') THEN '{metric}'"
        for metric, (source, prefix) in REPORT_TITLES.items()
    )
    metric = expr(f"CASE {when_clauses} END")
    return classified.withColumns({"batch": batch_from_path(), "metric": metric}).drop(
        "data_set", "topic"
    )


def recognised_reports(files: DataFrame) -> DataFrame:
    """Return the batch, metric, file_path and text of each file with a known metric."""
    return (
        identify_files(files)
        .where("metric IS NOT NULL")
        .select(*REPORT_KEY, "file_path", "text")
    )


def deduplicate_by_path_order(candidates: DataFrame) -> DataFrame:
    """Keep the last row in path order per batch and metric, with the group size in ``candidates``.

    This uses an aggregate rather than a window, so partial aggregation lets each task shuffle
    only one file per key, however many duplicates there are.
    """
    sort_key = path_order()
    value_columns = [name for name in candidates.columns if name not in REPORT_KEY]
    return candidates.groupBy(*REPORT_KEY).agg(
        *(max_by(name, sort_key).alias(name) for name in value_columns),
        count("*").alias("candidates"),
    )


def chosen_reports(files: DataFrame) -> DataFrame:
    """Return the report to load for each batch and metric, with its text."""
    return deduplicate_by_path_order(recognised_reports(files))


def scan_reports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the chosen and the missing reports from a single materialized scan of the files.

    A batch's unrecognised files are reduced to one row with null text, so the batch is still
    checked for missing reports.
    """
    identified = identify_files(files).selectExpr(
        *REPORT_KEY, "file_path", "if(metric IS NOT NULL, text, NULL) AS text"
    )
    deduplicated = materialize(deduplicate_by_path_order(identified))
    return deduplicated.where("metric IS NOT NULL"), _find_missing_metrics(deduplicated)


def find_missing_reports(files: DataFrame) -> DataFrame:
    """Return the reports missing from each batch, flagging those required to load it."""
    return _find_missing_metrics(identify_files(files))


def _find_missing_metrics(identified: DataFrame) -> DataFrame:
    # collect_set is bounded by the eleven metrics, however many files a batch has.
    batch_metrics = identified.groupBy("batch").agg(
        collect_set("metric").alias("found")
    )
    missing_metrics = array_except(lit([*METRICS, POPULATION]), "found")
    return batch_metrics.select(
        "batch", explode(missing_metrics).alias("metric")
    ).withColumn("required", ~col("metric").isin(*OPTIONAL_METRICS))


def drop_incomplete_batches(
    reports: DataFrame, missing_reports: DataFrame
) -> DataFrame:
    """Drop all reports from batches that are missing a required report."""
    return reports.join(
        missing_reports.where("required").select("batch"), "batch", "left_anti"
    )
