"""End-to-end pipeline: compute indicators from reports, segment entities and load the data mart."""

import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.clustering.kmeans import DEFAULT_SEARCH_CONFIG, SearchConfig
from wardlens.operators.frames import fingerprint
from wardlens.operators.reports.parsing import DISTRICT_LAYOUT, ReportLayout
from wardlens.plans import indicators, segmentation
from wardlens.plans.warehouse import MART, load_warehouse, read_mart
from wardlens.runtime.files import Location
from wardlens.sinks.warehouse import Warehouse
from wardlens.vocabulary import CLOSED_YEAR, ENTITY_COLUMNS, SUSPECT_THRESHOLD

log = logging.getLogger(__name__)

T = TypeVar("T")


def build_mart(
    files: DataFrame,
    output_dir: str,
    warehouse: Warehouse,
    year: int = CLOSED_YEAR,
    threshold: float = SUSPECT_THRESHOLD,
    layout: ReportLayout = DISTRICT_LAYOUT,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Run the indicators, segmentation and warehouse stages, and return the stored mart.

    Stages exchange data through their CSV outputs, and each writes a completion marker recording
    its inputs. A rerun skips any stage whose marker still matches the files and settings.
    """
    spark = files.sparkSession
    input_signature = f"{fingerprint(files.select('file_path', 'modified_at'))} {year} {threshold} {layout}"

    indicators_result = _run_stage(
        spark,
        f"{output_dir}/finished/indicators",
        input_signature,
        lambda: indicators.indicators_from_reports(
            files, output_dir, year, threshold, layout
        ),
    )
    annual_csv = f"{output_dir}/{indicators.ANNUAL}"
    _run_stage(
        spark,
        f"{output_dir}/finished/segmentation",
        f"{input_signature} {search}",
        lambda: segmentation.segment_csv(spark, annual_csv, output_dir, search=search),
    )

    def load_tables() -> None:
        fact = (
            indicators_result.fact
            if indicators_result
            else indicators.read_fact_output(spark, output_dir)
        )
        annual = indicators.read_annual_output(spark, output_dir)
        clusters = segmentation.read_clusters_output(spark, output_dir)
        load_warehouse(
            warehouse, fact, clusters, annual, year, label_key=ENTITY_COLUMNS
        )

    _run_stage(
        spark,
        f"{output_dir}/finished/warehouse",
        f"{input_signature} {search} {warehouse.identity}",
        load_tables,
        force=not warehouse.exists(MART),
    )
    return read_mart(warehouse)


def _run_stage(
    spark: SparkSession,
    marker_path: str,
    input_signature: str,
    stage_fn: Callable[[], T],
    force: bool = False,
) -> T | None:
    """Run a stage, or return None if its marker matches the inputs and ``force`` is not set."""
    marker = Location(spark, marker_path)
    if not force and marker.exists() and marker.read_text() == input_signature:
        log.info("Skipping a finished stage: %s", marker_path)
        return None
    marker.write_text("")
    result = stage_fn()
    marker.write_text(input_signature)
    return result
