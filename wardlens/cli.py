"""Hospital capacity analytics on Spark. Each command runs one job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas
from wardlens.operators.clustering.kmeans import DEFAULT_SEARCH_CONFIG, SearchConfig
from wardlens.operators.clustering.profiles import PROFILE_COUNT
from wardlens.operators.dashboard import Slicers
from wardlens.operators.reports.parsing import DISTRICT_LAYOUT, ReportLayout
from wardlens.plans import backfill, indicators, report_store, segmentation, states
from wardlens.plans.dashboard import refresh_from_outputs
from wardlens.plans.mart import build_mart
from wardlens.queries import jobs
from wardlens.queries.listing import all_queries
from wardlens.sinks.parquet import write_table
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.sinks.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from wardlens.sources.report_folder import read_report_folder
from wardlens.sources.tables import read_table, read_tables
from wardlens.streaming import deliveries, releases
from wardlens.vocabulary import CLOSED_YEAR, SUSPECT_THRESHOLD

Arguments = argparse.Namespace

_FEED_HANDLERS = {
    "figures": releases.update_figures,
    "totals": releases.update_state_totals,
    "alerts": releases.update_alerts,
    "lag": releases.update_arrival_counts,
}
_OPTIONS = {
    "reports": {"help": "folder of downloaded reports, one sub-folder per batch"},
    "sheet": {"help": "';' CSV file, or folder of them, with the annual figures"},
    "tables": {"help": "folder that holds the input tables as NAME.parquet"},
    "landing": {"help": "folder in which Parquet files of releases arrive"},
    "output": {"help": "folder for the outputs"},
    "store": {"help": "folder of the tables that this job keeps up to date"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": _FEED_HANDLERS, "help": "what to keep current"},
    "--year": {"type": int, "default": CLOSED_YEAR, "help": "the closed year"},
    "--threshold": {
        "type": float,
        "default": SUSPECT_THRESHOLD,
        "help": "for suspect months",
    },
    "--code-width": {
        "type": int,
        "default": DISTRICT_LAYOUT.code_width,
        "help": "2 for states",
    },
    "--single-batch": {
        "action": "store_true",
        "help": "treat the whole folder as one batch",
    },
    "--portuguese": {
        "action": "store_true",
        "help": "the CSV has Portuguese column headers",
    },
    "-k": {"type": int, "default": PROFILE_COUNT, "help": "number of clusters"},
    "--starts": {"type": int, "default": DEFAULT_SEARCH_CONFIG.starts},
    "--seed": {"type": int, "default": DEFAULT_SEARCH_CONFIG.seed},
    "--database": {
        "default": "wardlens",
        "help": "database in Spark's catalog to load",
    },
    "--jdbc-url": {"help": "load this external database instead"},
    "--all-years": {"action": "store_true", "help": "turn the closed-year slicer off"},
    "--region": {"action": "append", "help": "slice by region; may be repeated"},
    "--cluster": {"action": "append", "help": "slice by profile; may be repeated"},
    "--entity": {"action": "append", "help": "slice by entity name; may be repeated"},
    "--rebuild": {
        "type": int,
        "action": "append",
        "metavar": "YEAR",
        "help": "year to redo",
    },
    "--interval": {"help": "keep running at this interval, e.g. '10 minutes'"},
    "--tables": {"help": "folder that holds monthly_panel.parquet; needed for alerts"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result there instead of showing it",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName("wardlens").config(
        "spark.ui.enabled", "false"
    )
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])

    read_options = "--code-width --single-batch"
    slicer_options = "--year --all-years --region --cluster --entity"
    add_command(
        "indicators",
        _indicators,
        f"reports output --year --threshold {read_options} --portuguese",
    )
    add_command("segment", _segment, "sheet output -k --starts --seed --portuguese")
    add_command(
        "mart",
        _mart,
        f"reports output --year --threshold {read_options} --database --jdbc-url",
    )
    add_command("warehouse", _warehouse, "tables output --year --database --jdbc-url")
    add_command("serve", _serve, "tables output --year --database --jdbc-url")
    add_command("audit", _audit, "tables output --year --database --jdbc-url")
    add_command("state-dashboard", _state_dashboard, f"tables output {slicer_options}")
    add_command("dashboard", _dashboard, f"tables output {slicer_options}")
    add_command(
        "report-dashboard", _report_dashboard, f"output {slicer_options} --portuguese"
    )
    add_command("refresh", _refresh, "tables store --year")
    add_command("backfill", _backfill, "tables store --rebuild")
    add_command("load-reports", _load_reports, f"reports store {read_options}")
    add_command(
        "follow-reports", _follow_reports, f"reports store {read_options} --interval"
    )
    add_command("follow-feed", _follow_feed, "view landing store --tables --interval")
    add_command("query", _query, "name tables --save")
    return parser


def _indicators(spark: SparkSession, args: Arguments) -> None:
    """Turn reports into the monthly fact, annual table, national row and suspect months."""
    indicators.indicators_from_folder(
        spark,
        args.reports,
        args.output,
        args.year,
        args.threshold,
        layout=ReportLayout(args.code_width),
        single_batch=args.single_batch,
        portuguese=args.portuguese,
    )


def _segment(spark: SparkSession, args: Arguments) -> None:
    """Cluster the entities in an annual CSV into pressure profiles."""
    search_config = SearchConfig(args.starts, args.seed)
    segmentation.segment_csv(
        spark, args.sheet, args.output, args.k, search_config, args.portuguese
    )


def _mart(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline from reports to the warehouse mart, skipping completed stages."""
    files_df = _read_report_files(spark, args)
    layout = ReportLayout(args.code_width)
    build_mart(
        files_df,
        args.output,
        _create_target_warehouse(spark, args),
        args.year,
        args.threshold,
        layout,
    )


def _warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load the fact, annual and cluster tables into a SQL warehouse and verify them."""
    jobs.warehouse_load(
        spark, args.tables, _create_target_warehouse(spark, args), args.year
    ).show(truncate=False)


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Build dashboard data from the loaded warehouse and reconcile it with the source tables."""
    warehouse = _create_target_warehouse(spark, args)
    jobs.warehouse_dashboard(
        spark, args.tables, args.output, warehouse, args.year
    ).show()


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Report missing, orphaned and stale warehouse rows."""
    warehouse = _create_target_warehouse(spark, args)
    findings_df = jobs.warehouse_drift_audit(
        spark, args.tables, args.output, warehouse, args.year
    )
    findings_df.groupBy("object_name", "finding").count().show()


def _state_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the state-level extract with Portuguese headers, and its dashboard datasets."""
    tables = read_tables(spark, args.tables, *states.INPUTS)
    extract = states.build_state_extract(*tables, args.year)
    states.export_portuguese_file(extract, args.output, args.year)
    states.refresh_state_dashboard(extract, args.output, _build_slicers(args))[
        states.STATES
    ].show(100)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard extract and the datasets for its visuals."""
    measures_df = jobs.dashboard_refresh(
        spark, args.tables, args.output, args.year, _build_slicers(args)
    )
    measures_df.show(vertical=True)


def _report_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Build the dashboard's data from the outputs of 'indicators' and 'segment'."""
    datasets = refresh_from_outputs(
        spark, args.output, args.year, _build_slicers(args), args.portuguese
    )
    datasets["measures"].show(vertical=True)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge new and revised figures into the stored tables."""
    jobs.monthly_refresh(spark, args.tables, args.store, args.year)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the years missing from the stored annual table."""
    store = SnapshotStore(spark, args.store)
    inputs = read_tables(spark, args.tables, "monthly_panel", "population_estimates")
    backfill.backfill_years(store, *inputs)
    if args.rebuild:
        backfill.rebuild_years(store, *inputs, args.rebuild)


def _load_reports(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load reports added or updated since the last run."""
    store = SnapshotStore(spark, args.store)
    layout = ReportLayout(args.code_width)
    report_store.load_new_reports(store, _read_report_files(spark, args), layout)


def _follow_reports(spark: SparkSession, args: Arguments) -> None:
    """Sync the stored values with a folder as files are added, modified and deleted."""
    store = SnapshotStore(spark, args.store)
    layout = ReportLayout(args.code_width)

    def sync() -> None:
        report_store.load_new_reports(
            store, _read_report_files(spark, args), layout, whole_folder=True
        )

    sync()
    if args.interval:
        deliveries.repeat(store, sync, args.interval).awaitTermination()


def _follow_feed(spark: SparkSession, args: Arguments) -> None:
    """Update figures, state totals, alerts or lag counts from the release stream."""
    handler = _FEED_HANDLERS[args.view]
    if args.view == "alerts":
        if not args.tables:
            raise SystemExit("Alerts need --tables, to compare the feed with the panel")
        handler = partial(
            handler, panel=read_table(spark, args.tables, "monthly_panel")
        )
    stream_df = deliveries.read_parquet_stream(
        spark, args.landing, schemas.METRIC_RELEASES
    )
    store = SnapshotStore(spark, args.store)
    deliveries.start_stream(stream_df, store, handler, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query by name."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.save:
        write_table(result_df, f"{args.save}/{args.name}")
    else:
        result_df.show()


def _read_report_files(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_report_folder(spark, args.reports, args.single_batch)


def _build_slicers(args: Arguments) -> Slicers:
    return Slicers(
        None if args.all_years else True, args.region, args.cluster, args.entity
    )


def _create_target_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if args.jdbc_url:
        return JdbcWarehouse(spark, args.jdbc_url)
    return CatalogWarehouse(spark, args.database, f"{args.output}/warehouse")
