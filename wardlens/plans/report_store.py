"""Incremental report loading, with a file ledger and a per-run change log.

A file is read only if it is new or its modification time has changed, and parsed only if its
content has also changed. The ledger and the values are committed atomically, so an interrupted
load leaves no partial state and the next load picks up the same files again.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, isnull, lead, lit, sha2, struct

from wardlens.operators.reports import catalog, parsing
from wardlens.operators.reports.catalog import REPORT_KEY
from wardlens.operators.reports.parsing import DISTRICT_LAYOUT, ReportLayout
from wardlens.runtime.parallel import map_concurrently, run_concurrently
from wardlens.runtime.workspace import materialized
from wardlens.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct_of
from wardlens.sinks.snapshots import Draft, Snapshot, SnapshotStore, Table

LEDGER = Table(
    "ledger",
    struct_of(
        file_path=STRING,
        first_run=INT,
        metric=STRING,
        status=STRING,
        stored_rows=LONG,
        modified_at=TIMESTAMP,
        digest=STRING,
    ),
)
"""``status`` is 'ignored' (not a report), 'current' (loaded), 'replaced' (loaded earlier) or
'superseded' (never loaded)."""

CHANGES = Table(
    "changes",
    struct_of(
        run_no=INT,
        file_path=STRING,
        action=STRING,
        row_count=LONG,
        missing_values=LONG,
        value_total=DOUBLE,
    ),
)
"""Change log with one row per run and file whose content or stored rows changed in that run."""

MONTHLY_VALUES = Table(
    "monthly_values",
    struct_of(
        file_path=STRING,
        line_no=INT,
        period=STRING,
        metric=STRING,
        entity_id=LONG,
        entity_name=STRING,
        metric_value=DOUBLE,
    ),
    key=("file_path",),
)
POPULATION_VALUES = Table(
    "population_values",
    struct_of(
        file_path=STRING, line_no=INT, ref_year=INT, entity_id=LONG, population=LONG
    ),
    key=("file_path",),
)

_VALUE_TABLES = {
    "metric_value": (MONTHLY_VALUES, parsing.monthly_values),
    "population": (POPULATION_VALUES, parsing.population_values),
}
_RUNS_KEY = "runs"
_ACTION_SQL = """
    CASE WHEN gone THEN 'removed'
         WHEN first_run IS NULL THEN 'added'
         WHEN arrived.digest <> digest THEN 'replaced'
         ELSE 'unchanged' END
"""
_STATUS_SQL = """
    CASE WHEN metric IS NULL THEN 'ignored'
         WHEN chosen THEN 'current'
         WHEN status IN ('current', 'replaced') THEN 'replaced'
         ELSE 'superseded' END
"""


def load_new_reports(
    store: SnapshotStore,
    files: DataFrame,
    layout: ReportLayout = DISTRICT_LAYOUT,
    *,
    run: int | None = None,
    whole_folder: bool = False,
) -> int:
    """Load new and modified files and return the store's latest run number.

    With ``whole_folder``, ``files`` is treated as a full listing and the store is synced to it:
    rows from removed files are deleted, and any report they had superseded is restored.

    A call that finds no changes does not record a run. If a scheduler passes an explicit ``run``
    number, the run is recorded even without changes, or skipped if the store has already reached it.
    """
    latest = store.latest()
    if run is not None and run <= last_run(latest):
        return last_run(latest)
    entries = _compare_listing(latest.read(LEDGER), files, whole_folder)
    min_modified_at, modified_or_removed_count = entries.agg(
        expr("string(min(listed_at) FILTER (WHERE touched))"),
        expr("count_if(gone OR touched AND first_run IS NOT NULL)"),
    ).first()
    if run is None and min_modified_at is None and not modified_or_removed_count:
        return last_run(latest)

    # This filter keeps every new or modified file but lets the scan skip older files' content.
    recent_files = files.where(
        col("modified_at") >= lit(min_modified_at).cast("timestamp_ntz")
    )
    run = run or last_run(latest) + 1
    with (
        materialized(_open(recent_files, entries.where("touched"))) as modified_files,
        materialized(_build_next_ledger(entries, modified_files, run)) as ledger,
        store.update() as draft,
    ):
        reports = modified_files.join(
            ledger.where("incoming"), "file_path", "left_semi"
        )
        if (
            modified_or_removed_count
            and not (restored := ledger.where("incoming AND NOT touched")).isEmpty()
        ):
            reports = reports.unionByName(_open(files, restored))
        _apply_file_changes(
            draft, reports, ledger.withColumn("run_no", lit(run)), layout
        )
        draft.notes[_RUNS_KEY] = str(run)
    return run


def last_run(snapshot: Snapshot) -> int:
    return int(snapshot.notes.get(_RUNS_KEY, 0))


def read_ledger(store: SnapshotStore) -> DataFrame:
    return store.read(LEDGER).drop("modified_at", "digest")


def read_runs(store: SnapshotStore) -> DataFrame:
    """Return the action and resulting row statistics for every file present in each run."""
    latest = store.latest()
    file_window = Window.partitionBy("file_path").orderBy("run_no")
    next_change = lead("run_no", default=last_run(latest) + 1).over(file_window)
    intervals = (
        latest.read(CHANGES)
        .withColumn("until", next_change - 1)
        .where("action <> 'removed'")
    )
    runs = intervals.selectExpr(
        "explode(sequence(run_no, until)) AS run", "* EXCEPT (until)"
    )
    action = expr("if(run = run_no, action, 'unchanged')")
    return runs.withColumns({"run_no": col("run"), "action": action}).drop("run")


def summarise_values(store: SnapshotStore) -> DataFrame:
    """Summarise the stored values for each batch and monthly metric."""
    return (
        store.read(MONTHLY_VALUES)
        .groupBy("metric", "file_path")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(metric_value IS NULL) AS missing_values"),
            expr("sum(metric_value) AS value_total"),
            expr("max(period) AS last_period"),
        )
        .select(catalog.batch_from_path().alias("batch"), "*")
    )


def _compare_listing(
    ledger: DataFrame, files: DataFrame, whole_folder: bool
) -> DataFrame:
    """Join ledger and listing to flag files as ``touched`` or ``gone`` without reading content."""
    listing = files.select("file_path", col("modified_at").alias("listed_at"))
    modified_sql = (
        "listed_at <> modified_at" if whole_folder else "listed_at > modified_at"
    )
    return ledger.join(listing, "file_path", "full").withColumns(
        {
            "touched": expr(f"coalesce({modified_sql}, first_run IS NULL)"),
            "gone": isnull("listed_at") & lit(whole_folder),
        }
    )


def _open(files: DataFrame, entries_to_read: DataFrame) -> DataFrame:
    digest = sha2(coalesce("file_bytes", lit(b"")), 256)
    selected = files.join(entries_to_read, "file_path", "left_semi").withColumn(
        "digest", digest
    )
    return catalog.identify_files(selected).selectExpr(
        *REPORT_KEY, "file_path", "digest", "if(metric IS NOT NULL, text, NULL) AS text"
    )


def _build_next_ledger(
    entries: DataFrame, modified_files: DataFrame, run: int
) -> DataFrame:
    """Update each status and flag files to load (``incoming``) or unload (``outgoing``)."""
    file_metadata = modified_files.select(
        "file_path", struct("metric", "digest").alias("arrived")
    )
    updated = entries.join(file_metadata, "file_path", "left").withColumns(
        {
            "action": expr(_ACTION_SQL),
            "first_run": coalesce("first_run", lit(run)),
            "metric": expr("if(touched, arrived.metric, metric)"),
            "digest": coalesce("arrived.digest", "digest"),
            "modified_at": expr("if(touched, listed_at, modified_at)"),
            "held": expr("status <=> 'current'"),
        }
    )
    available = updated.where(
        "metric IS NOT NULL AND NOT gone AND (held OR listed_at IS NOT NULL)"
    )
    candidates = available.select(
        catalog.batch_from_path().alias("batch"), "metric", "file_path"
    )
    selected = catalog.deduplicate_by_path_order(candidates).selectExpr(
        "file_path", "true AS chosen"
    )
    retained_sql = "(held AND chosen <=> true AND action = 'unchanged')"
    return updated.join(selected, "file_path", "left").withColumns(
        {
            "status": expr(_STATUS_SQL),
            "incoming": expr(f"chosen <=> true AND NOT {retained_sql}"),
            "outgoing": expr(f"held AND NOT {retained_sql}"),
        }
    )


def _apply_file_changes(
    draft: Draft, reports: DataFrame, ledger: DataFrame, layout: ReportLayout
) -> None:
    """Replace outgoing files' rows with incoming rows, then update the ledger and change log."""

    def upsert_values(value_column: str) -> DataFrame:
        table, parse = _VALUE_TABLES[value_column]
        stored = draft.upsert(table, parse(reports, layout), ledger.where("outgoing"))
        return stored.select(
            "file_path", col(value_column).cast("double").alias("value")
        )

    values = reduce(
        DataFrame.union,
        map_concurrently(draft.spark, upsert_values, _VALUE_TABLES).values(),
    )
    write_stats = values.groupBy("file_path").agg(
        expr("count(*) AS row_count"),
        expr("count_if(value IS NULL) AS missing_values"),
        expr("sum(value) AS value_total"),
    )
    entries = (
        ledger.join(write_stats, "file_path", "left")
        .fillna(0, ["row_count", "missing_values", "stored_rows"])
        .withColumn(
            "stored_rows", expr("if(incoming OR outgoing, row_count, stored_rows)")
        )
    )
    changed = entries.where("incoming OR outgoing OR action <> 'unchanged'")
    run_concurrently(
        draft.spark,
        ledger=partial(draft.replace, LEDGER, entries.where("NOT gone")),
        changes=partial(draft.append, CHANGES, changed),
    )
