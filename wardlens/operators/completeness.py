"""Detect partially reported months.

Recent months are published while claims are still arriving, and appear as a sudden drop in
admissions. Each month is therefore compared with the entity's own median across all years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode_outer,
    expr,
    isnull,
    map_from_entries,
    median,
    row_number,
    try_divide,
)

from wardlens.functions import periods
from wardlens.runtime.parallel import (
    KeyStats,
    is_skewed,
    estimate_partitions,
    collect_key_stats,
)
from wardlens.vocabulary import (
    CLOSED_YEAR,
    ENTITY_MONTH_KEY,
    MONTH_COLUMNS,
    SUSPECT_THRESHOLD,
)

SUSPECT_COLUMNS = ("entity_id", "period", "entity_name", "admissions", "median_ratio")


def deduplicate_months(panel: DataFrame) -> DataFrame:
    """Drop exact duplicates from the panel, leaving one row per entity and month.

    Duplicates are dropped within each task before the shuffle, so their count does not matter.
    Sort-based deduplication uses far less memory than a hash table of whole rows.
    """
    label_cols = [
        name for name in ("entity_name", "state_code") if name in panel.columns
    ]
    window = Window.partitionBy(*ENTITY_MONTH_KEY, *label_cols).orderBy("entity_id")
    return (
        panel.withColumn("_copy", row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )


def partition_months_by_entity(
    panel: DataFrame,
    num_partitions: int | None = None,
    key_stats: KeyStats | None = None,
) -> DataFrame:
    """Deduplicate months and repartition by entity, keeping task size bounded as the panel grows.

    Deduplication and all downstream per-entity steps share one shuffle. Deduplication runs first,
    in a separate shuffle, only if there are enough duplicates to skew a partition.
    """
    key_stats = key_stats or collect_key_stats(panel, "entity_id")
    num_partitions = num_partitions or estimate_partitions(panel, key_stats)
    if is_skewed(panel, "entity_id", num_partitions, key_stats):
        return deduplicate_months(panel).repartition(num_partitions, "entity_id")
    return deduplicate_months(panel.repartition(num_partitions, "entity_id"))


def compute_entity_medians(months: DataFrame) -> DataFrame:
    """Compute the exact median admissions for each entity."""
    return months.groupBy("entity_id").agg(
        median("admissions").alias("median_admissions")
    )


def with_entity_median(months: DataFrame) -> DataFrame:
    """Add each entity's exact median. Expects deduplicated months, which keeps windows small."""
    entity_window = Window.partitionBy("entity_id")
    return months.withColumn(
        "median_admissions", median("admissions").over(entity_window)
    )


def flag_against_median(months: DataFrame, threshold: float | Column) -> DataFrame:
    """Add ``median_ratio`` and ``suspect``. With a zero median, only null admissions are flagged."""
    ratio = try_divide("admissions", "median_admissions")
    is_suspect = coalesce(ratio < threshold, isnull("admissions"))
    return months.withColumns({"median_ratio": ratio, "suspect": is_suspect})


def flag_months(
    panel: DataFrame, threshold: float = SUSPECT_THRESHOLD, year: int | None = None
) -> DataFrame:
    """Deduplicate the panel and flag suspect months, optionally returning only ``year``.

    Other years still contribute to the medians, but their non-key columns other than admissions
    are set to null before the shuffle.
    """
    if year is None:
        return flag_against_median(
            with_entity_median(deduplicate_months(panel)), threshold
        )
    in_year = f"ref_year = {year:d}"
    required_cols = (*ENTITY_MONTH_KEY, "admissions")
    pruned = panel.selectExpr(
        *(
            c if c in required_cols else f"if({in_year}, {c}, NULL) AS {c}"
            for c in panel.columns
        )
    )
    return flag_months(pruned, threshold).where(in_year)


def flag_full_history(
    panel: DataFrame, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Flag suspect months across all years. Intended for rows too wide to shuffle twice."""
    return flag_against_median(
        with_entity_median(partition_months_by_entity(panel)), threshold
    )


def suspect_months(flagged: DataFrame) -> DataFrame:
    """Return the suspect months with their admissions and median ratio."""
    return (
        flagged.where("suspect")
        .withColumn("period", periods.period())
        .select(*SUSPECT_COLUMNS)
    )


def find_incomplete_years(
    panel: DataFrame, year: int = CLOSED_YEAR, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Find entities, seen in any year, that have fewer than twelve valid months in ``year``."""
    flagged = flag_months(panel.select(*ENTITY_MONTH_KEY, "admissions"), threshold)
    in_year = f"ref_year = {year:d}"
    entity_stats = flagged.groupBy("entity_id").agg(
        expr(
            f"bit_or(if({in_year} AND NOT suspect, shiftleft(1, ref_month), 0)) AS valid_bits"
        ),
        expr(f"count_if({in_year} AND NOT suspect) AS valid_months"),
        expr(f"count_if({in_year} AND suspect) AS suspect_months"),
    )
    missing_periods_sql = ", ".join(
        f"if(getbit(valid_bits, {month}) = 0, '{year:04d}-{month:02d}', NULL)"
        for month in range(1, 13)
    )
    return entity_stats.where("valid_months < 12").selectExpr(
        "entity_id",
        "valid_months",
        "suspect_months",
        "12 - valid_months - suspect_months AS absent_months",
        f"concat_ws(',', {missing_periods_sql}) AS lacking",
    )


def completeness_by_state(
    panel: DataFrame, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Count the entities that reported in full for each state and month in the panel.

    An entity is expected to report from the first month in which it has a row in that state.
    """
    flagged = flag_months(
        panel.select(*ENTITY_MONTH_KEY, "state_code", "admissions"), threshold
    )
    month_index = periods.month_index()
    first_month_index = F.min(month_index).over(
        Window.partitionBy("entity_id", "state_code")
    )
    counts = (
        flagged.withColumn("is_first", month_index == first_month_index)
        .groupBy("state_code", *MONTH_COLUMNS)
        .agg(
            expr("count_if(is_first) AS joined"),
            expr("count_if(NOT suspect) AS valid"),
            expr("count_if(suspect) AS suspect"),
        )
        .withColumn("period", periods.period())
    )
    # Both collected lists are bounded: at most one entry per calendar month.
    calendar = (
        panel.select(*MONTH_COLUMNS)
        .distinct()
        .agg(collect_list(periods.period()))
        .scalar()
    )
    entries = expr("collect_list(struct(period, struct(joined, valid, suspect)))")
    state_months = (
        counts.groupBy("state_code")
        .agg(map_from_entries(entries).alias("counts"))
        .withColumn("calendar", calendar)
        .withColumn("period", explode_outer("calendar"))
        .selectExpr(
            "state_code",
            "period",
            *(
                f"coalesce(counts[period].{c}, 0) AS {c}"
                for c in ("joined", "valid", "suspect")
            ),
        )
    )
    expected = F.sum("joined").over(Window.partitionBy("state_code").orderBy("period"))
    return state_months.withColumn("expected", expected).selectExpr(
        "state_code",
        "period",
        "expected",
        "valid",
        "suspect",
        "expected - valid - suspect AS absent",
        "try_divide(100 * valid, expected) AS valid_pct",
    )
