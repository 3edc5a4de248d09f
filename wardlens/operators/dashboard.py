"""Build the dashboard's base table, slicers and the dataset for each visual."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)

from wardlens import schemas
from wardlens.functions import periods
from wardlens.functions.indicators import with_capacity
from wardlens.functions.regions import region_of
from wardlens.operators import measures
from wardlens.operators.completeness import deduplicate_months, flag_full_history
from wardlens.operators.fact import derive_fact
from wardlens.operators.ordering import with_position
from wardlens.operators.population import attach_population
from wardlens.runtime.workspace import materialize
from wardlens.vocabulary import (
    ALL_CODE,
    ALL_LABEL,
    CLOSED_YEAR,
    ENTITY_COLUMNS,
    MONTH_COLUMNS,
    NONE_LABEL,
)

DETAIL_MEASURES = ("occupancy_pct", "avg_stay", "avg_cost", "beds_per_1k")


@dataclass(frozen=True)
class Slicers:
    """Dashboard filter selection. None disables a slicer; selected values never match a null."""

    closed_year: bool | None = True
    regions: Sequence[str] | None = None
    clusters: Sequence[str] | None = None
    entity_names: Sequence[str] | None = None

    def condition(self) -> Column:
        predicate = lit(True)
        if self.closed_year is not None:
            predicate &= col("closed_year") == self.closed_year
        for column, selected_values in (
            ("region", self.regions),
            ("cluster_name", self.clusters),
            ("entity_name", self.entity_names),
        ):
            if selected_values is not None:
                predicate &= col(column).isin(list(selected_values))
        return predicate


DEFAULT_SELECTION = Slicers()


def with_slicer_columns(months: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    return months.withColumns(
        {
            "region": region_of(col("state_code")),
            "period_date": periods.month_start(),
            "closed_year": col("ref_year") == year,
        }
    )


def with_profile(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels.select("entity_id", "cluster_name"), "entity_id", "left")


def with_chart_label(df: DataFrame, registry: DataFrame) -> DataFrame:
    return df.join(registry.select("entity_id", "entity_abbr"), "entity_id", "left")


def prepare_slicer_months(panel: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Deduplicate months and add the columns needed by slicers and measures.

    Measures ignore the completeness flags. Omitting them lets a year filter push down to the scan.
    """
    return with_slicer_columns(with_capacity(deduplicate_months(panel)), year)


def prepare_profiled_months(
    panel: DataFrame, labels: DataFrame, year: int = CLOSED_YEAR
) -> DataFrame:
    """Apply :func:`prepare_slicer_months` and join each entity's cluster profile."""
    return with_profile(prepare_slicer_months(panel, year), labels)


def build_extract(
    panel: DataFrame,
    estimates: DataFrame,
    registry: DataFrame,
    labels: DataFrame,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Build the monthly fact table with chart label, region, profile, date and closed-year flag."""
    months = attach_population(flag_full_history(panel), estimates)
    labelled = with_profile(with_chart_label(months, registry), labels)
    fact = derive_fact(labelled, "state_code", "entity_abbr", "cluster_name")
    return with_slicer_columns(fact, year).select(*schemas.DASHBOARD_EXTRACT.names)


def build_report_extract(
    fact: DataFrame, clusters: DataFrame, year: int = CLOSED_YEAR
) -> DataFrame:
    """Build the dashboard extract from a report-based fact table, which has no registry.

    The state code is the first two digits of the entity ID, and the chart label is the entity name.
    """
    labelled = fact.join(
        clusters.select(*ENTITY_COLUMNS, "cluster_name"), list(ENTITY_COLUMNS), "left"
    ).selectExpr(
        "*",
        "bigint(left(string(entity_id), 2)) AS state_code",
        "entity_name AS entity_abbr",
    )
    return with_slicer_columns(labelled, year).select(*schemas.DASHBOARD_EXTRACT.names)


def compute_kpi_cards(
    months: DataFrame, selections: Mapping[str, Slicers]
) -> DataFrame:
    """Compute the four KPI cards for each named selection in a single pass."""
    flags = {
        f"in_{i}": slicers.condition() for i, slicers in enumerate(selections.values())
    }
    totals = measures.pre_aggregate(
        months.withColumns(flags), list(flags), measures.CARD_MEASURES
    )
    card_structs = [
        struct(
            lit(name).alias("selection"),
            *(measures.combined(card, where=flag) for card in measures.CARD_MEASURES),
        )
        for name, flag in zip(selections, flags)
    ]
    return totals.agg(array(*card_structs).alias("rows")).select(inline("rows"))


def build_slicer_cube(months: DataFrame) -> DataFrame:
    """Compute all ten measures for every combination of closed-year, region and profile slicers."""
    slicer_cols = ["closed_year", "region", "cluster_name"]
    stringified = months.withColumn("closed_year", col("closed_year").cast("string"))
    return measures.compute_measures_with_subtotals(
        stringified.fillna(NONE_LABEL, slicer_cols),
        dict.fromkeys(slicer_cols, ALL_LABEL),
    )


def build_strain_cube(months: DataFrame) -> DataFrame:
    """Count total and high-occupancy entity names for every combination of region and profile."""
    slicer_cols = ["region", "cluster_name"]
    occupancy_by_name = measures.compute_measures_with_subtotals(
        months.fillna(NONE_LABEL, slicer_cols),
        dict.fromkeys(slicer_cols, ALL_LABEL),
        by=["entity_name"],
        names=["occupancy_pct"],
    )
    return measures.count_strained_entities(occupancy_by_name, slicer_cols)


def admissions_series(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum admissions per month, optionally grouped by the ``by`` columns."""
    return measures.compute_measures(months, [*by, "period_date"], ["admissions"])


def state_series(months: DataFrame) -> DataFrame:
    """Sum monthly admissions per state, with the national total under state code 0."""
    return measures.compute_measures_with_subtotals(
        months, {"state_code": ALL_CODE}, by=MONTH_COLUMNS, names=["admissions"]
    )


def find_peaks_and_troughs(
    series: DataFrame, by: Sequence[str] = ("state_code",)
) -> DataFrame:
    """Find the months with the most and fewest admissions per series. Ties go to the earliest."""
    extremes = (
        series.where("admissions IS NOT NULL")
        .withColumn("period", periods.period())
        .groupBy(*by)
        .agg(
            expr("min(struct(-admissions AS rank, period, admissions)) AS peak"),
            expr("min(struct(admissions, period)) AS trough"),
        )
    )
    fields = [
        (kind, field)
        for kind in ("peak", "trough")
        for field in ("period", "admissions")
    ]
    return extremes.selectExpr(
        *by, *(f"{kind}.{field} AS {kind}_{field}" for kind, field in fields)
    )


def build_scatter_points(months: DataFrame) -> DataFrame:
    """Compute bed supply and occupancy per chart label and profile."""
    by = ["entity_abbr", "cluster_name"]
    return measures.compute_measures(
        months.fillna(NONE_LABEL, by), by, ["beds_per_1k", "occupancy_pct"]
    )


def build_detail_table(months: DataFrame) -> DataFrame:
    """Compute occupancy, average stay, average cost and bed supply per entity name and profile."""
    labelled = months.fillna(NONE_LABEL, ["cluster_name"])
    return measures.compute_measures(
        labelled, ["entity_name", "cluster_name"], DETAIL_MEASURES
    )


def occupancy_order() -> list[Column]:
    return [desc_nulls_last("occupancy_pct"), col("entity_id").cast("bigint")]


def build_ranking_bars(extract: DataFrame) -> DataFrame:
    """Rank entities by occupancy from monthly rows that already have a chart label and profile."""
    by = ["entity_id", "entity_abbr", "cluster_name"]
    return with_position(
        measures.compute_measures(extract, by, ["occupancy_pct"]), occupancy_order()
    )


def rank_by_occupancy(
    months: DataFrame, registry: DataFrame, labels: DataFrame
) -> DataFrame:
    """Rank all entities by occupancy, including their chart label and profile."""
    entity_occupancy = measures.compute_measures(
        months, ["entity_id"], ["occupancy_pct"]
    )
    labelled = with_profile(with_chart_label(entity_occupancy, registry), labels)
    return with_position(materialize(labelled), occupancy_order()).select(
        "entity_id", "position", "entity_abbr", "cluster_name", "occupancy_pct"
    )


def most_occupied_per_state(months: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top entities by occupancy in each state, along with statewide occupancy.

    Spark applies the rank limit within each task before the shuffle, so a large state shuffles
    no more rows than a small one.
    """
    by = ["state_code", "entity_id"]
    totals = materialize(measures.pre_aggregate(months, by, ["occupancy_pct"]))
    state_occupancy = totals.groupBy("state_code").agg(
        measures.combined("occupancy_pct").alias("state_occupancy_pct")
    )
    rank_window = Window.partitionBy("state_code").orderBy(*occupancy_order())
    top_entities = (
        totals.withColumn("occupancy_pct", measures.group_measure("occupancy_pct"))
        .withColumn("position", row_number().over(rank_window))
        .where((col("position") <= top_n) & isnotnull("occupancy_pct"))
    )
    return top_entities.join(state_occupancy, "state_code").select(
        "state_code", "position", "entity_id", "occupancy_pct", "state_occupancy_pct"
    )
