"""Pivot long-format report values into one row per entity and month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, split

from wardlens import schemas
from wardlens.functions import periods
from wardlens.operators.completeness import flag_against_median, compute_entity_medians
from wardlens.operators.fact import derive_fact
from wardlens.operators.population import attach_population
from wardlens.operators.reports.parsing import (
    DISTRICT_LAYOUT,
    ReportLayout,
    monthly_values,
    population_values,
)
from wardlens.runtime.parallel import run_concurrently
from wardlens.runtime.workspace import materialize
from wardlens.vocabulary import (
    ENTITY_COLUMNS,
    METRICS,
    MONTH_COLUMNS,
    POPULATION,
    SUSPECT_THRESHOLD,
)


def pivot_monthly_values(values: DataFrame) -> DataFrame:
    """Pivot long-format values to one column per metric in a single aggregation.

    Duplicates resolve to one value if their min and max are equal. Otherwise the value is null
    and its metric is listed in ``conflicts``. Each spelling of an entity name gets its own rows.
    ``loaded`` counts each metric's input values, including nulls and duplicates.
    """
    metric_ranges = values.groupBy(*ENTITY_COLUMNS, *MONTH_COLUMNS).agg(
        *(
            expr(
                f"{agg_name}(if(metric = '{metric}', metric_value, NULL)) AS {agg_name}_{metric}"
            )
            for metric in METRICS
            for agg_name in ("min", "max")
        ),
        array(*(expr(f"count_if(metric = '{metric}')") for metric in METRICS)).alias(
            "loaded"
        ),
    )
    metric_exprs = (
        f"try_cast(if(min_{field.name} = max_{field.name}, min_{field.name}, NULL)"
        f" AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schemas.METRIC_COLUMNS
    )
    conflicts_sql = ", ".join(
        f"if(min_{name} < max_{name}, '{name}', NULL)" for name in METRICS
    )
    return metric_ranges.selectExpr(
        *ENTITY_COLUMNS,
        *MONTH_COLUMNS,
        *metric_exprs,
        "loaded",
        f"nullif(concat_ws(',', {conflicts_sql}), '') AS conflicts",
    )


def reconcile_population(values: DataFrame) -> DataFrame:
    """Return one row per entity and year, with a null population where the reports conflict."""
    return values.groupBy("entity_id", "ref_year").agg(
        expr(
            "if(min(population) = max(population), min(population), NULL) AS population"
        ),
        count("*").alias("loaded"),
    )


@dataclass(frozen=True)
class SettledReports:
    """Reconciled report values, parsed once and materialized for downstream reuse."""

    months: DataFrame
    population: DataFrame

    @classmethod
    def parse(
        cls, reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
    ) -> "SettledReports":
        tables = run_concurrently(
            reports.sparkSession,
            months=lambda: materialize(
                pivot_monthly_values(monthly_values(reports, layout))
            ),
            population=lambda: materialize(
                reconcile_population(population_values(reports, layout))
            ),
        )
        return cls(**tables)

    def panel(self) -> DataFrame:
        """Return the metrics per entity and month, with the latest population and days in month."""
        with_periods = self.months.withColumns(
            {"period": periods.period(), "days_in_month": periods.days_in_month()}
        )
        return attach_population(with_periods, self.population).select(
            *schemas.REPORT_PANEL.names
        )

    def fact(self, threshold: float = SUSPECT_THRESHOLD) -> DataFrame:
        """Build the monthly fact table from the panel.

        The number of name spellings per entity ID is unbounded here, so the medians are
        aggregated and joined back instead of being computed over a window.
        """
        medians = materialize(compute_entity_medians(self.months))
        months = self.panel().join(medians, "entity_id", "left")
        return derive_fact(flag_against_median(months, threshold))

    def loaded_rows(self) -> dict[str, int]:
        """Return the number of values loaded for each metric."""
        sum_exprs = (
            F.sum(col("loaded")[index]).alias(metric)
            for index, metric in enumerate(METRICS)
        )
        population_counts = self.population.selectExpr(f"loaded AS {POPULATION}")
        load_counts = self.months.select("loaded").unionByName(
            population_counts, allowMissingColumns=True
        )
        return (
            load_counts.agg(*sum_exprs, F.sum(POPULATION).alias(POPULATION))
            .fillna(0)
            .first()
            .asDict()
        )

    def conflicts(self) -> DataFrame:
        """Return the keys of values nulled by a conflict. For population, ``period`` is a year."""
        monthly_conflicts = self.months.where("conflicts IS NOT NULL").select(
            *ENTITY_COLUMNS,
            periods.period().alias("period"),
            explode(split("conflicts", ",")).alias("metric"),
        )
        population_conflicts = self.population.where("population IS NULL").selectExpr(
            "entity_id", "string(ref_year) AS period", f"'{POPULATION}' AS metric"
        )
        return monthly_conflicts.unionByName(
            population_conflicts, allowMissingColumns=True
        )
