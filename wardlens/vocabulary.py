"""Column names, labels and defaults shared by all jobs."""

CLOSED_YEAR = 2025
"""The latest year whose figures are no longer being revised."""

SUSPECT_THRESHOLD = 0.60
"""Months with admissions below this fraction of the entity's median are flagged as likely incomplete."""

HIGH_OCCUPANCY_THRESHOLD_PCT = 60
"""An entity's occupancy is considered high when it is strictly above this percentage."""

METRICS = (
    "admissions",
    "stays",
    "bed_days",
    "published_avg_stay",
    "amount",
    "deaths",
    "ward_public",
    "ward_all",
    "icu_public",
    "icu_all",
)
POPULATION = "population"
OPTIONAL_METRICS = ("stays", "published_avg_stay")
"""Pass-through metrics that are not used to compute any indicator."""

ENTITY_COLUMNS = ("entity_id", "entity_name")
MONTH_COLUMNS = ("ref_year", "ref_month")
ENTITY_MONTH_KEY = ("entity_id", *MONTH_COLUMNS)

FEATURE_COLUMNS = ("admissions_per_bed", "avg_stay", "beds_per_1k", "icu_share_pct")
"""Features used to cluster entities. Occupancy is excluded because it is redundant with them."""

PROFILE_METRICS = (*FEATURE_COLUMNS, "occupancy_pct", "avg_cost")

# The published names of the three pressure profiles.
HIGH_PRESSURE = "Alta pressão"
LOW_TURNOVER = "Baixa rotatividade"
SPARE_CAPACITY = "Rede folgada"

# Sentinels for subtotal rows and unknown values in key columns.
ALL_LABEL = "(all)"
NONE_LABEL = "(none)"
ALL_CODE = 0
