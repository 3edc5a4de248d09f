"""Match entity names across spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    max_by,
    size,
)

from wardlens.functions import periods
from wardlens.functions.text import name_key
from wardlens.runtime.workspace import prepare_lookup, materialize
from wardlens.vocabulary import CLOSED_YEAR, ENTITY_COLUMNS


def count_shared_name_keys(registry: DataFrame) -> DataFrame:
    """Return each entity's name key and the number of entities that share it.

    The count is null for a null or empty key. Only shared keys are joined back, which avoids a
    skewed window partition for very common names.
    """
    key_expr = name_key(col("entity_name")).alias("name_key")
    entity_keys = materialize(registry.select("entity_id", key_expr))
    shared_keys = (
        entity_keys.where("name_key <> ''")
        .groupBy("name_key")
        .count()
        .where("count > 1")
    )
    return entity_keys.join(prepare_lookup(shared_keys), "name_key", "left").selectExpr(
        "entity_id",
        "name_key",
        "if(name_key <> '', coalesce(count, 1), NULL) AS entities_with_key",
    )


def find_spelling_variants(
    panel: DataFrame, registry: DataFrame, year: int = CLOSED_YEAR
) -> DataFrame:
    """Find entities with multiple spellings. A single name key means only formatting differs."""
    spellings = panel.groupBy(*ENTITY_COLUMNS).agg(
        F.max(periods.month_index()).alias("last_used"),
        bool_or(col("ref_year") == year).alias("in_closed_year"),
    )
    # An entity has one name per month, so this list is bounded by the number of months.
    names_by_entity = spellings.groupBy("entity_id").agg(
        collect_list("entity_name").alias("names"),
        max_by("entity_name", "last_used").alias("latest_name"),
        (count_if("in_closed_year") > 1).alias("splits_closed_year"),
    )
    variants = (
        names_by_entity.join(registry.select(*ENTITY_COLUMNS), "entity_id", "left")
        .withColumn(
            "names", expr("array_union(names, array_compact(array(entity_name)))")
        )
        .where(size("names") > 1)
        .withColumn("name", explode("names"))
        .withColumn("key", name_key(col("name")))
    )
    return (
        variants.groupBy("entity_id", "latest_name", "splits_closed_year")
        .agg(count("*").alias("spellings"), count_distinct("key").alias("name_keys"))
        .select(
            "entity_id", "spellings", "name_keys", "latest_name", "splits_closed_year"
        )
    )
