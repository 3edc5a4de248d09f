"""Compare name matching with a pure Python reference implementation."""

from collections import Counter, defaultdict

from tests.support.brute_force import name_key
from tests.support.comparison import assert_same_rows, connect_duckdb
from wardlens.queries import quality


def registered_names(data_dir: str) -> dict[int, str | None]:
    registry = connect_duckdb(data_dir).table("entity_registry")
    return dict(registry.select("entity_id, entity_name").fetchall())


def test_counts_entities_sharing_a_name_key(spark, data_dir):
    keys = {
        entity_id: name_key(name)
        for entity_id, name in registered_names(data_dir).items()
    }
    counts = Counter(keys.values())
    expected = [
        (entity_id, key, counts[key] if key else None)
        for entity_id, key in keys.items()
    ]
    assert assert_same_rows(quality.normalize_name_keys(spark, data_dir), expected)


def test_distinguishes_spelling_variants_from_renames(spark, data_dir):
    history_by_entity = defaultdict(list)
    registry_names = registered_names(data_dir)
    panel = connect_duckdb(data_dir).table("monthly_panel")
    rows = panel.select("entity_id, ref_year, ref_month, entity_name")
    for entity_id, *name_record in rows.fetchall():
        history_by_entity[entity_id].append(name_record)
    expected = []
    for entity_id, history in history_by_entity.items():
        names = {name for *_, name in history} | {registry_names.get(entity_id)} - {
            None
        }
        has_multiple_names_in_year = (
            len({name for year, _, name in history if year == 2025}) > 1
        )
        if len(names) > 1:
            keys = set(map(name_key, names))
            expected.append(
                (
                    entity_id,
                    len(names),
                    len(keys),
                    max(history)[2],
                    has_multiple_names_in_year,
                )
            )
    assert assert_same_rows(quality.name_variants(spark, data_dir), expected)
