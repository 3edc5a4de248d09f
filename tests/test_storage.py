"""Tests for CSV exports, stored tables and intermediate results. The malformed CSV is synthetic."""

import math
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import awkward
from tests.support.builders import read_csv_lines
from tests.support.comparison import normalize_rows
from wardlens.runtime import workspace
from wardlens.runtime.workspace import local_table
from wardlens.schemas import BOOLEAN, DATE, DOUBLE, LONG, MONEY, STRING, struct_of
from wardlens.sinks import locale_csv, snapshots
from wardlens.sinks.locale_csv import write_locale_csv
from wardlens.sinks.snapshots import SnapshotStore, Table
from wardlens.sources.locale_csv import (
    read_validated_csv,
    read_locale_csv,
    read_raw_records,
)

MIXED_TYPES_SCHEMA = struct_of(
    name=STRING, ratio=DOUBLE, paid=MONEY, flag=BOOLEAN, day=DATE, count=LONG
)
NUMBERS = Table("numbers", struct_of(id=LONG), partition_by="id % 2")
TOTAL = Table("total", struct_of(id=LONG))


def test_csv_values_use_brazilian_locale_format(spark, tmp_path):
    rows = [
        ("a;b", 25771240470.43, Decimal("-0.50"), True, date(2025, 2, 1), 1),
        (" c ", 1e-5, None, False, None, 2),
        (None, -0.0, None, None, None, 3),
    ]
    assert (
        write_locale_csv(
            local_table(spark, rows, MIXED_TYPES_SCHEMA), str(tmp_path), ["count"]
        )
        == 3
    )
    assert read_csv_lines(tmp_path) == [
        "name;ratio;paid;flag;day;count",
        '"a;b";25771240470,43;-0,50;True;2025-02-01;1',
        " c ;0,00001;;False;;2",
        ";0,0;;;;3",
    ]


def test_names_and_doubles_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(1)
    doubles = [
        math.ldexp(rng.uniform(-1, 1), rng.randrange(-1070, 1024)) for _ in range(500)
    ]
    rows = [
        (rng.choice(awkward.NAMES) or None, x, *[None] * 3, n)
        for n, x in enumerate(doubles)
    ]
    write_locale_csv(local_table(spark, rows, MIXED_TYPES_SCHEMA), str(tmp_path))
    assert normalize_rows(
        read_locale_csv(spark, str(tmp_path), MIXED_TYPES_SCHEMA)
    ) == normalize_rows(rows)


def test_wide_table_uses_same_double_format(spark, tmp_path):
    schema = struct_of(**{f"figure_{n}": DOUBLE for n in range(12)})
    write_locale_csv(
        local_table(spark, [(1e7, -2.5e-4, None, 3.0) * 3], schema), str(tmp_path)
    )
    assert (
        read_csv_lines(tmp_path)[1].split(";")
        == ["10000000,0", "-0,00025", "", "3,0"] * 3
    )


def test_cells_with_type_mismatches_are_nulled_and_recorded(spark, tmp_path):
    cells = ["x", "NaN", "1,234", "true", "2025-02-30", "1,5"]
    (tmp_path / "a.csv").write_text(
        f"{';'.join(MIXED_TYPES_SCHEMA.names)}\r\n{';'.join(cells)}\r\n"
    )
    row = read_validated_csv(spark, str(tmp_path), MIXED_TYPES_SCHEMA).first()
    assert row[:-1] == ("x", *[None] * 5)
    assert row.misfits == list(zip(MIXED_TYPES_SCHEMA.names, cells))[1:]


def test_multi_file_export_is_sorted_and_overwrites_previous_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(locale_csv, "RECORDS_PER_FILE", 7)
    for row_count in (200, 100):
        write_locale_csv(
            spark.range(row_count).repartition(3), str(tmp_path), [desc("id")]
        )
    expected = ["id", *map(str, range(99, -1, -1))]
    assert (
        len(list(tmp_path.glob("*.csv"))) > 10 and read_csv_lines(tmp_path) == expected
    )
    assert sorted(read_raw_records(spark, str(tmp_path)).collect()) == list(
        enumerate(expected, 1)
    )


def test_empty_export_includes_header(spark, tmp_path):
    assert write_locale_csv(spark.range(9).where("id < 0"), str(tmp_path), ["id"]) == 0
    assert read_csv_lines(tmp_path) == ["id"]


def test_only_small_summaries_are_broadcast(spark):
    small_df, large_df = (
        spark.range(workspace.SMALL_TABLE_ROWS + extra) for extra in (0, 1)
    )
    assert workspace.materialize_summary(small_df).isLocal()
    lookup_df = workspace.prepare_lookup(large_df)
    assert lookup_df.inputFiles() and lookup_df.count() == large_df.count()


def test_intermediate_tables_stay_in_checkpoint_dir_until_released(spark):
    with workspace.materialized(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def store(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with store.update() as txn:
        txn.replace(NUMBERS, spark.range(4))
    return store


def read_stored_values(store, table=NUMBERS):
    return [value for (value,) in normalize_rows(store.read(table))]


def test_update_rewrites_only_affected_partitions(spark, store):
    even_files = store.read(NUMBERS, ["0"]).inputFiles()
    with store.update() as txn:
        txn.replace(NUMBERS, spark.range(0), ["1"])
        txn.append(NUMBERS, spark.range(7, 8))
    assert read_stored_values(store) == [0, 2, 7]
    assert store.read(NUMBERS, ["0"]).inputFiles() == even_files


def test_interrupted_update_leaves_tables_unchanged(spark, store):
    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace(TOTAL, txn.replace(NUMBERS, spark.range(1)))
        raise InterruptedError
    assert (read_stored_values(store), read_stored_values(store, TOTAL)) == (
        [0, 1, 2, 3],
        [],
    )
    assert [Path(folder).name[0] for folder in store.unused_folders()] == ["2"]


def test_upserts_are_compacted_and_store_expires_only_its_own_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 3)
    keyed_table = Table("keyed", struct_of(id=LONG, run=LONG), key=("id",))
    writer = SnapshotStore(spark, store.root)
    for run_no in range(7):
        with writer.update() as txn:
            updates_df = spark.range(run_no, run_no + 2).withColumn("run", lit(run_no))
            txn.upsert(keyed_table, updates_df, updates_df)
            txn.replace(NUMBERS, updates_df)
        writer.expire(versions_kept=1)
        assert len(list(Path(store.root, keyed_table.name).iterdir())) <= 3
    assert normalize_rows(store.read(keyed_table)) == [(n, min(n, 6)) for n in range(8)]
    assert [Path(folder).name[0] for folder in store.unused_folders()] == ["1"]


def test_replace_rejects_rows_outside_target_partitions(spark, store):
    with pytest.raises(ValueError, match="not replaced"), store.update() as txn:
        txn.replace(NUMBERS, spark.range(2), ["1"])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.update(), store.update() as inner_txn:
        inner_txn.replace(NUMBERS, spark.range(1))
    assert read_stored_values(store) == [0]
