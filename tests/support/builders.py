"""Builders for small test inputs. All names, values and report texts are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.sources.tables import TABLE_SCHEMAS, table_path
from wardlens.vocabulary import PROFILE_METRICS

TITLES = {
    "admissions": ("Morbidade Hospitalar - amostra", "AIH aprovadas por área"),
    "stays": ("Morbidade Hospitalar - amostra", "Internações por área"),
    "bed_days": ("Morbidade Hospitalar - amostra", "Dias permanência por área"),
    "published_avg_stay": (
        "Morbidade Hospitalar - amostra",
        "Média permanência por área",
    ),
    "amount": ("Morbidade Hospitalar - amostra", "Valor total por área"),
    "deaths": ("MORBIDADE HOSPITALAR - AMOSTRA", "\tÓBITOS POR ÁREA "),
    "ward_public": ("Leitos de enfermaria", "Quantidade SUS por área"),
    "ward_all": ("Leitos de enfermaria", "Quantidade existente por área"),
    "icu_public": ("Leitos Complementares", "Quantidade SUS por área"),
    "icu_all": ("Complementares: leitos", "Quantidade existente por área"),
    "population": ('"População residente - amostra"', '"Variável"'),
}


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create an input table DataFrame from dictionaries. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, ()),
        )
    return str(data_dir)


def write_parquet(path: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_files(root_dir: Path, file_rows: Iterable[Mapping]) -> str:
    """Write ``report_files`` rows to disk as a directory tree."""
    for row in file_rows:
        path = root_dir / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"] or b"")
    return str(root_dir)


def read_csv_lines(export_dir: Path) -> list[str]:
    """Read the lines of a CSV export in filename order, keeping only the first header."""
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(export_dir.glob("*.csv"))
    ]
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]


def panel_row(number: int, entity_id: int = 1, ref_year: int = 2025, **columns) -> dict:
    """Build a ``monthly_panel`` row for month ``number``."""
    key = {"entity_id": entity_id, "ref_year": ref_year, "ref_month": number}
    return key | {"entity_name": f"Area {entity_id}", "state_code": 31} | columns


def monthly_series(
    admissions: Sequence[float | None], entity_id: int = 1, **columns
) -> list[dict]:
    """Build consecutive monthly panel rows for one entity, starting in January."""
    return [
        panel_row(month, entity_id, admissions=value, **columns)
        for month, value in enumerate(admissions, 1)
    ]


def release_row(
    release_id: int, value: float | None, day: int = 1, number: int = 1, **columns
) -> dict:
    """Build an admissions release for month ``number``, published on ``day`` of March 2026."""
    published_at = datetime(2026, 3, day)
    release_fields = {
        "release_id": release_id,
        "metric": "admissions",
        "metric_value": None if value is None else Decimal(str(value)),
        "published_at": published_at,
        "received_at": published_at,
    }
    return panel_row(number) | release_fields | columns


def sheet_row(entity_id: int, values: Sequence[float | str | None]) -> dict:
    """Build an ``annual_sheet`` row, filling metrics in order. Numbers use decimal commas."""
    cells = [
        (
            value
            if value is None or isinstance(value, str)
            else f"{value:.12f}".replace(".", ",")
        )
        for value in values
    ]
    return {"entity_id": entity_id, "entity_name": f"Area {entity_id}"} | dict(
        zip(PROFILE_METRICS, cells)
    )


def raw_file_row(path: str, content: bytes | None, day: int = 1) -> dict:
    """Build a ``report_files`` row for a file modified ``day`` days after 2026-07-31."""
    modified_at = datetime.fromordinal(datetime(2026, 7, 31).toordinal() + day)
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def report_file_row(
    path: str,
    metric: str,
    *lines: str,
    encoding: str = "latin-1",
    ending: str = "\n",
    day: int = 1,
) -> dict:
    """Build a ``report_files`` row for a metric report. ``lines`` starts with the CSV header."""
    text = ending.join([*TITLES[metric], "Período: amostra", *lines]) + ending
    return raw_file_row(path, text.encode(encoding), day)


def full_report_batch(
    batch: str, entities: Mapping[str, int], day: int = 1
) -> list[dict]:
    """Build all eleven reports for Q1 2025. ``entities`` maps labels to sizes."""
    header = '"Área";"2025/Jan";"2025/Fev";"2025/Mar"'
    file_rows = []
    for index, metric in enumerate(TITLES, 1):
        lines = [header]
        for label, size in entities.items():
            value = size * index + size**2 % (index + 6)
            lines.append(f'"{label}";{value};{value + 1};{value + 2}')
        if metric == "population":
            lines = ['"Cód.";"Área";"2025"']
            lines += [
                f'"{label.split()[0]}";"x";"{size}.000"'
                for label, size in entities.items()
            ]
        file_rows.append(
            report_file_row(f"{batch}/{index:02d}.csv", metric, *lines, day=day)
        )
    return file_rows


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
