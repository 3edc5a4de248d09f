"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ré",
    "tu",
    "sen",
    "or",
    "ña",
    "the",
    "ber",
    "vi",
    "qua",
    "ü",
    "ing",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "weight",
    "high",
    "_high",
    "_rank",
    "_share",
    "_record",
    "row",
    "count",
    "data",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and long texts, duplicate rows and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text(1, 90)),
        (None, None),
        (4, generate_text(2, 90)),
        (4, generate_text(2, 90)),
        (4, generate_text(3, 90)),
        (-(2**63), "Ünï 漢字かな 🙂\x00 x"),
        (2**63 - 1, generate_text(4, 30_000)),
        (5, "z" * 5_000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMNS if add_conflicting_columns
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def collect_and_check_extra_columns(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts and assert that the extra columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def sorted_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)


def load_sample_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def to_binary_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())
