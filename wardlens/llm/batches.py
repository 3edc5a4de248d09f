"""Running numpy code over Arrow batches of texts, a bounded amount at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

CHUNK_BYTES = 1 << 20

T = TypeVar("T")


class WorkerValue(Generic[T]):
    """An object that each Python worker builds once and keeps from task to task."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._shipped = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(build)}
        )

    def get(self) -> T:
        slot = self._shipped.value
        if "value" not in slot:
            slot["value"] = cloudpickle.loads(slot["recipe"])()
        return slot["value"]


def utf8(text: Column | str) -> Column:
    """A text's bytes; none for a null."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def apply_text_udf(
    compute: Callable[..., pa.Array],
    returns: str,
    *texts: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column that ``compute`` makes from binary arrays of about ``chunk_bytes`` each."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_bounds(columns, chunk_bytes)
        results = [compute(*(column[a:b] for column in columns)) for a, b in chunks]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results, memory_pool=pa.system_memory_pool())

    apply.__name__ = compute.__name__
    return arrow_udf(apply, returns)(*map(utf8, texts))


def chunk_bounds(
    texts: Iterable[pa.Array], chunk_bytes: int
) -> Iterator[tuple[int, int]]:
    """Ranges of rows in which some columns of texts together hold about ``chunk_bytes``."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    return size_bounds(sizes, chunk_bytes)


def size_bounds(sizes: np.ndarray, total: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to about ``total``."""
    return pairwise([*run_starts(sizes_to_offsets(sizes)[:-1] // total), len(sizes)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by ``key`` into chunks of about a size that split no key's rows."""
    held, held_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = run_starts(keys)[int(keys[0] == last_key) :]
        row_bytes = batch.nbytes / len(keys)
        taken = 0
        last_key = keys[-1]
        while (
            at := cuts.searchsorted(taken + (chunk_bytes - held_bytes) / row_bytes)
        ) < len(cuts):
            yield pa.concat_batches([*held, batch[taken : cuts[at]]])
            held, held_bytes, taken = [], 0, cuts[at]
        held.append(batch[taken:])
        held_bytes += (len(keys) - taken) * row_bytes
    if held:
        yield pa.concat_batches(held)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    owners: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.Array:
    """``count`` lists, given each value's list number in ascending order."""
    return pa.ListArray.from_arrays(owners.searchsorted(np.arange(count + 1)), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every one at which a column's value changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its place within the group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
