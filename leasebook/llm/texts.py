"""Helpers shared by the text operators: Arrow-batched Python over rows, and hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SPACES = b" \t\n\x0b\x0c\r"


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns every operator reads; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterator[tuple]]],
             schema: str, rows_per_batch: int = 20_000) -> DataFrame:
    """Turn each row into any number of rows.

    ``make`` runs once per task and returns the function applied to each row's values, so
    models are built once and task-wide counters are possible. Output leaves in batches of
    ``rows_per_batch``, which bounds a task's memory.
    """
    struct: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(struct)

    def run(batches):
        each, out = make(), []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out.extend(each(*row))
                if len(out) >= rows_per_batch:
                    yield _batch(out, arrow)
                    out = []
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(run, struct)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, the same with A-Z in lower case, and which are blank."""
    random = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    blank = np.zeros(256, bool)
    blank[list(SPACES)] = True
    return random, random[lower], blank


_EXACT, _VALUE, _BLANK = _tables()
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(1 << (n - 1).bit_length(), _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of a common 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    return words_at(text)[0]


def words_at(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end of each word of a text, in order.

    Words are runs of bytes other than ASCII blanks, compared with A-Z in lower case. The
    hash is polynomial, so all words of a text take a few whole-array steps.
    """
    data = np.frombuffer(text, np.uint8)
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(word))
    if not len(edges):
        return np.zeros(0, np.uint64), edges, edges
    starts, ends = edges[::2], edges[1::2]
    return range_hashes(_VALUE[data])(starts, ends), starts, ends


def range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hash of any ranges of ``values``, equal for equal content."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(n + 1)[n:0:-1], out=sums[1:])
    # Each range's sum carries a power that depends on its place; bring all to the same one.
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * _inverse_powers(n + 1)[n - ends + 1])


def byte_values(data: np.ndarray) -> np.ndarray:
    """Random values of bytes as they are, for ``range_hashes``."""
    return _EXACT[data]


_INVERSE = pow(_BASE, -1, 2**64)
_INVERSES = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _INVERSES
    if len(_INVERSES) < n:
        steps = np.full(1 << (n - 1).bit_length(), _INVERSE, np.uint64)
        steps[0] = 1
        _INVERSES = np.multiply.accumulate(steps)
    return _INVERSES[:n]
