"""Vectorised views of Arrow text columns, and the small table helpers the corpus operators share.

A text column arrives in a Python worker as one block of UTF-8 bytes with
offsets.  The helpers here hash all words of many documents with a few numpy
passes over that block instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.session import work_dir, write_table
from greenledger.sources.storage import remove_own

#: Texts are worked on in ranges of this size, since the helpers take up to 60 bytes of memory for each byte.
SLICE_BYTES = 1 << 18
SPACES = b" \t\n\x0b\x0c\r"

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


_staged: list[tuple[str, str]] = []


def remove_staged(spark: SparkSession, *names: str) -> None:
    """Remove the copies that :func:`stage` has written so far in this process, or only those under ``names``.

    For callers that have written the results built on them.
    """
    for copy in [c for c in _staged if not names or c[0] in names]:
        _staged.remove(copy)
        remove_own(spark, copy[1])


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written copy cuts the lineage and survives lost executors.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    _staged.append((name, path))
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def row_keys(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_id`` and ``_row``: together they name a row by id and content, and are never null.

    Repeated rows with the same id and text share their keys.
    """
    return df.withColumns(
        {
            "_id": F.coalesce(F.col(id_col).cast("long"), F.lit(0)),
            "_row": F.coalesce(F.xxhash64(F.col(id_col).isNull(), F.col(text_col)), F.lit(0)),
        }
    )


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and n+1 offsets of a string column; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``limit`` bytes; a longer document is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash multiplier and of its inverse modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        _powers = np.full(size, _MULTIPLIER, _U)
        _inverses = np.full(size, inverse, _U)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers[:n], _inverses[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``; differences of it hash any substring."""
    scale, _ = powers(len(data))
    out = np.zeros(len(data) + 1, _U)
    np.cumsum((data.astype(_U) + _U(1)) * scale, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end)."""
    _, inverse = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, ...]:
    """Start, end and document index of every word: a longest run of bytes outside ``gap`` in one document."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gap[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[offsets] = True
    stop = np.flatnonzero(stops)
    end = stop[np.searchsorted(stop, start, "right")] if len(start) else start
    doc = np.searchsorted(offsets, start, "right") - 1
    return start, end, doc


def windows(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows inside one document, and the index of each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _U(_MULTIPLIER)
        out += hashes[k : k + n]
    first = np.flatnonzero(doc[:n] == doc[size - 1 :])
    return mix(out[first]), first
