"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

# Bytes of text that one block of documents holds; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Regroup Arrow batches so that each block holds at most ``max_bytes`` of ``column``.

    Every block has at least one row, and no row is split, so memory is bounded by the
    block size or the longest single text.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > max_bytes:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, size, start = [], 0, i
            size += n
        if start < len(lengths):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def raw(table: pa.Table | pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is an empty one."""
    values = pc.fill_null(table.column(column), "")
    return pc.cast(values, pa.binary()).to_pylist()


def strings(table: pa.Table | pa.RecordBatch, column: str) -> list[str]:
    """Each text; a null text is an empty one."""
    return pc.fill_null(table.column(column), "").to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def map_rows(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Apply a function that keeps all columns; it must find them by position.

    Columns may have any names, also names with dots, which ``mapInArrow`` alone rejects.
    """
    plain = StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(rows.schema)])
    return rows.toDF(*plain.names).mapInArrow(function, plain).toDF(*rows.columns)


def number_id(rows: DataFrame, id_col: str) -> Column:
    """The id as a number; ids of other types are hashed."""
    is_number = isinstance(rows.schema[id_col].dataType, NumericType)
    return F.col(id_col).cast("long") if is_number else F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))


def id_field(rows: DataFrame, id_col: str) -> str:
    """The field ``id`` of an operator's result, of the same type as the rows' own id."""
    return f"id {rows.schema[id_col].dataType.simpleString()}"
