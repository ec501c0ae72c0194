"""Vectors packed into blocks, so that a task compares whole matrices.

A block is one row that holds many vectors with their keys, each column as the bytes of an array. Blocks
have a bounded number of rows, so neither a hot group nor a large table makes one task larger.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Arrays = dict[str, np.ndarray]


def finite(vector: Column) -> Column:
    """True for a vector that has components, none of them null, NaN or infinite."""
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & inside, F.lit(False))


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; a list shorter than `width` is filled up with zeros."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(lists.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    full = np.zeros((len(sizes), width), values.dtype)
    full[np.arange(width) < sizes[:, None]] = values
    return full


def pack(rows: DataFrame, size: int, widths: Mapping[str, int], shape: Callable[[Arrays], dict[str, object]],
         fields: str) -> DataFrame:
    """Pack the rows of each partition, in their order, into blocks of at most `size` rows.

    `widths` names the columns of lists and their lengths. `shape` turns the columns of a block into the
    fields that it stores; arrays are stored as bytes. Each block also gets a `block` number.
    """
    names = rows.columns

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Arrays] = []
        for batch in itertools.chain(batches, [None]):  # None: the partition has ended
            if batch is not None:
                waiting.append({name: matrix(batch[name], widths[name]) if name in widths
                                else batch[name].to_numpy(zero_copy_only=False) for name in names})
            count = sum(len(part[names[0]]) for part in waiting)
            if count < (size if batch is not None else 1):
                continue
            whole = {name: np.concatenate([part[name] for part in waiting]) for name in names}
            full = count if batch is None else count - count % size
            for first in range(0, full, size):
                stored = shape({name: array[first:min(first + size, full)] for name, array in whole.items()})
                yield pa.RecordBatch.from_pylist([{name: value.tobytes() if isinstance(value, np.ndarray) else value
                                                   for name, value in stored.items()}])
            waiting = [{name: array[full:] for name, array in whole.items()}]

    return rows.mapInArrow(blocks, fields).withColumn("block", F.monotonically_increasing_id())


def pairs(left: DataFrame, right: DataFrame, rows: int, columns: int) -> DataFrame:
    """Each block of `left` beside each block of `right`, whose columns are named `other_...`.

    Blocks are few rows that stand for many. They are dealt over a grid of `rows` x `columns` cells, so
    that the pairs spread over all tasks whichever side is larger.
    """
    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(count)).cast("int")

    left = left.withColumn("_row", own(rows)).withColumn("_column", numbers(columns))
    right = right.withColumn("_column", own(columns)).withColumn("_row", numbers(rows))
    renamed = {name: f"other_{name}" for name in right.columns if name not in ("_row", "_column")}
    return left.join(right.withColumnsRenamed(renamed), ["_row", "_column"]).drop("_row", "_column")
