"""Vectors of a table as matrices, real or rounded down to integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Components are stored as floor(SCALE * x).
SCALE = 256
#: Larger components would overflow squared distances of 64 bits.
LARGEST = 2**27


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows in double precision; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), width))
    if len(column):
        out[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def integer_vectors(vectors: DataFrame, column: str, width: int) -> DataFrame:
    """``vectors`` with ``column`` as integers floor(256 * x).

    Only vectors of ``width`` components stay, all of them finite and less than
    524,288 in size.
    """
    def scaled(batches):
        for b in batches:
            v = b.column(column)
            b = b.filter(pa.array(np.equal(v.value_lengths().fill_null(-1).to_numpy(), width)))
            x = b.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(b.num_rows, width)
            with np.errstate(invalid="ignore"):
                fits = (np.abs(x) < LARGEST / SCALE).all(axis=1)
            whole = np.floor(x[fits] * SCALE).astype(np.int32)
            b = b.filter(pa.array(fits))
            yield b.set_column(b.schema.get_field_index(column), column, lists(whole))

    kept = [f"`{c}` {'array<int>' if c == column else t}" for c, t in vectors.dtypes]
    return vectors.mapInArrow(scaled, ", ".join(kept))


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    borders = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(np.ascontiguousarray(rows).ravel()))


def integers(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a column made by ``integer_vectors``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), width)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer matrices."""
    largest = max([int(np.abs(m).max()) for m in (a, b) if m.size], default=0)
    kind = float if 4 * a.shape[1] * largest**2 < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)
