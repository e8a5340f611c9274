"""Embedding columns: which vectors can be compared, and vectors of a batch as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_comparable(vector: str) -> Column:
    """Whether a vector has only finite numbers and one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def dimensions(vectors: DataFrame, vector: str) -> int:
    """The length of the longest vector.  Shorter ones are compared as if they ended in zeros."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 1


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of a column as rows of double precision, with zeros after the shorter ones."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def sample_matrix(vectors: DataFrame, key: str, vector: str, rows: int, width: int) -> np.ndarray:
    """A fixed sample of at most ``rows`` vectors, chosen by a hash of their key."""
    return matrix(vectors.orderBy(F.xxhash64(key), key).limit(rows).select(vector).toArrow()[vector], width)
