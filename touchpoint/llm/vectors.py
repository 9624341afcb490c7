"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lengths(vectors: DataFrame, column: str) -> list[int]:
    """The numbers of components that occur, of which a table of embeddings has few; vectors compare only within one."""
    found = vectors.where(F.size(column) > 0).select(F.size(column).alias("length")).distinct().collect()
    return sorted(row["length"] for row in found)


def usable(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a comparable vector, and those vectors in double precision.

    Null vectors, vectors of another length or with null or non-finite
    components, and zero vectors are left out.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    values = pc.cast(column.filter(fits).flatten(), pa.float64())
    matrix = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False).reshape(-1, length)
    good = np.isfinite(matrix).all(1) & matrix.any(1)
    mask = fits.to_numpy(zero_copy_only=False).copy()
    mask[mask] = good
    return mask, matrix[good]
