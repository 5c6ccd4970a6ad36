"""Embedding vectors as whole numbers, so that sums over any number of rows are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """False for a null vector and one with a null, NaN or infinite entry."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd, F.lit(False))


def whole_vectors(vectors: DataFrame, scale: int, origin: int = 0, vector: str = "embedding") -> DataFrame:
    """(vec_id, x): complete vectors with every entry c as the integer floor(scale * c) + origin."""
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(origin).cast("long"))
    return vectors.where(is_complete(F.col(vector))).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
