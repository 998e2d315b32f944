"""Vectors in whole numbers, so that distances and products are exact and reruns agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 22            # of a scaled component; products of 500 such components are still exact in doubles


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with every component x as floor(256 * x).

    Rows whose embedding is null or empty or holds null or non-finite components are left out.
    Components beyond 16,384 count as 16,384.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    scaled = lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    return (vectors.filter(usable)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(scaled(x)).cast("int")).alias("vector")))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; all must have the same length and none may be null."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.int64)
