"""Embedding vectors that can be compared: those without gaps or length zero."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is not null, not all zero, and has only finite components."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def stacked(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])
