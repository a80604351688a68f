"""Vectors as exact integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int, offset: int = 0, *keep: str) -> DataFrame:
    """(`keep`..., x): column `embedding` as whole numbers floor(scale * component) + offset.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    return vectors.filter(F.col("embedding").isNotNull() & finite).select(*keep, scaled.alias("x"))


def common_length(rows: DataFrame) -> int:
    """The length that all vectors in column `x` have; 0 without rows, an error if they differ."""
    least, most = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if least != most:
        raise ValueError(f"vectors must have one length, not {least} to {most}")
    return most or 0
