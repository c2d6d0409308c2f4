"""Vector columns made ready for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector of doubles is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def one_per_id(vectors: DataFrame, *first: str) -> DataFrame:
    """One row per vec_id: of rows that share one, the smallest by the columns `first`, then by the others in order."""
    rest = [*first, *[c for c in vectors.columns if c not in ("vec_id", *first)]]
    return vectors.groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("_row")).select("vec_id", "_row.*").select(*vectors.columns)
