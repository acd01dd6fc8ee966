"""Hashes that stand for whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(rows: DataFrame, seed: int = 1) -> Column:
    """A 64-bit hash over all columns, the same for rows equal in all of them.
    Spark's hash passes over NULLs, so which columns are NULL is hashed as well."""
    cells = [F.col(f"`{c}`") for c in rows.columns]
    return F.xxhash64(F.lit(seed), *cells, *(c.isNull() for c in cells))


def row_ids(rows: DataFrame) -> dict[str, Column]:
    """128 bits that stand for a row: among 10^9 rows, two different ones share
    them with a chance below 10^-20."""
    return {f"__row_{seed}": row_hash(rows, seed) for seed in (1, 2)}
