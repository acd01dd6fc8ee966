"""Joins against a table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], parts: int = 1000) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per key.

    A key that holds more than one in ``parts`` of all rows would make a task
    of its own size.  There are fewer than ``parts`` such keys, so their part
    of ``table`` is broadcast and their rows stay where they are, as do rows
    without a key, which match nothing.  Only the other rows are shuffled.
    """
    added = [c for c in table.columns if c not in keys]
    whole = F.lit(True)
    for k in keys:
        whole = whole & F.col(k).isNotNull()
    counts = rows.where(whole).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    frequent = counts.where(F.col("__n") * parts > total).select(*keys, F.lit(True).alias("__frequent"))
    found = table.join(F.broadcast(frequent.drop("__frequent")), on=keys, how="left_semi")
    marked = rows.join(F.broadcast(frequent), on=keys, how="left")
    stay = F.col("__frequent").isNotNull() | ~whole
    in_place = marked.where(stay).join(F.broadcast(found), on=keys, how="left")
    shuffled = marked.where(~stay).join(table, on=keys, how="left")
    return in_place.unionByName(shuffled).select(*rows.columns, *added)
