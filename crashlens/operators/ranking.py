"""Top-k, ranked slices and per-group leaders.

Each ranking orders by a measure descending and breaks ties on the label
(smallest first, NULL last).  ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows and only
those are merged, so no full sort or shuffle of the input happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.ordering import by_measure_then_label


def top_k(df: DataFrame, measure: str, label: str | list[str], k: int) -> DataFrame:
    """The k rows with the largest ``measure``; ties to the smaller label."""
    labels = [label] if isinstance(label, str) else list(label)
    return df.orderBy(*by_measure_then_label(measure, *labels)).limit(k)


def arg_max(df: DataFrame, label: str, measure: str) -> DataFrame:
    """A one-row frame holding the label of the largest measure (no row when
    ``df`` is empty)."""
    return top_k(df, measure, label, 1).select(label)


def rank_slice(df: DataFrame, measure: str, label: str, first: int, last: int,
               position: str | None = None) -> DataFrame:
    """Rows at positions ``first``..``last`` (1-based) of the ranking; tied
    rows take separate positions.  Only ``last`` rows ever leave the
    partitions, so the cost does not depend on the number of groups."""
    top = top_k(df, measure, label, last)
    w = Window.orderBy(*by_measure_then_label(measure, label))
    ranked = top.withColumn("__pos", F.row_number().over(w))
    out = ranked.where(F.col("__pos") >= first)
    if position:
        return out.withColumnRenamed("__pos", position)
    return out.drop("__pos")


def numbered(df: DataFrame, measure: str, label: str, position: str = "position") -> DataFrame:
    """Number every row 1, 2, ... by the ranking.

    A global ``row_number`` needs one ordered pass; this is applied only to
    aggregated frames (one row per make or state), never to raw records.
    """
    w = Window.orderBy(*by_measure_then_label(measure, label))
    return df.withColumn(position, F.row_number().over(w))


def top_per_group(df: DataFrame, group: str | list[str], measure: str, label: str) -> DataFrame:
    """The single leading row of each group; ties to the smaller label.

    Spark plans the ``row_number() == 1`` filter as a ``WindowGroupLimit``
    below the shuffle, so each partition forwards one row per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*by_measure_then_label(measure, label))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_values(df: DataFrame, column: str, n: int, keep_null: bool = True) -> DataFrame:
    """The ``n`` most frequent values of ``column`` (one column, ``n`` rows at
    most); NULL may take a place unless ``keep_null`` is False."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return top_k(counts, "__n", column, n).select(column)


def keep_top_values(df: DataFrame, column: str, n: int, keep_null: bool = True,
                    ranked_by: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``n`` most frequent values
    (of ``ranked_by`` when given, else of ``df``).  The value list has at most
    ``n`` rows, so broadcasting it is safe at any input size; a NULL value in
    the list matches nothing."""
    values = top_values(ranked_by if ranked_by is not None else df, column, n, keep_null)
    return df.join(F.broadcast(values), on=column, how="left_semi").select(*df.columns)
