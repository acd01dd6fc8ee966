"""Mixing of sources to target shares of a corpus.

Every source has a weight; together the sources share as many words as the
corpus has.  No source is repeated more than ``most_epochs`` times: what it
can't fill is shared out among the others.  Within a source, documents are
put in a random order fixed by a hash of their id, and the running sum of
their sizes is cut where the budget is reached.

The order is dealt into slices of the hash range, in proportion to a source's
rows, so the running sum of a source that holds most of the corpus is made by
many tasks: sums per slice first, then within each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the whole corpus; also what bounds the table of their sums, besides the number of sources.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    weights: tuple[float, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """The documents with ``source_size``, ``target`` (of their source) and
    ``taken``: how many words the mix takes of each, repeats counted.

    Sources get the weights in order of code points, over and over; null is a
    source too, the last.  The last document that a source's budget reaches is
    taken in part, so a source's words sum to its target, rounded.  Documents
    without words take nothing.  Rows that share id and size are
    interchangeable.  Other columns are carried along, but for those with the
    names of results, which are replaced.
    """
    documents = documents.drop("source_size", "target", "taken")
    targets = staged(_targets(documents, source_column, size_column, weights, most_epochs), "mixing")
    share = F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_column}`"), F.lit(seed)), 11) / F.lit(2.0**53)
    keyed = documents.join(targets, F.col(f"`{source_column}`").eqNullSafe(F.col("_source"))).withColumns(
        {"_share": share, "_slice": F.floor(share * F.col("_slices"))}
    )
    sums = keyed.groupBy("_number", "_slice").agg(F.sum(f"`{size_column}`").alias("_sum"))
    before = Window.partitionBy("_number").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = staged(sums.select("_number", "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")), "mixing")

    within = Window.partitionBy("_number", "_slice").orderBy("_share", f"`{id_column}`", f"`{size_column}`")
    size = F.col(f"`{size_column}`")
    ahead = F.col("_offset") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - size
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    taken = epochs * size + F.greatest(F.lit(0), F.least(size, rest - ahead))
    mixed = keyed.join(sums, ["_number", "_slice"]).withColumn("taken", taken.cast("long"))
    return mixed.select(*(F.col(f"`{c}`") for c in documents.columns), "source_size", "target", "taken")


def _targets(documents: DataFrame, source: str, size: str, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """One row per source with its target.

    Sources are filled in order of how soon they reach their limit.  Those
    that reach it before the level of the rest take their limit; the others
    share what is left by weight.
    """
    sources = documents.groupBy(F.col(f"`{source}`").alias("_source")).agg(
        F.sum(f"`{size}`").alias("source_size"), F.count("*").alias("_rows")
    )
    number = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_number") - 1) % len(weights) + 1)
    limit = F.lit(float(most_epochs)) * F.col("source_size")
    sources = sources.withColumn("_number", number).withColumns({"_weight": weight, "_limit": limit})

    every = Window.orderBy(F.col("_limit") / F.col("_weight"), "_number")
    earlier, whole = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    sources = sources.withColumns({"_level": left / weight_left, "_place": F.row_number().over(every)})
    free = F.when(F.col("_limit") > F.col("_weight") * F.col("_level"), F.struct("_place", "_level"))
    sources = sources.withColumn("_free", F.min(free).over(whole))
    full = F.col("_free").isNull() | (F.col("_place") < F.col("_free._place"))
    slices = F.ceil(F.lit(SLICES) * F.col("_rows") / F.sum("_rows").over(whole))
    return sources.select(
        "_source", "_number", "source_size", slices.alias("_slices"),
        F.when(full, F.col("_limit")).otherwise(F.col("_weight") * F.col("_free._level")).alias("target"),
    )


def mixed_documents(documents: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The mix itself: one row for each time that a document is taken.

    Documents are never cut.  The one at which a source's budget ends is taken
    once more if that brings the source nearer to its target.
    """
    planned = mix_sources(documents.withColumn("_size", word_count(F.col(f"`{text_column}`"))), size_column="_size", **options)
    times = F.floor(F.col("taken") / F.col("_size") + 0.5).cast("int")
    copies = planned.filter("taken > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times)))
    return copies.select(*(F.col(f"`{c}`") for c in documents.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
