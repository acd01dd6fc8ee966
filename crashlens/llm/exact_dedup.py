"""Exact duplicates of texts, found with a two-pass Bloom filter.

Texts are equal when they are identical after lower-casing A-Z.  The first
pass sets bits for every text hash and keeps those that were set more than
once.  The second pass tests every row against them: a row of which some bit
was set once only has no copy and passes straight through; only the others
are shuffled and grouped.  A false positive costs one shuffled row and
changes no result.

A filter has 16 bits a row.  Where one for all rows would be too large to
broadcast, rows are stored by ranges of their hashes, and each range has a
filter of its own.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.staging import staged
from crashlens.session import new_run_dir

#: The largest filter (64 MB, for 33 million rows), so that it can always be broadcast.
MOST_BITS = 1 << 29
PAGE_BITS = 8 * 4096  # of the bitmaps that bitmap_construct_agg builds


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case, null as empty."""
    plain = F.length(text) == F.octet_length(text)  # lower() would also change letters beyond ASCII
    low = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(low, F.lit(""))


def mark_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with ``text_sha256`` (of the normalised text),
    ``keep_id`` (the largest id among equal texts), ``group_size`` and
    ``kept``.  Input columns of these names are replaced.

    Null counts as an empty text.  Rows that share id and text are the same
    document: all are counted, and they stay or go together.  A null id loses
    to any other; if a group has no other, its rows stay.
    """
    return _marked(documents.withColumn("text_sha256", F.sha2(normalised(F.col(f"`{text_column}`")), 256)), id_column)


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that have an equal text of a larger id."""
    return mark_exact_copies(documents, id_column, text_column).filter("kept").select(
        *(F.col(f"`{c}`") for c in documents.columns)
    )


def _marked(documents: DataFrame, id_column: str) -> DataFrame:
    digests = staged(documents.select(F.col(f"`{id_column}`").alias("id"), "text_sha256"), "exact_dedup")
    rows = digests.count()
    ranges = 16 * rows // MOST_BITS + 1
    bits = PAGE_BITS * (16 * rows // ranges // PAGE_BITS + 1)
    if ranges == 1:
        return _marked_range(documents, digests, id_column, bits)
    by_range = zip(_by_range(documents, ranges), _by_range(digests, ranges))
    # Each range is stored before the next begins, so there is one filter in memory at a time.
    return reduce(DataFrame.unionByName, [staged(_marked_range(*part, id_column, bits), "exact_dedup") for part in by_range])


def _by_range(rows: DataFrame, ranges: int) -> list[DataFrame]:
    """The rows of each range of hashes.  They are stored where they are, without a shuffle."""
    path = new_run_dir(rows.sparkSession, "exact_dedup")
    part = F.pmod(F.xxhash64("text_sha256", F.lit(3)), F.lit(ranges))
    rows.withColumn("_range", part).write.partitionBy("_range").parquet(path)
    stored = rows.sparkSession.read.schema(rows.withColumn("_range", part).schema).parquet(path)
    return [stored.filter(F.col("_range") == k).drop("_range") for k in range(ranges)]


def _marked_range(documents: DataFrame, digests: DataFrame, id_column: str, bits: int) -> DataFrame:
    row_id = F.col(f"`{id_column}`")
    pages = _repeated_bits(digests, bits)

    groups = (
        _tested(digests, pages, bits).filter("_suspect")
        .groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    groups = staged(groups, "exact_dedup")

    tested = _tested(documents.drop("keep_id", "group_size", "kept"), pages, bits)
    alone = tested.filter("not _suspect").withColumns({"keep_id": row_id, "group_size": F.lit(1).cast("long")})
    suspects = tested.filter("_suspect").join(groups, "text_sha256", "left").withColumns({
        "keep_id": F.when(F.col("group_size").isNull(), row_id).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1)),
    })
    return alone.unionByName(suspects).drop("_suspect").withColumn("kept", row_id.eqNullSafe(F.col("keep_id")))


def _slots(bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64("text_sha256", F.lit(seed)), F.lit(bits)) for seed in (1, 2)]


def _repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """Pages of a bitmap with the bits that more than one row sets."""
    again = (
        digests.select(F.explode(F.array_distinct(F.array(*_slots(bits)))).alias("slot"))
        .groupBy("slot").count().filter("count > 1")
    )
    pages = again.groupBy(F.expr(f"slot div {PAGE_BITS}").alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % PAGE_BITS).alias("bitmap")
    )
    return staged(pages, "exact_dedup")


def _tested(rows: DataFrame, pages: DataFrame, bits: int) -> DataFrame:
    """The rows with ``_suspect``: whether others set all of their bits."""
    suspect = F.lit(True)
    for k, slot in enumerate(_slots(bits)):
        page = F.broadcast(pages.select(F.col("page").alias(f"_page{k}"), F.col("bitmap").alias(f"_bitmap{k}")))
        rows = rows.withColumn(f"_slot{k}", slot)
        rows = rows.join(page, F.expr(f"_slot{k} div {PAGE_BITS} = _page{k}"), "left")
        byte = F.expr(f"cast(conv(hex(substring(_bitmap{k}, cast(_slot{k} % {PAGE_BITS} div 8 as int) + 1, 1)), 16, 10) as int)")
        suspect &= F.coalesce(F.getbit(byte, (F.col(f"_slot{k}") % 8).cast("int")) == 1, F.lit(False))
    rows = rows.withColumn("_suspect", suspect)
    return rows.drop(*(f"_{name}{k}" for name in ("slot", "page", "bitmap") for k in range(2)))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal document that stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digests = documents.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    marked = _marked(staged(digests, "exact_dedup"), "doc_id")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
