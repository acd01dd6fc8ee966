"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with all of their columns as they were; the last returns token ids.
Documents have ``doc_id`` (a whole number), ``text``, ``lang`` and ``source``.
Other columns may have any names.  An empty table gives an empty one; a null
text counts as empty.  :func:`run` writes each stage's result before the next
one starts, so a stopped run loses no more than the stage it was in.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.bpe_codec import encode_texts
from crashlens.llm.exact_dedup import drop_exact_copies
from crashlens.llm.jaccard_join import jaccard_components
from crashlens.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from crashlens.llm.mixing import mixed_documents
from crashlens.operators.staging import staged

#: Below this share of words in its likeliest language, a text counts as none.
LEAST_LANGUAGE_SCORE = 0.3


#: The columns that stages read.
READ = ["doc_id", "text", "lang", "source"]


def beside_others(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` keeps of ``docs``, with all columns as they were.

    Columns that no stage reads go through it as one struct, so none can have
    the name of a column that the work adds.
    """
    others = {c: f"c{k}" for k, c in enumerate(docs.columns) if c not in READ}
    read = [c for c in docs.columns if c in READ]
    if not others:
        return work(docs).select(*docs.columns)
    held = F.struct(*(F.col(f"`{c}`").alias(name) for c, name in others.items()))
    kept = work(docs.select(*read, held.alias("other_columns")))
    return kept.select(*(F.col(f"other_columns.{others[c]}").alias(c) if c in others else c for c in docs.columns))


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; those without a letter, or of which no
    language has a fair share, go.  Where no document has a language label to
    learn from, all with a letter stay."""
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return beside_others(docs, lambda rows: identify_languages(rows, model).filter(known))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts; null equals an empty text."""
    return beside_others(docs, drop_exact_copies)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles;
    documents without an id stay."""
    groups = jaccard_components(docs, size=5, percent=80)
    copies = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return beside_others(docs, lambda rows: rows.join(copies, "doc_id", "left_anti"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without a word go."""
    return beside_others(docs, mixed_documents)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers; none for an empty text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(docs, tokenizer, decode=False).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct_texts),
    ("near-copy removal", without_near_copies),
    ("source mix", mixed),
    ("token encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return docs
