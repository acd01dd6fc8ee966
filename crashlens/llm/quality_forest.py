"""Quality rules with an isolation forest on their statistics.

A document fails outright if it is very short or repeats itself for the most
part.  For the others, an isolation forest judges the rule statistics
together: random splits set an unusual document apart after few steps.  The
forest is grown from documents labelled good, and the limit on its score is
calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import Words, ngram_hashes, slices, text_column
from crashlens.operators.staging import staged

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
#: Trees, rows a tree is grown from, and the steps after which rows count as inseparable.
TREES, TREE_ROWS, DEPTH = 100, 256, 8
#: How far beyond a sample's range splits reach at least, in the features' own units.
LEAST_MARGIN = 0.05
#: The share of documents labelled good that calibration may lose.
MOST_LOST = 0.002
_BINS = 1000


def rule_statistics(documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per document: its id and the counts named in ``COUNTS``.

    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are words in three-word windows found twice or more in
    the text.  Null counts as an empty text, with zeros.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = text_column(batch, "text")
            yield pa.record_batch([batch.column(0), *map(pa.array, _counts(text))], ["id", *COUNTS])

    docs = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column_name}`").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
    return counted.withColumnRenamed("id", id_column)


def _counts(text: pa.Array) -> list[np.ndarray]:
    words = Words(text)
    data, ends = words.data, words.bounds

    def total(chosen: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])[cuts])

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    first_bytes = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
    signs = (data > 0x20) & (data < 0x7F) & ~np.isin(data | 0x20, np.arange(0x61, 0x7B)) & ~np.isin(data, np.arange(0x30, 0x3A))

    begins = np.flatnonzero(words.windows(3))
    windows = ngram_hashes(words.hashes(), 3)[begins] ^ (words.documents()[begins].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, back, found = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = begins[found[back] > 1]
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[repeated + k] = True

    lines = [(t or "").split("\n") for t in text.to_pylist()]
    worded = [[x for x in row if x.strip(" \t\n\v\f\r")] for row in lines]
    return [
        words.counts.astype(np.int64), total(first_bytes, ends), total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), ends),
        np.array([len(row) - len(set(row)) for row in worded], np.int64), total(covered, words.first),
        np.array([len(row) for row in worded], np.int64), total((data >= 0x41) & (data < 0x5B), ends), total(signs, ends),
    ]


def _features(n: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics as shares, which do not depend on a text's length."""
    words, chars, lines = (np.maximum(n[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        n["word_chars"] / words, n["n_symbols"] / words, n["n_dup_lines"] / lines,
        n["n_repeat_words"] / words, n["n_capitals"] / chars, n["n_marks"] / words,
    ], 1)


class Forest:
    """Random splits of samples, and how soon they set a row apart."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 5):
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1)
        self.column = np.zeros((trees, nodes), np.int64)
        self.split = np.full((trees, nodes), np.nan)
        self.length = np.zeros((trees, nodes))
        for tree in range(trees):
            chosen = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            self._grow(tree, 1, chosen, 0, random)
        self.usual = max(_usual_path(min(sample, len(rows))), 1e-9)

    def _grow(self, tree: int, node: int, rows: np.ndarray, depth: int, random: np.random.Generator) -> None:
        if depth == DEPTH or len(rows) < 2:
            self.length[tree, node] = depth + _usual_path(len(rows))
            return
        low, high = rows.min(0), rows.max(0)
        column = random.integers(rows.shape[1])
        # Beyond the sample's range too, so that what lies outside it, or differs where all good rows agree, is set apart at once.
        margin = max(0.5 * (high[column] - low[column]), LEAST_MARGIN)
        at = random.uniform(low[column] - margin, high[column] + margin)
        self.column[tree, node], self.split[tree, node] = column, at
        below = rows[:, column] < at
        self._grow(tree, 2 * node, rows[below], depth + 1, random)
        self._grow(tree, 2 * node + 1, rows[~below], depth + 1, random)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher for rows that are set apart sooner."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, split, length in zip(self.column, self.split, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(DEPTH):
                at = split[node]
                node = np.where(np.isnan(at), node, 2 * node + (rows[every, column[node]] >= at))
            total += length[node]
        return 2.0 ** (-total / len(self.length) / self.usual)


def _usual_path(n: int) -> float:
    """The mean path length of an unsuccessful search among ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def judge_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", sample: int = 20_000
) -> DataFrame:
    """One row per document: its id, the rule statistics, ``base_failed``,
    ``anomaly`` (the forest's score, 0 to 1) and ``kept``.

    ``labels`` has the ids of some documents with ``quality`` 1 (good) or 0.
    The forest is grown from about ``sample`` good documents, those whose hash
    is in the first part of its range; all labelled rows calibrate its limit.
    Without good documents the base rules decide alone.  Null counts as an
    empty text, which fails for its length.
    """
    statistics = staged(rule_statistics(documents, id_column, text_column_name), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = statistics.withColumn("base_failed", failed)
    quality = labels.filter("quality is not null").groupBy(id_column).agg(F.min("quality").alias("_quality"))
    labelled = staged(statistics.filter("not base_failed").join(quality, id_column), "quality")

    good = labelled.filter("_quality = 1").select(id_column, *COUNTS).distinct()
    place = F.shiftrightunsigned(F.xxhash64(id_column, *COUNTS), 11) / F.lit(2.0**53)
    good = good.filter(place * good.count() <= sample).toPandas().sort_values([id_column, *COUNTS])
    if not len(good):
        return statistics.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    forest = Forest(_features({c: good[c].to_numpy() for c in COUNTS}))
    score = _scorer(forest)
    bins = labelled.withColumn("bin", F.floor(score * _BINS)).groupBy("bin", "_quality").count().collect()
    limit = calibrated_limit([(r["bin"], r["_quality"], r["count"]) for r in bins])
    judged = statistics.withColumn("anomaly", score)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.floor(F.col("anomaly") * _BINS) < limit))


def _scorer(forest: Forest) -> Column:
    @F.pandas_udf("double")
    def score(*columns):
        import pandas as pd

        return pd.Series(forest.score(_features({c: x.to_numpy() for c, x in zip(COUNTS, columns)})))

    return score(*COUNTS)


def calibrated_limit(bins: list[tuple[int, int, int]]) -> int:
    """The lowest score bin from which on documents are dropped.

    ``bins`` are (bin, quality, rows).  Among the limits that lose no more than
    ``MOST_LOST`` of the good rows, the one that leaves the fewest errors.
    """
    good, bad = np.zeros(_BINS + 2, np.int64), np.zeros(_BINS + 2, np.int64)
    for at, quality, rows in bins:
        (good if quality else bad)[at] += rows
    lost, caught = (np.cumsum(x[::-1])[::-1] for x in (good, bad))
    gain = np.where(lost <= MOST_LOST * good.sum(), caught - lost, -1)
    return int(len(gain) - 1 - np.argmax(gain[::-1]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(documents, labels)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
