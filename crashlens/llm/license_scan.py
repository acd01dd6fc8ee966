"""License notices in texts, as an exact containment join with templates.

A text block matches a template when it holds at least ``CONTAINMENT`` of the
template's distinct words.  Words are ordered by how often they occur in the
whole corpus, rarest first.  A block that misses few of a template's words
must hold one of its rarest (prefix filter), is no longer than the template's
length allows (length filter), and must have enough of the template's words
near that rare one (positional filter).  Only such places are counted in full.
Notices of related licenses share most of their words, so of blocks that overlap,
the one with the most words of its template counts.
Exact phrases are found by their rarest word in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import Words, slices, text_column

CONTAINMENT = 0.8
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices by which common licenses are granted, without signs.  Variants of a license have notices of their own.
_GNU = (
    "this {0} is free software you can redistribute it and or modify it under the terms of the gnu {1} public license "
    "as published by the free software foundation either version {2} of the license or at your option any later version"
)
_CC = "this work is licensed under a creative commons attribution {0} international license"
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    _GNU.format("program", "general", "3"): "gpl",
    _GNU.format("library", "lesser general", "2 1"): "lgpl",
    _GNU.format("program", "affero general", "3"): "agpl",
    _CC.format("4 0"): "cc-by",
    _CC.format("sharealike 4 0"): "cc-by-sa",
    _CC.format("noderivatives 4 0"): "cc-by-nd",
    _CC.format("noncommercial 4 0"): "cc-by-nc",
    _CC.format("noncommercial sharealike 4 0"): "cc-by-nc-sa",
    _CC.format("noncommercial noderivatives 4 0"): "cc-by-nc-nd",
}
#: What lies between words: ASCII other than digits and small letters.
APART = np.ones(256, bool)
APART[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Scanner:
    """Phrases and templates over a numbered vocabulary, rarest words first."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], frequency: dict[str, int]):
        words = {w for text in (*phrases, *templates) for w in text.split()}
        self.order = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        number = {w: k for k, w in enumerate(self.order)}
        hashes = _hashes(self.order)
        self.by_hash = np.argsort(hashes)
        self.hashes = hashes[self.by_hash]
        self.phrases = [([number[w] for w in text.split()], label) for text, label in phrases.items()]
        self.templates = [(sorted({number[w] for w in text.split()}), len(text.split()), label) for text, label in templates.items()]

    def numbers(self, words: Words) -> np.ndarray:
        """The vocabulary number of each word, -1 for others."""
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.by_hash[place], -1)

    def phrase_places(self, words: Words, numbers: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """For each phrase, its label and the words at which it begins."""
        row = words.documents()
        for phrase, label in self.phrases:
            rare = int(np.argmin(phrase))
            begin = np.flatnonzero(numbers == phrase[rare]) - rare
            begin = begin[(begin >= 0) & (begin + len(phrase) <= len(numbers))]
            for k, number in enumerate(phrase):
                begin = begin[numbers[begin + k] == number]
            yield label, begin[row[begin] == row[begin + len(phrase) - 1]]

    def template_blocks(self, words: Words, numbers: np.ndarray, containment: float) -> list[tuple[str, int, int, float]]:
        """Label, first word, length and containment of the matching blocks.

        Of blocks that overlap, the one that holds the most words of its
        template stays, then the one with the larger share, then the first.
        """
        row, found = words.documents(), []
        for template, length, label in self.templates:
            least = int(np.ceil(containment * len(template)))
            longest = int(length / containment)
            prefix = template[: len(template) - least + 1]
            for at in np.flatnonzero(np.isin(numbers, prefix)).tolist():
                text = row[at]
                low, high = max(words.first[text], at - longest + 1), min(words.first[text + 1], at + longest)
                near = numbers[low:high]
                if len(np.intersect1d(near, template)) < least:
                    continue
                seen = np.zeros((len(near) + 1, len(template)), np.int64)
                np.cumsum(near[:, None] == np.array(template), 0, out=seen[1:])
                begin = np.arange(max(1, len(near) - longest + 1))
                held = (seen[np.minimum(begin + longest, len(near))] > seen[begin]).sum(1)
                best = int(held.argmax())
                if held[best] >= least:
                    size = min(longest, len(near) - best)
                    found.append((-int(held[best]), -held[best] / len(template), int(low + best), size, label))
        taken, blocks = np.zeros(len(numbers), bool), []
        for _, share, begin, size, label in sorted(set(found)):
            if not taken[begin : begin + size].any():
                taken[begin : begin + size] = True
                blocks.append((label, begin, size, float(-share)))
        return sorted(blocks, key=lambda block: block[1])


def _hashes(words: list[str]) -> np.ndarray:
    return Words(pa.array([" ".join(words)]), apart=APART).hashes()


def word_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of a small vocabulary occurs in all texts."""
    scanner = Scanner({w: w for w in vocabulary}, {}, {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            numbers = scanner.numbers(Words(text_column(batch, "text"), lower=True, apart=APART))
            counts = np.bincount(numbers[numbers >= 0], minlength=len(scanner.order))
            yield pa.record_batch([pa.array(scanner.order), pa.array(counts)], ["word", "n"])

    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in counted.collect()}


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document: its id, ``n_words`` and two arrays.

    ``phrases`` holds (label, first_word) for every place where a phrase's
    words stand one after the other, ``blocks`` holds (label, first_word,
    n_words, containment) of blocks that match a template.  Words count from 0
    and are compared in lower case.  Null counts as an empty text, which has
    no matches.  Repeated rows are scanned each; other columns are not read.
    """
    docs = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column_name}`").alias("text"))
    vocabulary = sorted({w for text in (*phrases, *templates) for w in text.split()})
    scanner = Scanner(phrases, templates, word_frequencies(docs.select("text"), vocabulary))
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    block_type = pa.list_(pa.struct([
        ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("containment", pa.float64())
    ]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(text_column(batch, "text"), lower=True, apart=APART)
            numbers, row, first = scanner.numbers(words), words.documents(), words.first.tolist()
            exact, blocks = ([[] for _ in range(batch.num_rows)] for _ in range(2))
            for label, places in scanner.phrase_places(words, numbers):
                for at in places.tolist():
                    exact[row[at]].append({"label": label, "first_word": at - first[row[at]]})
            for label, at, size, share in scanner.template_blocks(words, numbers, containment):
                blocks[row[at]].append({"label": label, "first_word": at - first[row[at]], "n_words": size, "containment": share})
            yield pa.record_batch(
                [batch.column(0), pa.array(words.counts.astype(np.int64)), pa.array(exact, phrase_type), pa.array(blocks, block_type)],
                ["id", "n_words", "phrases", "blocks"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(
        scan,
        f"id {kind}, n_words long, phrases array<struct<label string, first_word long>>, "
        "blocks array<struct<label string, first_word long, n_words long, containment double>>",
    )
    return found.withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses every document names, and where."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    labels = lambda column: F.array_join(F.sort_array(F.array_distinct(column)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )
