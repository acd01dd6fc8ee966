"""Numbers of tokens of whole texts under a public tokenizer.

Where a tokenizer drops white space, a text has as many tokens as its words
have together, so a text of any length can be split at white space.  Each
Arrow batch then encodes every distinct word once, in pieces of equal bytes,
and only lengths are returned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import Words, slices, text_column, text_lengths

PIECE_BYTES = 1 << 16
#: Words whose counts a task remembers (16 bytes each).
REMEMBERED = 2_000_000


class WordCounter:
    """Token counts of words, remembered from one batch to the next."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def totals(self, words: Words) -> np.ndarray:
        """Tokens of each text."""
        found, at, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, found)
        known = np.zeros(len(found), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == found[inside]
        counts = np.zeros(len(found), np.int64)
        counts[known] = self.counts[place[known]]
        new = np.flatnonzero(~known)
        data = words.data.tobytes()
        counts[new] = self._encode([data[words.start[i] : words.end[i]].decode() for i in at[new]])
        if len(self.hashes) > REMEMBERED:
            self.hashes, self.counts = found, counts
        elif len(new):
            hashes = np.concatenate([self.hashes, found[new]])
            order = np.argsort(hashes)
            self.hashes, self.counts = hashes[order], np.concatenate([self.counts, counts[new]])[order]
        return np.diff(np.concatenate([[0], np.cumsum(counts[back])])[words.first])

    def _encode(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, from pieces that hold many words."""
        if not words:
            return np.empty(0, np.int64)
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = np.unique(np.searchsorted(ends, np.arange(PIECE_BYTES, ends[-1] + PIECE_BYTES, PIECE_BYTES)))
        pieces = [words[a:b] for a, b in zip([0, *cuts], [*cuts, len(words)]) if a < b]
        out = []
        for piece, encoded in zip(pieces, self.tokenizer.encode_batch(["\n".join(p) for p in pieces], add_special_tokens=False)):
            starts = np.cumsum([0, *(len(w) + 1 for w in piece)])
            tokens = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            out.append(np.bincount(np.searchsorted(starts, tokens, "right") - 1, minlength=len(piece)))
        return np.concatenate(out)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column_name: str = "text", limit: int = 2048
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library; special
    tokens written out in a text count as the library takes them, and none
    are added.  Null counts as an empty text, of no tokens.  Repeated rows
    are counted each.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splits = len(tokenizer.encode("a \n b", add_special_tokens=False)) == 2
        counter = WordCounter(tokenizer)
        for batch in slices(batches, "text"):
            text = text_column(batch, "text")
            if splits:
                tokens = counter.totals(Words(text))
            else:
                encoded = tokenizer.encode_batch_fast([t or "" for t in text.to_pylist()], add_special_tokens=False)
                tokens = np.array([len(e) for e in encoded], np.int64)
            yield pa.record_batch([batch.column(0), pa.array(text_lengths(text)), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])

    docs = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column_name}`").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
