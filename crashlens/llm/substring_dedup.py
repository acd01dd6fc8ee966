"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one text.  Every word that
lies in a window whose word sequence also begins anywhere else, in the same
text or another, is removed.

1. Texts are dealt to shards of about ``shard_bytes``.  Each shard sends one
   hash per distinct window, packed by hash bucket; a window that a third of
   all texts share is thus sent once a shard, not once a text.
2. Each bucket confirms the hashes that came from two shards, or twice from
   one, and returns them to the shards that sent them.
3. Each shard compiles its recurring passages into an Aho-Corasick automaton
   over word numbers and streams all of its texts through it to locate every
   occurrence.  Passages are cut into pieces of one window each, so the
   automaton is no larger than the shard's repeated text.

Windows are compared by 64-bit hashes: of 10^13 windows, about one in a
million would be taken for another.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import Words, ngram_hashes

WINDOW = 35
_RESULT = "id {id}, kept_text string, n_words long, n_removed long"


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    shard_bytes: int = 2 << 20,
    bucket_windows: int = 500_000,
) -> DataFrame:
    """One row per document: its id, ``kept_text`` (the kept words joined by
    one space), ``n_words`` and ``n_removed``.

    Null or empty text has no words.  A repeated row repeats all its windows,
    so its words go in every copy.  An empty table gives an empty table.
    Other columns are not read.
    """
    docs = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = size // shard_bytes + 1, size // (5 * bucket_windows) + 1
    docs = docs.select(F.pmod(F.xxhash64("id", F.length("text")), F.lit(shards)).alias("shard"), "id", "text")

    def send(key, table):
        found, counts = np.unique(_windows(_words(table), window), return_counts=True)
        bucket = found >> np.uint64(32)
        bucket = (bucket * np.uint64(buckets)) >> np.uint64(32)  # rises with the hash
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1 if len(bucket) else None)) if len(bucket) else np.empty(0, int)
        ends = [*cuts[1:], len(found)]
        return pa.table({
            "bucket": pa.array(bucket[cuts].astype(np.int64)),
            "shard": pa.array(np.full(len(cuts), key[0].as_py(), np.int64)),
            "hashes": pa.array([found[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "again": pa.array([found[a:b][counts[a:b] > 1].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        })

    def confirm(table):
        sent = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        every = np.sort(np.concatenate(sent))
        within = [np.frombuffer(x, np.uint64) for x in table["again"].to_pylist()]
        recurring = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *within]))
        back = [x[_among(x, recurring)].tobytes() for x in sent]
        out = pa.table({"shard": table["shard"], "recurring": pa.array(back, pa.binary())})
        return out.filter(pa.array([bool(x) for x in back], pa.bool_()))

    def locate(table, confirmed):
        recurring = [np.frombuffer(x, np.uint64) for x in confirmed["recurring"].to_pylist()]
        words = _words(table)
        covered = _covered(words, window, np.sort(np.concatenate([np.empty(0, np.uint64), *recurring])))
        removed = np.concatenate([[0], np.cumsum(covered)])[words.first]
        return pa.table({
            "id": table["id"],
            "kept_text": pa.array(_kept(words, covered), pa.string()),
            "n_words": pa.array(words.counts.astype(np.int64)),
            "n_removed": pa.array(np.diff(removed).astype(np.int64)),
        })

    confirmed = (
        docs.groupBy("shard").applyInArrow(send, "bucket long, shard long, hashes binary, again binary")
        .groupBy("bucket").applyInArrow(confirm, "shard long, recurring binary")
    )
    result = _RESULT.format(id=docs.schema["id"].dataType.simpleString())
    located = docs.groupBy("shard").cogroup(confirmed.groupBy("shard")).applyInArrow(locate, result)
    return located.withColumnRenamed("id", id_column)


def _words(table: pa.Table) -> Words:
    return Words(pa.concat_arrays([x.cast(pa.large_string()) for x in table["text"].chunks] or [pa.array([], pa.large_string())]))


def _windows(words: Words, window: int) -> np.ndarray:
    return ngram_hashes(words.hashes(), window)[words.windows(window)]


def _among(x: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value of ``x`` is in the sorted array."""
    if not len(ordered):
        return np.zeros(len(x), bool)
    return ordered[np.minimum(np.searchsorted(ordered, x), len(ordered) - 1)] == x


def _covered(words: Words, window: int, recurring: np.ndarray) -> np.ndarray:
    """Which words an occurrence of a recurring passage covers."""
    covered = np.zeros(len(words.start), bool)
    hashes = words.hashes()
    begins = np.flatnonzero(words.windows(window))
    begins = begins[_among(ngram_hashes(hashes, window)[begins], recurring)]
    if not len(begins):
        return covered
    # One word number per distinct word; every text is preceded by a 0, which no passage holds.
    numbers = np.unique(hashes, return_inverse=True)[1] + 1
    shift = np.repeat(np.arange(1, len(words.counts) + 1), words.counts)
    stream = np.zeros(len(numbers) + len(words.counts) + 1, np.int64)
    stream[np.arange(len(numbers)) + shift] = numbers

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    runs = np.split(begins, np.flatnonzero((np.diff(begins) > 1) | (np.diff(shift[begins]) > 0)) + 1)
    for run in runs:
        for at in {*range(run[0], run[-1], window), run[-1]}:
            automaton.add_word(tuple(numbers[at : at + window].tolist()))
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(tuple(stream.tolist()))), np.int64)
    marks = np.zeros(len(stream) + 1, np.int64)
    np.add.at(marks, ends + 1 - window, 1)
    np.add.at(marks, ends + 1, -1)
    return np.cumsum(marks)[np.arange(len(numbers)) + shift] > 0


def _kept(words: Words, covered: np.ndarray) -> list[str]:
    data, out = words.data.tobytes(), []
    for first, last, begin, end in zip(words.first[:-1], words.first[1:], words.bounds[:-1], words.bounds[1:]):
        if covered[first:last].any():
            stay = np.flatnonzero(~covered[first:last]) + first
            out.append(b" ".join([data[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist())]).decode())
        else:
            out.append(b" ".join(data[begin:end].split()).decode())
    return out


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
