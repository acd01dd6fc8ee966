"""Byte-level BPE encoding and decoding with a compiled lexicon.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer (:mod:`crashlens.llm.lexicon`), which every
executor receives as a file and maps into memory.  Words that it lacks are
merged exactly by the tokenizer's merge ranks.  The lexicon affects speed
alone, not results.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.lexicon import Lexicon, build
from crashlens.llm.words import slices, text_column
from crashlens.operators.staging import staged

#: How byte-level BPE cuts a text into words before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Words that a task remembers, about 200 bytes each.
REMEMBERED = 400_000
#: Words of more bytes are merged with a heap.
LONG = 64
#: Above every rank.
NO_MERGE = 1 << 24


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable
    Latin-1 characters for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class Bpe:
    """Merge ranks and token bytes of a ``.json`` file of the tokenizers
    library."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.at_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.bytes = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in special.items():
            self.bytes[i] = token.encode()
        self.single = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        table = np.array([(a << 32 | b, rank, i) for (a, b), (rank, i) in self.merges.items()], np.int64)
        self.pairs, self.pair_ranks, self.pair_ids = table[np.argsort(table[:, 0])].T.copy()

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as little-endian 32-bit integers.

        In a word, the pair of lowest rank is merged, the leftmost first,
        until none is left.  All words advance together, one merge a step;
        very long words are merged on their own.
        """
        out = [b""] * len(words)
        live = np.array([k for k, w in enumerate(words) if len(w) <= LONG], np.int64)
        for k in {*range(len(words))}.difference(live.tolist()):
            out[k] = np.array(self._merge_long([self.single[b] for b in words[k]]), "<u4").tobytes()
        length = np.array([len(words[k]) for k in live], np.int64)
        ids = np.array(self.single, np.int64)[np.frombuffer(b"".join([words[k] for k in live]), np.uint8)]
        last = np.zeros(len(ids), bool)
        last[np.cumsum(length) - 1] = True
        ranks, merged = self._ranks(ids, last, np.arange(len(ids)))
        while len(live):
            first = np.cumsum(length) - length
            place = np.arange(len(ids))
            best = np.minimum.reduceat(ranks * len(ids) + place, first)
            going = best < NO_MERGE * len(ids)
            done = np.repeat(~going, length)
            flat, at = ids[done].astype("<u4").tobytes(), 0
            for k, n in zip(live[~going].tolist(), length[~going].tolist()):
                out[k] = flat[at : at + 4 * n]
                at += 4 * n
            at = best[going] % len(ids)
            ids[at], last[at] = merged[at], last[at + 1]
            stay = ~done
            stay[at + 1] = False
            moved = np.cumsum(stay)[at] - 1
            ids, last, ranks, merged = ids[stay], last[stay], ranks[stay], merged[stay]
            live, length = live[going], length[going] - 1
            near = np.concatenate([moved, moved[moved > 0] - 1])
            ranks[near], merged[near] = self._ranks(ids, last, near)
        return out

    def _ranks(self, ids: np.ndarray, last: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the tokens at these places, the rank of the merge with the next
        token of the word, and the merged token."""
        pair = ids[at] << 32 | ids[np.minimum(at + 1, len(ids) - 1)]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        there = (self.pairs[place] == pair) & ~last[at]
        return np.where(there, self.pair_ranks[place], NO_MERGE), self.pair_ids[place]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same in n log n steps: pairs wait in a heap, tokens are linked."""
        merges, after = self.merges, [*range(1, len(ids)), -1]
        ahead = [*range(-1, len(ids) - 1)]
        heap = [(merges[p][0], k, *p) for k, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            n = after[k]
            if ids[k] != a or n < 0 or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = merges[a, b][1], -1, after[n]
            if after[n] >= 0:
                ahead[after[n]] = k
            for left, right in ((ahead[k], k), (k, after[k])):
                if left >= 0 and right >= 0 and (pair := (ids[left], ids[right])) in merges:
                    heapq.heappush(heap, (merges[pair][0], left, *pair))
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts; each distinct word is looked up or merged once."""

    def __init__(self, bpe: Bpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self._words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [*{w for words in split for w in words if w not in self.known}]
        raw = [w.encode() for w in new]
        ids = self.lexicon.find(raw)
        unseen = [k for k, found in enumerate(ids) if found is None]
        for k, merged in zip(unseen, self.bpe.merge([raw[k] for k in unseen])):
            ids[k] = self.bpe.special.get(new[k]) or merged
        self.known.update(zip(new, ids))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _words(self, text: str) -> list[str]:
        """Words of a text.  Special tokens stand alone: no other word is
        equal to one, as each mixes letters with signs."""
        if not self.bpe.at_special or not self.bpe.at_special.search(text):
            return SPLIT.findall(text)
        out, at = [], 0
        for found in self.bpe.at_special.finditer(text):
            out += [*SPLIT.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return out + SPLIT.findall(text[at:])

    def decode(self, ids: bytes) -> str:
        tokens = self.bpe.bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(errors="replace")


def frequent_words(texts: DataFrame, most: int) -> list[str]:
    """The words that occur most often in all texts, ``most`` at the utmost.

    A word's level is its count on a logarithmic scale.  Words come level by
    level, as long as a whole level fits in, so the driver receives the sizes
    of the levels and then no more than the chosen words.  Words that occur
    once, and those of more than ``LONG`` bytes, are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            found: Counter = Counter()
            for text in text_column(batch, "text").to_pylist():
                found.update(SPLIT.findall(text or ""))
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = texts.mapInArrow(count, "word string, n long").filter(F.octet_length("word") <= LONG)
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    counts = staged(counts.select("word", F.floor(16 * F.log2("n")).alias("level")), "lexicon")
    total, lowest = 0, None
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        lowest = row.level
    return [row.word for row in counts.filter(F.col("level") >= lowest).collect()] if lowest is not None else []


def encode_texts(
    documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column_name: str = "text", lexicon_words: int = 30_000,
    decode: bool = True,
) -> DataFrame:
    """One row per document: its id, ``ids`` (little-endian 32-bit integers),
    ``n_tokens`` and ``decoded``, the text that the ids give back; without
    ``decode``, that is null.

    Null counts as an empty text, which has no ids.  Special tokens written
    out in a text become their ids, and none are added.  Repeated rows are
    encoded each.  Other columns are not read.  ``lexicon_words`` bounds the
    compiled lexicon.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column_name}`").alias("text"))
    bpe = Bpe(definition)
    words = [w.encode() for w in frequent_words(docs.select("text"), lexicon_words)]
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())  # Spark removes it when it ends
    build(dict(zip(words, bpe.merge(words)))).tofile(f"{folder}/{name}")
    spark.sparkContext.addFile(f"{folder}/{name}")
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Bpe(shared.value), Lexicon(np.memmap(SparkFiles.get(name), "<u4", "r")))
        for batch in slices(batches, "text", 2 << 20):
            ids = encoder.encode([t or "" for t in text_column(batch, "text").to_pylist()])
            yield pa.record_batch([
                batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(map(encoder.decode, ids), pa.string()) if decode else pa.nulls(len(ids), pa.string()),
            ], ["id", "ids", "n_tokens", "decoded"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, ids binary, n_tokens long, decoded string").withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
