"""Language identification with a linear-chain conditional random field.

Every word gets a label; neighbouring words tend to share it.  A word's
features are its affixes, its n-grams of bytes and, where the training sample
knows it, the word itself.  Forward-backward gives each word's probability of
every language, and a text's language is the one with the most expected
words, so texts that switch between languages are judged by all of their
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.words import Words, mix, slices, text_column
from crashlens.operators.staging import staged

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
WORD = r"[^\x20\x09-\x0D]+"
#: Weights are kept in a table of this many rows, which hashed features share.
TABLE = 1 << 16
#: The sample that the model is fitted on: documents a language, words of each.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 400, 60
#: Words of a training sequence, and how many follow each other in one language.
SEQUENCE, SPAN = 60, 15
#: Longer texts are labelled in pieces of this many words, which all advance at once.
#: Each piece also sees so many words on both sides; farther ones hardly change a label.
PIECE, MARGIN = 512, 32


class WordFeatures:
    """Table rows of every distinct word's features."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        _, at, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        start, length = words.start[at], words.end[at] - words.start[at]
        padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
        owner = np.arange(len(at))
        inner = np.repeat(owner, length)
        place = np.arange(len(inner)) - np.repeat(np.cumsum(length) - length, length)
        position, left = np.repeat(start, length) + place, np.repeat(length, length) - place
        rows, owners = [hashes[at]], [owner]
        for size in (1, 2, 3, 4, 5):
            kept = np.uint64((1 << 8 * size) - 1)
            fits = left >= size
            grams = eight[position[fits]] & kept
            edge = (place[fits] == 0).astype(np.uint64) + 2 * (left[fits] == size).astype(np.uint64)
            salt = np.uint64(size * 4)
            rows.append(mix(grams ^ (salt << np.uint64(50))))
            owners.append(inner[fits])
            affix = edge > 0
            rows.append(mix(grams[affix] ^ ((salt + edge[affix]) << np.uint64(50))))
            owners.append(inner[fits][affix])
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        self.rows = (np.concatenate(rows)[order] % np.uint64(TABLE)).astype(np.int64)
        counts = np.bincount(owners, minlength=len(at))
        self.first = np.cumsum(counts) - counts
        self.counts = counts

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's score under every label: the mean weight of its features."""
        if not len(self.first):
            return np.zeros((0, weights.shape[1]))
        return (np.add.reduceat(weights[self.rows], self.first) / self.counts[:, None])[self.word]

    def gradient(self, by_word: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        out = np.empty(shape)
        for label in range(shape[1]):
            each = np.bincount(self.word, by_word[:, label], len(self.counts)) / self.counts
            out[:, label] = np.bincount(self.rows, np.repeat(each, self.counts), shape[0])
        return out


def marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences that lie one after the other.

    ``counts`` are their lengths.  Returns each word's label probabilities and
    the expected number of moves between labels.  All sequences advance
    together, one word a step; those that have ended drop out.
    """
    here = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step = np.exp(moves)
    order = np.argsort(-counts, kind="stable")
    start = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    live = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, (lengths[0] if len(lengths) else 0) + 1))
    forward = np.empty_like(here)
    state = np.ones((len(lengths), scores.shape[1]))
    for t, n in enumerate(live.tolist()):
        at = start[:n] + t
        state = (state[:n] @ step if t else state[:n]) * here[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    moved = np.zeros_like(step)
    out = np.empty_like(here)
    after = np.ones((0, scores.shape[1]))
    for t in range(len(live) - 1, -1, -1):
        n = int(live[t])
        at = start[:n] + t
        if len(after) < n:  # sequences that end here
            after = np.concatenate([after, np.ones((n - len(after), scores.shape[1]))])
        both = forward[at] * after
        out[at] = both / both.sum(1, keepdims=True)
        if t:
            ahead = here[at] * after
            pairs = forward[at - 1]
            after = ahead @ step.T
            norm = (pairs * after).sum(1, keepdims=True)
            moved += step * ((pairs / norm).T @ ahead)
            after = after / after.sum(1, keepdims=True)
    return out, moved


class LanguageModel:
    """Weights of features and of moves between labels."""

    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves

    @classmethod
    def fit(cls, spans: list[tuple[str, list[str]]], rounds: int = 25, seed: int = 3) -> LanguageModel:
        """Learns from the words of labelled spans by gradient ascent on the
        likelihood of code-switched sequences made of them."""
        random = np.random.default_rng(seed)
        labels = sorted({label for label, _ in spans})
        pieces = [(labels.index(label), words[k : k + SPAN]) for label, words in spans for k in range(0, len(words), SPAN)]
        # Half of the sequences stay in one language, half switch at every span.
        half = len(pieces) // 2
        pieces = pieces[:half] + [pieces[half + i] for i in random.permutation(len(pieces) - half)]
        truth = np.concatenate([np.full(len(words), label) for label, words in pieces])
        words = Words(pa.array([" ".join(w for _, words in pieces for w in words)]), lower=True)
        features = WordFeatures(words)
        counts = np.full(-(-len(truth) // SEQUENCE), SEQUENCE)
        counts[-1] = len(truth) - SEQUENCE * (len(counts) - 1)

        inner = np.ones(len(truth), bool)
        inner[::SEQUENCE] = False
        observed = np.zeros((len(labels), len(labels)))
        np.add.at(observed, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
        share = np.bincount(truth, minlength=len(labels)) / len(truth)
        balance = (1 / np.maximum(share, 1e-9) / len(labels))[truth][:, None]

        weights, moves = np.zeros((TABLE, len(labels))), np.zeros((len(labels), len(labels)))
        speed = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
        target = np.eye(len(labels))[truth]
        for _ in range(rounds):
            found, moved = marginals(features.scores(weights), moves, counts)
            steps = [features.gradient((target - found) * balance, weights.shape) - 1e-3 * weights, observed - moved - 1e-1 * moves]
            for x, g, past, rate in zip((weights, moves), steps, speed, (1.0, 0.2)):
                past += g * g
                x += rate * g / np.sqrt(past)
        return cls(labels, weights.astype(np.float32), moves)

    def probabilities(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each word's probability of every label, for texts that lie one after the other."""
        pieces = -(-counts // PIECE)
        text = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, end = number * PIECE, np.minimum((number + 1) * PIECE, counts[text])
        low, high = np.maximum(begin - MARGIN, 0), np.minimum(end + MARGIN, counts[text])
        lengths = high - low
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(low, lengths)
        own = (place >= np.repeat(begin, lengths)) & (place < np.repeat(end, lengths))
        rows = place + np.repeat((np.cumsum(counts) - counts)[text], lengths)
        return marginals(scores[rows], self.moves, lengths)[0][own]

    def label(self, text: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, the share of its words expected to be in it,
        and the number of words whose likeliest label differs from it."""
        words = Words(text, lower=True)
        found = self.probabilities(WordFeatures(words).scores(self.weights).astype(np.float64), words.counts)
        sums = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(found, 0)])
        expected = np.diff(sums[words.first], axis=0) / np.maximum(words.counts, 1)[:, None]
        best = expected.argmax(1)
        other = np.concatenate([[0], np.cumsum(found.argmax(1) != np.repeat(best, words.counts))])[words.first]
        lettered = np.array([bool(t) and LETTER.search(t) is not None for t in text.to_pylist()], bool)
        names = [self.labels[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, np.clip(expected.max(1), 0, 1), 0.0), np.where(lettered, np.diff(other), 0)


def fit_language_model(
    documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", label_column: str = "lang"
) -> LanguageModel | None:
    """A model of the labels in ``documents``; None if no row has both a label
    and a word.

    Of each label, the ``SAMPLE_DOCUMENTS`` rows with the smallest hashes are
    used, and of each of them ``SAMPLE_WORDS`` consecutive words from a place
    that the hash sets.
    """
    key = F.xxhash64(f"`{id_column}`", F.lit(11))
    rows = documents.select(key.alias("key"), F.col(f"`{text_column_name}`").alias("text"), F.col(f"`{label_column}`").alias("label"))
    rows = rows.filter("label is not null and text is not null")
    # Twice as many as wanted by the range of the hash, so that no task gets a label's every row; then the first of them.
    wanted = rows.groupBy("label").agg((F.lit(2.0 * SAMPLE_DOCUMENTS) / F.count("*")).alias("part"))
    rows = rows.join(staged(wanted, "language"), "label").filter(F.shiftrightunsigned("key", 11) / F.lit(2.0**53) <= F.col("part"))
    first = F.row_number().over(Window.partitionBy("label").orderBy("key", "text"))
    rows = rows.withColumn("place", first).filter(F.col("place") <= SAMPLE_DOCUMENTS)
    words = F.regexp_extract_all("text", F.lit(WORD), 0)
    begin = F.pmod("key", F.greatest(F.size("words") - SAMPLE_WORDS, F.lit(0)) + 1) + 1
    spans = rows.withColumn("words", words).select("label", "key", F.slice("words", begin.cast("int"), SAMPLE_WORDS).alias("words"))
    sample = [(r.label, r.words) for r in sorted(spans.collect(), key=lambda r: (r.key, r.label, r.words)) if r.words]
    return LanguageModel.fit(sample) if sample else None


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column_name: str = "text"
) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1) and
    ``n_other_words`` (words labelled as another language).

    A null text, or one without a letter, is ``und`` with a score of 0, and so
    is every text without a model.  Other columns are carried along, but for
    those with the names of results, which are replaced.
    """
    documents = documents.drop("lang_pred", "score", "n_other_words")
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "n_other_words": F.lit(0).cast("long")})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column_name, 1 << 20):  # features take about 100 times the text's memory
            names, score, other = shared.value.label(text_column(batch, text_column_name))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(other.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score", "n_other_words"])

    schema = StructType([*documents.schema.fields]).add("lang_pred", "string").add("score", "double").add("n_other_words", "long")
    return documents.mapInArrow(label, schema)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a
    checksum of the id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(documents.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "n_other_words")
