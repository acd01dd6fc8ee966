"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

The index is cut into segments of a few megabytes of text.  Each term of a
segment has a list of the documents that hold it, in compressed blocks, and
uncompressed bounds of every block: its last document, its most occurrences
and its shortest document.  From these follows the most that a block can add
to a score, whatever the collection around it.

A query takes its lists by falling bound.  Once the lists left cannot lift a
document into the best ones on their own, they only rate documents already
found; a block of theirs is unpacked only if its bound could still lift one of
those.  The best of all segments are then merged.

A term's part of a score is ``weight * (10^9 tf div (1000 tf + 12 m))`` in
whole numbers, a scaled BM25: ``tf`` counts its occurrences, ``m`` is 75 plus
25 times the document's length over the mean length, and the weight falls with
the share of documents that hold the term.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import Words, slices
from crashlens.operators.staging import staged

BLOCK = 128
#: Terms are runs of ASCII letters and digits and of any character beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
APART = np.ones(256, bool)
APART[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_INDEX = """segment long, term string, n_documents long, postings binary, ends array<int>, last_document array<int>,
most_occurrences array<int>, least_length array<int>, ids array<{id}>, lengths array<int>"""


def build_index(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", segment_bytes: int = 8 << 20
) -> DataFrame:
    """An inverted index of all terms of all whole texts, one row for every
    term of a segment.  A further row of each segment, with a null ``term``,
    lists its documents' ids and numbers of terms.

    A null or empty text has no terms.  Every row is a document of its own,
    repeated ones too.  Write the index to search it more than once.
    """
    docs = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def index(batches):
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", segment_bytes)):
            # Documents are numbered by id, so that equal scores go by number.
            yield from _index_segment(part + number, batch.take(pa.compute.sort_indices(batch.column(0)))).to_batches()

    return docs.mapInArrow(index, _INDEX.format(id=docs.schema["id"].dataType.simpleString()))


def _index_segment(segment: int, batch: pa.RecordBatch) -> pa.Table:
    words = Words(batch.column(1), lower=True, apart=APART)
    size, lengths = batch.num_rows, words.counts
    _, sample, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
    pairs, occurrences = np.unique(term * size + words.documents(), return_counts=True)
    term, document = pairs // size, pairs % size
    lists = np.flatnonzero(np.diff(term, prepend=-1))  # where the list of each term begins
    counts = np.diff([*lists, len(term)])
    place = np.arange(len(term)) - np.repeat(lists, counts)
    blocks = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(document, prepend=0)
    gaps[blocks] = document[blocks]
    packed, ends = _pack(np.stack([gaps, occurrences], 1).ravel())
    block_ends = ends[2 * np.append(blocks[1:], len(term)) - 1] if len(blocks) else np.empty(0, np.int64)
    list_ends = ends[2 * np.append(lists[1:], len(term)) - 1] if len(lists) else np.empty(0, np.int64)
    starts = np.append(0, list_ends)
    of_list = np.searchsorted(lists, blocks, "right") - 1
    cuts = pa.array(np.append(np.searchsorted(blocks, lists), len(blocks)), pa.int32())

    def per_block(values):
        return pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32()))

    def reduced(how, values):
        return how.reduceat(values, blocks) if len(blocks) else values

    data = words.data.tobytes()
    begin, end = words.start[sample].tolist(), words.end[sample].tolist()
    binary = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(packed)]
    terms = pa.table({
        "segment": pa.array(np.full(len(lists), segment)),
        "term": pa.array([data[a:b].decode() for a, b in zip(begin, end)], pa.string()),
        "n_documents": pa.array(counts, pa.int64()),
        "postings": pa.Array.from_buffers(pa.binary(), len(lists), binary),
        "ends": per_block(block_ends - starts[of_list]),
        "last_document": per_block(document[np.append(blocks[1:], len(term)) - 1] if len(blocks) else document),
        "most_occurrences": per_block(reduced(np.maximum, occurrences)),
        "least_length": per_block(reduced(np.minimum, lengths[document])),
        "ids": pa.nulls(len(lists), pa.list_(batch.column(0).type)),
        "lengths": pa.nulls(len(lists), pa.list_(pa.int32())),
    })
    whole = pa.array([0, size], pa.int32())
    listed = {
        "segment": pa.array([segment], pa.int64()),
        "n_documents": pa.array([np.count_nonzero(lengths)], pa.int64()),
        "ids": pa.ListArray.from_arrays(whole, batch.column(0)),
        "lengths": pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int32())),
    }
    row = pa.table({f.name: listed.get(f.name, pa.nulls(1, f.type)) for f in terms.schema})
    return pa.concat_tables([row, terms])


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes of seven bits each, low ones first, all but the
    last of a number marked; and where each number ends."""
    sizes = 1 + sum((values >> 7 * k) > 0 for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        live = sizes > k
        out[(ends - sizes)[live] + k] = (values[live] >> 7 * k & 127) | ((sizes[live] > k + 1) << 7)
    return out, ends


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Documents and occurrences of one block."""
    marked = np.frombuffer(data, np.uint8)
    last = np.flatnonzero(marked < 128)
    first = np.append(0, last[:-1] + 1)
    place = np.arange(len(marked)) - np.repeat(first, last - first + 1)
    values = np.add.reduceat((marked & 127).astype(np.int64) << 7 * place, first)
    return np.cumsum(values[::2]), values[1::2]


class Segment:
    """The lists of one segment that queries ask for."""

    def __init__(self, rows: pa.Table, n_documents: int, n_terms: int):
        listed = rows.filter(pa.compute.is_null(rows["term"]))
        self.ids = listed["ids"].combine_chunks().flatten()
        self.share = lambda length: 75 + 25 * length.astype(np.int64) * n_documents // max(n_terms, 1)
        self.shares = self.share(listed["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False))
        self.rows = rows.filter(pa.compute.is_valid(rows["term"])).combine_chunks()
        self.at = {term: k for k, term in enumerate(self.rows["term"].to_pylist())}
        self.bounds, self.read = {}, {}

    def _numbers(self, column: str, row: int) -> np.ndarray:
        return self.rows[column][row].values.to_numpy(zero_copy_only=False)

    def blocks(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        """The last document of every block, and the most that the term adds to
        a score there for each point of its weight."""
        if term not in self.bounds:
            row = self.at[term]
            most = _part(self._numbers("most_occurrences", row), self.share(self._numbers("least_length", row)))
            self.bounds[term] = self._numbers("last_document", row), most
        return self.bounds[term]

    def block(self, term: str, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if (term, number) not in self.read:
            row = self.at[term]
            ends = self._numbers("ends", row)
            data = self.rows["postings"][row].as_buffer()[int(ends[number - 1]) if number else 0 : int(ends[number])]
            documents, occurrences = _unpack(data)
            self.read[term, number] = documents, _part(occurrences, self.shares[documents])
        return self.read[term, number]

    def best(self, terms: list[str], weights: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for weighted terms, and their scores."""
        lists = [(w * int(self.blocks(t)[1].max()), t, w) for t, w in zip(terms, weights) if t in self.at and w]
        lists.sort(reverse=True)
        left = np.append(np.cumsum([bound for bound, _, _ in lists][::-1])[::-1], 0)
        scores, least, essential = np.zeros(len(self.shares), np.int64), 1, 0
        while left[essential] >= least:  # documents found only in the lists left could still rank
            _, term, weight = lists[essential]
            for number in range(len(self.blocks(term)[0])):
                documents, part = self.block(term, number)
                scores[documents] += weight * part
            essential += 1
            least = max(least, _kth(scores, k))
        found = np.flatnonzero(scores + left[essential] >= least)
        scores = scores[found]

        # What the block that would hold each document could add, for every list left.
        rest = lists[essential:]
        held = np.empty((len(rest), len(found)), np.int64)
        bounds = np.zeros((len(rest) + 1, len(found)), np.int64)
        for n, (_, term, weight) in enumerate(rest):
            last, most = self.blocks(term)
            held[n] = np.searchsorted(last, found)
            bounds[n] = weight * np.append(most, 0)[held[n]]
        bounds = np.cumsum(bounds[::-1], 0)[::-1]
        for n, (_, term, weight) in enumerate(rest):
            live = scores + bounds[n] >= least
            found, scores, held, bounds = found[live], scores[live], held[:, live], bounds[:, live]
            for number in np.unique(held[n][bounds[n] > bounds[n + 1]]):
                documents, part = self.block(term, number)
                inside = np.flatnonzero(held[n] == number)
                at = np.minimum(np.searchsorted(documents, found[inside]), len(documents) - 1)
                scores[inside] += weight * part[at] * (documents[at] == found[inside])
            least = max(least, _kth(scores, k))
        order = np.lexsort((found, -scores))[:k]
        order = order[scores[order] > 0]
        return found[order], scores[order]


def _part(occurrences: np.ndarray, share: np.ndarray) -> np.ndarray:
    occurrences = occurrences.astype(np.int64)
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * share)


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[-k]) if len(scores) >= k else 0


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "item_id", text_column: str = "text", block_queries: int = 1000
) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id``, ``rank`` from 1,
    ``id`` and ``score``.

    Only scores above 0 rank; equal scores go by ascending id.  A query with a
    null or empty text finds nothing.  Rows that share a query id are one
    query, by the smallest of their texts.  ``index`` is read several times,
    so it should be a stored table.
    """
    spark = index.sparkSession
    n_documents, n_terms = index.filter("term is null").agg(
        F.sum("n_documents"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    ).first()
    if not n_documents:
        n_documents = n_terms = 0
    asked = queries.groupBy(F.col(f"`{id_column}`").alias("query_id")).agg(F.min(f"`{text_column}`").alias("text"))
    low = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = staged(
        asked.select("query_id", F.explode(F.regexp_extract_all(low, F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("query_id", "term").agg(F.count("*").alias("times")),
        "ranked_search",
    )
    lists = staged(index.join(terms.select("term").distinct(), "term", "left_semi").select(*index.columns), "ranked_search")
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.sum("n_documents") + 1)))
    weights = lists.groupBy("term").agg(weight.alias("weight"))

    # Queries go to every segment in blocks of bounded size.
    blocks = terms.select("query_id").distinct().count() // block_queries + 1
    packed = staged(
        terms.join(weights, "term").groupBy("query_id")
        .agg(F.collect_list("term").alias("terms"), F.collect_list(F.col("weight") * F.col("times")).alias("weights"))
        .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")),
        "ranked_search",
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    listed = index.filter("term is null")
    left = listed.unionByName(lists).select("*", every)
    right = listed.select(F.col("segment").alias("to"), every).join(packed, "block")
    ids, queries_ids = index.schema["ids"].dataType.elementType.simpleString(), packed.schema["query_id"].dataType.simpleString()

    def rank(rows, asked):
        out = {"query_id": [], "id": [], "score": []}
        segment = Segment(rows, n_documents, n_terms)
        for row, (terms, weights) in enumerate(zip(asked["terms"].to_pylist(), asked["weights"].to_pylist())):
            found, scores = segment.best(terms, weights, k)
            out["query_id"].append(np.full(len(found), row))
            out["id"].append(found)
            out["score"].append(scores)
        query, found, scores = (pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in out.values())
        return pa.table({"query_id": asked["query_id"].take(query), "id": segment.ids.take(found), "score": scores})

    ranked = left.groupBy("segment", "block").cogroup(right.groupBy("to", "block")).applyInArrow(
        rank, f"query_id {queries_ids}, id {ids}, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    index = staged(build_index(spark.read.parquet(f"{tables_dir}/documents.parquet")), "ranked_search")
    found = search_index(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), k=20)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
