"""Exact Jaccard join of texts on their word n-grams.

A size-aware join: which candidates a set can have depends on its size, and
so does the cheapest way to find them.

* Light sets are so small that a partner differs by one element at most.
  Every subset that lacks one element is enumerated; partners share one.
* Heavy sets are entered in the inverted lists of their rarest elements, as
  many as it takes for partners to meet in one.  The lists are scanned.

The boundary is where enumerating subsets starts to cost more than scanning
lists of the length that the corpus has.  Sets with too many elements of their
own are set aside before.

Sets that share a list entry, directly or over others, form a cluster.  Stock
sentences can hold thousands of texts together that are no copies, so large
clusters are divided: elements are dealt to one part more than partners may
differ in, and only sets that agree on a whole part stay together.  The sets
of a cluster are then compared exactly, in chunks, so that a cluster of many
thousand near copies is the work of many tasks, and links are never written
out as pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import Words, mix, ngram_hashes, slices, text_column
from crashlens.operators.components import connected_components
from crashlens.operators.staging import staged

#: Sets of a cluster that are compared with as many others at once.
CHUNK = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """The distinct n-grams of each text; a shorter text is one n-gram."""

    def __init__(self, text: pa.Array, size: int):
        words = Words(text, lower=True)
        hashes, row = words.hashes(), words.documents()
        full = words.windows(size)
        values, owners = [ngram_hashes(hashes, size)[full]], [row[full]]
        for short in range(1, size):
            chosen = np.flatnonzero(words.counts == short)
            values.append(ngram_hashes(hashes, short)[words.first[chosen]] ^ np.uint64(short))
            owners.append(chosen)
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        self._keep(values[new], owners[new], len(text))

    def _keep(self, values: np.ndarray, owners: np.ndarray, rows: int) -> None:
        self.values, self.owners = values, owners
        self.counts = np.bincount(owners, minlength=rows).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts

    @classmethod
    def stored(cls, elements: pa.Array) -> ShingleSets:
        """Sets that :meth:`packed` has written."""
        rows, sets = elements.to_pylist(), cls.__new__(cls)
        owners = np.repeat(np.arange(len(rows)), [len(x) // 8 for x in rows])
        sets._keep(np.frombuffer(b"".join(rows), np.uint64), owners, len(rows))
        return sets

    def packed(self) -> list[bytes]:
        return [self.values[a : a + n].tobytes() for a, n in zip(self.first, self.counts)]


def most_different(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """In how many elements partners of up to ``size`` elements may differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def light_limit(percent: int, list_length: float) -> int:
    """The largest set that is handled as light.

    Partners up to this size differ in one element at most, and a set has no
    more subsets to write than its prefix has list entries to scan, if lists
    are ``list_length`` long on average.
    """
    size = 0
    while most_different(size + 1, percent) < 2 and size + 2 <= list_length * prefix_length(size + 1, percent):
        size += 1
    return size


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's rarest elements hold at least one of any partner's rarest."""
    return size - (size * percent + 99) // 100 + 1


def candidate_keys(sets: ShingleSets, frequency: np.ndarray, percent: int, light: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the rows that have them; partners share one at least.

    ``frequency`` is that of each element in all sets; elements are ordered by
    it, rarest first.  Sets of up to ``light`` elements are light.
    """
    values = mix(sets.values ^ _STEP)
    total = np.zeros(len(sets.counts), np.uint64)
    np.add.at(total, sets.owners, values)
    filled = np.flatnonzero(sets.counts)
    small = sets.counts[sets.owners] <= light
    keys = [mix(total[filled]), mix(total[sets.owners[small]] - values[small])]  # whole sets, and subsets without one element
    rows = [filled, sets.owners[small]]

    order = np.lexsort((sets.values, frequency, sets.owners))
    place = np.arange(len(order)) - np.repeat(sets.first, sets.counts)
    listed = (place < prefix_length(sets.counts, percent)[sets.owners]) & (frequency[order] > 1)
    listed &= 100 * sets.counts[sets.owners] >= percent * (light + 1)
    return np.concatenate([*keys, sets.values[order][listed]]), np.concatenate([*rows, sets.owners[listed]])


def part_keys(sets: ShingleSets, percent: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of whole parts of sets, and the rows that have them; partners
    share one at least.

    Partners that differ in d elements agree on one of d + 1 parts.  Sizes are
    sorted into levels so wide that partners are on the same or on neighbouring
    levels; every set has keys for its own level and the next.
    """
    bounds = [0, 1]
    while bounds[-2] < sets.counts.max(initial=0):
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    bounds, filled = np.array(bounds), np.flatnonzero(sets.counts)
    values = mix(sets.values + np.uint64(seed) * _STEP)
    keys, rows = [], []
    for above in (0, 1):
        level = np.searchsorted(bounds, sets.counts[filled]) + above
        parts = np.zeros(len(sets.counts), np.int64)
        parts[filled] = most_different(bounds[level], percent) + 1
        first = np.cumsum(parts) - parts
        owner = np.repeat(np.arange(len(parts)), parts)
        place = np.arange(len(owner)) - first[owner]
        content = np.zeros(len(owner), np.uint64)
        np.add.at(content, first[sets.owners] + (values % parts[sets.owners].astype(np.uint64)).astype(np.int64), mix(values))
        name = np.repeat(level, parts[filled]).astype(np.uint64) << np.uint64(40)
        keys.append(mix(content ^ mix(name + place.astype(np.uint64))))
        rows.append(owner)
    return np.concatenate(keys), np.concatenate(rows)


def _packed(bucket: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The values of each bucket as bytes: one row per bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    cuts = [0, *cuts, len(bucket)] if len(bucket) else [0]
    return bucket[cuts[:-1]].astype(np.int64), [[c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])] for c in columns]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _partnered(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Ids of the documents that may have a partner.

    Of a set of n elements, a partner lacks (1 - similarity) n at most.  So a
    set with more elements that no other has is done with.  That is counted on
    a part of all elements, chosen by hash, two and a half times as many as
    may be lacking.  Elements that a slice of documents has twice are sent
    once for the slice; equal 32-bit hashes only let more sets pass.
    """
    part = np.uint64(min(250 * (100 - percent), 10_000))
    everywhere = np.uint16(0xFFFF)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = ShingleSets(text_column(batch, "text"), size)
            values = mix(sets.values + _STEP)
            chosen = values % np.uint64(10_000) < part
            found, at, often = np.unique(values[chosen], return_index=True, return_counts=True)
            owner = np.where(often > 1, everywhere, sets.owners[chosen][at].astype(np.uint16))
            number, (elements, owners) = _packed(_bucket(found, buckets), found.astype(np.uint32), owner)
            ids, lacking = np.asarray(batch.column(0)), sets.counts * (100 - percent) // 100
            lacking[sets.counts == 0] = -1  # an empty set has no partner
            name = uuid.uuid4().int >> 65
            yield pa.record_batch([
                pa.array([name] * (len(number) + 1), pa.int64()), pa.array([-1, *number], pa.int64()),
                pa.array([ids.tobytes(), *elements], pa.binary()), pa.array([lacking.tobytes(), *owners], pa.binary()),
            ], ["slice", "bucket", "elements", "owners"])

    def alone(table):
        elements = [np.frombuffer(x, np.uint32) for x in table["elements"].to_pylist()]
        owners = [np.frombuffer(x, np.uint16) for x in table["owners"].to_pylist()]
        _, back, often = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
        single = np.split(often[back] == 1, np.cumsum([len(x) for x in elements])[:-1])
        counts = [np.bincount(o[s & (o != everywhere)]).astype(np.uint32).tobytes() for o, s in zip(owners, single)]
        return pa.table({"slice": table["slice"], "alone": pa.array(counts, pa.binary())})

    def decide(directory, counts):
        ids = np.frombuffer(directory["elements"][0].as_py(), np.int64)
        total = np.zeros(len(ids), np.int64)
        for row in counts["alone"].to_pylist():
            part = np.frombuffer(row, np.uint32)
            total[: len(part)] += part
        return pa.table({"id": np.unique(ids[total <= np.frombuffer(directory["owners"][0].as_py(), np.int64)])})

    sent = staged(docs.mapInArrow(send, "slice long, bucket long, elements binary, owners binary"), "jaccard")
    counts = sent.filter("bucket >= 0").groupBy("bucket").applyInArrow(alone, "slice long, alone binary")
    decided = sent.filter("bucket < 0").groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(decide, "id long")
    return decided.distinct()


def _frequencies(sets: DataFrame, buckets: int) -> DataFrame:
    """For each slice, the elements that more than one set has, and in how many."""

    def send(key, table):
        elements = np.frombuffer(b"".join(table["elements"].to_pylist()), np.uint64)
        found, often = np.unique(elements, return_counts=True)
        number, (packed, counts) = _packed(_bucket(found, buckets), found, often.astype(np.uint32))
        return pa.table({
            "bucket": pa.array(number), "slice": pa.array([key[0].as_py()] * len(number), pa.int64()),
            "found": pa.array(packed, pa.binary()), "often": pa.array(counts, pa.binary()),
        })

    def add(table):
        sent = [np.frombuffer(x, np.uint64) for x in table["found"].to_pylist()]
        often = np.concatenate([np.frombuffer(x, np.uint32) for x in table["often"].to_pylist()])
        _, back = np.unique(np.concatenate(sent), return_inverse=True)
        total = np.bincount(back, often).astype(np.uint32)[back]
        parts = np.split(total, np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({
            "slice": table["slice"], "found": pa.array([x[t > 1].tobytes() for x, t in zip(sent, parts)], pa.binary()),
            "often": pa.array([t[t > 1].tobytes() for t in parts], pa.binary()),
            "lists": pa.array([int((t > 1).sum()) for t in parts], pa.int64()),
            "entries": pa.array([int(t[t > 1].sum()) for t in parts], pa.int64()),
        })

    sent = sets.groupBy("slice").applyInArrow(send, "bucket long, slice long, found binary, often binary")
    return sent.groupBy("bucket").applyInArrow(add, "slice long, found binary, often binary, lists long, entries long")


def _listed(keys: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """List entries packed by bucket.  Of ids that share a key, only the
    smallest goes under it; the others go under a key of that id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    least = ids[first][np.cumsum(first) - 1]
    links = np.unique(np.stack([least, ids], 1)[~first & (least != ids)], axis=0)
    under = mix(links[:, 0].astype(np.uint64) + _STEP)
    keys = np.concatenate([keys[first], under, under])
    ids = np.concatenate([ids[first], links[:, 0], links[:, 1]])
    number, (packed_keys, packed_ids) = _packed(_bucket(keys, buckets), keys, ids)
    return pa.table({"bucket": pa.array(number), "keys": pa.array(packed_keys, pa.binary()), "ids": pa.array(packed_ids, pa.binary())})


def _keyed(percent: int, light: int, buckets: int):
    """Enters the sets of each slice in the lists of their keys."""

    def keyed(table, frequencies):
        sets = ShingleSets.stored(table["elements"])
        found = np.frombuffer(b"".join(frequencies["found"].to_pylist()), np.uint64)
        often = np.frombuffer(b"".join(frequencies["often"].to_pylist()), np.uint32)
        order = np.argsort(found)
        found, often = np.append(found[order], np.uint64(2**64 - 1)), np.append(often[order], np.uint32(1))
        place = np.minimum(np.searchsorted(found, sets.values), len(found) - 1)
        keys, rows = candidate_keys(sets, np.where(found[place] == sets.values, often[place], 1), percent, light)
        return _listed(keys, table["id"].to_numpy()[rows], buckets)

    return keyed


def _scan(table):
    """Links every document of a list to the list's smallest id."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    least = ids[first][np.cumsum(first) - 1]
    links = np.unique(np.stack([least, ids], 1)[least != ids], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def compare_sets(ids: np.ndarray, sets: list[np.ndarray], weight: np.ndarray, side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the smallest id that it is connected to by links among
    these sets, and the weight of the sets it is linked to.

    ``side`` is 0 or 1; if both occur, only sets of different sides are compared.
    """
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    elements, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    row, column = row[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (size[:, None] + size - common)
    if side.any() and not side.all():
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    root = ids.copy()
    while True:
        near = np.where(linked, root, np.iinfo(np.int64).max).min(1)
        if (near >= root).all():
            return root, linked @ weight
        root = np.minimum(root, near)


def _compare(percent: int):
    def compare(table):
        columns = {c: table[c].to_numpy() for c in ("id", "cluster", "low", "high", "chunk", "copies")}
        sets = [np.frombuffer(x, np.uint64) for x in table["elements"].to_pylist()]
        order = np.lexsort((columns["high"], columns["low"], columns["cluster"]))
        group = np.stack([columns[c][order] for c in ("cluster", "low", "high")], 1)
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
        out = []
        for rows in np.split(order, cuts):
            side = (columns["chunk"][rows] != columns["low"][rows]).astype(int)
            out.append((columns["id"][rows], *compare_sets(columns["id"][rows], [sets[r] for r in rows], columns["copies"][rows], side, percent)))
        ids, roots, links = (np.concatenate(x) for x in zip(*out))
        return pa.table({"id": ids, "root": roots, "links": links.astype(np.int64)})

    return compare


def jaccard_components(
    documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", size: int = 3, percent: int = 90
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct n-grams of
    ``size`` words, A-Z in lower case), ``n_links`` (documents with a Jaccard
    similarity of at least ``percent``) and ``component_id``, the smallest id
    that links lead to, itself included.

    A text of fewer words is one n-gram.  Null or empty text has none and is
    linked with nothing.  Ids are whole numbers; rows that share an id count
    as one node.  A row without an id is linked with nothing and has a null
    component.  Other columns are not read.
    """
    docs = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column_name}`").alias("text"))
    known = docs.filter("id is not null")
    buckets = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (16 << 20) + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = ShingleSets(text_column(batch, "text"), size)
            name = pa.array([uuid.uuid4().int >> 65] * batch.num_rows, pa.int64())
            yield pa.record_batch([batch.column(0), name, pa.array(sets.packed(), pa.binary())], ["id", "slice", "elements"])

    partnered = staged(_partnered(known, size, percent, buckets), "jaccard")
    # A merge join at every size: the ids grow with the input, so they are never broadcast.
    sets = known.join(partnered.hint("merge"), "id").select("id", "text").mapInArrow(gather, "id long, slice long, elements binary")
    sets = staged(sets.withColumn("digest", F.sha2("elements", 256)), "jaccard")
    frequencies = staged(_frequencies(sets.select("slice", "elements"), buckets), "jaccard")
    length = frequencies.agg(F.try_divide(F.sum("entries"), F.sum("lists"))).first()[0] or 0
    keyed = sets.groupBy("slice").cogroup(frequencies.select("slice", "found", "often").groupBy("slice")).applyInArrow(
        _keyed(percent, light_limit(percent, length), buckets), "bucket long, keys binary, ids binary"
    )
    candidates = keyed.groupBy("bucket").applyInArrow(_scan, "a long, b long")
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")

    members = staged(sets.select("id", "digest").distinct().join(clusters, "id"), "jaccard")
    same = members.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min("cluster").alias("cluster"))
    same = staged(same, "jaccard")
    for seed in (1, 2):  # two sets that agree on an empty part by chance hardly do so twice
        same = _divided(sets, same, percent, seed, buckets)
    tasks = _in_chunks(sets, same).groupBy("task").applyInArrow(_compare(percent), "id long, root long, links long")
    compared = staged(tasks, "jaccard")

    parts = connected_components(compared.select(F.col("root").alias("a"), F.col("id").alias("b")))
    degree = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = same.join(degree, same.first_id == degree.id, "left").drop("id").join(parts, F.col("first_id") == parts.id, "left")
    classes = staged(classes.select(
        "digest", F.coalesce("component", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    ), "jaccard")
    found = staged(members.select("id", "digest").join(classes, "digest").groupBy("id").agg(
        F.min("component_id").alias("component_id"), F.max("n_links").alias("n_links")
    ), "jaccard")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column(0), pa.array(ShingleSets(text_column(batch, "text"), size).counts)], ["id", "n_shingles"])

    counted = docs.mapInArrow(count, "id long, n_shingles long").join(found, "id", "left")
    return counted.select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _divided(sets: DataFrame, same: DataFrame, percent: int, seed: int, buckets: int) -> DataFrame:
    """``same`` with clusters of more than a chunk divided into clusters of
    sets that agree on a part, directly or over others."""
    large = same.groupBy("cluster").count().filter(F.col("count") > CHUNK).select("cluster")
    crowded = sets.join(same.join(large, "cluster").withColumnRenamed("first_id", "id").hint("merge"), ["id", "digest"])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "elements"):
            keys, rows = part_keys(ShingleSets.stored(batch.column(2)), percent, seed)
            keys = mix(keys ^ mix(np.asarray(batch.column(1)).astype(np.uint64))[rows])
            yield from _listed(keys, np.asarray(batch.column(0))[rows], buckets).to_batches()

    entries = crowded.select("id", "cluster", "elements").mapInArrow(enter, "bucket long, keys binary, ids binary")
    parts = connected_components(entries.groupBy("bucket").applyInArrow(_scan, "a long, b long"))
    divided = same.join(large.withColumn("crowded", F.lit(True)), "cluster", "left").join(parts, same.first_id == parts.id, "left")
    cluster = F.when(F.col("crowded"), F.coalesce("component", "first_id")).otherwise(F.col("cluster"))
    return staged(divided.select("digest", "first_id", "copies", cluster.alias("cluster")), "jaccard")


def _in_chunks(sets: DataFrame, same: DataFrame) -> DataFrame:
    """Deals one of each group of equal sets to a chunk of its cluster, and
    every two chunks to a task.  Several small clusters share a task, and a set
    alone in its cluster has none."""
    sizes = same.groupBy("cluster").agg(F.count("*").alias("sets")).filter("sets > 1")
    sizes = staged(sizes.select("cluster", F.ceil(F.col("sets") / CHUNK).alias("chunks")), "jaccard")
    tasks = ceil((sizes.agg(F.sum(F.col("chunks") * F.col("chunks"))).first()[0] or 0) / 16) + 1
    dealt = same.join(sizes, "cluster").withColumnRenamed("first_id", "id").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    dealt = sets.join(dealt.hint("merge"), ["id", "digest"])
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    task = F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(tasks))
    return dealt.select(task.alias("task"), "id", "cluster", "low", "high", "chunk", "copies", "elements")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = jaccard_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", "n_links")
