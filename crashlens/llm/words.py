"""Words of whole Arrow columns as numpy arrays.

A word is a run of bytes other than ASCII white space (``\\x20``,
``\\x09``-``\\x0D``).  UTF-8 never uses those bytes inside a longer character,
so words can be cut and hashed on the raw column buffer, without making a
Python string of each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Rows of a slice at most, so that their numbers fit in 16 bits.
MOST_ROWS = 50_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``most_bytes`` of text; a
    longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index(column))
        size = np.concatenate([[0], np.cumsum(text_lengths(text))])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, min(at + MOST_ROWS, int(np.searchsorted(size, size[at] + most_bytes, "right")) - 1))
            yield batch.slice(at, end - at)
            at = end


def text_lengths(text: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    return np.asarray(pa.compute.fill_null(pa.compute.binary_length(text), 0), np.int64)


class Words:
    """The words of a column of texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; word ``w`` is
    ``data[start[w]:end[w]]``.  Null counts as an empty text.  ``lower`` puts
    A-Z in lower case first; ``apart`` marks the bytes that separate words.
    """

    def __init__(self, text: pa.Array, lower: bool = False, apart: np.ndarray = SPACE):
        text = pa.compute.fill_null(text, "").cast(pa.large_string())
        text = pa.concat_arrays([text])  # without the offset of a slice
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        raw = text.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
        self.bounds = offsets - offsets[0]
        self.data = LOWER[data] if lower else data
        inside = ~apart[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.bounds[:-1][np.diff(self.bounds) > 0]
        begins[cuts] = inside[cuts]
        ends[cuts[1:] - 1] = inside[cuts[1:] - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, eight bytes at a time."""
        length = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        out = length.astype(np.uint64) * _ODD
        at, left, live = self.start.copy(), length.copy(), np.arange(len(length))
        while len(live):
            out[live] = mix(out[live] ^ (eight[at] & _MASKS[np.minimum(left, 8)]))
            on = left > 8
            at, left, live = at[on] + 8, left[on] - 8, live[on]
        return out

    def documents(self) -> np.ndarray:
        """For every word, the row of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> np.ndarray:
        """For every word, whether ``size`` words of its text begin there."""
        return np.arange(len(self.start)) + size <= np.repeat(self.first[1:], self.counts)


def ngram_hashes(words: np.ndarray, size: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """For every position, the hash of the ``size`` values that begin there, in
    order.  Positions too near the end hold values of no meaning."""
    powers, out, done = words, np.zeros(len(words), np.uint64), 0
    step, power, by = 1, factor % 2**64, 1
    rest = size
    while rest:
        if rest & 1:  # append a run of `step` values to what is there
            out = out + ahead(powers, done) * np.uint64(by)
            by, done = by * power % 2**64, done + step
        rest >>= 1
        if rest:
            powers = powers + ahead(powers, step) * np.uint64(power)
            step, power = step * 2, power * power % 2**64
    return mix(out)


def ahead(x: np.ndarray, by: int) -> np.ndarray:
    """``x`` moved ``by`` places to the front, filled with zeros."""
    if not by:
        return x
    out = np.zeros_like(x)
    if by < len(x):
        out[:-by] = x[by:]
    return out


def text_column(batch: pa.RecordBatch, column: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(column))
