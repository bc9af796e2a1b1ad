"""Vectorised hashes of the words in a column of texts, for use inside tasks.

A word is a run of characters other than the ASCII white space
``\\x20\\x09-\\x0D``. Whole columns are hashed with numpy on their UTF-8
buffer, so a task never builds a Python string per word. All hashes are
64-bit and depend on the word's bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ROLL = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLOCK = 1 << 20  # bytes hashed at once; bounds the working arrays

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, 2 * len(_powers[i])), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Words:
    """The words of a column of texts.

    ``hashes``: one per word, in order. ``first``: for text i, its words are
    ``first[i]:first[i + 1]``. ``begin``/``end``: byte range of each word in
    ``data``, the concatenated UTF-8 texts; ``bounds``: those of each text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
        data = _LOWER[data] if lower else data
        bounds = offsets - offsets[0]
        self.data, self.bounds = data, bounds
        inside = ~_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[filled] = inside[filled]
        last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
        ends[last] = inside[last]
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, bounds)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.begin), np.uint64)
        i = 0
        while i < len(out):
            # whole words starting within one block of bytes
            j = max(i + 1, int(np.searchsorted(self.begin, self.begin[i] + _BLOCK)))
            low, high = self.begin[i], self.end[j - 1]
            power, inverse = _power_tables(int(high - low))
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data[low:high]] * power, out=total[1:])
            begin, end = self.begin[i:j] - low, self.end[i:j] - low
            out[i:j] = mix((total[end] - total[begin]) * inverse[begin])
            i = j
        return out

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def without(self, removed: np.ndarray, texts: pa.ChunkedArray) -> pa.Array:
        """``texts`` (the column given) without the words marked in
        ``removed`` and the white space after them; nulls stay null."""
        stop = np.minimum(np.append(self.begin[1:], len(self.data)), np.repeat(self.bounds[1:], np.diff(self.first)))
        change = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(change, self.begin[removed], 1)
        np.add.at(change, stop[removed], -1)
        keep = np.cumsum(change[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[self.bounds]
        cut = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[keep])
        )
        return pc.if_else(texts.combine_chunks().is_valid(), cut, None).cast(pa.string())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``width`` words inside one text."""
        if len(self.hashes) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        rolled = roll(self.hashes, width)
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        start = np.flatnonzero(room >= width)
        return start, rolled[start]


def roll(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values, by doubling the length."""
    done, length, part, size, rest = None, 0, h, 1, width
    while True:
        if rest & 1:
            if done is None:
                done = part
            else:
                n = len(h) - length - size + 1
                done = done[:n] * np.uint64(pow(_ROLL, size, 1 << 64)) + part[length : length + n]
            length += size
        rest >>= 1
        if not rest:
            return mix(done)
        n = len(part) - size
        part = part[:n] * np.uint64(pow(_ROLL, size, 1 << 64)) + part[size:]
        size *= 2


def slices(
    batches: Iterator[pa.RecordBatch], text_col: str, limit: int = 1 << 20, rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``rows`` rows with about ``limit``
    bytes of text each (at least one row), so that memory does not follow the
    batch size."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size) // limit
        block = np.arange(batch.num_rows) // rows
        cuts = [0, *(np.flatnonzero(np.diff(part) | np.diff(block)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
        pa.default_memory_pool().release_unused()
