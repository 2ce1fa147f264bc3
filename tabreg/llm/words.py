"""Words of Arrow text columns as NumPy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words never span two texts. All functions take whole texts; callers bound
memory by handing over a few megabytes at a time (``text_slices``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
SLICE_BYTES = 4_000_000
LONG_WORD = 256

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """Word i of the column is ``data[start[i]:end[i]]``; text t has words first[t] to first[t+1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, bounds = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    filled = np.flatnonzero(np.diff(bounds))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    at = bounds[:-1][filled]
    begins[at] = inside[at]
    at = bounds[1:][filled] - 1
    ends[at] = inside[at]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds), bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """One-to-one scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h = (h ^ (h >> np.uint64(29))) * _ODD2
    return h ^ (h >> np.uint64(32))


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    data, start, end = words.data, words.start, words.end
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    h = mix(length.astype(np.uint64) + np.uint64(seed))
    h = mix(h ^ (eight[start] & _LOW_BYTES[np.minimum(length, 8)]))
    rest = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    done = 8
    while len(rest):
        part = eight[start[rest] + done] & _LOW_BYTES[np.minimum(length[rest] - done, 8)]
        h[rest] = mix(h[rest] ^ part)
        done += 8
        rest = rest[length[rest] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]].tobytes(), seed)
    return h


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _ODD2 + b)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, by doubling."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, done, block, size = None, 0, hashes, 1
    while True:
        if length & size:
            out = block if out is None else join_hashes(out[:len(block) - done], block[done:])
            done += size
        if size * 2 > length:
            return out[:len(hashes) - length + 1]
        block = join_hashes(block[:-size], block[size:])
        size *= 2


def text_slices(batch: pa.RecordBatch | pa.Table, column: str, size: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into runs of rows with at most ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
    total, begin = 0, 0
    for i, n in enumerate(lengths):
        if total + n > size and i > begin:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += n
    if begin < len(lengths):
        yield batch.slice(begin)
