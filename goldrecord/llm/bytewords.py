"""Words of a batch of texts as numpy arrays, taken from Arrow's UTF-8 buffer.

A byte table says which bytes belong to words. Words are found and hashed for
the whole batch at once, without a Python object per word. ASCII capitals are
lower-cased. Two different words share a 64-bit hash about once in 2**64 pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Digits, ASCII letters and everything beyond ASCII make words.
ALPHANUMERIC = np.array(
    [b >= 0x80 or chr(b).isalnum() for b in range(256)], dtype=np.uint8)
#: Everything but ASCII white space makes words.
NON_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)], dtype=np.uint8)

BLOCK_BYTES = 1 << 20
_HASH_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


class Words(NamedTuple):
    """One entry per word: its hash, its text's row, and its bytes in `data`."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words_of(column: pa.Array, classes: np.ndarray = ALPHANUMERIC, lower: bool = True) -> Words:
    """All words of the texts of `column`, in order.

    `classes` gives each byte a class. Class 0 separates words; a word also ends
    between classes whose exclusive or is 3. Without `lower`, capitals count as they are.
    """
    data, offsets = utf8(column)
    data = LOWER[data] if lower else data
    kinds = classes[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[0], kinds[:-1]]) if len(data) else kinds
    begins = (kinds != 0) & ((before == 0) | ((kinds ^ before) == 3) | first[:-1])
    start = np.flatnonzero(begins)
    stops = np.concatenate([(kinds == 0) | begins | first[:-1], [True]])[1:] & (kinds != 0)
    end = np.flatnonzero(stops) + 1
    hashes = np.empty(len(start), np.uint64)
    if len(start):
        longest = int((end - start).max())
        size = max(min(_HASH_BYTES, len(data)), longest)
        power, inverse = _powers(size, _STEP), _powers(size, pow(_STEP, -1, 2**64))
        done = 0
        while done < len(start):
            base = start[done]
            stop = max(done + 1, int(np.searchsorted(end, base + size, "right")))
            part = data[base:end[stop - 1]]
            values = _BYTE_VALUES[part] * power[:len(part)]
            values[kinds[base:end[stop - 1]] == 0] = 0
            at = start[done:stop] - base
            hashes[done:stop] = np.add.reduceat(values, at) * inverse[at]
            done = stop
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(mix(hashes), row, start, end, data, offsets)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words within a text, and where each run starts in `words`."""
    if len(words.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words.hash) - n + 1
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_STEP) + words.hash[i:i + size])
    at = np.flatnonzero(words.row[:size] == words.row[n - 1:])
    return out[at], at


def long_ngrams(words: Words, n: int) -> np.ndarray:
    """Hashes of the `n` words from each word on, also across the ends of texts; fewer steps than `ngrams`."""
    out, width = words.hash, 1
    while width < n:
        step = min(width, n - width)
        out = mix(out[:-step] * np.uint64(_STEP) + out[step:])
        width += step
    return out


def slices(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES):
    """The rows of `batch` in slices whose texts hold about `limit` bytes; one text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
