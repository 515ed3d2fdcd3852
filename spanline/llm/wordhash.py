"""Words of many texts as numpy arrays, with 64-bit hashes of words and word runs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend on the word's bytes only, so they agree between tasks.
Work goes in slices of bounded size, so that a large Arrow batch never has all its
intermediate arrays in memory at once.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one slice of documents may hold; a longer document is a slice alone.
SLICE_BYTES = 2 << 20
#: Bytes hashed at once; a longer word is hashed alone.
HASH_BYTES = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
RUN_BASE = np.uint64(0xD6E8FEB86659FD93)

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything but ASCII letters, digits and bytes of other characters.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class Words(NamedTuple):
    """Words of consecutive documents; document i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def without(self, gone: np.ndarray, document: int) -> str:
        """A document's text without the words that ``gone`` marks; a space stands where words were removed."""
        first, last = self.bounds[document], self.bounds[document + 1]
        left = np.concatenate([[False], ~gone[first:last], [False]])
        edges = np.flatnonzero(left[1:] != left[:-1])
        begins, ends = self.starts[first + edges[::2]], self.ends[first + edges[1::2] - 1]
        return b" ".join([self.data[a:b].tobytes() for a, b in zip(begins, ends)]).decode()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS = powers(BASE, HASH_BYTES + 1), powers(INVERSE, HASH_BYTES + 1)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words, by prefix sums modulo 2^64."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + HASH_BYTES, "right")))
        size = int(ends[to - 1] - origin)
        up, down = POWERS if size <= HASH_BYTES else (powers(BASE, size + 1), powers(INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[origin : origin + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        first, last = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (sums[last] - sums[first]) * down[first]
        at = to
    return mixed(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values, by doubling; entry i covers i to i + length - 1."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    total, covered, block, size = None, 0, hashes, 1
    while size <= length:
        if length & size:
            if total is None:
                total = block
            else:
                n = len(hashes) - covered - size + 1
                total = total[:n] + block[covered : covered + n] * np.uint64(pow(int(RUN_BASE), covered, 1 << 64))
            covered += size
        if size * 2 <= length:
            block = block[: len(block) - size] + block[size:] * np.uint64(pow(int(RUN_BASE), size, 1 << 64))
        size *= 2
    return mixed(total)


def words_of(texts: pa.Array, fold_case: bool = False, between: np.ndarray = SPACES) -> Words:
    """Words of an Arrow string array, parted by the bytes ``between``; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold_case:
        data = FOLD[data]
    inside = ~between[data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, hash_words(data, starts, ends), np.searchsorted(starts, offsets), offsets)


#: Hands freed memory back to the system, where the C library can.
TRIM = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have at most SLICE_BYTES together."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(lengths, dtype=np.int64), 0
    while at < batch.num_rows:
        used = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, used + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to
    TRIM(0)  # worker processes are reused, so what one stage leaves would weigh on the next
