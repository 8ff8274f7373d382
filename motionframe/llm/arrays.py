"""Words of many documents as flat numpy arrays.

The operators that hash every word of a corpus read Arrow batches and work on
whole columns: one array of word hashes for many documents, with the offsets at
which each document begins.  Word hashes are 64-bit and depend on the bytes of
the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once by one task, which bounds its memory.
PIECE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """256 output bytes by input byte: a space for a separator, else the (lower-cased) byte."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0x20
    return table


_SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of anything but ASCII white space.
AS_WRITTEN = byte_table(_SPACES, lower=False)
AS_WRITTEN_LOWER = byte_table(_SPACES, lower=True)
#: Words are runs of digits, letters a-z and non-ASCII characters, after lower-casing A-Z.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


@dataclass
class Words:
    """Hashes of all words, and ``starts``: the first word of each document, plus the end."""

    hashes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes at most, one long text excepted."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array, table: np.ndarray) -> Words:
    """Split texts into words by ``table`` and hash them; a null text has none."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds -= bounds[0]
    letters = table[raw]
    inside = letters != 0x20
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_start = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[at_start] = inside[at_start]
    first = np.flatnonzero(begins)
    starts = np.searchsorted(first, bounds)
    if not len(first):
        return Words(np.zeros(0, np.uint64), starts)
    gaps = np.concatenate(([0], np.cumsum(inside, dtype=np.int32)))
    word_offsets = np.append(gaps[first], gaps[-1]).astype(np.int32)
    found = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(word_offsets), pa.py_buffer(letters[inside])])
    coded = found.dictionary_encode()
    distinct = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return Words(distinct[coded.indices.to_numpy()], starts)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive values, by its first position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _BASE
        total += hashes[k : n + k]
    return mix(total)


def whole_runs(found: Words, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` words lies within one document."""
    room = np.repeat(found.starts[1:], found.counts) - np.arange(len(found.hashes))
    return np.flatnonzero(room >= length)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the length of each list."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
