"""Numpy helpers for tasks that work on whole Arrow batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
#: Each byte's 64-bit value in the polynomial hash; A-Z share those of a-z in the folded table.
_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of several texts in one byte buffer: hash, first byte, end, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Pieces of the batch with at most max_bytes of text each, or one row."""
    offsets, _ = flat(batch.column(column))
    row, n = 0, batch.num_rows
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield batch.slice(row, min(end, n) - row)
        row = min(end, n)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the texts, one more than there are, and their bytes; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], content[offsets[0] : offsets[-1]]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of data[start:end] for each range; equal bytes give equal hashes in any buffer."""
    up, down = _power_tables(len(data) + 1)
    values = _VALUES[_FOLDED] if fold else _VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array, fold: bool = True, between: np.ndarray = _BLANK) -> tuple[Words, np.ndarray]:
    """Words between blanks, with A-Z hashed as a-z if fold is set, and the texts' bytes.

    ``between`` marks the 256 bytes that separate words, if not the blanks.
    """
    offsets, data = flat(texts)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = between[data]
    begins = ~blank[1:-1] & blank[:-2]
    stops = ~blank[1:-1] & blank[2:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[inner] |= ~blank[1:-1][inner]
    stops[inner - 1] |= ~blank[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hash_ranges(data, starts, ends, fold), starts, ends, np.searchsorted(starts, offsets)), data


def gather(lengths: np.ndarray, places: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Concatenation of pool[place : place + length]."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(places - (ends - lengths), lengths) + np.arange(total)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each item in their concatenation, and its end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


class WordCache:
    """Token ids by word hash, for encoders whose result for a text is that of its words in a row.

    Each distinct word is encoded once and then copied. The cache starts anew
    when it holds ``limit`` words, which bounds a worker's memory.
    """

    def __init__(self, encode, limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.places, self.lengths, self.pool = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.int32)
        self.used = 0

    def ids(self, words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids before each text."""
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > self.limit:
            self._clear()
        slots = np.fromiter(map(self.slots.get, distinct.tolist(), (-1 for _ in distinct)), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = data.tobytes()
            at = first[new]
            ids, counts = self.encode([raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            slots[new] = self._store(distinct[new], ids, counts)
        chosen = slots[inverse]
        lengths = self.lengths[chosen]
        return gather(lengths, self.places[chosen], self.pool), offsets_of(lengths)[words.first]

    def _store(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        begin, n = len(self.slots), len(hashes)
        self.slots.update(zip(hashes.tolist(), range(begin, begin + n)))
        self.pool = _room(self.pool, self.used + len(ids))
        self.places, self.lengths = _room(self.places, begin + n), _room(self.lengths, begin + n)
        self.pool[self.used : self.used + len(ids)] = ids
        self.places[begin : begin + n] = self.used + offsets_of(counts)[:-1]
        self.lengths[begin : begin + n] = counts
        self.used += len(ids)
        return np.arange(begin, begin + n)


def _room(a: np.ndarray, n: int) -> np.ndarray:
    return a if n <= len(a) else np.concatenate([a, np.zeros(max(n, 2 * len(a)) - len(a), a.dtype)])
