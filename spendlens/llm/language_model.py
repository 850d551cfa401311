"""Interpolated modified Kneser-Ney model of word sequences, counted in Spark and scored from mapped files.

The model is a set of sorted arrays in the session's shared folder: word hashes
with their counts, and for each length from two words to the model's order the
sequences with their counts and the sums of each context. Workers map these
files into memory, so a worker reads only the pages that its texts touch, and
several workers share them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bytesets import mix, offsets_of, slices, split_words
from spendlens.llm.keyblocks import pack_keys, runs, sum_by_key, top_bits, unpack_keys
from spendlens.llm.scratch import Scratch
from spendlens.llm.sharedfiles import map_array, write_file

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5EED0FE2D5EED0F1)
#: Text bytes for one file of the model, most files, and tokens that a task counts before it sends them on.
SHARD_BYTES, MAX_SHARDS, TASK_TOKENS = 8 << 20, 4096, 3_000_000
#: Occurrences of one word whose sequences a single task counts.
PART_TOKENS = 1_000_000
#: Text bytes scored at once: a file of the model is searched for all their sequences in one go.
SCORE_BYTES = 4 << 20
#: Words in the longest sequence that the model counts.
ORDER = 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Discounts:
    """Discounts for counts of one, two, and three or more, from the numbers of items seen 1 to 4 times."""

    seen: list[int]
    values: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        n1, n2, n3, n4 = self.seen
        out = [0.5, 1.0, 1.5]
        if min(n1, n2, n3) > 0:
            y = n1 / (n1 + 2 * n2)
            out = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        self.values = np.array([0.0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(out))])

    def of(self, counts: np.ndarray) -> np.ndarray:
        return self.values[np.minimum(counts, 3).astype(np.int64)]

    def held_back(self, items: np.ndarray | list[int]) -> np.ndarray | float:
        """What is taken in all from so many items seen once, twice, and more often.

        Written out, since a matrix product would start threads beside the task's own.
        """
        return self.values[1] * items[0] + self.values[2] * items[1] + self.values[3] * items[2]


def _keys(start: np.ndarray, words: list[np.ndarray]) -> Iterator[np.ndarray]:
    """64-bit keys of the start with one, two and more of the words."""
    for word in words:
        start = mix(start * _FACTOR + word.astype(np.uint64) + np.uint64(1))
        yield start


def _whole_words(array: np.ndarray) -> bytes:
    """The array's bytes, filled up to whole 64-bit words."""
    raw = array.tobytes()
    return raw + bytes(-len(raw) % 8)


def _cut(data: np.ndarray, dtype: type, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An array of this type and size at the beginning of 64-bit words, and the words after it."""
    end = -(-size * np.dtype(dtype).itemsize // 8)
    return data[:end].view(dtype)[:size], data[end:]


@dataclass
class SortedKeys:
    """The upper 48 bits of sorted keys: 32 to search by, and 16 that tell apart the few keys which share those.

    A missing key is taken for one of n stored keys with a probability of n / 2**48,
    which for a file of the model is below one in a hundred million.
    """

    high: np.ndarray
    low: np.ndarray

    @staticmethod
    def split(keys: np.ndarray) -> "SortedKeys":
        return SortedKeys((keys >> np.uint64(32)).astype(np.uint32), (keys >> np.uint64(16)).astype(np.uint16))

    def find(self, wanted: "SortedKeys") -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted keys are here, and their places."""
        at = np.searchsorted(self.high, wanted.high)
        hit, left = np.zeros(len(at), bool), np.flatnonzero(at < len(self.high))
        while len(left):
            left = left[self.high[at[left]] == wanted.high[left]]
            same = self.low[at[left]] == wanted.low[left]
            hit[left[same]] = True
            left = left[~same]
            at[left] += 1
            left = left[at[left] < len(self.high)]
        hit = np.flatnonzero(hit)
        return hit, at[hit]


class Table:
    """Sorted keys with a few numbers each; keys whose numbers are the usual ones have none stored.

    ``marks`` has one bit for each key that has numbers of its own, and
    ``before`` how many such keys come before each 64 bits.
    """

    def __init__(self, usual: tuple[int, ...], keys: SortedKeys, marks: np.ndarray, before: np.ndarray, values: np.ndarray):
        self.usual, self.keys, self.marks, self.before, self.values = usual, keys, marks, before, values

    @staticmethod
    def pack(usual: tuple[int, ...], keys: np.ndarray, values: np.ndarray) -> list[bytes]:
        """Both sizes and the bytes of a number, then the arrays."""
        own = (values != np.array(usual, values.dtype)).any(1)
        marks = np.frombuffer(_whole_words(np.packbits(own, bitorder="little")), np.uint64)
        before, kept = offsets_of(np.bitwise_count(marks))[:-1].astype(np.uint32), SortedKeys.split(keys)
        rest = np.ascontiguousarray(values[own].T)
        rest = rest.astype(np.uint16 if rest.max(initial=0) < 1 << 16 else np.uint32)
        sizes = np.array([len(keys), own.sum(), rest.itemsize], np.uint64)
        return [_whole_words(x) for x in (sizes, kept.high, kept.low, marks, before, rest)]

    @staticmethod
    def unpack(usual: tuple[int, ...], data: np.ndarray) -> tuple["Table", np.ndarray]:
        """The table at the beginning of the data, and what follows it."""
        (size, own, width), data = (int(x) for x in data[:3]), data[3:]
        high, data = _cut(data, np.uint32, size)
        low, data = _cut(data, np.uint16, size)
        marks, data = _cut(data, np.uint64, -(-size // 64))
        before, data = _cut(data, np.uint32, len(marks))
        values, data = _cut(data, np.uint16 if width == 2 else np.uint32, len(usual) * own)
        return Table(usual, SortedKeys(high, low), marks, before, values.reshape(len(usual), own)), data

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """One column of numbers for each wanted key, zeros if it is missing."""
        out = np.zeros((len(self.usual), len(wanted)), np.uint32)
        hit, at = self.keys.find(SortedKeys.split(wanted))
        for row, number in zip(out, self.usual):
            if number:
                row[hit] = number
        word, bit = at >> 6, np.uint64(1) << (at & 63).astype(np.uint64)
        marks = self.marks[word]
        own = np.flatnonzero(marks & bit)
        place = self.before[word[own]] + np.bitwise_count(marks[own] & (bit[own] - np.uint64(1)))
        for row, numbers in zip(out, self.values):
            row[hit[own]] = numbers[place]
        return out


#: Numbers of a sequence seen once, and of a context with one follower seen once: all
#: followers with repeats, then those seen once, twice, and more often.
ONE, ONE_FOLLOWER = (1,), (1, 1, 0, 0)


@dataclass
class SequenceModel:
    """Addresses of the model's files and its totals."""

    bits: int
    words: list[str | None]
    sizes: list[int]
    tokens: int
    order: int = ORDER
    part_tokens: int = field(default_factory=lambda: PART_TOKENS)
    grams: list[str | None] = field(default_factory=list)
    came: list[str | None] = field(default_factory=list)
    n_pairs: int = 0
    discounts: list[Discounts] = field(default_factory=list)
    followers: list[int] = field(default_factory=lambda: [0, 0, 0])

    @property
    def vocabulary(self) -> int:
        return sum(self.sizes)

    def open(self) -> "OpenModel":
        return OpenModel(self)


class OpenModel:
    """The model's files, each mapped into this worker when a text first needs it."""

    def __init__(self, model: SequenceModel):
        self.m = model
        self.base = offsets_of(np.array(model.sizes, np.int64))
        self.words, self.came, self.tables = cache(self._words), cache(self._came), cache(self._tables)

    def _words(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the shard's words and their counts."""
        path = self.m.words[shard]
        data = map_array(path, "uint64") if path else np.zeros(0, np.uint64)
        return data[: len(data) // 2], data[len(data) // 2 :]

    def _came(self, shard: int) -> np.ndarray | None:
        """After how many different words each of the shard's words comes."""
        path = self.m.came[shard]
        return map_array(path, "uint32") if path else None

    def _tables(self, shard: int) -> list[tuple[Table, Table]] | None:
        """For two words and more: the sequences and their contexts."""
        path = self.m.grams[shard]
        if not path:
            return None
        data, out = np.asarray(map_array(path, "uint64")), []
        for _ in range(2, self.m.order + 1):
            grams, data = Table.unpack(ONE, data)
            contexts, data = Table.unpack(ONE_FOLLOWER, data)
            out.append((grams, contexts))
        return out

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes with an end after each text, and where each text starts."""
        words, _ = split_words(texts)
        return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words, -1 if unknown, and their counts."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.uint64)
        for shard, a, b in runs(top_bits(distinct, self.m.bits)):
            keys, counts = self.words(shard)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, distinct[a:b]), len(keys) - 1)
                hit = keys[at] == distinct[a:b]
                number[a:b] = np.where(hit, at + self.base[shard], -1)
                count[a:b] = np.where(hit, counts[at], 0)
        return number[inverse], count[inverse]

    def count_of(self, number: np.ndarray) -> np.ndarray:
        """Counts of words by their numbers."""
        distinct, inverse = np.unique(number.astype(np.int64), return_inverse=True)
        out = np.zeros(len(distinct), np.uint64)
        for shard, a, b in runs(np.searchsorted(self.base, distinct, "right") - 1):
            out[a:b] = self.words(shard)[1][distinct[a:b] - self.base[shard]]
        return out[inverse]

    def parts(self, count: np.ndarray) -> np.ndarray:
        """In how many parts the sequences are counted whose last word but one has this count."""
        return count // np.uint64(self.m.part_tokens) + np.uint64(1)

    def shard(self, left: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Where a sequence is counted: by its last word but one, and the part that its last word is in."""
        return top_bits(mix(left.astype(np.uint64) * _FACTOR + part), self.m.bits)

    def distinct(self, hashes: np.ndarray) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """Each token's place among the different words, the end's place, and the numbers and counts of these words."""
        distinct, word = np.unique(np.append(hashes, END), return_inverse=True)
        return word[:-1].astype(np.int32), int(word[-1]), *self.find_words(distinct)

    def before(self, word: np.ndarray, starts: np.ndarray, end: int) -> list[np.ndarray]:
        """The words one, two and more places before each token.

        Before a text's first word come as many ends as the order needs.
        """
        place = np.arange(len(word)) - np.repeat(starts[:-1], np.diff(starts))
        return [np.where(place >= k, np.roll(word, k), word.dtype.type(end)) for k in range(1, self.m.order)]

    def find(self, length: int, kind: int, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Numbers of sequences (kind 0) or contexts (kind 1) of this length of sequence."""
        bits = np.uint64(self.m.bits)
        # Sorted by file and key, each different key is searched once; its upper 48 bits stay whole.
        wanted, inverse = np.unique((shards.astype(np.uint64) << (np.uint64(63) - bits)) | (keys >> (bits + np.uint64(1))), return_inverse=True)
        out = np.zeros((len(ONE_FOLLOWER if kind else ONE), len(wanted)), np.uint32)
        keys = wanted << (bits + np.uint64(1))
        for shard, a, b in runs((wanted >> (np.uint64(63) - bits)).astype(np.int64)):
            tables = self.tables(shard)
            if tables is not None:
                out[:, a:b] = tables[length - 2][kind].find(keys[a:b])
        return out[:, inverse]

    def find_came(self, number: np.ndarray) -> np.ndarray:
        """After how many different words each word comes."""
        distinct, inverse = np.unique(number, return_inverse=True)
        out = np.zeros(len(distinct))
        for shard, a, b in runs(np.searchsorted(self.base, distinct, "right") - 1):
            came = self.came(shard)
            if came is not None:
                out[a:b] = came[distinct[a:b] - self.base[shard]]
        return out[inverse]

    def followers(self, words: list[np.ndarray], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For contexts of these words, last word first: how often they are followed, and the share held back from it.

        Both are summed over the parts that a context is counted in; the first is 0 if it is missing.
        """
        total, held = np.zeros((2, len(parts)))
        for k in range(int(parts.max(initial=0))):
            at = np.flatnonzero(parts > k)
            *_, keys = _keys(np.full(1, k, np.uint64), [w[at] for w in words])
            counts = self.find(len(words) + 1, 1, self.shard(words[0][at], np.uint64(k)), keys)
            total[at] += counts[0]
            held[at] += self.m.discounts[len(words)].held_back(counts[1:])
        return total, held / np.maximum(total, 1)

    def log_probabilities(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after those before it, and each token's count in training.

        What depends on one word is worked out once for each different word. A
        longer sequence is searched only where its context and its shorter ending occur.
        """
        m = self.m
        word, end, number, count = self.distinct(hashes)
        known, parts = number >= 0, self.parts(count)
        p = np.full(len(number), 1 / (m.vocabulary + 1))
        if m.n_pairs:
            came = np.zeros(len(number))
            came[known] = self.find_came(number[known])
            p = p * m.discounts[0].held_back(m.followers) / m.n_pairs
            p += np.maximum(came - m.discounts[0].of(came), 0) / m.n_pairs
        number = number.astype(np.uint64)
        after, held = np.zeros((2, len(number)))
        after[known], held[known] = self.followers([number[known]], parts[known])

        back, p, found = self.before(word, starts, end), p[word], known[word]
        rows = np.flatnonzero(after[back[0]] > 0)
        for length in range(2, m.order + 1):
            if length == 2:
                total, share = after[back[0][rows]], held[back[0][rows]]
            else:
                rows = rows[known[back[length - 2][rows]]]
                total, share = self.followers([number[b[rows]] for b in back[: length - 1]], parts[back[0][rows]])
                rows, total, share = rows[total > 0], total[total > 0], share[total > 0]
            seen, some = np.zeros(len(rows)), np.flatnonzero(found[rows])
            at = rows[some]
            last, words = number[word[at]], [number[b[at]] for b in back[: length - 1]]
            *_, keys = _keys(last, words)
            seen[some] = self.find(length, 0, self.shard(words[0], mix(last) % parts[back[0][at]]), keys)[0]
            found[rows] = seen > 0
            p[rows] = np.maximum(seen - m.discounts[length - 1].of(seen), 0) / total + share * p[rows]
        return np.log10(p), count[word]


def _count_words(bits: int) -> Callable:
    """Count words in blocks by shard."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = SequenceModel(bits, [], [], 0).open()
        for hashes in _gathered(batches, lambda texts: [opened.tokens(texts)[0]]):
            distinct, counts = np.unique(hashes[0], return_counts=True)
            for shard, a, b in runs(top_bits(distinct, bits)):
                yield pa.RecordBatch.from_pydict({"shard": [shard], "keys": [pack_keys(distinct[a:b])], "counts": [counts[a:b].astype(np.uint32).tobytes()]})

    return emit


def _gathered(batches: Iterator[pa.RecordBatch], made: Callable) -> Iterator[list[np.ndarray]]:
    """Arrays made from the texts, put together until they hold ``TASK_TOKENS``."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            held.append(made(part.column("text")))
            size += len(held[-1][0])
            if size >= TASK_TOKENS:
                yield [np.concatenate(x) for x in zip(*held)]
                held, size = [], 0
    if size:
        yield [np.concatenate(x) for x in zip(*held)]


def _count_sequences(model: SequenceModel) -> Callable:
    """Count sequences of numbered words in blocks by shard: the last two words as one key, and those before them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = model.open()

        def made(texts: pa.Array) -> list[np.ndarray]:
            hashes, starts = opened.tokens(texts)
            word, end, number, count = opened.distinct(hashes)
            back, number = opened.before(word, starts, end), number.astype(np.uint64)
            shard = opened.shard(number[back[0]], mix(number)[word] % opened.parts(count)[back[0]])
            last = number[back[0]] * np.uint64(model.vocabulary + 1) + number[word]
            return [shard.astype(np.int16), last, *[number[x].astype(np.uint32) for x in back[1:]]]

        for columns in _gathered(batches, made):
            shards, *columns = columns
            order = _sorted_rows(*columns)
            columns = [x[order] for x in columns]
            first = np.flatnonzero(_changes(columns))
            counts, shards = np.diff(first, append=len(order)).astype(np.uint32), shards[order[first]]
            by_shard = np.argsort(shards, kind="stable")
            first, counts, shards = first[by_shard], counts[by_shard], shards[by_shard]
            last, *more = (x[first] for x in columns)
            for shard, a, b in runs(shards):
                words = b"".join(x[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for x in more)
                yield pa.RecordBatch.from_pydict({"shard": [shard], "keys": [pack_keys(last[a:b])], "more": [words], "counts": [counts[a:b].tobytes()]})

    return emit


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Whether a row differs from the one before it."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for x in columns:
        out[1:] |= x[1:] != x[:-1]
    return out


def _sorted_rows(last: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Order of the rows by the 64-bit column, then by the 32-bit ones; each sort is on one plain number."""
    order = np.argsort(last)
    ranked = last[order]
    for x in more:
        rank = np.cumsum(_changes([ranked]), dtype=np.uint64)
        ranked = rank << np.uint64(32) | x[order]
        again = np.argsort(ranked)
        order, ranked = order[again], ranked[again]
    return order


def _levels(rows: pa.Table, order: int, vocabulary: int, end: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """From the longest sequences to pairs: their words, last word first, and their counts.

    A shorter sequence counts the different words before it, but at the
    beginning of a text, where only an end can come before it, its occurrences.
    """
    last = np.concatenate([unpack_keys(k.as_py()) for k in rows.column("keys")])
    counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in rows.column("counts")]).astype(np.uint64)
    blocks = [np.frombuffer(m.as_py(), np.uint8).reshape(order - 2, 4, -1) for m in rows.column("more")] if order > 2 else []
    more = [np.concatenate([b[k].T.copy().view(np.uint32).ravel() for b in blocks]) for k in range(order - 2)]
    sort = _sorted_rows(last, *more)
    last, more, counts = last[sort], [x[sort] for x in more], counts[sort]
    for length in range(order, 1, -1):
        first = np.flatnonzero(_changes([last, *more[: length - 2]]))
        counts = np.add.reduceat(counts, first)
        last, more = last[first], [x[first] for x in more[: length - 2]]
        words = [last % np.uint64(vocabulary + 1), last // np.uint64(vocabulary + 1), *more]
        yield words, counts
        if length > 2:
            counts = np.where(words[-2] == end, counts, np.uint64(1))


def _totals(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [unpack_keys(k.as_py()) for k in rows.column("keys")]
    return sum_by_key(keys, [np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in rows.column("counts")])


def _seen(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def train(docs: DataFrame, scratch: Scratch, text_col: str = "text", order: int = ORDER) -> SequenceModel:
    """Fit the model on all texts of docs; NULL text is an empty text, which is one end.

    ``order`` is the number of words in the longest sequences, two at least.
    Counts are summed in each task before they move. Sequences are dealt by
    their last word but one, so a task has all shorter endings of its sequences
    too; a frequent word's sequences are dealt to several tasks, in proportion
    to its count.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(MAX_SHARDS.bit_length() - 1, (size // SHARD_BYTES).bit_length())
    n, folder = 1 << bits, f"{scratch.root}/model"

    def words(rows: pa.Table) -> pa.Table:
        keys, counts = _totals(rows)
        shard = rows.column("shard")[0].as_py()
        path = write_file(folder, f"words-{shard:05d}", keys.tobytes(), counts.tobytes())
        return pa.Table.from_pydict({"shard": [shard], "path": [path], "size": [len(keys)], "tokens": [int(counts.sum())]})

    blocks = "shard long, keys binary, counts binary"
    counted = texts.mapInArrow(_count_words(bits), blocks).groupBy("shard").applyInArrow(words, "shard long, path string, size long, tokens long")
    found = {r["shard"]: r for r in counted.collect()}  # one row per file
    model = SequenceModel(
        bits, [found[k]["path"] if k in found else None for k in range(n)],
        [found[k]["size"] if k in found else 0 for k in range(n)], sum(r["tokens"] for r in found.values()), order,
    )
    base = offsets_of(np.array(model.sizes, np.int64))

    end = int(model.open().find_words(np.array([END]))[0][0])

    def sequences(rows: pa.Table) -> pa.Table:
        shard, opened = rows.column("shard")[0].as_py(), model.open()
        parts, seen, size = [], [], 0
        for words, counts in _levels(rows, order, model.vocabulary, end):
            part = mix(words[0]) % opened.parts(opened.count_of(words[1]))
            *_, keys = _keys(words[0], words[1:])
            *_, contexts = _keys(part, words[1:])
            by_key = np.argsort(keys)
            once = np.stack([counts, counts == 1, counts == 2, counts >= 3], 1).astype(np.uint32)
            parts.insert(0, Table.pack(ONE, keys[by_key], counts[by_key, None]) + Table.pack(ONE_FOLLOWER, *sum_by_key([contexts], [once])))
            seen, size = _seen(counts) + seen, len(counts)
        path = write_file(folder, f"sequences-{shard:05d}", *[x for level in parts for x in level])
        out = [{"kind": "file", "shard": shard, "path": path, "seen": seen, "size": size, "keys": None, "came": None}]
        followers, came = np.unique(words[0], return_counts=True)
        for k, a, b in runs(np.searchsorted(base, followers.astype(np.int64), "right") - 1):
            out.append({"kind": "follower", "shard": k, "path": None, "seen": None, "size": None, "keys": pack_keys(followers[a:b]), "came": came[a:b].astype(np.uint32).tobytes()})
        return pa.Table.from_pylist(out, schema)

    schema = pa.schema([("kind", pa.string()), ("shard", pa.int64()), ("path", pa.string()), ("seen", pa.list_(pa.int64())), ("size", pa.int64()), ("keys", pa.binary()), ("came", pa.binary())])
    counted = texts.mapInArrow(_count_sequences(model), "shard long, keys binary, more binary, counts binary").groupBy("shard").applyInArrow(
        sequences, "kind string, shard long, path string, seen array<long>, size long, keys binary, came binary"
    )
    parts = scratch.save(counted, "sequences")
    files = {r["shard"]: r for r in parts.where("kind = 'file'").select("shard", "path", "seen", "size").collect()}
    model.grams = [files[k]["path"] if k in files else None for k in range(n)]
    model.n_pairs = sum(r["size"] for r in files.values())
    seen = [sum(r["seen"][i] for r in files.values()) for i in range(4 * (order - 1))]

    def came(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        out = np.zeros(model.sizes[shard], np.uint32)
        for keys, raw in zip(rows.column("keys").to_pylist(), rows.column("came").to_pylist()):
            out[unpack_keys(keys).astype(np.int64) - base[shard]] += np.frombuffer(raw, np.uint32)
        path = write_file(folder, f"came-{shard:05d}", out.tobytes())
        return pa.Table.from_pydict({"shard": [shard], "path": [path], "seen": [_seen(out)], "more": [int((out >= 3).sum())]})

    summed = parts.where("kind <> 'file'").select("shard", "keys", "came").groupBy("shard").applyInArrow(came, "shard long, path string, seen array<long>, more long")
    files = {r["shard"]: r for r in summed.collect()}
    scratch.drop_tables()
    model.came = [files[k]["path"] if k in files else None for k in range(n)]
    first = [sum(r["seen"][i] for r in files.values()) for i in range(4)]
    model.discounts = [Discounts(first), *[Discounts(seen[i : i + 4]) for i in range(0, len(seen), 4)]]
    model.followers = [first[0], first[1], sum(r["more"] for r in files.values())]
    return model


def score(docs: DataFrame, model: SequenceModel, text_col: str = "text") -> DataFrame:
    """docs without the text, plus n_tokens, n_known, base_score and score.

    Tokens are the words, A-Z folded, and one end. ``score`` is the model's log10
    probability of the text, ``base_score`` that of smoothed single-word
    frequencies; perplexity is 10 ** (-score / n_tokens). NULL text is empty.
    Existing columns of these names are replaced. No row moves.
    """
    new = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    rest = [c for c in docs.columns if c != text_col and c not in new]
    schema = docs.select(*rest).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = model.open()
        for batch in batches:
            for part in slices(batch, text_col, SCORE_BYTES):
                hashes, starts = opened.tokens(part.column(text_col))
                logs, counts = opened.log_probabilities(hashes, starts)
                plain = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                add = lambda x: pa.array(np.add.reduceat(x, starts[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(np.diff(starts)), add((counts > 0).astype(np.int64)), add(plain), add(logs)],
                    names=schema.names,
                )

    return docs.select(*rest, text_col).mapInArrow(run, schema)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model fitted on four fifths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False)))
    model = train(docs.where("not held_out"), Scratch(spark, "words"))
    return score(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
