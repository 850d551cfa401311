"""Token sequences packed to a fixed length with as little padding as possible.

Documents are cut into pieces of at most ``capacity`` tokens. Full pieces are
sequences of their own. The others are dealt to groups of bounded size, each
packed by best-fit decreasing: the longest piece first, into the fullest
sequence that still has room. A lower bound from dual feasible functions
certifies a group's number of sequences. Where the count lies above the bound,
and for the last, half-empty sequence of every group, whole sequences are
exchanged between groups and packed again, until the table's own lower bound is
reached or one group holds all that is open.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bytesets import offsets_of, slices
from spendlens.llm.scratch import Scratch

#: Split pattern of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs at a time.
GROUP_PIECES = 200_000
#: Exchanges between groups; the count of sequences never rises from one to the next.
ROUNDS = 6
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def _encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids by the byte-level vocabulary file at path, special tokens included.

    Its ids are merge ranks, so tiktoken gives the same ids several times
    faster. That library refuses blanks in runs of hundreds of thousands;
    texts with such runs go through the slower one.
    """
    if path not in _encoders:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        plain = Tokenizer.from_file(path)
        special = {t.content: i for i, t in plain.get_added_tokens_decoder().items()}
        # A byte is written as its own character if that prints, else as the next one from 256 on.
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in prints]
        byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in t): i for t, i in plain.get_vocab(False).items() if t not in special}
        fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)

        _encoders[path] = encode
    return _encoders[path]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every text, append ``end_id``, and list its pieces: place in the document, length and CRC-32 of the ids.

    All pieces but a document's first have ``capacity`` tokens. The checksum
    is over the ids as 32-bit little-endian integers. NULL text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    raw, first = memoryview(ids).cast("B"), len(ids) % capacity or capacity
                    ends = range(first, len(ids) + 1, capacity)
                    starts = [0, *ends[:-1]]
                    rows += [
                        (doc_id, k, a, b - a, zlib.crc32(raw[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(starts, ends))
                    ]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fewest_sequences(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that so many pieces of these sizes need.

    The best of two families of dual feasible functions. One counts pieces
    over ``capacity - t`` as whole sequences and leaves out those under t. The
    other rounds a piece to k-ths of a sequence: size * (k + 1) / capacity is
    kept if whole, else rounded down and divided by k.
    """
    if not len(sizes):
        return 0
    order = np.argsort(sizes)
    sizes, counts = sizes[order].astype(np.int64), counts[order].astype(np.int64)
    before = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * sizes)])
    t = np.arange(capacity // 2 + 1)
    low, high = np.searchsorted(sizes, t), np.searchsorted(sizes, capacity - t, "right")
    best = int(np.max(capacity * (before[-1] - before[high]) + volume[high] - volume[low]))
    bound = -(-best // capacity)
    for k in range(1, 65):
        scaled = sizes * (k + 1)
        whole = scaled % capacity == 0
        # In units of 1 / (k * capacity), so that everything stays a whole number.
        value = np.where(whole, sizes * k, scaled // capacity * capacity)
        bound = max(bound, -(-int((value * counts).sum()) // (k * capacity)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The sequence of each piece, and how many there are.

    Pieces of one length are placed together: the sequences with the least
    sufficient room take as many as fit before the next roomier ones do.
    """
    order = np.argsort(-lengths, kind="stable")
    placed = np.empty(len(lengths), np.int64)
    room: dict[int, list[np.ndarray]] = {}  # free tokens: sequences with that much room
    used, at = 0, 0
    sizes, counts = np.unique(lengths, return_counts=True)
    for size, count in zip(sizes[::-1].tolist(), counts[::-1].tolist()):
        for free in sorted(r for r in room if r >= size):
            if not count:
                break
            held, fit = np.concatenate(room.pop(free)), free // size
            needed = min(len(held), -(-count // fit))
            taken = min(count, needed * fit)
            placed[order[at : at + taken]] = np.repeat(held[:needed], fit)[:taken]
            last = taken - (needed - 1) * fit
            if needed < len(held):
                room.setdefault(free, []).append(held[needed:])
            room.setdefault(free - fit * size, []).append(held[: needed - 1])
            room.setdefault(free - last * size, []).append(held[needed - 1 : needed])
            at, count = at + taken, count - taken
        if count:
            fit = capacity // size
            opened = np.arange(used, used + -(-count // fit))
            placed[order[at : at + count]] = np.repeat(opened, fit)[:count]
            last = count - (len(opened) - 1) * fit
            room.setdefault(capacity - fit * size, []).append(opened[:-1])
            room.setdefault(capacity - last * size, []).append(opened[-1:])
            at, used = at + count, used + len(opened)
        room.pop(0, None)
    return placed, used


PACKED = f"{PIECES}, sequence_id long, offset long, settled boolean"


def _pack_groups(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``part`` on its own; its earlier sequences stay if packing anew needs more.

    ``settled`` marks sequences that no exchange can save: full ones, and all
    but the emptiest of a group whose count equals its lower bound. Sequence
    ids start at the part's number times 2**32.
    """

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(np.int64)
        placed, used = best_fit_decreasing(lengths, capacity)
        earlier, compact = np.unique(table.column("sequence_id").to_numpy(), return_inverse=True)
        if earlier[0] >= 0 and len(earlier) < used:
            placed, used = compact, len(earlier)
        filled = np.bincount(placed, lengths, used).astype(np.int64)
        settled = filled == capacity
        if used == fewest_sequences(*np.unique(lengths, return_counts=True), capacity):
            settled |= np.arange(used) != np.argmin(filled)
        order = np.argsort(placed, kind="stable")
        offset = np.empty(len(lengths), np.int64)
        offset[order] = offsets_of(lengths[order])[:-1] - offsets_of(filled)[:-1][placed[order]]
        made = {
            "sequence_id": placed + (int(table.column("part")[0].as_py()) << 32), "offset": offset, "settled": settled[placed]
        }
        out = table.select([c.split()[0] for c in PIECES.split(", ")])
        for name, values in made.items():
            out = out.append_column(name, pa.array(values))
        return out

    return pieces.groupBy("part").applyInArrow(pack, PACKED)


def pack_pieces(pieces: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Rows of ``cut_documents`` plus ``sequence_id`` and ``offset``, in as few sequences as found.

    Pieces of one sequence lie without gaps from offset 0. Each round packs
    groups of about ``GROUP_PIECES`` pieces, dealt by a hash; only open
    sequences go on to the next, each as a whole. ``pieces`` is a stored table.
    """
    partial = pieces.where(F.col("length") < capacity)
    sizes = partial.groupBy("length").count().toPandas()  # at most one row per length
    bound = fewest_sequences(sizes["length"].to_numpy(), sizes["count"].to_numpy(), capacity)
    left = int(sizes["count"].sum())
    rest = partial.withColumn("sequence_id", F.lit(-1).cast("long"))
    key = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())  # equal rows are spread as well
    done = [pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )]
    parts = sequences = 0
    for number in range(1, ROUNDS + 1):
        if not left:
            break
        groups = -(-left // GROUP_PIECES)
        packed = scratch.save(_pack_groups(rest.withColumn("part", F.pmod(key, F.lit(groups)) + parts), capacity), "packed")
        found = packed.groupBy("settled").agg(F.count_distinct("sequence_id").alias("sequences"), F.count("*").alias("pieces"))
        counts = {r["settled"]: (r["sequences"], r["pieces"]) for r in found.collect()}
        last = groups == 1 or number == ROUNDS or sequences + sum(n for n, _ in counts.values()) == bound
        done.append((packed if last else packed.where("settled")).drop("settled"))
        sequences += counts.get(True, (0, 0))[0]
        left = 0 if last else counts.get(False, (0, 0))[1]
        rest = packed.where("not settled").drop("offset", "settled")
        parts += groups
        key = F.xxhash64(F.lit(number), "sequence_id")
    return reduce(DataFrame.unionByName, done)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """One row per piece of every document: its tokens' place in the document and in a packed sequence.

    ``docs`` has doc_id and text; ``tokenizer`` is a byte-level vocabulary
    file. NULL and empty texts are the end token alone. Rows with equal ids,
    or without one, are packed each on their own.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.save(cut_documents(docs, tokenizer, end_id, capacity), "pieces"), capacity, scratch)


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), tokenizer)
