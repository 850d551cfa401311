"""Tokenised documents in files of patched frame-of-reference blocks.

A file holds, in this order: three little-endian 64-bit counts (documents,
ids, blocks), the documents' ids and token counts, each block's start byte,
and the blocks. A block holds up to 4,096 token ids: their minimum (4 bytes), the
packed width (1), the number of exceptions (2), the differences from the
minimum packed at that width, then the exceptions' positions (2 each) and the
bits above the width (4 each). The width fits nine differences in ten; larger
ones are the exceptions.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bytesets import WordCache, offsets_of, slices, split_words
from spendlens.llm.scratch import Scratch
from spendlens.llm.sharedfiles import read_file, write_file

BLOCK, PERCENTILE = 4096, 90
#: A task starts a new file after so many ids, so that reading one back takes little memory.
FILE_IDS = 4_000_000
_caches: dict[str, WordCache] = {}


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    gaps = ids - np.uint32(low)
    rank = (len(gaps) - 1) * PERCENTILE // 100
    width = max(1, int(np.partition(gaps, rank)[rank]).bit_length())
    over = np.flatnonzero(gaps >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(gaps.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits.ravel(), bitorder="little")
    high = (gaps[over] >> np.uint32(width)).astype("<u4") if len(over) else np.zeros(0, "<u4")
    return struct.pack("<IBH", low, width, len(over)) + packed.tobytes() + over.astype("<u2").tobytes() + high.tobytes()


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    low, width, exceptions = struct.unpack_from("<IBH", data)
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, 7), count=n * width, bitorder="little").reshape(n, width)
    full = np.zeros((n, 32), np.uint8)
    full[:, :width] = bits
    gaps = np.packbits(full, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
    if exceptions:
        at = np.frombuffer(data, "<u2", exceptions, 7 + size)
        gaps[at] |= np.frombuffer(data, "<u4", exceptions, 7 + size + 2 * exceptions) << np.uint32(width)
    return gaps + np.uint32(low)


def pack_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    head = struct.pack("<3Q", len(doc_ids), len(ids), len(blocks))
    starts = offsets_of(np.array([len(b) for b in blocks], np.int64))[:-1]
    return b"".join([head, doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), *blocks])


def unpack_file(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token counts, and all token ids in a row."""
    docs, total, blocks = struct.unpack_from("<3Q", raw)
    doc_ids, counts = (np.frombuffer(raw, "<i8", docs, 24 + 8 * docs * k) for k in (0, 1))
    starts = np.frombuffer(raw, "<i8", blocks, 24 + 16 * docs)
    body = memoryview(raw)[24 + 16 * docs + 8 * blocks :]
    parts = [unpack_block(body[s:], min(BLOCK, total - i * BLOCK)) for i, s in enumerate(starts.tolist())]
    return doc_ids, counts, np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _encoder(path: str) -> WordCache:
    """The tokenizer at path behind a cache by word: it never joins text across blanks."""
    if path not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts

        _caches[path] = WordCache(encode)
    return _caches[path]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, scratch: Scratch) -> DataFrame:
    """Encode every text, append end_id, and write the ids in ascending document order.

    Returns one row per file: ``path``, ``first`` (the order of the files), and
    ``n_ids``. ``docs`` has doc_id and text; NULL text is empty. Documents are
    range-partitioned by id, and each task writes its files on its own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, held, size, number = _encoder(tokenizer), [], 0, 0
        task = _task()

        def close() -> pa.RecordBatch:
            doc_ids, counts, ids = (np.concatenate(x) for x in zip(*held))
            path = write_file(folder, f"tokens-{task:06d}-{number:06d}", pack_file(doc_ids, counts, ids))
            return pa.RecordBatch.from_pydict({"path": [path], "task": [task], "number": [number], "n_ids": [len(ids)]})

        for batch in batches:
            for part in slices(batch, "text"):
                words, data = split_words(part.column("text"), fold=False)
                ids, starts = cache.ids(words, data)
                ends = starts[1:]
                ids = np.insert(ids, ends, end_id).astype(np.uint32)
                held.append((part.column("doc_id").to_numpy(zero_copy_only=False), np.diff(starts) + 1, ids))
                size += len(ids)
                if size >= FILE_IDS:
                    yield close()
                    held, size, number = [], 0, number + 1
        if held:
            yield close()

    ordered = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return scratch.save(ordered.mapInArrow(write, "path string, task long, number long, n_ids long"), "files")


def _task() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit little-endian integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                doc_ids, counts, ids = unpack_file(read_file(path))
                starts = offsets_of(counts)
                raw = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids, "start": starts[:-1] + before, "n_tokens": counts, "ids_crc32": np.array(sums, np.int64)
                })

    from pyspark.sql import Window

    # One row per file, so a window over all of them is small.
    before = F.sum("n_ids").over(Window.orderBy("task", "number")) - F.col("n_ids")
    placed = files.select("path", before.alias("before"))
    # The rows are few and short, so without a number they would all be read by one task.
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, read the files back, and list each document's place and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scratch = Scratch(spark, "tokens")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return read_token_files(write_token_files(docs, tokenizer, f"{scratch.root}/ids", 2, scratch))
