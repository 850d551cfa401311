"""Removal of long byte strings that occur more than once, in one document or several.

Every window of the text names an anchor inside it by its content alone, so equal
windows name equal anchors. Only the surroundings of anchors that occur again
are compared: tasks sort their suffixes and look at neighbours' common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bytesets import flat, hash_ranges, mix, slices
from spendlens.llm.keyblocks import pack_keys, runs, sum_by_key, top_bits, unpack_keys
from spendlens.llm.scratch import Scratch
from spendlens.llm.sharedfiles import map_array, write_file

#: Bytes of a repeated string, and of an anchor.
LENGTH, ANCHOR = 400, 128
#: Anchors with more occurrences have their windows counted by hash, which adds up in
#: every task before it moves, instead of meeting in one task with their text.
FREQUENT = 300
#: Text bytes for one shard of anchors, most shards, keys a task holds, and bytes sorted at once.
SHARD_BYTES, MAX_SHARDS, TASK_KEYS, SORT_BYTES = 16 << 20, 4096, 1_000_000, 150_000
_PLACE = np.uint64((1 << 28) - 1)


class Stretches(NamedTuple):
    """Runs of window starts with one anchor: first start, end, and the anchor's hash."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def find_stretches(offsets: np.ndarray, data: np.ndarray) -> Stretches:
    """All windows of LENGTH bytes inside the texts, in runs by anchor.

    The anchor is the window's substring of ANCHOR bytes with the lowest hash,
    the leftmost of equals.
    """
    reach = LENGTH - ANCHOR + 1
    n = len(data) - ANCHOR + 1
    if n < reach:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.astype(np.uint64))
    at = np.arange(n)
    hashes = hash_ranges(data, at, at + ANCHOR)
    keys = np.full(-(-n // reach) * reach, np.uint64(2**64 - 1))
    keys[:n] = hashes & ~_PLACE | at.astype(np.uint64)
    blocks = keys.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - reach + 1
    lowest = (np.minimum(behind[:windows], ahead[reach - 1 : reach - 1 + windows]) & _PLACE).astype(np.int64)
    inside = np.zeros(windows + 1, np.int32)
    first, last = offsets[:-1], offsets[1:] - LENGTH + 1
    fits = last > first
    np.add.at(inside, first[fits], 1)
    np.add.at(inside, last[fits], -1)
    valid = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(valid):
        return Stretches(valid, valid, valid.astype(np.uint64))
    cut = np.append(True, (np.diff(lowest[valid]) != 0) | (np.diff(valid) != 1))
    cut |= np.isin(valid, first)
    begin = np.flatnonzero(cut)
    ends = valid[np.append(begin[1:], len(valid)) - 1] + 1
    # The lowest hashes all begin with zeros; mixed again, they spread over the shards.
    return Stretches(valid[begin], ends, mix(hashes[lowest[valid[begin]]]))


def suffix_order(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted suffixes of the text in the order of their first LENGTH symbols at least.

    ``text`` holds bytes and ends with 0. Suffixes smaller than their
    successor are sorted directly. All others begin with a symbol not below
    their successor's; a scan over the buckets of first symbols, lowest first,
    puts each of them in place right after its successor's turn. So the suffixes
    from a wanted one to the next that is sorted directly are ordered as well.
    """
    n = len(text)
    # Each suffix compares with its successor as the first unequal symbols after it do.
    step = np.sign(np.diff(text.astype(np.int32), append=text[-1] + 1))
    place = np.where(step != 0, np.arange(n), n)
    smaller = step[np.minimum.accumulate(place[::-1])[::-1]] > 0
    anchor = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1]
    reach = np.zeros(n + 1, np.int32)
    np.add.at(reach, np.flatnonzero(wanted), 1)
    np.add.at(reach, anchor[wanted] + 1, -1)
    wanted = np.cumsum(reach[:-1]) > 0

    raw = text.tobytes()
    direct = sorted(np.flatnonzero(smaller & wanted).tolist(), key=lambda i: raw[i : i + LENGTH])
    direct = np.array(direct, np.int64)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for symbol in range(256):
        turn = np.concatenate(waiting[symbol]) if waiting[symbol] else np.zeros(0, np.int64)
        done = []
        while len(turn):
            done.append(turn)
            before = turn[turn > 0] - 1
            turn = before[(text[before] == symbol) & wanted[before]]
        done.append(direct[edges[symbol] : edges[symbol + 1]])
        bucket = np.concatenate(done)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > symbol) & wanted[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        for k, a, b in runs(first[order]):
            waiting[k].append(before[order[a:b]])
    return np.concatenate(out)


def repeated_starts(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the LENGTH symbols from each wanted position occur at another one too; none may contain a 0."""
    order = suffix_order(text, wanted)
    padded = np.concatenate([text, np.zeros(LENGTH + 8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()
    same = np.arange(1, len(order))
    for k in range(0, LENGTH, 8):  # neighbours whose common prefix is still unbroken
        same = same[eight[order[same] + k] == eight[order[same - 1] + k]]
    out = np.zeros(len(text), bool)
    out[order[same]] = out[order[same - 1]] = True
    return out


def _counted(folder: str, name: str, frequent: bool):
    """Write the shard's keys that occur more than once; frequent ones end with an odd bit if that is asked for."""

    def count(rows: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(
            [unpack_keys(k.as_py()) for k in rows.column("keys")],
            [np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in rows.column("counts")],
        )
        kept, shard = keys[counts > 1], rows.column("shard")[0].as_py()
        if frequent:
            kept = kept | (counts[counts > 1] > FREQUENT)
        path = write_file(folder, f"{name}-{shard:05d}", kept.astype(np.uint64).tobytes())
        return pa.Table.from_pydict({"shard": [shard], "path": [path]})

    return count


def _blocks(held: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    keys, counts = np.unique(np.concatenate(held), return_counts=True)
    for shard, a, b in runs(top_bits(keys, bits)):
        yield pa.RecordBatch.from_pydict({"shard": [shard], "keys": [pack_keys(keys[a:b])], "counts": [counts[a:b].astype(np.uint32).tobytes()]})


def _lookup(keys: np.ndarray, tables: dict[int, np.ndarray], bits: int) -> np.ndarray:
    """Each key's entry in the tables without regard to the last bit, or 0."""
    out = np.zeros(len(keys), np.uint64)
    order = np.argsort(keys)
    ranked = keys[order]
    for shard, a, b in runs(top_bits(ranked, bits)):
        table = tables.get(shard)
        if table is not None and len(table):
            at = np.minimum(np.searchsorted(table, ranked[a:b]), len(table) - 1)
            out[order[a:b]] = np.where(table[at] | np.uint64(1) == ranked[a:b] | np.uint64(1), table[at], 0)
    return out


def _even(keys: np.ndarray) -> np.ndarray:
    return keys & ~np.uint64(1)


def _windows(data: np.ndarray, parts: Stretches, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All window starts of the chosen stretches and the windows' hashes."""
    sizes = (parts.ends - parts.starts)[chosen]
    ends = np.cumsum(sizes)
    starts = np.repeat(parts.starts[chosen] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))
    return starts, _even(hash_ranges(data, starts, starts + LENGTH))


def _compare(folder: str):
    """Sort the suffixes around the anchors of one shard and write which starts repeat."""

    def run(rows: pa.Table) -> pa.Table:
        anchors, names, texts = (rows.column(c) for c in ("anchor", "name", "text"))
        anchors, names = anchors.to_numpy().view(np.uint64), names.to_numpy().view(np.uint64)
        order = np.lexsort((names, anchors))
        many = rows.column("copies").to_numpy()
        found: list[tuple[int, int, int]] = []
        held: list[tuple[int, bytes]] = []

        def flush() -> None:
            text = np.zeros(sum(len(t) + 1 for _, t in held), np.uint8)  # UTF-8 has no byte 255, so one more fits
            at, places, wanted = 0, [], np.zeros(len(text), bool)
            for _, t in held:
                text[at : at + len(t)] = np.frombuffer(t, np.uint8) + 1
                wanted[at : at + len(t) - LENGTH + 1] = True
                places.append(at)
                at += len(t) + 1
            again = repeated_starts(text, wanted)
            for (name, t), at in zip(held, places):
                # A window that would cross the end of its text holds a 0 and doesn't count.
                mine = again[at : at + len(t) - LENGTH + 1]
                change = np.flatnonzero(np.diff(np.concatenate([[0], mine.astype(np.int8), [0]])))
                found.extend((name, a, b) for a, b in zip(change[::2].tolist(), change[1::2].tolist()))

        size = 0
        for _, a, b in _groups(anchors[order]):
            # Equal surroundings repeat as a whole; one of each is enough to compare with the others.
            members = order[a:b]
            heads = np.flatnonzero(np.append(True, np.diff(names[members]) != 0))
            copies = np.add.reduceat(many[members], heads)
            distinct = members[heads]
            for i, n in zip(distinct.tolist(), copies.tolist()):
                text = texts[i].as_py()
                if n > 1:
                    found.append((int(names[i]), 0, len(text) - LENGTH + 1))
                if len(distinct) > 1:
                    held.append((int(names[i]), text))
                    size += len(text)
            if size > SORT_BYTES:
                flush()
                held, size = [], 0
        if held:
            flush()
        table = np.array(sorted(set(found)), dtype=np.uint64).reshape(-1, 3)
        shard = rows.column("shard")[0].as_py()
        return pa.Table.from_pydict({"shard": [shard], "path": [write_file(folder, f"repeats-{shard:05d}", table.T.tobytes())]})

    return run


def _groups(ranked: np.ndarray) -> Iterator[tuple[int, int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(ranked)) + 1).tolist(), len(ranked)]
    return ((i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


def _names(data: np.ndarray, parts: Stretches, chosen: np.ndarray) -> np.ndarray:
    """Hash of each chosen stretch's anchor and whole text."""
    return mix(hash_ranges(data, parts.starts[chosen], parts.ends[chosen] + LENGTH - 1) ^ parts.anchors[chosen])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    Removes each byte covered by a string of LENGTH bytes that also starts
    anywhere else, in the same text or another; overlapping ones count, and
    strings are judged on the input. Texts are UTF-8 bytes; NULL is empty. Cuts
    may fall inside a character, so ``kept`` is binary. Rows with one id are
    texts of their own.

    Three passes read the texts: to count anchors, to collect what surrounds
    repeated ones, and to cut. In between only counts, and the surroundings of
    repeated anchors, move. Equal surroundings are sent once by each task.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    folder = f"{scratch.root}/repeats"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(MAX_SHARDS.bit_length() - 1, (size // SHARD_BYTES).bit_length())
    block = "shard long, keys binary, counts binary"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Stretches]]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                offsets, data = flat(part.column("text"))
                yield part, offsets, data, find_stretches(offsets, data)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, _, _, parts in each(batches):
            held.append(_even(parts.anchors))
            n += len(parts.anchors)
            if n > TASK_KEYS:
                yield from _blocks(held, bits)
                held, n = [], 0
        if n:
            yield from _blocks(held, bits)

    def collect(found: DataFrame) -> dict[int, str]:
        return {r["shard"]: r["path"] for r in found.collect()}  # at most MAX_SHARDS addresses

    counted = texts.mapInArrow(anchors, block).groupBy("shard").applyInArrow(_counted(folder, "anchors", True), "shard long, path string")
    anchor_files = collect(counted)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts around repeated anchors, and hashes of the windows of frequent ones."""
        tables = {k: map_array(p, "uint64") for k, p in anchor_files.items()}
        near: dict[int, list] = {}
        held, n, size = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            if near:
                names = np.fromiter(near, np.uint64, len(near))
                found, copies, raw = zip(*near.values())
                found = np.array(found, np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "shard": top_bits(found, bits), "anchor": found.view(np.int64), "name": names.view(np.int64),
                    "copies": np.array(copies, np.int64), "text": pa.array(raw, pa.binary()),
                    "keys": pa.nulls(len(near), pa.binary()), "counts": pa.nulls(len(near), pa.binary()),
                })
            for b in _blocks(held, bits) if n else ():
                nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
                yield pa.RecordBatch.from_arrays([b.column(0), *nothing, b.column(1), b.column(2)], names=["shard", "anchor", "name", "copies", "text", "keys", "counts"])

        for _, _, data, parts in each(batches):
            entry = _lookup(_even(parts.anchors), tables, bits)
            often = (entry & np.uint64(1)) == 1
            some = np.flatnonzero((entry > 0) & ~often)
            raw = data.tobytes() if len(some) else b""
            for i, name in zip(some.tolist(), _names(data, parts, some).tolist()):
                if name in near:
                    near[name][1] += 1
                else:
                    near[name] = [int(parts.anchors[i]) & ~1, 1, raw[parts.starts[i] : parts.ends[i] + LENGTH - 1]]
                    size += parts.ends[i] - parts.starts[i] + LENGTH
            _, hashes = _windows(data, parts, np.flatnonzero(often))
            held.append(hashes)
            n += len(hashes)
            if n > TASK_KEYS or size > 16 << 20:
                yield from flush()
                near, held, n, size = {}, [], 0, 0
        yield from flush()

    sent = scratch.save(texts.mapInArrow(
        surroundings, "shard long, anchor long, name long, copies long, text binary, keys binary, counts binary"
    ), "surroundings")
    compared = sent.where("text is not null").select("shard", "anchor", "name", "copies", "text")
    repeat_files = collect(compared.groupBy("shard").applyInArrow(_compare(folder), "shard long, path string"))
    counted = sent.where("keys is not null").select("shard", "keys", "counts")
    window_files = collect(counted.groupBy("shard").applyInArrow(_counted(folder, "windows", False), "shard long, path string"))
    scratch.drop_tables()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {k: map_array(p, "uint64") for k, p in anchor_files.items()}
        repeats = {k: map_array(p, "uint64").reshape(3, -1) for k, p in repeat_files.items()}
        windows = {k: map_array(p, "uint64") for k, p in window_files.items()}
        for part, offsets, data, parts in each(batches):
            entry = _lookup(_even(parts.anchors), tables, bits)
            often = (entry & np.uint64(1)) == 1
            cover = np.zeros(len(data) + 1, np.int32)
            starts, hashes = _windows(data, parts, np.flatnonzero(often))
            starts = starts[_lookup(hashes, windows, bits) > 0]
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + LENGTH, -1)
            some = np.flatnonzero((entry > 0) & ~often)
            names, shards = _names(data, parts, some), top_bits(_even(parts.anchors[some]), bits)
            order = np.argsort(shards, kind="stable")
            for shard, a, b in runs(shards[order]):
                table, mine = repeats[shard], order[a:b]
                first, last = (np.searchsorted(table[0], names[mine], side) for side in ("left", "right"))
                for i, j, k in zip(mine[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
                    begin = parts.starts[some[i]]
                    for m in range(j, k):
                        cover[begin + int(table[1, m])] += 1
                        cover[begin + int(table[2, m]) + LENGTH - 1] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            edge = gone & np.append(True, ~gone[:-1])
            edge[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            count = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
            removed, left = count(gone), data[~gone].tobytes()
            places = offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(count(edge)),
                pa.array([left[a:b] for a, b in zip(places[:-1].tolist(), places[1:].tolist())], pa.binary()),
            ], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def repeated_passage_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, what is removed, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
