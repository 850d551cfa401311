"""Sorted 64-bit keys as compact blocks that tasks exchange through Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def runs(shard_of_sorted: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(shard, begin, end) for each run of equal shard numbers."""
    cuts = np.flatnonzero(np.diff(shard_of_sorted)) + 1
    edges = [0, *cuts.tolist(), len(shard_of_sorted)]
    return ((int(shard_of_sorted[a]), a, b) for a, b in zip(edges, edges[1:]) if b > a)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as gaps, all lowest bytes first, so that the shuffle's compression removes the high zeros."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def sum_by_key(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    k, v = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(k, kind="stable")
    k, v = k[order], v[order]
    starts = np.flatnonzero(np.append(True, k[1:] != k[:-1])) if len(k) else np.zeros(0, np.int64)
    return k[starts], np.add.reduceat(v, starts, axis=0) if len(k) else v
