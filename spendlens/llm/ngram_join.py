"""Documents whose sets of word n-grams overlap, and the groups that such links form.

The join is exact. Counting which n-grams occur in several different sets
settles most documents at once: one with too many n-grams of its own can't
reach the similarity with any other. The rest are brought together by their
rarest n-grams, and each cluster is searched with a tree over count vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bytesets import mix, slices, split_words
from spendlens.llm.components import connected_components
from spendlens.llm.scratch import Scratch
from spendlens.llm.sharedfiles import map_array, write_file

#: Words in an n-gram, and the similarity in hundredths from which two sets are linked.
WORDS, SIMILARITY = 5, 80
#: Groups that n-grams are hashed into for the count vectors, and points in a leaf of the tree.
GROUPS, LEAF = 64, 32
#: Documents of a cluster that one task searches; larger clusters are searched block against block.
BLOCK_DOCS = 4096
#: N-grams that one task counts, and most files of counts.
SHARD_GRAMS, MAX_SHARDS = 2_000_000, 4096
_FACTORS = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x9FB21C651E98DF25], np.uint64)


def ngram_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct n-gram hashes; a shorter text is one n-gram, one without words has none."""
    words, _ = split_words(texts)
    w, first = words.hashes, words.first
    factors = mix(_FACTORS[0] * np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(w) - size + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(size):
        grams += w[k : k + n] * factors[k]
    grams = mix(grams)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        elif b > a:
            out.append(mix((w[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _signature(grams: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that equal sets share."""
    if not len(grams):
        return 0, 0
    return int(grams.sum().view(np.int64)), int(mix(grams ^ _FACTORS[1]).sum().view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = ngram_sets(part.column("text"))
            marks = [_signature(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m[0] for m in marks], pa.int64()), pa.array([m[1] for m in marks], pa.int64()),
            ], names=["id", "n", "s1", "s2"])


class Shards:
    """Where an n-gram is counted: a shard by its first bits, and the next 32 bits within it."""

    def __init__(self, total: int):
        self.bits = min(MAX_SHARDS.bit_length() - 1, max(0, total // SHARD_GRAMS).bit_length())

    def split(self, sorted_grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        edges = np.searchsorted(sorted_grams, np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)) if self.bits else []
        places = [0, *map(int, edges), len(sorted_grams)]
        return ((k, a, b) for k, (a, b) in enumerate(zip(places, places[1:])) if b > a)

    def inner(self, grams: np.ndarray) -> np.ndarray:
        return (grams << np.uint64(self.bits)) >> np.uint64(32)


def _occurrences(shards: Shards):
    """Blocks of (n-gram, mark of the set it is in), at most two marks for an n-gram and block."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            grams, marks = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(grams)
            grams, marks = grams[order], marks[order]
            for shard, a, b in shards.split(grams):
                keys = np.unique(shards.inner(grams[a:b]) << np.uint64(32) | marks[a:b])
                gram = keys >> np.uint64(32)
                third = np.append([False, False], gram[2:] == gram[:-2]) if len(gram) > 1 else np.zeros(len(gram), bool)
                yield pa.RecordBatch.from_pydict({"shard": [shard], "keys": [keys[~third].tobytes()]})

        size = 0
        for batch in batches:
            for part in slices(batch, "text"):
                for grams in ngram_sets(part.column("text")):
                    if len(grams):
                        mark = np.uint64(_signature(grams)[0] & 0xFFFFFFFF)
                        held.append((grams, np.full(len(grams), mark)))
                        size += len(grams)
                if size > 4 * SHARD_GRAMS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return emit


def _shared_grams(folder: str):
    """Write the n-grams of a shard that occur in different sets, with the bit length of their count."""

    def count(rows: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([np.frombuffer(k.as_py(), np.uint64) for k in rows.column("keys")]))
        grams, counts = np.unique(keys >> np.uint64(32), return_counts=True)
        level = np.ceil(np.log2(counts + 0.5)).astype(np.uint64)
        kept = (grams << np.uint64(8) | level)[counts > 1]
        shard = rows.column("shard")[0].as_py()
        return pa.Table.from_pydict({"shard": [shard], "path": [write_file(folder, f"grams-{shard:05d}", kept.tobytes())]})

    return count


def _candidates(shards: Shards, files: dict[int, str]):
    """Sets that may have a partner, with the n-grams under which every partner can be found.

    Two linked sets share at least four fifths of either. So when both order
    their n-grams in one way, rarest first, they share one among the first
    fifth and one more.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {k: map_array(path, "uint64") for k, path in files.items()}
        for batch in batches:
            for part in slices(batch, "text"):
                sets = ngram_sets(part.column("text"))
                grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                order = np.argsort(grams)
                ranked, level = grams[order], np.zeros(len(grams), np.int64)
                for shard, a, b in shards.split(ranked):
                    table = tables.get(shard)
                    if table is not None and len(table):
                        key = shards.inner(ranked[a:b])
                        at = np.minimum(np.searchsorted(table, key << np.uint64(8)), len(table) - 1)
                        level[order[a:b]] = np.where(table[at] >> np.uint64(8) == key, table[at] & np.uint64(255), 0)
                out, marks, at = [], [], 0
                for i, s in enumerate(sets):
                    mine, at = level[at : at + len(s)], at + len(s)
                    free = len(s) - -(-SIMILARITY * len(s) // 100)
                    own = int((mine == 0).sum())
                    if len(s) and own <= free:
                        first = np.lexsort((s, mine))[own : free + 1]
                        out.append((i, s.tobytes(), s[first].view(np.int64)))
                        marks.append(_signature(s))
                if out:
                    rows, raw, keys = zip(*out)
                    yield pa.RecordBatch.from_arrays([
                        part.column("id").take(pa.array(rows)), *(pa.array(m, pa.int64()) for m in zip(*marks)),
                        pa.array(raw, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                    ], names=["row", "s1", "s2", "grams", "keys"])

    return choose


class CountTree:
    """Tree over count vectors: how many n-grams of a set fall into each group.

    Two sets share at most the sum of their vectors' smaller coordinates, and
    no set under a node can share more with a query than the node's largest
    coordinates allow.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
        self.order = np.lexsort((self.points[:, 1], self.points[:, 0], self.sizes))
        starts = np.arange(0, len(sets), LEAF)
        self.levels = [(np.maximum.reduceat(self.points[self.order], starts), np.minimum.reduceat(self.sizes[self.order], starts))]
        while len(self.levels[-1][0]) > LEAF:
            top, low = self.levels[-1]
            starts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(low, starts)))

    def search(self, point: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets that may be linked with the query, most promising first, and their bounds."""
        nodes = np.arange(len(self.levels[-1][0]))
        for top, low in reversed(self.levels):
            nodes = nodes[nodes < len(top)]
            bound = np.minimum(top[nodes], point).sum(1)
            nodes = nodes[bound * (100 + SIMILARITY) >= SIMILARITY * (size + low[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = self.order[nodes[nodes < len(self.order)]]
        bound = np.minimum(self.points[found], point).sum(1)
        good = bound * (100 + SIMILARITY) >= SIMILARITY * (size + self.sizes[found])
        return found[good], bound[good] / (size + self.sizes[found][good])


def link_sets(sets: list[np.ndarray], queries: list[int] | None = None) -> list[tuple[int, int]]:
    """Enough links to connect all linked sets; with queries, only links between those and the others.

    Pairs that earlier links already connect are skipped, so a group of n near
    copies costs about n checks, not n squared.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree, links = CountTree(sets), []
    asks = np.zeros(len(sets), bool)
    if queries is not None:
        asks[queries] = True
    for i in range(len(sets)) if queries is None else queries:
        found, bound = tree.search(tree.points[i], len(sets[i]))
        fits = found < i if queries is None else ~asks[found]
        found, bound = found[fits], bound[fits]
        for j in found[np.argsort(-bound, kind="stable")].tolist():
            if find(i) != find(j):
                a, b = sets[i], sets[j]
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                shared = int((b[at] == a).sum())
                if 100 * shared >= SIMILARITY * (len(a) + len(b) - shared):
                    links.append((i, j))
                    root[find(i)] = find(j)
    return links


def _search(rows: pa.Table) -> pa.Table:
    """Links inside each cluster of the rows, or between the two blocks of one cluster."""
    ids, cluster = rows.column("id").to_numpy(), rows.column("cluster").to_numpy()
    sets = [np.frombuffer(g.as_py(), np.uint64) for g in rows.column("grams")]
    block, two = rows.column("block").to_numpy(), rows.column("left")[0].as_py() != rows.column("right")[0].as_py()
    order = np.lexsort((ids, cluster))
    found = []
    for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        chosen = [sets[i] for i in members]
        asks = np.flatnonzero(block[members] == rows.column("left")[0].as_py()).tolist() if two else None
        found += [(ids[members[i]], ids[members[j]]) for i, j in link_sets(chosen, asks)]
    return pa.Table.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles`` (its set's size) and ``component_id``, the smallest id reachable by links.

    A set holds the distinct five-word sequences of the text, A-Z folded; a
    text with fewer words is one sequence. Two sets are linked when they share
    at least 80 of 100 of their union. NULL text and text without words have an
    empty set and are linked with nothing. Ids are integers; several rows with
    one id give one row each. Rows without an id are left out.

    Equal sets are found by a signature and take part once, so copies cost
    nothing. Of the rest, only sets most of whose n-grams occur elsewhere are
    stored and compared. A large cluster is split into blocks, and tasks take
    two blocks at a time.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "ngrams")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sets = scratch.save(texts.mapInArrow(_describe, "id long, n long, s1 long, s2 long"), "sets")
    shards = Shards(sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    seen = texts.mapInArrow(_occurrences(shards), "shard long, keys binary")
    counted = seen.groupBy("shard").applyInArrow(_shared_grams(f"{scratch.root}/grams"), "shard long, path string")
    files = {r["shard"]: r["path"] for r in counted.collect()}  # at most MAX_SHARDS rows

    classes = sets.where("n > 0").groupBy("s1", "s2").agg(F.min("id").alias("first"))
    classes = classes.withColumn("node", F.xxhash64("s1", "s2"))  # rows with one id can have different sets
    firsts = classes.select(F.col("first").alias("row"), "s1", "s2", F.col("node").alias("id"))
    chosen = texts.mapInArrow(_candidates(shards, files), "row long, s1 long, s2 long, grams binary, keys array<long>")
    chosen = chosen.join(firsts, ["row", "s1", "s2"]).select("id", "grams", "keys")
    chosen = scratch.save(chosen.dropDuplicates(["id"]), "candidates")

    keys = chosen.select("id", F.explode("keys").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    near = keys.join(leaders, "key").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    clusters = connected_components(near, scratch).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    clusters = scratch.save(clusters, "clusters")

    sizes = clusters.groupBy("cluster").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK_DOCS).cast("int"))
    bins = max(1, clusters.count() // BLOCK_DOCS * 4, spark.sparkContext.defaultParallelism)
    placed = (
        chosen.select("id", "grams").join(clusters.join(sizes, "cluster"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .withColumn("bin", F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")))
    )
    links = placed.groupBy("bin", "left", "right").applyInArrow(_search, "a long, b long")
    groups = connected_components(links, scratch)

    members = groups.join(classes, "node").select("node", "component", "first")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    named = members.join(smallest, "component").select("node", "smallest")
    by_class = classes.join(named, "node", "left").select("s1", "s2", F.coalesce("smallest", "first").alias("component_id"))
    joined = sets.join(by_class, ["s1", "s2"], "left")
    return joined.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the size of its n-gram set and the group of near copies it belongs to."""
    return link_similar(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
