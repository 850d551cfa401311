"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations start in one
container under the root. Containers with too many turns burst: their node
becomes a head of the trie, and each conversation moves on to the container of
its next turn. The containers that remain are dealt to tasks, sorted by turn
ids and swept into nodes in one pass that holds only the current path and the
nodes that wait for their parent. Equal conversations travel as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import text_of, words_of
from spendlens.llm.scratch import Scratch

#: Turns in a container beyond which it bursts.
CONTAINER_TURNS = 20_000
#: Levels that may burst. Containers below them stay whole, which costs balance between tasks, not results.
LEVELS = 32
#: Equal conversations share a row per so many ids, so that no row lists more of them.
ID_RANGE = 100_000

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SWEPT = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE) + ", up1 long, up2 long, at_head boolean"


def distinct_sequences(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """One row per distinct conversation and range of ids: ``seq`` (turn ids and words), ``ids`` as text, ``n``, smallest id."""
    role, text = text_of("role"), text_of("text")
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.size(words_of(text)).cast("long").alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("item"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id", F.lit(None).cast(rows.schema["item"].dataType).alias("item")))
    ordered = F.transform(F.sort_array(F.collect_list("item")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("seq"))
    return whole.groupBy("seq", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
    )


def _key(depth: int | Column, names: tuple[str, str] = ("k1", "k2")) -> list[Column]:
    """128-bit id of the node that a sequence passes at a depth."""
    prefix = F.slice("seq", 1, depth)
    return [F.xxhash64(prefix).alias(names[0]), F.xxhash64(F.lit(1), prefix).alias(names[1])]


def burst(sequences: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], int]:
    """The heads of each level from the root down, and the number of turns in all.

    A head's container holds over ``CONTAINER_TURNS`` turns and goes on below it.
    """
    heads: list[DataFrame] = []
    total = sequences.agg(F.sum(F.size("seq"))).first()[0] or 0
    while len(heads) < LEVELS:
        depth = len(heads)
        inside = sequences.where(F.size("seq") >= depth)
        if depth > 1:
            above = heads[-1].select(F.col("k1").alias("up1"), F.col("k2").alias("up2"))
            inside = inside.select("*", *_key(depth - 1, ("up1", "up2"))).join(above, ["up1", "up2"], "left_semi")
        last = F.get("seq", F.lit(depth - 1))["words"] if depth else F.lit(0).cast("long")
        up = _key(max(depth - 1, 0), ("up1", "up2"))
        containers = inside.select("seq", "n", "conv_id", last.alias("words"), *up, *_key(depth)).groupBy("k1", "k2").agg(
            F.min("up1").alias("up1"), F.min("up2").alias("up2"), F.min("words").alias("words"),
            F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"),
            F.sum(F.size("seq") - depth).alias("below"),
        )
        found = scratch.save(containers.where(F.col("below") > CONTAINER_TURNS).drop("below"), "heads")
        if found.isEmpty():
            break
        heads.append(found)
    return heads, total


def containers_of(sequences: DataFrame, heads: list[DataFrame]) -> DataFrame:
    """sequences plus their container: its ``depth`` and key, its parent's key and smallest id.

    ``at_head`` marks sequences that end at a head itself.
    """
    rows = sequences.select(
        "*", F.lit(0).alias("depth"), F.lit(True).alias("inside"), F.lit(False).alias("at_head"),
        *[F.lit(None).cast("long").alias(c) for c in ("up1", "up2", "parent")],
    )
    for level, found in enumerate(heads):
        side = found.select("k1", "k2", F.col("conv_id").alias("head"))
        rows = rows.select("*", *_key(level)).join(side, ["k1", "k2"], "left")
        hit = F.col("inside") & F.col("head").isNotNull()
        down = hit & (F.size("seq") > level)
        moved = {"up1": F.col("k1"), "up2": F.col("k2"), "parent": F.col("head"), "depth": F.lit(level + 1)}
        rows = rows.select(
            *sequences.columns, down.alias("inside"), (F.col("at_head") | (hit & ~down)).alias("at_head"),
            *[F.when(down, new).otherwise(F.col(c)).alias(c) for c, new in moved.items()],
        )
        # One that ends here has its head for a container.
        ends = F.col("at_head") & (F.size("seq") == level)
        rows = rows.withColumn("depth", F.when(ends, level).otherwise(F.col("depth")))
    return rows.drop("inside").select("*", *_key(F.col("depth")))


class _Node:
    """A node on the current path; ``ready`` holds its children until its smallest id is known."""

    __slots__ = ("conv", "n", "words", "children", "leaves", "saved", "ends", "ready")

    def __init__(self, conv: int, words: int):
        self.conv, self.words = conv, words
        self.n = self.children = self.leaves = self.saved = 0
        self.ends, self.ready = None, []


_NO_ENDS = hashlib.sha256(b"").hexdigest()


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose rows come sorted by container, turn ids and conversation id."""
    path: list[_Node] = []
    done: list[tuple] = []
    container = None  # key, depth, parent id, parent key, whether its node is a head
    ids_a: list[int] = []
    ids_b: list[int] = []

    def close(keep: int) -> None:
        """Finish the path's nodes from the end, down to ``keep`` of them."""
        while len(path) > keep:
            node = path.pop()
            node.saved += (node.n - 1) * node.words
            leaves = node.leaves or 1
            depth = container[1] + len(path)
            done.extend((*row[:2], node.conv, *row[3:]) for row in node.ready)
            ends = node.ends.hexdigest() if node.ends else _NO_ENDS
            row = (node.conv, depth, container[2], node.n, node.children, leaves, node.saved, ends, None, None, False)
            if not path:
                done.append((*row[:8], *container[3:]))
                break
            above = path[-1]
            above.ready.append(row)
            above.n, above.conv = above.n + node.n, min(above.conv, node.conv)
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + node.saved

    def out() -> pa.RecordBatch:
        names = [f.split()[0] for f in SWEPT.split(", ")]
        types = [pa.string() if n == "ends_sha256" else pa.bool_() if n == "at_head" else pa.int64() for n in names]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        done.clear()
        return batch

    for batch in batches:
        lists = [batch.column(c).flatten().to_pylist() for c in ("a", "b", "words")]
        sizes = batch.column("a").value_lengths().to_pylist()
        rest = [batch.column(c).to_pylist() for c in ("k1", "k2", "depth", "parent", "up1", "up2", "at_head", "conv_id", "n", "ids")]
        start = 0
        for size, k1, k2, depth, parent, up1, up2, at_head, conv, n, ids in zip(sizes, *rest):
            a, b, words = (x[start : start + size] for x in lists)
            start += size
            if container is None or container[0] != (k1, k2):
                close(0)
                container = ((k1, k2), depth, parent, up1, up2, at_head)
                path.append(_Node(conv, words[0]))
            else:
                same, most = 1, min(size, len(path), len(ids_a))
                while same < most and a[same] == ids_a[same] and b[same] == ids_b[same]:
                    same += 1
                close(same)
            path.extend(_Node(conv, w) for w in words[len(path) :])
            ids_a, ids_b, node = a, b, path[-1]
            node.conv, node.n = min(node.conv, conv), node.n + n
            if node.ends is None:
                node.ends = hashlib.sha256(ids.encode())
            else:
                node.ends.update(b"," + ids.encode())
            if len(done) > 50_000:
                yield out()
    close(0)
    if done:
        yield out()


def _with_heads(swept: DataFrame, heads: list[DataFrame], scratch: Scratch) -> DataFrame:
    """The swept nodes and those of the heads, each summed from the level below it upwards."""
    nodes = swept.where("not at_head").select(*NODE)
    parts = ["n_children", "n_leaves", "saved_tokens"]
    below = swept.where("not at_head and up1 is not null").groupBy("up1", "up2").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    below = scratch.save(below, "below")
    # A sequence that ends at a head was swept as a node of its own; only its ids count there.
    ends = scratch.save(swept.where("at_head").select(F.col("up1").alias("k1"), F.col("up2").alias("k2"), "ends_sha256"), "ends")
    lower = None
    for depth in range(len(heads) - 1, -1, -1):
        found = heads[depth].join(ends, ["k1", "k2"], "left")
        children = below if lower is None else below.unionByName(
            lower.groupBy("up1", "up2").agg(F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in parts[1:]])
        )
        summed = children.groupBy(F.col("up1").alias("k1"), F.col("up2").alias("k2")).agg(*[F.sum(c).alias(c) for c in parts])
        found = found.join(summed, ["k1", "k2"], "left")
        if depth:
            above = heads[depth - 1].select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
            found = found.join(above, ["up1", "up2"], "left")
        else:
            found = found.withColumn("parent_conv_id", F.lit(None).cast("long"))
        lower = scratch.save(found.select(
            "conv_id", F.lit(depth).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"), "up1", "up2",
        ), "heads")
        nodes = nodes.unionByName(lower.select(*NODE))
    return nodes


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over conversations.

    ``turns`` has conv_id, turn, role and text; ``conv_ids`` may name further
    conversations, which have no turns. Turns are ordered by number, NULL first;
    those with one number in an order that depends only on what they say. NULL
    role or text is empty. Rows without a conv_id are left out.

    conv_id: smallest conversation that starts with the node's turns; depth:
    their number; parent_conv_id: that of the node without the last turn, NULL
    for the root; n_convs: conversations that start so; n_children; n_leaves:
    childless nodes below, or the node itself; saved_tokens: words that need
    no second reading when shared openings are read once, over the node and all
    below it; ends_sha256: of the ids of the conversations that end here,
    ascending and joined by commas.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    sequences = scratch.save(distinct_sequences(turns, conv_ids), "sequences")
    heads, total = burst(sequences, scratch)
    rows = containers_of(sequences, heads)
    # The container's own node needs the words of its last turn; the root has none.
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("words"))
    suffix = F.when(F.col("depth") == 0, F.concat(F.array(top), "seq")).otherwise(
        F.slice("seq", F.greatest("depth", F.lit(1)), F.size("seq") + 1)
    )
    up = [F.when(F.col("at_head"), F.col(k)).otherwise(F.col(u)).alias(u) for k, u in (("k1", "up1"), ("k2", "up2"))]
    rows = rows.select("k1", "k2", "depth", "parent", *up, "at_head", "conv_id", "n", "ids", suffix.alias("suffix"))
    tasks = max(turns.sparkSession.sparkContext.defaultParallelism, total // CONTAINER_TURNS)
    dealt = rows.repartition(tasks, "k1", "k2").sortWithinPartitions("k1", "k2", "suffix", "conv_id")
    flat = dealt.select(*[c for c in rows.columns if c != "suffix"], *[F.col("suffix")[c].alias(c) for c in ("a", "b", "words")])
    return _with_heads(scratch.save(flat.mapInArrow(sweep, SWEPT), "nodes"), heads, scratch)
