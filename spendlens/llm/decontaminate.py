"""Benchmark items that documents contain, also with a few edits.

An item with room for k edits is cut into k + 1 pieces: wherever it occurs with
at most k edits, one piece is unchanged. Exact hits of the pieces, found in one
pass over a text, are verified by bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.scratch import Scratch
from spendlens.llm.sharedfiles import read_file, write_file

#: Edits allowed for 100 characters of an item, and bytes of items that a task searches for at once.
EDITS_PER_100, BLOCK_BYTES = 8, 4 << 20
_searches: dict[str, "ItemSearch"] = {}


def normal(text: str | None) -> str:
    """A-Z in lower case and every run of blanks as one space."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split()).decode()


def closest(item: str, masks: dict[str, int], text: str, limit: int) -> int:
    """Fewest edits between the item and any part of the text, or limit + 1 if more are needed.

    One integer holds, for every prefix of the item, whether its distance goes
    up, another whether it goes down, so a character costs a few operations.
    """
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance, best = full, 0, n, min(n, limit + 1)
    for at, ch in enumerate(text):
        same = masks.get(ch, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, diagonal & up
        distance += bool(right_up & top) - bool(right_down & top)
        if distance < best:
            best = distance
        elif distance - (len(text) - at - 1) >= best:
            break
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, diagonal & right_up
    return best


class ItemSearch:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self.items, self.pieces = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, text in items:
            edits = len(text) * EDITS_PER_100 // 100
            masks: dict[str, int] = {}
            for i, ch in enumerate(text):
                masks[ch] = masks.get(ch, 0) | 1 << i
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((number, text, masks, edits))
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items in the text with their fewest edits."""
        found: dict[int, int] = {}
        tried: dict[int, set[int]] = {}
        for end, where in self.pieces.iter(text) if self.items else ():
            for k, offset in where:
                number, item, masks, edits = self.items[k]
                begin = end + 1 - offset
                # Pieces of one occurrence ask for nearly the same place; the wider window of an earlier start covers them.
                starts = tried.setdefault(k, set())
                if found.get(number) == 0 or any(x in starts for x in range(begin - edits, begin + 1)):
                    continue
                starts.add(begin)
                best = closest(item, masks, text[max(0, begin - edits) : begin + len(item) + 3 * edits], edits)
                if best <= edits:
                    found[number] = min(best, found.get(number, best))
        return found


def _search(path: str) -> ItemSearch:
    if path not in _searches:
        if len(_searches) > 1:
            _searches.clear()
        rows = pa.ipc.open_stream(read_file(path)).read_all()
        _searches[path] = ItemSearch(list(zip(rows.column("item").to_pylist(), rows.column("text").to_pylist())))
    return _searches[path]


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item that it contains: id, item id, and ``edits``.

    Case of A-Z and the kind of blanks don't count. An item may differ by up
    to ``EDITS_PER_100`` edits for 100 characters; one of fewer than 13
    characters must occur exactly. Items with NULL or blank text are never
    found, nor is anything in such a document. Repeated rows count once.

    Items go to the tasks as files of a bounded size. Each task takes the
    blocks of items one after the other over its documents, so more items
    cost time, not memory, and no document moves.
    """
    folder = f"{Scratch(docs.sparkSession, 'items').root}/items"

    def store(rows: pa.Table) -> pa.Table:
        texts = [normal(t) for t in rows.column("text").to_pylist()]
        known = sorted({(i, t) for i, t in zip(rows.column("item").to_pylist(), texts) if t and i is not None})
        sink = pa.BufferOutputStream()
        table = pa.table({"item": pa.array([i for i, _ in known], pa.int64()), "text": pa.array([t for _, t in known], pa.string())})
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        return pa.Table.from_pydict({"path": [write_file(folder, "block", sink.getvalue().to_pybytes())]})

    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = wanted.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(size // BLOCK_BYTES + 1)))
    paths = [r["path"] for r in blocks.groupBy("block").applyInArrow(store, "path string").collect()]  # addresses only

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            ids, texts = batch.column("id").to_pylist(), [normal(t) for t in batch.column("text").to_pylist()]
            for path in paths:
                block = _search(path)
                for doc, text in zip(ids, texts):
                    out += [(doc, item, edits) for item, edits in block.find(text).items()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["id", "item", "edits"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(search, "id long, item long, edits long").groupBy("id", "item").agg(F.min("edits").alias("edits"))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "edits")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with the number of edits."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return find_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
