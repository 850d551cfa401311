"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut into words that no piece of the vocabulary crosses. The
characters of all new words form one flat array of symbols; each round finds
every word's best pair, leftmost among equals, merges all of them at once and
closes the gaps, until no pair is left.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from spendlens.llm.bytesets import WordCache, Words, flat, gather, hash_ranges, offsets_of, slices

_NONE = np.int64(1 << 62)
_SPACE = "▁"
#: Words with more characters are merged one by one with a heap, which takes n log n steps instead of n rounds.
LONG_WORD = 200
_coders: dict[str, "PieceCoder"] = {}


class PieceCoder:
    """Encoder and decoder for a BPE model file with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        plain = {p: i for i, p in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if any(_SPACE in p.lstrip(_SPACE) or ("\n" in p and p != "\n") for p in plain):
            raise ValueError("a piece of this model crosses words or lines")
        self._symbols(model, plain)
        spelled = [b"" if model.is_control(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(self.byte_ids.tolist()):
            spelled[i] = bytes([b])
        self.spelled, self.decimals = _table(spelled), _table([b"%d," % i for i in range(self.size)])
        self.cache = WordCache(self._encode_words)

    def _symbols(self, model, plain: dict[str, int]) -> None:
        """Symbol numbers (pieces, then characters that are none) and the table of pairs that merge."""
        symbols = dict(plain)
        for piece in plain:
            for ch in piece:
                symbols.setdefault(ch, self.size + len(symbols))
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
        pairs = sorted(
            (symbols[p[:k]] << 32 | symbols[p[k:]], order[model.get_score(i)], i)
            for p, i in plain.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.lookup = {k: (r, m) for k, r, m in pairs}
        self.known = np.full(0x110000, -1, np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.known[ord(s)] = i
        self.is_piece = np.zeros(self.size + len(symbols) + 1, bool)
        self.is_piece[list(plain.values())] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; no rank if it isn't in the table or has an unknown character."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        good = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(good, self.ranks[at], _NONE >> 32), self.merged[at]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's count."""
        text = b"".join(words).decode().replace(" ", _SPACE)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lead = np.frombuffer(b"".join(words), np.uint8) & 0xC0 != 0x80
        ends = np.cumsum(lead)[np.cumsum([len(w) for w in words]) - 1]
        counts = np.diff(ends, prepend=0)
        symbols = self.known[chars]
        symbols[symbols < 0] = -1 - chars[symbols < 0].astype(np.int64)
        word = np.repeat(np.arange(len(words)), counts)
        short = counts[word] <= LONG_WORD
        done = [self._merge_rounds(symbols[short], word[short])]
        for w in np.flatnonzero(counts > LONG_WORD).tolist():
            one = self._merge_heap(symbols[ends[w] - counts[w] : ends[w]].tolist())
            done.append((np.array(one, np.int64), np.full(len(one), w)))
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._to_ids(symbols[order], word[order], len(words))

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        last = np.append(word[1:] != word[:-1], True) if len(word) else np.zeros(0, bool)
        rank, result = self._rank(symbols, np.append(symbols[1:], -1)) if len(word) else (symbols, symbols)
        rank = np.where(last, _NONE >> 32, rank)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            open_words = best < (_NONE >> 32) << 32
            if not open_words.all():
                live = np.repeat(open_words, np.diff(np.append(starts, len(word))))
                finished.append((symbols[~live], word[~live]))
                symbols, word, rank, result = symbols[live], word[live], rank[live], result[live]
                if not len(symbols):
                    break
                starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            at = best & 0xFFFFFFFF
            symbols[at] = result[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # each word before has lost one symbol
            symbols, word, rank, result = symbols[stay], word[stay], rank[stay], result[stay]
            for changed in (at, at[at > 0] - 1):
                after = np.minimum(changed + 1, len(symbols) - 1)
                r, m = self._rank(symbols[changed], symbols[after])
                rank[changed] = np.where((after > changed) & (word[after] == word[changed]), r, _NONE >> 32)
                result[changed] = m
        if not finished:
            return symbols, word
        return tuple(np.concatenate(x) for x in zip(*finished))

    def _merge_heap(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(symbols) and symbols[i] >= 0 and symbols[after[i]] >= 0:
                if found := self.lookup.get(symbols[i] << 32 | symbols[after[i]]):
                    heapq.heappush(heap, (found[0], i, symbols[i], symbols[after[i]]))

        gone = [False] * len(symbols)
        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if gone[i] or j >= len(symbols) or (symbols[i], symbols[j]) != (left, right):
                continue
            symbols[i], gone[j], after[i] = self.lookup[left << 32 | right][1], True, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [s for s, x in zip(symbols, gone) if not x]

    def _to_ids(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids; characters that are no piece become the ids of their bytes."""
        odd = (symbols < 0) | ~self.is_piece[np.maximum(symbols, 0)]
        if odd.any():
            names = {i: chr(c) for c, i in enumerate(self.known.tolist()) if i >= self.size} if (symbols >= self.size).any() else {}
            spelled = [self.byte_ids[list((chr(-1 - s) if s < 0 else names[s]).encode())] for s in symbols[odd].tolist()]
            lengths = np.ones(len(symbols), np.int64)
            lengths[odd] = [len(x) for x in spelled]
            out = np.repeat(symbols, lengths)
            out[np.repeat(odd, lengths)] = np.concatenate(spelled)
            symbols, word = out, np.repeat(word, lengths)
        return symbols.astype(np.int32), np.bincount(word, minlength=n)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids before each text; NULL is empty."""
        texts = pc.replace_substring(texts.fill_null(""), _SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        offsets, data = flat(texts)
        before = np.append(np.uint8(10), data[:-1])
        begins = ((data == 32) & (before != 32)) | (data == 10) | (before == 10)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        return self.cache.ids(Words(hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)), data)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """Each text's bytes: its pieces' characters in a row, without the space that encoding puts first."""
        raw, at = _spell(ids, starts, self.spelled)
        texts = [raw[a:b] for a, b in zip(at[:-1], at[1:])]
        return [t[1:] if t[:1] == b" " else t for t in texts]


def _table(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in items], np.int64)
    return lengths, offsets_of(lengths)[:-1], np.frombuffer(b"".join(items), np.uint8)


def _spell(ids: np.ndarray, starts: np.ndarray, table: tuple) -> tuple[bytes, list[int]]:
    """The ids' entries of the table in a row, and where each text starts in them."""
    lengths, places, pool = table
    sizes = lengths[ids]
    return gather(sizes, places[ids], pool).tobytes(), offsets_of(sizes)[starts].tolist()


def coder(model_file: str) -> PieceCoder:
    """This process's coder for the model file."""
    if model_file not in _coders:
        _coders[model_file] = PieceCoder(model_file)
    return _coders[model_file]


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """docs plus ``piece_ids`` (array of int), and ``decoded`` text if asked for.

    NULL text counts as empty and has no ids. Existing columns of these names
    are replaced. No row moves; each worker keeps the ids of words it has met.
    """
    rest = [c for c in docs.columns if c not in ("piece_ids", "decoded")]
    schema = docs.select(*rest).schema.add("piece_ids", ArrayType(IntegerType()))
    schema = schema.add("decoded", "string") if decoded else schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = coder(model_file)
        for batch in batches:
            for part in slices(batch, text_col):
                ids, starts = model.encode(part.column(text_col))
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))]
                if decoded:
                    columns.append(pa.array([t.decode("utf-8", "replace") for t in model.decode(ids, starts)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*rest).mapInArrow(encode, schema)


def piece_digest(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: its number of ids, and SHA-256 of the ids and of the decoded text.

    The digests are made where the ids are, as ids take more room than texts.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sha = coder(model_file), lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, starts = model.encode(part.column("text"))
                raw, at = _spell(ids, starts, model.decimals)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(starts)),
                    pa.array([sha(raw[a : max(a, b - 1)]) for a, b in zip(at[:-1], at[1:])]),
                    pa.array([sha(t) for t in model.decode(ids, starts)]),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
