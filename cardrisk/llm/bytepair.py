"""Byte-level BPE in NumPy, and back.

A text is split by a pattern, and each piece is encoded alone.  New pieces of a
block are sorted into buckets of similar length and laid out as the rows of a
padded matrix of token ids.  Each round finds the pair with the lowest rank in
every row (the leftmost, if it occurs twice), merges it and closes the gap; rows
without a pair leave the matrix.  Ranks of pairs come from a hash table that is
looked up for the whole matrix at once.  Pieces met before are taken from a
bounded memory.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cardrisk.llm.frames import map_texts, named

#: How texts are split before merging: contractions, words, numbers, symbols and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)
_MOST_CELLS = 1 << 21
#: Longer pieces, such as a line of ten thousand dashes, take a heap instead of a matrix that would be as wide.
_WIDEST = 512
_MOST_REMEMBERED = 300_000


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


class BytePairEncoder:
    """Token ids are ranks: the lower, the earlier a pair merges."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.split = regex.compile(pattern).findall
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.vocabulary = max(self.tokens) + 1
        self.known: dict[str, bytes] = {}
        self._fill_table()

    def _fill_table(self) -> None:
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.vocabulary + right] = rank
        keys, ranks = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.bits = max(4, int(len(keys) * 2).bit_length())
        self.keys, self.values, self.probes = np.full(1 << self.bits, -1), np.full(1 << self.bits, _NONE), 0
        while len(keys):
            slot = self._slot(keys, self.probes)
            free = self.keys[slot] < 0
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            put = first[free[first]]
            self.keys[slot[put]], self.values[slot[put]] = keys[put], ranks[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, ranks = keys[left], ranks[left]
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        hashed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        return ((hashed + np.uint64(probe)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every pair of ids; the highest number for pairs that don't merge or touch padding (-1)."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.vocabulary + right).ravel()
        out = np.full(len(keys), _NONE)
        open_ = np.flatnonzero(keys >= 0)
        for probe in range(self.probes):
            slot = self._slot(keys[open_], probe)
            hit = self.keys[slot] == keys[open_]
            out[open_[hit]] = self.values[slot[hit]]
            open_ = open_[~hit & (self.keys[slot] >= 0)]
            if not len(open_):
                break
        return out.reshape(left.shape)

    def _merge_rows(self, rows: np.ndarray) -> list[bytes]:
        """Merge all rows of a padded id matrix to the end."""
        out: list[bytes] = [b""] * len(rows)
        number = np.arange(len(rows))
        ranks = self.pair_ranks(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = best == _NONE
            if done.any():
                ended = rows[done]
                flat, sizes = ended[ended >= 0].astype("<u4").tobytes(), (ended >= 0).sum(axis=1) * 4
                stops = np.cumsum(sizes)
                for i, lo, hi in zip(number[done].tolist(), (stops - sizes).tolist(), stops.tolist()):
                    out[i] = flat[lo:hi]
                rows, ranks, at, best, number = rows[~done], ranks[~done], at[~done], best[~done], number[~done]
                if not len(rows):
                    break
            n, width = rows.shape
            line = np.arange(n)
            rows[line, at] = best
            rows = rows[np.arange(width) != at[:, None] + 1].reshape(n, width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            for side in (at - 1, at):
                ok = line[(side >= 0) & (side < width - 2)]
                ranks[ok, side[ok]] = self.pair_ranks(rows[ok, side[ok]], rows[ok, side[ok] + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges in one very long piece, with a heap of pairs and links to the neighbours."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != _NONE]
        heapq.heapify(heap)

        def offer(i, j):
            if i >= 0 and j < len(ids):
                token = self.ids.get(self.tokens[ids[i]] + self.tokens[ids[j]])
                if token is not None:
                    heapq.heappush(heap, (token, i, ids[i], ids[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as packed little-endian unsigned 32-bit integers."""
        whole = [self.ids.get(p) for p in pieces]
        out = [b"" if i is None else i.to_bytes(4, "little") for i in whole]
        buckets: dict[int, list[int]] = {}
        for i, p in enumerate(pieces):
            if whole[i] is None and p:
                buckets.setdefault((len(p) - 1).bit_length(), []).append(i)
        for bits, members in buckets.items():
            if 1 << bits > _WIDEST:
                for i in members:
                    out[i] = self._merge_long(pieces[i])
                continue
            step = max(1, _MOST_CELLS >> bits)
            for lo in range(0, len(members), step):
                part = members[lo : lo + step]
                lengths = np.array([len(pieces[i]) for i in part])
                rows = np.full((len(part), int(lengths.max())), -1, np.int32)
                rows[np.arange(rows.shape[1]) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)]
                for i, ids in zip(part, self._merge_rows(rows)):
                    out[i] = ids
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of whole texts; null is encoded as an empty text."""
        split = [self.split(t or "") for t in texts]
        if len(self.known) > _MOST_REMEMBERED:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.encode_pieces([p.encode("utf-8", "surrogatepass") for p in new])))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _with_encoder(df: DataFrame, ranks: bytes, work, schema: pa.Schema) -> DataFrame:
    """Run ``work(encoder, ids, values)`` with an encoder that each task builds once from the broadcast rank file."""
    handle = df.sparkSession.sparkContext.broadcast(ranks)
    built: list[BytePairEncoder] = []

    def run(ids, values):
        if not built:
            built.append(BytePairEncoder(handle.value))
        return work(built[0], ids, values)

    return map_texts(df, run, schema)


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the whole text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  There are no special tokens: text that
    looks like one is encoded as any other.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
    return _with_encoder(docs.select(named(id_col).cast("long"), named(text_col)), ranks, lambda e, ids, texts: (ids, e.encode(texts)), schema)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])
    return _with_encoder(encoded.select("doc_id", "ids"), ranks, lambda e, ids, packed: (ids, packed, [e.decode(p) for p in packed]), schema)
