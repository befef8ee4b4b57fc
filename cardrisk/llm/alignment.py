"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes.  Wherever tokens of both end, a group ends,
and every token of one side is linked with every token of the other side in its
group.  A pair of ids that is linked in many documents is a good translation
between the vocabularies; which links of a document are such pairs can only be
told after all documents were counted.

The counting works like an external sort that spills:

1. While a task encodes documents, it gathers (pair, document) records.  When
   enough are held, they become a run: its distinct pairs with the number of
   documents of each, spread over buckets by the first side's id, sorted and
   compressed with Zstandard.  The documents keep their pairs' places in the run.
2. A bucket's runs are merged in the order of the pairs.  A heap tells which run
   must be read on next, so only a block of each is unpacked.  All pairs of a
   first-side id are neighbours there, which gives each id's highest count, and
   every run gets the counts of its pairs back, in its own order.
3. Each run's documents look their places up in what came back.

A pair reaches a merge once per run, however many documents hold it, so frequent
pairs burden no task.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.bytepair import PATTERN
from cardrisk.llm.frames import blocks, named, saved
from cardrisk.llm.tokenfiles import _SPELLING

#: Records that a task holds before it makes a run of them.
RUN_RECORDS = 1 << 21
#: Pairs that are unpacked at once from a run.
FRAME_PAIRS = 1 << 16
#: Larger groups are counted by their distinct ids instead of link by link.
_LARGE_GROUP = 1 << 12

_DOCUMENT = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())]
_ALIGNED = pa.schema([("kind", pa.string()), ("run", pa.int64()), ("doc_id", pa.int64()), *_DOCUMENT, ("bucket", pa.int32()), ("place", pa.int32()), ("packed", pa.binary())])
_COUNTED = pa.schema([("run", pa.int64()), ("bucket", pa.int32()), ("packed", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), *_DOCUMENT, ("n_best", pa.int64()), ("count_sum", pa.int64())])


def pack(values: np.ndarray) -> bytes:
    """Integers as a compressed frame; ascending ones should come as differences."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(frame: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


@dataclass(frozen=True)
class Vocabularies:
    """The two model files: byte-level BPE as the ``tokenizers`` library saves it, and a ``sentencepiece`` model."""

    first: str
    second: bytes


def read_vocabularies(first: str | None = None, second: str | None = None) -> Vocabularies:
    """Read both files; by default those in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(second or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return Vocabularies(a.read(), b.read())


#: White space as Unicode defines it.  ``\\s`` in Python also means some control characters.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = regex.compile(PATTERN.replace(r"\S", f"[^{_SPACE}]").replace(r"[^\s", f"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]"))
#: The library's own splitting fails on white space of about a million characters.
_LONG = 10_000


class TokenPair:
    """Encodes words, each with the white space before it, with both tokenizers and knows the bytes of every token."""

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken

        definition = json.loads(files.first)
        bytes_of = {chr(b): b for b in range(256)} | {chr(c): b for b, c in _SPELLING.items()}
        special = {t["content"] for t in definition["added_tokens"]}
        vocabulary = {t: i for t, i in definition["model"]["vocab"].items() if t not in special}
        # Ids of such a vocabulary are the order of its merges, so they serve as ranks.
        ranks = {bytes(map(bytes_of.__getitem__, t)): i for t, i in vocabulary.items()}
        self._first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=files.second)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self._second.id_to_piece(i).replace("▁", " ") for i in range(self._second.get_piece_size())]
        # White space that tokens have after other characters, such as a carriage return, doesn't end a word.
        inner = "".join(sorted({c for p in pieces for c in re.findall(f"(?<=[^{_SPACE}])[{_SPACE}]", p)}))
        more = f"(?:[{re.escape(inner)}][{_SPACE}]*[^{_SPACE}]*)*" if inner else ""
        self.words = re.compile(f"[{_SPACE}]+[^{_SPACE}]*{more}").findall
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        self._space = [self._second.piece_to_id("▁")]
        # How a token is written in a group's text, by what follows: one of its side, or the other side or group.
        written = [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;"]
        self.written = np.array(written, object)

    def _encode_long(self, word: str) -> list[int]:
        return [i for piece in _PIECE.findall(word) for i in self._first._encode_single_piece(piece)]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none where a side's bytes are not those of the word."""
        a = [self._first.encode_ordinary(w) if len(w) < _LONG else self._encode_long(w) for w in words]
        # The second tokenizer puts a space before what it gets.
        b = self._second.encode([w[w[0] == " " :] for w in words], num_threads=1)
        for i, word in enumerate(words):
            if word == " ":
                b[i] = self._space
            elif word[0] != " ":
                b[i] = b[i][1:]
            data = word.encode()
            if b"".join(map(self.bytes_a.__getitem__, a[i])) != data or b"".join(map(self.bytes_b.__getitem__, b[i])) != data:
                a[i], b[i] = [], []
        return a, b


def _runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length, one after the other."""
    return np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _weighted_unique(keys: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    if times is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(times, starts) if len(keys) else times


def align(pair: TokenPair, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Align words.

    Returns the numbers of tokens on both sides, groups and links (a column per
    word), the written groups, and the linked pairs in ascending order: number
    of the word, pair and number of links.
    """
    lists_a, lists_b = pair.encode(words)
    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (lists_a, lists_b))
    a, b = (np.array([i for x in side for i in x], np.int64) for side in (lists_a, lists_b))
    end_a, end_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    ends = np.zeros((int(end_a[-1]) if len(a) else 0) + 1, np.uint8)
    ends[end_a] = 1
    ends[end_b] += 1
    last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    n_groups = int(last_a.sum())
    size_a, size_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    word_of_group = np.repeat(np.arange(len(words)), n_a)[last_a]

    # The written groups: a group's tokens of the first side, then those of the second.
    start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    tokens = np.empty(len(a) + len(b), np.int64)
    tokens[np.arange(len(a)) + start_b[group_a]] = 2 * a + last_a
    tokens[np.arange(len(b)) + start_a[group_b] + size_a[group_b]] = 2 * len(pair.bytes_a) + 2 * b + last_b
    written, at = pair.written[tokens].tolist(), np.r_[0, np.cumsum(n_a + n_b)].tolist()
    groups = ["".join(written[lo:hi])[:-1] for lo, hi in zip(at, at[1:])]

    links = size_a * size_b
    width = len(pair.bytes_b)
    large = np.flatnonzero(links > _LARGE_GROUP)
    partners = size_b.copy()
    partners[large] = 0
    repeat = partners[group_a]
    other = np.repeat(start_b[group_a], repeat) + _runs(repeat)
    keys = np.repeat(a, repeat) * width + b[other]
    owner, times = np.repeat(word_of_group[group_a], repeat), None
    if len(large):
        keys, owner, times = [keys], [owner], [np.ones(int(repeat.sum()), np.int64)]
        for g in large.tolist():
            ids_a, times_a = np.unique(a[start_a[g] : start_a[g] + size_a[g]], return_counts=True)
            ids_b, times_b = np.unique(b[start_b[g] : start_b[g] + size_b[g]], return_counts=True)
            keys.append((ids_a[:, None] * width + ids_b).ravel())
            times.append(np.outer(times_a, times_b).ravel())
            owner.append(np.full(len(keys[-1]), word_of_group[g]))
        keys, owner, times = map(np.concatenate, (keys, owner, times))
    every = len(pair.bytes_a) * width
    found, times = _weighted_unique(owner * every + keys, times)
    per_word = lambda values: np.bincount(word_of_group, values, len(words)).astype(np.int64)
    return np.stack([n_a, n_b, per_word(None), per_word(links)]), groups, found // every, found % every, times


class Aligner:
    """Aligns texts word by word.

    Tokens of neither side go on after a word's end, so every such end ends a
    group too, and a word looks the same wherever it stands: it is aligned once
    and then taken from memory.
    """

    def __init__(self, files: Vocabularies, most: int = 300_000):
        self.pair, self.most = TokenPair(files), most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers, self.links = np.zeros((4, 0), np.int64), np.zeros((2, 0), np.int64)
        self.sizes = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        numbers, groups, owner, keys, times = align(self.pair, words)
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.numbers = np.concatenate([self.numbers, numbers], axis=1)
        self.links = np.concatenate([self.links, [keys, times]], axis=1)
        self.sizes = np.concatenate([self.sizes, np.bincount(owner, minlength=len(words))])

    def align(self, texts: list[str | None]) -> tuple[list[list], np.ndarray, np.ndarray, np.ndarray]:
        """Columns of each text's result, and its linked pairs as :func:`align` gives them for words."""
        split = [self.pair.words(f" {t}") if t else [] for t in texts]
        if len(self.known) > self.most:
            self._forget()
        self._learn(list(set().union(*split) - self.known.keys()))
        found = [list(map(self.known.__getitem__, words)) for words in split]
        n_words = np.array([len(x) for x in found], np.int64)
        words, owner = np.array([w for x in found for w in x], np.int64), np.repeat(np.arange(len(texts)), n_words)
        spoilt = np.unique(owner[self.numbers[0, words] == 0])
        for i in spoilt.tolist():
            found[i] = []
        kept = ~np.isin(owner, spoilt)
        words, owner = words[kept], owner[kept]
        numbers = [np.bincount(owner, row[words], len(texts)).astype(np.int64).tolist() for row in self.numbers]
        groups = [";".join(map(self.groups.__getitem__, x)) for x in found]

        seen, often = np.unique(owner * len(self.groups) + words, return_counts=True) if len(words) else (words, words)
        owner, words = np.divmod(seen, max(1, len(self.groups)))
        sizes = self.sizes[words]
        at = np.repeat((np.cumsum(self.sizes) - self.sizes)[words], sizes) + _runs(sizes)
        every = len(self.pair.bytes_a) * len(self.pair.bytes_b)
        keys, times = _weighted_unique(np.repeat(owner, sizes) * every + self.links[0, at], self.links[1, at] * np.repeat(often, sizes))
        return [*numbers, groups], keys // every, keys % every, times


class _Run:
    """Documents and their (pair, document) records, until a task spills them."""

    def __init__(self, number: int, buckets: int, width: int, frame_pairs: int):
        self.number, self.buckets, self.width, self.frame_pairs = number, buckets, width, frame_pairs
        self.ids, self.rows, self.keys, self.times, self.sizes = [], [[] for _ in _DOCUMENT], [], [], []
        self.held = 0

    def add(self, ids: list, columns: list[list], owner: np.ndarray, keys: np.ndarray, times: np.ndarray) -> None:
        self.sizes.append(np.bincount(owner, minlength=len(ids)))
        self.ids += ids
        for column, values in zip(self.rows, columns):
            column += values
        self.keys.append(keys)
        self.times.append(times)
        self.held += len(keys)

    def spill(self):
        """Arrow batches: the documents with their records, then the distinct pairs in frames by bucket."""
        keys, places = np.unique(np.concatenate(self.keys), return_inverse=True)
        n_docs = np.bincount(places, minlength=len(keys))
        bucket = keys // self.width % self.buckets
        order = np.argsort(bucket, kind="stable")
        moved = np.empty(len(keys), np.int64)
        moved[order] = np.arange(len(keys))
        places, times = moved[places], np.concatenate(self.times)
        cuts = np.r_[0, np.cumsum(np.concatenate(self.sizes))].tolist()
        packed = [pack(np.concatenate([places[lo:hi], times[lo:hi]])) for lo, hi in zip(cuts, cuts[1:])]
        n = len(self.ids)
        yield _batch(_ALIGNED, ["document"] * n, [self.number] * n, self.ids, *self.rows, None, None, packed)

        keys, n_docs, bucket = keys[order], n_docs[order], bucket[order]
        frames = []
        for lo, hi in _spans(bucket):
            for place, at in enumerate(range(lo, hi, self.frame_pairs)):
                part = slice(at, min(at + self.frame_pairs, hi))
                frames.append((int(bucket[lo]), place, pack(np.concatenate([np.diff(keys[part], prepend=0), n_docs[part]]))))
        if frames:
            n = len(frames)
            yield _batch(_ALIGNED, ["pairs"] * n, [self.number] * n, *[None] * (1 + len(_DOCUMENT)), *zip(*frames))


def _spans(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every stretch of equal values."""
    if not len(values):
        return []
    cuts = np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)].tolist()
    return list(zip(cuts, cuts[1:]))


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    n = next(len(c) for c in columns if c is not None)
    return pa.RecordBatch.from_arrays([pa.nulls(n, f.type) if c is None else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def align_texts(docs: DataFrame, files: Vocabularies, id_col: str = "doc_id", text_col: str = "text",
                buckets: int | None = None, run_records: int = RUN_RECORDS, frame_pairs: int = FRAME_PAIRS) -> DataFrame:
    """Align every whole text.  Rows of kind ``document`` hold the result so far, those of kind ``pairs`` serve :func:`count_links`.

    A document has its numbers of tokens (``n_a``, ``n_b``), groups and links,
    and ``groups``: the ids of both sides by group, as in ``5,7|9;8|2,3``.  Null
    and empty texts, and texts that a tokenizer changes (so that its tokens
    don't spell the text after a space), have no tokens.  Special tokens in a
    text are plain text.  ``buckets`` is the number of parts in which pairs are
    counted; by default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    handle = spark.sparkContext.broadcast(files)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        aligner = Aligner(handle.value)
        number = TaskContext.get().partitionId() << 32
        empty = lambda: _Run(number, buckets, len(aligner.pair.bytes_b), frame_pairs)
        held = empty()
        for block in blocks(batches, rows=1024):
            ids, texts = (c.to_pylist() for c in block.columns)
            held.add(ids, *aligner.align(texts))
            if held.held >= run_records:
                yield from held.spill()
                number += 1
                held = empty()
        if held.ids:
            yield from held.spill()

    return docs.select(named(id_col).cast("long"), named(text_col)).mapInArrow(run, from_arrow_schema(_ALIGNED))


def merge_runs(runs: dict[int, list[bytes]], width: int):
    """Merge runs of sorted pairs; yields for each run and stretch of pairs the pairs' counts, doubled, plus 1 where an id's highest.

    ``runs`` has the frames of every run in order; pair // width is the first side's id.
    """
    waiting = {run: iter(frames) for run, frames in runs.items()}
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    heap: list[tuple[int, int]] = []

    def read_on(run: int) -> None:
        frame = next(waiting[run], None)
        if frame is None:
            return
        keys, n_docs = unpack(frame).reshape(2, -1)
        keys = np.cumsum(keys)
        if run in held:
            keys, n_docs = np.concatenate([held[run][0], keys]), np.concatenate([held[run][1], n_docs])
        held[run] = keys, n_docs
        # Up to here this run is known; the last id may go on in its next frame.
        heapq.heappush(heap, (int(keys[-1]) // width, run))

    for run in runs:
        read_on(run)
    while heap:
        known, run = heapq.heappop(heap)
        read_on(run)
        if heap and heap[0][0] == known:
            continue
        # Ids below the least advanced run's last one are complete in all runs; without unread frames, all are.
        below = heap[0][0] * width if heap else None
        taken = {}
        for r, (keys, n_docs) in list(held.items()):
            cut = len(keys) if below is None else int(np.searchsorted(keys, below))
            if cut:
                taken[r] = keys[:cut], n_docs[:cut]
                held[r] = keys[cut:], n_docs[cut:]
        if not taken:
            continue
        pairs, places = np.unique(np.concatenate([k for k, _ in taken.values()]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, places, np.concatenate([n for _, n in taken.values()]))
        starts = [lo for lo, _ in _spans(pairs // width)]
        highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff([*starts, len(pairs)]))
        told, at = (2 * counts + (counts == highest))[places], 0
        for r, (keys, _) in taken.items():
            yield r, told[at : at + len(keys)]
            at += len(keys)


def count_links(aligned: DataFrame, files: Vocabularies) -> DataFrame:
    """The documents of :func:`align_texts` with what only the whole corpus tells about their links.

    A pair of ids counts once for each document in which it is linked.
    ``count_sum`` adds up these counts over a document's links, and ``n_best``
    is the number of links whose count is the highest of their first id, ties
    included.  Rows with equal or null ids are separate documents.
    """
    aligned = saved(aligned, "aligned-texts")
    width = len(TokenPair(files).bytes_b)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("place", "ascending")])
        runs: dict[int, list[bytes]] = {}
        for run, frame in zip(table["run"].to_pylist(), table["packed"].to_pylist()):
            runs.setdefault(run, []).append(frame)
        back: dict[int, list[np.ndarray]] = {run: [] for run in runs}
        for run, told in merge_runs(runs, width):
            back[run].append(told)
        bucket = table["bucket"][0].as_py()
        return pa.Table.from_batches([_batch(_COUNTED, list(back), [bucket] * len(back), [pack(np.concatenate(x)) for x in back.values()])])

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        told = [unpack(x) for x in counts.sort_by("bucket")["packed"].to_pylist()]
        told = np.concatenate(told) if told else np.zeros(0, np.int64)
        best, total = [], []
        for packed in docs["packed"].to_pylist():
            places, times = unpack(packed).reshape(2, -1)
            count = told[places]
            best.append(int(times[count % 2 == 1].sum()))
            total.append(int((count // 2 * times).sum()))
        rows = docs.select([f.name for f in _RESULT if f.name in docs.column_names])
        return rows.append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64())).cast(_RESULT)

    pairs = aligned.where("kind = 'pairs'").select("run", "bucket", "place", "packed")
    counts = pairs.groupBy("bucket").applyInArrow(merge, from_arrow_schema(_COUNTED))
    documents = aligned.where("kind = 'document'").select("run", "doc_id", *(name for name, _ in _DOCUMENT), "packed")
    return documents.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(look_up, from_arrow_schema(_RESULT))
