"""Removing passages that an earlier document already has.

A window of 50 words is repeated when a document with a smaller id holds the
same words in a row; every word inside a repeated window goes.  Suffix automata
find them.  An automaton of some reference texts knows, for each run of words,
the first document that holds it; streaming a text through it yields the longest
match at every word.

Here the reference is the whole corpus, which no task could hold and no
broadcast may carry.  So it is cut into shards, and both sides of a match are
sent to the same shard.  The shard of a window is named by its anchor, the
smallest hash among its 10-word runs, which equal windows share wherever they
stand.  Windows in a row with one anchor form a piece.  Only pieces whose anchor
occurs in several documents go on, equal pieces count once, and each task builds
the automata of its anchors one after the other.

An anchor on the edge of a very common passage has a different piece in every
document.  Beyond ``MOST_PIECES`` of them, one automaton would not fit a task;
such shards look up every window's first document with a distributed
aggregation instead, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.frames import free_memory, intermediates, map_texts, named, ragged, saved, small
from cardrisk.llm.words import BLOCK, encode, spans, split_words, windows

GRAM = 10
MOST_PIECES = 1000
_PLACE = np.uint64((1 << 28) - 1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


def find_pieces(words, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of a block of texts: anchor, content hash, text number, first window (from the text's start) and number of windows."""
    gram = min(GRAM, window)
    at = np.arange(max(0, len(words.hashes) - window + 1))
    at = at[at + window <= np.repeat(words.first[1:], words.counts)[: len(at)]]
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int, int))
    grams = windows(words.hashes, gram)
    ranked = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(ranked, window - gram + 1) & _PLACE).astype(np.int64)[at]
    start = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0))
    begin, count = at[start], np.diff(np.append(start, len(at)))
    owner = words.owner()[begin]
    return grams[anchor[start]], spans(words.hashes, begin, begin + count + window - 1), owner, begin - words.first[owner], count


class SuffixAutomaton:
    """Every run of words in some texts, with the smallest document number that holds it."""

    def __init__(self):
        self.next, self.link, self.length, self.first = [{}], [-1], [0], [1 << 63]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(1 << 63)
        return len(self.next) - 1

    def _split(self, state: int, word: int, to: int) -> int:
        """The state that ends in ``word`` after ``state`` and is exactly one word longer."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, text: list[int], document: int) -> None:
        last = 0
        for word in text:
            to = self.next[last].get(word)
            if to is not None:
                last = self._split(last, word, to)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.next[state][word])
                last = new
            self.first[last] = min(self.first[last], document)

    def finish(self) -> None:
        """Hand the first documents down to the shorter runs that end the same way."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            self.first[up] = min(self.first[up], self.first[state])

    def first_documents(self, text: list[int], window: int) -> list[int]:
        """Stream a text: for every run of ``window`` words in it, the first document that holds the run; -1 for none."""
        state, matched, out = 0, 0, []
        for i, word in enumerate(text):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[max(0, self.link[state])] >= window:
                state = self.link[state]
                matched = self.length[state]
            if i + 1 >= window:
                out.append(self.first[state] if matched >= window else -1)
        return out


def _match_shards(pieces: DataFrame, window: int) -> DataFrame:
    """First documents of all windows of ``pieces(anchor, piece, doc, words)``, an automaton for each anchor."""
    schema = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("firsts", pa.list_(pa.int64()))])

    def run(batches):
        shard, name = [], None

        def match():
            automaton = SuffixAutomaton()
            for _, doc, words in shard:
                automaton.add(words, doc)
            automaton.finish()
            firsts = [automaton.first_documents(words, window) for _, _, words in shard]
            return [name] * len(shard), [p for p, _, _ in shard], firsts

        ready = ([], [], [])
        for batch in batches:
            for anchor, piece, doc, words in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != name and shard:
                    for column, values in zip(ready, match()):
                        column.extend(values)
                    shard = []
                name = anchor
                shard.append((piece, doc, words))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(ready, schema)], schema=schema)
            ready = ([], [], [])
        if shard:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(match(), schema)], schema=schema)
        shard = []
        free_memory()

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, from_arrow_schema(schema))


def _count_windows(pieces: DataFrame, window: int) -> DataFrame:
    """The same as ``_match_shards`` for crowded anchors, by aggregating window hashes."""
    schema = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("hashes", pa.list_(pa.int64()))])

    def work(anchors, ids, docs, words):
        found = [windows(np.array(w, np.int64).view(np.uint64), window) for w in words]
        return anchors, ids, docs, ragged(np.concatenate(found).view(np.int64), [len(f) for f in found], pa.int64())

    single = map_texts(pieces.withColumn("size", F.lit("")), lambda a, p, d, w, _: work(a, p, d, w), schema, text=4, rows=1024)
    single = saved(single.select("anchor", "piece", "doc", F.posexplode("hashes").alias("place", "hash")), "crowded")
    firsts = single.groupBy("hash").agg(F.min("doc").alias("low"))
    joined = single.join(saved(firsts, "first-windows"), "hash")
    ordered = F.array_sort(F.collect_list(F.struct("place", "low")))
    return joined.groupBy("anchor", "piece").agg(F.transform(ordered, lambda x: x["low"]).alias("firsts"))


def cut_words(text: bytes, begin: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the marked words; the white space before a removed run stays, that inside and after it goes."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    stops = np.append(begin, len(text))
    kept, at = [], 0
    for lo, hi in zip(edge[0::2], edge[1::2]):
        kept.append(text[at : stops[lo]])
        at = stops[hi]
    return b"".join(kept) + text[at:]


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """For every document with a repeated window, ``marks``: its pieces with a flag per window."""

    def cut(ids, texts):
        anchor, piece, owner, start, count = find_pieces(split_words(encode(texts)), window)
        return anchor.view(np.int64), piece.view(np.int64), pa.array(ids, pa.int64()).take(pa.array(owner)), start, count

    schema = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])
    pieces = saved(map_texts(texts, cut, schema, size=BLOCK), "pieces")
    shared = pieces.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("anchor")
    pieces = saved(pieces.join(saved(shared, "anchors"), "anchor"), "shared-pieces")
    first = saved(pieces.groupBy("anchor", "piece").agg(F.min(F.struct("doc", "start", "count")).alias("at")), "distinct-pieces")
    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds"))
    several = saved(kinds.where("kinds > 1"), "mixed-anchors")

    holders = first.join(several, "anchor").groupBy("at.doc").agg(F.collect_list(F.struct("anchor", "piece", "at.start", "at.count", "kinds")).alias("pieces"))

    def read(ids, texts, wanted):
        words = split_words(encode(texts))
        out = [(p["anchor"], p["piece"], d, p["kinds"], words.first[i] + p["start"], p["count"] + window - 1) for i, (d, ps) in enumerate(zip(ids, wanted)) for p in ps]
        anchor, piece, doc, kinds, begin, length = zip(*out) if out else [()] * 6
        hashes = words.hashes.view(np.int64)
        flat = np.concatenate([hashes[b : b + n] for b, n in zip(begin, length)]) if out else hashes[:0]
        return anchor, piece, doc, kinds, ragged(flat, length, pa.int64())

    schema = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("kinds", pa.int64()), ("words", pa.list_(pa.int64()))])
    holders = saved(holders, "holders")
    # Only texts that are needed are shuffled.
    needed = texts.join(small(holders.select("doc")), "doc", "left_semi")
    read_words = saved(map_texts(needed.join(holders, "doc"), read, schema, size=BLOCK), "piece-words")
    matched = _match_shards(read_words.where(F.col("kinds") <= MOST_PIECES).drop("kinds"), window)
    crowded = _count_windows(read_words.where(F.col("kinds") > MOST_PIECES).drop("kinds"), window)
    alone = first.join(several, "anchor", "left_anti").select("anchor", "piece", F.array("at.doc").alias("firsts"))
    firsts = saved(matched.unionByName(crowded).unionByName(alone), "first-documents")

    # One flag per window, or a single one for a piece whose windows all have the same first document.
    flags = F.transform("firsts", lambda f: f < F.col("doc"))
    marks = pieces.join(firsts, ["anchor", "piece"]).select("doc", "start", "count", flags.alias("gone")).where(F.exists("gone", lambda g: g))
    return marks.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "gone")).alias("marks"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``.

    Words are runs of anything but ASCII white space, compared as they are.
    Windows are judged on the input, not on what is left, so the result does not
    depend on any order of work.  A null text stays null and has no words;
    texts shorter than a window stay whole, as do repeats inside one document.
    """
    texts = docs.select(named(id_col).cast("long").alias("doc"), named(text_col).alias("text"))
    with intermediates(docs.sparkSession):
        marks = saved(_repeated_windows(texts, window), "marks", keep=True)
    marked = small(marks.select("doc"))

    def remove(ids, texts, marks):
        data = encode(texts)
        words = split_words(data)
        starts = np.cumsum([0] + [len(t) + 1 for t in data])
        removed, kept = [], []
        for i, found in enumerate(marks):
            n = int(words.counts[i])
            if not found:
                removed.append(0)
                kept.append(texts[i])
                continue
            depth = np.zeros(n + 1, np.int64)
            for m in found:
                at = m["start"] + np.flatnonzero(np.resize(np.array(m["gone"], bool), m["count"]))
                np.add.at(depth, at, 1)
                np.add.at(depth, at + window, -1)
            gone = np.cumsum(depth)[:n] > 0
            removed.append(int(gone.sum()))
            kept.append(cut_words(data[i], words.begin[words.first[i] : words.first[i + 1]] - starts[i], gone).decode("utf-8", "surrogatepass"))
        return ids, words.counts, removed, kept

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    untouched = texts.join(marked, "doc", "left_anti").withColumn("marks", F.lit(None).cast(marks.schema["marks"].dataType))
    touched = texts.join(marked, "doc", "left_semi").join(marks, "doc")
    parts = [map_texts(rows.select("doc", "text", "marks"), remove, schema, size=BLOCK) for rows in (untouched, touched)]
    return parts[0].unionByName(parts[1])
