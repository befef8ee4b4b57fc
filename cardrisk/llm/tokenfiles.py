"""Writing a corpus as files of entropy-coded token ids, and reading them back in parallel.

Files hold documents in ascending id order.  A file's blocks are coded
independently with one frequency table that they share, so each can be read
alone.  A file ends with an index: the table, the documents' ids and lengths,
and a checkpoint per block (position, sizes and checksum of its ids).

    block ...            lane states, then the shared stream
    index                zlib-compressed arrays, see ``_INDEX``
    index size, marker   8 and 8 bytes
"""

from __future__ import annotations

import io
import json
import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.frames import named
from cardrisk.llm.ranscode import FrequencyTable
from cardrisk.llm.store import read_range, write_file

MARKER = b"TOKENS01"
BLOCK_IDS = 1 << 19
BLOCKS_PER_TASK = 16
FILE_IDS = 1 << 23
#: Text that a task encodes; the more, the more often it meets words that it knows.
TASK_BYTES = 1 << 26
_MOST_REMEMBERED = 500_000
#: Stands for a missing document id in the files.
_NO_ID = -(2**63)
#: These control characters end a word for ``str.split`` but not for the tokenizer.
_ODD_SPACE = regex.compile("[\x1c-\x1f]")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition; by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


#: How byte-level models spell bytes: printable ones as themselves, the others as characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLING = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))


class _Memory(dict):
    """Values by key, each made when it is first asked for."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, each new word and each new piece of a word once.

    The tokenizer's own normaliser, split pattern and model do the work; only
    repeated words are taken from memory.  Added tokens, such as an end-of-text
    mark written in a text, get their own ids, as the library gives them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.normal, self.tokenize = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize
        self.split = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(definition)["added_tokens"]}
        self.split_added = regex.compile(f"({'|'.join(map(regex.escape, self.added)) or '(?!)'})").split
        self.words, self.pieces = _Memory(self._word), _Memory(self._piece)

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(_SPELLING)
        return array("I", [t.id for t in self.tokenize(piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii():
            word = word.lower()
            return self.pieces[word] if word.isalpha() else b"".join([self.pieces[p] for p in self.split(word)])
        return b"".join([self.pieces[p] for p in self.split(self.normal(word))])

    def _text(self, text: str) -> bytes:
        words = regex.findall(r"\S+", text) if _ODD_SPACE.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        for memory in (self.words, self.pieces):
            if len(memory) > _MOST_REMEMBERED:
                memory.clear()
        texts = [t or "" for t in texts]
        marked = [any(token in t for token in self.added) for t in texts]
        return [b"".join(self.added.get(part) or self._text(part) for part in self.split_added(t)) if m else self._text(t) for t, m in zip(texts, marked)]


#: Arrays of the index: the table's ids and shares, the documents' ids and lengths, and five numbers for each block.
_INDEX = ("table_ids", "table_shares", "docs", "lengths", "blocks")


def _write_documents(folder: str, docs: list[int], ids: list[np.ndarray]) -> tuple[str, int, int, int]:
    lengths = np.array([len(x) for x in ids], np.int64)
    table = FrequencyTable.of(np.concatenate(ids))
    parts, blocks, lo, at = [], [], 0, 0
    total = np.cumsum(lengths)
    while lo < len(ids):
        hi = max(lo + 1, int(np.searchsorted(total, (total[lo - 1] if lo else 0) + BLOCK_IDS, "right")))
        values = np.concatenate(ids[lo:hi])
        states, stream = table.encode(values)
        blocks.append((at, len(states), len(stream), lo, zlib.crc32(values.astype("<u4"))))
        parts += [states, stream]
        at += len(states) + len(stream)
        lo = hi
    held = io.BytesIO()
    np.savez(held, **dict(zip(_INDEX, (table.ids, table.shares, np.array(docs), lengths, np.array(blocks, np.int64)))))
    index = zlib.compress(held.getvalue())
    uri = write_file(folder, ".tokens", [*parts, index, len(index).to_bytes(8, "little"), MARKER])
    return uri, docs[0], len(blocks), int(lengths.sum())


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end`` to each document, and write the files below ``folder``.

    Returns the list of files, which is also saved in the folder: a file that a
    lost task left behind isn't on it.  Null texts have only the end id.
    """
    spark = docs.sparkSession
    handle = spark.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("blocks", pa.int64()), ("n_ids", pa.int64())])
    tail = np.array([end], "<u4").tobytes()

    def run(batches):
        coder, ids, packed, size = WordTokenizer(handle.value), [], [], 0

        def flush():
            row = _write_documents(folder, ids, [np.frombuffer(p, "<u4").astype(np.int64) for p in packed])
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids += part.column(0).to_pylist()
                encoded = [e + tail for e in coder.encode(part.column(1).to_pylist())]
                packed += encoded
                size += sum(map(len, encoded)) // 4
                if size >= FILE_IDS:
                    yield flush()
                    ids, packed, size = [], [], 0
        if ids:
            yield flush()

    size = docs.agg(F.sum(F.octet_length(named(text_col)))).first()[0] or 0
    ordered = docs.select(F.coalesce(named(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"), named(text_col).alias("text")).repartitionByRange(size // TASK_BYTES + 1, "doc").sortWithinPartitions("doc")
    ordered.mapInArrow(run, from_arrow_schema(schema)).write.parquet(f"{folder}/files")
    return spark.read.schema(from_arrow_schema(schema)).parquet(f"{folder}/files")


def read_index(uri: str) -> dict[str, np.ndarray]:
    tail = read_range(uri, -16, 16)
    if tail[8:] != MARKER:
        raise ValueError(f"{uri} is no token file")
    size = int.from_bytes(tail[:8], "little")
    with np.load(io.BytesIO(zlib.decompress(read_range(uri, -16 - size, size)))) as held:
        return {name: held[name] for name in _INDEX}


def read_block(uri: str, index: dict[str, np.ndarray], number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths and all ids of one block, checked against its checksum."""
    at, states, stream, lo, checksum = index["blocks"][number].tolist()
    hi = int(index["blocks"][number + 1][3]) if number + 1 < len(index["blocks"]) else len(index["docs"])
    data, lengths = read_range(uri, at, states + stream), index["lengths"][lo:hi]
    values = FrequencyTable(index["table_ids"], index["table_shares"]).decode(data[:states], data[states:], int(lengths.sum())).astype("<u4")
    if zlib.crc32(values) != checksum:
        raise ValueError(f"{uri}: block {number} is damaged")
    return index["docs"][lo:hi], lengths, values


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back, a task per few blocks: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed)."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    tasks = (files.agg(F.sum("blocks")).first()[0] or 0) // BLOCKS_PER_TASK + 1
    blocks = files.select("file", "start", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).repartition(tasks, "file", "block")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        for batch in batches:
            for uri, start, block in zip(*(c.to_pylist() for c in batch.columns)):
                index = read_index(uri)
                docs, lengths, values = read_block(uri, index, block)
                stops = np.cumsum(lengths)
                data, first = values.tobytes(), start + int(index["lengths"][: int(index["blocks"][block][3])].sum())
                packed = [data[4 * (b - n) : 4 * b] for b, n in zip(stops.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(first + stops - lengths), pa.array(packed, pa.binary())], schema=schema)

    return blocks.mapInArrow(run, from_arrow_schema(schema)).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
