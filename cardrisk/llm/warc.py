"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own.  A bundle
ends with a seek table in the public seekable format, a skippable frame that
plain decompressors pass over.  An index maps each record to its bundle, frame
and offset in the frame, so one record costs one small read.

Of pages with equal payloads only the one with the smallest id is stored in
full; the others become revisit records that name it.
"""

from __future__ import annotations

import hashlib
import struct
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.frames import named, saved, small
from cardrisk.llm.store import read_range, write_file

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
FRAMES_PER_TASK = 32
#: Payloads below this size are always stored; a revisit record would be as large.
LEAST_SHARED = 100
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("size", pa.int64())])
_RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: an HTTP response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[tuple, int]:
    """The record that begins at ``at``, as a row of ``_RECORD``, and where the next one begins.

    A response's payload must have the length and digest that its headers state.
    """
    end = data.index(b"\r\n\r\n", at)
    version, *lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")
    if version != "WARC/1.1":
        raise ValueError("no record begins here")
    fields = dict(line.split(": ", 1) for line in lines)
    stop = end + 4 + int(fields["Content-Length"])
    http_end = data.index(b"\r\n\r\n", end + 4) + 4
    http = dict(line.split(b": ", 1) for line in data[end + 4 : http_end - 4].split(b"\r\n")[1:])
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    payload = data[http_end:stop] if fields["WARC-Type"] == "response" else None
    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http[b"Content-Length"])
    if payload is not None and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    row = (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), digest, length, payload)
    return row, stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """A skippable frame with the compressed and plain size of every frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)


def read_seek_table(bundle: str) -> list[tuple[int, int, int]]:
    """Start, compressed size and plain size of every frame of a bundle."""
    count, _, marker = struct.unpack("<IBI", read_range(bundle, -9, 9))
    if marker != _SEEKABLE:
        raise ValueError(f"{bundle} has no seek table")
    out, at = [], 0
    for packed, plain in struct.iter_unpack("<II", read_range(bundle, -9 - 8 * count, 8 * count)):
        out.append((at, packed, plain))
        at += packed
    return out


class _Bundle:
    """Collects records into frames and frames into a file."""

    def __init__(self, folder: str):
        self.folder, self.frames, self.parts, self.rows = folder, [], [], []
        self.open, self.offset, self.total = [], 0, 0

    def add(self, page_id: int, record: bytes) -> None:
        self.rows.append((page_id, len(self.frames), self.offset, len(record)))
        self.open.append(record)
        self.offset += len(record)
        if self.offset >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.frames.append((len(packed), self.offset))
            self.parts.append(packed)
            self.total += len(packed)
            self.open, self.offset = [], 0

    def write(self) -> pa.RecordBatch:
        self.close_frame()
        uri = write_file(self.folder, ".warc.zst", [*self.parts, seek_table(self.frames)])
        page, frame, offset, size = zip(*self.rows)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((page, [uri] * len(page), frame, offset, size), _INDEX)], schema=_INDEX)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str | None = None) -> DataFrame:
    """Write every page as a record below ``folder`` and return the index, which is saved there too.

    A null page has an empty payload.  ``date`` is the records' date, by default
    now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(named(html_col).cast("string").cast("binary"), F.lit(b""))
    records = pages.select(named(id_col).cast("long").alias("page_id"), named(url_col).cast("string").alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    shared = records.where(F.length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    records = records.join(saved(shared.drop("n"), "shared-payloads"), "digest", "left")
    records = records.select("page_id", "url", "payload", "digest", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))

    def run(batches):
        bundle = _Bundle(folder)
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, payload, digest, refers_to = (c[row].as_py() for c in batch.columns)
                bundle.add(page, make_record(page, url, payload, digest, refers_to, date))
                if bundle.total >= BUNDLE_BYTES:
                    yield bundle.write()
                    bundle = _Bundle(folder)
        if bundle.rows:
            yield bundle.write()

    index = records.mapInArrow(run, from_arrow_schema(_INDEX))
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def _read(places: DataFrame, one: bool) -> DataFrame:
    """Records of whole frames, or only those at the given offsets."""

    def run(batches):
        bundle, frames = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    bundle, frames = row["bundle"], read_seek_table(row["bundle"])
                start, packed, plain = frames[row["frame"]]
                data = zstandard.ZstdDecompressor().decompress(read_range(bundle, start, packed), max_output_size=plain)
                at, stop, out = (row["offset"], row["offset"] + row["size"], []) if one else (0, plain, [])
                while at < stop:
                    record, at = parse_record(data, at)
                    out.append(record)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _RECORD)], schema=_RECORD)

    return places.mapInArrow(run, from_arrow_schema(_RECORD))


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the archives that ``index`` lists, frame by frame.

    Revisits have no payload of their own; its digest and length are those of
    the response they refer to, which must be there and agree with them.
    """
    frames = index.select("bundle", "frame").distinct()
    records = _read(frames.repartition(frames.count() // FRAMES_PER_TASK + 1, "bundle", "frame"), one=False)
    facts = saved(records.drop("payload"), "record-facts")
    revisits, responses = facts.where("record_type = 'revisit'"), facts.where("record_type = 'response'")
    wanted = small(saved(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "revisited"))
    found = responses.join(wanted, "page_id", "left_semi").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("stored_bytes")).distinct()
    revisits = revisits.join(small(saved(found, "revisited-payloads")), ["refers_to", "payload_digest"], "left")
    damaged = F.raise_error(F.format_string("page %s refers to a payload that is not there", "page_id")).cast("long")
    size = F.when(F.col("stored_bytes") == F.col("payload_bytes"), F.col("stored_bytes")).otherwise(damaged)
    revisits = revisits.withColumn("payload_bytes", size).withColumn("payload", F.lit(None).cast("binary"))
    return records.where("record_type = 'response'").unionByName(revisits.select(records.columns))


def find_records(index: DataFrame, page_ids: list[int]) -> DataFrame:
    """Just the named records, each read from its own frame."""
    return _read(index.where(F.col("page_id").isin(page_ids)), one=True)
