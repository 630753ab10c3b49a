"""WARC archives as seekable Zstandard bundles, written and read by Spark tasks.

A bundle is a file of independent Zstandard frames, each with a group of WARC records, and ends with
the seek table of the seekable format: a skippable frame with every frame's sizes. Any Zstandard
reader can unpack the whole file. The index says for every record in which frame it is and where it
starts there, so one record costs one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import frame, new_folder, saved, text_or_empty

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, page_id long, path string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string, uri string, payload binary"


def record_id(key: str) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}"


def record(page_id: int | None, uri: str, date: str, payload: bytes, refers_to: int | None, key: str) -> bytes:
    """One WARC/1.1 record: an HTTP response with its payload, or a revisit with the same HTTP head alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id(key)}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in uri),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["WARC-Page-ID"] = str(page_id)
    if refers_to is not None:
        fields["WARC-Refers-To-Page-ID"] = str(refers_to)
        fields["WARC-Refers-To"] = f"<{record_id(f'page:{refers_to}')}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = head + (payload if refers_to is None else b"")
    fields["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of one record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


class Bundle:
    """A seekable Zstandard file being written: full frames leave memory at once."""

    def __init__(self, folder: str, frame_size: int):
        system, root = fs.FileSystem.from_uri(folder)
        self.path, self.frame_size = f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_size
        system.create_dir(root)
        self.file = system.open_output_stream(f"{root}/{self.path.rsplit('/', 1)[1]}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.table: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.waiting: list[tuple] = []
        self.filled = self.written = 0

    def add(self, key: str, page_id: int | None, data: bytes) -> Iterator[tuple]:
        """Take a record; gives the index rows of a frame when one is full."""
        self.waiting.append((record_id(key), page_id, self.filled, len(data)))
        self.records.append(data)
        self.filled += len(data)
        if self.filled >= self.frame_size:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if self.records:
            frame = self.packer.compress(b"".join(self.records))
            self.file.write(frame)
            for name, page_id, start, size in self.waiting:
                yield name, page_id, self.path, len(self.table), self.written, len(frame), start, size
            self.table.append((len(frame), self.filled))
            self.written += len(frame)
            self.records, self.waiting, self.filled = [], [], 0

    def close(self) -> Iterator[tuple]:
        """The last frame's index rows; writes the seek table."""
        yield from self.flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.table), 0, SEEKABLE))
        self.file.close()


def seek_table(path: str) -> list[tuple[int, int]]:
    """(compressed, plain size) of each frame of a bundle, from the end of the file."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {path}")
        return list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", frame_size: int = 1 << 20, least_repeat: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages`` into bundles in ``folder``, one per task, and give their index.

    Of rows with equal payloads of at least ``least_repeat`` bytes, the one with the largest id is
    the response and the others are revisits that refer to it; rows that repeat that id are
    responses too, and so are rows without an id if none has one. All other rows are responses. Null
    payloads are empty and null urls are left out. A task that is repeated writes a file of its own;
    the index, which is stored, names only the files of tasks that counted.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), text_or_empty(url_col).alias("uri"), text_or_empty(html_col).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= least_repeat, F.sha1(F.col("html").cast("binary"))))
    # Only digests that repeat, with one id each: a payload that very many pages share is counted before it is shuffled.
    repeated = rows.where("digest is not null").groupBy("digest").agg(F.count("*").alias("copies"), F.max("page_id").alias("first"))
    repeated = saved(repeated.where("copies > 1 and first is not null").select("digest", "first"), "repeats")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for n, batch in enumerate(batches):
            bundle = bundle or Bundle(folder, frame_size)
            out: list[tuple] = []
            for i, (page, uri, html, first) in enumerate(batch.itertuples(index=False)):
                page, first = (None if pd.isna(x) else int(x) for x in (page, first))
                key = f"{bundle.path}:{n}:{i}" if page is None else f"page:{page}"
                out += bundle.add(key, page, record(page, uri, date, html.encode("utf-8", "replace"), None if first == page else first, key))
            yield frame(out, INDEX)
        if bundle:
            yield frame(bundle.close(), INDEX)

    linked = rows.join(repeated, "digest", "left").select("page_id", "uri", "html", "first")
    return saved(linked.mapInPandas(write, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, RECORD's columns: all of an archive, or those one looks for.

    Frames are dealt out over the tasks; each is fetched and unpacked once. ``payload_digest`` is the
    lower-case hex SHA-1 of the full payload: of a response as it was read, of a revisit as recorded.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, plain, file, path = None, b"", None, None
        unpacker = zstandard.ZstdDecompressor()
        for rows in batches:
            out, size = [], 0
            for r in rows.itertuples(index=False):
                if r.path != path:
                    if file:
                        file.close()
                    system, name = fs.FileSystem.from_uri(r.path)
                    file, path = system.open_input_file(name), r.path
                if (r.path, r.frame) != at:
                    at, plain = (r.path, r.frame), unpacker.decompress(file.read_at(r.frame_bytes, r.frame_start))
                warc, http, payload = parse(plain[r.record_start : r.record_start + r.record_bytes])
                revisit = warc["WARC-Type"] == "revisit"
                digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(payload).hexdigest()
                number = (int(x) if (x := warc.get(k)) else None for k in ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
                page, first = number
                out.append((page, int(http["Content-Length"]) if revisit else len(payload), digest, warc["WARC-Type"], first, r.record_id, warc.get("WARC-Target-URI"), payload))
                size += len(payload)
                if size > 16 << 20:
                    yield frame(out, RECORD)
                    out, size = [], 0
            yield frame(out, RECORD)
        if file:
            file.close()

    tasks = index.repartition("path", "frame").sortWithinPartitions("path", "frame", "record_start")
    return tasks.mapInPandas(read, RECORD)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder and give what its records say, without the payloads."""
    folder = new_folder(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return read_records(write_archive(pages, folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id")
