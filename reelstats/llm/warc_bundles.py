"""Keep crawled pages as WARC records in bundles that can be read from the middle.

A bundle is a file of independent Zstandard frames, each with many records. Its last
frame is a seek table with the size of every frame, which decoders skip. An index
maps each record to its bundle, its frame and its place in the unpacked frame, so a
reader unpacks only the frames it needs.

Bundles are written by the tasks themselves to a folder that all machines share.
Each attempt writes a file of its own. Only attempts that succeed are in the index,
so a repeated task leaves an unused file but never a damaged bundle.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.workspace import new_work_dir, stored

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id string, bundle string, frame long, start long, length long"
RECORD_SCHEMA = (
    "record_id string, url string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _record(name: str, url: str | None, first: str | None, payload: bytes, date: str) -> bytes:
    """A response, or a revisit of the record ``first`` that keeps the HTTP header only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if first is None else b""
    header = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        header["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)
    if first is not None:
        header |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _SAME_PAYLOAD}
    lines = "".join(f"{key}: {value}\r\n" for key, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA`` from the bytes of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    name, first = (
        value and value.removeprefix("<urn:page:").removesuffix(">")
        for value in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To"))
    )
    kept = payload if kind == "response" else None
    return name, fields.get("WARC-Target-URI"), kind, first, digest, size, kept


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    # Spark names the scheme of S3 after its connector.
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


class _Bundle:
    """A bundle that is being written."""

    def __init__(self, folder: str) -> None:
        files, root = _file_system(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.path, self.out = f"{folder}/{name}", files.open_output_stream(f"{root}/{name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.written = 0

    def add(self, records: list[bytes]) -> int:
        """Write the records as one frame and return its number."""
        plain = b"".join(records)
        packed = zstandard.compress(plain)
        self.out.write(packed)
        self.written += len(packed)
        self.sizes.append((len(packed), len(plain)))
        return len(self.sizes) - 1

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str) -> None:
        files, root = _file_system(path)
        self.file = files.open_input_file(root)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.places, start = [], 0
        for packed, _ in sizes:
            self.places.append((start, packed))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed = self.places[number]
        return zstandard.decompress(self.file.read_at(packed, start))


def first_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(id, digest, first)`` for pages whose payload a page with a smaller id has too."""
    sized = pages.where(F.octet_length("payload") >= min_bytes).select("id", F.sha2("payload", 256).alias("digest"))
    first = sized.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Stored, so that the join can split the pages of a payload that very many have.
    first = stored(first, "first-payloads")
    return sized.join(first, "digest").where("id > first").select("id", "digest", "first").distinct()


def write_bundles(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each page below ``folder`` and return the index of the records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response and the others are revisits of it. A null payload is
    written as an empty one, and a null url is left out. Rows without an id are named
    ``None`` and are always responses; so are repeated rows of the first page.
    """
    source = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    )
    revisits = first_payloads(source, min_revisit_bytes).withColumnRenamed("id", "again")
    same = (source["id"] == revisits["again"]) & (F.sha2("payload", 256) == revisits["digest"])
    rows = source.join(revisits, same, "left").select("id", "url", "first", "payload")
    files, root = _file_system(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, held, names, size = None, [], [], 0

        def flush() -> pa.RecordBatch:
            frame, start, places = bundle.add(held), 0, []
            for name, record in zip(names, held):
                places.append({"record_id": name, "bundle": bundle.path, "frame": frame, "start": start, "length": len(record)})
                start += len(record)
            return pa.RecordBatch.from_pylist(places)

        for batch in batches:
            for own_id, url, first, payload in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or _Bundle(folder)
                names.append(str(own_id))
                held.append(_record(names[-1], url, None if first is None else str(first), payload, date))
                size += len(held[-1])
                if size >= frame_bytes:
                    yield flush()
                    held, names, size = [], [], 0
                    if bundle.written >= bundle_bytes:
                        bundle.close()
                        bundle = None
        if held:
            yield flush()
        if bundle:
            bundle.close()

    return stored(rows.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, read from their bundles; revisits have no payload."""
    rows = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, number, reader, frame = None, None, None, b""
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("bundle", "frame", "start", "length"))
            held, size = [], 0
            for bundle, wanted, start, length in zip(*columns):
                if bundle != path:
                    path, number, reader = bundle, None, BundleReader(bundle)
                if wanted != number:
                    number, frame = wanted, reader.frame(wanted)
                held.append(_parse(frame[start : start + length]))
                size += length
                if size > 1 << 25:
                    yield _records(held)
                    held, size = [], 0
            if held:
                yield _records(held)

    return rows.mapInArrow(read, RECORD_SCHEMA)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)


def archive_folder(df: DataFrame) -> str:
    """A fresh shared folder for bundles, as a URI."""
    path = new_work_dir(df.sparkSession, "bundles")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
