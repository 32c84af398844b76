"""Web archives: writing pages, normalising whole-file gzip archives, and reading by index.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates it once and writes each record as a gzip member of its
own, beside an index of where each one starts, so that readers can seek.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import keep, shared_folder, values

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
_CHUNK = 1 << 20
_LEVEL = 4
_DATE = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as normalised archives and read them back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type``, ``refers_to``, and the record's ``archive``,
    ``record_offset`` and ``record_length``.  Of equal payloads of at least
    :data:`REVISIT_BYTES`, the one with the largest ``page_id`` is a response
    and the others revisit it.  A null page has an empty payload, a null url
    no target.  Repeated rows get a record each.  ``folder`` must be one that
    all executors reach; it defaults to a new one in the checkpoint folder.
    """
    folder = folder or f"{shared_folder(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    written = keep(write_archives(mark_revisits(pages), f"{folder}/whole"))
    return read_archives(keep(normalise_archives(written, f"{folder}/records")))


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``payload``, its ``digest``, and in ``refers_to`` the page that holds an equal payload."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = (
        pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    return pages.join(holders, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """One archive per partition, compressed as a single gzip stream; returns each one's ``archive`` path."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        deflate = zlib.compressobj(1, zlib.DEFLATED, 31)
        with _create(path) as out:
            for batch in batches:
                for row in zip(*map(values, batch.columns), strict=True):
                    out.write(deflate.compress(_record(*row)))
            out.write(deflate.flush())
        yield pa.record_batch([[path]], ["archive"])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "archive string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with one gzip member per record; returns the new ``archive`` and its ``index`` file.

    The index has a line per record: offset, length, type and target, parted by tabs.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                offset = 0
                with _create(path) as out, _create(f"{path}.index") as index:
                    for headers, record in split_records(_inflated(source)):
                        member = zlib.compress(record, _LEVEL, 31)
                        out.write(member)
                        fields = offset, len(member), headers.get("WARC-Type", ""), headers.get("WARC-Target-URI", "")
                        index.write("\t".join(map(str, fields)).encode() + b"\n")
                        offset += len(member)
                yield pa.record_batch([[path], [f"{path}.index"]], ["archive", "index"])

    return archives.select("archive").mapInArrow(normalise, "archive string, index string")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of normalised archives, each read at the place that the index names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                with _open(index) as lines, _open(path) as archive:
                    for line in lines.read().decode().splitlines():
                        offset, length = map(int, line.split("\t")[:2])
                        archive.seek(offset)
                        headers, record = next(split_records([zlib.decompress(archive.read(length), 31)]))
                        rows.append((*_described(headers, record), path, offset, length))
                columns = zip(*rows, strict=True) if rows else [()] * len(schema)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema.names)

    schema = pa.schema({
        "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
        "refers_to": pa.int64(), "archive": pa.string(), "record_offset": pa.int64(), "record_length": pa.int64(),
    })
    return archives.select("archive", "index").mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
        " archive string, record_offset long, record_length long",
    )


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or without its payload a record that revisits another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join(c if c.isprintable() else "%20" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value != "")
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def split_records(chunks: Iterator[bytes] | list[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of each record in a stream of inflated bytes, holding one record at a time."""
    buffer = bytearray()
    chunks = iter(chunks)
    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if (chunk := next(chunks, None)) is None:
                if buffer.strip():
                    raise ValueError("the archive ends within a record's headers")
                return
            buffer += chunk
        lines = bytes(buffer[:end]).decode("utf-8", "surrogatepass").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = end + 8 + int(headers["Content-Length"])
        while len(buffer) < size:
            if (chunk := next(chunks, None)) is None:
                raise ValueError("the archive ends within a record")
            buffer += chunk
        yield headers, bytes(buffer[:size])
        del buffer[:size]


def _described(headers: dict[str, str], record: bytes) -> tuple:
    """Page, payload size and digest, type and revisited page of one record."""
    block = record[record.index(b"\r\n\r\n") + 4 : -4]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
    return _page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _page(headers.get("WARC-Refers-To", ""))


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _inflated(path: str) -> Iterator[bytes]:
    """The bytes of a gzip file, of one or many members, read once from start to end."""
    inflate = zlib.decompressobj(31)
    with _open(path) as source:
        while data := source.read(_CHUNK):
            while data:
                yield inflate.decompress(data, 16 * _CHUNK)
                data = inflate.unconsumed_tail
                if inflate.eof:
                    data, inflate = inflate.unused_data, zlib.decompressobj(31)


def _create(path: str):
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    return files.open_output_stream(name, compression=None)


def _open(path: str):
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_file(name)
