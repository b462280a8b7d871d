"""Web pages written to WARC files and read back sequentially.

Every record is its own gzip member, so an archive can be cut between records
and read as a stream.  Records whose payload another record already holds are
stored as revisits without it.  Archives lie in a folder that the driver and
all executors reach (any file system ``pyarrow.fs`` opens).  A task that is
run again writes new files; only files named in the returned manifest count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.session import materialize, scratch_dir
from partsyard.sources.tables import read_table

# A writer starts the next archive beyond this many compressed bytes.
ARCHIVE_BYTES = 128 << 20
CHUNK_BYTES = 1 << 20
COMPRESSION_LEVEL = 4

_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
    ]
)


def with_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, digest`` (hex SHA-1) and ``refers_to``: the page that holds the payload.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, the one
    with the largest ``page_id`` keeps the payload and the others refer to it.
    A null html is empty; a page without an id refers to any page with one.
    Rows that repeat the largest id all keep their payload.  The holders are
    found without the html, which is joined by page, so that equal pages
    spread over all tasks.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    narrow = rows.select("page_id", "digest", F.octet_length("html").alias("size")).distinct()
    holders = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    refers = narrow.join(holders, "digest").where(
        (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    ).select(F.col("page_id").alias("referring"), F.col("digest").alias("referring_digest"), "refers_to")
    same = F.col("page_id").eqNullSafe(F.col("referring")) & (F.col("digest") == F.col("referring_digest"))
    return rows.join(refers, same, "left").select("page_id", "url", "html", "digest", "refers_to")


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    named = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    if refers_to is None:
        block += html
    target = " ".join((url or "about:blank").split())
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    lines += [f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: {named}"]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes the rows of :func:`with_revisits` as WARC files under ``folder``.

    Returns the manifest: ``path, records, bytes`` of every finished archive.
    ``date`` goes into each record's ``WARC-Date``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, records, size = None, "", 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                size += out.write(member := _record(page_id, url, html, digest, refers_to, date)) or len(member)
                records += 1
                if size >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "digest", "refers_to")
    return materialize(rows.mapInArrow(write, "path string, records long, bytes long"), "archive-manifest")


def archive_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an open archive, one after the other.

    Raises ``ValueError`` where a record is cut short or its length is not the
    declared one.
    """
    data = source.read(CHUNK_BYTES)
    while data:
        member, record, headers, start, end = zlib.decompressobj(31), bytearray(), {}, 0, None
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            record += member.decompress(data)
            data = member.unused_data if member.eof else source.read(CHUNK_BYTES)
            if end is None and (gap := record.find(b"\r\n\r\n")) >= 0:
                fields = (line.partition(":") for line in record[:gap].decode("utf-8", "replace").split("\r\n")[1:])
                headers = {name.strip().lower(): value.strip() for name, _, value in fields}
                start = gap + 4
                end = start + int(headers["content-length"])
            if end is not None and len(record) > end + 4:
                break
        if end is None or len(record) != end + 4 or record[end:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} does not have its declared length")
        yield headers, bytes(record[start:end])
        data = data or source.read(CHUNK_BYTES)


def _page_number(urn: str | None) -> int | None:
    """The page id in a record id of :func:`write_archives`; None for record ids of other writers."""
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.isdecimal() or number[:1] == "-" and number[1:].isdecimal() else None


def _same_digest(payload: bytes, digest: str) -> bool:
    """Whether a payload has a digest like ``sha1:...``, in base32 or hex; digests of unknown kinds are not checked."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, payload).digest()
    return value.rstrip("=").lower() in (found.hex(), base64.b32encode(found).decode().rstrip("=").lower())


def _row(headers: dict[str, str], block: bytes) -> tuple:
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest")
    http, payload, declared = b"", block, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        lengths = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        declared = int(lengths[0]) if lengths and lengths[0].isdigit() else None
    revisit = kind == "revisit"
    if not revisit:
        if digest and not _same_digest(payload, digest) or kind == "response" and declared not in (None, len(payload)):
            raise ValueError(f"the payload of record {headers.get('warc-record-id')} does not match its digest or length")
        digest, declared = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return (
        _page_number(headers.get("warc-record-id")), headers.get("warc-target-uri"), kind, digest and digest.removeprefix("sha1:"),
        declared, _page_number(headers.get("warc-refers-to")), None if revisit else payload,
        headers.get("warc-record-id"), headers.get("warc-refers-to"),
    )


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``: each file is read as a stream by one task.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) are those of the full payload.  Archives of other writers
    may hold records of any type: their ``page_id`` and ``refers_to`` are null,
    and a revisit has the size and digest that it states, or null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_stream(at, compression=None) as source:
                    rows, held = [], 0
                    for headers, block in archive_records(source):
                        rows.append(_row(headers, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield _records(rows)
                            rows, held = [], 0
                    if rows:
                        yield _records(rows)

    archives = manifest.count()
    kinds = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary, record_id string, refers_to_record string"
    return manifest.select("path").repartitionByRange(max(archives, 1), "path").mapInArrow(read, kinds)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives beside the checkpoints, as a URI that names its file system to every executor."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir(spark, "web-archives"))
    named = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return "file://" + named.removeprefix("file:") if named.startswith("file:/") and not named.startswith("file://") else named


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: size, digest and kind of every page's record."""
    manifest = write_archives(with_revisits(read_table(spark, folder, "pages")), archive_folder(spark))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
