"""WARC archives of web pages: one gzip member per record, written and read in parallel.

Of pages with equal payloads, the one with the smallest id is stored as a
response; the others become revisit records that name it and repeat only the
HTTP header, whose Content-Length still tells the payload's size.

The reader goes through a file once.  It inflates a chunk at a time, takes each
record's length from its Content-Length header, and verifies the digests while
the bytes pass, so its memory doesn't depend on the size of a record.

Null payloads are empty.  Null ids sort after all others as the original of
equal payloads; of rows that repeat an original's id, each is a response.  A
record that can't be read or whose digest is wrong comes back with ``problem``
set.  An empty table gives no archives and an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.files import create, one_file_a_task, open_input
from starloom.operators.materialize import materialize
from starloom.session import new_work_dir

CHUNK = 1 << 18
MAX_FILE = 1 << 30
VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, problem string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def name_of(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def id_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> bytes:
    """One uncompressed record: headers, then an HTTP response without its body for revisits."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    lines = [VERSION, f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name_of(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(0x21, 0x7F))))}")
    if revisit:
        lines += [f"WARC-Refers-To: {name_of(original)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Members:
    """The inflated bytes of a file's gzip members, a member at a time."""

    def __init__(self, stream):
        self.stream, self.raw, self.inflater, self.ready = stream, b"", None, b""

    def next_member(self) -> bool:
        """Skip to the next member; False at the end of the file."""
        while self.inflater is not None and self._more():
            self.ready = b""
        self.ready = b""
        self.raw = self.raw or self.stream.read(CHUNK)
        self.inflater = zlib.decompressobj(31) if self.raw else None
        return self.inflater is not None

    def _more(self) -> bool:
        """Inflate up to a chunk more of this member."""
        while not self.inflater.eof:
            self.raw = self.raw or self.stream.read(CHUNK)
            if not self.raw:
                raise EOFError("the file ends inside a record")
            self.ready += (found := self.inflater.decompress(self.raw, CHUNK))
            self.raw = self.inflater.unconsumed_tail or self.inflater.unused_data
            if found:
                return True
        return False

    def head(self) -> dict[str, str]:
        """The header lines up to the first empty one; the first line is under ''."""
        while b"\r\n\r\n" not in self.ready:
            if not self._more():
                raise ValueError("a header does not end")
        text, _, self.ready = self.ready.partition(b"\r\n\r\n")
        first, *lines = text.decode("utf-8", "replace").split("\r\n")
        return {"": first} | {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def take(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part


def read_record(members: Members) -> dict:
    """Read and verify the record that a member holds."""
    head = members.head()
    if not head[""].startswith("WARC/"):
        raise ValueError("not a WARC record")
    found = {"page_id": id_of(head.get("warc-record-id")), "url": head.get("warc-target-uri"), "record_type": head.get("warc-type"),
             "refers_to": id_of(head.get("warc-refers-to")), "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:"), "problem": None}
    block, payload, http, size = hashlib.sha1(), hashlib.sha1(), b"", 0
    inside = False
    for part in members.take(int(head["content-length"])):
        block.update(part)
        if not inside:
            http += part
            before, inside, part = http.partition(b"\r\n\r\n")
            http = before if inside else http
        if inside:
            payload.update(part)
            size += len(part)
    fields = dict(x.lower().split(b":", 1) for x in http.split(b"\r\n")[1:] if b":" in x)
    stated = int(fields.get(b"content-length", size))
    found["payload_bytes"] = stated
    same = lambda h, stated: base64.b32encode(h.digest()).decode() == stated
    if not same(block, head.get("warc-block-digest", "").removeprefix("sha1:")):
        found["problem"] = "block digest"
    elif found["record_type"] == "response" and (size != stated or not same(payload, found["payload_digest"])):
        found["problem"] = "payload digest"
    return found


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original``, the smallest id with the same payload, where that is another page.

    Expects ``page_id`` and ``payload``.  Only digests are grouped, and only those
    that occur more than once are joined back, so the pages of a payload that
    a large part of all pages share stay spread over tasks.
    """
    keyed = pages.withColumn("key", F.sha1("payload"))
    shared = keyed.where(F.length("payload") >= least_bytes).groupBy("key").agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    joined = keyed.join(shared.select("key", "original"), "key", "left")
    revisit = (F.length("payload") >= least_bytes) & F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.withColumn("original", F.when(revisit, F.col("original"))).drop("key")


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, level: int = 6,
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per page; return the manifest (``path``, ``records``).  ``date`` is the crawl's."""
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.encode(F.col(f"`{html}`"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, records = None, None, 0
        for batch in batches:
            for page, address, body, original in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "original"))):
                if stream is None:
                    path, stream = create(folder, ".warc.gz")
                deflater = zlib.compressobj(level, zlib.DEFLATED, 31)
                original = original.as_py()
                stream.write(deflater.compress(record(page.as_py(), address.as_py(), body.as_py(), original, original is not None, date)) + deflater.flush())
                records += 1
                if stream.tell() >= MAX_FILE:
                    stream.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
                    stream, records = None, 0
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return materialize(mark_revisits(rows, least_bytes).mapInArrow(write, "path string, records bigint"), "archive-manifest")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``; a file that breaks off ends with a row that says so."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        schema = pa.schema([(n, pa.int64() if n in ("page_id", "refers_to", "payload_bytes") else pa.string()) for n in names])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = []
                with open_input(path) as stream:
                    members = Members(stream)
                    try:
                        while members.next_member():
                            try:
                                found.append(read_record(members))
                            except (ValueError, KeyError) as error:
                                found.append({"problem": str(error)})
                            if len(found) == 10_000:
                                yield pa.RecordBatch.from_pylist(found, schema)
                                found = []
                    except (EOFError, zlib.error) as error:
                        found.append({"problem": str(error)})
                yield pa.RecordBatch.from_pylist(found, schema)

    return one_file_a_task(files).mapInArrow(read, RECORD)
