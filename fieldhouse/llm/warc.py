"""Web pages in WARC archives, with an index that makes single records readable.

Archives are written first to last by the tasks; the index says where each
record lies. Readers take the index rows they want, in order of archive and
offset, and fetch neighbouring records with one range read.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from fieldhouse.llm.staging import staged

#: Records closer than GAP bytes are fetched together, up to READ bytes at once.
GAP, READ = 64 << 10, 8 << 20
#: Bytes of archives that one task reads, about.
TASK_BYTES = 4 << 20


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, in four groups of 40 bits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, digest and refers_to: of the rows with an equal payload,
    all but the first refer to its page_id. The first has the smallest page_id; of
    repeated rows it is one. Payloads under least_bytes refer to nothing, nor do
    those of pages without ids."""
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
                        F.monotonically_increasing_id().alias("row")) \
        .withColumn("digest", sha1_base32(F.col("payload")))
    shared = (rows.where(F.octet_length("payload") >= least_bytes).where("page_id is not null").groupBy("digest")
              .agg(F.min(F.struct("page_id", "row")).alias("first")))
    joined = rows.join(shared, "digest", "left")
    refers = F.when((F.octet_length("payload") >= least_bytes) & (F.col("first.row") != F.col("row")), F.col("first.page_id"))
    return joined.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def record(page_id: object, url: str, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """A WARC record. A revisit has the payload's digest and length, not the payload."""
    one_line = url.replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {one_line}", "Content-Type: application/http;msgtype=response",
               f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record, HTTP headers, and payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    named = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    headers = named(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, named(http), payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all pages to gzip archives in a folder that all executors reach,
    one per task, and return the index: archive, offset, length, page_id, url
    and digest.

    The index is stored before it is returned. A task that is run again writes
    a new archive, and only the archive of the attempt that counted is indexed.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_revisits(pages, least_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            places = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                packed = gzip.compress(record(*row, date), 4, mtime=0)
                out.write(packed)
                places.append((offset, len(packed)))
                offset += len(packed)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(places)), *(pa.array(c, pa.int64()) for c in zip(*places)),
                 batch.column("page_id"), batch.column("url"), batch.column("digest")],
                ["archive", "offset", "length", "page_id", "url", "digest"])
        if out is not None:
            out.close()

    kind = rows.schema["page_id"].dataType.simpleString()
    return staged(rows.mapInArrow(run, f"archive string, offset long, length long, page_id {kind}, url string, digest string"),
                  "warc-index")


def ranges(places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """First record, number of records and end of each read, for sorted
    (offset, length) of one archive."""
    out: list[tuple[int, int, int]] = []
    for i, (offset, length) in enumerate(places):
        if out and offset - out[-1][2] <= GAP and offset + length - places[out[-1][0]][0] <= READ:
            out[-1] = (out[-1][0], out[-1][1] + 1, offset + length)
        else:
            out.append((i, 1, offset + length))
    return out


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows: page_id, record_type, refers_to,
    payload (null for a revisit), and the full payload's length and digest.

    Raises an error where a payload does not have the digest of its record.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    size = index.agg(F.sum("length")).first()[0] or 0
    dealt = index.select("archive", "offset", "length", "page_id").repartitionByRange(size // TASK_BYTES + 1, "archive", "offset") \
        .sortWithinPartitions("archive", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        for batch in batches:
            names = batch.column("archive").to_pylist()
            places = list(zip(batch.column("offset").to_pylist(), batch.column("length").to_pylist()))
            for name in dict.fromkeys(names):
                low, n = names.index(name), names.count(name)
                own = places[low:low + n]
                with store.open_input_file(f"{root}/{name}") as archive:
                    for first, count, end in ranges(own):
                        start = own[first][0]
                        raw = archive.read_at(end - start, start)
                        found = [_read(raw[a - start:a - start + b]) for a, b in own[first:first + count]]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("page_id").slice(low + first, count),
                             *(pa.array(c, k) for c, k in zip(zip(*found), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string())))],
                            ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    found = dealt.mapInArrow(run, f"page_id {kind}, record_type string, refers_to string, payload binary, "
                                  "payload_bytes long, payload_digest string")
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))


def _read(packed: bytes) -> tuple[str, str | None, bytes | None, int, str]:
    headers, http, payload = parse(gzip.decompress(packed))
    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
    if headers["WARC-Type"] == "revisit":
        return "revisit", headers["WARC-Refers-To"][len("<urn:page:"):-1], None, size, digest
    if b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return "response", None, payload, size, digest
