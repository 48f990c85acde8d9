"""Web pages in WARC archives with an index, and reads of selected records by byte range.

Every record is compressed by itself, so it can be read alone. While archives
are written, an index row is kept for each record: file, offset, length, URL
and digest. Readers start from index rows, sort them by position and fetch
neighbouring records in one read.

Archives lie where ``pyarrow.fs`` can reach them from every executor: a shared
file system, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small
from starmart.session import staged

RESPONSE, REVISIT = "response", "revisit"
# A new archive file begins after this many bytes.
FILE_BYTES = 1 << 30
# Records that lie at most this far apart are fetched together, up to the size of one read.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
_COMPRESSION = 1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id bigint, url string, record_type string, digest string, file string, offset bigint, length bigint"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _named(text: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", text or "")
    return int(found[1]) if found else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit (`refers_to` given) holds the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {RESPONSE if refers_to is None else REVISIT}",
        f"WARC-Record-ID: {_name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",  # pages carry no time of capture
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        header.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        header += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {_name(refers_to)}"]
    return "\r\n".join(header).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What a record says: page_id, record_type, refers_to, payload (None for a revisit), its size and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, body = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == REVISIT
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if not revisit and len(body) != size:
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
    return {
        "page_id": _named(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": _named(fields.get("WARC-Refers-To")),
        "payload": None if revisit else body,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(body),
    }


def write_archives(pages: DataFrame, location: str, revisit_from: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page as a WARC record below `location` and return the index.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least `revisit_from` bytes, the one with the smallest
    page_id is a response and the others are revisits of it; a page without
    an id is a response only if no equal one has an id. Rows that repeat a
    response are responses too.

    Tasks write files with names of their own and the index names only those
    of tasks that succeeded, so a repeated task leaves at worst an unused file.
    """
    fs_url = location.rstrip("/")
    plain = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digested = plain.withColumn("_sha1", F.sha1("html"))
    equal = digested.where(F.octet_length("html") >= revisit_from).groupBy("_sha1")
    repeated = equal.agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    known = digested.join(broadcast_if_small(staged(repeated, "repeated-payloads")), "_sha1", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, fs = None, None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if stream is None:
                    path = f"{fs_url}/{uuid.uuid4().hex}.warc.gz"
                    fs, inner = FileSystem.from_uri(path)
                    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                    stream, at = fs.open_output_stream(inner, compression=None), 0
                payload = page["html"].encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                record = make_record(page["page_id"], page["url"], payload, digest, page["refers_to"])
                packer = zlib.compressobj(_COMPRESSION, zlib.DEFLATED, 31)
                packed = packer.compress(record) + packer.flush()
                stream.write(packed)
                kind = RESPONSE if page["refers_to"] is None else REVISIT
                rows.append((page["page_id"], page["url"], kind, digest, path, at, len(packed)))
                at += len(packed)
                if at >= file_bytes:
                    stream.close()
                    stream = None
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
            names = ["page_id", "url", "record_type", "digest", "file", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if stream is not None:
            stream.close()

    return staged(known.select("page_id", "url", "html", refers.alias("refers_to")).mapInArrow(write, _INDEX), "warc-index")


def read_ranges(fs: FileSystem, path: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes at each (offset, length) of a file, sorted by offset, with near ranges fetched in one read."""
    with fs.open_input_file(path) as source:
        i = 0
        while i < len(ranges):
            begin, end, j = ranges[i][0], sum(ranges[i]), i + 1
            while j < len(ranges) and ranges[j][0] - end <= GAP_BYTES and sum(ranges[j]) - begin <= READ_BYTES:
                end, j = max(end, sum(ranges[j])), j + 1
            held = source.read_at(end - begin, begin)
            for offset, length in ranges[i:j]:
                yield held[offset - begin : offset - begin + length]
            i = j


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that `index` rows name: page_id, record_type, refers_to, payload_bytes, payload_digest, payload.

    Any selection of index rows will do. Size and digest are those of the full
    payload, taken from the payload itself for responses. `payload` is null
    for revisits, and for all with `payloads` off.
    """
    schema = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64()}
    kinds |= {"payload_digest": pa.string(), "payload": pa.binary()}

    def emit(rows: list[dict]) -> pa.RecordBatch:
        columns = [pa.array([r[k] if k != "payload" or payloads else None for r in rows], t) for k, t in kinds.items()]
        return pa.RecordBatch.from_arrays(columns, names=list(kinds))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (batch.column(i).to_pylist() for i in range(3))
            i = 0
            while i < len(files):
                j = i
                while j < len(files) and files[j] == files[i]:
                    j += 1
                fs, inner = FileSystem.from_uri(files[i])
                rows, held = [], 0
                for packed in read_ranges(fs, inner, list(zip(offsets[i:j], lengths[i:j], strict=True))):
                    rows.append(parse_record(zlib.decompress(packed, 31)))
                    held += rows[-1]["payload_bytes"]
                    if held >= READ_BYTES:
                        yield emit(rows)
                        rows, held = [], 0
                yield emit(rows)
                i = j

    stretch = 4 * READ_BYTES
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // stretch)  # by bytes to read: the index rows are small
    places = index.select("file", "offset", "length")
    near = places.repartition(tasks, "file", F.floor(F.col("offset") / stretch)).sortWithinPartitions("file", "offset")
    return near.mapInArrow(read, schema)
