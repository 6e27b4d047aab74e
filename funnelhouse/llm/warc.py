"""Write web pages to WARC archives, index them, and read selected records back.

Every record is a gzip member of its own. The index holds its file, offset and length, so
selected records are read by byte range: sorted by place, with near neighbours in one read.
Archive folders may be any URI that pyarrow's file systems open and all executors share.
"""

from __future__ import annotations

import base64
import gzip
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.common import stored, utf8

#: Payloads of at least this many bytes are stored once; equal ones become revisit records.
REVISIT_BYTES = 1000
#: Records at most this far apart are fetched by one read, which is at most this long in all.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
CHUNK = 1 << 20
INDEX = ("file string, offset long, length long, record_id string, url string, digest string, "
         "record_type string, refers_to string")


def _record(record_id: str, url: str | None, digest: bytes, refers_to: str | None, payload: bytes) -> bytes:
    """One gzip member with a response, or a revisit that leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{record_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url and quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
              "WARC-Refers-To": refers_to and f"<urn:record:{refers_to}>",
              "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write a record per row and return the files (file, records).

    Of rows with equal payloads of at least REVISIT_BYTES bytes, that with the largest id is
    written whole and the others refer to it; a null id never is one that others refer to.
    Null payloads and urls are written as empty ones. Each attempt of a task writes a file of
    its own, and only files of attempts that succeeded are returned. Repeated rows are all
    written; an empty table gives no files.
    """
    rows = df.select(df[id_col].cast("string").alias("record_id"), df[id_col].alias("id"), df[url_col].alias("url"), utf8(df[payload_col]).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = stored(rows.filter((F.octet_length("payload") >= REVISIT_BYTES) & F.col("id").isNotNull())
                    .groupBy("digest").agg(F.max("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
                    .select("digest", F.col("first_id").cast("string").alias("first_id")), "shared-payloads")
    typed = rows.join(shared, "digest", "left").select(
        "record_id", "url", "payload", "digest",
        F.when(F.col("record_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, records = TaskContext.get(), None, 0
        file = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, path = fs.FileSystem.from_uri(file)
                    store.create_dir(path.rpartition("/")[0])
                    out = store.open_output_stream(path, compression=None)
                out.write(_record(row["record_id"] or "", row["url"], row["digest"], row["refers_to"], row["payload"]))
                records += 1
        if out is not None:
            out.close()
            yield pa.record_batch({"file": [file], "records": [records]})

    return stored(typed.mapInArrow(write, "file string, records long"), "archive-files")


def _members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member, read in chunks."""
    at, data = 0, stream.read(CHUNK)
    while data:
        unzip, parts, length = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            parts.append(unzip.decompress(data))
            length += len(data) - len(unzip.unused_data)
            data = unzip.unused_data or stream.read(CHUNK)
        yield at, length, b"".join(parts)
        at += length


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a record, and its payload without the HTTP header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _bare(urn: str | None) -> str | None:
    return urn and urn.removeprefix("<urn:record:").removesuffix(">")


def index_archives(files: DataFrame) -> DataFrame:
    """File, offset, length, record_id, url, digest (SHA-1), record_type and refers_to of each record."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in schema]
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for offset, length, record in _members(stream):
                        f, _ = _parse(record)
                        digest = base64.b32decode(f["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append(dict(zip(names, (file, offset, length, _bare(f["WARC-Record-ID"]), f.get("WARC-Target-URI"),
                                                     digest, f["WARC-Type"], _bare(f.get("WARC-Refers-To"))))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(list(zip([c.split()[0] for c in INDEX.split(", ")], [text, number, number, text, text, text, text, text])))
    return stored(files.select("file").repartition("file").mapInArrow(scan, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Add the payload of each record of an index or of a selection from it; a revisit's is empty."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, opened = None, None
        for batch in batches:
            rows, payloads, at = batch.select(["file", "offset", "length"]).to_pylist(), [], 0
            while at < len(rows):
                first, end, upto = rows[at], rows[at]["offset"] + rows[at]["length"], at + 1
                while (upto < len(rows) and rows[upto]["file"] == first["file"] and rows[upto]["offset"] - end <= GAP_BYTES
                       and rows[upto]["offset"] + rows[upto]["length"] - first["offset"] <= READ_BYTES):
                    end, upto = max(end, rows[upto]["offset"] + rows[upto]["length"]), upto + 1
                if first["file"] != file:
                    if opened is not None:
                        opened.close()
                    file = first["file"]
                    store, path = fs.FileSystem.from_uri(file)
                    opened = store.open_input_file(path)
                data = opened.read_at(end - first["offset"], first["offset"])
                for row in rows[at:upto]:
                    start = row["offset"] - first["offset"]
                    payloads.append(_parse(gzip.decompress(data[start:start + row["length"]]))[1])
                at = upto
                if sum(map(len, payloads)) > 4 * READ_BYTES:
                    yield _with_payload(batch, payloads, at)
                    payloads = []
            yield _with_payload(batch, payloads, at)
        if opened is not None:
            opened.close()

    return (index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(fetch, INDEX + ", payload binary"))


def _with_payload(batch: pa.RecordBatch, payloads: list[bytes], end: int) -> pa.RecordBatch:
    part = batch.slice(end - len(payloads), len(payloads))
    return pa.RecordBatch.from_arrays([*part.columns, pa.array(payloads, pa.binary())], [*part.schema.names, "payload"])
