"""Writing and reading WARC archives as a table of payload chunks.

A payload of any size travels as rows of a record id and a chunk number, so
neither writer nor reader holds a whole record. The reader hashes as it goes:
each chunk carries the SHA-256 of the payload up to its end, and the last one
thus that of the whole payload.

Archives are gzip files with one member per record. A task that is repeated
writes files of new names; only those that a finished task lists in the
manifest count.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace
from brisk.session import table_path

CHUNK = 1 << 20
#: An archive is closed once it holds this many bytes.
ARCHIVE = 1 << 30
#: Smaller payloads are always stored, since a revisit record saves nothing.
LEAST_REVISIT = 100
CHUNKS = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
    "chunk int, data binary, read_bytes long, digest string, last boolean"
)


def open_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its full address, under which workers find
    the same store as Spark: with the default file system, mounts resolved.
    Raises an error if workers can't write to such a store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    address = store.resolvePath(path).toString()
    scheme, _, rest = address.partition(":")
    address = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest
    if scheme == "file":
        address = "file://" + rest.removeprefix("//")
    try:
        fs.FileSystem.from_uri(address)
    except (ValueError, pa.ArrowInvalid) as e:
        raise ValueError(f"archives can't be written to {address}; set spark.checkpoint.dir to a store that pyarrow knows") from e
    return address


def _head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record. A revisit has the HTTP headers of
    the payload that it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    body = 0 if row["refers_to"] else row["payload_bytes"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if row['refers_to'] else 'response'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + body}",
    ]
    if row["url"]:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"]))
    if row["refers_to"]:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{row['refers_to']}>")
    return "\r\n".join([*lines, "", ""]).encode() + http


def _write(folder: str, date: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out = member = None
        path, written = "", []

        def close() -> None:
            written.append((path, out.tell()))
            out.close()

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out and out.tell() > ARCHIVE:
                        close()
                        out = None
                    if not out:
                        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(path, compression=None)
                    member = gzip.GzipFile("", "wb", 1, out, 0)
                    member.write(_head(row, date))
                member.write(row["data"] or b"")
                if row["last"]:
                    member.write(b"\r\n\r\n")
                    member.close()
        if out:
            close()
        yield pa.RecordBatch.from_pylist([{"path": p, "bytes": n} for p, n in written], pa.schema([("path", pa.string()), ("bytes", pa.int64())]))

    return task


def write_archives(work: Workspace, records: DataFrame) -> DataFrame:
    """Write ``records`` (record_id, url, payload binary, payload_bytes,
    digest, refers_to) as archives; returns the manifest (path, bytes)."""
    folder = open_folder(records.sparkSession, f"{work.root}/archives")
    body = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(body / CHUNK) - 1, F.lit(0)).cast("int")
    chunks = records.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"), last.alias("n"))
    chunks = chunks.select(
        "record_id", "url", "payload_bytes", "digest", "refers_to", "chunk", (F.col("chunk") == F.col("n")).alias("last"),
        F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).alias("data"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return work.save(chunks.mapInArrow(_write(folder, date), "path string, bytes long"), "manifest")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line that ends them."""
    out = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _read(folder: str, with_data: bool):
    def records(path: str) -> Iterator[dict]:
        store, _ = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(path, compression=None, buffer_size=CHUNK) as raw, gzip.GzipFile(fileobj=raw) as file:
            while line := file.readline():
                if not line.startswith(b"WARC/"):
                    continue
                head, size, block = _fields(file), 0, []
                while line := file.readline():
                    size += len(line)
                    block.append(line)
                    if line == b"\r\n":
                        break
                http = _fields(iter(block[1:]))
                left, digest, chunk, read = int(head["content-length"]) - size, hashlib.sha256(), 0, 0
                revisit = head["warc-type"] == "revisit"
                while True:
                    data = file.read(min(left, CHUNK))
                    if len(data) < min(left, CHUNK):
                        raise ValueError(f"{path} ends within record {head['warc-record-id']}")
                    digest.update(data)
                    read, left = read + len(data), left - len(data)
                    yield {
                        "record_id": head["warc-record-id"].strip("<>"),
                        "record_type": head["warc-type"],
                        "url": head.get("warc-target-uri"),
                        "refers_to": head["warc-refers-to"].strip("<>") if revisit else None,
                        "payload_bytes": int(http["content-length"]),
                        "chunk": chunk,
                        "data": data if with_data else None,
                        "read_bytes": read,
                        "digest": head["warc-payload-digest"].removeprefix("sha256:") if revisit else digest.copy().hexdigest(),
                        "last": not left,
                    }
                    chunk += 1
                    if not left:
                        break

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([
            *((n, pa.string()) for n in ("record_id", "record_type", "url", "refers_to")), ("payload_bytes", pa.int64()),
            ("chunk", pa.int32()), ("data", pa.binary()), ("read_bytes", pa.int64()), ("digest", pa.string()), ("last", pa.bool_()),
        ])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in records(path):
                    rows.append(row)
                    size += 1000 + len(row["data"] or b"")
                    if size > 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    return task


def read_archives(work: Workspace, manifest: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the listed archives, one row per payload chunk and
    one for an empty payload. A revisit has one row without data, with the size
    and digest of the payload it refers to."""
    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(_read(open_folder(manifest.sparkSession, f"{work.root}/archives"), with_data), CHUNKS)


def link_revisits(records: DataFrame) -> DataFrame:
    """``records`` (record_id, page_id, digest, payload_bytes and others) with
    ``refers_to``: of equal payloads of at least 100 bytes, the record with the
    smallest page id keeps its payload and the others refer to it. Null ids
    come last, and the smaller record id decides between equal ones."""
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "record_id")
    firsts = records.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("n")
    )
    firsts = firsts.where("n > 1").select("digest", F.col("first.record_id").alias("first_id"))
    return records.join(firsts, "digest", "left").select(
        *records.columns, F.when(F.col("first_id") != F.col("record_id"), F.col("first_id")).alias("refers_to")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and
    digest, whether its record holds the payload, and else the page that does."""
    work = Workspace(spark, "warc")
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(
        F.concat_ws(":", F.lit("urn:page"), F.monotonically_increasing_id(), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("digest"),
    )
    records = work.save(records, "records")
    manifest = write_archives(work, link_revisits(records))
    work.drop("records")
    page = lambda c: F.nullif(F.element_at(F.split(c, ":"), -1), F.lit("")).cast("long")
    return read_archives(work, manifest, with_data=False).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )
