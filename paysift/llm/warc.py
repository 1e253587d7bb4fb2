"""Write pages as WARC archives and read them back as a chunked record table.

Archives hold one gzip member for each record.  Payloads pass through writer and
reader in chunks with a running digest, so neither ever holds a whole record
beside the row it came from.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.storage import partitions, run_folder, stored
from paysift.session import ship_package

CHUNK_BYTES = 1 << 20
FILE_BYTES = 256 << 20
REVISIT_BYTES = 1000
_SALTS = 64
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES_SCHEMA = "path string, n_records long, n_bytes long"
CHUNK_SCHEMA = ("page_id long, url string, record_type string, refers_to long, declared_digest string, payload_bytes long, "
                "chunk_no int, chunk binary, bytes_so_far long, digest_so_far string, is_last boolean")


def mark_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """pages with payload_bytes, payload_digest, record_type and refers_to.

    Of the pages whose html is equal and has at least least_bytes in UTF-8, the
    one with the largest page_id is the response, and the others revisit it.
    All other pages are responses.  Null html is an empty payload.  Rows that
    share the largest id are all responses; a null id is smaller than any other.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = (pages.select("page_id", "url", payload.alias("html"))
             .withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha1(payload)}))
    shared = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Copies of one page may be many: each goes to one of several partitions.
    shared = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    pages = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    revisits = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    return (pages.join(shared, ["payload_digest", "payload_bytes", "salt"], "left")
            .withColumns({"record_type": F.when(revisits, "revisit").otherwise("response"), "refers_to": F.when(revisits, F.col("latest"))})
            .drop("latest", "salt"))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _members(headers: list[tuple[str, str]], http: bytes, payload: memoryview) -> Iterator[bytes]:
    """A record as one gzip member, chunk by chunk."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(http) + len(payload)))])
    out = zlib.compressobj(1, zlib.DEFLATED, 31)
    yield out.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http)
    for at in range(0, len(payload), CHUNK_BYTES):
        yield out.compress(payload[at:at + CHUNK_BYTES])
    yield out.compress(b"\r\n\r\n")
    yield out.flush()


def _write(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path, out, records, size = "", None, 0, 0
        for batch in batches:
            for page_id, url, html, digest, kind, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "payload_digest", "record_type", "refers_to"))):
                if out is None:
                    path, records, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                    for piece in _members([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n", memoryview(b"")):
                        size += out.write(piece)
                payload = memoryview(html.as_buffer())
                address = (url.as_py() or "").replace("\r", "%0D").replace("\n", "%0A")
                headers = [("WARC-Type", kind.as_py()), ("WARC-Record-ID", _record_id(page_id.as_py())), ("WARC-Payload-Digest", f"sha1:{digest.as_py()}"), ("Content-Type", "application/http; msgtype=response")]
                if url.is_valid:
                    headers.append(("WARC-Target-URI", address))
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                if kind.as_py() == "revisit":
                    headers += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(refers_to.as_py()))]
                    payload = memoryview(b"")
                for piece in _members(headers, http, payload):
                    size += out.write(piece)
                records += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [records], "n_bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [records], "n_bytes": [size]})
    return run


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows of mark_revisits as archives; the files written.

    folder is a URI or path that every executor reaches, by default a new one
    under the shared folder.  Only files in the returned table belong to the
    result: a task that was run again leaves its first file unlisted.
    """
    spark = records.sparkSession
    ship_package(spark)
    folder = folder or run_folder(spark, "archives")
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    columns = [F.col("page_id").cast("long").alias("page_id"), "url", "html", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")]
    files = records.select(*columns).mapInArrow(_write(folder), FILES_SCHEMA)
    return stored(files.withColumn("path", F.concat(F.lit(folder.rstrip("/") + "/"), F.substring_index("path", "/", -1))), "archive-list")


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_file(source: io.BufferedIOBase, payload: bool = True) -> Iterator[dict]:
    """The chunks of every response and revisit of an archive, in order."""
    while line := source.readline():
        if not line.strip():
            continue
        head = _headers(source)
        left = int(head["content-length"])
        if head["warc-type"] not in ("response", "revisit"):
            while left:
                left -= len(source.read(min(left, CHUNK_BYTES)))
            continue
        status = source.readline()
        at, http = len(status), {}
        while (field := source.readline()) not in (b"\r\n", b""):
            at += len(field)
            name, _, value = field.decode().partition(":")
            http[name.lower()] = value.strip()
        left -= at + 2
        revisit = head["warc-type"] == "revisit"
        record = {
            "page_id": _page_id(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
            "refers_to": _page_id(head.get("warc-refers-to")), "declared_digest": head["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": int(http["content-length"])}
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            chunk = source.read(min(left, CHUNK_BYTES))
            if left and not chunk:
                raise EOFError(f"record {head['warc-record-id']} is cut short")
            left, done = left - len(chunk), done + len(chunk)
            digest.update(chunk)
            yield record | {"chunk_no": number, "chunk": chunk if payload else None, "bytes_so_far": done, "digest_so_far": None if revisit else digest.hexdigest(), "is_last": not left}
            number += 1
            if not left:
                break


def _read(payload: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as raw, gzip.open(io.BufferedReader(raw, CHUNK_BYTES)) as source:
                    rows, held = [], 0
                    for row in read_file(source, payload):
                        rows.append(row)
                        held += len(row["chunk"] or b"") + 200
                        if held > 4 * CHUNK_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)
    return run


_CHUNK_TYPES = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("declared_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("is_last", pa.bool_())])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _CHUNK_TYPES)


def read_archives(files: DataFrame, payload: bool = True) -> DataFrame:
    """Every record of the listed archives, a row for each chunk of its payload.

    page_id and chunk_no say where a chunk belongs; bytes_so_far and
    digest_so_far cover the payload up to its end.  A revisit has one empty
    chunk and the size and digest that its headers declare.  Without payload,
    chunk is null.
    """
    spark = files.sparkSession
    ship_package(spark)
    # A stated number of partitions: Spark would merge rows as small as paths into one task.
    return files.select("path").repartition(partitions(spark, files.count(), 1), "path").mapInArrow(_read(payload), CHUNK_SCHEMA)


def records(chunks: DataFrame) -> DataFrame:
    """One row for each record: its last chunk, which carries the whole digest."""
    digest = F.coalesce("digest_so_far", "declared_digest")
    size = F.when(F.col("record_type") == "revisit", F.col("payload_bytes")).otherwise(F.col("bytes_so_far"))
    return chunks.where("is_last").select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to", "url")
