"""Token ids of a corpus in Arrow files of equal-length sequences.

A file holds record batches of ROWS sequences (the last may hold fewer) with
the columns

* ids: fixed_size_list of `length` token ids, uint16 if the vocabulary allows, else uint32
* mask: fixed_size_list of `length` booleans, false where the last sequence is padded
* documents: list of (doc_id, end), the documents that end in the sequence and
  the position after their last id

Documents follow one another without gaps and run on from sequence to sequence.
Every sequence has the same size, so its place in a mapped file follows from its
number, and reading it copies nothing.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm import bytetext, pieces
from paysift.llm.storage import partitions, run_folder, stored
from paysift.session import ship_package

LENGTH = 2048
ROWS = 256
TEXT_BYTES = 64 << 20  # text in one file

FILES_SCHEMA = "path string, part int, n_ids long, n_documents long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_ENDS = pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))

class Encoder:
    """Encodes columns of texts, each distinct piece of them once."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if pieces.cuts(np.frombuffer(token.content.encode(), np.uint8)).any():
                raise ValueError(f"texts could be cut inside the token {token.content!r}")
        self.memory = pieces.Memory(pieces.Lists, self._learn)

    def _learn(self, ids: pieces.Lists, new: list[str]) -> None:
        ids.extend(*pieces.flat([e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]))

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by end_id, and their ends."""
        names, codes, first, _ = pieces.split(*bytetext.utf8(column))
        numbers = self.memory.numbers(names)
        ids, at = self.memory.store.take(numbers[codes])
        ends = at[first[1:]]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(first))


_encoders: dict[str, Encoder] = {}


class SequenceWriter:
    """Appends documents to an Arrow file as equal-length sequences."""

    def __init__(self, sink, id_type: pa.DataType, length: int = LENGTH, rows: int = ROWS):
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", _ENDS)])
        self.out = pa.ipc.new_file(sink, self.schema)
        self.length, self.rows, self.type = length, rows, id_type
        self.parts: list[np.ndarray] = []
        self.held = self.n_ids = self.written = 0
        self.ends: list[tuple[int | None, int]] = []

    def add(self, doc_ids: list, ids: np.ndarray, ends: np.ndarray) -> None:
        """Documents by id, their ids joined, and the end of each in them."""
        self.ends += zip(doc_ids, (ends + self.n_ids).tolist())
        self.parts.append(ids.astype(self.type.to_pandas_dtype()))
        self.held += len(ids)
        self.n_ids += len(ids)
        size = self.length * self.rows
        if self.held >= size:
            ids = np.concatenate(self.parts)
            full = len(ids) // size * size
            for at in range(0, full, size):
                self._write(ids[at:at + size])
            self.parts, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        """The next sequences, and the documents that end in them."""
        n = -(-len(ids) // self.length)
        mask = np.arange(n * self.length) < len(ids)
        here = next((i for i, (_, end) in enumerate(self.ends) if end > self.written + len(ids)), len(self.ends))
        done, self.ends = self.ends[:here], self.ends[here:]
        last = np.array([end for _, end in done], np.int64) - self.written - 1  # position of each document's last id
        documents = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(last, np.arange(n + 1) * self.length), pa.int32()),
            pa.StructArray.from_arrays([pa.array([d for d, _ in done], pa.int64()), pa.array(last % self.length + 1, pa.int32())], fields=list(_ENDS.value_type)))
        padded = np.zeros(n * self.length, ids.dtype)
        padded[:len(ids)] = ids
        self.out.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length), pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length), documents], schema=self.schema))
        self.written += len(ids)

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.parts))
        self.out.close()


class Sequences:
    """The sequences of a file by number; nothing is read before it is asked for,
    and ids of a mapped file are views of it."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size
        batches = self.file.num_record_batches
        self.rows = self.file.get_batch(0).num_rows if batches else 0
        self.n = (batches - 1) * self.rows + self.file.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence i, and which of them are not padding."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        row = self.file.get_batch(i // self.rows).slice(i % self.rows, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Batch by batch: the documents that end in it, the end of each, and the
        ids.  What follows the last end belongs to the next batch's first document."""
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            ends = batch["documents"]
            row = np.repeat(np.arange(len(batch)), np.diff(ends.offsets.to_numpy()))
            values = ends.flatten()
            n = int(batch["mask"].flatten().true_count)
            yield values.field("doc_id").to_pylist(), values.field("end").to_numpy() + row * self.length, batch["ids"].flatten().to_numpy()[:n]


def _write(folder: str, content: bytes, end_id: int, length: int):
    version = hashlib.sha256(content).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _encoders:
            _encoders[version] = Encoder(content)
        encoder = _encoders[version]
        id_type = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        store, base = fs.FileSystem.from_uri(folder)
        name, out, n = f"{uuid.uuid4().hex}.arrow", None, 0
        for batch in bytetext.blocks(batches):
            if out is None:
                sink = store.open_output_stream(f"{base}/{name}")
                out = SequenceWriter(sink, id_type, length)
            out.add(batch["doc_id"].to_pylist(), *encoder.encode(batch["text"], end_id))
            n += len(batch)
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n_ids": [out.n_ids], "n_documents": [n]})
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, length: int = LENGTH) -> DataFrame:
    """Encode the text of docs and write the ids, in ascending order of doc_id;
    the files written.

    Each document is closed by end_id; a null or empty text has only that.  Null
    ids come first, and rows with the same id follow each other in order of their
    text.  folder is a URI or path that every executor reaches, by default a new
    one under the shared folder.  Only files in the returned table belong to the
    result: a task that was run again leaves its first file unlisted.  `part`
    gives the order of the files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    folder = (folder or run_folder(spark, "token-ids")).rstrip("/")
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(partitions(spark, size, TEXT_BYTES), "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(_write(folder, content, end_id, length), FILES_SCHEMA), "token-files")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            open_crc = open_ids = 0  # of the document that has not ended yet
            for doc_ids, ends, ids in Sequences(uri).documents():
                data, at, crcs, sizes = memoryview(ids.astype("<u4")).cast("B"), 0, [], []
                for end in ends.tolist():
                    crcs.append(zlib.crc32(data[at * 4:end * 4], open_crc))
                    sizes.append(open_ids + end - at)
                    at, open_crc, open_ids = end, 0, 0
                open_crc, open_ids = zlib.crc32(data[at * 4:], open_crc), open_ids + len(ids) - at
                n = np.array(sizes, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + np.cumsum(n) - n), "n_tokens": pa.array(n), "ids_crc32": pa.array(crcs, pa.int64())})
                start += int(n.sum())


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the listed files: the ids of all documents before it
    (start), its own, and the CRC-32 of these as little-endian 32-bit integers."""
    ship_package(files.sparkSession)
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each file
    placed = files.select("path", "part", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.repartitionByRange(max(1, files.count()), "part").mapInArrow(_read, DOCUMENTS_SCHEMA)
