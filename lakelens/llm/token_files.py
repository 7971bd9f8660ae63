"""Token ids in Arrow files of equal-length sequences.

Documents are laid end to end in the order of their ids and cut into sequences
of one length. A file holds them as fixed-size lists, beside a mask of one bit for
each place (set: token, not set: padding), so that a reader maps the file into
memory and takes any sequence without copying it. Each sequence also names the documents that end in it and
where, from which every document can be found again.

Each task writes one file. The files that count are listed in a table that
Spark commits at the end; what a failed or repeated task leaves is never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens in a sequence, and sequences in a record batch of a file.
LENGTH = 2048
BATCH = 256
#: Characters of text that a worker encodes at once, and characters of those parts whose ids it remembers, twice.
STEP = 500_000
CACHED = 6_000_000


class Encoder:
    """Encodes texts as a tokenizer does, each distinct part of them once.

    A byte-level tokenizer never joins a character with white space after it.
    Texts are cut at the spaces there, unless the tokenizer's definition has
    more to it; then they are encoded whole.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        before = spec.get("pre_tokenizer") or {}
        plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in spec["added_tokens"])
        self.cuts = plain and added and not spec.get("normalizer")
        self.after_space = re.compile(r" (?<=\s )").search
        self.spaces = re.compile(r"(?<=\S) ").split
        self.marks = dict(zip(",.", self._ids([",", "."]), strict=True))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 1000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + 1000], add_special_tokens=False)]
            data, end = np.array(list(chain.from_iterable(found)), self.dtype).tobytes(), 0
            for ids in found:
                start, end = end, end + len(ids) * self.dtype.itemsize
                yield data[start:end]

    def _cut(self, text: str) -> list[str]:
        """The text split at the spaces that begin a token; at least one part."""
        if not self.cuts:
            return [text]
        return self.spaces(text) if text.startswith(" ") or self.after_space(text) else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: none), as unsigned little-endian numbers of type ``dtype``."""
        cut = [self._cut(text or "") for text in texts]
        first = self._ids([parts.pop(0) for parts in cut])
        # the other parts are remembered without the space that begins them
        new = set().union(*cut).difference(self.known)
        # nor does it join a letter with a comma or full stop after it
        marked = [p for p in new if p[-1:] in self.marks and p[-2:-1].isalpha() and p not in self.older]
        words = new.difference(marked).union(p[:-1] for p in marked).difference(self.known)
        self.known.update((part, self.older[part]) for part in words if part in self.older)
        unseen = [part for part in words if part not in self.known]
        self.known.update(zip(unseen, self._ids([" " + part for part in unseen]), strict=True))
        self.known.update((p, self.known[p[:-1]] + self.marks[p[-1]]) for p in marked)
        ids = [start + b"".join(map(self.known.__getitem__, parts)) for start, parts in zip(first, cut, strict=True)]
        self.size += sum(map(len, new))
        if self.size > CACHED:  # parts that are used again before the next time are kept
            self.known, self.older, self.size = {}, self.known, 0
        return ids


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's definition, made once per worker, in one thread: Spark's tasks use all cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URL, and the path in it."""
    local = re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(local) if "://" in local else (fs.LocalFileSystem(), local)


class _Packer:
    """Cuts documents into sequences and writes full record batches to a file."""

    def __init__(self, target: pa.NativeFile, id_type: pa.DataType, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(dtype), length),
            "mask": pa.list_(pa.bool_(), length),
            "documents": pa.list_(pa.struct({"id": id_type, "end": pa.int32()})),
        })
        self.writer = pa.ipc.new_file(target, self.schema)
        self.waiting, self.size, self.ends = [], 0, []
        self.tokens = self.sequences = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        self.tokens += len(ids)
        self.ends.append((doc_id, self.size))
        if self.size >= self.length * BATCH:
            self._write(self.size // (self.length * BATCH) * BATCH)

    def close(self) -> None:
        """Write what is left, padded to a whole sequence."""
        if self.size:
            self._write(-(-self.size // self.length))
        self.writer.close()

    def _write(self, rows: int) -> None:
        flat, full = np.concatenate(self.waiting), rows * self.length
        rest = flat[full:]
        ids = np.zeros(full, self.dtype)
        ids[: min(full, len(flat))] = flat[:full]
        mask = np.arange(full) < len(flat)
        done = [(doc_id, end) for doc_id, end in self.ends if end <= full]
        of_row = np.array([(end - 1) // self.length for _, end in done], np.int64)
        offsets = np.searchsorted(of_row, np.arange(rows + 1)).astype(np.int32)
        ends = [{"id": doc_id, "end": (end - 1) % self.length + 1} for doc_id, end in done]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(ends, self.schema.field("documents").type.value_type)),
        ]
        for at in range(0, rows, BATCH):
            self.writer.write_batch(pa.record_batch([c.slice(at, BATCH) for c in columns], schema=self.schema))
        self.waiting, self.size, self.sequences = [rest], len(rest), self.sequences + rows
        self.ends = [(doc_id, end - full) for doc_id, end in self.ends[len(done) :]]


def _runs(ids: list, texts: list[str | None]) -> Iterator[tuple[list, list]]:
    """The documents of a batch in runs of about ``STEP`` characters."""
    start = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= STEP or i == len(texts):
            yield ids[start:i], texts[start:i]
            start, size = i, 0


def write_files(
    documents: DataFrame, folder: str, definition: str, end_id: int, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts, in ascending order of their ids, into files under the new ``folder``; returns their list.

    ``end_id`` follows each document; null and empty texts consist of it alone.
    Rows without an id come first. Rows with equal ids are all written, in an
    order that their texts decide. An empty table gives files without sequences.
    The list has a row for each file: part, path, sequences and tokens.
    """
    data = f"{folder}/sequences"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tool = TaskContext.get().partitionId(), encoder(definition)
        files, place = file_system(data)
        files.create_dir(place, recursive=True)
        name, end, packer = f"part-{part:06d}-{uuid.uuid4().hex}.arrow", np.array([end_id], tool.dtype).tobytes(), None
        with files.open_output_stream(f"{place}/{name}") as target:
            for batch in batches:
                packer = packer or _Packer(target, batch.schema.field(0).type, tool.dtype, length)
                for ids, texts in _runs(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    for doc_id, found in zip(ids, tool.encode(texts), strict=True):
                        packer.add(doc_id, np.frombuffer(found + end, tool.dtype))
            packer = packer or _Packer(target, pa.int64(), tool.dtype, length)
            packer.close()
        row = {"part": [part], "path": [f"{data}/{name}"], "sequences": [packer.sequences], "tokens": [packer.tokens]}
        yield pa.RecordBatch.from_pydict(row)

    tie = F.xxhash64("text")
    ordered = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(F.col("id").asc_nulls_first(), tie).sortWithinPartitions(F.col("id").asc_nulls_first(), tie)
    )
    ordered.mapInArrow(write, "part long, path string, sequences long, tokens long").write.parquet(f"{folder}/files")
    return documents.sparkSession.read.parquet(f"{folder}/files")


def open_sequences(path: str) -> tuple[pa.ipc.RecordBatchFileReader, int]:
    """A local file mapped into memory, and its number of sequences."""
    reader = pa.ipc.open_file(pa.memory_map(path))
    batches = reader.num_record_batches
    return reader, (batches - 1) * BATCH + reader.get_batch(batches - 1).num_rows if batches else 0


def sequence(reader: pa.ipc.RecordBatchFileReader, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """The ids and the mask of one sequence, as views of the mapped file."""
    batch, row = reader.get_batch(index // BATCH), index % BATCH
    return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values


def _documents(reader: pa.ipc.RecordBatchFileReader, start: int) -> Iterator[tuple]:
    """(id, start, tokens, checksum) of each document in a file whose first token is number ``start``."""
    tokens = checksum = 0
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        ids = batch.column("ids").flatten().to_numpy().astype("<u4")
        length, at = batch.schema.field("ids").type.list_size, 0
        ends = batch.column("documents")
        rows = np.repeat(np.arange(len(ends)), ends.value_lengths().to_numpy())
        found = ends.flatten()
        for doc_id, end in zip(found.field("id").to_pylist(), (rows * length + found.field("end").to_numpy()).tolist(), strict=True):
            size, checksum = tokens + end - at, zlib.crc32(ids[at:end], checksum)
            yield doc_id, start, size, checksum
            start, at, tokens, checksum = start + size, end, 0, 0
        # what is left belongs to a document that ends in a later batch, or is padding
        tokens, checksum = tokens + len(ids) - at, zlib.crc32(ids[at:], checksum)


def read_documents(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, read back from the listed files.

    ``start`` counts the tokens of all documents before it; the checksum is that
    of the ids as little-endian 32-bit numbers. The driver adds up one number a file.
    """
    listed = files.orderBy("part").collect()
    starts = accumulate((f["tokens"] for f in listed), initial=0)
    rows = [(f["path"], start) for f, start in zip(listed, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
            system, place = file_system(path)
            with system.open_input_file(place) as source:
                reader = pa.ipc.open_file(source)
                types = [reader.schema.field("documents").type.value_type.field("id").type, *[pa.int64()] * 3]
                found = _documents(reader, start)
                while rows := list(islice(found, 10_000)):
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    schema = f"id {id_type}, start long, n_tokens long, ids_crc32 long"
    return spark.createDataFrame(rows, "path string, start long").repartition(max(len(rows), 1)).mapInArrow(read, schema)
