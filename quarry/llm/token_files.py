"""Token files: fixed-width bit-packed ids with random access.

A file holds the ids of many documents one after another.  Every id takes the
same number of bits, the least that the vocabulary needs.  Ids lie in blocks
of ``BLOCK`` ids, each a whole number of bytes, so a reader unpacks a block
with a few NumPy operations and finds any position without reading what lies
before it.  Layout, all numbers little-endian::

    blocks | documents' ids | documents' starts | block offsets | footer

``write_token_files`` writes a corpus in document order, one file for each
range of documents, and returns a manifest; ``read_documents`` reads it back.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import WordEncoder, text_groups, vocabulary_size
from quarry.session import checkpoint_root, ship_code, shuffle_partitions, work_path

BLOCK = 4096
_FOOTER = struct.Struct("<4sHHqqq")  # mark, bits, unused, documents, ids, blocks
_MARK = b"TOKB"
MANIFEST = "file int, path string, documents long, tokens long"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits as a stream of ``bits`` bits each, lowest bit first."""
    raw = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed stream."""
    if bits % 8 == 0:
        whole = np.zeros((count, 4), dtype=np.uint8)
        whole[:, :bits // 8] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
        return whole.view("<u4").ravel()
    flat = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[:count * bits].reshape(count, bits)
    full = np.zeros((count, 32), dtype=np.uint8)
    full[:, :bits] = flat
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Appends documents to one token file."""

    def __init__(self, uri: str, bits: int):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.bits, self.waiting, self.held = bits, [], 0
        self.documents, self.starts, self.offsets = [], [0], [0]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 16 * BLOCK:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        data = pack_bits(ids[:count], self.bits)
        self.out.write(data)
        begin, step = self.offsets[-1], BLOCK * self.bits // 8
        self.offsets += [min(begin + k, begin + len(data)) for k in range(step, len(data) + step, step)]
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        for numbers in (self.documents, self.starts, self.offsets):
            self.out.write(np.array(numbers, dtype="<i8").tobytes())
        self.out.write(_FOOTER.pack(_MARK, self.bits, 0, len(self.documents), self.starts[-1], len(self.offsets) - 1))
        self.out.close()


class TokenFile:
    """Reads any range of ids or any document of a token file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.source = system.open_input_file(path)
        end = self.source.size() - _FOOTER.size
        mark, self.bits, _, documents, self.tokens, blocks = _FOOTER.unpack(self.source.read_at(_FOOTER.size, end))
        if mark != _MARK:
            raise ValueError(f"{uri} is not a token file")
        sizes = [documents, documents + 1, blocks + 1]
        index = np.frombuffer(self.source.read_at(8 * sum(sizes), end - 8 * sum(sizes)), dtype="<i8")
        self.documents, self.starts, self.offsets = np.split(index, np.cumsum(sizes)[:-1])

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids start to start + count; only the blocks that hold them are read."""
        count = max(0, min(count, self.tokens - start))
        if not count:
            return np.zeros(0, dtype="<u4")
        first, last = start // BLOCK, (start + count - 1) // BLOCK
        data = self.source.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        return unpack_bits(data, self.bits, start - first * BLOCK + count)[start - first * BLOCK:]

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document, its start, its ids) in file order, read in runs of documents."""
        lo, n = 0, len(self.documents)
        while lo < n:
            hi = max(lo + 1, int(np.searchsorted(self.starts, self.starts[lo] + 64 * BLOCK, side="right")) - 1)
            begin = int(self.starts[lo])
            ids = self.read(begin, int(self.starts[hi]) - begin)
            for k in range(lo, hi):
                yield int(self.documents[k]), int(self.starts[k]), ids[self.starts[k] - begin:self.starts[k + 1] - begin]
            lo = hi


def _write_range(batches, folder: str, tokenizer_file: str, bits: int, end_id: int):
    """One token file of a task's documents, which come in order."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId()
    # A repeated task writes a file of its own; the manifest names the one that counts.
    path = f"{folder}/{number:06d}-{uuid.uuid4().hex[:12]}.tok"
    writer, encode = None, WordEncoder(tokenizer_file).encode
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        writer = writer or TokenFileWriter(path, bits)
        for lo, hi in text_groups(batch.column(2).to_pylist()):
            for key, ids in zip(keys[lo:hi], encode(texts[lo:hi].to_pylist())):
                writer.add(key, np.frombuffer(ids + end, dtype="<u4"))
    if writer:
        writer.close()
        yield pa.RecordBatch.from_pydict({
            "file": pa.array([number], pa.int32()), "path": [path],
            "documents": pa.array([len(writer.documents)], pa.int64()), "tokens": pa.array([writer.starts[-1]], pa.int64())})


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write all ids in ascending ``id_col`` order.

    ``folder`` must be a place that all executors share and pyarrow can open;
    by default it is a new one in the shared work folder.  Returns the
    manifest: one row per file with its number, path, documents and ids, where
    file numbers follow document order.  A null text gives only the end id.
    Rows without an id are left out, since nothing could name them.  Rows that
    repeat an id are all written, ordered by text.  An empty table gives an
    empty manifest.
    """
    spark = docs.sparkSession
    ship_code(spark)
    folder = folder or work_path(spark, "token-files")
    bits = (max(vocabulary_size(tokenizer_file), end_id + 1) - 1).bit_length()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("size")).where("id is not null")
    ordered = rows.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(partial(_write_range, folder=folder, tokenizer_file=tokenizer_file, bits=bits,
                                         end_id=end_id), MANIFEST)
    path = f"{folder}/manifest"
    written.write.parquet(path)
    return spark.read.schema(MANIFEST).parquet(path)


def _read_files(batches):
    for batch in batches:
        for row in batch.to_pylist():
            out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            for doc, start, ids in TokenFile(row["path"]):
                for name, value in zip(out, (doc, row["start"] + start, len(ids), zlib.crc32(ids.tobytes()))):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})


def read_documents(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Per document of written token files: doc_id, start, n_tokens and the checksum of its ids.

    ``start`` counts the ids of all documents before it, over all files.  The
    driver handles one manifest row per file.
    """
    ship_code(spark)
    checkpoint_root(spark)
    rows, start = [], 0
    for row in manifest.orderBy("file").collect():
        rows.append((row["path"], start))
        start += row["tokens"]
    files = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
    return files.mapInArrow(_read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
