"""Files of token ids that give back single documents without reading the rest.

A file is a sequence of independent zstandard frames, one for each document, in
ascending doc_id order. Two skippable frames follow: the doc_ids, and the seek
table of the public "seekable format", with the sizes and the checksum of every
frame. Any zstandard tool can also decompress a file as one stream.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandseries.llm.tables import saved, shuffle_width
from demandseries.llm.tokens import encoded
from demandseries.session import new_work_dir

# Values of the zstandard seekable format: frame magics and the table's layout.
SKIPPABLE_IDS = 0x184D2A5D
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TABLE_ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("crc32", "<u4")])
FOOTER = struct.Struct("<IBI")
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id

_MANIFEST = "part int, file string, n_docs long, n_tokens long"


class TokenFileWriter:
    """Writes one file; ``close`` adds the tables."""

    def __init__(self, out: pa.NativeFile) -> None:
        self.out, self.ids, self.entries = out, [], []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        frame = self.packer.compress(token_ids)
        self.out.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(token_ids), zlib.crc32(token_ids)))

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        table = np.array(self.entries, TABLE_ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table) + FOOTER.size) + table
                       + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC))
        self.out.close()


class TokenFileReader:
    """Reads documents of one file, decompressing their frames only."""

    def __init__(self, path: str) -> None:
        fs, inner = FileSystem.from_uri(path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table_at = size - FOOTER.size - count * TABLE_ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(count * TABLE_ENTRY.itemsize, table_at), TABLE_ENTRY)
        self.doc_ids = np.frombuffer(self.file.read_at(count * 8, table_at - 8 - count * 8), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def document(self, place: int) -> bytes:
        """Token ids of the file's document number ``place``, checked against its checksum."""
        entry = self.entries[place]
        ids = self.unpacker.decompress(self.file.read_at(int(entry["packed"]), int(self.starts[place])),
                                       max_output_size=int(entry["unpacked"]))
        if zlib.crc32(ids) != entry["crc32"]:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return ids

    def find(self, doc_id: int) -> list[bytes]:
        """Token ids of every document with this id."""
        low, high = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.document(place) for place in range(low, high)]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids below ``folder``.

    Files follow one another in doc_id order; rows without a doc_id come first
    and a null text counts as empty. Returns the manifest: one row per file that
    belongs to the result, with ``start``, the number of ids in the files before
    it. A task that runs twice writes two files, of which the manifest has one.
    ``folder`` is a path or URI that pyarrow can open on every executor.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part, tokens = None, 0, 0
        fs, inner = FileSystem.from_uri(folder)

        def rows() -> Iterator[tuple[int | None, str | None]]:
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch["part"][0].as_py()
                yield from zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)

        name = f"tokens-{uuid4().hex}.zst"
        for doc_id, ids in encoded(rows(), tokenizer_file):
            if writer is None:
                fs.create_dir(inner, recursive=True)
                writer = TokenFileWriter(fs.open_output_stream(f"{inner}/{name}", compression=None))
            writer.add(doc_id, ids + end)
            tokens += len(ids) // 4 + 1
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]),
                                   pa.array([len(writer.ids)], pa.int64()), pa.array([tokens], pa.int64())],
                                  ["part", "file", "n_docs", "n_tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(shuffle_width(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    manifest = saved(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read all documents of a manifest: ``doc_id``, ``start`` (ids before it) and ``ids`` (binary)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                reader = TokenFileReader(path)
                for at in range(0, len(reader.doc_ids), 500):
                    places = range(at, min(at + 500, len(reader.doc_ids)))
                    ids = [reader.document(place) for place in places]
                    starts = start + np.cumsum([0] + [len(x) // 4 for x in ids])
                    start = int(starts[-1])
                    doc_ids = [None if x == NO_ID else int(x) for x in reader.doc_ids[at:at + 500]]
                    yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts[:-1], pa.int64()),
                                           pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    files = manifest.select("file", "start").repartition(shuffle_width(manifest.sparkSession), "file")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the corpus to token files in a new shared folder and describe what they hold.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back.
    """
    folder = new_work_dir(docs.sparkSession, "tokens")
    return (read_token_files(write_token_files(docs, folder, tokenizer_file, end_id))
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))
