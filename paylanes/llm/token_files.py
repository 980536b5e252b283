"""Token files: the ids of tokenised documents in independent zstandard frames.

A file holds frames, each the ids (little-endian unsigned 32-bit) of whole documents, then a
seek table and a footer, both in a frame that zstandard readers skip. The table gives each
frame's length and checksum and each document's id, length and frame, so a reader fetches and
decompresses only the frames it needs. Files hold documents in ascending order of id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylanes.llm.piece_encoder import encoder
from paylanes.llm.tables import stored

FRAME_TOKENS = 1 << 18
SKIPPABLE = 0x184D2A5E
FOOTER = struct.Struct("<QQ8s")  # frames, documents, mark
MARK = b"tokens01"
FRAME = np.dtype([("size", "<u8"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("id", "<i8"), ("n_tokens", "<u4"), ("frame", "<u4")])
NO_ID = -(2**63)

MANIFEST = "file string, part int, documents long, tokens long"


def write_file(out, documents: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Write runs of documents (ids, all token ids, offsets) to an open file; give their count and tokens."""
    frames, table, held, size = [], [], [], 0
    packer = zstandard.ZstdCompressor(level=3)

    def close() -> None:
        raw = np.concatenate(held).astype("<u4").tobytes()
        packed = packer.compress(raw)
        out.write(packed)
        frames.append((len(packed), zlib.crc32(packed)))
        held.clear()

    for ids, tokens, offsets in documents:
        for i, a, b in zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            if held and size + b - a > FRAME_TOKENS:
                close()
                size = 0
            held.append(tokens[a:b])
            size += b - a
            table.append((i, b - a, len(frames)))
    if held:
        close()
    table = np.array(table, DOCUMENT)
    seek = np.array(frames, FRAME).tobytes() + table.tobytes()
    seek += struct.pack("<I", zlib.crc32(seek)) + FOOTER.pack(len(frames), len(table), MARK)
    out.write(struct.pack("<II", SKIPPABLE, len(seek)) + seek)
    return len(table), int(table["n_tokens"].sum())


def read_file(file, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Give (id, tokens before it in the file, token ids) of all documents, or of those with ``wanted`` ids.

    Only frames that hold one of them are read. A checksum that doesn't fit raises ValueError.
    """
    length = file.size()
    file.seek(length - FOOTER.size)
    n_frames, n_documents, mark = FOOTER.unpack(file.read(FOOTER.size))
    if mark != MARK:
        raise ValueError("not a token file, or cut short")
    size = n_frames * FRAME.itemsize + n_documents * DOCUMENT.itemsize
    file.seek(length - FOOTER.size - 4 - size)
    seek, (checksum,) = file.read(size), struct.unpack("<I", file.read(4))
    if zlib.crc32(seek) != checksum:
        raise ValueError("the seek table's checksum doesn't fit")
    frames = np.frombuffer(seek, FRAME, n_frames)
    table = np.frombuffer(seek, DOCUMENT, n_documents, n_frames * FRAME.itemsize)
    at = np.concatenate([[0], np.cumsum(frames["size"].astype(np.int64))])
    before = np.concatenate([[0], np.cumsum(table["n_tokens"].astype(np.int64))])
    first = np.searchsorted(table["frame"], np.arange(n_frames + 1))
    for k in range(n_frames):
        rows = range(first[k], first[k + 1])
        if wanted is not None and not wanted.intersection(table["id"][first[k] : first[k + 1]].tolist()):
            continue
        file.seek(int(at[k]))
        packed = file.read(int(frames["size"][k]))
        if zlib.crc32(packed) != frames["checksum"][k]:
            raise ValueError(f"the checksum of frame {k} doesn't fit")
        tokens = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<u4")
        for i in rows:
            if wanted is None or int(table["id"][i]) in wanted:
                start = before[i] - before[first[k]]
                yield int(table["id"][i]), int(before[i]), tokens[start : start + table["n_tokens"][i]]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise every whole text of ``docs``, add ``end_id`` to each, and write token files to ``folder``.

    Files follow each other in ascending order of id, null first; rows with the same id keep
    together, ordered by text. A null text is empty. Every task attempt writes a file of its own, so a lost executor or a
    repeated task leaves no half-written file in use: the returned manifest (file, part, documents,
    tokens) lists the files that count.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokens = TaskContext.get(), encoder(tokenizer)
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.tokens"

        def documents():
            batch = first
            while batch is not None:
                ids = batch.column("id").fill_null(NO_ID).to_numpy()
                for a, b, found, bounds in tokens.encode(batch.column("text")):
                    ended = np.insert(found, bounds[1:], end_id)
                    yield ids[a:b], ended, bounds + np.arange(len(bounds))
                batch = next(batches, None)

        with store.open_output_stream(f"{root}/{name}") as out:
            n_documents, n_tokens = write_file(out, documents())
        yield pa.RecordBatch.from_pylist([{"file": name, "part": task.partitionId(), "documents": n_documents, "tokens": n_tokens}],
                                         pa.schema([("file", pa.string()), ("part", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return stored(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, MANIFEST), "manifest")


def read_tokens(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Read token files back: (id, start, tokens) with the ids before each document and its own, as bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as file:
                    held, size = [], 0
                    for i, start, tokens in read_file(file):
                        held.append((None if i == NO_ID else i, row["before"] + start, tokens.tobytes()))
                        size += len(tokens)
                        if size > FRAME_TOKENS:
                            yield _documents(held)
                            held, size = [], 0
                    if held:
                        yield _documents(held)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return files.select("file", "before").repartition("file").mapInArrow(read, "id long, start long, tokens binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
                                      ["id", "start", "tokens"])
