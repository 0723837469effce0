"""Token ids as Arrow files of equal-length sequences and masks, for zero-copy random access.

Each partition of the documents, in ascending id order, becomes one file in Arrow's
random-access format.  Its batches have two fixed-size-list columns: ``ids``, and ``mask``,
which is false where the file's last sequence is filled up.  A memory-mapped reader finds
sequence ``i`` by its position alone.  A second file beside it lists the documents of the
first in order with their numbers of tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.arrow import slices
from churnkit.llm.shared import partitions, saved
from churnkit.llm.tokens import load_encoder

SEQUENCES_PER_BATCH = 256


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; a plain path or ``file:`` is a mounted folder."""
    scheme, colon, path = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path if colon else uri).lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _write(folder: str, tokenizer: str, length: int, end_id: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        store, root = _file_system(folder)
        # A repeated attempt of a task writes files of its own; only the names returned count.
        name = f"{root}/{uuid.uuid4().hex}"
        store.create_dir(root, recursive=True)
        ids_type = pa.list_(pa.uint16(), length) if encoder.max_id < 1 << 16 else pa.list_(pa.uint32(), length)
        schema = pa.schema([("ids", ids_type), ("mask", pa.list_(pa.bool_(), length))])
        rest, first, docs, tokens = np.zeros(0, np.uint32), None, 0, 0

        def sequences(values: np.ndarray, used: int) -> pa.RecordBatch:
            mask = np.arange(len(values)) < used
            return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(values, ids_type.value_type), length),
                                    pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=schema)

        with store.open_output_stream(f"{name}.arrow") as out, store.open_output_stream(f"{name}.docs.arrow") as index:
            ids_file, docs_file = pa.ipc.new_file(out, schema), None
            for part in slices(batches, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                lengths = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end_id)
                column = part.column("id")
                listed = pa.record_batch([column, pa.array(lengths)], names=["id", "n_tokens"])
                if docs_file is None:
                    docs_file, first = pa.ipc.new_file(index, listed.schema), (column[0].as_py(), part.column("tie")[0].as_py())
                docs_file.write_batch(listed)
                docs, tokens, rest = docs + len(lengths), tokens + len(ids), np.append(rest, ids)
                step = length * SEQUENCES_PER_BATCH
                while len(rest) >= step:
                    ids_file.write_batch(sequences(rest[:step], step))
                    rest = rest[step:]
            if len(rest):
                ids_file.write_batch(sequences(np.pad(rest, (0, -len(rest) % length)), len(rest)))
            ids_file.close()
            if docs_file is not None:
                docs_file.close()
        if docs:
            yield pa.record_batch([pa.array([name]), pa.array([first[0]], column.type), pa.array([first[1]], pa.int64()),
                                   pa.array([docs], pa.int64()), pa.array([tokens], pa.int64())],
                                  names=["file", "first_id", "first_tie", "n_docs", "n_tokens"])
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of all documents, each closed by ``end_id``, in ascending id order.

    Returns one row per file: ``file`` (its path without suffix), ``first_id``, ``n_docs``,
    ``n_tokens`` and ``start``, the number of tokens in all files before it.  ``folder`` must be
    reachable by every executor.  A null or empty text is its end id alone; null ids come first;
    documents that share an id follow each other; other columns are left out; an empty table
    gives no files.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.xxhash64(text_col).alias("tie"))
    id_type = source.schema["id"].dataType.simpleString()
    files = saved(source.repartitionByRange(partitions(spark), "id", "tie").sortWithinPartitions("id", "tie")
                  .mapInArrow(_write(folder, tokenizer, length, end_id),
                              f"file string, first_id {id_type}, first_tie long, n_docs long, n_tokens long"), "token-files")
    # One row per file: a window over all of them is small.
    before = Window.orderBy("first_id", "first_tie", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("first_tie")


class SequenceFile:
    """One token file, mapped into memory: ``file[i]`` gives the ids and the mask of its i-th sequence as views
    of the file, found by position alone, without reading or copying others.

    ``path`` is a ``file`` of :func:`write_token_files` on a mounted folder; a closed file can't be read.
    """

    def __init__(self, path: str):
        store, name = _file_system(path)
        if not isinstance(store, fs.LocalFileSystem):
            raise ValueError(f"{path} is not on a mounted folder and can't be mapped into memory")
        self.file = pa.ipc.open_file(pa.memory_map(f"{name}.arrow"))
        batches = self.file.num_record_batches
        self.length = (batches - 1) * SEQUENCES_PER_BATCH + self.file.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < self.length:
            raise IndexError(f"sequence {i} of {self.length}")
        # Every batch but the last is full.
        batch, row = self.file.get_batch(i // SEQUENCES_PER_BATCH), i % SEQUENCES_PER_BATCH
        size = batch.column("ids").type.list_size
        ids, mask = (batch.column(name).values.slice(row * size, size) for name in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, name = _file_system(row["file"])
            with store.open_input_file(f"{name}.arrow") as source, store.open_input_file(f"{name}.docs.arrow") as index:
                ids_file, docs_file = pa.ipc.open_file(source), pa.ipc.open_file(index)
                rest, taken, at = np.zeros(0, "<u4"), 0, row["start"]
                for i in range(docs_file.num_record_batches):
                    listed = docs_file.get_batch(i)
                    lengths = listed.column("n_tokens").to_numpy()
                    sums = []
                    for n in lengths.tolist():
                        found = [rest[:n]]
                        rest, missing = rest[n:], n - len(rest[:n])
                        while missing:
                            got = ids_file.get_batch(taken)
                            taken += 1
                            values = got.column("ids").values.to_numpy()[got.column("mask").values.to_numpy(zero_copy_only=False)]
                            values = values.astype("<u4")
                            found.append(values[:missing])
                            rest, missing = values[missing:], missing - len(values[:missing])
                        crc = 0
                        for piece in found:
                            crc = zlib.crc32(np.ascontiguousarray(piece), crc)
                        sums.append(crc)
                    starts = at + np.cumsum(lengths) - lengths
                    at += int(lengths.sum())
                    yield pa.record_batch([listed.column("id"), pa.array(starts), pa.array(lengths),
                                           pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read files listed by :func:`write_token_files`: one row per document with ``start`` (tokens of
    all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as
    little-endian unsigned 32-bit integers."""
    id_type = files.schema["first_id"].dataType.simpleString()
    spread = files.select("file", "start").repartition(partitions(files.sparkSession), "file")
    return (spread.mapInArrow(_read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("id", id_col))
