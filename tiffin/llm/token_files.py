"""Token ids as Arrow files of equal-length sequences.

A corpus is written in ascending document order. Each file holds record
batches of two fixed-size-list columns: ``tokens``, one sequence per row, and
``mask``, true where a token is real and false in the padding of a file's last
sequence. Sequence k of a file is row k % BATCH of batch k // BATCH, so a
trainer can memory-map the file and slice any sequence without copying. Beside
it, an index file lists the documents with their place in the file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.columns import plain, stored
from tiffin.llm.encoding import TokenizerFile

SEQUENCE = 2048
BATCH = 128  # sequences per record batch
MANIFEST = "part int, path string, n_documents long, n_tokens long"


def _schema(sequence: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])


def _batch(tokens: np.ndarray, real: int, schema: pa.Schema) -> pa.RecordBatch:
    size = schema.field("tokens").type.list_size
    mask = pa.array(np.arange(len(tokens)) < real)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(tokens), size), pa.FixedSizeListArray.from_arrays(mask, size)], schema=schema
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: TokenizerFile, doc_id: str = "doc_id", text: str = "text",
    sequence: int = SEQUENCE, end_id: int = 0, dtype: str = "uint16",
) -> DataFrame:
    """Write a corpus and return its manifest: one row per file.

    ``folder`` is a URI or path every executor can reach. Each document's ids
    are followed by ``end_id``; null texts are empty, repeated identifiers are
    ordered by text and null ones come first. ``dtype`` must hold the largest
    id. A task that runs again writes files of another name, and the manifest
    lists those of the one that succeeded. An empty table writes nothing.
    """
    kind, schema = np.dtype(dtype), _schema(sequence, np.dtype(dtype))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = tokenizer.encoder(), int(end_id).to_bytes(4, "little")
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{path}/tokens-{part:06d}-{uuid.uuid4().hex}"
        full, waiting, total, index = BATCH * sequence, [], 0, []
        held = 0
        out = None
        try:
            for batch in batches:
                if out is None:
                    sink = store.open_output_stream(f"{name}.arrow")
                    out = pa.ipc.new_file(sink, schema)
                for key, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1).to_pylist()), strict=True):
                    tokens = np.frombuffer(ids + end, "<u4").astype(kind)
                    index.append((key, total, len(tokens)))
                    total += len(tokens)
                    held += len(tokens)
                    waiting.append(tokens)
                    if held >= full:
                        flat = np.concatenate(waiting)
                        for at in range(0, held - held % full, full):
                            out.write_batch(_batch(flat[at : at + full], full, schema))
                        waiting = [flat[held - held % full :]]
                        held %= full
            if out is None:
                return
            if held:
                flat = np.concatenate(waiting)
                out.write_batch(_batch(np.pad(flat, (0, -held % sequence)), held, schema))
        finally:
            if out is not None:
                out.close()
                sink.close()
        columns = [pa.array(c, pa.int64()) for c in zip(*index, strict=True)]
        table = pa.table(columns, ["doc_id", "start", "n_tokens"])
        with store.open_output_stream(f"{name}.index.arrow") as sink, pa.ipc.new_file(sink, table.schema) as out:
            out.write_table(table, max_chunksize=10_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([name]), pa.array([len(index)], pa.int64()), pa.array([total], pa.int64())],
            ["part", "path", "n_documents", "n_tokens"],
        )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain(text).alias("text"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, MANIFEST)
                  .withColumn("scheme", F.lit(folder)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole corpus.
    """
    # One row per file: the running total orders files, not documents.
    before = F.sum("n_tokens").over(Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("base", F.coalesce(before, F.lit(0))).select("path", "base", "scheme")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base, folder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store = fs.FileSystem.from_uri(folder)[0] if ":" in folder.split("/")[0] else fs.LocalFileSystem()
                with store.open_input_file(f"{path}.index.arrow") as f:
                    index = pa.ipc.open_file(f).read_all()
                with store.open_input_file(f"{path}.arrow") as f:
                    checks = list(_checksums(pa.ipc.open_file(f), index.column("n_tokens").to_pylist()))
                start = pa.array(index.column("start").to_numpy() + base)
                for at in range(0, len(checks), 10_000):
                    part = slice(at, at + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [index.column("doc_id").combine_chunks()[part], start[part],
                         index.column("n_tokens").combine_chunks()[part], pa.array(checks[part], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    count = max(1, files.count())
    return files.repartition(count, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksums(file: pa.ipc.RecordBatchFileReader, lengths: list[int]) -> Iterator[int]:
    """crc32 of each document's ids as little-endian unsigned 32-bit integers, batch by batch."""
    tokens, k = np.empty(0, "<u4"), 0
    for n in lengths:
        crc = 0
        while n:
            if not len(tokens):
                tokens = file.get_batch(k).column(0).values.to_numpy().astype("<u4")
                k += 1
            crc = zlib.crc32(tokens[:n].tobytes(), crc)
            n, tokens = n - min(n, len(tokens)), tokens[n:]
        yield crc

