"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints that differ in few bits have a value between them that each
reaches by flipping half of those bits. So every fingerprint is sent to all
values within half the allowed distance, and those that meet at one value are
compared. For an odd distance one bit is left over; the fingerprint's blocks
take turns at being left out, and the block that holds the odd bit absorbs it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tiffin.llm.columns import numbered, plain, row_number, stored, unused_name
from tiffin.llm.components import connected_components

SEED = 42
AT_ONCE = 1 << 14


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set.

    Words are split at ASCII white space and A-Z is lower-cased. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    set_bits, n = np.zeros(64, np.int64), len(starts)
    for at in range(0, n, AT_ONCE):
        spans = zip(starts[at : at + AT_ONCE].tolist(), ends[at : at + AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int((1 << np.arange(64, dtype=np.uint64))[2 * set_bits > n].sum(dtype=np.uint64))


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "row_id", "fp"])

    return run


def _masks(distance: int, blocks: int) -> list[tuple[int, int]]:
    """``(bits kept, bits flipped)`` of every value a fingerprint is sent to."""
    half, all_bits = distance // 2, (1 << 64) - 1
    kept = [all_bits]
    if distance % 2:
        edges = [64 * k // blocks for k in range(blocks + 1)]
        kept = [all_bits ^ ((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [
        (keep, sum(1 << bit for bit in flips))
        for keep in kept
        for size in range(half + 1)
        for flips in combinations([bit for bit in range(64) if keep >> bit & 1], size)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _link(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A tree of links over each connected part of some fingerprints, never all pairs."""
    links, rest = [], fps
    while len(rest) > 1:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for f in front:
                near |= np.bitwise_count(rest ^ f) <= distance
            front, rest = rest[near], rest[~near]
            links += [(int(f), int(root)) for f in front]
    return links


def _compare(distance: int):
    """Link fingerprints that met at one value; rows come sorted by value."""

    def links(keys: np.ndarray, fps: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= distance]
        found = [np.stack([fps[two], fps[two + 1]], axis=1)]
        more = [x for a, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True) for x in _link(fps[a : a + n], distance)]
        found.append(np.array(more, np.uint64).reshape(-1, 2))
        return np.unique(np.concatenate(found), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last value may go on in the next batch
            if done:
                yield out(links(keys[:done], fps[:done]))
                keys, fps = keys[done:], fps[done:]
        if len(keys):
            yield out(links(keys, fps))

    def out(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, blocks: int = 4,
    row: str | None = None,
) -> DataFrame:
    """One row per input row: its fingerprint and the group it belongs to.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; groups are everything reachable over links. Returns ``doc_id,
    fingerprint`` (16 hex digits), ``component_id`` (the group's smallest
    identifier), ``kept`` (true for one row of each group, the first one with
    that identifier) and ``row_id``, the row's number: column ``row``, or one
    given in this run. Null texts are empty; texts without words share fingerprint 0. Null identifiers come
    last. An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_number(row).alias("row_id"), plain(text).cast("binary"))
        .mapInArrow(_fingerprints(shingle), "doc_id long, row_id long, fp long")
    )
    first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id")
    distinct = stored(prints.groupBy("fp").agg(F.min(first).alias("first")))

    masks = F.array(*[F.struct(F.lit(_signed(k)).alias("keep"), F.lit(_signed(f)).alias("flip")) for k, f in _masks(distance, blocks)])
    sent = distinct.select("fp", F.explode(masks).alias("m")).select(
        F.col("fp").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("key"), "fp"
    )
    links = sent.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(distance), "a long, b long")

    roots = connected_components(links)
    nodes = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("first"))
    of_print = nodes.select("fp", "root").join(groups, "root").select("fp", "first")
    return prints.join(of_print, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
        "row_id",
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The input with one row of each near-duplicate group, columns unchanged.

    Texts without words, null ones included, share a fingerprint and so a group.
    """
    row = unused_name(docs, "_row")
    rows = numbered(docs, row)
    stay = near_duplicates(rows, doc_id, text, shingle, distance, row=row).where("kept").select(F.col("row_id").alias(row))
    return rows.join(stay, row, "left_semi").drop(row)
