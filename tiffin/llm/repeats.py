"""Remove passages that occur more than once in a corpus, byte for byte.

A passage of ``length`` bytes is dealt to a task by its anchor, the smallest
hash among the short grams inside it. Equal passages have equal anchors, so
each anchor's surroundings can be searched on their own, and those whose anchor
is unique in the corpus are never sent anywhere. Equal surroundings are merged
first, so a text copied a million times is searched once.

Within a task, the surroundings of many anchors are sorted into a
Burrows-Wheeler transform. Starting from the whole of it, intervals of suffixes
are extended by one byte to the left, breadth first. An interval that ends where
none did before marks a common prefix of the length reached, so prefix lengths
come out in increasing order and the search stops at ``length``: suffixes with
no mark between them share at least that many bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import numbered, passing_tables, plain, stored_table
from tiffin.llm.filters import bit_filter, may_hold
from tiffin.llm.words import Text, blocks, mixed, powers

LENGTH = 100
GRAM = 32
SEARCHED = 1 << 18  # bytes of surroundings searched together
SCANNED = 1 << 17  # bytes of text hashed together, few enough for a processor cache
SEPARATOR = 0xFF  # never part of UTF-8
ANCHOR_SLOTS = 1 << 19


def _anchors(text: Text, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of passages that share an anchor: ``anchor, content`` (hashes), ``start, stop, document``."""
    n, none = len(text.data), np.empty(0, np.int64)
    sizes = np.diff(text.offsets)
    if not len(sizes) or sizes.max() < length:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((text.data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    grams = mixed((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    # Smallest hash in each passage, the first one of equals: its place is in the low half.
    width = length - gram + 1
    keys = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
    keys[: len(grams)] = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    rows = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    places = (np.minimum(behind[: n - length + 1], ahead[width - 1 : width + n - length]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.maximum(sizes - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), whole)
    passage = np.arange(len(doc)) + np.repeat(text.offsets[:-1] - np.cumsum(whole) + whole, whole)
    place = places[passage]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]))
    start, stop = passage[new], passage[np.append(new[1:], len(doc)) - 1] + length
    return grams[place[new]], mixed((sums[stop] - sums[start]) * down[start]), start, stop, doc[new]


def _key(content: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for one occurrence of some content; _key_column gives the same one."""
    return content ^ start.astype(np.uint64) ^ (row.astype(np.uint64) << np.uint64(12)) ^ (row.astype(np.uint64) >> np.uint64(26))


def _key_column() -> Column:
    row = F.col("row_id")
    return F.col("content").bitwiseXOR(F.col("start")).bitwiseXOR(F.shiftleft(row, 12)).bitwiseXOR(F.shiftrightunsigned(row, 26))


def _anchor_counts(length: int, gram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in blocks(batch.column(0), SCANNED):
                values, n = np.unique(_anchors(text, length, gram)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n, pa.int64())], ["anchor", "n"])

    return run


def _surroundings(bits: np.ndarray, length: int, gram: int) -> Callable:
    """Where the surroundings are of every anchor that the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in blocks(batch.column(2), SCANNED):
                found = _anchors(text, length, gram)
                anchor, content, start, stop, doc = (x[may_hold(bits, found[0])] for x in found)
                rows, begins = pa.array(doc + text.first), text.offsets[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(rows),
                     batch.column(1).take(rows), pa.array(start - begins), pa.array(stop - begins)],
                    ["anchor", "content", "rank", "row_id", "start", "stop"],
                )

    return run


def _contents(bits: np.ndarray, length: int, gram: int) -> Callable:
    """The bytes of those surroundings that the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).to_numpy()
            for text in blocks(batch.column(2), SCANNED):
                anchor, content, start, stop, doc = _anchors(text, length, gram)
                begins = text.offsets[doc]
                chosen = may_hold(bits, _key(content, ids[doc + text.first], start - begins))
                anchor, start, stop, doc, begins = (x[chosen] for x in (anchor, start, stop, doc, begins))
                raw, rows = text.data.tobytes(), pa.array(doc + text.first)
                spans = [raw[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(spans, pa.binary()), batch.column(0).take(rows),
                     batch.column(1).take(rows), pa.array(start - begins)],
                    ["anchor", "content", "rank", "row_id", "start"],
                )

    return run


def _rotations(data: np.ndarray, length: int) -> np.ndarray:
    """Places of ``data`` in the order of the (at least) ``length`` bytes from there on, read in a circle."""
    rank, known = np.zeros(len(data), np.uint64), 8
    for k in range(known):
        rank |= np.roll(data, -k).astype(np.uint64) << np.uint64(56 - 8 * k)
    rank = np.unique(rank, return_inverse=True)[1]
    while known < length:
        rank = np.unique(rank << 32 | np.roll(rank, -known), return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def common_passages(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` in suffix order, and where in it a new passage of ``length`` bytes begins."""
    n = len(data)
    order = _rotations(data, length)
    before = data[order - 1]  # the transform: the byte to the left of each suffix
    by_byte = np.argsort(before, kind="stable")
    goes_to = np.empty(n, np.int64)  # where the suffix that is one byte longer stands
    goes_to[by_byte] = np.arange(n)
    found = np.zeros(n + 1, bool)
    found[[0, n]] = True
    left, right = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = right - left
        member = np.arange(sizes.sum()) + np.repeat(left - np.cumsum(sizes) + sizes, sizes)
        left, right = np.repeat(left, sizes), np.repeat(right, sizes)
        to = goes_to[member]
        ahead, behind = by_byte[np.minimum(to + 1, n - 1)], by_byte[np.maximum(to - 1, 0)]
        ends = (to == n - 1) | (before[ahead] != before[member]) | (ahead >= right)
        begins = (to == 0) | (before[behind] != before[member]) | (behind < left)
        left, right = np.sort(to[begins]), np.sort(to[ends]) + 1
        new = ~found[right]
        left, right = left[new], right[new]
        if not len(right):
            break
        found[right] = True
    return order, found[:-1]


def _search(length: int) -> Callable:
    """Spans that other surroundings of the same anchor hold earlier; rows come sorted by anchor."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        column = lambda name: rows.column(name).to_numpy()
        anchors = column("anchor")
        alone = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        alone &= np.append(alone[1:], True)
        rows = rows.filter(pa.array(~alone))
        if not rows.num_rows:
            return None
        content = rows.column("content").to_pylist()
        data = np.frombuffer(bytes([SEPARATOR]).join([*content, b""]), np.uint8)
        size = np.fromiter(map(len, content), np.int64, len(content))
        first = np.cumsum(size + 1) - size - 1
        order, new = common_passages(data, length)
        of = np.repeat(np.arange(len(size)), size + 1)
        inside = np.arange(len(data)) - first[of]
        # Documents in the order of their identifiers, then places in them.
        row, start = column("row_id"), column("start")
        key = rows.select(["rank", "row_id"]).to_pandas()
        document = key.groupby(["rank", "row_id"], dropna=False).ngroup().to_numpy()
        place = document[of] << 40 | (start[of] + inside)
        whole = inside + length <= size[of]
        place_in_order = np.where(whole[order], place[order], np.iinfo(np.int64).max)
        begins = np.flatnonzero(new)
        earliest = np.repeat(np.minimum.reduceat(place_in_order, begins), np.diff(np.append(begins, len(order))))
        later = np.zeros(len(data), bool)
        later[order] = whole[order] & (place_in_order > earliest)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], later, [False]]).astype(np.int8)))
        a, b = edge[::2], edge[1::2] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(row[of[a]]), pa.array(start[of[a]] + inside[a]), pa.array(start[of[a]] + inside[b] + length)],
            ["row_id", "start", "stop"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                held.append(batch.slice(at, 500))
                if sum(b.column("content").nbytes for b in held) < SEARCHED:
                    continue
                rows = pa.Table.from_batches(held)
                anchors = rows.column("anchor").to_numpy()
                done = int(np.argmax(anchors == anchors[-1]))  # the last anchor may go on
                if done and (found := spans(rows.slice(0, done))):
                    yield found
                held = rows.slice(done).to_batches()
        if held and (found := spans(pa.Table.from_batches(held))):
            yield found

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column compressed, with its sizes before."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = batch.column(2)
        packed = pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pc.binary_length(texts).cast(pa.int32()), packed], ["doc_id", "row_id", "n", "packed"]
        )


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans and cut them out."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        kept, removed, runs = [], [], []
        for size, packed, spans in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            text, rest, at, cut, n = codec.decompress(packed, size, asbytes=True) if size else b"", [], 0, 0, 0
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                if span[0] > at or not n:
                    rest.append(text[at : span[0]])
                    cut, n, at = cut + span[1] - span[0], n + 1, span[1]
                elif span[1] > at:
                    cut, at = cut + span[1] - at, span[1]
            kept.append(b"".join([*rest, text[at:]]))
            removed.append(cut)
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"],
        )


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM,
) -> DataFrame:
    """Per row ``doc_id, kept`` (the bytes that stay), ``n_removed`` and ``n_spans`` (runs of removed bytes).

    A byte goes if it lies in a passage of ``length`` bytes that also begins
    earlier: in a document with a smaller identifier, or further up in the same
    one. Passages are judged on the input and never cross documents. Null texts
    are empty; null identifiers count as the smallest, and rows that repeat an
    identifier are taken in input order. Shorter texts stay as they are, and an
    empty table gives an empty result.
    """
    docs = numbered(docs.select(doc_id, text))
    content, row = plain(text).cast("binary"), F.col("_row").alias("row_id")
    counts = docs.select(content).mapInArrow(_anchor_counts(length, gram), "anchor long, n long")
    repeated = counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    bits = bit_filter(repeated, "anchor", ANCHOR_SLOTS)

    ranked = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("rank"), row, content)
    with passing_tables(docs.sparkSession) as store:
        around = store(ranked.mapInArrow(
            _surroundings(bits, length, gram), "anchor long, content long, rank long, row_id long, start long, stop long"
        ))
        # Equal surroundings: whatever was there before goes whole.
        first = store(
            around.groupBy("anchor", "content").agg(F.min(F.struct("rank", "row_id", "start")).alias("first"), F.count("*").alias("n"))
        )
        copied = first.where("n > 1").select("anchor", "content", F.col("first.row_id").alias("_row"), F.col("first.start").alias("_start"))
        again = (
            around.drop("rank").join(copied, ["anchor", "content"])
            .where("row_id != _row or start != _start").select("row_id", "start", "stop")
        )
        # Different surroundings of one anchor: search the first of each.
        several = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        searched = first.join(several, "anchor", "left_semi").select("content", "first.row_id", "first.start").select(_key_column().alias("key"))
        shared = (
            ranked.mapInArrow(_contents(bit_filter(searched, "key", ANCHOR_SLOTS), length, gram),
                              "anchor long, content binary, rank long, row_id long, start long")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(length), "row_id long, start long, stop long")
        )

        spans = stored_table(again.union(shared).groupBy("row_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    kind = docs.schema[doc_id].dataType.simpleString()
    # Texts meet their spans in a shuffle, which they go through compressed.
    packed = docs.select(F.col(doc_id).alias("doc_id"), row, content.alias("text")).mapInArrow(_packed, f"doc_id {kind}, row_id long, n int, packed binary")
    whole = packed.join(spans, "row_id", "left").select("doc_id", "n", "packed", "spans")
    return whole.mapInArrow(_keep, f"doc_id {kind}, kept binary, n_removed long, n_spans long")
