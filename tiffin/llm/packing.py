"""Pack token pieces of documents into fixed-size training sequences.

How many pieces there are of each length is all that matters for a plan, and
lengths are bounded by the sequence size. So the counts are planned in one
place, whatever the size of the corpus, and Spark then deals the pieces out:
the n-th piece of a length takes the n-th place planned for that length.

The plan fills gaps exactly where it can. The gap beside a piece is looked up
among the lengths, the sums of two and the sums of three lengths that are still
available; a combination is used as often as the counts allow at once. What has
no exact complement is packed best-fit at the end.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.columns import plain, stored
from tiffin.llm.encoding import TokenizerFile

SEQUENCE = 2048
SHARDS = 512


def token_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, doc_id: str = "doc_id", text: str = "text",
    sequence: int = SEQUENCE, end_id: int = 0,
) -> DataFrame:
    """Each document's ids and end id, cut into pieces of at most one sequence.

    Only documents longer than a sequence are cut, and only their first piece
    is shorter. Returns ``doc_id, piece, start, length, ids_crc32`` per piece;
    a null or empty text is one piece holding the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer.encoder(), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1).to_pylist()), strict=True):
                ids += end
                n = len(ids) // 4
                first = n % sequence or sequence
                for k, start in enumerate([0, *range(first, n, sequence)]):
                    stop = first if k == 0 else start + sequence
                    rows.append((key, k, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return docs.select(F.col(doc_id).cast("long"), plain(text)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class _Stock:
    """How many pieces of each length are left, with an index of the sums they can make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        there = self.left > 0
        lengths = np.flatnonzero(there)
        self.pair = np.zeros(len(counts), bool)  # sums of two; one that was not found is not looked for again
        for a in lengths:
            self.pair[a : a + len(counts) - a][there[: len(counts) - a]] = True

    def two(self, total: int) -> tuple[int, int] | None:
        if total < 2 or not self.pair[total]:
            return None
        a = np.arange((total + 1) // 2, total)
        fits = (self.left[a] > 0) & (self.left[total - a] > (a == total - a))
        if not fits.any():
            self.pair[total] = False
            return None
        a = int(a[fits.nonzero()[0][-1]])
        return a, total - a

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to the gap, longest first."""
        if self.left[gap] > 0:
            return (gap,)
        if found := self.two(gap):
            return found
        for a in np.flatnonzero((self.left[1:gap] > 0) & self.pair[gap - 1 : 0 : -1])[::-1] + 1:
            self.left[a] -= 1
            found = self.two(gap - int(a))
            self.left[a] += 1
            if found:
                return (int(a), *found)
        return None

    def closest(self, gap: int) -> tuple[int, ...]:
        """Best fit: the longest available length that fits, again and again."""
        left, chosen = self.left[: gap + 1].copy(), []
        while gap > 0 and len(fits := np.flatnonzero(left[: gap + 1])):
            a = int(fits[-1])
            left[a] -= 1
            chosen.append(a)
            gap -= a
        return tuple(chosen)

    def times(self, pattern: tuple[int, ...]) -> int:
        """How often the whole pattern can be taken."""
        return min(int(self.left[a]) // n for a, n in Counter(pattern).items())

    def take(self, pattern: tuple[int, ...], times: int) -> None:
        for a in pattern:
            self.left[a] -= times


def plan(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, lengths)`` patterns that use up ``counts[length]`` pieces of each length.

    ``counts`` has an entry for each length up to the sequence size.
    """
    stock, size, patterns = _Stock(counts), len(counts) - 1, []

    def use(pattern: tuple[int, ...]) -> None:
        times = stock.times(pattern)
        stock.take(pattern, times)
        patterns.append((times, pattern))

    if stock.left[size]:
        use((size,))
    for longest in range(size - 1, 0, -1):
        while stock.left[longest]:
            stock.left[longest] -= 1
            found = stock.filling(size - longest)
            stock.left[longest] += 1
            if not found:
                break
            use((longest, *found))
    for longest in range(size - 1, 0, -1):
        while stock.left[longest]:
            stock.left[longest] -= 1
            found = stock.closest(size - longest)
            stock.left[longest] += 1
            use((longest, *found))
    return patterns


def _places(patterns: list[tuple[int, tuple[int, ...]]], size: int) -> tuple[np.ndarray, ...]:
    """Per place its first piece as length << 40 | rank, the sequence that one is in, and the offset there."""
    used, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for times, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length << 40 | int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    return tuple(np.array(c, np.int64) for c in (zip(*rows) if rows else ([], [], [])))


def pack(pieces: DataFrame, order: tuple[str, ...] = ("doc_id", "piece"), sequence: int = SEQUENCE) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``sequence``; other columns are kept,
    but for earlier ones of those two names. Sequences hold whole pieces without
    gaps. Rows that tie in ``order`` may take each other's places. Without rows
    the result is empty.
    """
    order_in_row = [f"row.{c}" for c in order]
    rows = pieces.select(F.struct("*").alias("row"), "length", F.pmod(F.xxhash64(*order), F.lit(SHARDS)).cast("int").alias("shard"))
    rows = stored(rows)
    by_shard = rows.groupBy("length", "shard").agg(F.count("*").alias("n"))
    counts = np.zeros(sequence + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():  # one row per length
        counts[length] = n
    first, base, offset = _places(plan(counts), sequence)

    # At most SHARDS rows per length meet in this window, whatever the number of pieces.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = by_shard.select("length", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "shard").orderBy(*order_in_row)) - 1
    ranked = rows.withColumn("within", within).join(starts, ["length", "shard"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64)
        at = np.searchsorted(first, key, side="right") - 1
        return pd.DataFrame({"sequence_id": base[at] + key - first[at], "offset": offset[at]})

    placed = ranked.select("row", place("length", F.col("before") + F.col("within")).alias("place"))
    kept = [F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "place.sequence_id", "place.offset")
