"""Find passages of a benchmark in a corpus by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words, and a window is a
set of shingles. A document can only hold a window if it holds all of its
shingles, so it is enough to look for one: the one that is rarest in the
corpus. Where a document has it, position and length must leave room for the
whole window, and then the window's words are compared with the document's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import numbered, plain, row_number, stored, unused_name
from tiffin.llm.filters import bit_filter, may_hold
from tiffin.llm.words import Words, blocks, find_words, shingles

WINDOW = 10
SHINGLE = 3


def _spell(words: Words, first: int, last: int) -> str:
    """Words ``first`` to ``last`` (exclusive), lower-cased and joined by spaces."""
    spans = zip(words.start[first:last].tolist(), words.end[first:last].tolist(), strict=True)
    return b" ".join(words.low[a:b].tobytes() for a, b in spans).decode("utf-8", "replace")


def _windows(window: int, shingle: int) -> Callable:
    """Each item's windows with the shingles in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for text in blocks(batch.column(1)):
                words, rows = find_words(text), []
                edges = np.searchsorted(words.doc, np.arange(len(text.offsets)))
                by_size = {k: dict(zip(at.tolist(), h.view(np.int64).tolist(), strict=True))
                           for k in range(1, shingle + 1) for h, at in [shingles(words, k)]}
                for item, (a, b) in zip(items[text.first :], zip(edges, edges[1:], strict=False), strict=False):
                    for at in range(a, max(b - window, a) + 1 if b > a else a):
                        n = min(window, b - at)
                        k = min(shingle, n)
                        rows.append((item, _spell(words, at, at + n), n, k, [by_size[k][i] for i in range(at, at + n - k + 1)]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    names = ["item", "words", "n", "size", "shingles"]
    return run


def _frequencies(bits: np.ndarray, sizes: list[int]) -> Callable:
    """How often each shingle that the filter lets through occurs, summed over a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in blocks(batch.column(0)):
                words = find_words(text)
                for size in sizes:
                    h, _ = shingles(words, size)
                    found.append(h[may_hold(bits, h)])
            values, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    return run


def _occurrences(bits: np.ndarray, sizes: list[int], window: int) -> Callable:
    """Per document its number of words, and each rare shingle with the words around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in blocks(batch.column(2)):
                words, docs = find_words(text), len(text.offsets) - 1
                edges = np.searchsorted(words.doc, np.arange(docs + 1))
                hits: list[list] = [[] for _ in range(docs)]
                for size in sizes:
                    h, at = shingles(words, size)
                    near = may_hold(bits, h)
                    for value, i in zip(h[near].view(np.int64).tolist(), at[near].tolist(), strict=True):
                        doc = int(words.doc[i])
                        a, b = max(edges[doc], i - window + size), min(edges[doc + 1], i + window)
                        hits[doc].append({"shingle": value, "at": i - edges[doc], "before": i - a, "around": _spell(words, a, b)})
                rows = slice(text.first, text.first + docs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(np.diff(edges), pa.int64()), pa.array(hits, kind)],
                    ["doc_id", "row_id", "n_words", "hits"],
                )

    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.string())]))
    return run


def _covered(spans: str) -> F.Column:
    """Words covered by an array of (start, end), overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE,
    row: str | None = None,
) -> DataFrame:
    """One row per input row: which of its words lie in a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased. A window is ``window`` consecutive words of an item, or all
    words of a shorter item; items without words have none. Returns ``doc_id,
    n_words, n_hit, n_items, items`` (identifiers as text, sorted),
    ``contaminated`` and ``row_id``, the row's number: column ``row``, or one
    given in this run. Null texts have no words; null identifiers and repeated rows are kept; without
    documents or items nothing is contaminated.
    """
    windows = stored(
        benchmark.select(F.col(item_id).cast("string"), plain(item_text).cast("binary"))
        .mapInArrow(_windows(window, shingle), "item string, words string, n int, size int, shingles array<long>")
    )
    sizes = [r.size for r in windows.select("size").distinct().collect()]  # at most ``shingle`` rows
    content = plain(text).cast("binary")

    each = windows.select("item", "words", "n", F.posexplode("shingles").alias("place", "shingle"))
    bits = bit_filter(each, "shingle")
    counts = docs.select(content).mapInArrow(_frequencies(bits, sizes), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("seen"))
    # A window with a shingle that no document has drops out with its rarest one.
    rarest = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "place")).alias("rarest")
    wanted = stored(
        each.join(counts, "shingle", "left").groupBy("item", "words", "n").agg(rarest).where("rarest.seen > 0")
        .select("item", "words", "n", "rarest.shingle", "rarest.place")
    )

    found = stored(
        docs.select(F.col(doc_id).alias("doc_id"), row_number(row).alias("row_id"), content)
        .mapInArrow(
            _occurrences(bit_filter(wanted, "shingle"), sizes, window),
            f"doc_id {docs.schema[doc_id].dataType.simpleString()}, row_id long, n_words long, "
            "hits array<struct<shingle:long,at:long,before:long,around:string>>",
        )
    )
    near = found.select("row_id", "n_words", F.inline("hits")).join(wanted, "shingle")
    fits = near.where("place <= before and at - place + n <= n_words")
    same = fits.where(F.array_join(F.slice(F.split("around", " "), F.col("before") - F.col("place") + 1, F.col("n")), " ") == F.col("words"))
    spans = same.select("row_id", "item", F.struct((F.col("at") - F.col("place")).alias("start"), (F.col("at") - F.col("place") + F.col("n")).alias("end")).alias("span"))
    per_doc = spans.groupBy("row_id").agg(
        F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item")).alias("items")
    )
    return found.drop("hits").join(per_doc, "row_id", "left").select(
        "doc_id", "n_words",
        F.coalesce(_covered("spans"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("items").isNotNull().alias("contaminated"),
        "row_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, columns unchanged.

    Null and empty texts have no words and stay, as do all rows that repeat a clean one.
    """
    row = unused_name(docs, "_row")
    rows = numbered(docs, row)
    bad = find_contamination(rows, benchmark, row=row).where("contaminated").select(F.col("row_id").alias(row))
    return rows.join(bad, row, "left_anti").drop(row)
