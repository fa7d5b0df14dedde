"""Exact duplicates by a tree merge of sorted digest runs.

Every document is reduced to a digest and dealt to one of a fixed number of
runs. A run holds one row per different text: how many documents share it and
which of them stays. Runs then meet in rounds: each round merges ``fan_in``
neighbouring runs, grouped by digest over sorted rows, until one is left.
However many documents share one text, no task ever sees more of it than the
runs of one merge, and the full texts never leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import ascii_lower, numbered, plain, row_number, stored, unused_name

RUNS = 64
FAN_IN = 8


def _merge(runs: DataFrame, best: Column, by: list[str]) -> DataFrame:
    """One row per text and run: its size, and the surviving row of all that were merged."""
    return runs.groupBy(*by).agg(F.sum("_size").alias("_size"), best.alias("_best"))


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest",
    runs: int = RUNS, fan_in: int = FAN_IN, row: str | None = None,
) -> DataFrame:
    """One row per input row: its group of equal texts and whether it is the one that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Two texts are merged only if SHA-256, a second hash and the length
    all agree. Returns ``doc_id, keep_id, group_size, kept, text_sha256`` and
    ``row_id``, the row's number: column ``row``, or one given in this run. ``keep`` is "smallest" or
    "largest" identifier; a null identifier stays only where all are null, and
    of rows that repeat an identifier exactly one is kept. An empty table gives
    an empty result; other columns are ignored.
    """
    folded = ascii_lower(plain(text))
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), folded.alias("_text"), row_number(row).alias("row_id"))
        .select(
            "doc_id",
            F.unhex(F.sha2("_text", 256)).alias("_digest"),
            F.xxhash64("_text").alias("_check"),
            F.octet_length("_text").alias("_bytes"),
            "row_id",
        )
        .withColumn("_run", F.pmod(F.xxhash64("row_id"), F.lit(runs)).cast("int"))
    )
    group = ["_digest", "_check", "_bytes"]
    candidate = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row_id")
    if keep == "smallest":
        candidate = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id")
    pick = F.max if keep == "largest" else F.min

    merged = first = _merge(rows.select(*group, "_run", F.lit(1).cast("long").alias("_size"), candidate.alias("_best")),
                            pick("_best"), [*group, "_run"])
    width = runs
    while width > 1:
        width = -(-width // fan_in)
        merged = _merge(merged.withColumn("_run", F.floor(F.col("_run") / fan_in).cast("int")), pick("_best"), [*group, "_run"])

    # Down again: the result first meets one row per text and run, then the documents of that run.
    final = merged.select(*group, F.col("_size").alias("group_size"), F.col("_best").alias("_keep"))
    per_run = first.select(*group, "_run").join(final, group)
    return rows.join(per_run, [*group, "_run"]).select(
        "doc_id",
        F.col("_keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("_keep.row_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
        "row_id",
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """The input with one row of each group of equal texts, columns unchanged.

    Null and empty texts are one group. Of repeated rows one stays, too.
    """
    row = unused_name(docs, "_row")
    rows = numbered(docs, row)
    stay = exact_duplicates(rows, doc_id, text, keep, row=row).where("kept").select(F.col("row_id").alias(row))
    return rows.join(stay, row, "left_semi").drop(row)
