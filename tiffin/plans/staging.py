"""Staging layer: one current row per source key.

Document tables keep, per ``object_id``, the latest valid version rewritten
as plain JSON, with its ``update_ts``. A document without its own
``update_ts`` is stamped with the arrival of the first row of the last
unbroken run of rows carrying the same content, so a refetch of unchanged
content (even with its keys reordered) keeps the old stamp.

Bonus-system tables are copied by id above a keyset cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import documents as J
from tiffin.plans import documents as D

STAGED_COLUMNS = ["object_id", "object_value", "update_ts"]


def document_runs(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid versions with ``fp`` (content fingerprint) and ``run`` number.

    Within a key, versions are ordered by document time, arrival and text; a
    new run starts whenever the content differs from the previous version.
    Exact copies change no run. ``dedupe`` collapses them first, which pays
    where many are expected, as in landed pages that were replayed. Without it,
    rows are shuffled before they are parsed: fingerprints and times don't travel.
    """
    if not dedupe:
        raw = raw.repartition("object_id")
    v = D.valid_versions(raw, dedupe).select(
        "object_id",
        "object_value",
        "loaded_at",
        "doc_ts",
        "update_ts_field",
        J.fingerprint("doc").alias("fp"),
    )
    w = Window.partitionBy("object_id").orderBy(*D.VERSION_ORDER)
    brk = F.when(F.lag("fp").over(w).eqNullSafe(F.col("fp")), 0).otherwise(1)
    v = v.withColumn("_brk", brk)
    return v.withColumn("run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_brk")


def stage_documents(raw: DataFrame) -> DataFrame:
    """Current staged row per object_id from all landed versions."""
    return stage_with_content(raw).select(*STAGED_COLUMNS)


def stage_with_content(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """The staged rows with the fingerprint of their content and the arrival of the version they come from.

    Only the version that is staged is rewritten as plain JSON, after the others are gone.
    """
    runs = document_runs(raw, dedupe)
    runs = runs.withColumn("_last_run", F.max("run").over(Window.partitionBy("object_id")))
    per_key = runs.groupBy("object_id").agg(
        F.max(F.struct(*D.VERSION_ORDER, "update_ts_field", "fp")).alias("last"),
        F.min(F.when(F.col("run") == F.col("_last_run"), F.col("loaded_at"))).alias("run_start"),
    )
    staged = per_key.select(
        "object_id",
        F.col("last.object_value").alias("text"),
        F.coalesce(F.col("last.update_ts_field"), F.col("run_start")).alias("update_ts"),
        F.col("last.fp").alias("content"),
        F.col("last.loaded_at").alias("seen_at"),
    )
    return J.with_parsed(staged, "text").select(
        "object_id", J.plain("doc").alias("object_value"), "update_ts", "content", "seen_at"
    )


def stage_by_id(rows: DataFrame, cursor: int = -1) -> DataFrame:
    """Rows with id above a keyset cursor, one per id."""
    return rows.where(F.col("id") > F.lit(cursor)).dropDuplicates(["id"])


def stage_bonus_ranks(ranks: DataFrame, cursor: int = -1) -> DataFrame:
    """Loyalty ranks above the cursor that pass the non-negative checks."""
    ok = (F.col("bonus_percent") >= 0) & (F.col("min_payment_threshold") >= 0)
    return stage_by_id(ranks, cursor).where(ok).select(
        "id",
        "name",
        F.col("bonus_percent").cast("decimal(19,5)").alias("bonus_percent"),
        F.col("min_payment_threshold").cast("decimal(19,5)").alias("min_payment_threshold"),
    )


def rank_rejects(ranks: DataFrame) -> DataFrame:
    """Ranks that ``stage_bonus_ranks`` leaves out."""
    low, missing = F.least("bonus_percent", "min_payment_threshold") < 0, F.col("bonus_percent").isNull() | F.col("min_payment_threshold").isNull()
    reasons = F.array_compact(F.array(F.when(missing, "bad_number"), F.when(low, "negative_amount")))
    return ranks.select("id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def order_lines(staged_orders: DataFrame) -> DataFrame:
    """Staged orders flattened to one row per element of order_items.

    Quantity and price accept numbers or numeric text and are NULL otherwise;
    a missing or empty array gives no rows; repeated products stay separate.
    """
    doc = J.parse("object_value")
    items = F.transform(
        J.get_array(doc, "$.order_items"),
        lambda x, i: F.struct(
            (i + 1).alias("line_no"),
            J.get_id(x, "$.id").alias("product_id"),
            J.get(x, "$.name").alias("product_name"),
            J.get_whole(x, "$.quantity").alias("quantity"),
            J.get(x, "$.price", "decimal(19,5)").alias("price"),
        ),
    )
    rows = staged_orders.select(
        F.col("object_id").alias("order_key"), items.alias("items"), J.get(doc, "$.final_status").alias("final_status")
    )
    return rows.select("order_key", F.inline("items"), "final_status")
