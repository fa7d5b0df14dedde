"""Document-level jobs: plain JSON, fingerprints, surrogate keys and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import documents as J
from tiffin.plans import documents as D
from tiffin.plans.model import keep_changes


def normalize_documents(raw: DataFrame) -> DataFrame:
    """Each valid landed row (exact copies once) rewritten as plain JSON."""
    rows = D.parsed(raw).where(F.col("doc").isNotNull())
    return rows.select("object_id", "loaded_at", J.plain("doc").alias("plain_value"))


def document_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and document: rows, distinct contents and content changes.

    Content ignores key order and spacing at any depth. A change is a row
    whose content differs from the previous row of the same document in
    arrival order (ties broken by text).
    """
    out = None
    for name, raw in tables.items():
        rows = D.parsed(raw, dedupe=False).where(F.col("doc").isNotNull())
        rows = rows.select("object_id", "loaded_at", "object_value", J.fingerprint("doc").alias("fp"))
        w = Window.partitionBy("object_id").orderBy("loaded_at", "object_value")
        prev = F.lag("fp").over(w)
        rows = rows.withColumn("_chg", F.when(prev.isNotNull() & (prev != F.col("fp")), 1).otherwise(0))
        agg = rows.groupBy("object_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("fp").alias("versions"),
            F.sum("_chg").cast("bigint").alias("changes"),
        )
        agg = agg.select(F.lit(name).alias("table_name"), "object_id", "rows", "versions", "changes")
        out = agg if out is None else out.unionByName(agg)
    return out


def surrogate_id(*cols) -> F.Column:
    """Non-negative 63-bit id from business-key columns.

    A fixed-seed 64-bit hash: the same key always gets the same id, on every
    run and in every task, with no coordination and no sequence.
    """
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def surrogate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Stable id for every (table_name, object_id) with a valid row.

    Two keys sharing an id make the job fail with an error rather than
    return an ambiguous mapping.
    """
    keys = None
    for name, raw in tables.items():
        k = D.parsed(raw, dedupe=False).where(F.col("doc").isNotNull())
        k = k.select(F.lit(name).alias("table_name"), "object_id")
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.withColumn("id", surrogate_id("table_name", "object_id"))
    # One grouping by id both removes repeats (partially, before the shuffle)
    # and finds collisions: an id whose smallest and largest key differ.
    per_id = keys.groupBy("id").agg(
        F.min(F.struct("table_name", "object_id")).alias("lo"),
        F.max(F.struct("table_name", "object_id")).alias("hi"),
    )
    collision = F.raise_error(F.concat(F.lit("surrogate id collision: "), F.col("id").cast("string")))
    key = F.when(F.col("lo") != F.col("hi"), collision).otherwise(F.col("lo"))
    return per_id.select(key.alias("k"), "id").select("k.table_name", "k.object_id", "id")


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """Every status change of each order, from its landed versions."""
    v = D.order_fields(D.valid_versions(raw_orders)).select(
        "object_id", "doc_ts", "final_status", D.version_order().alias("_seq")
    )
    kept = keep_changes(v, "object_id", ["final_status"])
    w = Window.partitionBy("object_id").orderBy("_seq")
    return kept.select(
        F.col("object_id").alias("order_key"),
        F.row_number().over(w).cast("int").alias("seq"),
        F.col("final_status").alias("status"),
        F.col("doc_ts").alias("status_ts"),
        F.lag("final_status").over(w).alias("prev_status"),
    )


def menu_price_history(raw_restaurants: DataFrame) -> DataFrame:
    """Per menu product, each price change across restaurant versions."""
    v = D.restaurant_fields(D.valid_versions(raw_restaurants))
    items = v.select(
        F.col("object_id").alias("restaurant_id"), "doc_ts", D.version_order().alias("_rseq"), F.inline("menu")
    ).where(F.col("product_id").isNotNull())
    items = items.withColumn("_seq", F.struct("_rseq", "restaurant_id", "item_no"))
    kept = keep_changes(items, "product_id", ["price"])
    w = Window.partitionBy("product_id").orderBy("_seq")
    return kept.select(
        "product_id",
        "restaurant_id",
        F.row_number().over(w).cast("int").alias("seq"),
        F.col("price").cast("decimal(19,5)").alias("price"),
        F.col("doc_ts").alias("valid_from"),
        (F.col("price") - F.lag("price").over(w)).cast("decimal(19,5)").alias("change"),
    )
