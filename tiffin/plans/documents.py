"""Typed views of the landed documents.

``valid_versions`` is the one place where landed text becomes rows: exact
copies are dropped (a hash aggregate, so replayed pages collapse map-side
before any shuffle), the text is parsed once, invalid rows are dropped and
each row gets its document time. The ``*_fields`` functions then read the
fields each document kind carries, still map-side, so that only typed
columns travel through later shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import documents as J
from tiffin.functions import money

# Order of a key's versions: document time, then arrival, then text.
VERSION_ORDER = ("doc_ts", "loaded_at", "object_value")


def version_order() -> Column:
    return F.struct(*VERSION_ORDER)


def parsed(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landed document rows with ``doc`` (VARIANT, NULL when invalid)."""
    rows = raw.dropDuplicates(["object_id", "object_value", "loaded_at"]) if dedupe else raw
    return J.with_parsed(rows, "object_value")


def valid_versions(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid document rows with ``doc``, ``doc_ts`` and ``update_ts_field``.

    Document time is the document's own ``update_ts`` and, for documents
    without one, the time the row landed.
    """
    rows = parsed(raw, dedupe).where(F.col("doc").isNotNull())
    upd = J.get_time("doc", "$.update_ts")
    return rows.withColumn("update_ts_field", upd).withColumn(
        "doc_ts", F.coalesce(F.col("update_ts_field"), F.col("loaded_at"))
    )


def since_filter(df: DataFrame, since) -> DataFrame:
    """Versions whose document time is at or after ``since``."""
    if since is None:
        return df
    return df.where(F.col("doc_ts") >= F.lit(since).cast("timestamp_ntz"))


def usable_versions(raw: DataFrame, since) -> DataFrame:
    """Every landed row with ``doc``, ``doc_ts`` and a ``usable`` flag.

    ``usable`` marks valid rows whose document time is at or after
    ``since``. The flag is kept as a column rather than applied as a filter:
    a filter on parsed fields would be pushed below the projection with the
    parse copied into it, parsing each document once per predicate. Jobs
    that pick one version per key rank unusable rows last and drop keys
    whose pick is unusable (see ``latest``).
    """
    rows = J.with_parsed(raw, "object_value")
    upd = J.get_time("doc", "$.update_ts")
    rows = rows.withColumn("update_ts_field", upd).withColumn(
        "doc_ts", F.coalesce(F.col("update_ts_field"), F.col("loaded_at"))
    )
    usable = F.col("doc").isNotNull()
    if since is not None:
        usable = usable & (F.col("doc_ts") >= F.lit(since).cast("timestamp_ntz"))
    return rows.withColumn("usable", usable)


def latest(df: DataFrame, key: str = "object_id", flag: str | None = None) -> DataFrame:
    """Latest version per key: greatest (doc_ts, loaded_at, object_value).

    A grouped maximum rather than a window, so partial aggregation runs
    before the shuffle and one very busy key never lands whole in one task.
    The text only travels once, as part of the order.
    With ``flag``, rows where the flag is false rank below every flagged row
    and keys without a flagged row are dropped after the aggregate.
    """
    cols = [c for c in df.columns if c != key]
    order = [*VERSION_ORDER] if flag is None else [flag, *VERSION_ORDER]
    version = F.struct(*order, *[c for c in cols if c not in order])
    out = df.groupBy(key).agg(F.max(version).alias("_v")).select(key, *[f"_v.{c}" for c in cols])
    if flag is not None:
        out = out.where(F.col(flag)).drop(flag)
    return out


def growing(rows: DataFrame) -> DataFrame:
    """Rows to join by sorting and shuffling, as they grow with the business.

    Spark estimates parsed documents from their compressed files, far too low,
    and would pass them through the driver to send all of them to every task.
    """
    return rows.hint("merge")


BASE = ["object_id", "object_value", "loaded_at", "doc_ts", "usable"]


def _base(versions: DataFrame) -> list[str]:
    return [c for c in BASE if c in versions.columns]


def user_fields(versions: DataFrame) -> DataFrame:
    d = F.col("doc")
    return versions.select(
        *_base(versions),
        J.get("doc", "$.name").alias("name"),
        J.get("doc", "$.login").alias("login"),
        J.get_id(d, "$._id").alias("doc_key"),
    )


def restaurant_fields(versions: DataFrame) -> DataFrame:
    menu = F.transform(
        J.get_array("doc", "$.menu"),
        lambda x, i: F.struct(
            (i + 1).alias("item_no"),
            J.get_id(x, "$._id").alias("product_id"),
            J.get(x, "$.name").alias("product_name"),
            J.get(x, "$.price", money.READ).alias("price"),
            J.present(x, "$.price").alias("price_present"),
        ),
    )
    return versions.select(
        *_base(versions),
        J.get("doc", "$.name").alias("name"),
        J.get_id("doc", "$._id").alias("doc_key"),
        menu.alias("menu"),
    )


def order_fields(versions: DataFrame) -> DataFrame:
    items = F.transform(
        J.get_array("doc", "$.order_items"),
        lambda x, i: F.struct(
            (i + 1).alias("line_no"),
            J.get_id(x, "$.id").alias("product_id"),
            J.get(x, "$.name").alias("product_name"),
            J.get(x, "$.quantity", money.QUANTITY).alias("quantity"),
            J.get(x, "$.price", money.READ).alias("price"),
        ),
    )
    return versions.select(
        *_base(versions),
        J.get_id("doc", "$._id").alias("doc_key"),
        J.get_time("doc", "$.date").alias("order_ts"),
        J.get("doc", "$.final_status").alias("final_status"),
        J.get_id("doc", "$.user.id").alias("user_id"),
        J.get_id("doc", "$.restaurant.id").alias("restaurant_id"),
        items.alias("items"),
    )


def courier_fields(versions: DataFrame) -> DataFrame:
    return versions.select(
        *_base(versions),
        J.get_id("doc", "$._id").alias("doc_key"),
        J.get("doc", "$.name").alias("name"),
    )


def delivery_fields(versions: DataFrame) -> DataFrame:
    return versions.select(
        *_base(versions),
        J.get("doc", "$.delivery_id").alias("doc_key"),
        J.get_id("doc", "$.order_id").alias("order_id"),
        J.get_id("doc", "$.courier_id").alias("courier_id"),
        J.get("doc", "$.address").alias("address"),
        J.get_time("doc", "$.delivery_ts").alias("delivery_ts"),
        J.get_whole("doc", "$.rate", "smallint").alias("rate"),
        J.get("doc", "$.sum", money.READ).alias("sum"),
        J.get("doc", "$.tip_sum", money.READ).alias("tip_sum"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per outbox id (rows sharing an id are identical copies)."""
    return events.dropDuplicates(["id"])


def bonus_transactions(events: DataFrame) -> DataFrame:
    """Distinct-id ``bonus_transaction`` events with a valid JSON body, typed."""
    ev = distinct_events(events).where(F.col("event_type") == F.lit("bonus_transaction"))
    ev = J.with_parsed(ev, "event_value", "body").where(F.col("body").isNotNull())
    payments = F.transform(
        J.get_array("body", "$.product_payments"),
        lambda x, i: F.struct(
            (i + 1).alias("payment_no"),
            J.get_id(x, "$.product_id").alias("product_id"),
            J.get(x, "$.bonus_payment", money.READ).alias("bonus_payment"),
            J.get(x, "$.bonus_grant", money.READ).alias("bonus_grant"),
            J.get(x, "$.product_cost", money.READ).alias("product_cost"),
        ),
    )
    return ev.select(
        "id",
        "event_ts",
        J.get("body", "$.user_id", "bigint").alias("user_id"),
        J.get_id("body", "$.user_id").alias("user_key"),
        J.get_id("body", "$.order_id").alias("order_id"),
        J.get_time("body", "$.order_date").alias("order_date"),
        payments.alias("payments"),
    )


def in_year_range(ts: Column) -> Column:
    return F.year(ts).between(config.MIN_YEAR, config.MAX_YEAR)
