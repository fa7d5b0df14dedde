"""Data-quality jobs: row rules, uniqueness, references, pending rows,
row accounting, version tiling and reconciliations.

Every check is one pass of column expressions or a grouped aggregation; a
rejected row carries all the rules it breaks, never just the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import documents as J
from tiffin.functions.parsing import address_parts, name_parts
from tiffin.plans import documents as D
from tiffin.plans import staging
from tiffin.plans.model import DetailModel
from tiffin.sources.landing import Landing

# Numeric fields checked for each document kind, as (array path, field path):
# with an array path the field is checked in every element of that array.
_NUMBER_FIELDS = {
    config.ORDERS: [
        ("$.order_items", "$.quantity"),
        ("$.order_items", "$.price"),
        (None, "$.cost"),
        (None, "$.payment"),
        (None, "$.bonus_payment"),
        (None, "$.bonus_grant"),
    ],
    config.RESTAURANTS: [("$.menu", "$.price")],
    config.DELIVERIES: [(None, "$.rate"), (None, "$.sum"), (None, "$.tip_sum")],
    config.BONUS_EVENTS: [
        ("$.product_payments", "$.price"),
        ("$.product_payments", "$.quantity"),
        ("$.product_payments", "$.product_cost"),
        ("$.product_payments", "$.bonus_payment"),
        ("$.product_payments", "$.bonus_grant"),
        (None, "$.balance"),
    ],
}
# Fields whose negative values break the non-negative rule (rate has its own).
_NO_NEGATIVE_EXCLUDED = {"$.rate"}


def _number(doc: Column, path: str) -> Column:
    return J.get(doc, path, "decimal(38,10)")


def _field_text(doc: Column, path: str) -> Column:
    """A field as text (numbers as their JSON text); NULL when absent or JSON null."""
    return J.get(doc, path, "string")


# Spark's own casts also take a type letter, as in 450d.
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _bad_text(text: Column) -> Column:
    return text.isNotNull() & ~text.rlike(_NUMBER_TEXT)


def _negative_text(text: Column) -> Column:
    return F.coalesce(text.try_cast("decimal(38,10)") < 0, F.lit(False))


def _any_of(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def _number_flags(table: str, doc: Column) -> list[tuple[Column, str]]:
    """(bad_number, negative_amount) conditions, walking each array once.

    Every checked field is read once, as text: a number reads as its JSON
    text, numeric text as itself, and anything else does not cast to a
    number.
    """
    fields = _NUMBER_FIELDS.get(table, [])
    if not fields:
        return []
    bad, neg = [], []
    arrays: dict[str, list[str]] = {}
    for array_path, path in fields:
        if array_path is None:
            text = _field_text(doc, path)
            bad.append(_bad_text(text))
            if path not in _NO_NEGATIVE_EXCLUDED:
                neg.append(_negative_text(text))
        else:
            arrays.setdefault(array_path, []).append(path)
    for array_path, paths in arrays.items():
        per_item = F.transform(J.get_array(doc, array_path), _item_flags(paths))
        bad.append(F.coalesce(F.exists(per_item, lambda f: f["bad"]), F.lit(False)))
        neg.append(F.coalesce(F.exists(per_item, lambda f: f["neg"]), F.lit(False)))
    return [(_any_of(bad), "bad_number"), (_any_of(neg), "negative_amount")]


def _item_flags(paths: list[str]):
    """Lambda giving one array element's (bad, neg) flags over the given fields."""

    def flags(x: Column) -> Column:
        texts = [(_field_text(x, p), p) for p in paths]
        return F.struct(
            _any_of([_bad_text(t) for t, _ in texts]).alias("bad"),
            _any_of([_negative_text(t) for t, p in texts if p not in _NO_NEGATIVE_EXCLUDED]).alias("neg"),
        )

    return flags


def _rules(table: str, doc: Column, object_id: Column) -> list[tuple[Column, str]]:
    """(condition that breaks the rule, rule name) for one document kind."""
    rules: list[tuple[Column, str]] = _number_flags(table, doc)
    if table in config.DOCUMENT_TABLES:
        key_path = "$.delivery_id" if table == config.DELIVERIES else "$._id"
        rules.append((J.get_id(doc, key_path).isNull(), "missing_key"))
    if table == config.ORDERS:
        date = J.get_time(doc, "$.date")
        rules.append((J.present(doc, "$.date") & ~F.coalesce(D.in_year_range(date), F.lit(False)), "bad_year"))
    if table == config.DELIVERIES:
        rate = _number(doc, "$.rate")
        rules.append((rate.isNotNull() & ~rate.isin(1, 2, 3, 4, 5), "bad_rate"))
        addr = address_parts(J.get(doc, "$.address"))
        rules.append((J.present(doc, "$.address") & ~addr["ok"], "bad_address"))
        rules.append(
            (
                (F.char_length(object_id) > config.MAX_KEY_LEN)
                | F.coalesce(F.char_length(J.get(doc, "$.delivery_id")) > config.MAX_KEY_LEN, F.lit(False)),
                "too_long",
            )
        )
    if table == config.COURIERS:
        parts = name_parts(J.get(doc, "$.name"))
        rules.append((J.present(doc, "$.name") & parts["surname"].isNull(), "bad_name"))
        long_name = (F.char_length(parts["name"]) > config.MAX_NAME_LEN) | (
            F.char_length(parts["surname"]) > config.MAX_NAME_LEN
        )
        rules.append(((F.char_length(object_id) > config.MAX_KEY_LEN) | F.coalesce(long_name, F.lit(False)), "too_long"))
    return rules


def _reason_array(rules: list[tuple[Column, str]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in rules])))


def checked_rows(landing: Landing, table: str) -> DataFrame:
    """Every distinct landed row of a table with the sorted list of rules it breaks.

    The rules run map-side on every landed row; exact copies are collapsed
    afterwards by their row hash, so the shuffle carries hashes and reasons
    rather than document text. Collapsing with a grouped ``first`` also
    keeps later filters on the reasons above the aggregate, so the optimizer
    cannot copy the rule expressions (and the parse inside them) into a
    pushed-down filter.
    """
    raw = landing[table]
    if table == config.BONUS_EVENTS:
        rows = raw.select(
            F.col("id").cast("string").alias("object_id"),
            F.col("event_ts").alias("loaded_at"),
            F.sha2(F.concat_ws("\u001f", F.col("id").cast("string"), F.col("event_ts").cast("string"), "event_type", "event_value"), 256).alias("row_hash"),
            J.parse("event_value").alias("doc"),
        )
    elif table == config.BONUS_USERS:
        rows = raw.select(
            F.col("id").cast("string").alias("object_id"),
            F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
            F.sha2(F.concat_ws("\u001f", F.col("id").cast("string"), "order_user_id"), 256).alias("row_hash"),
        )
        rows = rows.withColumn("reasons", F.array().cast("array<string>"))
        return _first_per_hash(rows)
    else:
        rows = raw.select(
            "object_id",
            "loaded_at",
            F.sha2(F.concat_ws("\u001f", "object_id", "object_value", F.col("loaded_at").cast("string")), 256).alias("row_hash"),
            J.parse("object_value").alias("doc"),
        )
    doc = F.col("doc")
    reasons = F.when(doc.isNull(), F.array(F.lit("invalid_json"))).otherwise(
        _reason_array(_rules(table, doc, F.col("object_id")))
    )
    return _first_per_hash(rows.select("object_id", "loaded_at", "row_hash", reasons.alias("reasons")))


def _first_per_hash(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_hash").agg(
        F.first("object_id").alias("object_id"),
        F.first("loaded_at").alias("loaded_at"),
        F.first("reasons").alias("reasons"),
    ).select("object_id", "loaded_at", "row_hash", "reasons")


CHECKED_TABLES = (*config.DOCUMENT_TABLES, config.BONUS_EVENTS, config.BONUS_USERS)


def check_rows(landing: Landing, strict: bool = False) -> DataFrame:
    """Rejected rows of every landed table, each with all its reasons.

    With ``strict`` the job raises as soon as one row is rejected.
    """
    parts = []
    for table in CHECKED_TABLES:
        if table in landing:
            c = checked_rows(landing, table).where(F.size("reasons") > 0)
            parts.append(c.select(F.lit(table).alias("table_name"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    if strict:
        fail = F.raise_error(F.concat(F.lit("rejected row in "), F.col("table_name"), F.lit(": "), F.col("object_id")))
        # In a filter every action evaluates it, a count too.
        out = out.where(F.when(F.size("reasons") > 0, fail.cast("boolean")).otherwise(True))
    return out


def check_unique(model: DetailModel) -> DataFrame:
    """Keys that occur more than once where one row per key is required."""

    def dupes(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        kv = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        g = df.groupBy(kv.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        return g.where(F.col("row_count") > 1).select(F.lit(name).alias("check_name"), "key_value", "row_count")

    open_end = F.lit(model.open_end).cast("timestamp_ntz")
    rest, prod = model.dim_restaurants, model.dim_products
    checks = [
        dupes(rest, "dim_restaurants_version", ["restaurant_id", "active_from"]),
        dupes(rest.where(F.col("active_to") == open_end), "dim_restaurants_open", ["restaurant_id"]),
        dupes(prod, "dim_products_version", ["product_id", "active_from"]),
        dupes(prod.where(F.col("active_to") == open_end), "dim_products_open", ["product_id"]),
        dupes(model.dim_couriers, "dim_couriers", ["courier_id"]),
    ]
    events = model.landing[config.BONUS_EVENTS]
    differing = events.groupBy("id").agg(
        F.count_distinct(F.struct("event_ts", "event_type", "event_value")).alias("row_count")
    )
    checks.append(
        differing.where(F.col("row_count") > 1).select(
            F.lit("bonus_events_id").alias("check_name"), F.col("id").cast("string").alias("key_value"), "row_count"
        )
    )
    return reduce(DataFrame.unionByName, checks)


def check_references(landing: Landing) -> DataFrame:
    """References that point to nothing, per check, child key and missing key."""

    def latest(table, fields):
        return D.latest(fields(D.valid_versions(landing[table])))

    orders = latest(config.ORDERS, D.order_fields)
    deliveries = latest(config.DELIVERIES, D.delivery_fields)
    user_keys = D.valid_versions(landing[config.ORDER_USERS]).select(F.col("object_id").alias("_k")).distinct()
    rest_keys = D.valid_versions(landing[config.RESTAURANTS]).select(F.col("object_id").alias("_k")).distinct()
    courier_keys = D.valid_versions(landing[config.COURIERS]).select(F.col("object_id").alias("_k")).distinct()
    order_keys = D.growing(orders.select(F.col("object_id").alias("_k")))
    bonus_users = landing[config.BONUS_USERS]
    bonus_ids = bonus_users.select(F.col("id").cast("string").alias("_k")).distinct()
    events = D.bonus_transactions(landing[config.BONUS_EVENTS])

    def orphans(child: DataFrame, child_key: Column, ref: Column, parents: DataFrame, name: str) -> DataFrame:
        c = child.select(child_key.alias("child_key"), ref.alias("missing_key")).where(F.col("missing_key").isNotNull())
        o = c.join(parents, c.missing_key == parents._k, "left_anti")
        return o.select(F.lit(name).alias("check_name"), "child_key", F.col("missing_key").cast("string"))

    parts = [
        orphans(orders, F.col("object_id"), F.col("user_id"), user_keys, "order_user"),
        orphans(orders, F.col("object_id"), F.col("restaurant_id"), rest_keys, "order_restaurant"),
        orphans(deliveries, F.col("object_id"), F.col("order_id"), order_keys, "delivery_order"),
        orphans(deliveries, F.col("object_id"), F.col("courier_id"), courier_keys, "delivery_courier"),
        orphans(events, F.col("id").cast("string"), F.col("order_id"), order_keys, "bonus_order"),
        orphans(events, F.col("id").cast("string"), F.col("user_key"), bonus_ids, "bonus_user"),
        orphans(bonus_users, F.col("id").cast("string"), F.col("order_user_id"), user_keys, "bonus_account"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def scd2_interval_check(model: DetailModel) -> DataFrame:
    """Per versioned key: how many versions, and whether they tile time."""
    first_from = F.lit(model.first_from).cast("timestamp_ntz")
    open_end = F.lit(model.open_end).cast("timestamp_ntz")

    def tiling(df: DataFrame, name: str, key: str) -> DataFrame:
        w = Window.partitionBy(key).orderBy("active_from", "active_to")
        df = df.select(
            key,
            "active_from",
            "active_to",
            F.row_number().over(w).alias("_i"),
            F.lead("active_from").over(w).alias("_next"),
        )
        good = (
            F.when(F.col("_i") == 1, F.col("active_from") == first_from).otherwise(True)
            & (F.col("active_from") < F.col("active_to"))
            & F.when(F.col("_next").isNull(), F.col("active_to") == open_end).otherwise(F.col("active_to") == F.col("_next"))
        )
        g = df.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("versions"), F.bool_and(good).alias("ok"))
        return g.select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "versions", "ok")

    return tiling(model.dim_restaurants, "dim_restaurants", "restaurant_id").unionByName(
        tiling(model.dim_products, "dim_products", "product_id")
    )


def order_total_reconciliation(landing: Landing) -> DataFrame:
    """Delivered orders whose delivery sum differs from their lines' total."""
    orders = D.latest(D.order_fields(D.valid_versions(landing[config.ORDERS])))
    deliveries = D.latest(D.delivery_fields(D.valid_versions(landing[config.DELIVERIES])))
    exact = "decimal(38,8)"
    amounts = F.transform("items", lambda x: F.coalesce((x["quantity"] * x["price"]).cast(exact), F.lit(0)).cast(exact))
    line_total = F.aggregate(F.coalesce(amounts, F.array().cast(f"array<{exact}>")), F.lit(0).cast(exact), lambda acc, x: (acc + x).cast(exact))
    totals = orders.select(F.col("object_id").alias("_ok"), line_total.alias("lines_total"))
    j = deliveries.join(D.growing(totals), deliveries.order_id == totals._ok)
    diff = F.col("sum") - F.col("lines_total")
    out = j.select(
        F.col("object_id").alias("delivery_id"),
        "order_id",
        F.col("sum").cast("decimal(19,5)").alias("delivery_sum"),
        F.col("lines_total").cast("decimal(19,5)").alias("lines_total"),
        diff.cast("decimal(19,5)").alias("diff"),
    )
    return out.where(F.col("diff") != 0)


def bonus_reconciliation(landing: Landing) -> DataFrame:
    """Bonus lines that refer to unknown orders or products, or mis-state cost."""
    events = D.bonus_transactions(landing[config.BONUS_EVENTS])
    lines = events.select(F.col("id").alias("event_id"), "order_id", F.inline("payments"))
    per_line = lines.groupBy("event_id", "order_id", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_cost").alias("_cost")
    )
    orders = D.latest(D.order_fields(D.valid_versions(landing[config.ORDERS])))
    order_keys = orders.select(F.col("object_id").alias("_ok"), F.lit(True).alias("_order_known"))
    order_lines = orders.select(F.col("object_id").alias("_lo"), F.inline("items"))
    per_product = order_lines.groupBy("_lo", F.col("product_id").alias("_lp")).agg(
        F.sum(F.col("quantity") * F.col("price")).alias("_line_cost")
    )
    j = per_line.join(D.growing(order_keys), per_line.order_id == order_keys._ok, "left")
    j = j.join(D.growing(per_product), (j.order_id == per_product._lo) & (j.product_id == per_product._lp), "left")
    issue = (
        F.when(F.col("_order_known").isNull(), F.lit("unknown_order"))
        .when(F.col("_lp").isNull(), F.lit("unknown_product"))
        .when(~F.col("_cost").eqNullSafe(F.col("_line_cost")), F.lit("cost_mismatch"))
        .when(F.col("_n") > 1, F.lit("duplicate_product"))
    )
    out = j.select("event_id", "order_id", "product_id", issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())


def order_line_price_mismatch(model: DetailModel) -> DataFrame:
    """Closed-order lines priced differently from the menu at the order time."""
    lines = model.closed_order_lines.where(F.col("active_from").isNotNull())
    price = F.col("price").cast("decimal(14,2)")
    out = lines.select(
        "order_key",
        "product_id",
        F.col("line_no").cast("int").alias("line_no"),
        price.alias("line_price"),
        F.col("menu_price").alias("menu_price"),
    )
    return out.where(F.col("line_price") != F.col("menu_price"))


def point_in_time_lookup(model: DetailModel) -> DataFrame:
    """Each closed-order line with the product version valid at the order time."""
    lines = model.closed_order_lines.where(F.col("active_from").isNotNull())
    return lines.select(
        "order_key",
        F.col("line_no").cast("int").alias("line_no"),
        "product_id",
        "active_from",
        F.col("menu_product_name").alias("product_name"),
        F.col("menu_price").alias("product_price"),
    )


def rejected_rows(model: DetailModel) -> DataFrame:
    """Rows that broke a rule on their way into a detail table, with all reasons.

    One row per target table, key and set of reasons, however often the row
    landed. Rows that only wait for another row are pending, not rejected.
    """
    key = F.col("object_id")
    facts = model.delivery_facts_checked
    found = {
        "dim_couriers": (model.courier_rejects, key),
        "dim_addresses": (model.address_rejects, key),
        "dim_timestamps": (model.timestamp_rejects, key),
        "dim_products": (model.product_rejects, F.col("product_id")),
        "dim_deliveries": (model.delivery_rejects, key),
        "fact_order_deliveries": (facts.where(F.size("fact_reasons") > 0).select("object_id", F.col("fact_reasons").alias("reasons")), key),
        "bonus_ranks": (staging.rank_rejects(model.landing[config.BONUS_RANKS]), F.col("id").cast("string")),
    }
    parts = [rows.select(F.lit(table).alias("table_name"), k.alias("row_key"), "reasons") for table, (rows, k) in found.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def detail_rejects(model: DetailModel, source: str) -> DataFrame:
    """Every rule that the documents of one landing table break on their way into the detail layer.

    ``source, object_id`` name the document, ``table_name, source_key`` the
    refused row. All versions of couriers and menus count, and the latest one of
    orders and deliveries. Rows that only wait for another row are not refused.
    """

    def broken(rows: DataFrame, table: str, key: str, *rules: tuple[Column, str]) -> DataFrame:
        reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in rules]))
        return rows.select(
            F.lit(source).alias("source"), "object_id", F.lit(table).alias("table_name"), F.col(key).alias("source_key"), F.explode(reasons).alias("reason")
        )

    long_key = F.char_length("object_id") > config.MAX_KEY_LEN
    if source == config.COURIERS:
        found = model.courier_rejects.select(
            F.lit(source).alias("source"), "object_id", F.lit("dim_couriers").alias("table_name"), F.col("object_id").alias("source_key"), F.explode("reasons").alias("reason")
        )
    elif source == config.RESTAURANTS:
        items = model.restaurant_versions.select("object_id", F.inline("menu")).where(F.col("product_id").isNotNull())
        found = broken(items, "dim_products", "product_id", (F.col("price") < 0, "negative_amount"), (F.col("price").isNull(), "bad_number"))
    elif source == config.ORDERS:
        readable = F.coalesce(D.in_year_range(F.col("order_ts")), F.lit(False))
        found = broken(model.latest_orders, "dim_timestamps", "object_id", (~readable, "bad_year"))
    else:
        rows = model.latest_deliveries.withColumn("addr", address_parts(F.col("address")))
        whole = F.col("addr.street_name").isNotNull() & F.col("addr.house_num").isNotNull() & F.col("addr.flat_num").isNotNull()
        amounts = [F.col(c) for c in ("rate", "sum", "tip_sum")]
        low, missing = reduce(Column.__or__, [F.coalesce(c < 0, F.lit(False)) for c in amounts]), reduce(Column.__or__, [c.isNull() for c in amounts])
        long_street = F.char_length("addr.street_name") > config.MAX_NAME_LEN
        found = broken(rows, "dim_addresses", "object_id", (~whole, "bad_address"), (long_street, "too_long"))
        found = found.unionByName(broken(rows, "dim_deliveries", "object_id", (long_key, "too_long")))
        found = found.unionByName(broken(rows, "fact_order_deliveries", "object_id", (low, "negative_amount"), (missing, "bad_number")))
    return found.distinct()


def row_accounting(landing: Landing, model: DetailModel) -> DataFrame:
    """Outcome counts per table; every landed row gets exactly one outcome.

    Outcomes, first that applies: rejected, duplicate, filtered (document time
    before the load's start), superseded (not its key's latest version),
    pending, loaded. A rejected row can be the latest version; text that is
    not valid JSON is no version.
    """
    since = F.lit(model.since).cast("timestamp_ntz")
    always = F.lit(True).alias("is_version")
    pending = model.pending.select("entity", F.col("entity_key").alias("_pk")).distinct()
    parts = []
    for table in CHECKED_TABLES:
        raw = landing[table]
        checked = checked_rows(landing, table)
        if table == config.BONUS_EVENTS:
            rows = raw.select(
                F.col("id").cast("string").alias("object_id"),
                F.col("event_ts").alias("loaded_at"),
                F.sha2(F.concat_ws("\u001f", F.col("id").cast("string"), F.col("event_ts").cast("string"), "event_type", "event_value"), 256).alias("row_hash"),
                F.lit(None).cast("timestamp_ntz").alias("doc_ts"),
                F.col("event_value").alias("object_value"),
                always,
            )
        elif table == config.BONUS_USERS:
            rows = raw.select(
                F.col("id").cast("string").alias("object_id"),
                F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                F.sha2(F.concat_ws("\u001f", F.col("id").cast("string"), "order_user_id"), 256).alias("row_hash"),
                F.lit(None).cast("timestamp_ntz").alias("doc_ts"),
                F.col("order_user_id").alias("object_value"),
                always,
            )
        else:
            v = D.parsed(raw, dedupe=False)
            upd = J.get_time("doc", "$.update_ts")
            rows = v.select(
                "object_id",
                "loaded_at",
                F.sha2(F.concat_ws("\u001f", "object_id", "object_value", F.col("loaded_at").cast("string")), 256).alias("row_hash"),
                F.coalesce(upd, F.col("loaded_at")).alias("doc_ts"),
                "object_value",
                F.col("doc").isNotNull().alias("is_version"),
            )
        # Exact copies collapse in one grouping (partially, before the
        # shuffle); the first copy gets an outcome, the rest are duplicates.
        rows = rows.groupBy("row_hash", "object_id", "loaded_at", "doc_ts", "object_value", "is_version").agg(
            F.count(F.lit(1)).alias("_n")
        )
        rejected = checked.where(F.size("reasons") > 0).select(F.col("row_hash").alias("_rh"), F.lit(True).alias("_rej"))
        rows = rows.join(rejected, rows.row_hash == rejected._rh, "left")
        filtered = F.coalesce(F.col("doc_ts") < since, F.lit(False))
        latest = (
            rows.where(F.col("is_version") & ~filtered)  # a rejected version still replaces older ones
            .groupBy("object_id")
            .agg(F.max(F.struct("doc_ts", "loaded_at", "object_value")).alias("_latest"))
            .select(F.col("object_id").alias("_lk"), "_latest")
        )
        rows = rows.join(D.growing(latest), rows.object_id == latest._lk, "left")
        entity = {config.ORDERS: "order", config.DELIVERIES: "delivery"}.get(table)
        if entity is not None:
            p = pending.where(F.col("entity") == entity).select("_pk", F.lit(True).alias("_pend"))
            rows = rows.join(D.growing(p), rows.object_id == p._pk, "left")
        else:
            rows = rows.withColumn("_pend", F.lit(None).cast("boolean"))
        is_latest = F.struct("doc_ts", "loaded_at", "object_value") == F.col("_latest")
        outcome = (
            F.when(F.col("_rej").isNotNull(), "rejected")
            .when(filtered, "filtered")
            .when(~F.coalesce(is_latest, F.lit(False)), "superseded")
            .when(F.col("_pend").isNotNull(), "pending")
            .otherwise("loaded")
        )
        first = rows.select(outcome.alias("outcome"), F.lit(1).cast("bigint").alias("n"))
        copies = rows.where(F.col("_rej").isNull() & (F.col("_n") > 1)).select(
            F.lit("duplicate").alias("outcome"), (F.col("_n") - 1).alias("n")
        )
        rejected_copies = rows.where(F.col("_rej").isNotNull() & (F.col("_n") > 1)).select(
            F.lit("rejected").alias("outcome"), (F.col("_n") - 1).alias("n")
        )
        counted = first.unionByName(copies).unionByName(rejected_copies)
        parts.append(
            counted.groupBy("outcome")
            .agg(F.sum("n").cast("bigint").alias("row_count"))
            .select(F.lit(table).alias("table_name"), "outcome", "row_count")
        )
    return reduce(DataFrame.unionByName, parts)
