"""The detail layer: dimensions and facts computed from landed documents.

``DetailModel`` derives every dimension and fact from a ``Landing`` as pure
DataFrame transformations. Each property is a lazy plan; plans that share a
subplan (the latest order versions feed timestamps, orders and sales) reuse
the same exchange when combined in one query.

Rows that break a rule are returned by the ``*_rejects`` properties with
their reasons; rows whose references have not arrived are listed by
``pending`` and retried by incremental runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import money
from tiffin.functions.parsing import address_parts, name_parts
from tiffin.plans import documents as D
from tiffin.session import checkpoint_dir
from tiffin.sources.landing import Landing


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Sorted array of the names of the checks that fail (condition true)."""
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks])))


def scd2_versions(changes: DataFrame, key: str, first_from, open_end) -> DataFrame:
    """Close and open versions from a key's ordered change points.

    ``changes`` holds one row per kept change with ``key``, ``_seq`` (a
    sortable struct) and ``doc_ts``. The first change of a key is backdated
    to ``first_from``; each version ends where the next starts, and the last
    stays open until ``open_end``. Intervals are half-open.
    """
    w = Window.partitionBy(key).orderBy("_seq")
    start = F.when(F.row_number().over(w) == 1, _ts(first_from)).otherwise(F.col("doc_ts"))
    versions = changes.withColumn("active_from", start)
    return versions.withColumn(
        "active_to", F.coalesce(F.lead("active_from").over(w), _ts(open_end))
    )


def keep_changes(df: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Rows whose tracked columns differ from the key's previous row.

    ``df`` carries ``_seq``, the order of a key's rows. Because an unchanged
    row leaves the open version as it is, comparing with the immediately
    preceding row is the same as comparing with the open version.
    """
    w = Window.partitionBy(key).orderBy("_seq")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("_seq").over(w).isNull()
    return df.withColumn("_keep", first | changed).where("_keep").drop("_keep")


class DetailModel:
    """Dimensions, facts and marts over all rows of a landing set."""

    def __init__(
        self,
        landing: Landing,
        since=config.DEFAULT_SINCE,
        first_from=config.FIRST_FROM,
        open_end=config.OPEN_END,
        as_written: bool = False,
        materialize: bool = True,
        dims: dict[str, DataFrame] | None = None,
    ):
        self.landing = landing
        # Stored dimensions to resolve lookups against instead of deriving
        # them from ``landing``: an incremental run derives only the keys its
        # batch touches and looks everything else up in the stored tables.
        self.dims = dict(dims or {})
        self.since = since
        self.first_from = first_from
        self.open_end = open_end
        self.as_written = as_written
        self.materialize = materialize

    def _shared(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate that several dimensions and facts read.

        Each consumer prunes different columns, so Spark cannot reuse one
        exchange for all of them and would parse the documents once per
        consumer. A reliable checkpoint (in the session's shared checkpoint
        folder) parses them once and also cuts the lineage, so a lost
        executor does not send the job back to the raw JSON.
        """
        if not self.materialize:
            return df
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    # ----------------------------------------------------------- documents
    def _versions(self, table: str, fields) -> DataFrame:
        """Typed versions of every landed row, flagged ``usable``.

        Exact copies cannot change a latest version, a first version or a
        change point, so the detail layer skips the copy-removing shuffle.
        """
        return fields(D.usable_versions(self.landing[table], self.since))

    def _usable(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("usable")).drop("usable")

    @cached_property
    def user_versions(self) -> DataFrame:
        return self._usable(self._versions(config.ORDER_USERS, D.user_fields))

    @cached_property
    def restaurant_versions(self) -> DataFrame:
        return self._shared(self._usable(self._versions(config.RESTAURANTS, D.restaurant_fields)))

    @cached_property
    def order_versions(self) -> DataFrame:
        return self._versions(config.ORDERS, D.order_fields)

    @cached_property
    def courier_versions(self) -> DataFrame:
        return self._usable(self._versions(config.COURIERS, D.courier_fields))

    @cached_property
    def delivery_versions(self) -> DataFrame:
        return self._versions(config.DELIVERIES, D.delivery_fields)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return self._shared(D.latest(self.order_versions, flag="usable").drop("object_value"))

    @cached_property
    def latest_deliveries(self) -> DataFrame:
        return self._shared(D.latest(self.delivery_versions, flag="usable").drop("object_value"))

    # ---------------------------------------------------------- dimensions
    @cached_property
    def dim_users(self) -> DataFrame:
        """Insert-only: name and login from each user's earliest usable version."""
        if "dim_users" in self.dims:
            return self.dims["dim_users"]
        first = self.user_versions.groupBy("object_id").agg(
            F.min_by(F.struct("name", "login"), D.version_order()).alias("v")
        )
        return first.select(
            F.col("object_id").alias("user_id"),
            F.col("v.name").alias("user_name"),
            F.col("v.login").alias("user_login"),
        )

    @cached_property
    def _courier_checked(self) -> DataFrame:
        parts = name_parts(F.col("name"))
        df = self.courier_versions.withColumn("parts", parts)
        reasons = _reasons(
            (F.col("parts.surname").isNull(), "bad_name"),
            (
                (F.char_length("object_id") > config.MAX_KEY_LEN)
                | (F.char_length("parts.name") > config.MAX_NAME_LEN)
                | (F.char_length("parts.surname") > config.MAX_NAME_LEN),
                "too_long",
            ),
        )
        return df.withColumn("reasons", reasons)

    @cached_property
    def dim_couriers(self) -> DataFrame:
        """Latest courier version that passes the checks, name split in two."""
        if "dim_couriers" in self.dims:
            return self.dims["dim_couriers"]
        ok = self._courier_checked.where(F.size("reasons") == 0)
        last = D.latest(ok.select("object_id", "object_value", "loaded_at", "doc_ts", "parts"))
        return last.select(
            F.col("object_id").alias("courier_id"),
            F.col("parts.name").alias("courier_name"),
            F.col("parts.surname").alias("courier_surname"),
        )

    @cached_property
    def courier_rejects(self) -> DataFrame:
        return self._courier_checked.where(F.size("reasons") > 0).select(
            "object_id", "loaded_at", "reasons"
        )

    @cached_property
    def _delivery_checked(self) -> DataFrame:
        df = self.latest_deliveries.withColumn("addr", address_parts(F.col("address")))
        return df

    @cached_property
    def dim_addresses(self) -> DataFrame:
        """Distinct parsed addresses of the latest delivery versions."""
        ok = self._delivery_checked.where(F.col("addr.ok"))
        return ok.select("addr.street_name", "addr.house_num", "addr.flat_num").distinct()

    @cached_property
    def address_rejects(self) -> DataFrame:
        bad = self._delivery_checked.where(~F.col("addr.ok"))
        return bad.select("object_id", "loaded_at", "address", F.array(F.lit("bad_address")).alias("reasons"))

    @cached_property
    def _order_times(self) -> DataFrame:
        return self.latest_orders.where(F.col("order_ts").isNotNull()).select(
            "object_id", "loaded_at", F.col("order_ts").alias("ts")
        )

    @cached_property
    def dim_timestamps(self) -> DataFrame:
        """Distinct order times with their calendar parts."""
        ts = self._order_times.where(D.in_year_range(F.col("ts"))).select("ts").distinct()
        return ts.select(
            "ts",
            F.year("ts").cast("smallint").alias("year"),
            F.month("ts").cast("smallint").alias("month"),
            F.dayofmonth("ts").cast("smallint").alias("day"),
            F.date_format("ts", "HH:mm:ss").alias("time"),
            F.to_date("ts").alias("date"),
        )

    @cached_property
    def timestamp_rejects(self) -> DataFrame:
        bad = self._order_times.where(~D.in_year_range(F.col("ts")))
        return bad.select("object_id", "loaded_at", "ts", F.array(F.lit("bad_year")).alias("reasons"))

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        """Versioned by name: a rename closes the open version at its update time."""
        if "dim_restaurants" in self.dims:
            return self.dims["dim_restaurants"]
        df = self.restaurant_versions.select(
            "object_id", "name", "doc_ts", D.version_order().alias("_seq")
        )
        kept = keep_changes(df, "object_id", ["name"])
        versions = scd2_versions(kept, "object_id", self.first_from, self.open_end)
        return versions.select(
            F.col("object_id").alias("restaurant_id"),
            F.col("name").alias("restaurant_name"),
            "active_from",
            "active_to",
        )

    @cached_property
    def _menu_items(self) -> DataFrame:
        """Menu items of every usable restaurant version, with its version."""
        items = self.restaurant_versions.select(
            F.col("object_id").alias("restaurant_id"),
            "doc_ts",
            D.version_order().alias("_rseq"),
            F.inline("menu"),
        )
        rv = self.dim_restaurants.select(
            F.col("restaurant_id").alias("_rid"),
            F.col("active_from").alias("restaurant_active_from"),
            F.col("active_to").alias("_rto"),
        )
        cond = (
            (items.restaurant_id == rv._rid)
            & (rv.restaurant_active_from <= items.doc_ts)
            & (items.doc_ts < rv._rto)
        )
        return items.join(rv, cond, "left").drop("_rid", "_rto")

    @cached_property
    def product_rejects(self) -> DataFrame:
        bad = self._menu_items.where(F.col("price").isNull() | (F.col("price") < 0))
        return bad.select(
            "product_id",
            "restaurant_id",
            "doc_ts",
            F.when(F.col("price") < 0, F.array(F.lit("negative_amount")))
            .otherwise(F.array(F.lit("bad_number")))
            .alias("reasons"),
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        """Versioned menu products tied to the restaurant version they belong to."""
        if "dim_products" in self.dims:
            return self.dims["dim_products"]
        items = self._menu_items.where(
            F.col("price").isNotNull() & (F.col("price") >= 0) & F.col("product_id").isNotNull()
        ).select(
            "product_id",
            "restaurant_id",
            "restaurant_active_from",
            "product_name",
            money.cents(F.col("price")).alias("product_price"),
            "doc_ts",
            F.struct("_rseq", "restaurant_id", "item_no").alias("_seq"),
        )
        tracked = ["product_name", "product_price", "restaurant_id", "restaurant_active_from"]
        kept = keep_changes(items, "product_id", tracked)
        versions = scd2_versions(kept, "product_id", self.first_from, self.open_end)
        return versions.select(
            "product_id",
            "restaurant_id",
            "restaurant_active_from",
            "product_name",
            "product_price",
            "active_from",
            "active_to",
        )

    @cached_property
    def _orders_resolved(self) -> DataFrame:
        """Latest order versions with each lookup resolved or marked missing."""
        o = self.latest_orders
        users = self.dim_users.select(F.col("user_id").alias("_uid"), F.lit(True).alias("_user_ok"))
        rv = self.dim_restaurants.select(
            F.col("restaurant_id").alias("_rid"),
            F.col("active_from").alias("restaurant_active_from"),
            F.col("active_to").alias("_rto"),
        )
        o = o.join(D.growing(users), o.user_id == users._uid, "left")
        cond = (o.restaurant_id == rv._rid) & (rv.restaurant_active_from <= o.order_ts) & (o.order_ts < rv._rto)
        o = o.join(rv, cond, "left")
        ts_ok = F.col("order_ts").isNotNull() & D.in_year_range(F.col("order_ts"))
        missing = F.array_compact(
            F.array(
                F.when(F.col("_user_ok").isNull(), F.lit("user")),
                F.when(F.col("restaurant_active_from").isNull(), F.lit("restaurant_version")),
                F.when(~F.coalesce(ts_ok, F.lit(False)), F.lit("timestamp")),
            )
        )
        return o.withColumn("missing", missing).drop("_uid", "_user_ok", "_rid", "_rto")

    @cached_property
    def dim_orders(self) -> DataFrame:
        """Orders whose user, time and restaurant version all resolve."""
        if "dim_orders" in self.dims:
            return self.dims["dim_orders"]
        ok = self._orders_resolved.where(F.size("missing") == 0)
        return ok.select(
            F.col("object_id").alias("order_key"),
            "user_id",
            "restaurant_id",
            "restaurant_active_from",
            "order_ts",
            F.col("final_status").alias("order_status"),
        )

    @cached_property
    def _deliveries_resolved(self) -> DataFrame:
        d = self._delivery_checked
        couriers = self.dim_couriers.select(F.col("courier_id").alias("_cid"), F.lit(True).alias("_courier_ok"))
        d = d.join(couriers, d.courier_id == couriers._cid, "left")
        too_long = F.char_length("object_id") > config.MAX_KEY_LEN
        reasons = _reasons(
            (too_long, "too_long"),
            (F.col("delivery_ts").isNull(), "bad_time"),
        )
        missing = F.array_compact(
            F.array(
                F.when(F.col("_courier_ok").isNull(), F.lit("courier")),
                F.when(~F.col("addr.ok"), F.lit("address")),
            )
        )
        return d.withColumn("reasons", reasons).withColumn("missing", missing).drop("_cid", "_courier_ok")

    @cached_property
    def delivery_rejects(self) -> DataFrame:
        return self._deliveries_resolved.where(F.size("reasons") > 0).select("object_id", "loaded_at", "reasons")

    @cached_property
    def dim_deliveries(self) -> DataFrame:
        """Deliveries whose courier and parsed address resolve."""
        ok = self._deliveries_resolved.where((F.size("reasons") == 0) & (F.size("missing") == 0))
        return ok.select(
            F.col("object_id").alias("delivery_id"),
            "courier_id",
            "addr.street_name",
            "addr.house_num",
            "addr.flat_num",
            F.date_trunc("second", "delivery_ts").cast("timestamp_ntz").alias("delivery_date"),
        )

    @cached_property
    def delivery_facts_checked(self) -> DataFrame:
        """Resolved deliveries with the rules their amounts break in ``fact_reasons``."""
        d = self._deliveries_resolved.where((F.size("reasons") == 0) & (F.size("missing") == 0))
        orders = self.dim_orders.select(F.col("order_key").alias("_ok"), F.lit(True).alias("_order_ok"))
        d = d.join(D.growing(orders), d.order_id == orders._ok, "left")
        checks = _reasons(
            (F.col("rate").isNull() | F.col("sum").isNull() | F.col("tip_sum").isNull(), "bad_number"),
            ((F.col("rate") < 0) | (F.col("sum") < 0) | (F.col("tip_sum") < 0), "negative_amount"),
        )
        return d.withColumn("fact_reasons", checks)

    @cached_property
    def fact_order_deliveries(self) -> DataFrame:
        """Rating, tip and order sum per delivery whose order is known."""
        d = self.delivery_facts_checked.where(F.col("_order_ok") & (F.size("fact_reasons") == 0))
        return d.select(
            F.col("object_id").alias("delivery_id"),
            F.col("order_id").alias("order_key"),
            F.date_trunc("second", "delivery_ts").cast("timestamp_ntz").alias("delivery_date"),
            F.col("rate").cast("smallint").alias("rate"),
            money.cents(F.col("sum")).alias("order_total_sum"),
            money.cents(F.col("tip_sum")).alias("tip_sum"),
        )

    @cached_property
    def ledger_rows(self) -> DataFrame:
        """Delivery facts with their courier, year and month, for the ledger."""
        d = self.delivery_facts_checked.where(F.col("_order_ok") & (F.size("fact_reasons") == 0))
        date = F.date_trunc("second", "delivery_ts").cast("timestamp_ntz")
        return d.select(
            F.col("object_id").alias("delivery_id"),
            "courier_id",
            F.year(date).cast("smallint").alias("settlement_year"),
            F.month(date).cast("smallint").alias("settlement_month"),
            F.col("rate").cast("smallint").alias("rate"),
            money.cents(F.col("sum")).alias("order_total_sum"),
            money.cents(F.col("tip_sum")).alias("tip_sum"),
        )

    # --------------------------------------------------------------- sales
    @cached_property
    def _closed_orders(self) -> DataFrame:
        return self._orders_resolved.where(
            (F.size("missing") == 0) & (F.col("final_status") == F.lit("CLOSED"))
        ).select(
            F.col("object_id").alias("order_key"), "restaurant_id", "restaurant_active_from", "order_ts", "items"
        )

    @cached_property
    def _product_versions(self) -> DataFrame:
        return self.dim_products.select(
            F.col("product_id").alias("_pid"),
            F.col("active_from"),
            F.col("active_to").alias("_pto"),
            F.col("product_name").alias("menu_product_name"),
            F.col("product_price").alias("menu_price"),
        )

    def _with_product_version(self, lines: DataFrame) -> DataFrame:
        pv = self._product_versions
        cond = (lines.product_id == pv._pid) & (pv.active_from <= lines.order_ts) & (lines.order_ts < pv._pto)
        return lines.join(D.growing(pv), cond, "left").drop("_pid", "_pto")

    @cached_property
    def closed_order_lines(self) -> DataFrame:
        """Every order line of closed orders, with the product version at order time."""
        lines = self._closed_orders.select("order_key", "order_ts", F.inline("items"))
        return self._with_product_version(lines)

    @cached_property
    def bonus_lines(self) -> DataFrame:
        """Bonus paid and granted per order and product, over all transactions."""
        ev = D.bonus_transactions(self.landing[config.BONUS_EVENTS])
        lines = ev.select("id", "order_id", F.inline("payments"))
        return lines.groupBy("order_id", "product_id").agg(
            F.sum("bonus_payment").alias("bonus_payment"),
            F.sum("bonus_grant").alias("bonus_grant"),
            F.count_distinct("id").alias("events"),
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Per closed order and product: counts, sums and bonuses, with the order's
        restaurant version and day.

        Orders without a usable line keep one row with ``lines = 0``, so a
        restaurant-day whose orders have no sales still appears in the report.
        Grouping by (order, product) matches the bonus lines' partitioning,
        so their join needs no further exchange.
        """
        c = self._closed_orders
        lines = c.select(
            "order_key", "restaurant_id", "restaurant_active_from", "order_ts", F.explode_outer("items").alias("it")
        ).select(
            "order_key",
            "restaurant_id",
            "restaurant_active_from",
            "order_ts",
            F.col("it.product_id").alias("product_id"),
            F.col("it.quantity").alias("quantity"),
            F.col("it.price").alias("price"),
        )
        lines = self._with_product_version(lines)
        usable = F.col("active_from").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
        per_product = lines.groupBy("order_key", "product_id").agg(
            F.first("restaurant_id").alias("restaurant_id"),
            F.first("restaurant_active_from").alias("restaurant_active_from"),
            F.first("order_ts").alias("order_ts"),
            F.count(F.when(usable, 1)).alias("lines"),
            F.sum(F.when(usable, F.col("quantity"))).alias("product_count"),
            F.max(F.when(usable, F.col("price"))).alias("price"),
            F.sum(F.when(usable, F.col("quantity") * F.col("price"))).alias("total"),
        )
        bonus = self.bonus_lines.select(
            F.col("order_id").alias("_bo"),
            F.col("product_id").alias("_bp"),
            F.col("bonus_payment").alias("_pay"),
            F.col("bonus_grant").alias("_grant"),
        )
        cond = (per_product.order_key == bonus._bo) & (per_product.product_id == bonus._bp)
        j = per_product.join(D.growing(bonus), cond, "left")
        pay, grant = F.coalesce("_pay", money.dec(0)), F.coalesce("_grant", money.dec(0))
        if self.as_written:
            pay, grant = grant, pay
        return j.select(
            "order_key",
            "product_id",
            "restaurant_id",
            "restaurant_active_from",
            F.to_date("order_ts").alias("settlement_date"),
            "lines",
            F.round("product_count").cast("int").alias("product_count"),
            money.cents(F.col("price")).alias("product_price"),
            money.cents(F.col("total")).alias("total_sum"),
            money.cents(pay).alias("bonus_payment"),
            money.cents(grant).alias("bonus_grant"),
        )

    @cached_property
    def fact_product_sales(self) -> DataFrame:
        """One row per product of each closed order, with its bonuses."""
        return self.sales.where(F.col("lines") > 0).select(
            "order_key", "product_id", "product_count", "product_price", "total_sum", "bonus_payment", "bonus_grant"
        )

    # ------------------------------------------------------------- pending
    @cached_property
    def pending(self) -> DataFrame:
        """(entity, entity_key, missing) for every lookup a candidate fails."""
        orders = self._orders_resolved.select(
            F.lit("order").alias("entity"), F.col("object_id").alias("entity_key"), F.explode("missing").alias("missing")
        )
        dl = self._deliveries_resolved.where(F.size("reasons") == 0)
        dl_missing = dl.select(F.lit("delivery").alias("entity"), F.col("object_id").alias("entity_key"), F.explode("missing").alias("missing"))
        known = self.dim_orders.select(F.col("order_key").alias("_ok"))
        no_order = dl.join(D.growing(known), dl.order_id == known._ok, "left_anti").select(
            F.lit("delivery").alias("entity"), F.col("object_id").alias("entity_key"), F.lit("order").alias("missing")
        )
        lines = self.closed_order_lines.where(F.col("active_from").isNull()).select(
            F.lit("order_line").alias("entity"),
            F.concat_ws("|", "order_key", "product_id").alias("entity_key"),
            F.lit("product_version").alias("missing"),
        )
        return orders.unionByName(dl_missing).unionByName(no_order).unionByName(lines).distinct()
