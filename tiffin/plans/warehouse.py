"""The stored warehouse: staging, detail and mart layers loaded batch by batch.

One ``Warehouse.load(batch)`` call is one run of all three layers over a
batch of landed rows (a landing day, a stream's micro-batch, or everything
at once for a first load):

1. Staging appends the batch's new valid rows to each document table's
   history, quarantines invalid ones, and re-derives the current staged row
   of every key whose content changed. Replayed rows are ignored, and a
   refetch of equal content touches no table but the history.
2. The detail layer re-derives the dimension and fact rows of the changed
   keys only. Lookups go to the stored dimensions. Orders and deliveries
   that could not resolve a reference before are kept in a pending table and
   retried in every run; late bonus events and changed restaurant or product
   versions pull the orders they affect back in.
3. The marts are kept as sums per restaurant day and courier month. The
   detail layer writes down by how much each run changes them, so a period is
   restated from its stored sums and the difference, not from its facts.

Each layer can also run on its own. Staging and the detail layer keep what they
pass on by run; a layer starts after the run that its tables' cursors name, and
does nothing when nothing came since.

A table's partition is a hash bucket of its key or the month of a date; the old
months of changed orders and deliveries are found in their dimensions. A merge reads the partitions that may hold a touched key and writes
those where a row really differs; what a batch costs depends on the batch. All
cursors are committed after the data (see ``TableStore``). The driver only sees
partition numbers and one-row cursor values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import documents as J
from tiffin.operators.tables import PART, TableStore
from tiffin.plans import documents as D
from tiffin.plans import marts, quality, staging
from tiffin.plans.model import DetailModel
from tiffin.session import checkpoint_dir
from tiffin.sources.landing import ARRIVAL, Landing

DETAIL_TABLES = (
    "dim_users",
    "dim_couriers",
    "dim_addresses",
    "dim_timestamps",
    "dim_restaurants",
    "dim_products",
    "dim_orders",
    "dim_deliveries",
    "fact_order_deliveries",
    "fact_product_sales",
)
MART_TABLES = ("settlement_report", "courier_ledger")
EVENT_ORDERS = "event_orders"  # orders that newly staged bonus events refer to, by run
MENUS = "menus"  # products that restaurants ever listed, by run
SALES_CHANGES = "sales_changes"  # what each run adds to the sums of restaurant days
LEDGER_CHANGES = "ledger_changes"  # what each run adds to the sums of courier months, and renamed couriers
REJECTS = "detail_rejects"  # every rule broken by the current documents, with the rows refused for it
REPEAT = "repeat"  # marks rows of a history that only repeat what their key had already
STAGED = {
    config.ORDER_USERS: "stage_order_users",
    config.RESTAURANTS: "stage_restaurants",
    config.ORDERS: "stage_orders",
    config.COURIERS: "stage_couriers",
    config.DELIVERIES: "stage_deliveries",
}


def bucket(*cols: str, buckets: int) -> Column:
    """Hash bucket of key columns: the partition of a key-partitioned table."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def month_of(col: Column) -> Column:
    """yyyymm of a date or time: the partition of a period-partitioned table."""
    return (F.year(col) * 100 + F.month(col)).cast("int")


def _as_text(rows: DataFrame, column: str) -> Column:
    """A key column as text, times with microseconds."""
    is_time = rows.schema[column].dataType.typeName().startswith("timestamp")
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if is_time else F.col(column).cast("string")


def _total(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of every other column per key, in that column's own type."""
    measures = [f for f in rows.schema.fields if f.name not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])


def _difference(now: DataFrame, before: DataFrame | None, keys: list[str]) -> DataFrame:
    """What to add to the sums ``before`` to get those of ``now``; groups without a difference stay, with zeros."""
    if before is None:
        return now
    gone = before.select(*keys, *[(-F.col(f.name)).cast(f.dataType).alias(f.name) for f in before.schema.fields if f.name not in keys])
    return _total(now.unionByName(gone), keys)


@dataclass
class _Table:
    """A table's key, and what its partition follows from: a hash of ``by``, or the month of a date column."""

    key: tuple[str, ...]
    by: tuple[str, ...] = ()
    month: str = ""


TABLES = {
    "dim_users": _Table(("user_id",)),
    "dim_couriers": _Table(("courier_id",)),
    "dim_addresses": _Table(("street_name", "house_num", "flat_num")),
    "dim_timestamps": _Table(("ts",), month="ts"),
    "dim_restaurants": _Table(("restaurant_id", "active_from"), by=("restaurant_id",)),
    "dim_products": _Table(("product_id", "active_from"), by=("product_id",)),
    "dim_orders": _Table(("order_key",)),
    "dim_deliveries": _Table(("delivery_id",)),
    "fact_order_deliveries": _Table(("delivery_id", "order_key"), month="delivery_date"),
    "fact_product_sales": _Table(("order_key", "product_id"), month="order_date"),
    "pending": _Table(("entity", "entity_key", "missing"), by=("entity_key",)),
    "settlement_sums": _Table(tuple(marts.SETTLEMENT_KEYS), month="settlement_date"),
    "settlement_report": _Table(tuple(marts.SETTLEMENT_KEYS), month="settlement_date"),
    "courier_sums": _Table(tuple(marts.LEDGER_KEYS), month="ledger"),
    "courier_ledger": _Table(tuple(marts.LEDGER_KEYS), month="ledger"),
    **{name: _Table(("object_id",)) for name in STAGED.values()},
    REJECTS: _Table(("source", "object_id", "table_name", "source_key", "reason"), by=("object_id",)),
    "stage_bonus_users": _Table(("id",)),
    "stage_bonus_ranks": _Table(("id",)),
    "stage_bonus_events": _Table(("id",)),
}
#: The workflows that each document table feeds.
WORKFLOWS = {
    config.ORDER_USERS: ("dm_users",),
    config.RESTAURANTS: ("dm_restaurants", "dm_products"),
    config.ORDERS: ("dm_timestamps", "dm_orders"),
    config.COURIERS: ("dm_couriers",),
    config.DELIVERIES: ("dm_addresses", "dm_deliveries", "fct_order_deliveries"),
}
KEPT_DATES = {"fact_product_sales": ("order_date",)}  # stored beside the columns of the table itself
CHANGE = "_change"  # 1 for a row that came, -1 for one that went


class Warehouse:
    """Staging, detail and mart tables stored under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        since=config.DEFAULT_SINCE,
        buckets: int = 16,
        as_written: bool = False,
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.since = since
        self.buckets = buckets
        self.as_written = as_written
        self._new: dict[str, dict] = {}
        #: Per table that the last run merged into: its rows that came and went, marked by ``_change``.
        self.changes: dict[str, DataFrame] = {}
        self._refused: list[tuple[DataFrame, DataFrame]] = []

    # ------------------------------------------------------------- tables
    def table(self, name: str) -> DataFrame:
        """Current content of a stored table (uncommitted writes of this run included)."""
        meta = self._meta(name)
        return meta and self.store.read(name, meta)

    def _meta(self, name: str) -> dict | None:
        return self._new.get(name) or self.store.tables.get(name)

    def _part(self, name: str) -> Column:
        spec = TABLES[name]
        if spec.month == "ledger":
            return (F.col("settlement_year").cast("int") * 100 + F.col("settlement_month").cast("int")).cast("int")
        if spec.month:
            return month_of(F.col(spec.month))
        return bucket(*(spec.by or spec.key), buckets=self.buckets)

    def _fixed(self, df: DataFrame) -> DataFrame:
        """Rows of touched keys, computed once; several steps of a merge read them."""
        checkpoint_dir(self.spark)
        return df.checkpoint()

    def _parts_of(self, rows: DataFrame, part: Column) -> list[str]:
        """The partitions that rows belong to: a list no longer than the table has partitions."""
        return sorted(r[0] for r in rows.select(part.cast("string")).distinct().collect() if r[0] is not None)

    def _merge(self, name: str, new_rows: DataFrame, touched: DataFrame, on: list[str] | None = None, near: list[str] | None = None) -> None:
        """Replace the rows of the touched keys with ``new_rows``.

        ``touched`` holds the key columns ``on`` (default: the table key) of
        every key whose rows are replaced; keys without new rows disappear. Only
        partitions that may hold a touched key are read, and only those where a
        row differs are written. Which may hold one follows from ``on``, or is
        said by ``near`` for tables whose months are not part of the key.
        """
        part, meta = self._part(name), self._meta(name)
        if meta is None:
            self._new[name] = self.store.write(name, new_rows.withColumn(PART, part), None, spread=name not in STAGED.values())
            self.changes[name] = self.table(name).withColumn(CHANGE, F.lit(1))
            return
        on = on or list(TABLES[name].key)
        touched = self._fixed(touched.select(*on).distinct())
        if near is None:
            near = self._parts_of(touched, part)
            if not near:
                return
        old = self.store.read(name, meta, near)
        new_rows = self._fixed(new_rows.select(*old.columns))
        gone = old.join(touched, on, "left_semi").withColumn(CHANGE, F.lit(-1))
        both = gone.unionByName(new_rows.withColumn(CHANGE, F.lit(1)))
        change = self._fixed(both.groupBy(*old.columns).agg(F.sum(CHANGE).cast("int").alias(CHANGE)).where(F.col(CHANGE) != 0))
        self.changes[name] = change
        parts = self._parts_of(change, part)
        if parts:
            keep = self.store.read(name, meta, parts).join(touched, on, "left_anti").unionByName(new_rows)
            content = keep.withColumn(PART, part).where(F.col(PART).cast("string").isin(parts))
            self._new[name] = self.store.write(name, content, parts, meta)

    def _append(self, name: str, rows: DataFrame, label: Column | None = None, columns: tuple[str, ...] = (), spread: bool = True) -> None:
        """Add (some columns of) rows as new partitions of this run, one per label (append-only tables)."""
        run = F.lit(str(self.store.run))
        content = rows.select(*columns or rows.columns, (run if label is None else F.concat_ws("-", run, label)).alias(PART))
        self._new[name] = self.store.write(name, content, None if self._meta(name) is None else [], self._meta(name), spread)

    # ------------------------------------------------------------ staging
    def _stage(self, batch: Landing) -> None:
        """Stage one batch."""
        quarantined = []
        for table in config.DOCUMENT_TABLES:
            if table not in batch:
                continue
            rows = D.parsed(batch[table])
            # The few invalid rows are picked before copies are removed, so that the valid ones aren't shuffled for them.
            invalid = D.parsed(batch[table], dedupe=False).where(F.col("doc").isNull())
            quarantined.append(
                invalid.dropDuplicates(["object_id", "object_value", "loaded_at"]).select(
                    F.lit(table).alias("table_name"), "object_id", "object_value", "loaded_at",
                    F.lit("invalid_json").alias("reason"),
                )
            )
            self._stage_documents(table, rows.where(F.col("doc").isNotNull()))
        if config.BONUS_EVENTS in batch:
            ev = batch[config.BONUS_EVENTS].dropDuplicates(["id"])
            if (meta := self._meta("stage_bonus_events")) is not None:
                ev = self._fixed(ev)
                near = self._parts_of(ev, self._part("stage_bonus_events"))
                ev = ev.join(self.store.read("stage_bonus_events", meta, near).select("id"), "id", "left_anti")
            body = F.try_parse_json("event_value")
            ev = ev.withColumn("order_id", F.coalesce(
                F.try_variant_get(body, "$.order_id.$oid", "string"), F.try_variant_get(body, "$.order_id", "string")
            ))
            self._merge("stage_bonus_events", ev, ev.select("id"))
            came = self.changes.get("stage_bonus_events")
            if came is not None:
                orders = came.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("object_id"))
                self._append(EVENT_ORDERS, orders.distinct())
        if config.BONUS_USERS in batch:
            users = batch[config.BONUS_USERS].dropDuplicates(["id"])
            self._merge("stage_bonus_users", users, users.select("id"))
        if config.BONUS_RANKS in batch:
            ranks = staging.stage_bonus_ranks(batch[config.BONUS_RANKS])
            self._merge("stage_bonus_ranks", ranks, batch[config.BONUS_RANKS].select("id"))
            low = staging.rank_rejects(batch[config.BONUS_RANKS]).where(F.array_contains("reasons", "negative_amount"))
            text, source = F.col("id").cast("string"), F.lit(config.BONUS_RANKS).alias("source")
            self._refused.append((
                low.select(source, text.alias("object_id"), F.lit("stage_bonus_ranks").alias("table_name"), text.alias("source_key"), F.lit("negative_amount").alias("reason")),
                batch[config.BONUS_RANKS].select(source, text.alias("object_id")),
            ))
        if quarantined:
            rows = reduce(DataFrame.unionByName, quarantined)
            old = self.table("quarantine")
            if old is not None:  # a repeated batch brings the same rows again
                same = [rows[c].eqNullSafe(old[c]) for c in ("table_name", "object_id", "object_value", "loaded_at")]
                rows = rows.join(old, same, "left_anti")
            self._append("quarantine", rows)

    def _refuse(self, source: str, model: DetailModel, keys: DataFrame) -> None:
        """Note what is refused of some documents; what was noted of them before no longer holds."""
        self._refused.append((quality.detail_rejects(model, source), keys.select(F.lit(source).alias("source"), "object_id")))

    def _keep_rejects(self) -> None:
        if self._refused:
            rows, keys = (reduce(DataFrame.unionByName, x) for x in zip(*self._refused, strict=True))
            self._merge(REJECTS, rows.distinct(), keys, on=["source", "object_id"])
        self._refused = []

    def _stage_documents(self, table: str, valid: DataFrame) -> None:
        """Add a batch's valid rows to a table's history and stage the keys they change.

        A row that only repeats the content its key has already is kept, since a
        later one may turn out to lie between the two, but it changes nothing and
        no layer looks at its key.
        """
        history, staged = f"history_{table}", STAGED[table]
        key = bucket("object_id", buckets=self.buckets)
        if self._meta(history) is None:
            rows = valid.select("object_id", "object_value", "loaded_at")
            self._append(history, rows, key, spread=False)
            self._merge(staged, staging.stage_with_content(self.table(history), dedupe=False), rows.select("object_id"))
            return
        valid = self._fixed(valid.select("object_id", "object_value", "loaded_at", J.fingerprint("doc").alias("content")))
        near = self._parts_of(valid, key)
        if not near:
            return
        valid = valid.join(self._near(history, near), ["object_id", "object_value", "loaded_at"], "left_anti")
        known = self.store.read(staged, self._meta(staged), near).select(
            F.col("object_id").alias("_id"), F.col("content").alias("_content"), "seen_at"
        )
        # A document without a time of its own counts from its arrival, so a row from before the start says nothing.
        later = (F.col("loaded_at") >= F.col("seen_at")) & (F.col("seen_at") >= F.lit(self.since).cast("timestamp_ntz"))
        again = later & (F.col("content") == F.col("_content"))
        rows = self._fixed(valid.join(known, F.col("object_id") == F.col("_id"), "left").select(
            "object_id", "object_value", "loaded_at", F.coalesce(again, F.lit(False)).alias("again")
        ))
        if rows.isEmpty():
            return
        self._append(history, rows, F.concat_ws("-", key, F.when(F.col("again"), REPEAT)), ("object_id", "object_value", "loaded_at"))
        keys = rows.where(~F.col("again")).select("object_id").distinct()
        self._merge(staged, staging.stage_with_content(self._history(table, keys), dedupe=False), keys)

    def _near(self, history: str, buckets: list[str]) -> DataFrame:
        """The part of a document history that lies in some hash buckets."""
        meta, wanted = self._meta(history), set(buckets)
        return self.store.read(history, meta, [part for part in meta["parts"] if part.split("-")[1] in wanted])

    def _runs(self, name: str, after: int) -> list[str]:
        """Partitions of an append-only table with news from after a run."""
        parts = (self._meta(name) or {"parts": {}})["parts"]
        return [part for part in parts if int(part.split("-")[0]) > after and not part.endswith(REPEAT)]

    def _received(self, name: str, after: int) -> DataFrame | None:
        """News that an append-only table received after a run; None if there is no such table."""
        meta = self._meta(name)
        return meta and self.store.read(name, meta, self._runs(name, after))

    def _loaded_to(self, tables: tuple[str, ...]) -> int:
        """The last run whose rows all these tables hold."""
        return min(self.store.cursors.get(name, {}).get("last_run", 0) for name in tables)

    def _reached(self, tables: tuple[str, ...]) -> dict[str, dict]:
        """Cursors of tables that hold everything up to this run."""
        return {name: {"last_run": self.store.run} for name in tables}

    # ------------------------------------------------------------- detail
    def _history(self, table: str, keys: DataFrame | None) -> DataFrame:
        """All versions of some documents, or of all if ``keys`` is None."""
        if self._meta(f"history_{table}") is None:
            return self.spark.createDataFrame([], "object_id STRING, object_value STRING, loaded_at TIMESTAMP_NTZ")
        if keys is None:
            return self.table(f"history_{table}")
        near = self._parts_of(keys, bucket("object_id", buckets=self.buckets))
        return self._near(f"history_{table}", near).join(keys, "object_id", "left_semi")

    def _rows(self, name: str, keys: DataFrame | None) -> DataFrame:
        """A table's rows of some keys, read from the partitions that may hold them; all rows if ``keys`` is None."""
        if keys is None:
            return self.table(name)
        near = self._parts_of(keys, bucket(*keys.columns, buckets=self.buckets))
        return self.store.read(name, self._meta(name), near).join(keys, keys.columns, "left_semi")

    def _months(self, name: str, keys: DataFrame | None, date: str) -> list[str] | None:
        """The months that a table gives some keys; None for all."""
        return None if keys is None else self._parts_of(self._rows(name, keys), month_of(F.col(date)))

    def _dated(self, name: str, keys: DataFrame | None, months: list[str] | None) -> DataFrame:
        """A fact table's rows of some keys, read from the months that these are in."""
        rows = self.store.read(name, self._meta(name), months)
        return rows if keys is None else rows.join(keys, keys.columns, "left_semi")

    def _changed(self, name: str, *columns: str) -> DataFrame:
        """Different values in the rows of a table that this run changed."""
        change = self.changes.get(name)
        if change is None:
            return self.table(name).select(*columns).limit(0)
        return change.select(*columns).distinct()

    def _detail(self) -> dict[str, dict]:
        """Re-derive the detail rows of keys staged since the last detail run; returns the new cursors."""
        after = self._loaded_to(DETAIL_TABLES)
        sources = {table: f"history_{table}" for table in config.DOCUMENT_TABLES} | {config.BONUS_EVENTS: EVENT_ORDERS}
        if after and not any(self._runs(name, after) for name in sources.values()):
            return {}
        none = self.spark.createDataFrame([], "object_id STRING")

        def touched(table: str) -> DataFrame:
            rows = self._received(sources[table], after)
            return none if rows is None else rows.select("object_id").distinct()

        def model(tables: dict[str, DataFrame], **dims: DataFrame) -> DetailModel:
            return DetailModel(Landing(tables), since=self.since, materialize=False, dims=dims)

        def history(table: str, keys: DataFrame) -> DataFrame:
            return self._history(table, keys if after else None)

        users, couriers = touched(config.ORDER_USERS), touched(config.COURIERS)
        if not after or self._runs(sources[config.ORDER_USERS], after):
            m = model({config.ORDER_USERS: history(config.ORDER_USERS, users)})
            self._merge("dim_users", m.dim_users, users.select(F.col("object_id").alias("user_id")))
        if not after or self._runs(sources[config.COURIERS], after):
            m = model({config.COURIERS: history(config.COURIERS, couriers)})
            self._merge("dim_couriers", m.dim_couriers, couriers.select(F.col("object_id").alias("courier_id")))
            self._refuse(config.COURIERS, m, couriers)
        if not after or self._runs(sources[config.RESTAURANTS], after):
            self._restaurants(touched(config.RESTAURANTS), history, model)
        self._orders_and_deliveries(touched)
        staged = {t: self._rows(name, touched(t) if after else None) for t, name in STAGED.items() if self._meta(name)}
        return self._reached(DETAIL_TABLES) | self._document_cursors(staged)

    def _restaurants(self, touched: DataFrame, history, model) -> None:
        """Versions of restaurants, and of every product that these ever listed."""
        m = model({config.RESTAURANTS: history(config.RESTAURANTS, touched)})
        keys = touched.select(F.col("object_id").alias("restaurant_id"))
        self._merge("dim_restaurants", m.dim_restaurants, keys, on=["restaurant_id"])
        self._refuse(config.RESTAURANTS, m, touched)
        menus = m.restaurant_versions.select(F.col("object_id").alias("restaurant_id"), F.inline("menu"))
        self._append(MENUS, menus.where(F.col("product_id").isNotNull()).select("restaurant_id", "product_id").distinct())
        menus = self._received(MENUS, 0)
        products = menus.join(keys, "restaurant_id", "left_semi").select("product_id").distinct()
        # Other restaurants may sell these products too; a product's versions follow all its menus.
        sellers = menus.join(products, "product_id", "left_semi").select(F.col("restaurant_id").alias("object_id")).distinct()
        m = model({config.RESTAURANTS: history(config.RESTAURANTS, sellers)}, dim_restaurants=self.table("dim_restaurants"))
        self._merge("dim_products", m.dim_products.join(products, "product_id", "left_semi"), products, on=["product_id"])

    def _orders_and_deliveries(self, touched) -> None:
        """Orders, deliveries and both facts, and what their changes add to the marts' sums."""
        # Orders to re-derive: new versions, late bonus events, pending orders, and orders whose restaurant or
        # product versions changed.
        orders, deliveries = touched(config.ORDERS).union(touched(config.BONUS_EVENTS)), touched(config.DELIVERIES)
        first = self._meta("dim_orders") is None
        if not first:
            pending = self.table("pending")
            waiting = lambda entity, key: pending.where(F.col("entity") == entity).select(key.alias("object_id"))
            orders = orders.union(waiting("order", F.col("entity_key")))
            orders = orders.union(waiting("order_line", F.split("entity_key", r"\|").getItem(0)))
            deliveries = deliveries.union(waiting("delivery", F.col("entity_key")))
            for name, key in (("dim_restaurants", "restaurant_id"), ("dim_products", "product_id")):
                if self.changes.get(name) is not None and not self.changes[name].isEmpty():
                    of = self.table("dim_orders" if key == "restaurant_id" else "fact_product_sales")
                    orders = orders.union(of.join(self._changed(name, key), key, "left_semi").select(F.col("order_key").alias("object_id")))
        orders = self._fixed(orders.distinct())
        order_keys = orders.select(F.col("object_id").alias("order_key"))
        events = self.table("stage_bonus_events")
        if events is None:
            events = self.spark.createDataFrame([], "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING")
        elif not first:
            events = events.join(orders.withColumnRenamed("object_id", "order_id"), "order_id", "left_semi").drop("order_id")
        dims = {name: self.table(name) for name in ("dim_users", "dim_restaurants", "dim_products")}
        m = DetailModel(
            Landing({config.ORDERS: self._history(config.ORDERS, None if first else orders), config.BONUS_EVENTS: events}),
            since=self.since, as_written=self.as_written, dims=dims,
        )
        some = None if first else order_keys
        months = lambda: self._months("dim_orders", some, "order_ts")
        sums = lambda near: marts.settlement_sums(self._rows("dim_orders", some), self._dated("fact_product_sales", some, near))
        near = months() if not first else None
        before = None if first else sums(near)
        self._merge("dim_orders", m.dim_orders, order_keys)
        sales = m.sales.where(F.col("lines") > 0).select(
            "order_key", "product_id", "product_count", "product_price", "total_sum", "bonus_payment", "bonus_grant",
            F.col("settlement_date").alias("order_date"),
        )
        self._merge("fact_product_sales", sales, order_keys, on=["order_key"], near=near)
        self._append(SALES_CHANGES, _difference(sums(months()), before, marts.SETTLEMENT_KEYS))
        self._add_new("dim_timestamps", m.dim_timestamps)
        self._refuse(config.ORDERS, m, orders)

        # Deliveries to re-derive: new versions, pending ones, and those of orders that entered or left dim_orders.
        if not first:
            moved = self._changed("dim_orders", "order_key")
            of_orders = self.table("fact_order_deliveries").join(moved, "order_key", "left_semi")
            deliveries = deliveries.union(of_orders.select(F.col("delivery_id").alias("object_id")))
        deliveries = self._fixed(deliveries.distinct())
        delivery_keys = deliveries.select(F.col("object_id").alias("delivery_id"))
        md = DetailModel(
            Landing({config.DELIVERIES: self._history(config.DELIVERIES, None if first else deliveries)}),
            since=self.since, dims={"dim_couriers": self.table("dim_couriers"), "dim_orders": self.table("dim_orders")},
        )
        to_derive = None if first else delivery_keys
        delivered = lambda: self._months("dim_deliveries", to_derive, "delivery_date")
        rows = lambda near: marts.ledger_groups(self._dated("fact_order_deliveries", to_derive, near), self._rows("dim_deliveries", to_derive))
        near = delivered() if not first else None
        before = None if first else marts.ledger_sums(rows(near))
        self._add_new("dim_addresses", md.dim_addresses)
        self._merge("dim_deliveries", md.dim_deliveries, delivery_keys)
        self._merge("fact_order_deliveries", md.fact_order_deliveries, delivery_keys, on=["delivery_id"], near=near)
        change = _difference(marts.ledger_sums(rows(delivered())), before, marts.LEDGER_KEYS)
        if not first:  # a renamed courier changes the name in every month
            change = change.unionByName(self._changed("dim_couriers", "courier_id"), allowMissingColumns=True)
        self._append(LEDGER_CHANGES, change)

        self._refuse(config.DELIVERIES, md, deliveries)

        # Pending candidates of this run replace those of the touched keys.
        new_pending = m.pending.where(F.col("entity") != "delivery").unionByName(md.pending.where(F.col("entity") == "delivery"))
        keys = order_keys.select(F.lit("order").alias("entity"), F.col("order_key").alias("entity_key")).unionByName(
            delivery_keys.select(F.lit("delivery").alias("entity"), F.col("delivery_id").alias("entity_key"))
        ).unionByName(new_pending.select("entity", "entity_key"))
        if not first:
            lines = pending.where(F.col("entity") == "order_line")
            lines = lines.join(order_keys, F.split("entity_key", r"\|").getItem(0) == F.col("order_key"), "left_semi")
            keys = keys.unionByName(lines.select("entity", "entity_key"))
        self._merge("pending", new_pending, keys, on=["entity", "entity_key"])

    def _add_new(self, name: str, rows: DataFrame) -> None:
        """Add the rows that an insert-only table doesn't hold yet."""
        if self._meta(name) is not None:
            rows = self._fixed(rows)
            old = self.store.read(name, self._meta(name), self._parts_of(rows, self._part(name)))
            rows = rows.join(old, list(TABLES[name].key), "left_anti")
        self._merge(name, rows, rows)

    # -------------------------------------------------------------- marts
    def _marts(self) -> dict[str, dict]:
        """Add what changed since the last mart run to the stored sums and restate their periods; returns the new cursors."""
        after = self._loaded_to(MART_TABLES)
        if self._meta(SALES_CHANGES) is None or after and not any(self._runs(name, after) for name in (SALES_CHANGES, LEDGER_CHANGES)):
            return {}
        change = self._received(SALES_CHANGES, after)
        groups = self._add_sums("settlement_sums", change, "closed")
        report = marts.settlement_from_sums(self._groups("settlement_sums", groups), self.table("dim_restaurants"), self.as_written)
        self._merge("settlement_report", report, groups)

        change = self._received(LEDGER_CHANGES, after)
        groups = self._add_sums("courier_sums", change.where(F.col("n").isNotNull()), "n")
        renamed = change.where(F.col("n").isNull()).select("courier_id").distinct()
        groups = groups.union(self.table("courier_sums").join(renamed, "courier_id", "left_semi").select(*marts.LEDGER_KEYS)).distinct()
        groups = self._fixed(groups)
        ledger = marts.ledger_from_sums(self._groups("courier_sums", groups), self.table("dim_couriers"), self.as_written)
        self._merge("courier_ledger", ledger, groups)
        day = self.table("settlement_report").select(F.max("settlement_date").cast("string").alias("value"))
        month = F.max(F.make_date(F.col("settlement_year").cast("int"), F.col("settlement_month").cast("int"), F.lit(1)))
        month = self.table("courier_ledger").select(month.cast("string").alias("value"))
        return self._reached(MART_TABLES) | self._latest("last_ts", {("dm_settlement_report",): day, ("dm_courier_ledger",): month})

    # ------------------------------------------------------------ cursors
    def _latest(self, field: str, values: dict[tuple[str, ...], DataFrame]) -> dict[str, dict]:
        """Cursors of workflows, from a table of one value each; workflows without one get none."""
        rows = [v.select(F.lit(i).alias("i"), F.col("value").cast("string")) for i, v in enumerate(values.values())]
        found = dict(tuple(r) for r in reduce(DataFrame.union, rows).collect()) if rows else {}  # one row per workflow
        return {name: {field: found[i]} for i, names in enumerate(values) for name in names if found[i] is not None}

    def _document_cursors(self, staged: dict[str, DataFrame]) -> dict[str, dict]:
        """The latest document time that each detail workflow has worked on.

        These tell people how far a table has come. Loads start from run numbers,
        so a late document below its cursor is loaded all the same.
        """
        start = F.lit(self.since).cast("timestamp_ntz")
        values = {}
        for table, rows in staged.items():
            rows, latest = rows.where(F.col("update_ts") >= start), F.date_format(F.max("update_ts"), "yyyy-MM-dd HH:mm:ss").alias("value")
            values[WORKFLOWS[table]] = rows.select(latest)
            if table == config.ORDERS:
                values[("fct_product_sales",)] = rows.where(F.get_json_object("object_value", "$.final_status") == "CLOSED").select(latest)
        found = self._latest("last_update_ts", values)
        return {name: max(cursor, self.store.cursors.get(name, cursor), key=lambda c: c["last_update_ts"]) for name, cursor in found.items()}

    def _id_cursors(self) -> dict[str, dict]:
        """The largest id staged of each bonus table that this run added to."""
        names = {(t,): f"stage_{t.replace('system', '')}" for t in (config.BONUS_USERS, config.BONUS_RANKS, config.BONUS_EVENTS)}
        came = {t: self.changes[name].where(F.col(CHANGE) > 0).select(F.max("id").alias("value")) for t, name in names.items() if name in self.changes}
        old = lambda name: int(self.store.cursors.get(name, {}).get("last_id", -1))
        return {name: {"last_id": str(max(int(c["last_id"]), old(name)))} for name, c in self._latest("last_id", came).items()}

    def layer_cursors(self) -> DataFrame:
        """``workflow_key, field, value`` of the cursor that each bonus, detail and mart workflow has stored."""
        names = [config.BONUS_USERS, config.BONUS_RANKS, config.BONUS_EVENTS, "fct_product_sales", "dm_settlement_report", "dm_courier_ledger"]
        names += [name for workflows in WORKFLOWS.values() for name in workflows]
        rows = [(name, field, value) for name in names for field, value in self.store.cursors.get(name, {}).items()]
        return self.spark.createDataFrame(rows, "workflow_key STRING, field STRING, value STRING")

    def _add_sums(self, name: str, change: DataFrame, count: str) -> DataFrame:
        """Add changes to the stored sums of their groups; a group whose ``count`` falls to 0 goes. Returns the groups."""
        keys = list(TABLES[name].key)
        change = self._fixed(_total(change, keys))
        groups = change.select(*keys)
        sums = change if self._meta(name) is None else _total(self._groups(name, groups).unionByName(change), keys)
        self._merge(name, sums.where(F.col(count) > 0), groups)
        return groups

    def _groups(self, name: str, groups: DataFrame) -> DataFrame:
        """Stored sums of some groups, read from their months only."""
        return self.store.read(name, self._meta(name), self._parts_of(groups, self._part(name))).join(groups, groups.columns, "left_semi")

    # ---------------------------------------------------------------- run
    def load(self, batch: Landing, arrival_to: dt.datetime | None = None, layers=("stage", "detail", "marts")) -> None:
        """One run over a batch of landed rows: staging, then (by default) detail and marts."""
        self._new, self.changes, self._refused = {}, {}, []
        self.store.begin()
        self._stage(batch)
        reached = self._later_layers(layers)
        self.store.commit(self._new, self._cursors(batch, arrival_to) | self._id_cursors() | reached)
        self._new = {}

    def run(self, *layers: str) -> bool:
        """Bring "detail", "marts" or both up to date from stored tables; False if nothing was new."""
        self._new, self.changes, self._refused = {}, {}, []
        self.store.begin()
        reached = self._later_layers(layers)
        if reached:
            self.store.commit(self._new, reached)
        self._new = {}
        return bool(reached)

    def _later_layers(self, layers: tuple[str, ...]) -> dict[str, dict]:
        reached = self._detail() if "detail" in layers else {}
        self._keep_rejects()
        return reached | (self._marts() if "marts" in layers else {})

    def _cursors(self, batch: Landing, arrival_to) -> dict[str, dict]:
        """Cursors after this batch: the latest arrival and, for the bonus tables, the largest id staged."""
        out, maxima = {}, []
        for table in (*config.DOCUMENT_TABLES, config.BONUS_EVENTS, config.BONUS_USERS, config.BONUS_RANKS):
            if table not in batch:
                continue
            arrival = F.max(ARRIVAL[table]) if table in ARRIVAL else F.lit(None)
            largest = F.lit(None) if table in config.DOCUMENT_TABLES else F.max("id")
            maxima.append(batch[table].agg(
                F.lit(table).alias("table"), arrival.cast("timestamp_ntz").cast("string").alias("last_loaded_at"),
                largest.cast("bigint").alias("last_id"),
            ))
        for row in reduce(DataFrame.union, maxima).collect() if maxima else []:  # one row per table
            cursor = dict(self.store.cursors.get(f"{row['table']}_load", {}))
            for field in ("last_loaded_at", "last_id"):
                if row[field] is not None and (field not in cursor or row[field] > cursor[field]):
                    cursor[field] = row[field]
            if cursor:
                out[f"{row['table']}_load"] = cursor
        if arrival_to is not None:
            out["warehouse_batches"] = {"last_batch_to": arrival_to.isoformat(sep=" ")}
        return out

    # ------------------------------------------------------------ results
    def changed_keys(self) -> DataFrame:
        """``table_name, row_key, change`` for each detail and mart row that the last run added, changed or removed."""
        out = self.spark.createDataFrame([], "table_name STRING, row_key STRING, change STRING")
        for name in (*DETAIL_TABLES, *MART_TABLES):
            if name not in self.changes:
                continue
            rows, key = self.changes[name].drop(*KEPT_DATES.get(name, ())), list(TABLES[name].key)
            rows = rows.groupBy(*[c for c in rows.columns if c != CHANGE]).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)
            text = F.concat_ws("|", *[F.coalesce(_as_text(rows, c), F.lit("")) for c in key])
            change = F.when(F.min(CHANGE) > 0, "insert").when(F.max(CHANGE) < 0, "delete").otherwise("update")
            out = out.unionByName(rows.groupBy(text.alias("row_key")).agg(change.alias("change")).withColumn("table_name", F.lit(name)))
        return out

    def statistics(self) -> DataFrame:
        """(table_name, partition, row_count) of every stored partition.

        Counts are refreshed for the partitions each run rewrites and kept in
        the commit, so reading them scans no table.
        """
        rows = self.store.statistics()
        return self.spark.createDataFrame(rows, "table_name STRING, partition STRING, row_count BIGINT")

    def _counts(self, names) -> DataFrame:
        stats = self.statistics().where(F.col("table_name").isin(list(names)))
        known = self.spark.createDataFrame([(n,) for n in names if self.store.has(n)], "table_name STRING")
        totals = stats.groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))
        return known.join(totals, "table_name", "left").select(
            "table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")
        )

    def detail_counts(self) -> DataFrame:
        """(table_name, row_count) of every detail table."""
        return self._counts(DETAIL_TABLES)

    def mart_counts(self) -> DataFrame:
        """(table_name, row_count) of both marts."""
        return self._counts(MART_TABLES)
