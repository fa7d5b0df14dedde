"""The stored warehouse: batched loads equal one load; replays change nothing."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import oracle
from builders import courier, delivery, doc_rows, landing, order, restaurant, user
from tiffin import config
from tiffin import queries as Q
from tiffin.operators.tables import PART, TableStore
from tiffin.plans import marts
from tiffin.plans.warehouse import DETAIL_TABLES, REJECTS, Warehouse
from tiffin.sources.landing import ARRIVAL, Landing


def same(a, b) -> bool:
    return oracle.normalized(tuple(r) for r in a.collect()) == oracle.normalized(tuple(r) for r in b.collect())


def test_yearly_batches_equal_one_load(spark, small, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for batch, end in Q.arrival_batches(Landing.from_dir(spark, small), "year"):
        wh.load(batch, arrival_to=end)
    for name in DETAIL_TABLES:
        ref = getattr(Q, name)(spark, small)
        assert same(wh.table(name).select(*ref.columns), ref), name
    assert same(wh.table("settlement_report").select(*marts.SETTLEMENT_COLUMNS), Q.settlement_report(spark, small))
    assert same(wh.table("courier_ledger").select(*marts.LEDGER_COLUMNS), Q.courier_ledger(spark, small))

    # Replaying the last batch and loading an empty one change no table.
    before = {n: wh.table(n) for n in (*DETAIL_TABLES, "settlement_report", "courier_ledger", "pending")}
    before = {n: oracle.normalized(tuple(r) for r in df.collect()) for n, df in before.items()}
    again = Warehouse(spark, os.path.join(scratch, "wh"))
    landing = Landing.from_dir(spark, small)
    again.load(landing.where_arrival(lambda c: c >= "2023-01-01"))
    again.load(landing.where_arrival(lambda c: c >= "2090-01-01"))
    for name, rows in before.items():
        assert oracle.normalized(tuple(r) for r in again.table(name).collect()) == rows, name


def test_late_rows_restate_their_period(spark, small, scratch):
    # Hold back a tenth of the order and delivery rows, load the rest, then
    # deliver the held-back rows as one late batch.
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    late_dir = os.path.join(scratch, "late")
    os.makedirs(late_dir)
    for name in os.listdir(small):
        table = pq.read_table(os.path.join(small, name))
        base = name[: -len(".parquet")]
        if base in (config.ORDERS, config.DELIVERIES):
            held = pc.equal(pc.utf8_slice_codeunits(table["object_id"], 23, 24), "7")
            pq.write_table(table.filter(pc.invert(held)), os.path.join(landing_dir, name))
            pq.write_table(table.filter(held), os.path.join(late_dir, name))
        elif base in ARRIVAL or base in (config.BONUS_USERS, config.BONUS_RANKS):
            pq.write_table(table, os.path.join(landing_dir, name))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.load(Landing.from_dir(spark, landing_dir))
    late = Landing.from_dir(spark, late_dir, [config.ORDERS, config.DELIVERIES])
    wh.load(late)
    assert same(wh.table("settlement_report").select(*marts.SETTLEMENT_COLUMNS), Q.settlement_report(spark, small))
    assert same(wh.table("courier_ledger").select(*marts.LEDGER_COLUMNS), Q.courier_ledger(spark, small))


def test_a_stopped_load_can_be_repeated(spark, odd, scratch, monkeypatch):
    landing, root = Landing.from_dir(spark, odd), os.path.join(scratch, "wh")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_cursors", stop)  # all tables are written, nothing is committed
        with pytest.raises(RuntimeError, match="stopped"):
            Warehouse(spark, root).load(landing)
    wh = Warehouse(spark, root)
    wh.load(landing)
    assert same(wh.table("settlement_report").select(*marts.SETTLEMENT_COLUMNS), Q.settlement_report(spark, odd))
    rejected = wh.table("quarantine").count()
    again = Warehouse(spark, root)
    again.load(landing, layers=("stage",))
    assert again.table("quarantine").count() == rejected > 0


def test_layers_run_on_their_own_from_their_cursors(spark, odd, scratch):
    root, landing = os.path.join(scratch, "wh"), Landing.from_dir(spark, odd)
    early, late = (landing.where_arrival(lambda c, k=k: (c < "2023-01-01") == k) for k in (True, False))
    Warehouse(spark, root).load(early, layers=("stage",))
    assert Warehouse(spark, root).run("detail")
    Warehouse(spark, root).load(late, layers=("stage",))
    assert Warehouse(spark, root).run("detail")  # the marts have two runs to catch up with
    assert Warehouse(spark, root).run("marts")
    wh = Warehouse(spark, root)
    for name in DETAIL_TABLES:
        ref = getattr(Q, name)(spark, odd)
        assert same(wh.table(name).select(*ref.columns), ref), name
    assert same(wh.table("settlement_report").select(*marts.SETTLEMENT_COLUMNS), Q.settlement_report(spark, odd))
    assert same(wh.table("courier_ledger").select(*marts.LEDGER_COLUMNS), Q.courier_ledger(spark, odd))
    largest = landing[config.BONUS_EVENTS].agg({"id": "max"}).first()[0]
    assert wh.store.cursors[f"{config.BONUS_EVENTS}_load"]["last_id"] == largest

    tables = dict(wh.store.tables)
    assert not wh.run("detail", "marts")  # nothing new, nothing written
    assert Warehouse(spark, root).store.tables == tables


def test_a_small_batch_reads_and_writes_its_own_partitions(spark, scratch, monkeypatch):
    # Made-up documents: forty closed orders over four months, each delivered.
    when = [f"2022-0{3 + i % 4}-1{i % 9} 12:00:00" for i in range(40)]
    sold = [order(f"o{i}", "u1", "r1", w, "CLOSED", [("p1", 100, 1)]) for i, w in enumerate(when)]
    start = {
        config.ORDER_USERS: doc_rows(user("u1")), config.COURIERS: doc_rows(courier("c1", "Ann Lee")),
        config.RESTAURANTS: doc_rows(restaurant("r1", "One", [("p1", 100)])), config.ORDERS: doc_rows(*sold),
        config.DELIVERIES: doc_rows(*[delivery(f"d{i}", f"o{i}", "c1", w, 5, 100) for i, w in enumerate(when)]),
    }
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.load(landing(spark, **start))
    parts = {name: meta["parts"] for name, meta in wh.store.tables.items()}

    # A refetch with its keys in another order touches nothing but the history.
    key, document, _ = sold[3]
    again = (key, dict(reversed(document.items())), "2022-09-01 00:00:00")
    wh.load(landing(spark, **{config.ORDERS: doc_rows(again)}))
    changed = {name for name, meta in wh.store.tables.items() if meta["parts"] != parts[name]}
    assert changed == {f"history_{config.ORDERS}"} and wh.changed_keys().count() == 0

    # One cancelled order: a partition of each table that it is in, and no more is read of the large tables.
    reads, read = {}, TableStore.read

    def noted(self, name, meta=None, parts=None):
        reads.setdefault(name, []).append(len((meta or self.tables[name])["parts"]) if parts is None else len(set(parts)))
        return read(self, name, meta, parts)

    monkeypatch.setattr(TableStore, "read", noted)
    parts = {name: meta["parts"] for name, meta in wh.store.tables.items()}
    cancelled = order("o3", "u1", "r1", when[3], "CANCELLED", [("p1", 100, 1)], "2022-09-02 00:00:00")
    wh.load(landing(spark, **{config.ORDERS: doc_rows(cancelled)}))
    monkeypatch.undo()
    for name in ("stage_orders", "dim_orders", "fact_product_sales", "settlement_sums", "settlement_report"):
        now = wh.store.tables[name]["parts"]
        assert len({p for p in {*now, *parts[name]} if now.get(p) != parts[name].get(p)}) == 1, name
    assert max(reads["fact_product_sales"]) == 1 and max(reads["settlement_sums"]) == 1 and len(parts["fact_product_sales"]) == 4
    unchanged = ("dim_users", "dim_products", "dim_restaurants", "dim_couriers", "fact_order_deliveries", "courier_sums", "courier_ledger")
    assert all(wh.store.tables[name]["parts"] == parts[name] for name in unchanged)
    day = when[3][:10]
    assert {tuple(r) for r in wh.changed_keys().collect()} == {
        ("dim_orders", "o3", "update"), ("fact_product_sales", "o3|p1", "delete"),
        ("settlement_report", f"r1|2022-01-01 00:00:00.000000|{day}", "update" if when.count(when[3]) > 1 else "delete"),
    }


def test_rejects_and_cursors_follow_each_load(spark, scratch):
    # Made-up documents, several of which break a rule.
    when = "2022-03-01 12:00:00"
    sold = order("o1", "u1", "r1", when, "CLOSED", [("p1", 100, 1)])
    rows = {
        config.ORDER_USERS: doc_rows(user("u1", upd="2022-01-07 08:00:00"), user("u0", upd="2021-12-31 00:00:00")),
        config.RESTAURANTS: doc_rows(restaurant("r1", "One", [("p1", 100), ("p2", -5), ("p3", "many")])),
        config.ORDERS: doc_rows(sold, order("o2", "u1", "r1", "1900-01-01 00:00:00", "OPEN", [], "2022-03-05 00:00:00")),
        config.COURIERS: doc_rows(courier("c1", "Ann Lee"), courier("c2", "Ann")),
        config.DELIVERIES: doc_rows(
            delivery("d1", "o1", "c1", when, 5, 100), delivery("d2", "none", "c1", when, 4.5, -1, address="nowhere"), delivery("d3", "o1", "c1", when, 5, 1, address="s" * 300 + ", 7, кв. 1")
        ),
        config.BONUS_USERS: [(3, "u1")], config.BONUS_RANKS: [(1, "low", 0, 0), (2, "bad", -1, 0)],
    }
    rows[config.BONUS_RANKS] = [(i, n, Decimal(a), Decimal(b)) for i, n, a, b in rows[config.BONUS_RANKS]]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.load(landing(spark, **rows))
    rejects = {tuple(r) for r in wh.table("detail_rejects").select("table_name", "source_key", "reason").collect()}
    assert rejects == {
        ("dim_products", "p2", "negative_amount"), ("dim_products", "p3", "bad_number"), ("dim_timestamps", "o2", "bad_year"), ("dim_couriers", "c2", "bad_name"),
        ("dim_addresses", "d2", "bad_address"), ("dim_addresses", "d3", "too_long"), ("fact_order_deliveries", "d2", "negative_amount"),
        ("fact_order_deliveries", "d2", "bad_number"), ("stage_bonus_ranks", "2", "negative_amount"),
    }
    cursors = {r.workflow_key: (r.field, r.value) for r in wh.layer_cursors().collect()}
    assert cursors == {
        "bonussystem_users": ("last_id", "3"), "bonussystem_ranks": ("last_id", "1"), "dm_users": ("last_update_ts", "2022-01-07 08:00:00"),
        **{name: ("last_update_ts", "2022-01-05 00:00:00") for name in ("dm_restaurants", "dm_products", "dm_couriers")},
        **{name: ("last_update_ts", "2022-03-05 00:00:00") for name in ("dm_timestamps", "dm_orders")}, "fct_product_sales": ("last_update_ts", when),
        **{name: ("last_update_ts", when) for name in ("dm_addresses", "dm_deliveries", "fct_order_deliveries")},
        "dm_settlement_report": ("last_ts", "2022-03-01"), "dm_courier_ledger": ("last_ts", "2022-03-01"),
    }

    # A replay adds nothing; a corrected document takes its rejects away, and a late one leaves the cursor where it was.
    wh.load(landing(spark, **rows))
    assert REJECTS not in wh.changes or wh.changes[REJECTS].count() == 0
    wh.load(landing(spark, **{config.DELIVERIES: doc_rows(delivery("d2", "o1", "c1", "2022-02-01 12:00:00", 4, 10, loaded="2022-03-02 00:00:00"))}))
    left = {tuple(r) for r in wh.table("detail_rejects").select("table_name", "source_key", "reason").collect()}
    assert left == {r for r in rejects if r[1] != "d2"}
    assert wh.table("courier_ledger").count() == 2


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    meta = store.write("numbers", spark.range(10).withColumn(PART, F.lit(0)), None)
    files = [file.removeprefix("file://") for file in store.read("numbers", meta).inputFiles()]
    assert files
    assert {pq.ParquetFile(file).metadata.row_group(0).column(0).compression for file in files} == {"ZSTD"}


def test_a_first_load_shuffles_texts_once_per_stored_table(spark, small, scratch, monkeypatch):
    plans, parquet = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plans[path.split("/")[-2]] = self._df._jdf.queryExecution().executedPlan().toString()
        return parquet(self, path, *args, **options)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", noted)
    Warehouse(spark, os.path.join(scratch, "wh")).load(Landing.from_dir(spark, small, [config.ORDERS]), layers=("stage",))
    assert {name: plans[name].count("Exchange ") for name in (f"history_{config.ORDERS}", "stage_orders")} == {f"history_{config.ORDERS}": 1, "stage_orders": 1}
