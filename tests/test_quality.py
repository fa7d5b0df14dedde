"""Row rules, reconciliations, accounting and version tiling."""

from __future__ import annotations

from builders import courier, delivery, doc_rows, landing
from tiffin import config
from tiffin import queries as Q
from tiffin.plans import quality
from tiffin.plans.model import DetailModel


def test_row_rules_report_every_reason(spark):
    # Made-up deliveries with deliberately broken fields.
    rows = doc_rows(
        delivery("d1", "o1", "c1", "2022-03-01 11:00:00", 7, -5, address="Ул. Мира, 7а, кв. 12"),
        delivery("d2", "o1", "c1", "2022-03-01 11:00:00", "five", 10),
        delivery("d3", "o1", "c1", "2022-03-01 11:00:00", 5, 10),
    )
    couriers = doc_rows(courier("c1", "Anna"), courier("c2", "Bo Ek"))
    lnd = landing(spark, **{config.DELIVERIES: rows, config.COURIERS: couriers})
    got = {(r.table_name, r.object_id): r.reasons for r in quality.check_rows(lnd).collect()}
    assert got[(config.DELIVERIES, "d1")] == ["bad_address", "bad_rate", "negative_amount"]
    assert got[(config.DELIVERIES, "d2")] == ["bad_number"]
    assert got[(config.COURIERS, "c1")] == ["bad_name"]
    assert (config.DELIVERIES, "d3") not in got


def test_address_and_name_parsing(spark):
    rows = doc_rows(
        delivery("d1", "o1", "c1", "2022-03-01 11:00:00", 5, 10, address="Ул. Мира, 7, кв. 12"),
        delivery("d2", "o1", "c1", "2022-03-01 11:00:00", 5, 10, address="Ул. Мира, 7а, кв. 12"),
        delivery("d3", "o1", "c1", "2022-03-01 11:00:00", 5, 10, address="Ул. Мира, 7"),
    )
    couriers = doc_rows(courier("c1", "Anna"), courier("c2", "Anna Maria Lee"), courier("c3", "Bo  Ek"))
    m = DetailModel(landing(spark, **{config.DELIVERIES: rows, config.COURIERS: couriers}), materialize=False)
    assert [tuple(r) for r in m.dim_addresses.collect()] == [("Ул. Мира", 7, 12)]
    assert {r.object_id for r in m.address_rejects.collect()} == {"d2", "d3"}
    names = {r.courier_id: (r.courier_name, r.courier_surname) for r in m.dim_couriers.collect()}
    assert names == {"c2": ("Anna", "Maria"), "c3": ("Bo", "")}


def test_row_accounting_covers_every_row(spark, small):
    acc = {}
    for r in Q.row_accounting(spark, small).collect():
        acc.setdefault(r.table_name, 0)
        acc[r.table_name] += r.row_count
    lnd = Q._landing(spark, small)
    for table in quality.CHECKED_TABLES:
        assert acc[table] == lnd[table].count(), table


def test_versions_tile_time(spark, odd):
    bad = Q.scd2_interval_check(spark, odd).where("not ok").collect()
    assert bad == []


def test_surrogate_keys_are_stable_and_unique(spark, small):
    a = Q.surrogate_keys(spark, small)
    b = Q.surrogate_keys(spark, small)
    assert a.count() == a.select("id").distinct().count()
    assert a.exceptAll(b).count() == 0
