"""Worked settlement and ledger cases, in both the corrected and the historical mode.

Every user, restaurant, order, courier and delivery here is made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as Dec

import pytest

from builders import bonus_event, courier, delivery, doc_rows, landing, order, restaurant, user
from tiffin import config
from tiffin.plans import marts
from tiffin.plans.model import DetailModel

R = "r0000000000000000000000a"
U = "u0000000000000000000000a"


def settlement_landing(spark):
    menu = [("p1", 100), ("p2", 50.5), ("p3", 20)]
    orders = doc_rows(
        order("oa", U, R, "2022-03-01 10:00:00", "CLOSED", [("p1", 100, 2), ("p2", "50.50", 1)]),
        order("ob", U, R, "2022-03-01 11:00:00", "CLOSED", [("p3", 20, "3")]),
        order("oc", U, R, "2022-03-01 12:00:00", "CANCELLED", [("p1", 100, 1)]),
    )
    events = [bonus_event(1, "oa", [("p1", 30, 10)]), bonus_event(2, "ob", [("p3", 0, 3)])]
    return landing(
        spark,
        **{
            config.ORDER_USERS: doc_rows(user(U)),
            config.RESTAURANTS: doc_rows(restaurant(R, "Cafe", menu)),
            config.ORDERS: orders,
            config.BONUS_EVENTS: events,
        },
    )


@pytest.mark.parametrize(
    "as_written, expected",
    [
        (False, (2, "310.50", "30.00", "13.00", "77.63", "202.88")),
        (True, (2, "310.50", "13.00", "30.00", "77.63", "219.88")),
    ],
)
def test_settlement_worked_example(spark, as_written, expected):
    m = DetailModel(settlement_landing(spark), as_written=as_written, materialize=False)
    fast = marts.settlement_from_sales(m.sales, m.dim_restaurants).collect()
    stored = marts.settlement_report(m.dim_orders, m.fact_product_sales, m.dim_restaurants).collect()
    for rows in (fast, stored):
        assert len(rows) == 1
        r = rows[0]
        got = (
            r.orders_count,
            str(r.orders_total_sum),
            str(r.orders_bonus_payment_sum),
            str(r.orders_bonus_granted_sum),
            str(r.order_processing_fee),
            str(r.restaurant_reward_sum),
        )
        assert got == expected


def test_reward_never_negative(spark):
    menu = [("p1", 100)]
    lnd = landing(
        spark,
        **{
            config.ORDER_USERS: doc_rows(user(U)),
            config.RESTAURANTS: doc_rows(restaurant(R, "Cafe", menu)),
            config.ORDERS: doc_rows(order("oa", U, R, "2022-03-01 10:00:00", "CLOSED", [("p1", 100, 1)])),
            config.BONUS_EVENTS: [bonus_event(1, "oa", [("p1", 90, 0)])],
        },
    )
    m = DetailModel(lnd, materialize=False)
    r = marts.settlement_from_sales(m.sales, m.dim_restaurants).collect()[0]
    assert r.restaurant_reward_sum == Dec("0.00")


def test_day_without_sales_is_reported_with_zeros(spark):
    # The order's only product is not on the menu, so it has no sales row.
    lnd = landing(
        spark,
        **{
            config.ORDER_USERS: doc_rows(user(U)),
            config.RESTAURANTS: doc_rows(restaurant(R, "Cafe", [("p1", 100)])),
            config.ORDERS: doc_rows(order("oa", U, R, "2022-03-01 10:00:00", "CLOSED", [("px", 10, 1)])),
        },
    )
    m = DetailModel(lnd, materialize=False)
    r = marts.settlement_from_sales(m.sales, m.dim_restaurants).collect()[0]
    assert (r.orders_count, r.orders_total_sum, r.restaurant_reward_sum) == (0, Dec("0.00"), Dec("0.00"))
    pending = {tuple(x) for x in m.pending.collect()}
    assert ("order_line", "oa|px", "product_version") in pending


def ledger_landing(spark, rates, sums, tips=None):
    tips = tips or [0] * len(rates)
    menu = [("p1", 10)]
    orders, deliveries = [], []
    for i, (rate, total, tip) in enumerate(zip(rates, sums, tips)):
        ok = f"o{i:023d}"
        orders.append(order(ok, U, R, f"2022-03-{i + 1:02d} 10:00:00", "CLOSED", [("p1", 10, 1)]))
        deliveries.append(delivery(f"d{i:023d}", ok, "c1", f"2022-03-{i + 1:02d} 11:00:00", rate, total, tip))
    return landing(
        spark,
        **{
            config.ORDER_USERS: doc_rows(user(U)),
            config.RESTAURANTS: doc_rows(restaurant(R, "Cafe", menu)),
            config.ORDERS: doc_rows(*orders),
            config.COURIERS: doc_rows(courier("c1", "Anna Maria Lee")),
            config.DELIVERIES: doc_rows(*deliveries),
        },
    )


@pytest.mark.parametrize(
    "rates, sums, default, as_written",
    [
        ([3, 4], [1000, 3000], "250.00", "250.00"),
        ([4, 4], [1000, 3000], "360.00", "360.00"),
        ([3, 5], [1000, 3000], "360.00", "450.00"),
        ([4, 5], [1000, 3000], "415.00", "450.00"),
        ([4] + [5] * 9, [1000] * 10, "2000.00", "1950.00"),
        ([5, 5], [1000, 3000], "500.00", "500.00"),
    ],
)
def test_courier_pay_tiers(spark, rates, sums, default, as_written):
    m = DetailModel(ledger_landing(spark, rates, sums), materialize=False)
    for mode, expected in ((False, default), (True, as_written)):
        rows = marts.ledger_from_rows(m.ledger_rows, m.dim_couriers, mode).collect()
        assert len(rows) == 1
        assert str(rows[0].courier_order_sum) == expected


def test_ledger_reward_and_name(spark):
    m = DetailModel(ledger_landing(spark, [4, 5], [1000, 3000], [30.10, 0]), materialize=False)
    r = marts.ledger_from_rows(m.ledger_rows, m.dim_couriers).collect()[0]
    assert str(r.courier_reward_sum) == "443.60"
    assert str(r.rate_avg) == "4.50"
    # Three words: name and surname are the first two, the rest is dropped.
    assert r.courier_name == "Maria Anna"
    stored = marts.courier_ledger(m.fact_order_deliveries, m.dim_deliveries, m.dim_couriers).collect()
    assert [tuple(x) for x in stored] == [tuple(r)]
