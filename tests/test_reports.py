"""Reports worked out by hand on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from builders import bonus_event, courier, delivery, doc_rows, landing, order, restaurant, ts, user

from tiffin import config
from tiffin.plans import marts, reports
from tiffin.plans.model import DetailModel

MENU = restaurant("r1", "One", [("p1", 100)])


def test_customers_return_in_later_months(spark):
    sold = lambda key, who, when, status="CLOSED": order(key, who, "r1", when, status, [("p1", 100, 2)])
    rows = landing(spark, **{
        config.ORDER_USERS: doc_rows(user("u1"), user("u2"), user("u3")),
        config.RESTAURANTS: doc_rows(MENU),
        config.ORDERS: doc_rows(
            sold("o1", "u1", "2022-03-01 10:00:00"), sold("o2", "u1", "2022-03-31 23:00:00"), sold("o3", "u2", "2022-03-05 10:00:00"),
            sold("o4", "u2", "2022-05-01 00:00:00"), sold("o5", "u3", "2022-02-01 10:00:00", "CANCELLED"), sold("o6", "u3", "2022-05-09 10:00:00"),
        ),
    })
    march, may = dt.date(2022, 3, 1), dt.date(2022, 5, 1)
    assert {tuple(r) for r in reports.customer_retention(DetailModel(rows)).collect()} == {
        (march, 0, 2, 2, 3, Decimal("600.00"), 1.0), (march, 2, 2, 1, 1, Decimal("200.00"), 0.5), (may, 0, 1, 1, 1, Decimal("200.00"), 1.0),
    }


def test_statement_keeps_a_running_net_and_the_rank_of_the_time(spark):
    rank = lambda i, when, rank_id: (i, ts(when), "user_rank", json.dumps({"user_id": 1, "rank_id": rank_id}))
    events = [
        bonus_event(1, "o1", [("p1", "1.5", 10), ("p2", None, "x")], "2021-12-31 12:00:00"), bonus_event(2, "o2", [("p1", 20, 0)], "2022-03-02 12:00:00"),
        bonus_event(3, "o2", [("p1", 20, 0)], "2022-03-02 12:00:00"), bonus_event(3, "o2", [("p1", 20, 0)], "2022-03-02 12:00:00"),
        rank(4, "2022-01-05 00:00:00", 2), rank(5, "2022-03-31 23:59:59", 1), rank(6, "2022-04-01 00:00:00", 2), rank(7, "2022-03-31 23:59:59", 9),
    ]
    rows = landing(spark, **{
        config.BONUS_EVENTS: events, config.BONUS_USERS: [(1, "u1")],
        config.BONUS_RANKS: [(1, "low", Decimal("0.01"), Decimal(0)), (2, "high", Decimal("0.05"), Decimal(9))],
    })
    december, march = sorted(reports.bonus_account_statement(rows).collect(), key=lambda r: r.month_start)
    assert tuple(december) == (1, dt.date(2021, 12, 1), "u1", None, None, 1, Decimal("10.00000"), Decimal("1.50000"), Decimal("8.50000"))
    assert (march.transactions, march.bonus_spent, march.net_to_date) == (2, Decimal(40), Decimal("-31.50000"))
    assert march.rank_name is None  # the last rank event of that second names a rank that doesn't exist


def test_payouts_change_with_late_rows(spark):
    day = "2022-03-01 12:00:00"
    early = {
        config.ORDER_USERS: doc_rows(user("u1")), config.RESTAURANTS: doc_rows(MENU), config.COURIERS: doc_rows(courier("c1", "Ann Lee")),
        config.ORDERS: doc_rows(order("o1", "u1", "r1", day, "CLOSED", [("p1", 100, 1)]), order("o3", "u1", "r1", "2022-04-30 12:00:00", "CLOSED", [("p1", 100, 1)])),
        config.DELIVERIES: doc_rows(delivery("d1", "o1", "c1", day, 5, 100)),
    }
    late = dict(early)
    late[config.ORDERS] = early[config.ORDERS] + doc_rows(
        order("o1", "u1", "r1", day, "CANCELLED", [("p1", 100, 1)], "2022-05-01 00:00:00"), order("o2", "u1", "r1", "2022-03-02 12:00:00", "CLOSED", [("p1", 100, 3)]),
        order("o4", "u1", "r1", "2022-04-30 13:00:00", "CLOSED", [("p1", 100, 1)]),
    )
    late[config.DELIVERIES] = early[config.DELIVERIES] + doc_rows(delivery("d1", "o1", "c1", day, 5, 5000, loaded="2022-05-01 00:00:00"))

    def payouts(tables):
        m = DetailModel(landing(spark, **tables))
        return reports.payouts(marts.settlement_from_sales(m.sales, m.dim_restaurants), marts.ledger_from_rows(m.ledger_rows, m.dim_couriers))

    found = reports.payout_adjustments(payouts(early), payouts(late), "2022-04-30 23:00:00").collect()
    assert {tuple(r) for r in found} == {
        ("restaurant", "r1", dt.date(2022, 3, 1), Decimal("75.00"), Decimal("0.00"), Decimal("-75.00")),
        ("restaurant", "r1", dt.date(2022, 3, 2), Decimal("0.00"), Decimal("225.00"), Decimal("225.00")),
        ("courier", "c1", dt.date(2022, 3, 1), Decimal("200.00"), Decimal("500.00"), Decimal("300.00")),
    }
    assert reports.payout_adjustments(payouts(late), payouts(late), "2090-01-01 00:00:00").count() == 0


def test_waits_leave_out_deliveries_before_their_order(spark):
    noon = "2022-03-31 12:00:00"
    waits = [("d1", "o1", "2022-03-31 12:10:00"), ("d2", "o1", "2022-03-31 12:30:00"), ("d3", "o1", "2022-03-31 11:00:00"), ("d4", "o1", "2022-04-01 12:00:00"), ("d5", "o2", "2022-02-28 12:00:00")]
    rows = landing(spark, **{
        config.ORDER_USERS: doc_rows(user("u1")), config.RESTAURANTS: doc_rows(MENU), config.COURIERS: doc_rows(courier("c1", "Ann Lee")),
        config.ORDERS: doc_rows(*[order(o, "u1", "r1", noon, "CLOSED", [("p1", 100, 1)]) for o in ("o1", "o2")]),
        config.DELIVERIES: doc_rows(*[delivery(d, o, "c1", when, 5, 100) for d, o, when in waits]),
    })
    assert {tuple(r) for r in reports.delivery_times(DetailModel(rows)).collect()} == {
        ("r1", dt.date(2022, 2, 1), 1, 1, None, None, None), ("r1", dt.date(2022, 3, 1), 3, 1, 600, 1800, 1800), ("r1", dt.date(2022, 4, 1), 1, 0, 86400, 86400, 86400),
    }
