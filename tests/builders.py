"""Small landing tables built in tests from Python values.

Every document built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from tiffin import config
from tiffin.sources.landing import SCHEMAS, Landing


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def oid(h: str) -> dict:
    return {"$oid": h}


def date(text: str) -> dict:
    return {"$date": text.replace(" ", "T") + ".000Z"}


def doc_rows(*docs) -> list[tuple]:
    """(object_id, document, loaded_at) triples; documents may be dicts or raw text."""
    return [(k, v if isinstance(v, str) else json.dumps(v, ensure_ascii=False), ts(t)) for k, v, t in docs]


def landing(spark, **tables) -> Landing:
    """A Landing from rows per table name; missing tables are empty."""
    out = {}
    for name in SCHEMAS:
        rows = tables.get(name, [])
        out[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return Landing(out)


def user(h, name="Ann Lee", login="ann", upd="2022-01-05 00:00:00"):
    return (h, {"_id": oid(h), "name": name, "login": login, "update_ts": date(upd)}, upd)


def restaurant(h, name, menu, upd="2022-01-05 00:00:00", loaded=None):
    items = [{"_id": oid(p), "name": f"dish {p}", "price": price} for p, price in menu]
    return (h, {"_id": oid(h), "name": name, "update_ts": date(upd), "menu": items}, loaded or upd)


def order(h, user_id, rest_id, when, status, items, upd=None):
    upd = upd or when
    lines = [{"id": oid(p), "name": f"dish {p}", "price": price, "quantity": q} for p, price, q in items]
    return (
        h,
        {
            "_id": oid(h),
            "date": date(when),
            "final_status": status,
            "update_ts": date(upd),
            "user": {"id": oid(user_id)},
            "restaurant": {"id": oid(rest_id)},
            "order_items": lines,
        },
        upd,
    )


def bonus_event(event_id, order_id, payments, when="2022-03-01 12:00:00"):
    body = {
        "user_id": 1,
        "order_id": order_id,
        "order_date": when,
        "product_payments": [
            {"product_id": p, "bonus_payment": pay, "bonus_grant": grant} for p, pay, grant in payments
        ],
    }
    return (event_id, ts(when), "bonus_transaction", json.dumps(body))


def courier(h, name, loaded="2022-01-05 00:00:00"):
    return (h, {"_id": h, "name": name}, loaded)


def delivery(h, order_id, courier_id, when, rate, total, tip=0, address="Ул. Мира, 7, кв. 12", loaded=None):
    body = {
        "order_id": order_id,
        "order_ts": when,
        "delivery_id": h,
        "courier_id": courier_id,
        "address": address,
        "delivery_ts": when,
        "rate": rate,
        "sum": total,
        "tip_sum": tip,
    }
    return (h, body, loaded or when)


__all__ = ["config"]
