"""Small made-up rows at the edges of the jobs' rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from builders import courier, delivery, doc_rows, landing, order, restaurant, user
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import documents
from tiffin.plans import quality, staging
from tiffin.plans.model import DetailModel
from tiffin.sources.landing import Landing

NOW = dt.datetime(2023, 5, 1)


def orders(spark, *documents: str):
    rows = [(f"{i:024x}", d, NOW) for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, "object_id string, object_value string, loaded_at timestamp")


def test_strict_check_fails_a_count_too(spark):
    landing = Landing({config.ORDERS: orders(spark, "{broken")})
    assert quality.check_rows(landing).count() == 1
    with pytest.raises(Exception, match="rejected row"):
        quality.check_rows(landing, strict=True).count()


def test_number_text_with_a_type_letter_is_bad(spark):
    texts = spark.createDataFrame([("450d",), ("450.00",), ("1e3",), ("x",), (None,)], "t string")
    assert [r.bad for r in texts.select(quality._bad_text(F.col("t")).alias("bad")).collect()] == [True, False, False, True, False]


def test_fractional_quantity_is_null(spark):
    items = '{"order_items": [{"quantity": 2.5}, {"quantity": "2.5"}, {"quantity": "3"}, {"quantity": 4}]}'
    rows = staging.order_lines(orders(spark, items)).orderBy("line_no").collect()
    assert [r.quantity for r in rows] == [None, None, 3, 4]


def test_numbers_compare_by_value_in_fingerprints(spark):
    same = ['{"a":100,"b":"1.0E7,100.0"}', '{"b":"1.0E7,100.0","a":1e2}', '{"a":100.0,"b":"1.0E7,100.0"}']
    others = ['{"a":100,"b":"1.0E7,100"}', '{"a":100.5,"b":"1.0E7,100.0"}', '{"a":1e-30}', '{"a":0}', '{"a":"100"}', '{"a":100}']
    large = ['[10000000]', '[1e7]', '[1.0E7]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(same + others + large)], "i int, t string")
    prints = [r.p for r in rows.select("i", documents.fingerprint(documents.parse("t")).alias("p")).orderBy("i").collect()]
    assert len(set(prints[:3])) == 1 and len(set(prints[2:9])) == 7 and len(set(prints[9:])) == 1


def test_a_rejected_latest_version_supersedes_older_ones(spark):
    when = ["2022-03-01 11:00:00", "2022-03-02 11:00:00", "2022-03-03 11:00:00"]
    rows = doc_rows(courier("c1", "Bo Ek", when[0]), courier("c1", "Bo", when[1]), ("c1", "{broken", when[2]), courier("c2", "Al Ott", when[0]), ("c2", "{broken", when[1]))
    lnd = landing(spark, **{config.COURIERS: rows})
    found = quality.row_accounting(lnd, DetailModel(lnd, materialize=False)).where(F.col("table_name") == config.COURIERS).collect()
    assert {r.outcome: r.row_count for r in found} == {"superseded": 1, "rejected": 3, "loaded": 1}


def test_every_rejected_row_is_returned_once_with_its_reasons(spark):
    # Made-up rows, each with one fault; all landed twice.
    when, long_id = "2022-03-01 11:00:00", "d" * 30
    lnd = landing(spark, **{
        config.COURIERS: 2 * doc_rows(courier("c1", "Bo Ek"), courier("c2", "Bo")),
        config.RESTAURANTS: 2 * doc_rows(restaurant("r1", "Inn", [("p1", 10), ("p2", -1)])),
        config.ORDERS: 2 * doc_rows(order("o1", "u1", "r1", when, "CLOSED", []), order("o2", "u1", "r1", "1890-01-01 00:00:00", "CLOSED", [], when)),
        config.DELIVERIES: 2 * doc_rows(
            delivery("d1", "o1", "c1", when, 5, 10), delivery("d2", "o1", "c1", when, 5, 10, address="nowhere"),
            delivery(long_id, "o1", "c1", when, 5, 10), delivery("d3", "o1", "c1", when, 5, -10),
        ),
        config.BONUS_RANKS: [(1, "low", Decimal(-1), Decimal(0)), (2, "none", None, Decimal(0)), (3, "ok", Decimal(0), Decimal(0))],
    })
    found = quality.rejected_rows(DetailModel(lnd, materialize=False)).collect()
    assert sorted((r.table_name, r.row_key, *r.reasons) for r in found) == [
        ("bonus_ranks", "1", "negative_amount"), ("bonus_ranks", "2", "bad_number"), ("dim_addresses", "d2", "bad_address"),
        ("dim_couriers", "c2", "bad_name"), ("dim_deliveries", long_id, "too_long"), ("dim_products", "p2", "negative_amount"),
        ("dim_timestamps", "o2", "bad_year"), ("fact_order_deliveries", "d3", "negative_amount"),
    ]


def test_fractions_are_counted_exactly_or_rejected(spark):
    # Made-up documents: 2.5 portions as number and as text, a rating of 4.7, and an amount that rounds only once.
    when = "2022-03-01 12:00:00"
    rows = landing(
        spark,
        **{
            config.ORDER_USERS: doc_rows(user("u1")),
            config.RESTAURANTS: doc_rows(restaurant("r1", "One", [("p1", 1.00499999), ("p2", 10)])),
            config.ORDERS: doc_rows(order("o1", "u1", "r1", when, "CLOSED", [("p1", 1.00499999, 1), ("p2", 10, 2.5), ("p2", "10", "2.5")])),
            config.COURIERS: doc_rows(courier("c1", "Ann Lee")),
            config.DELIVERIES: doc_rows(
                delivery("d1", "o1", "c1", when, 4.7, 50), delivery("d2", "o1", "c1", when, "4", 51.00499999), delivery("d3", "o1", "c1", when, 5.0, 51.004)
            ),
        },
    )
    m = DetailModel(rows)
    assert {r.product_id: r.product_price for r in m.dim_products.collect()} == {"p1": Decimal("1.00"), "p2": Decimal("10.00")}
    sales = {r.product_id: (r.product_count, r.total_sum) for r in m.fact_product_sales.collect()}
    assert sales == {"p1": (1, Decimal("1.00")), "p2": (5, Decimal("50.00"))}
    assert {r.delivery_id: (r.rate, r.order_total_sum) for r in m.fact_order_deliveries.collect()} == {"d2": (4, Decimal("51.00")), "d3": (5, Decimal("51.00"))}
    differences = {r.delivery_id: r["diff"] for r in quality.order_total_reconciliation(rows).collect()}
    assert differences == {"d1": Decimal("-1.00500"), "d3": Decimal("-0.00100")}
