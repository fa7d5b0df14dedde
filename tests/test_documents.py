"""Reading landed documents: validity, plain JSON, fingerprints, staging stamps."""

from __future__ import annotations

import json

from builders import doc_rows, landing, ts
from tiffin import config
from tiffin.plans import history, staging
from tiffin.plans import documents as D


def test_invalid_and_repeated_keys_are_dropped(spark):
    # Made-up documents: one valid, one truncated, one repeating a key.
    rows = doc_rows(
        ("a", '{"_id": "a", "name": "x"}', "2022-01-01 00:00:00"),
        ("b", '{"_id": "b", "na', "2022-01-01 00:00:00"),
        ("c", '{"_id": "c", "s": "OPEN", "s": "CLOSED"}', "2022-01-01 00:00:00"),
    )
    lnd = landing(spark, **{config.COURIERS: rows})
    got = {r.object_id for r in D.valid_versions(lnd[config.COURIERS]).collect()}
    assert got == {"a"}


def test_plain_json_at_any_depth(spark):
    raw = '{"_id": {"$oid": "ab12"}, "when": {"$date": "2022-05-25T20:56:38.611Z"}, "items": [{"id": {"$oid": "cd34"}, "name": "Пирог \\"с\\" мясом"}]}'
    lnd = landing(spark, **{config.ORDERS: doc_rows(("ab12", raw, "2022-05-26 00:00:00"))})
    out = history.normalize_documents(lnd[config.ORDERS]).collect()[0]
    assert json.loads(out.plain_value) == {
        "_id": "ab12",
        "when": "2022-05-25 20:56:38",
        "items": [{"id": "cd34", "name": 'Пирог "с" мясом'}],
    }


def test_fingerprint_ignores_key_order_and_spacing(spark):
    rows = doc_rows(
        ("a", '{"x": 1, "y": {"p": [1, 2], "q": "z"}}', "2022-01-01 00:00:00"),
        ("a", '{ "y" : {"q":"z","p":[1,2]}, "x":1 }', "2022-01-02 00:00:00"),
        ("a", '{"x": 2, "y": {"p": [1, 2], "q": "z"}}', "2022-01-03 00:00:00"),
        ("a", '{"x": 2, "y": {"p": [2, 1], "q": "z"}}', "2022-01-04 00:00:00"),
    )
    lnd = landing(spark, **{config.COURIERS: rows})
    r = history.document_fingerprints({config.COURIERS: lnd[config.COURIERS]}).collect()[0]
    assert (r.rows, r.versions, r.changes) == (4, 3, 2)


def test_staging_keeps_stamp_of_unchanged_refetch(spark):
    # A courier fetched three times: the second fetch reorders keys only.
    rows = doc_rows(
        ("c1", '{"_id": "c1", "name": "Anna Lee"}', "2022-01-01 00:00:00"),
        ("c1", '{"name": "Anna Lee", "_id": "c1"}', "2022-02-01 00:00:00"),
        ("c2", '{"_id": "c2", "name": "Bo Ek"}', "2022-01-01 00:00:00"),
        ("c2", '{"_id": "c2", "name": "Bo Ekk"}', "2022-02-01 00:00:00"),
        ("c2", '{"_id": "c2", "name": "Bo Ek"}', "2022-03-01 00:00:00"),
    )
    lnd = landing(spark, **{config.COURIERS: rows})
    got = {r.object_id: r for r in staging.stage_documents(lnd[config.COURIERS]).collect()}
    assert got["c1"].update_ts == ts("2022-01-01 00:00:00")
    # The content went back to an earlier value: the last run starts in March.
    assert got["c2"].update_ts == ts("2022-03-01 00:00:00")
    assert json.loads(got["c2"].object_value) == {"_id": "c2", "name": "Bo Ek"}


def test_order_lines_accept_numeric_text(spark):
    raw = {"_id": {"$oid": "o1"}, "final_status": "closed", "order_items": [
        {"id": {"$oid": "p1"}, "name": "a", "price": "450.00", "quantity": " 3"},
        {"id": {"$oid": "p1"}, "name": "a", "price": 10, "quantity": "x"},
    ]}
    lnd = landing(spark, **{config.ORDERS: doc_rows(("o1", raw, "2022-01-01 00:00:00"))})
    lines = staging.order_lines(staging.stage_documents(lnd[config.ORDERS])).orderBy("line_no").collect()
    assert [(r.line_no, r.quantity, str(r.price), r.final_status) for r in lines] == [
        (1, 3, "450.00000", "closed"),
        (2, None, "10.00000", "closed"),
    ]
