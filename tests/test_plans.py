"""Plan shape of the detail and mart jobs: no cartesian products, no Python
evaluation in the hot path, no window over the whole table, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from tiffin import config
from tiffin import queries as Q
from tiffin.functions import documents as J
from tiffin.plans import staging
from tiffin.plans.model import DetailModel
from tiffin.sources.landing import Landing

JOBS = [
    "dim_orders",
    "dim_products",
    "fact_product_sales",
    "fact_order_deliveries",
    "settlement_report",
    "courier_ledger",
    "delivery_pay",
    "check_rows",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python(spark, small, name):
    text = plan(getattr(Q, name)(spark, small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Every window is partitioned by a key.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert not spec.strip().startswith(("specifiedwindowframe", "ASC", "DESC")), spec


@pytest.mark.parametrize("name, key", [
    ("delivery_pay", "order_id"),
    ("fact_product_sales", "order_key"),
    ("settlement_report_as_written", "order_key"),
    ("payout_adjustments", "order_key"),
    ("sales_cube", "order_key"),
    ("settlement_report", "order_key"),
    ("row_accounting", "object_id"),
    ("courier_ledger", "order_id"),
    ("courier_ledger_as_written", "order_id"),
    ("fact_order_deliveries", "order_id"),
    ("order_total_reconciliation", "order_id"),
    ("settlement_report", "user_id"),
    ("settlement_report", "product_id"),
    ("settlement_report_as_written", "user_id"),
    ("settlement_report_as_written", "product_id"),
    ("payout_adjustments", "user_id"),
    ("payout_adjustments", "product_id"),
    ("courier_ledger", "user_id"),
    ("courier_ledger_as_written", "user_id"),
    ("fact_order_deliveries", "user_id"),
])
def test_growing_tables_are_not_broadcast(spark, small, name, key):
    joins = re.findall(r"(\w+Join)(?:\(\w+=\w+\))? \[(\w+)#", plan(getattr(Q, name)(spark, small)))
    assert {kind for kind, column in joins if column == key} == {"SortMergeJoin"}


def test_staging_a_history_shuffles_its_texts_once(spark, small):
    history = Landing.from_dir(spark, small)[config.ORDERS]
    text = plan(staging.stage_with_content(history, dedupe=False))
    assert len(re.findall(r"\bExchange ", text)) == 1


def test_staging_a_history_parses_its_texts_after_the_shuffle(spark, small):
    history = Landing.from_dir(spark, small)[config.ORDERS]
    above, shuffled = plan(staging.stage_with_content(history, dedupe=False)).split("Exchange ")
    assert "doc#" in above
    assert "doc#" not in shuffled


def test_a_fingerprint_writes_its_document_once(spark, small):
    rows = J.with_parsed(Landing.from_dir(spark, small)[config.ORDERS], "object_value")
    assert rows.select(J.fingerprint("doc"))._jdf.queryExecution().optimizedPlan().toString().count("StructsToJsonEvaluator") == 1


def test_latest_documents_are_stored_without_their_text(spark, small):
    model = DetailModel(Landing.from_dir(spark, small))
    assert "object_value" not in model.latest_orders.columns + model.latest_deliveries.columns
