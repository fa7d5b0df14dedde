"""Cursors, extracts and restated periods."""

from __future__ import annotations

import datetime as dt

from tiffin import config
from tiffin.operators import cursors


def test_cursor_read_falls_back_to_defaults(spark):
    # Made-up settings rows, including broken ones.
    settings = spark.createDataFrame(
        [
            (1, "a", '{"last_id": 250}'),
            (2, "b", '{"last_ts": null}'),
            (3, "c", '{"last_ts": "2023-09-01'),
            (4, "D ", '{"last_ts": "2023-01-01"}'),
        ],
        "id BIGINT, workflow_key STRING, workflow_settings STRING",
    )
    req = cursors.requests_frame(spark, [("a", "last_id", "-1"), ("b", "last_ts", "x"), ("c", "last_ts", "y"),
                                        ("d", "last_ts", "z"), ("a", "other", "w")])
    got = {(r.workflow_key, r.field): r.value for r in cursors.cursor_read(settings, req).collect()}
    assert got == {("a", "last_id"): "250", ("b", "last_ts"): "x", ("c", "last_ts"): "y",
                   ("d", "last_ts"): "z", ("a", "other"): "w"}
