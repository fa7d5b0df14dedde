"""Stored load cursors: reading them with fallbacks, and computing the next one.

A cursor is the high-water mark a workflow has loaded up to, held as JSON
text per ``workflow_key`` in a small settings table. Reads never fail: a
missing row, broken JSON, a missing field or a JSON null all give the
request's default. A new cursor is written only after the data it covers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_SCHEMA = "workflow_key STRING, field STRING, default STRING"


def cursor_read(settings: DataFrame, requests: DataFrame) -> DataFrame:
    """(workflow_key, field, value) for each request (workflow_key, field, default)."""
    # Keys are unique in the settings table; should one repeat, the row with
    # the highest id wins.
    latest = settings.groupBy("workflow_key").agg(F.max_by("workflow_settings", "id").alias("_settings"))
    j = requests.join(latest, "workflow_key", "left")
    fields = F.try_variant_get(F.try_parse_json("_settings"), "$", "map<string,string>")
    value = F.coalesce(F.element_at(fields, F.col("field")), F.col("default"))
    return j.select("workflow_key", "field", value.alias("value"))


def requests_frame(spark: SparkSession, requests: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A small DataFrame of cursor requests (workflow_key, field, default)."""
    return spark.createDataFrame(list(requests), REQUEST_SCHEMA)


def settings_row(workflow_key: str, field: str, value: Column) -> Column:
    """JSON text of one stored cursor, e.g. {"last_update_ts": "..."}."""
    return F.to_json(F.create_map(F.lit(field), value.cast("string")))


def next_cursor(batch: DataFrame, column: str, grain: str | None = "second") -> Column:
    """Scalar subquery: the batch maximum of ``column`` cut to ``grain``.

    NULL for an empty batch, meaning the stored cursor stays as it is.
    """
    value = F.max(column)
    if grain is not None:
        value = F.date_trunc(grain, value).cast("timestamp_ntz")
    return batch.agg(value.alias("next_cursor")).scalar()
