"""Keyset reads from the bonus system's relational database over JDBC.

The outbox, ranks and users tables are read by ``id`` above a stored cursor.
Rather than 50-row pages, the id range above the cursor is cut into
``partitions`` ranges read in parallel (Spark's partitioned JDBC read); the
cursor predicate is pushed down to the database. Every range is
half-open, so no row is read twice or lost at a range edge, and the new
cursor is the largest id read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {"outbox": "bonussystem_events", "ranks": "bonussystem_ranks", "users": "bonussystem_users"}


def read_after(
    spark: SparkSession,
    url: str,
    table: str,
    cursor: int,
    upper: int,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of ``table`` with id > cursor, read as ``partitions`` parallel id ranges.

    ``upper`` is an estimate of the largest id (from ``max(id)``); rows above
    it are still read, by the last range.
    """
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=cursor + 1,
        upperBound=max(upper, cursor + 1) + 1,
        numPartitions=partitions,
        properties=dict(properties or {}),
    ).where(F.col("id") > F.lit(cursor))


def max_id(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> int | None:
    """Largest id in a table, read with one pushed-down aggregate query."""
    q = f"(SELECT MAX(id) AS m FROM {table}) t"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return None if row is None else row["m"]
