"""Landing tables: the raw rows exactly as the loaders received them.

Every table is read with a fixed schema, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tiffin import config

DOCUMENT_SCHEMA = "object_id STRING, object_value STRING, loaded_at TIMESTAMP_NTZ"

SCHEMAS = {
    **{name: DOCUMENT_SCHEMA for name in config.DOCUMENT_TABLES},
    config.BONUS_USERS: "id BIGINT, order_user_id STRING",
    config.BONUS_RANKS: (
        "id BIGINT, name STRING, bonus_percent DECIMAL(19,5), min_payment_threshold DECIMAL(19,5)"
    ),
    config.BONUS_EVENTS: "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING",
    config.SETTINGS: "id BIGINT, workflow_key STRING, workflow_settings STRING",
}

# Column holding each table's arrival time, used to cut the landing data into
# load batches.
ARRIVAL = {
    **{name: "loaded_at" for name in config.DOCUMENT_TABLES},
    config.BONUS_EVENTS: "event_ts",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """One landing table, ``<directory>/<name>.parquet``, with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(directory, f"{name}.parquet"))


class Landing:
    """A set of landing tables, by name.

    Built from a directory of parquet files, or from DataFrames (a load
    batch, a micro-batch of a stream). Tables are read lazily.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        self._tables = dict(tables)

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str, names: Iterable[str] | None = None) -> Landing:
        names = list(names) if names is not None else list(SCHEMAS)
        return cls({n: (lambda n=n: read_table(spark, directory, n)) for n in names})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            # An absent table reads as empty, so a job restricted to some
            # tables can still evaluate plans that mention the others.
            spark = SparkSession.getActiveSession()
            return spark.createDataFrame([], SCHEMAS[name])
        table = self._tables[name]
        if callable(table):
            table = table()
            self._tables[name] = table
        return table

    def names(self) -> list[str]:
        return list(self._tables)

    def where_arrival(self, predicate: Callable[[Column], Column]) -> Landing:
        """Rows whose arrival column satisfies the predicate; other tables kept whole."""
        from pyspark.sql import functions as F

        out = {}
        for name in self._tables:
            if name in ARRIVAL:
                out[name] = (lambda n=name: self[n].where(predicate(F.col(ARRIVAL[n]))))
            else:
                out[name] = (lambda n=name: self[n])
        return Landing(out)

    def replace(self, **tables: DataFrame) -> Landing:
        out = dict(self._tables)
        out.update(tables)
        return Landing(out)
