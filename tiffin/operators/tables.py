"""Stored warehouse tables on plain Parquet, updated partition by partition.

Parquet has no MERGE or UPDATE, and a Spark job must never overwrite a path
its own plan reads. Each table is therefore a set of partitions (hash
buckets of the key, or periods such as months); a run writes only the
partitions it changes into fresh folders, then commits. The commit is one
small row per table in the settings table (``srv_wf_settings``): the table's
partition folders, its schema and its load cursor. The settings table is
written last, in a new folder of its own, so a run that dies midway leaves
the previous commit in force and can simply be repeated.

Readers see exactly the committed partition folders. Folders of replaced
partitions stay behind; they belong to earlier commits.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SETTINGS = "srv_wf_settings"
PART = "_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Immediate sub-folders of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class TableStore:
    """Committed tables under one root folder, with their cursors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = 0
        self.tables: dict[str, dict] = {}
        self.cursors: dict[str, dict] = {}
        self._load()

    # ------------------------------------------------------------ commits
    def _settings_dirs(self) -> list[str]:
        dirs = list_dirs(self.spark, f"{self.root}/{SETTINGS}")
        return [d for d in dirs if exists(self.spark, d + "/_SUCCESS")]

    def _load(self) -> None:
        dirs = self._settings_dirs()
        if not dirs:
            return
        latest = dirs[-1]
        self.run = int(latest.rsplit("run-", 1)[1].split("-")[0])
        rows = self.spark.read.parquet(latest).collect()
        for r in rows:
            settings = json.loads(r["workflow_settings"])
            if r["workflow_key"].startswith("table:"):
                self.tables[r["workflow_key"][len("table:"):]] = settings
            else:
                self.cursors[r["workflow_key"]] = settings

    def commit(self, tables: dict[str, dict], cursors: dict[str, dict]) -> None:
        """Publish new table versions and cursors in one settings write."""
        self.tables.update(tables)
        self.cursors.update(cursors)
        rows = [(f"table:{k}", json.dumps(v, sort_keys=True)) for k, v in sorted(self.tables.items())]
        rows += [(k, json.dumps(v, sort_keys=True)) for k, v in sorted(self.cursors.items())]
        df = self.spark.createDataFrame(
            [(i + 1, k, v) for i, (k, v) in enumerate(rows)], "id BIGINT, workflow_key STRING, workflow_settings STRING"
        )
        df.coalesce(1).write.parquet(f"{self.root}/{SETTINGS}/{self._attempt()}")

    def _attempt(self) -> str:
        """A folder name no other attempt at this run uses, so one that stopped part-way is in nobody's way."""
        return f"run-{self.run:06d}-{uuid.uuid4().hex}"

    def begin(self) -> None:
        """Start a new run: later writes go to folders of this run."""
        self.run += 1

    # ------------------------------------------------------------- tables
    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, meta: dict | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The content of a table: committed, or of an uncommitted version; of some partitions, if named."""
        meta = meta or self.tables[name]
        schema = StructType.fromJson(json.loads(meta["schema"]))
        wanted = meta["parts"] if parts is None else set(parts)
        paths = [path for part, path in meta["parts"].items() if part in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def settings(self) -> DataFrame:
        """The committed settings table itself."""
        dirs = self._settings_dirs()
        return self.spark.read.parquet(dirs[-1])

    def write(self, name: str, rows: DataFrame, parts: Iterable[str] | None, meta: dict | None = None, spread: bool = True) -> dict:
        """Write the given partitions of a table and return its new version.

        ``rows`` is the complete new content of the partitions it covers, and
        carries the partition column ``_part``. ``parts`` lists every partition
        being replaced (None: all of them); one that ``rows`` leaves empty is
        dropped from the table. ``meta`` is the version to start from, if not the committed one.
        Without ``spread``, rows are written by the tasks that hold them: more files, but
        large rows that a shuffle has just dealt out don't travel again.
        """
        path = f"{self.root}/{name}/{self._attempt()}"
        if spread:
            # Rebalancing by the partition column lets adaptive execution pack
            # small partitions into few files and split large ones across tasks.
            rows = rows.hint("rebalance", PART)
        rows.write.option("compression", "zstd").partitionBy(PART).parquet(path)
        written = {d.rsplit(f"{PART}=", 1)[1]: d for d in list_dirs(self.spark, path) if f"{PART}=" in d}
        prior = (meta or self.tables.get(name, {})) if parts is not None else {}
        old = dict(prior.get("parts", {}))
        counts = dict(prior.get("counts", {}))
        for p in parts or []:
            old.pop(str(p), None)
            counts.pop(str(p), None)
        old.update(written)
        if written:
            # Statistics of the rewritten partitions only: Parquet footers
            # answer the count without reading the data.
            fresh = self.spark.read.parquet(path).groupBy(F.col(PART).cast("string")).count().collect()
            counts.update({str(r[0]): int(r[1]) for r in fresh})
        # Partition folders hold every column but the partition column.
        schema = StructType([f for f in rows.schema.fields if f.name != PART])
        return {"parts": old, "counts": counts, "schema": schema.json()}

    def statistics(self) -> list[tuple[str, str, int]]:
        """(table, partition, rows) of every committed partition, from the manifest."""
        return [
            (name, p, int(n))
            for name, meta in sorted(self.tables.items())
            for p, n in sorted(meta.get("counts", {}).items())
        ]

