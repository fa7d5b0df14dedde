"""Column expressions and small table helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import checkpoint_dir


def plain(text: str) -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take Spark's faster lower()."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold number of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def stored(df: DataFrame) -> DataFrame:
    """Compute once into the session's shared checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored_table(df: DataFrame) -> DataFrame:
    """Compute once into a compressed table of its own in the shared checkpoint folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stored_table`` for steps in between: its tables are deleted when the block ends."""
    path = f"{checkpoint_dir(spark)}/passing-{uuid.uuid4().hex}"

    def store(df: DataFrame) -> DataFrame:
        table = f"{path}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(table)
        return spark.read.schema(df.schema).parquet(table)

    try:
        yield store
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def unused_name(df: DataFrame, name: str) -> str:
    """The name with as many underscores in front as no column has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame, name: str = "_row") -> DataFrame:
    """A stored copy of the table with its rows numbered in a column ``name``.

    Numbers given during a scan depend on how Spark splits the files, which
    changes with the cores at hand. Stored ones are the same in every scan.
    """
    return stored_table(docs.withColumn(name, F.monotonically_increasing_id()))


def row_number(row: str | None) -> Column:
    """The column that numbers the rows; without one, numbers that hold for this scan only."""
    return F.monotonically_increasing_id() if row is None else F.col(row)
