"""Token counts with a cache keyed by content and tokenizer version.

Counting is slow and corpora repeat themselves, within one run and between
runs. Counts are therefore stored under the digest of the content and of the
tokenizer file; a run encodes each different text it has no count for, once,
and appends those counts to the cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import plain
from tiffin.llm.encoding import TokenizerFile

CACHE = "content binary, tokenizer string, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache: str, doc_id: str = "doc_id", text: str = "text",
    limit: int = 2048, normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Per row ``doc_id, n_bytes, n_tokens, over_limit``.

    ``cache`` is a folder of Parquet files, made if missing. ``normalise`` may
    map texts that surely have equal counts to one form; by default only null
    becomes empty. Rows that repeat are counted once and returned each; a null
    identifier is kept.
    """
    spark, version = docs.sparkSession, tokenizer.version
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    content = plain(text)
    digest = F.unhex(F.sha2(normalise(content) if normalise else content, 256))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(content).cast("long").alias("n_bytes"), digest.alias("content"))
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).select("content", "n_tokens")

    # One row stands for each missing text; only those rows' texts are encoded.
    missing = keyed.join(counts, "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select(F.col(doc_id).alias("_id"), content.alias("_text"), digest.alias("_content"))
    chosen = texts.join(missing, (F.col("_content") == F.col("content")) & F.col("_id").eqNullSafe(F.col("doc_id")), "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            n = [len(ids) // 4 for ids in encoder.ids(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["content", "n_tokens"])

    new = chosen.select("_content", "_text").mapInArrow(encode, "content binary, n_tokens long")
    new.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    # A text may be in the cache twice, from runs side by side or repeated rows.
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(known, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
