"""What the two text classifiers share: a bounded set of labelled documents to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import plain

EXAMPLES = 8000


def known_labels(labels: DataFrame, label: str, use: Column | None = None, doc_id: str = "doc_id") -> DataFrame:
    """``_id`` and ``label`` (0 or 1) of every document that may be learned from; repeated labels are averaged."""
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    if use is not None:
        known = known.where(use)
    return known.groupBy(F.col(doc_id).alias("_id")).agg((F.avg(label) >= 0.5).cast("int").alias("label"))


def examples(
    docs: DataFrame, labels: DataFrame, label: str, use: Column | None = None, limit: int = EXAMPLES,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``text`` (binary) and ``label`` (0 or 1) of at most ``limit`` labelled documents, chosen by a hash of the id.

    ``use`` says which identifiers may be learned from. Rows without a label or
    identifier are left out; repeated labels of a document are averaged.
    """
    chosen = known_labels(labels, label, use, doc_id).orderBy(F.xxhash64("_id"), "_id").limit(limit)
    # The chosen rows are at most ``limit``, so they can go to every task.
    texts = docs.select(F.col(doc_id).alias("_id"), plain(text).cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
