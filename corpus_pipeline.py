"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the tables ``labels`` and ``benchmark``. The
result of a stage is stored as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm import decontamination, exact_dedup, packing, simhash, toxicity
from tiffin.llm.columns import stored_table, table
from tiffin.llm.queries import tokenizer


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with fingerprints at most three bits apart."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` on."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
