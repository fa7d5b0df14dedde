"""The corpus jobs as functions of ``(spark, folder)`` over a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    decontamination, exact_dedup, fill_middle, packing, personal_data, quality, repeats, simhash, token_counts, token_files, toxicity, whitening,
)
from tiffin.llm.columns import fold, table
from tiffin.llm.encoding import TokenizerFile
from tiffin.session import checkpoint_dir


def tokenizer(name: str) -> TokenizerFile:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the session's shared storage."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2048."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written as Arrow files and read back."""
    manifest = token_files.write_token_files(
        table(spark, folder, "documents"), new_folder(spark, "token-files"), tokenizer("byte_bpe_50k.json")
    )
    return token_files.read_token_files(manifest)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every document, through a new cache."""
    return token_counts.count_tokens(
        table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), new_folder(spark, "token-counts")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep="largest").drop("row_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3).drop("row_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten-word passages of the benchmark, and which items these are from."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two of three folds of the labels."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = quality.learn_quality(docs, table(spark, folder, "labels"), use=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four of five folds of the labels."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"), use=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occur earlier."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).cast("long")
    return left.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding projected on the 16 strongest directions of all, scaled to unit variance."""
    out = whitening.whiten(table(spark, folder, "embeddings"), components=16)
    return out.withColumn("deviation", F.col("deviation").cast("long"))


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle, and restored from that."""
    made = table(spark, folder, "documents").select("doc_id", fill_middle.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data; ``base_sha256`` covers the kinds that need no telling words."""
    found = table(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_kind = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.CERTAIN))
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in personal_data.CERTAIN],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
