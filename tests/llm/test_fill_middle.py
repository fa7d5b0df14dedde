"""Filling in the middle against a version on plain strings, and the index behind it."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tiffin.llm import fill_middle
from tiffin.llm.fill_middle import RankIndex

TEXTS = [None, "", "a", "ab", "naïve café 😀 ünïcödé", "ends in <", "S> begins", "has <M> inside", "日本語" * 30_000 + "plain " * 20_000, "same", "same", *(f"text {i} é" * (i % 7) for i in range(120))]


def expected(key: str, text: str):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_moves_to_the_end_and_back(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(TEXTS)] + [(None, "no identifier", "extra", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = docs.select("doc_id", "text", fill_middle.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    found = made.select("*", fill_middle.restored(F.col("made.output"), F.col("made.form")).alias("restored")).collect()
    assert len(found) == len(rows) and {r.made.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        assert tuple(r.made) == expected("" if r.doc_id is None else str(r.doc_id), text) and r.restored == text
    assert docs.limit(0).select(fill_middle.fill_in_middle(F.col("doc_id"), F.col("text"))).count() == 0


def test_index_predicts_every_offset():
    rng = np.random.default_rng(5)
    for steps in (np.ones(1000), rng.integers(1, 5, 50_000), np.repeat([1, 4, 1, 3], 5000), np.array([1])):
        offsets = np.cumsum(steps).astype(np.int64)
        index = RankIndex.fit(offsets, error=20)
        assert np.array_equal(index.offset(np.arange(len(offsets))), offsets) and np.abs(index.missed.astype(int)).max() <= 20
    assert len(RankIndex.fit(np.arange(100_000)).first) == 1
