"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, and the chance that one
is preferred to another depends on the difference of their strengths. Here the
strength is linear in how a text is written (symbols, capitals, repetition,
word lengths), learned from pairs of a good and a poor document. The cut
between good and poor is the quantile of strengths that leaves as many
documents above it as were labelled good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import plain, stored
from tiffin.llm.features import STYLE, style
from tiffin.llm.learning import EXAMPLES, examples, known_labels, logistic
from tiffin.llm.words import blocks, find_words

PAIRS = 20_000
STEPS = 400


def _styles(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.empty((0, len(STYLE))), *(style(t, find_words(t)) for t in blocks(column))])


def _style_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(list(_styles(batch.column(0)))), batch.column(1)], ["style", "label"])


@dataclass(frozen=True)
class QualityModel:
    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, styles: np.ndarray) -> np.ndarray:
        """0 to 1, at least 0.5 where a text ranks above the cut."""
        return logistic(self.strength(styles) - self.cut)

    def strength(self, styles: np.ndarray) -> np.ndarray:
        return np.clip((styles - self.middle) / self.scale, -5, 5) @ self.weights


def fit(styles: np.ndarray, good: np.ndarray, pairs: int = PAIRS, steps: int = STEPS, seed: int = 0) -> QualityModel:
    """Learn strengths from random pairs of a good and a poor document.

    Without documents of both kinds there is nothing to compare: every text
    then scores 1 if there are good ones, else 0.
    """
    width = styles.shape[1]
    if not good.any() or good.all():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -40.0 if good.any() else 40.0)
    model = QualityModel(styles.mean(axis=0), styles.std(axis=0) + 1e-6, np.zeros(width), 0.0)
    rng, scaled = np.random.default_rng(seed), np.clip((styles - model.middle) / model.scale, -5, 5)
    difference = scaled[rng.choice(np.flatnonzero(good), pairs)] - scaled[rng.choice(np.flatnonzero(~good), pairs)]
    weights = model.weights
    for _ in range(steps):
        weights = weights + 0.3 * (difference.T @ logistic(-difference @ weights) / pairs - 0.001 * weights)
    cut = float(np.quantile(scaled @ weights, 1 - good.mean(), method="midpoint"))
    return QualityModel(model.middle, model.scale, weights, cut)


def learn_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", use: Column | None = None, limit: int = EXAMPLES
) -> QualityModel:
    """Fit the weights on at most ``limit`` labelled documents and the cut on all of them; label 1 is good."""
    rows = examples(docs, labels, label, use, limit).mapInArrow(_style_rows, "style array<double>, label int").toPandas()
    styles = np.array(rows["style"].tolist(), float).reshape(-1, len(STYLE))
    model = fit(styles, rows["label"].to_numpy() == 1)
    if rows["label"].nunique() < 2:
        return model
    strength = _of_text(model.strength, "text").alias("strength")
    ranked = stored(docs.select(F.col("doc_id").alias("_id"), strength).join(known_labels(labels, label, use), "_id").select("strength", "label"))
    n, good = ranked.agg(F.count("*"), F.sum("label")).first()
    # The strengths on both sides of the cut: as many documents are above it as are good.
    sides = ranked.agg(F.percentile("strength", F.array(F.lit((n - good - 1) / (n - 1)), F.lit((n - good) / (n - 1))))).first()[0]
    return replace(model, cut=sum(sides) / 2)


def _of_text(measure: Callable[[np.ndarray], np.ndarray], text: str) -> Column:
    @F.arrow_udf("double")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array(measure(_styles(column)))

    return measured(plain(text).cast("binary"))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """A text column's quality from 0 to 1; null counts as empty."""
    return _of_text(model.score, text)
