"""Toxicity by a linear classifier that does not react to who is mentioned.

Words that name groups of people turn up in insults more than elsewhere, and a
plain classifier learns to distrust them. Here every labelled text that names a
group is also read with another group's name in its place, and the model pays
for any change of its score, so neutral mentions stay neutral.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import plain
from tiffin.llm.features import TERM_BITS, terms
from tiffin.llm.learning import EXAMPLES, examples, logistic
from tiffin.llm.words import Words, blocks, find_words

# Words that name groups of people; those of one line can take each other's place.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab", "chinese", "indian"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"), ("elderly", "young"),
)
MAX_TERMS = 2000
ASSOCIATION = 4.0  # standard errors by which a term must be more common in one class
SWAP_PENALTY = 10.0
RIDGE = 1e-4  # price of large weights
STEPS = 30
BLOCK_ROWS = 1000
PRECISION = 1e-3


def swapped(text: bytes, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> bytes:
    """The text with every identity term replaced by the next one of its group."""
    other = {a.encode(): b.encode() for g in groups for a, b in zip(g, (*g[1:], g[0]), strict=True)}
    pattern = re.compile(rb"\b(" + b"|".join(other) + rb")\b", re.IGNORECASE)
    return pattern.sub(lambda m: other[m[0].lower()], text)


def _term_sets(column: pa.Array) -> list[np.ndarray]:
    """The different terms of each text."""
    out = []
    for text in blocks(column):
        words = find_words(text)
        keys = np.unique((words.doc[:, None] << TERM_BITS) | terms(words))
        edges = np.searchsorted(keys, np.arange(len(text.offsets)) << TERM_BITS)
        out += [(keys[a:b] & ((1 << TERM_BITS) - 1)).astype(np.int32) for a, b in zip(edges, edges[1:], strict=False)]
    return out


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each text, and after swapping those of the texts that name a group."""
    kind = pa.list_(pa.int32())
    for batch in batches:
        texts = batch.column(0).to_pylist()
        others = [swapped(t) for t in texts]
        named = [a != b for a, b in zip(texts, others, strict=True)]
        changed = iter(_term_sets(pa.array([o for o, n in zip(others, named, strict=True) if n], pa.binary())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(_term_sets(batch.column(0)), kind), pa.array([next(changed) if n else None for n in named], kind), batch.column(1)],
            ["terms", "swapped", "label"],
        )


@dataclass(frozen=True)
class TermSets:
    """Sets of terms, one after another."""

    terms: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> TermSets:
        column = column.combine_chunks()
        return cls(column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64))

    def among(self, chosen: np.ndarray) -> ChosenTerms:
        """Which of the chosen terms each set has."""
        place = np.full(1 << TERM_BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        column = place[self.terms]
        row = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        return ChosenTerms(row[column >= 0], column[column >= 0], len(self.sizes), len(chosen))


@dataclass(frozen=True)
class ChosenTerms:
    """A matrix of zeros and ones, a row per set and a column per chosen term, kept as the places of the ones."""

    row: np.ndarray  # rising
    column: np.ndarray
    rows: int
    columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.rows)

    def summed(self, per_row: np.ndarray) -> np.ndarray:
        """The column sums after every row is multiplied by its number."""
        return np.bincount(self.column, per_row[self.row], self.columns)

    def block(self, first: int, last: int) -> np.ndarray:
        """Rows of the matrix written out."""
        a, b = np.searchsorted(self.row, [first, last])
        out = np.zeros((last - first, self.columns), np.float32)
        out[self.row[a:b] - first, self.column[a:b]] = 1
        return out

    def blocks(self) -> Iterator[tuple[int, int]]:
        return ((a, min(a + BLOCK_ROWS, self.rows)) for a in range(0, self.rows, BLOCK_ROWS))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per term, most of them zero
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """0 to 1 for each text; a term counts once however often it occurs."""
        found = [np.empty(0)]
        for text in blocks(column):
            words: Words = find_words(text)
            term = terms(words)
            at, which = np.nonzero(self.weights[term])
            keys = np.unique(words.doc[at] << TERM_BITS | term[at, which])
            found.append(np.bincount(keys >> TERM_BITS, self.weights[keys & ((1 << TERM_BITS) - 1)], len(text.offsets) - 1))
        return logistic(np.concatenate(found) + self.bias)


def fit(
    sets: TermSets, toxic: np.ndarray, named: np.ndarray, others: TermSets,
    penalty: float = SWAP_PENALTY, max_terms: int = MAX_TERMS, steps: int = STEPS,
) -> ToxicityModel:
    """Logistic regression on the terms tied to either class, with a price on score changes under swaps.

    ``others`` are the sets after swapping of the texts where ``named``, in
    order. Without texts of both kinds every text scores 1 if there are toxic
    ones, else 0.
    """
    weights = np.zeros(1 << TERM_BITS, np.float32)
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    if not n1 or not n0:
        return ToxicityModel(weights, 40.0 if n1 else -40.0)
    in_toxic = np.repeat(toxic, sets.sizes)
    of_class = [np.bincount(sets.terms[in_toxic == k], minlength=len(weights)) for k in (True, False)]
    share = (of_class[0] + of_class[1] + 1) / (n1 + n0)
    tie = np.abs((of_class[0] + 0.5) / (n1 + 1) - (of_class[1] + 0.5) / (n0 + 1)) / np.sqrt(share * (1 / n1 + 1 / n0))
    strongest = np.argsort(-tie, kind="stable")[:max_terms]
    chosen = strongest[tie[strongest] > ASSOCIATION]
    x, others_x, k = sets.among(chosen), others.among(chosen), len(chosen)
    # Matrices over all texts are summed from blocks of rows, so memory doesn't grow with the texts.
    price = np.zeros((k, k))
    at = np.concatenate([[0], np.cumsum(named)])
    for a, b in x.blocks():
        change = x.block(a, b)[named[a:b]] - others_x.block(at[a], at[b])
        price += change.T @ change
    price = penalty * price / max(int(at[-1]), 1) + RIDGE * np.eye(k)

    def loss(w: np.ndarray, bias: float) -> float:
        z = x.times(w) + bias
        return float(np.mean(np.logaddexp(0, z) - toxic * z) + 0.5 * w @ price @ w)

    w, bias, n = np.zeros(k), 0.0, len(toxic)
    for _ in range(steps):  # Newton's method, with shorter steps where a whole one overshoots
        chance = logistic(x.times(w) + bias)
        spread = chance * (1 - chance)
        slope = np.append(x.summed(chance - toxic) / n + price @ w, np.mean(chance - toxic))
        curve = np.zeros((k + 1, k + 1))
        for a, b in x.blocks():
            rows = x.block(a, b)
            curve[:k, :k] += (rows * spread[a:b, None].astype(np.float32)).T @ rows
        curve[k, :k] = curve[:k, k] = x.summed(spread)
        curve[k, k] = spread.sum()
        curve /= n
        curve[:k, :k] += price
        curve[k, k] += 1e-8
        step, now = np.linalg.solve(curve, slope), loss(w, bias)
        while loss(w - step[:k], bias - step[k]) > now and np.abs(step).max() > PRECISION:
            step = step / 2
        w, bias = w - step[:k], bias - step[k]
        if np.abs(step).max() <= PRECISION:
            break
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", use: Column | None = None, limit: int = EXAMPLES
) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents; label 1 is toxic."""
    rows = examples(docs, labels, label, use, limit).mapInArrow(_example_rows, "terms array<int>, swapped array<int>, label int").toArrow()
    named = rows["swapped"].is_valid()
    return fit(TermSets.of(rows["terms"]), rows["label"].to_numpy() == 1, named.to_numpy(), TermSets.of(rows["swapped"].filter(named)))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """A text column's toxicity from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column))

    return score(plain(text).cast("binary"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, columns unchanged.

    Null texts count as empty. Rows with equal texts get equal scores, so they
    stay or go together; without any labels all stay.
    """
    return docs.where(toxicity_score(learn_toxicity(docs, labels)) < 0.5)
