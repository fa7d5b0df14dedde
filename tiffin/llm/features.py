"""Numeric features of texts for the classifiers, a batch of documents at a time."""

from __future__ import annotations

import string

import numpy as np

from tiffin.llm.words import Text, Words, shingles

# Kinds of bytes that are counted: each ASCII symbol on its own, then these groups.
GROUPS = ("upper", "lower", "digit", "space", "line", "other")
STYLE = (*string.punctuation, *GROUPS, "words", "word length", "repeated next", "different words", "different phrases")
TERM_BITS = 20
PREFIXES = (4, 5, 6, 7)  # bytes


def _kinds() -> np.ndarray:
    kind = np.full(256, len(string.punctuation) + GROUPS.index("other"), np.int64)
    for i, c in enumerate(string.punctuation):
        kind[ord(c)] = i
    for name, chars in (("upper", string.ascii_uppercase), ("lower", string.ascii_lowercase), ("digit", string.digits), ("space", " \t"), ("line", "\r\n")):
        kind[[ord(c) for c in chars]] = len(string.punctuation) + GROUPS.index(name)
    return kind


KIND = _kinds()


def _different(doc: np.ndarray, values: np.ndarray, docs: int) -> np.ndarray:
    """Different values per document."""
    order = np.argsort(values ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    doc, values = doc[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return np.bincount(doc[new], minlength=docs)


def style(text: Text, words: Words) -> np.ndarray:
    """How documents are written, whatever they say: one row per document, one column per name in STYLE."""
    docs = len(text.offsets) - 1
    sizes = np.diff(text.offsets)
    kinds = len(string.punctuation) + len(GROUPS)
    counts = np.bincount(np.repeat(np.arange(docs) * kinds, sizes) + KIND[text.data], minlength=docs * kinds).reshape(docs, kinds)
    n = np.bincount(words.doc, minlength=docs)
    some = np.maximum(n, 1)
    again = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    phrases, at = shingles(words, 3)
    of = words.doc[at]
    out = np.empty((docs, len(STYLE)))
    out[:, :kinds] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    out[:, kinds] = np.log1p(n)
    out[:, kinds + 1] = np.bincount(words.doc, words.end - words.start, docs) / some
    out[:, kinds + 2] = np.sqrt(np.bincount(words.doc[1:][again], minlength=docs) / some)
    out[:, kinds + 3] = np.log((_different(words.doc, words.hash, docs) + 1) / (n + 1))
    out[:, kinds + 4] = (_different(of, phrases, docs) + 1) / (np.bincount(of, minlength=docs) + 1)
    return out


def terms(words: Words) -> np.ndarray:
    """Numbers below 2 ** TERM_BITS for each word and its beginnings: one row per word."""
    found = [words.hash] + [words.prefix(n) + np.uint64(n) for n in PREFIXES]
    return np.stack([h >> np.uint64(64 - TERM_BITS) for h in found], axis=1).astype(np.int32)
