"""Encode texts with a public tokenizer file, remembering pieces already encoded.

Byte-pair tokenizers cut a text into pieces before they merge anything, so the
ids of a text are the ids of its pieces in order. Where the tokenizer's own
rules make a cut certain, texts are cut there and each different piece goes
through the tokenizers library once per worker; any other tokenizer gets whole
texts. The ids are the library's in either case.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Pre-tokenizer pattern that keeps letters, digits and symbols and drops white space.
WORDS_ONLY = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
WHITE = re.compile(r"\s")
OTHER_WHITE = tuple(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
MAX_PIECES = 800_000  # remembered by a worker, some 150 MB; the first ones met are the most frequent
TEXTS_AT_ONCE = 200


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's contents, read on the driver and sent to the tasks (a few MB at most)."""

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as f:
            return cls(os.path.basename(path), f.read())

    @property
    def version(self) -> str:
        """Digest that changes whenever the tokenizer file does."""
        return hashlib.sha256(self.name.encode() + b"\0" + self.content).hexdigest()

    def encoder(self) -> Encoder:
        return _encoder(self)


@lru_cache(maxsize=4)
def _encoder(file: TokenizerFile) -> Encoder:
    return SentencePieceEncoder(file) if file.name.endswith(".model") else Encoder(file)


def split_single_spaces(text: str) -> list[str]:
    """The text cut at spaces that stand alone between other characters."""
    odd = text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text or any(c in text for c in OTHER_WHITE)
    return SINGLE_SPACE.split(text) if odd else text.split(" ")


def certain_cuts(spec: dict) -> str:
    """Where a tokenizers file surely cuts: "space led", "white space dropped" or "none"."""
    added = spec.get("added_tokens") or []
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
        return "none"
    if spec.get("truncation") or spec.get("padding") or spec.get("post_processor"):
        return "none"
    pre, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not normalizer:
        return "space led"
    steps = pre.get("pretokenizers") or [{}]
    kinds = {n["type"] for n in (normalizer or {}).get("normalizers", [])}
    if (
        steps[0].get("type") == "Split"
        and steps[0]["pattern"].get("Regex") == WORDS_ONLY
        and steps[0]["behavior"] == "Removed"
        and steps[0]["invert"]
        and kinds <= {"NFC", "Replace", "Lowercase"}
    ):
        return "white space dropped"
    return "none"


class Encoder:
    """Encodes with the tokenizers library; special strings inside texts are read as it reads them."""

    def __init__(self, file: TokenizerFile):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.content.decode())
        self.cuts = certain_cuts(json.loads(file.content))
        self.known: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        # Byte-level vocabularies write a space as this letter.
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])

    def pieces(self, text: str) -> list[str]:
        if self.cuts == "space led":
            # Each piece but the first begins with the space before it, which is left
            # out of the key; the first one's key gets a space that no other key begins with.
            found = split_single_spaces(text)
            found[0] = " " + found[0]
            return found
        if self.cuts == "white space dropped":
            return text.replace("\n", " ").split(" ")
        return [" " + text]

    def source(self, piece: str) -> str:
        if self.cuts == "white space dropped":
            return piece
        return piece[1:] if piece[:1] == " " else " " + piece

    def encoded(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces not met before.

        Where pieces begin with a space and hold no other white space, they are
        encoded as one text; a token that begins with a space begins a piece.
        """
        found: dict[str, bytes] = {}
        if self.cuts == "space led":
            plain = [p for p in pieces if not WHITE.search(p)]
            ids = self.tokenizer.encode_batch_fast(["".join([f" {p}" for p in plain])], add_special_tokens=False)[0].ids
            begins = np.flatnonzero(self.begins[ids]).tolist()
            if plain and len(begins) == len(plain):
                raw = array("I", ids).tobytes()
                found = {p: raw[4 * a : 4 * b] for p, a, b in zip(plain, begins, [*begins[1:], len(ids)], strict=True)}
                pieces = [p for p in pieces if p not in found]
        encoded = self.tokenizer.encode_batch_fast([self.source(p) for p in pieces], add_special_tokens=False)
        found.update((p, array("I", e.ids).tobytes()) for p, e in zip(pieces, encoded, strict=True))
        return found

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            out += self._ids(texts[at : at + TEXTS_AT_ONCE])
        return out

    def _ids(self, texts: list[str]) -> list[bytes]:
        known, rows, gaps, new = self.known, [], [], {}
        for text in texts:
            pieces = self.pieces(text)
            ids = list(map(known.get, pieces))
            if None in ids:
                for i, x in enumerate(ids):
                    if x is None:
                        new[pieces[i]] = None
                        gaps.append((ids, i, pieces[i]))
            rows.append(ids)
        new = self.encoded(list(new))
        if self.cuts != "none" and len(known) < MAX_PIECES:
            known.update(new)
        for ids, i, piece in gaps:
            ids[i] = new[piece]
        return [b"".join(ids) for ids in rows]


class SentencePieceEncoder(Encoder):
    """Encodes with the sentencepiece library, whole texts at a time."""

    def __init__(self, file: TokenizerFile):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=file.content)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.tokenizer.encode(texts, num_threads=1)]
