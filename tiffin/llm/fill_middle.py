"""Rearrange texts so that a model learns to fill in the middle.

A text is cut into prefix, middle and suffix, and the middle is moved to the
end, behind marks that say which piece is which. Cuts are counted in code points
but made in UTF-8 bytes. The step between the two is a learned index: straight
lines fitted to the byte offsets of all code points predict where each begins,
and the stored difference from the line makes the prediction exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tiffin.llm.words import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
PLAIN, SUFFIX_FIRST = 10, 20  # of a hundred texts left as they are; of a hundred others with the suffix in front
ERROR = 127  # the furthest an offset may be from its line, so that differences take one byte


@dataclass(frozen=True)
class RankIndex:
    """Where the i-th of some rising offsets lies, as straight segments and what they miss."""

    first: np.ndarray  # rank at which each segment begins
    start: np.ndarray  # its offset there
    slope: np.ndarray
    missed: np.ndarray  # offset less prediction, for every rank

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = ERROR) -> RankIndex:
        """Segments that no offset is further from than ``error``; those that don't fit are halved."""
        segments, missed, ahead = [], np.zeros(len(offsets), np.int8), [(0, len(offsets))]
        while ahead:
            a, b = ahead.pop()
            slope = (offsets[b - 1] - offsets[a]) / max(b - 1 - a, 1)
            off = offsets[a:b] - cls._line(offsets[a], slope, np.arange(b - a))
            if np.abs(off).max() <= error:
                segments.append((a, offsets[a], slope))
                missed[a:b] = off
            else:
                ahead += [((a + b) // 2, b), (a, (a + b) // 2)]
        first, start, slope = zip(*segments, strict=True)
        return cls(np.array(first), np.array(start), np.array(slope), missed)

    @staticmethod
    def _line(start: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return start + np.rint(slope * steps).astype(np.int64)

    def offset(self, rank: np.ndarray) -> np.ndarray:
        """Exact offsets of the given ranks."""
        k = np.searchsorted(self.first, rank, side="right") - 1
        return self._line(self.start[k], self.slope[k], rank - self.first[k]) + self.missed[rank]


def byte_cuts(texts: pa.Array, cuts: list[np.ndarray]) -> list[np.ndarray]:
    """Byte offsets in UTF-8 texts of cuts counted in code points, one array of cuts after another."""
    found = [[np.empty(0, np.int64)] for _ in cuts]
    for text in blocks(texts):
        # A code point begins at every byte that doesn't continue one; the end counts as a beginning, too.
        begins = np.append(np.flatnonzero((text.data & 0xC0) != 0x80), len(text.data))
        index = RankIndex.fit(begins)
        start = text.offsets[:-1]
        rank = np.searchsorted(begins, start)
        for out, cut in zip(found, cuts, strict=True):
            out.append(index.offset(rank + cut[text.first : text.first + len(start)]) - start)
    return [np.concatenate(x) for x in found]


@F.arrow_udf(StructType().add("first", IntegerType()).add("second", IntegerType()))
def _byte_cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    places = byte_cuts(text, [first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    return pa.StructArray.from_arrays([pa.array(p, pa.int32()) for p in places], ["first", "second"])


def fill_in_middle(doc_id: Column, text: Column, seed: int = SEED, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> Column:
    """``n, form, prefix_chars, middle_chars, output`` of a text, chosen by a hash of seed and identifier.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or
    "plain" for texts that stay as they are: some by chance, empty ones, and those
    that hold a mark already. A null text counts as empty and a null identifier
    as an empty one; rows with the same identifier get the same random numbers.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    n = F.char_length(text).cast("long")
    first, second = F.least(h[0] % (n + 1), h[1] % (n + 1)), F.greatest(h[0] % (n + 1), h[1] % (n + 1))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((n == 0) | marked | (h[2] % 100 >= 100 - plain), "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    raw = text.cast("binary")
    at = _byte_cuts(raw, first, second)
    piece = lambda a, b: F.substring(raw, a + 1, b - a).cast("string")
    prefix, middle, suffix = piece(F.lit(0), at["first"]), piece(at["first"], at["second"]), piece(at["second"], F.octet_length(text))
    p, s, m = F.lit(PREFIX), F.lit(SUFFIX), F.lit(MIDDLE)
    output = (
        F.when(form == "plain", text).when(form == "psm", F.concat(p, prefix, s, suffix, m, middle)).otherwise(F.concat(s, suffix, p, prefix, m, middle))
    )
    return F.struct(
        n.alias("n"), form.alias("form"), F.when(form != "plain", first).alias("prefix_chars"),
        F.when(form != "plain", second - first).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = F.when(form == "psm", F.array(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
    return F.when(form == "plain", output).otherwise(F.array_join(F.coalesce(order, F.array(*[F.get(parts, F.lit(i)) for i in (2, 3, 1)])), ""))
