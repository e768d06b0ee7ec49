"""Training texts whose middle part comes last, so that a model learns to fill gaps.

A text is cut in three between characters, and marks show which part follows.  Cuts are
drawn by character, but texts are stored as UTF-8, where characters differ in length.  A
learned index finds the byte at which a character starts: lines fitted to all boundaries
predict it within a fixed error, and the stored rest of each prediction corrects it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Percentage of texts that are cut, and of those that start with their suffix.
CUT = 90
STARTS_WITH_SUFFIX = 20
#: Bytes by which a line may miss a boundary; with rounding, corrections still fit a signed byte.
MOST_OFF = 120
#: Boundaries that a line is first tried on; each further step is twice as long.
STEP = 256


def boundaries(raw: np.ndarray) -> np.ndarray:
    """Where the characters of UTF-8 bytes start, and the end of the text."""
    return np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))


def longest_line(offsets: np.ndarray, start: int) -> tuple[int, float]:
    """How far a line from a boundary on stays within ``MOST_OFF``, and its slope.

    Each further boundary narrows the slopes that still fit, until none is left.
    """
    low, high = 0.0, np.inf
    end, step = start + 1, STEP
    while end < len(offsets):
        rise = offsets[end : end + step] - offsets[start]
        run = np.arange(end - start, end - start + len(rise))
        lows = np.maximum.accumulate(np.maximum((rise - MOST_OFF) / run, low))
        highs = np.minimum.accumulate(np.minimum((rise + MOST_OFF) / run, high))
        fits = int(np.searchsorted(lows > highs, True))
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        end += fits
        if fits < len(rise):
            break
        step *= 2
    return end, (low + high) / 2 if end > start + 1 else 0.0


@dataclass
class RankIndex:
    """Offsets by rank: lines that predict them, and a byte of correction for each."""

    firsts: np.ndarray  # rank at which each line starts
    origins: np.ndarray  # offset of that rank
    slopes: np.ndarray
    corrections: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        firsts, slopes, start = [], [], 0
        while start < len(offsets):
            firsts.append(start)
            start, slope = longest_line(offsets, start)
            slopes.append(slope)
        index = cls(np.array(firsts), offsets[firsts], np.array(slopes), np.zeros(len(offsets), np.int8))
        index.corrections = (offsets - index.predicted(np.arange(len(offsets)))).astype(np.int8)
        return index

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.origins[line] + np.rint(self.slopes[line] * (ranks - self.firsts[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.corrections[ranks]


def rearranged(text: str, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """Length, form, length of prefix and middle, and the new text, by four drawn numbers."""
    raw = text.encode()
    starts = boundaries(np.frombuffer(raw, np.uint8))
    n = len(starts) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= CUT:
        return n, PLAIN, None, None, text
    cuts = sorted(draw % (n + 1) for draw in draws[:2])
    first, second = RankIndex.fit(starts).offsets(np.array(cuts)).tolist()
    prefix, middle, suffix = (part.decode() for part in (raw[:first], raw[first:second], raw[second:]))
    if draws[3] % 100 < STARTS_WITH_SUFFIX:
        form, parts = SUFFIX_FIRST, (SUFFIX, suffix, PREFIX, prefix)
    else:
        form, parts = PREFIX_FIRST, (PREFIX, prefix, SUFFIX, suffix)
    return n, form, cuts[0], cuts[1] - cuts[0], "".join((*parts, MIDDLE, middle))


def middle_last(text: Column, doc_id: Column, seed: int = 1) -> Column:
    """A struct of the text's ``n`` characters, its new ``form``, where it was cut, and the new ``text``.

    The seed and the document's id decide on form and cuts, so each run gives the same;
    NULL ids count as ''.  The form is ``plain``, with NULL for ``prefix_chars`` and
    ``middle_chars``, if the text stays as it is: one in ten, and all texts that are NULL
    (taken as ''), empty, or hold a mark themselves.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, text string")
    def moved(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [
            rearranged(text, [int(digest[k : k + 8], 16) for k in range(0, 32, 8)])
            for text, digest in zip(texts, digests, strict=True)
        ]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "text"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    return moved(F.coalesce(text, F.lit("")), F.sha2(named, 256))


def original(text: Column, form: Column) -> Column:
    """The text before its middle was moved.  No part holds a mark, so the marks show the parts."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == SUFFIX_FIRST, F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(text)
    )
