"""Exact token counts of every prefix of a text.

A prefix ends with exactly one token that may follow the last token of what stands
before it.  So one pass from left to right finds the count at every position from the
counts at earlier ones.  The stored steps from one prefix to the next then answer how
many tokens a text has, or how much of it fits a budget, without encoding it again.

Tokens never span the start of a word, so each distinct word is worked out once.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.texts import grouped

SPACE = "▁"  # stands for a space in the vocabulary
WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
#: Words, and pairs of tokens, that a Python worker keeps at most.
KEPT_WORDS = 300_000
KEPT_PAIRS = 300_000
SHORT = (2, 1)


class PrefixCounter:
    """Prefix counts for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.pieces = {
            self.model.id_to_piece(i)
            for i in range(self.model.get_piece_size())
            if not any(kind(i) for kind in special)
        }
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.pieces):
            raise ValueError("a token of this vocabulary spans words")
        #: Lengths of the tokens that end in three given characters, and of shorter ones.
        sizes: dict[str, set[int]] = defaultdict(lambda: set(SHORT))
        for piece in self.pieces:
            if len(piece) > 2:
                sizes[piece[-3:]].add(len(piece))
        self.sizes = {ending: tuple(sorted(found, reverse=True)) for ending, found in sizes.items()}
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def may_follow(self, left: str, piece: str) -> bool:
        """Whether the encoder leaves these two tokens side by side ('' for a start)."""
        allowed = self.follows.get((left, piece))
        if allowed is None:
            if len(self.follows) >= KEPT_PAIRS:
                self.follows.clear()
            # The line feed keeps the encoder's leading space away from the tokens.
            found = self.model.encode("\n" + left + piece, out_type=str)[2:]
            allowed = self.follows[left, piece] = found == ([left, piece] if left else [piece])
        return allowed

    def steps(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with the change that each character makes to its token count (signed bytes).

        Words come in sorted order, so that one goes on from the prefix it shares with the last.
        """
        last, counts, before = [""], [0], ""
        pieces, follows = self.pieces, self.follows
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in self.sizes.get(word[max(0, end - 3) : end], SHORT):
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece not in pieces:
                        continue
                    allowed = follows.get((last[start], piece))
                    if self.may_follow(last[start], piece) if allowed is None else allowed:
                        last.append(piece)
                        counts.append(counts[start] + 1)
                        break
                else:  # a character outside the vocabulary becomes its bytes
                    last.append("")
                    counts.append(counts[end - 1] + len(word[end - 1].encode()))
            yield word, array("b", map(sub, counts[1:], counts)).tobytes()
            before = word

    def prefix_steps(self, texts: list[str]) -> Iterator[bytes]:
        """``steps`` over whole texts; the encoder's leading space counts with the first character."""
        split = [WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        distinct = set().union(*split)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS // 2:  # words that come again are kept on
            self.known_before, self.known, new = self.known, {}, distinct
        again = new & self.known_before.keys()
        self.known.update((word, self.known_before[word]) for word in again)
        self.known.update(self.steps(new - again))
        for words in split:
            steps = b"".join(map(self.known.__getitem__, words))
            yield array("b", [sum(array("b", steps[:2]))]).tobytes() + steps[2:] if steps else b""


@lru_cache(maxsize=2)
def prefix_counter(model: bytes) -> PrefixCounter:
    """One counter per Python worker and model, so that known words outlive a task."""
    return PrefixCounter(model)


def total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has ``budget`` tokens at most."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def fitting_chars(steps: Column, budget: int) -> Column:
    """``longest_prefix`` of stored steps: where to cut a text for a token budget."""

    @F.pandas_udf("long")
    def chars(stored: pd.Series) -> pd.Series:
        return stored.map(lambda x: longest_prefix(x, budget)).astype("int64")

    return chars(F.coalesce(steps, F.lit(b"")))


def with_token_counts(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and ``prefix_steps``, from which any prefix's count follows.

    ``prefix_steps`` has a signed byte per character: their sum up to a position is the
    token count of the text cut there.  NULL counts as an empty text, which has no
    tokens.  Columns of these names are replaced.
    """

    @F.pandas_udf("n_tokens long, prefix_steps binary")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(model)
        for batch in batches:
            steps = [x for group in grouped(batch) for x in counter.prefix_steps(group)]
            yield pd.DataFrame({"n_tokens": [total(x) for x in steps], "prefix_steps": steps})

    found = counted(F.coalesce(F.col(column), F.lit("")))
    kept = [c for c in docs.columns if c not in ("n_tokens", "prefix_steps")]
    return docs.select(*map(F.col, kept), found.alias("_counted")).select(*kept, "_counted.*")
