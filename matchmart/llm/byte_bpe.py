"""Byte-level BPE: texts to token ids and back, by replaying merges over a corpus.

A task collects the distinct words of a group of documents and keeps, for every
token pair that can merge, the positions where it stands.  Merges then run in rank
order, each over all its positions at once, and only the pairs next to a merge are
looked up anew.  Ids of words seen before are kept, so most words cost a lookup.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.texts import grouped

#: Pieces of a text that are encoded on their own: contractions, words, numbers, symbols, white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Words whose ids a Python worker keeps at most, besides those of the group at hand.
KEPT_WORDS = 300_000

WALL, MERGED = -1, -2  # between words; the right half of a merge
SHIFT = 1 << 20  # a pair's key is left * SHIFT + right; ids are smaller
WALL_BYTE = 0xFF  # never part of UTF-8 text


class MergeReplay:
    """Encoder and decoder for a vocabulary of lines ``base64(token) rank``."""

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.of_byte[WALL_BYTE] = WALL
        self.of_bytes = np.array(
            [[self.ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)]
        )
        self.of_bytes[WALL_BYTE, :] = self.of_bytes[:, WALL_BYTE] = -1
        #: Rank of the token that two neighbours form, by the pair's key.
        self.of_pair = {
            left * SHIFT + right: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None
            and (right := self.ranks.get(token[cut:])) is not None
        }
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [SPLIT.findall(text) for text in texts]
        distinct = set().union(*split)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known, new = {}, distinct
        self.known.update(self.replay(list(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def replay(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        encoded = [word.encode() for word in words]
        whole = [self.ranks.get(raw) for raw in encoded]
        wall = bytes([WALL_BYTE])
        # A word that is a token needs no merge and leaves an empty slot.
        slots = (raw if rank is None else b"" for raw, rank in zip(encoded, whole, strict=True))
        flat = np.frombuffer(wall + wall.join(slots) + wall, np.uint8)
        symbols = self.of_byte[flat].tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))

        first = self.of_bytes[flat[:-1], flat[1:]]
        found = np.flatnonzero(first >= 0)
        found = found[np.argsort(first[found], kind="stable")]
        ranks, begins = np.unique(first[found], return_index=True)
        positions = dict(
            zip(ranks.tolist(), map(np.ndarray.tolist, np.split(found, begins[1:])), strict=False)
        )
        queue = list(positions)
        heapq.heapify(queue)
        formed = self.of_pair.get
        while queue:
            rank = heapq.heappop(queue)
            places = positions.pop(rank)
            places.sort()
            for n, at in enumerate(places):
                right = after[at]
                if formed(symbols[at] * SHIFT + symbols[right]) != rank:
                    continue  # a neighbour merged meanwhile
                symbols[at], symbols[right] = rank, MERGED
                after[at] = end = after[right]
                before[end] = at
                left = before[at]
                touched = [
                    (new, place)
                    for new, place in (
                        (formed(symbols[left] * SHIFT + rank), left),
                        (formed(rank * SHIFT + symbols[end]), at),
                    )
                    if new is not None
                ]
                for new, place in touched:
                    if new in positions:
                        positions[new].append(place)
                    else:
                        positions[new] = [place]
                        heapq.heappush(queue, new)
                if touched and min(touched)[0] <= rank:  # that merge is next; the other places wait
                    if rank not in positions:
                        positions[rank] = []
                        heapq.heappush(queue, rank)
                    positions[rank] += places[n + 1 :]
                    break

        left_over = np.array(symbols)
        left_over = left_over[left_over != MERGED]
        walls = np.flatnonzero(left_over == WALL).tolist()
        ids = left_over.astype("<u4").tobytes()
        for k, (word, rank) in enumerate(zip(words, whole, strict=True)):
            if rank is None:
                yield word, ids[4 * walls[k] + 4 : 4 * walls[k + 1]]
            else:
                yield word, rank.to_bytes(4, "little")


@lru_cache(maxsize=2)
def merge_replay(vocabulary: bytes) -> MergeReplay:
    """One encoder per Python worker and vocabulary, so that known words outlive a task."""
    return MergeReplay(vocabulary)


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids of a text as binary, four little-endian bytes each; no ids for NULL or ''."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = merge_replay(vocabulary)
        for batch in batches:
            yield pd.Series([x for group in grouped(batch) for x in encoder.encode(group)], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The UTF-8 bytes that the ids stand for; empty for NULL."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = merge_replay(vocabulary)
        for batch in batches:
            yield pd.Series([encoder.decode(x) for x in batch], dtype=object)

    return decoded(F.coalesce(ids, F.lit(b"")))


def with_token_ids(docs: DataFrame, vocabulary: bytes, column: str = "text") -> DataFrame:
    """Adds ``token_ids`` (binary) and ``n_tokens``; columns of these names are replaced."""
    return docs.withColumn("token_ids", encode(F.col(column), vocabulary)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )
