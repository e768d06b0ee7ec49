"""Links between the tokens that two tokenizers make of the same text.

Both tokenizers split the same bytes.  Each gives an incidence matrix of its tokens and
the bytes they cover; the product of one with the other's transpose has an entry for each
two tokens that overlap.  Where tokens of both end at the same byte, the text falls into
groups; the product of the tokens' incidence with these groups links all tokens of a
group.  Matrices are sparse, stored by row, and multiplied row by row.

How many documents hold a link between two ids shows which ids mean the same: that is
counted over the whole corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.byte_bpe import SPLIT
from matchmart.llm.components import saved
from matchmart.llm.texts import grouped
from matchmart.session import new_run_dir

#: Entries that a product works out before it adds up those in the same place.
PARTIAL = 4_000_000
#: A pair of ids is frequent if it is more than this part of all pairs in documents: so at most 200,000 are.
FREQUENT = 1 / 200_000
ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<long>"
NOTHING = {name: np.zeros(0, np.int64) for name in ("rows", "columns", "values")}
SHIFT = 32  # a pair of ids is one number: a << SHIFT | b


@dataclass
class Sparse:
    """A matrix stored by row: ``columns`` and ``values`` of row k lie from ``starts[k]`` to ``starts[k + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def summed(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Sparse:
        """From entries in any order; those in the same place add up."""
        places = rows * width + columns
        if (places[1:] <= places[:-1]).any():
            order = np.argsort(places, kind="stable")
            places, values = places[order], values[order]
            first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
            places, values = places[first], np.add.reduceat(values, first)
        rows, columns = np.divmod(places, width)
        return cls(np.cumsum(np.append(0, np.bincount(rows, minlength=height))), columns, values, width)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Sparse:
        return Sparse.summed(self.columns, self.rows, self.values, self.width, len(self.starts) - 1)

    def __matmul__(self, other: Sparse) -> Sparse:
        """Each entry of a row brings the other matrix's row of its column, times its value."""
        height = len(self.starts) - 1
        rows, sizes = self.rows, np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        parts, start = [], 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + PARTIAL, "right")))
            size = sizes[start:stop]
            within = np.arange(size.sum()) - np.repeat(ends[start:stop] - size - done, size)
            at = np.repeat(other.starts[self.columns[start:stop]], size) + within
            entries = (np.repeat(rows[start:stop], size), other.columns[at])
            values = np.repeat(self.values[start:stop], size) * other.values[at]
            parts.append(Sparse.summed(*entries, values, height, other.width))
            start = stop
        if len(parts) == 1:
            return parts[0]
        joined = [np.concatenate([x, *(getattr(part, name) for part in parts)]) for name, x in NOTHING.items()]
        return Sparse.summed(*joined, height, other.width)


def incidence(lengths: np.ndarray) -> Sparse:
    """Tokens by the bytes they cover, given their lengths."""
    ends = np.cumsum(np.append(0, lengths))
    return Sparse(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64), int(ends[-1]))


def common_ends(overlaps: Sparse) -> np.ndarray:
    """Whether each token of the first tokenizer ends where one of the second does.

    It doesn't if the next token overlaps the second tokenizer's same token.
    """
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    return np.append(last[:-1] != first[1:], True)


@dataclass
class Tokenizer:
    """Token bytes by id, and the encoder."""

    tokens: list[bytes]
    encode: object

    def __post_init__(self):
        self.lengths = np.array([len(x) for x in self.tokens])
        names = [str(k) for k in range(len(self.tokens))]
        #: Each id followed by each mark, for writing groups.
        self.named = {mark: np.array([name + mark for name in names], object) for mark in ",|;"}


def byte_bpe_tokenizer(vocabulary: bytes) -> Tokenizer:
    """From a JSON vocabulary whose ids are in merge order, and whose characters stand for bytes.

    Bytes that print stand for themselves; the others, in order, are the characters from 256 on.
    A space goes before each text.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}
    model = json.loads(vocabulary)["model"]
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in token): k for token, k in model["vocab"].items()}
    encoder = tiktoken.Encoding("aligned", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    return Tokenizer(
        tokens, lambda texts: [encoder.encode_to_numpy(f" {x}", disallowed_special=()).astype(np.int64) for x in texts]
    )


def piece_tokenizer(model: bytes) -> Tokenizer:
    """From a SentencePiece model, which puts a space before each text itself."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def as_bytes(k: int) -> bytes:
        piece = encoder.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if encoder.is_byte(k) else piece.replace("▁", " ").encode()

    return Tokenizer(
        [as_bytes(k) for k in range(encoder.get_piece_size())],
        lambda texts: [np.array(x, np.int64) for x in encoder.encode(texts, num_threads=1)],
    )


@dataclass
class Aligner:
    a: Tokenizer
    b: Tokenizer

    def aligned(self, texts: list[str]) -> Iterator[tuple]:
        """A row of ``ALIGNMENT`` for each text; all of a group are multiplied at once."""
        ids = list(zip(self.a.encode(texts), self.b.encode(texts), strict=True))
        kept = [bool(text) and self.covers(text, *both) for text, both in zip(texts, ids, strict=True)]
        chosen = [both for both, keep in zip(ids, kept, strict=True) if keep]
        rows = self.linked(*(list(x) for x in zip(*chosen, strict=True))) if chosen else iter(())
        for keep in kept:
            yield next(rows) if keep else (0, 0, 0, 0, "", [], [])

    def covers(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether both tokenizers kept every byte."""
        raw = f" {text}".encode()
        return all(b"".join(map(t.tokens.__getitem__, x.tolist())) == raw for t, x in ((self.a, a), (self.b, b)))

    def linked(self, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple]:
        docs = len(a)
        counts = [np.array([len(x) for x in ids]) for ids in (a, b)]
        doc_of_a = np.repeat(np.arange(docs), counts[0])
        a_ids, b_ids = np.concatenate(a), np.concatenate(b)
        overlaps = incidence(self.a.lengths[a_ids]) @ incidence(self.b.lengths[b_ids]).transposed()

        ends = common_ends(overlaps)
        group_of_a = np.cumsum(ends) - ends
        groups = int(group_of_a[-1]) + 1
        group_of_b = np.zeros(len(b_ids), np.int64)
        group_of_b[overlaps.columns] = group_of_a[overlaps.rows]

        # A row for each id in a document, so that repeated tokens are multiplied once.
        present, row = np.unique(doc_of_a * len(self.a.tokens) + a_ids, return_inverse=True)
        ones = [np.ones(len(x), np.int64) for x in (a_ids, b_ids)]
        in_groups = Sparse.summed(row, group_of_a, ones[0], len(present), groups)
        of_groups = Sparse.summed(group_of_b, b_ids, ones[1], groups, len(self.b.tokens))
        links = in_groups @ of_groups
        doc_of_row, a_of_row = np.divmod(present, len(self.a.tokens))
        pairs = a_of_row[links.rows] << SHIFT | links.columns
        first = np.searchsorted(doc_of_row[links.rows], np.arange(docs + 1))

        written = self.written(a_ids, b_ids, group_of_a, group_of_b)
        tokens = np.cumsum(np.append(0, counts[0] + counts[1]))
        n_groups = np.bincount(doc_of_a[ends], minlength=docs)
        for k in range(docs):
            part = slice(first[k], first[k + 1])
            text = "".join(written[tokens[k] : tokens[k + 1]].tolist())[:-1]
            found = links.values[part]
            yield int(counts[0][k]), int(counts[1][k]), int(n_groups[k]), int(found.sum()), text, pairs[part], found

    def written(self, a: np.ndarray, b: np.ndarray, group_of_a: np.ndarray, group_of_b: np.ndarray) -> np.ndarray:
        """All ids as text, in the order of their groups, each with the mark that follows it."""
        at_a = np.arange(len(a)) + np.searchsorted(group_of_b, group_of_a)
        at_b = np.arange(len(b)) + np.searchsorted(group_of_a, group_of_b, "right")
        result = np.empty(len(a) + len(b), object)
        for tokenizer, ids, at, group, mark in ((self.a, a, at_a, group_of_a, "|"), (self.b, b, at_b, group_of_b, ";")):
            last = np.append(group[1:] != group[:-1], True)
            result[at] = np.where(last, tokenizer.named[mark][ids], tokenizer.named[","][ids])
        return result


@lru_cache(maxsize=2)
def aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """One per Python worker and pair of files."""
    return Aligner(byte_bpe_tokenizer(vocabulary), piece_tokenizer(model))


def alignment(text: Column, vocabulary: bytes, model: bytes) -> Column:
    """How the tokens of a byte-level vocabulary (a) and a SentencePiece model (b) line up in a text.

    A struct of the numbers of tokens ``n_a`` and ``n_b``, of groups and of links; the
    ``groups`` as text, ``a1,a2|b1;a3|b2``; and the distinct linked ``pairs`` of ids with
    the number of ``links`` of each.  Texts that are NULL or empty, or that a tokenizer
    doesn't keep byte by byte, have no tokens.
    """

    @F.pandas_udf(ALIGNMENT)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in ALIGNMENT.split(", ")]
        for batch in batches:
            rows = [row for group in grouped(batch) for row in aligner(vocabulary, model).aligned(group)]
            yield pd.DataFrame(rows, columns=names)

    return aligned(F.coalesce(text, F.lit("")))


def pair_counts(linked: DataFrame) -> DataFrame:
    """For each ``pair`` of ids: in how many documents it is linked, and whether no other pair of its first id is in more."""
    counts = linked.groupBy("pair").agg(F.count("*").alias("documents"))
    first = F.shiftright("pair", SHIFT).alias("first")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.join(most, F.shiftright(counts["pair"], SHIFT) == most["first"]).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")
    )


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to rows with ``pairs`` and ``links``, which go.

    ``count_sum`` adds up, over all links of a document, how many documents link the same
    two ids; ``n_best`` counts the links that no other partner of their first id beats.

    Pairs that stand in a large share of the documents are few, so every task knows them;
    only the others are dealt.
    """
    folder = new_run_dir(aligned.sparkSession, "token-alignment")
    stored = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), folder)
    linked = stored.select("_row", F.inline(F.arrays_zip("pairs", "links")).alias("pair", "links"))
    counts = saved(pair_counts(linked), folder)
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") > total * FREQUENT
    known = F.broadcast(counts.where(frequent))
    sums = [
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
    ]
    of_frequent = linked.join(known, "pair").groupBy("_row").agg(*sums)
    others = linked.join(known, "pair", "left_anti").join(counts.where(~frequent), "pair").groupBy("_row").agg(*sums)
    added = of_frequent.union(others).groupBy("_row").agg(*[F.sum(x).alias(x) for x in ("n_best", "count_sum")])
    kept = [c for c in aligned.columns if c not in ("pairs", "links", "n_best", "count_sum")]
    return stored.join(added, "_row", "left").select(
        *[stored[c] for c in kept], *[F.coalesce(added[c], F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    )
