"""Finds benchmark items inside documents, so that models aren't trained on their tests.

A window as long as an item slides over the document.  Its SimHash fingerprint is
compared to those of the items of that length: any two within the radius agree in at
least one block of bits, so an index by blocks finds them all.  The runs of five words
in window and item then decide: their shared occurrences must be 80 % of all.

Windows without a single run of an item can't reach that and get no fingerprint.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.shingles import SHINGLE, by_occurrence, mixed, shingles, word_hashes

SIMILARITY = 0.8
BITS = 128
BLOCKS = 32
#: Blocks less one: fingerprints this far apart still agree in a block.  At the least
#: similarity two fingerprints differ in 19 bits on average, and in more than 31 once in 700.
RADIUS = BLOCKS - 1
#: Text of the items that executors hold at once; a larger benchmark is searched in parts.
PART_BYTES = 8_000_000
FILTER_BITS = 20
MATCHES = "array<struct<item_id:string,similarity:double,first_word:long>>"


def fingerprints(runs: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the windows of ``length`` runs that start at these neighbouring places."""
    part = runs[windows[0] : windows[-1] + length]
    halves = np.stack([part, mixed(part + np.uint64(1))], axis=1)
    votes = np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    sums = np.zeros((len(part) + 1, BITS), np.int32)
    np.cumsum(votes, axis=0, out=sums[1:])
    return np.packbits(sums[length:] - sums[: len(sums) - length] > 0, axis=1)


def blocks(prints: np.ndarray) -> np.ndarray:
    """The blocks of each fingerprint, four bits each."""
    return np.stack([prints >> 4, prints & 15], axis=2).reshape(len(prints), BLOCKS)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared occurrences of runs over all occurrences in either."""
    shared = len(np.intersect1d(by_occurrence(a), by_occurrence(b), assume_unique=True))
    return shared / (len(a) + len(b) - shared)


class Items:
    """Benchmark items of one length."""

    def __init__(self, runs: dict[int, np.ndarray]):
        self.names, self.runs = list(runs), list(runs.values())
        self.length = len(self.runs[0])
        start = np.zeros(1, int)
        self.prints = np.concatenate([fingerprints(x, start, self.length) for x in self.runs])
        self.index = np.zeros((BLOCKS, 16, len(self.names)), bool)
        for item, values in enumerate(blocks(self.prints)):
            self.index[np.arange(BLOCKS), values, item] = True

    def matches(self, runs: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, float, int]]:
        length = min(self.length, len(runs))
        prints = fingerprints(runs, windows, length)
        near = np.zeros((len(prints), len(self.names)), bool)
        for block, values in enumerate(blocks(prints).T):
            near |= self.index[block, values]
        for window, item in np.argwhere(near).tolist():
            if np.bitwise_count(prints[window] ^ self.prints[item]).sum() <= RADIUS:
                at = int(windows[window])
                found = similarity(runs[at : at + length], self.runs[item])
                if found >= SIMILARITY:
                    yield self.names[item], found, at


class Benchmark:
    """A searchable part of a benchmark."""

    def __init__(self, texts: dict[int, str]):
        by_length: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        lengths: dict[int, set[int]] = defaultdict(set)
        for name, text in texts.items():
            words = word_hashes(text)
            if len(words) >= SHINGLE:
                runs = shingles(words)
                by_length[len(runs)][name] = runs
                for run in runs.tolist():
                    lengths[run].add(len(runs))
        self.items = {length: Items(runs) for length, runs in by_length.items()}
        self.lengths = dict(lengths)  # of the items that hold a run
        self.likely = np.zeros(1 << FILTER_BITS, bool)  # most runs of a document are ruled out here
        known = np.fromiter(self.lengths, np.uint64, len(self.lengths))
        self.likely[known >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, text: str) -> list[tuple[int, float, int]]:
        """Items in the text, each with its best similarity and the first word of that window."""
        words = word_hashes(text)
        if len(words) < SHINGLE:
            return []
        runs = shingles(words)
        starts: dict[int, set[int]] = defaultdict(set)
        for at in np.flatnonzero(self.likely[runs >> np.uint64(64 - FILTER_BITS)]).tolist():
            for length in self.lengths.get(int(runs[at]), ()):
                last = max(0, len(runs) - length)
                starts[length].update(range(min(last, max(0, at - length + 1)), min(at, last) + 1))
        best: dict[int, tuple[float, int]] = {}
        for length, places in starts.items():
            windows = np.sort(np.fromiter(places, int, len(places)))
            for neighbours in np.split(windows, np.flatnonzero(np.diff(windows) > 1) + 1):
                for name, found, at in self.items[length].matches(runs, neighbours):
                    best[name] = max(best.get(name, (0.0, 0)), (found, -at))
        return [(name, found, -at) for name, (found, at) in sorted(best.items())]


def benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[str, list[str | None]]]]:
    """Each distinct text with the ids of its items, in parts of bounded size."""
    items = benchmark.where("text is not null").select("text", F.struct(F.col("item_id").cast("string").alias("id")).alias("item"))
    texts = items.groupBy("text").agg(F.sort_array(F.collect_set("item"))["id"].alias("ids"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    for part in range(parts):
        yield sorted(map(tuple, texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()))


def benchmark_matches(text: Column, benchmark: DataFrame) -> Column:
    """An array of ``item_id``, ``similarity`` and ``first_word`` for the items in a text.

    It is empty for NULL and for texts of fewer than five words.  Items that short aren't
    looked for, as such phrases stand everywhere, and neither are those without a text.
    Items of the same text are all listed, those without an id as NULL; an id with several
    texts is listed once for each that is found.
    """

    def search(items: list[tuple[str, list[str | None]]]) -> Column:
        index = Benchmark({k: text for k, (text, _) in enumerate(items)})

        def listed(text: str) -> list[dict]:
            return [
                {"item_id": item_id, "similarity": found, "first_word": at}
                for k, found, at in index.matches(text)
                for item_id in items[k][1]
            ]

        @F.pandas_udf(MATCHES)
        def matches(batch: pd.Series) -> pd.Series:
            return pd.Series([listed(text) for text in batch], dtype=object)

        return matches(F.coalesce(text, F.lit("")))

    found = [search(items) for items in benchmark_parts(benchmark)]
    return F.concat(*found) if found else F.array().cast(MATCHES)
