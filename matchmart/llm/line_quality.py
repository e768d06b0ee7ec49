"""Quality rules for documents, with lines labelled as content or boilerplate.

Counts of words, symbols and repetitions give a first verdict.  A linear-chain
conditional random field then labels the lines of a document together: Viterbi decoding
finds the likeliest sequence of labels, and the share of words on content lines decides
whether the document stays.

People rate documents, not lines.  So a first model without links between lines learns
from lines that carry their document's rating; it shows which lines of poor documents
read like those of good ones.  The field learns from the labels corrected in this way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.linear import labelled_sample

#: Rated documents per class that the field is learned from, on average.
SAMPLE_PER_CLASS = 600
#: Lines of one training sequence; longer documents make several.
SEQUENCE = 50
#: Share of words on content lines from which a document stays.
LEAST_CONTENT = 0.5
LEAST_WORDS = 50
MOST_REPEATED = 0.5

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes after the first one of a character
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
DIGITS = b"0123456789"
BOILERPLATE, CONTENT = 0, 1
FEATURES = 10


def count(raw: bytes, among: bytes) -> int:
    return len(raw) - len(raw.translate(None, among))


def line_features(line: bytes, words: list[bytes], repeated: bool) -> tuple[float, ...]:
    """What a line looks like, each value between 0 and about 1."""
    n, size = len(words), len(line)
    letters = count(line, LETTERS)
    return (
        1.0,
        min(1.0, 4 * count(line, SYMBOLS) / size),
        min(1.0, 4 * count(line, b"!?") / size),
        count(line, CAPITALS) / (letters + 1),
        count(line, DIGITS) / size,
        1 - len(set(words)) / n,
        min(1.0, size / n / 20),
        min(1.0, n / 20),
        float(line.rstrip(SPACES)[-1:] in (b".", b"?", b"!")),
        float(repeated),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three which the text holds more than once."""
    if len(words) < 4:
        return 0
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 21:  # three numbers no longer fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(words) - 2 + k] |= found
    return int(covered.sum())


@dataclass
class Measures:
    """Counts over one text, and the features and words of its lines that have words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    features: np.ndarray
    line_words: np.ndarray


def measure(text: str | None) -> Measures:
    raw = (text or "").encode()
    seen: set[bytes] = set()
    features, sizes, all_words = [], [], []
    repeated_lines = 0
    for line in raw.split(b"\n"):
        words = line.split()
        if words:
            repeated = line in seen
            seen.add(line)
            repeated_lines += repeated
            features.append(line_features(line, words, repeated))
            sizes.append(len(words))
            all_words += words
    return Measures(
        n_words=len(all_words),
        word_chars=len(raw.translate(None, SPACES + CONTINUATION)),
        n_symbols=count(raw, SYMBOLS),
        n_dup_lines=repeated_lines,
        n_repeat_words=repeated_words(all_words),
        features=np.array(features).reshape(-1, FEATURES),
        line_words=np.array(sizes, int),
    )


@dataclass
class LineLabeller:
    """A conditional random field with two labels."""

    weights: np.ndarray  # by feature and label
    steps: np.ndarray  # from label to label

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of consecutive lines (Viterbi); content wins a tie."""
        if not len(features):
            return np.zeros(0, int)
        (stay_0, to_1), (to_0, stay_1) = self.steps.tolist()
        (best_0, best_1), *others = (features @ self.weights).tolist()
        origins = []
        for score_0, score_1 in others:
            origins.append((best_1 + to_0 >= best_0 + stay_0, best_1 + stay_1 >= best_0 + to_1))
            best_0, best_1 = (
                score_0 + max(best_0 + stay_0, best_1 + to_0),
                score_1 + max(best_0 + to_1, best_1 + stay_1),
            )
        found = [int(best_1 >= best_0)]
        for origin in reversed(origins):
            found.append(int(origin[found[-1]]))
        return np.array(found[::-1])

    def content_share(self, measures: Measures) -> float:
        """Share of words on content lines; 0 without words."""
        if not measures.n_words:
            return 0.0
        return float(measures.line_words @ self.labels(measures.features) / measures.n_words)


def sequences(parts: list[np.ndarray], width: int) -> np.ndarray:
    """Arrays of lines as one array of (sequence, line, value), filled up with NaN."""
    cut = [part[k : k + SEQUENCE] for part in parts for k in range(0, len(part), SEQUENCE)]
    result = np.full((len(cut), SEQUENCE, width), np.nan)
    for k, part in enumerate(cut):
        result[k, : len(part)] = part
    return result


def fit(features: np.ndarray, labels: np.ndarray, chained: bool, steps: int = 120) -> LineLabeller:
    """Gradient ascent on the likelihood of the labels, given (sequence, line, feature).

    ``chained`` False leaves the label of a line independent of its neighbours'.
    """
    real = ~np.isnan(features[:, :, 0])
    x = np.nan_to_num(features)
    chosen = np.eye(2)[labels] * real[:, :, None]
    linked = real[:, 1:] & real[:, :-1]
    pairs = np.einsum("sti,stj,st->ij", chosen[:, :-1], chosen[:, 1:], linked)
    model = LineLabeller(np.zeros((x.shape[2], 2)), np.zeros((2, 2)))
    moments = [np.zeros_like(model.weights), np.zeros_like(model.steps)]
    length = x.shape[1]
    for _ in range(steps):
        potential = np.exp(np.clip(x @ model.weights, -30, 30))
        step = np.exp(model.steps)
        ahead, behind = np.ones_like(potential), np.ones_like(potential)
        for t in range(length):
            ahead[:, t] = potential[:, t] * (ahead[:, t - 1] @ step if t else 1)
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            after = (potential[:, t + 1] * behind[:, t + 1]) @ step.T
            behind[:, t] = np.where(linked[:, t, None], after / after.sum(1, keepdims=True), 1)
        marginal = ahead * behind
        marginal /= marginal.sum(2, keepdims=True)
        joint = ahead[:, :-1, :, None] * step * (potential * behind)[:, 1:, None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        n = real.sum()
        gradients = [
            np.einsum("stf,sty->fy", x, chosen - marginal * real[:, :, None]) / n - 1e-3 * model.weights,
            (pairs - np.einsum("stij,st->ij", joint, linked)) / n - 1e-3 * model.steps,
        ]
        for value, gradient, moment in zip((model.weights, model.steps), gradients, moments, strict=True):
            moment *= 0.9
            moment += gradient
            if chained or value is model.weights:
                value += moment
    return model


def train(docs: DataFrame, ratings: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LineLabeller:
    """Learn from the column ``quality`` (1 good, 0 poor) of rated documents.

    Without rated documents of both kinds every line is content.
    """
    sample, sizes, _ = labelled_sample(docs, ratings, "quality", per_class)
    if len(sizes) < 2:
        return LineLabeller(np.zeros((FEATURES, 2)), np.zeros((2, 2)))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [measure(text).features.astype("<f4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"quality": batch["label"], "features": found})

    rows = sorted(
        map(tuple, sample.select("label", "text").mapInPandas(measured, "quality int, features binary").collect())
    )
    lines = [np.frombuffer(raw, "<f4").reshape(-1, FEATURES) for _, raw in rows]
    if not any(map(len, lines)):
        return LineLabeller(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    features = sequences(lines, FEATURES)
    ratings = sequences([np.full((len(x), 1), quality) for (quality, _), x in zip(rows, lines, strict=True)], 1)
    labels = np.nan_to_num(ratings[:, :, 0]).astype(int)
    alone = fit(features, labels, chained=False)
    scores = np.nan_to_num(features) @ alone.weights
    corrected = np.where(labels == CONTENT, CONTENT, (scores[:, :, 1] >= scores[:, :, 0]).astype(int))
    return fit(features, corrected, chained=True)


def assessed(text: Column, labeller: LineLabeller) -> Column:
    """A struct of the counts, the content share and the verdicts for a text; NULL has no words."""

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean"
    )
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            m = measure(text)
            failed = m.n_words < LEAST_WORDS or m.n_repeat_words > MOST_REPEATED * m.n_words
            share = labeller.content_share(m)
            counts = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
            rows.append((*counts, failed, share, not failed and share >= LEAST_CONTENT))
        names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed content_share kept"
        return pd.DataFrame(rows, columns=names.split())

    return verdicts(text)
