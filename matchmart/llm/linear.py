"""Parts shared by the text classifiers: hashed character n-grams and an online linear learner."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Example = tuple[np.ndarray, np.ndarray, int]  # feature indices, their values, class


def ngrams(text: str, sizes: range) -> Iterator[np.ndarray]:
    """32-bit hashes of the character n-grams of each size, in text order, case folded."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    grams = np.zeros(len(chars), np.uint32)
    for size in range(1, sizes.stop):
        if size > len(chars):
            return
        grams = grams[: len(chars) - size + 1] * np.uint32(0x01000193) + chars[size - 1 :]
        if size in sizes:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield mixed ^ (mixed >> np.uint32(16))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds - 1``, from the checksum of its id; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def sampled(doc_id: Column, share: Column) -> Column:
    """Whether a row belongs to a sample of the given share; the same rows on every run."""
    million = 1_000_000
    return F.pmod(F.xxhash64(doc_id.cast("string"), F.lit("sample")), F.lit(million)) < share * million


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int
) -> tuple[DataFrame, dict[int, int], dict[int, float]]:
    """About ``per_class`` texts of each class, how many labels there are, and the shares taken.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a column of 0 and 1; other
    labels and rows without a text or an id teach nothing.  The labels are sampled first:
    that leaves so few that every executor can hold them, and no text is shuffled.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sizes = {row.label: row.n for row in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    shares = {value: min(1.0, per_class / n) for value, n in sizes.items()}
    share = F.when(F.col("label") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))
    chosen = labels.where(sampled(F.col("doc_id"), share))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id"), sizes, shares


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


class FollowTheRegularisedLeader:
    """Multinomial logistic regression, learned example by example with an elastic-net penalty.

    The first penalty keeps the weights of unhelpful features at exactly zero.
    """

    def __init__(self, features: int, classes: int, rate: float, absolute: float, squared: float):
        self.gradients = np.zeros((features, classes))  # sums, less what the steps took back
        self.squares = np.zeros((features, classes))
        self.rate, self.absolute, self.squared = rate, absolute, squared

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.absolute, 0)
        return -pull / ((1 + np.sqrt(n)) / self.rate + self.squared)

    def learn(self, example: Example) -> None:
        at, values, label = example
        weights = self.weights(at)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        before = self.squares[at]
        after = before + gradient**2
        self.gradients[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after

    def fit(self, examples: list[Example], passes: int) -> FollowTheRegularisedLeader:
        order = np.random.default_rng(0)
        for _ in range(passes):
            for k in order.permutation(len(examples)):
                self.learn(examples[k])
        return self
