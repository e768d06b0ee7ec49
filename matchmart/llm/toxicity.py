"""Toxicity scores from a linear classifier on character n-grams.

Every n-gram is weighed by its naive Bayes log-count ratio: how much more of it a toxic
labelled document holds than another one.  A logistic regression over the
ratios of the n-grams that tell the classes apart best is then learned.  An n-gram that
comes again in a text counts for more, by the logarithm of how often it occurs: a clean text may
hold a telling word beginning once, a toxic one holds it several times.  Both steps learn from
bounded samples of the labelled documents, so training costs the same for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.linear import FollowTheRegularisedLeader, labelled_sample, ngrams

SIZES = range(4, 7)
#: N-grams that the regression may use.
VOCABULARY = 20_000
#: An n-gram counts if it stands in so many labelled documents at least.
LEAST_DOCUMENTS = 5
#: Labelled documents per class, on average, that give the ratios, and those of them that the
#: regression is learned from.
RATIO_SAMPLE = 20_000
REGRESSION_SAMPLE = 3000
#: N-grams that a task gathers before it counts them.
GATHERED = 2_000_000
FILTER_BITS = 22
#: Penalty that keeps the weights of n-grams at zero unless many documents speak for them.
SPARSITY = 4.0


def amount(times: np.ndarray) -> np.ndarray:
    """How much an n-gram counts that occurs so many times in one text."""
    return 1 + np.log(times)


@dataclass
class ToxicityModel:
    grams: np.ndarray  # sorted hashes
    values: np.ndarray  # what each adds to the log-odds
    offset: float

    def __post_init__(self):
        self.likely = np.zeros(1 << FILTER_BITS, bool)  # most n-grams are ruled out here
        self.likely[self.grams >> np.uint32(32 - FILTER_BITS)] = True

    def present(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` of those that the text holds, and how much each counts."""
        if not len(self.grams):
            return np.zeros(0, int), np.zeros(0)
        candidates = [x[self.likely[x >> np.uint32(32 - FILTER_BITS)]] for x in ngrams(text, SIZES)]
        found, times = np.unique(np.concatenate([*candidates, np.zeros(0, np.uint32)]), return_counts=True)
        at = np.minimum(np.searchsorted(self.grams, found), len(self.grams) - 1)
        known = self.grams[at] == found
        return at[known], amount(times[known])

    def score(self, text: str) -> float:
        at, amounts = self.present(text)
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.values[at] @ amounts, -50, 50))))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """For each n-gram, how many ``documents`` hold it, and the amounts in which each class does."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}
        size = 0

        def counted() -> Iterator[pd.DataFrame]:
            for toxic, parts in gathered.items():
                if parts:
                    grams, at, documents = np.unique(
                        np.concatenate([x for x, _ in parts]), return_inverse=True, return_counts=True
                    )
                    amounts = np.bincount(at, np.concatenate([x for _, x in parts]), len(grams))
                    yield pd.DataFrame(
                        {
                            "gram": grams.astype(np.int64),
                            "documents": documents,
                            "toxic": amounts * toxic,
                            "other": amounts * (1 - toxic),
                        }
                    )
                    parts.clear()

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["label"], strict=True):
                found = np.concatenate([*ngrams(text, SIZES), np.zeros(0, np.uint32)])
                grams, times = np.unique(found, return_counts=True)
                gathered[toxic].append((grams, amount(times)))
                size += len(grams)
                if size > GATHERED:
                    yield from counted()
                    size = 0
        yield from counted()

    layout = "gram long, documents long, toxic double, other double"
    counts = labelled.select("text", "label").mapInPandas(per_task, layout)
    # Rounded, as the last digits of a sum depend on the order of its rows.
    sums = [F.round(F.sum(x), 6).alias(x) for x in ("toxic", "other")]
    return counts.groupBy("gram").agg(F.sum("documents").alias("documents"), *sums)


def telling_grams(labelled: DataFrame, toxic: float, other: float) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams whose log-count ratio stands out most from chance, and their ratios."""
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    rows = (
        gram_counts(labelled)
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .select("gram", ratio.alias("ratio"), (F.abs(ratio) / spread).alias("weight"))
        .orderBy(F.desc("weight"), "gram")
        .limit(VOCABULARY)
        .toPandas()
        .sort_values("gram")
    )
    return rows["gram"].to_numpy(np.uint32), rows["ratio"].to_numpy(float)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the column ``toxic`` (0 or 1) of labelled documents.

    If a class has no label at all, every text gets the other one, and 0 without any.
    """
    labelled, sizes, shares = labelled_sample(docs, labels, "toxic", RATIO_SAMPLE)
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 50.0 if 1 in sizes else -50.0)
    grams, ratios = telling_grams(labelled, sizes[1] * shares[1], sizes[0] * shares[0])
    vocabulary = ToxicityModel(grams, ratios, 0.0)

    constant = len(grams)  # a feature that every text has

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [vocabulary.present(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["label"],
                    "at": [np.append(at, constant).astype("<u4").tobytes() for at, _ in found],
                    "features": [np.append(ratios[at] * x, 1.0).astype("<f4").tobytes() for at, x in found],
                }
            )

    sample, _, shares = labelled_sample(docs, labels, "toxic", REGRESSION_SAMPLE)
    rows = sample.select("text", "label").mapInPandas(features, "toxic int, at binary, features binary").collect()
    # The arrays read the collected bytes in place, as a copy would double the memory.
    examples = [(np.frombuffer(at, "<u4"), np.frombuffer(x, "<f4"), toxic) for toxic, at, x in sorted(map(tuple, rows))]
    learner = FollowTheRegularisedLeader(len(grams) + 1, 2, rate=0.1, absolute=SPARSITY, squared=1.0)
    weights = learner.fit(examples, passes=4).weights()
    weights = weights[:, 1] - weights[:, 0]
    used = np.flatnonzero(weights[:-1])
    # The sample holds the classes in other shares than the labelled documents do.
    offset = weights[-1] + np.log(shares[0] / shares[1])
    return ToxicityModel(grams[used], weights[used] * ratios[used], float(offset))


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return scored(F.coalesce(text, F.lit("")))
