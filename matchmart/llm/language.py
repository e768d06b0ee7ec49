"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from every labelled document.  The weights are learned from a
bounded sample of them with follow-the-regularised-leader steps and an elastic-net
penalty; a part of the sample held back sets the temperature that turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.linear import Example, FollowTheRegularisedLeader, ngrams, sampled, softmax

UNDETERMINED = "und"
SIZES = range(1, 4)
BUCKETS = 1 << 15
#: Labelled documents per language that the weights are learned from, on average.
SAMPLE_PER_LANGUAGE = 800
LETTER = regex.compile(r"\p{L}")


def term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams, and how often each occurs."""
    grams = np.concatenate([*ngrams(text, SIZES), np.zeros(0, np.uint32)])
    counts = np.bincount(grams % BUCKETS, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times inverse document frequencies, at unit length."""
    values = (1 + np.log(counts)) * idf
    return values / max(np.sqrt(values @ values), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # by bucket
    weights: np.ndarray  # by bucket and language
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        found, counts = term_counts(text)
        logits = tf_idf(counts, self.idf[found]) @ self.weights[found]
        chances = softmax(logits / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of the texts each bucket occurs; the last entry counts the texts."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[term_counts(text)[0]] += 1
            seen[BUCKETS] += len(batch)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": found, "documents": seen[found]})

    counted = texts.mapInPandas(per_task, "bucket long, documents long")
    rows = counted.groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()
    result = np.zeros(BUCKETS + 1)
    result[rows["bucket"].to_numpy(int)] = rows["documents"].to_numpy(float)
    return result


def labelled_examples(texts: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and counts of each sampled text."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [term_counts(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "language": batch["language"],
                    "buckets": [found.astype("<u2").tobytes() for found, _ in terms],
                    "counts": [counts.astype("<u4").tobytes() for _, counts in terms],
                }
            )

    rows = texts.mapInPandas(per_task, "language string, buckets binary, counts binary").collect()
    return sorted(
        ((r.language, np.frombuffer(r.buckets, "<u2").astype(int), np.frombuffer(r.counts, "<u4")) for r in rows),
        key=lambda row: (row[0], len(row[1]), row[1].tobytes(), row[2].tobytes()),
    )


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 5, 60)
    at = np.arange(len(labels))
    losses = [-np.log(np.maximum(softmax(logits / t)[at, labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def train(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``.

    Rows without a language or a letter teach nothing.  Without any labelled row the
    model answers ``und`` for every text.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "doc_id", "text", F.col("lang").alias("language")
    )
    sizes = {r.language: r.n for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    frequencies = document_frequencies(labelled.select("text"))
    idf = np.log((1 + frequencies[BUCKETS]) / (1 + frequencies[:BUCKETS])) + 1

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, sample_per_language / n)])
    sample = labelled.where(sampled(F.col("doc_id"), share[F.col("language")])).select("text", "language")
    examples: list[Example] = [
        (found, tf_idf(counts, idf[found]), languages.index(language))
        for language, found, counts in labelled_examples(sample)
    ]
    held_back, learned = examples[::5], [x for k, x in enumerate(examples) if k % 5]
    learner = FollowTheRegularisedLeader(BUCKETS, len(languages), rate=1.0, absolute=0.02, squared=0.01)
    weights = learner.fit(learned, passes=3).weights()
    logits = np.array([values @ weights[found] for found, values, _ in held_back])
    labels = np.array([label for _, _, label in held_back], int)
    return LanguageModel(
        languages, idf.astype(np.float32), weights.astype(np.float32), best_temperature(logits, labels)
    )


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score`` for a text; ``und`` and 0 if it has no letter."""

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["language", "score"])

    return predicted(text)
