"""Score the quality of documents by logistic regression on hashed word n-grams.

Features are words, pairs of words, and the same over word shapes, which let the
model judge words that it has never seen. Weights are learned one document at a
time by follow-the-regularised-leader updates and are exactly zero for features
that carry little. Scoring is a sparse dot product in the tasks that read the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdwise.llm.features import Sparse, hashed_features, training_sample
from holdwise.llm.words import slices, split_words

BITS = 18
SAMPLE_ROWS = 6000
EPOCHS = 6


class FollowTheLeader:
    """Weights of a linear model, learned by FTRL-proximal from slopes of the loss."""

    def __init__(self, columns: int, rate: float, l1: float, l2: float = 0.01):
        self.z, self.n = np.zeros(columns), np.zeros(columns)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2))

    def learn(self, at: np.ndarray, slopes: np.ndarray) -> None:
        grown = self.n[at] + slopes**2
        self.z[at] += slopes - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * self.weights(at)
        self.n[at] = grown


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> np.ndarray:
    """Learn one weight per column, and the intercept as the last one."""
    model = FollowTheLeader((1 << BITS) + 1, rate=2.0, l1=0.02)
    rows = [(np.append(columns, 1 << BITS), np.append(values, 1.0)) for columns, values in rows]
    for _ in range(EPOCHS):
        for (columns, values), label in zip(rows, labels):
            model.learn(columns, (sigmoid(model.weights(columns) @ values) - label) * values)
    return model.weights().astype(np.float32)


def features(texts: pa.Array) -> Iterator[Sparse]:
    for _, _, buffer, offsets in slices(texts):
        yield hashed_features(split_words(buffer, offsets), BITS, shapes=True)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn weights in one task from at most `sample_rows` labelled documents.

    Without any, all weights are 0 and every document scores 0.5.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for part in features(batch["text"]):
                rows += [(part.columns[a:b], part.values[a:b]) for a, b in zip(part.bounds, part.bounds[1:])]
            labels += batch["label"].to_pylist()
        yield pa.record_batch([pa.array([fit(rows, labels).tobytes()], pa.binary())], names=["weights"])

    found = training_sample(docs, labels, "quality", sample_rows).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else fit([], [])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability that each document is of good quality.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id and
    score per row. Null and empty texts have no features and get the model's
    base rate; repeated rows get equal scores; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [part.dot(shared.value) for part in features(batch["text"])]
            scores = sigmoid(np.concatenate([np.zeros(0), *sums]) + shared.value[-1])
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
