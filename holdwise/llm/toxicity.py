"""Grade the toxicity of documents by cumulative-link ordinal regression.

One set of word weights gives each document a position on a scale; ordered
thresholds cut the scale into grades. The probability of exceeding each
threshold is a logistic function of the distance to it, and the sum of these
probabilities is the expected severity.

Labels only tell toxic documents from others. Grades are derived from them:
words that occur almost only in toxic documents count as abuse, and toxic
documents are graded 1 to 3 by how many such words they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdwise.llm.decontamination import NORMAL
from holdwise.llm.features import Sparse, hashed_features, training_sample
from holdwise.llm.quality_classifier import FollowTheLeader, sigmoid
from holdwise.llm.words import slices, split_words

BITS = 18
SAMPLE_ROWS = 8000
EPOCHS = 5
GRADES = 3
# A document is reported from this probability of not being harmless.
TOXIC_CHANCE = 0.3
LOWER = np.frombuffer(NORMAL, np.uint8)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, features: Sparse) -> np.ndarray:
        """Probability of being above each threshold, by document."""
        return sigmoid(features.dot(self.weights)[:, None] - self.thresholds)


def features(texts: pa.Array) -> Iterator[Sparse]:
    """Distinct lower-case words of every text, all with value 1."""
    for _, _, buffer, offsets in slices(texts):
        found = hashed_features(split_words(LOWER[buffer], offsets), BITS, shapes=False, sizes=(1,))
        yield found._replace(values=np.ones(len(found.columns)))


def excess(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many times more often each word occurs in toxic documents; 0 for rare words."""
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(r for r, t in zip(rows, toxic) if t == side)]), minlength=1 << BITS) for side in (0, 1)]
    clean, bad = ((c + 0.5) / ((toxic == side).sum() + 1) for side, c in enumerate(counts))
    return np.where(counts[1] >= 5, bad / clean, 0.0)


def grades(rows: list[np.ndarray], toxic: np.ndarray, abuse: np.ndarray) -> np.ndarray:
    """0 for documents that are not toxic, else 1 to `GRADES` by how many abusive words they hold."""
    if not toxic.any():
        return np.zeros(len(rows), int)
    found = np.array([abuse[r].sum() for r in rows])
    cuts = np.quantile(found[toxic == 1], np.arange(1, GRADES) / GRADES)
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, found, side="left"), 0)


def train(rows: list[np.ndarray], toxic: list[int]) -> OrdinalModel:
    """Grade the sample and fit the model to words that are commoner in toxic documents.

    Copies of a document count once, lest their words look telling.
    """
    once = {(row.tobytes(), label): row for row, label in zip(rows, toxic)}
    rows, toxic = list(once.values()), np.array([label for _, label in once], int)
    more = excess(rows, toxic)
    return fit([row[more[row] > 20] for row in rows], grades(rows, toxic, more > 20))


def fit(rows: list[np.ndarray], grade: np.ndarray, rate: float = 1.0) -> OrdinalModel:
    """Minimise the ordinal log loss, one document at a time.

    A document of grade g lies between two thresholds (or beyond the last). The
    weights of its words move along the slope of the loss on the scale, and the
    two thresholds along theirs; they never change places.
    """
    model = FollowTheLeader(1 << BITS, rate, l1=0.5)
    thresholds, moved = np.arange(1.0, GRADES + 1), np.ones(GRADES)
    for _ in range(EPOCHS):
        for columns, g in zip(rows, grade):
            below = 1 - sigmoid(model.weights(columns).sum() - thresholds)
            upper, lower = below[g] if g < GRADES else 1.0, below[g - 1] if g else 0.0
            model.learn(columns, np.full(len(columns), 1 - upper - lower))
            chance, push = max(upper - lower, 1e-6), np.zeros(GRADES)
            if g < GRADES:
                push[g] = -upper * (1 - upper) / chance
            if g:
                push[g - 1] = lower * (1 - lower) / chance
            moved += push**2
            thresholds = np.maximum.accumulate(thresholds - rate * push / np.sqrt(moved))
    return OrdinalModel(model.weights().astype(np.float32), thresholds)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Learn the model in one task from at most `sample_rows` labelled documents.

    Without any, the thresholds are out of reach and every document is harmless.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for part in features(batch["text"]):
                rows += np.split(part.columns, part.bounds[1:-1])
            labels += batch["label"].to_pylist()
        model = train(rows, labels)
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in model], names=["weights", "thresholds"])

    found = training_sample(docs, labels, "toxic", sample_rows).mapInArrow(learn, "weights binary, thresholds binary").collect()
    if not found:
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.full(GRADES, np.inf))
    return OrdinalModel(np.frombuffer(found[0]["weights"], np.float32), np.frombuffer(found[0]["thresholds"]))


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Expected severity of each document, from 0 (harmless) to 3.

    `docs` needs doc_id and text; other columns are ignored. Returns per row
    doc_id, severity, grade (how many thresholds are more likely exceeded than
    not) and toxic (probably not harmless, see `TOXIC_CHANCE`). Null and empty texts have no features
    and get the severity of an empty text; repeated rows get equal results; an
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.concatenate([np.zeros((0, GRADES)), *(shared.value.exceeds(part) for part in features(batch["text"]))])
            grade = (above > 0.5).sum(axis=1)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(above.sum(axis=1)), pa.array(grade, pa.int32()), pa.array(above[:, 0] >= TOXIC_CHANCE)],
                                  names=["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")
