"""Online logistic regression on sparse rows, and the labelled sample that it learns from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.columns import column, text_or_empty, training_fold

#: Steps of the hash that picks a bounded share of the labelled rows.
SAMPLE_STEPS = 1_000_000


class FtrlLogistic:
    """Logistic regression with follow-the-regularised-leader (proximal) updates, one row at a time.

    Memory is two numbers per weight, whatever the number of rows. The last
    weight is the intercept; it is not regularised.
    """

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * np.minimum(np.abs(z), self.l1) - z
        return pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def intercept(self) -> float:
        return float(-self.z[-1] * self.alpha / (self.beta + np.sqrt(self.n[-1])))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update from a row whose features ``at`` (distinct) have ``values``."""
        at, values = np.append(at, len(self.z) - 1), np.append(values, 1.0)
        weights = self.weights(at)
        weights[-1] = self.intercept()
        gradient = (sigmoid(weights @ values) - label) * values
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] = grown

    def model(self) -> tuple[np.ndarray, float]:
        return self.weights()[:-1], self.intercept()


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Texts and labels to learn from: columns ``text``, ``label`` and ``order`` (a fixed shuffle).

    Only rows in the training fold with a label of 0 or 1 count. Where there
    are more than ``max_rows``, a hash of the id picks about that many of
    them. The picked labels are thus of bounded size, so they are broadcast
    and the texts are filtered where they are read.
    """
    known = (labels.select(column(labels, "doc_id").alias("id"), column(labels, label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & training_fold(F.col("id"))))
    share = min(1.0, max_rows / max(1, known.count()))
    order = F.xxhash64("id", F.lit("order"))
    picked = known.where(F.pmod(order, F.lit(SAMPLE_STEPS)) < int(share * SAMPLE_STEPS))
    texts = docs.select(column(docs, "doc_id").alias("id"), text_or_empty(column(docs, "text")).alias("text"))
    return texts.join(F.broadcast(picked), "id").select("text", "label", order.alias("order"))


def fit_online(rows: DataFrame, start: Callable[[], FtrlLogistic], passes: int = 1) -> tuple[np.ndarray, float]:
    """Weights and intercept after ``passes`` over ``rows`` (``order``, ``label``, ``at``, ``values``).

    The rows are a bounded sample; one task reads them as a stream, in
    ``order``, and returns the weights that are not zero.
    """

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = start()
        for batch in batches:
            for label, at, values in zip(batch["label"], batch["at"], batch["values"], strict=True):
                learner.learn(at, values, label)
        weights, intercept = learner.model()
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"at": np.append(used, -1), "weight": np.append(weights[used], intercept)})

    found = (rows.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(passes))))
             .repartition(1).sortWithinPartitions("turn", "order", "label")
             .mapInPandas(train, "at long, weight double").toPandas())
    weights = np.zeros(len(start().z) - 1)
    inner = found[found["at"] >= 0]
    weights[inner["at"].to_numpy()] = inner["weight"].to_numpy()
    return weights, float(found.loc[found["at"] < 0, "weight"].sum())
