"""Text quality: logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.columns import column, free_names, text_or_empty
from shoppulse.llm.learning import FtrlLogistic, fit_online, labelled_sample, sigmoid

#: Features are hashed into two to this power of buckets.
BUCKET_BITS = 18
#: Labelled rows that a model is fitted on at most.
MAX_TRAINING_ROWS = 15_000
#: Documents below this score are dropped by :func:`keep_good`.
KEEP_FROM = 0.3
#: A word, or a run of signs between words.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Bucket shared by all pairs of equal neighbours, which mark stuttering text.
REPEAT = 1
MAX_KNOWN_TOKENS = 500_000


class TokenHashes(dict):
    """Hash of each token, remembered."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MAX_KNOWN_TOKENS:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def word_ngrams(text: str, hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's words and word pairs, each once, and their counts scaled to length 1."""
    one = np.fromiter(map(hashes.__getitem__, TOKEN.findall(text)), np.uint64)
    if not len(one):
        return np.empty(0, np.int64), np.empty(0)
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(0x85EBCA77)
    buckets = (np.concatenate([one, two]) >> np.uint64(7)) & np.uint64((1 << BUCKET_BITS) - 1)
    buckets[len(one):][one[:-1] == one[1:]] = REPEAT
    at, counts = np.unique(buckets.astype(np.int64), return_counts=True)
    return at, counts / np.sqrt(np.sum(counts.astype(float) ** 2))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights and intercept learned from the labelled documents outside the held-out fold.

    Without any labelled row every weight is 0, so that every text scores 0.5.
    """

    @F.pandas_udf("at array<int>, values array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = TokenHashes()
        for texts in batches:
            yield pd.DataFrame([word_ngrams(t, hashes) for t in texts], columns=["at", "values"])

    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = sample.select("order", "label", features("text").alias("f")).select("order", "label", "f.at", "f.values")
    return fit_online(rows, lambda: FtrlLogistic(1 << BUCKET_BITS, alpha=0.5, beta=0.1, l1=5e-4, l2=1e-3))


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is of good quality; an empty or null text gets the model's intercept alone."""
    weights, intercept = model[0].astype(np.float32), model[1]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = TokenHashes()
        for texts in batches:
            found = (word_ngrams(t, hashes) for t in texts)
            yield pd.Series([sigmoid(weights[at] @ values + intercept) for at, values in found], dtype=float)

    return score(text_or_empty(text))


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
              max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``docs`` without the documents that score below ``keep_from``; columns stay as they are."""
    (name,) = free_names(docs, "quality_score")
    scored = docs.withColumn(name, quality_score(column(docs, "text"), fit_quality(docs, labels, max_rows)))
    return scored.where(F.col(name) >= keep_from).drop(name)
