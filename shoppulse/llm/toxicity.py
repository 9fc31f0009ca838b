"""Toxic texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.columns import text_or_empty
from shoppulse.llm.learning import FtrlLogistic, fit_online, labelled_sample, sigmoid
from shoppulse.session import materialize

BUCKET_BITS = 20
MAX_TRAINING_ROWS = 10_000
#: Lengths of the character n-grams.
LENGTHS = (4, 5, 6)
#: N-grams in fewer training documents say nothing reliable and get no ratio.
MIN_DOCS = 2
#: Added to each class's document counts.
SMOOTHING = 1.0
#: N-grams whose log-count ratio is nearer to 0 than this are left out.
LEAST_RATIO = 2.0


def character_ngrams(text: str) -> np.ndarray:
    """Buckets of all character n-grams of the lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    rolled, found = codes, []
    for n in range(2, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        if n in LENGTHS:
            found.append((rolled * np.uint64(0xD6E8FEB86659FD93) + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def present(text: str, ratios: np.ndarray) -> np.ndarray:
    """Buckets with a ratio that occur in the text, each once."""
    at = character_ngrams(text)
    return np.unique(at[ratios[at] != 0])


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """Per bucket, the log of its smoothed share of the toxic documents over that of the others."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                docs[label][np.unique(character_ngrams(text))] += 1
                docs[label][-1] += 1
        used = np.flatnonzero(docs.any(axis=0))
        yield pd.DataFrame({"at": used, "clean": docs[0][used], "toxic": docs[1][used]})

    counts = materialize(sample.select("text", "label").mapInPandas(count, "at long, clean long, toxic long")
                         .groupBy("at").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.where(F.col("at") == 1 << BUCKET_BITS).first()
    ratios = np.zeros(1 << BUCKET_BITS)
    if total is not None:
        share = {c: F.log((F.col(c) + SMOOTHING) / (total[c] + SMOOTHING)) for c in ("clean", "toxic")}
        found = (counts.where((F.col("at") < 1 << BUCKET_BITS) & (F.col("clean") + F.col("toxic") >= MIN_DOCS))
                 .select("at", (share["toxic"] - share["clean"]).alias("ratio"))
                 .where(F.abs("ratio") >= LEAST_RATIO).toPandas())
        ratios[found["at"].to_numpy()] = found["ratio"].to_numpy()
    return ratios


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weight per bucket (log-count ratio times learned weight) and the intercept.

    Learned from at most about ``max_rows`` labelled documents outside the
    held-out fold. Toxic texts are rare, which pulls scores down; the intercept
    takes back half of that, as if each class had the root of its share. Without
    any labelled row every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    ratios = log_count_ratios(sample)

    @F.pandas_udf("at array<int>, values array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [present(t, ratios) for t in texts]
            yield pd.DataFrame({"at": found, "values": [ratios[at] for at in found]})

    rows = sample.select("order", "label", features("text").alias("f")).select("order", "label", "f.at", "f.values")
    weights, intercept = fit_online(rows, lambda: FtrlLogistic(1 << BUCKET_BITS, alpha=0.02, beta=1.0, l1=1e-3, l2=1e-3), passes=5)
    toxic, clean = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    return weights * ratios, intercept + (0.5 * float(np.log(clean / toxic)) if toxic and clean else 0.0)


def toxicity_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is toxic; an empty or null text gets the model's intercept alone."""
    weights, intercept = model[0].astype(np.float32), model[1]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sigmoid(float(weights[present(t, weights)].sum()) + intercept) for t in texts], dtype=float)

    return score(text_or_empty(text))
