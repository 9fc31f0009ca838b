"""Learned coupon-abuse score per device, trained on reviewers' verdicts.

Features are per-device aggregates of the app logs (partial aggregation, one
row per device). A logistic regression from Spark ML is trained only on
labeled devices; each labeled device is scored by a model trained without its
fold (5 folds by a hash of the device id), and every other device by a model
trained on all labels. The held-out ROC area is reported on the result.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators import logs
from shoppulse.operators.alerts import latest_verdicts
from shoppulse.session import materialize

FOLDS = 5
FEATURES = ["log_events", "log_startups", "coupon_share", "click_share", "cart_share", "log_accounts",
            "log_coupon_accounts", "accounts_per_day", "log_items", "log_active_days", "log_coupons"]


def device_features(requests: DataFrame) -> DataFrame:
    """Per device with a valid log: activity counts, shares and account spread.

    Distinct counts are estimates, so that one pass with small sketches is enough.
    """
    typed = logs.typed_logs(requests, columns=["mid", "uid", "evid", "itemid", "log_date"])
    valid = typed.where(F.col("reason").isNull())
    is_event = F.col("topic") == F.lit("event")
    ev = F.col("evid")
    agg = valid.groupBy("mid").agg(
        F.count_if(is_event).alias("events"),
        F.count_if(~is_event).alias("startups"),
        F.count_if(is_event & (ev == "coupon")).alias("coupons"),
        F.count_if(is_event & (ev == "clickItem")).alias("clicks"),
        F.count_if(is_event & (ev == "addCart")).alias("carts"),
        F.approx_count_distinct("uid").alias("accounts"),
        F.approx_count_distinct(F.when(is_event & (ev == "coupon"), F.col("uid"))).alias("coupon_accounts"),
        F.approx_count_distinct(F.when(is_event, F.col("itemid"))).alias("items"),
        F.approx_count_distinct("log_date").alias("active_days"))
    denom = F.greatest(F.col("events"), F.lit(1))
    return agg.select(
        "mid",
        F.log1p("events").alias("log_events"), F.log1p("startups").alias("log_startups"),
        (F.col("coupons") / denom).alias("coupon_share"), (F.col("clicks") / denom).alias("click_share"),
        (F.col("carts") / denom).alias("cart_share"), F.log1p("accounts").alias("log_accounts"),
        F.log1p("coupon_accounts").alias("log_coupon_accounts"),
        (F.col("accounts") / F.greatest(F.col("active_days"), F.lit(1))).alias("accounts_per_day"),
        F.log1p("items").alias("log_items"), F.log1p("active_days").alias("log_active_days"),
        F.log1p("coupons").alias("log_coupons"))


def fit(train: DataFrame, features: list[str]):
    """Logistic regression on the assembled features (standardized inside the solver)."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30, tol=1e-5)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    """``mid`` and the probability of label 1, as a plain expression of the learned weights.

    The model itself refers to the session that trained it and can't always be
    sent to executors.
    """
    assembler, regression = model.stages
    terms = [F.col(name) * float(weight) for name, weight in zip(assembler.getInputCols(), regression.coefficients, strict=True)]
    margin = sum(terms, F.lit(float(regression.intercept)))
    return rows.select("mid", (1 / (1 + F.exp(-margin))).alias("score"))


def abuse_device_classifier(requests: DataFrame, reviews: DataFrame, folds: int = FOLDS) -> DataFrame:
    """mid, score in [0, 1], labeled.

    Labeled devices get the score of the model trained without their fold;
    the others get the score of a model trained on every label. The fold
    models and the full model are small and independent, so they are fitted
    concurrently (Spark runs jobs from several driver threads in parallel).
    """
    from concurrent.futures import ThreadPoolExecutor

    feats = materialize(device_features(requests))
    labels = (latest_verdicts(reviews.where(F.col("verdict").isNotNull()))
              .select("mid", F.when(F.col("verdict") == "abuse", 1.0).otherwise(0.0).alias("label")))
    labeled = materialize(feats.join(labels, "mid")
                          .withColumn("fold", F.pmod(F.xxhash64("mid"), F.lit(folds)).cast("int")))
    present = {(r["fold"], r["label"]) for r in labeled.select("fold", "label").distinct().collect()}
    classes = {lab for _, lab in present}

    def fit_fold(k: int | None):
        train = labeled if k is None else labeled.where(F.col("fold") != k)
        train_classes = {lab for f, lab in present if f != k} if k is not None else classes
        if len(train_classes) < 2:
            return k, None
        return k, fit(train, FEATURES)

    plan = [k for k in range(folds) if any(f == k for f, _ in present)] + [None]
    with ThreadPoolExecutor(max_workers=len(plan)) as pool:
        models = dict(pool.map(fit_fold, plan))
    parts = []
    for k, model in models.items():
        if k is None:
            rows = feats.join(labels, "mid", "left_anti")
            scored = (score(model, rows) if model is not None
                      else rows.select("mid", F.lit(0.5).alias("score")))
            parts.append(scored.withColumn("labeled", F.lit(False)))
        else:
            held = labeled.where(F.col("fold") == k)
            scored = score(model, held) if model is not None else held.select("mid", F.lit(0.5).alias("score"))
            parts.append(scored.withColumn("labeled", F.lit(True)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mid", F.col("score").cast("double").alias("score"), "labeled")


def held_out_auc(scores: DataFrame, reviews: DataFrame) -> float | None:
    """ROC area of the held-out scores of labeled devices against their labels."""
    labels = (latest_verdicts(reviews.where(F.col("verdict").isNotNull()))
              .select("mid", F.when(F.col("verdict") == "abuse", 1.0).otherwise(0.0).alias("label")))
    return roc_area(scores.where("labeled").join(labels, "mid"))


def roc_area(scored: DataFrame) -> float | None:
    """ROC area of ``score`` against ``label``; null unless both labels occur."""
    if scored.select("label").distinct().count() < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))
