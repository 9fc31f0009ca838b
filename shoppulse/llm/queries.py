"""Each corpus operator applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document
(or query vector) with digests of the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.balltree import largest_products
from shoppulse.llm.blockjoin import nearest_vectors
from shoppulse.llm.columns import training_fold
from shoppulse.llm.exact import exact_duplicates
from shoppulse.llm.filteraudit import filter_audit
from shoppulse.llm.licenses import licence_scan
from shoppulse.llm.mixing import mix_sources
from shoppulse.llm.passages import without_repeated_passages
from shoppulse.llm.quality import KEEP_FROM, fit_quality, quality_score
from shoppulse.llm.simhash import near_duplicates
from shoppulse.llm.substrings import without_repeated_substrings
from shoppulse.llm.tokens import round_trip
from shoppulse.llm.toxicity import fit_toxicity, toxicity_score


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of what they decode to."""
    docs = table(spark, data_dir, "documents")
    return (docs.select("doc_id", round_trip(docs["text"], word_tokenizer()).alias("t"))
            .select("doc_id", (F.length("t.token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("t.token_ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return scored(docs, toxicity_score(docs["text"], model), 0.5)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return scored(docs, quality_score(docs["text"], model), KEEP_FROM)


def scored(docs: DataFrame, score, positive_from: float) -> DataFrame:
    return (docs.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= positive_from).cast("int")))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", licence_scan(docs["text"]).alias("found")).select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def mixed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the order that mixes all sources by their target weights."""
    return mix_sources(table(spark, data_dir, "documents").select("doc_id", "source"))


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best partners by inner product for every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier."""
    cut = without_repeated_substrings(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without word passages of earlier documents."""
    cut = without_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
