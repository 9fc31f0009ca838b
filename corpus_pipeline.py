"""Turns raw documents into training data: filter, remove copies, mix the sources, encode.

``STAGES`` lists the steps as (name, function). Each function takes ``(spark,
docs, data_dir)`` and returns a DataFrame; all but the last keep the columns of
``docs``. ``run`` writes each step's result as Parquet in the shared folder and
reads it again for the next one, so a lost executor never costs more than a step.

Spark reads the files of a table in any order. The last step therefore adds the
column ``position``: sorted by it, the documents are in their mixed order. Where
the documents have a column of that name, it stays, and the new one gets
underscores at its end.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.columns import free_names
from shoppulse.llm.exact import drop_exact_duplicates
from shoppulse.llm.mixing import in_mixed_order
from shoppulse.llm.quality import keep_good
from shoppulse.llm.queries import table, word_tokenizer
from shoppulse.llm.simhash import drop_near_duplicates
from shoppulse.llm.tokens import encode_documents
from shoppulse.session import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of low quality, by a model learned from the folder's labels."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose texts differ in white space at most."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Orders the documents so that every stretch holds the sources by their target weights."""
    return in_mixed_order(docs)


def with_written_position(docs: DataFrame) -> DataFrame:
    """``docs`` with a new column ``position``, which ascends in the order in which its files were written.

    It is made of the number of the task that wrote a row's file and the row's
    place in the file. Rows that come from no file are numbered as they are.
    """
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    (position,) = free_names(docs, "position")
    try:
        return docs.withColumn(position, F.shiftleft(task, 33) + F.col("_metadata.row_index"))
    except AnalysisException:
        return docs.withColumn(position, F.monotonically_increasing_id())


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text, and its ``position`` in the mixed order."""
    return encode_documents(with_written_position(docs), word_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("exact_duplicates", keep_one_of_equal_texts),
    ("near_duplicates", keep_one_of_similar_texts),
    ("mixing", mix_by_weight),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the last one's result is not written."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            # One file per task, so that a file's number and its rows' places give the order.
            docs.write.option("maxRecordsPerFile", 0).parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs
