"""Exact duplicates: rows whose texts are identical once white space is removed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.columns import column, text_or_empty
from shoppulse.session import materialize

ASCII_SPACE = " \t\n\x0b\f\r"


def without_space(text: Column) -> Column:
    """``text`` without its ASCII white space."""
    return F.translate(text, ASCII_SPACE, "")


def hash_128(text: Column) -> Column:
    """128-bit content hash of a text."""
    return F.unhex(F.md5(text))


def equal_rows(docs: DataFrame, id_col: str, text_col: str, content_hash: Callable[[Column], Column]) -> DataFrame:
    """Rows of one id and one text (without white space) as one, with their number ``copies`` and their group's columns."""
    text = text_or_empty(column(docs, text_col))
    rows = (docs.select(column(docs, id_col).alias("doc_id"), F.length(text).cast("long").alias("chars"),
                        without_space(text).alias("body"))
            .select("doc_id", "chars", "body", content_hash(F.col("body")).alias("hash"),
                    F.sha2("body", 256).alias("text_sha256")))
    # Of a group, the smallest of (-chars, id is null, id) is the row that stays.
    order = F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("i"))
    groups = (rows.groupBy("hash", "body")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"),
                   F.first("text_sha256").alias("text_sha256"))
              .select("hash", "text_sha256", "group_size", F.col("best.i").alias("keep_id")))
    copies = rows.groupBy("doc_id", "hash", "text_sha256").agg(F.count(F.lit(1)).alias("copies"))
    return copies.join(groups, ["hash", "text_sha256"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = hash_128) -> DataFrame:
    """One row per row of ``docs`` with the row that stands for its group of equal texts.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the text without white space). The longest original text of a group
    stays, then the smallest id. One row of each group is ``kept``, also where
    several rows share that id, or have none.

    Texts are grouped by ``content_hash`` and, inside a hash, by their bytes,
    so two texts with one hash never share a group. Equal texts are combined
    before the shuffle, and only the narrow key columns are joined back, in a
    plain equi-join whose hot keys adaptive execution splits.

    Null texts count as empty, and empty texts equal each other. A null id
    loses against any other id of equal length. Other columns are ignored,
    whatever their names. An empty table gives an empty result.
    """
    return (equal_rows(docs, id_col, text_col, content_hash)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def one_row_each(docs: DataFrame, kept: DataFrame, id_col: str, digest: Column) -> DataFrame:
    """For each row ``kept_id``, ``kept_digest``, ``copies`` of ``kept``, one row of ``docs`` with that id and ``digest``.

    Of several such rows the one whose values come first as JSON stays, which
    works for columns of every type. Only those rows are compared.
    """
    kept = materialize(kept.select("kept_id", "kept_digest", (F.col("copies") > 1).alias("again")))
    same = column(docs, id_col).eqNullSafe(kept["kept_id"]) & (digest == kept["kept_digest"])
    single = docs.join(kept.where("not again"), same, "left_semi")
    if kept.where("again").isEmpty():
        return single
    row = F.struct(*[column(docs, c) for c in docs.columns])
    first = (docs.join(kept.where("again"), same).groupBy(kept["kept_id"], kept["kept_digest"])
             .agg(F.min_by(row, F.to_json(row)).alias("row")))
    return single.union(first.select("row.*"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of equal texts, by the rule of :func:`exact_duplicates`.

    Ids need not be unique: of several rows with the id and the text that stay, one is kept.
    """
    kept = equal_rows(docs, id_col, text_col, hash_128).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return one_row_each(docs, kept.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"), "copies"),
                        id_col, F.sha2(without_space(text_or_empty(column(docs, text_col))), 256))
