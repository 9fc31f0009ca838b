"""Audit of a chain of text filters: what each removes in every order, and what it costs.

Filters overlap, so what one removes depends on those that ran before it. The
audit counts documents by the combination of filters that they fail, and works
out all orders from these few counts.
"""

from __future__ import annotations

import re
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.columns import column, text_or_empty
from shoppulse.session import materialize

#: Few words; few different words; many capitals; markup characters; the text of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
MARKUP = re.compile(rb"[#$%&*|]")
NO_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))


@F.pandas_udf(T.IntegerType())
def own_failures(texts: pd.Series) -> pd.Series:
    """Bits of the filters that a text fails by itself, the first filter lowest."""

    def failures(text: str) -> int:
        data = text.encode()
        words = data.split()  # bytes split at ASCII white space only
        few = len(words) < LEAST_WORDS
        alike = 100 * len(set(words)) < LEAST_DISTINCT * len(words)
        shouting = 100 * len(data.translate(None, NO_CAPITALS)) > MOST_CAPITALS * len(text)
        return few | alike << 1 | shouting << 2 | bool(MARKUP.search(data)) << 3

    return texts.map(failures).astype("int32")


def filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (bits of the failed filters) and ``copies``, the number of such rows.

    A text is repeated if a row with a smaller id has the same one. Only the
    smallest id of each text is looked up, found by an aggregate that combines
    copies before the shuffle, so a text with very many copies costs little.
    """
    text = text_or_empty(column(docs, text_col))
    rows = docs.select(column(docs, id_col).alias("doc_id"), F.coalesce(column(docs, part_col).cast("string"), F.lit("")).alias("part"),
                       text.alias("text"), F.xxhash64(text).alias("hash"))
    own = rows.select("doc_id", "part", "hash", own_failures("text").alias("failed"), F.lit(1).alias("copies"))
    # Kept as a table of its own, so that adaptive execution can split the copies of a frequent text in the join.
    first = materialize(rows.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select(F.col("hash").alias("h"), F.col("text").alias("t"), "first_id"))
    again = rows.join(first, (F.col("hash") == F.col("h")) & (F.col("text") == F.col("t")) & (F.col("first_id") < F.col("doc_id")), "left_semi")
    repeated = again.select("doc_id", "part", "hash", F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(0).alias("copies"))
    return (own.union(repeated).groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("copies").alias("copies"))
            .drop("hash"))


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Counts for every part, order of the filters and step in it.

    ``part`` is the value of ``part_col`` (null: empty text). ``kept`` documents
    are left after the step, ``removed`` ones go in it, ``redundant`` ones fail
    its filter but are gone already, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed ones that ``labels`` (columns
    ``doc_id``, ``quality``, ``toxic``) calls good or toxic. ``shapley`` is what
    the filter removes, summed over all orders.

    Null texts count as empty. Rows with equal ids count one by one, and are
    repeated only by a smaller id. A row without an id is never repeated and
    has no label. Other columns are ignored. An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                                            F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    failures = filter_failures(docs, id_col, text_col, part_col)
    lost = lambda label: F.coalesce(F.sum(F.col(label) * F.col("copies")), F.lit(0)).alias(label)
    # At most 32 rows for each part.
    combined = materialize(failures.join(known, failures["doc_id"] == known["id"], "left").groupBy("part", "failed")
                           .agg(F.sum("copies").alias("docs"), lost("good"), lost("toxic")))
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(at + 1).alias("step"), F.lit(1 << FILTERS.index(name)).alias("own"),
                      F.lit(sum(1 << FILTERS.index(f) for f in order[:at])).alias("before"))
             for order in permutations(FILTERS) for at, name in enumerate(order)]
    fails, gone = F.expr("failed & own <> 0"), F.expr("failed & before <> 0")
    count = lambda name, condition, of="docs": F.coalesce(F.sum(F.when(condition, F.col(of))), F.lit(0)).cast("long").alias(name)
    # Of the orders of a document's failed filters, each comes first in an equal share.
    share = F.col("docs") * F.lit(factorial(len(FILTERS))) / F.bit_count("failed")
    return (combined.select("*", F.inline(F.array(*steps))).groupBy("part", "filter_order", "step")
            .agg(count("kept", ~gone & ~fails), count("removed", ~gone & fails), count("redundant", gone & fails),
                 count("unique_fails", F.col("failed") == F.col("own")), count("good_lost", ~gone & fails, "good"),
                 count("toxic_lost", ~gone & fails, "toxic"),
                 F.coalesce(F.sum(F.when(fails, share)), F.lit(0)).cast("long").alias("shapley")))
