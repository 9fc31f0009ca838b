"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted`` with underscores added until no column of ``df`` has the name (case ignored)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def column(df: DataFrame, name: str) -> Column:
    """The column of exactly this name, also when it holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def text_or_empty(col: Column) -> Column:
    """Null texts count as empty."""
    return F.coalesce(col.cast("string"), F.lit(""))


def training_fold(doc_id: Column, folds: int = 5) -> Column:
    """True for rows that models may learn from: crc32 of the id as text, modulo ``folds``, is not 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds != 0
