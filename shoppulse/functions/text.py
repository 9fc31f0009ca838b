"""Text expressions: phone masking, search tokens, strict number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask applied to consignee phone numbers: keep this many leading characters...
PHONE_KEEP = 4
# ...and append exactly this suffix, whatever the original length.
PHONE_SUFFIX = "*******"

# create_time must be exactly 'yyyy-MM-dd HH:mm:ss' (digits, one space).
CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A plain decimal amount with at most two decimals.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# A plain decimal number with any number of decimals.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def mask_phone(tel: Column | str) -> Column:
    """First four characters followed by exactly seven '*'; null stays null."""
    tel = F.col(tel) if isinstance(tel, str) else tel
    return F.when(tel.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(tel, 1, PHONE_KEEP), F.lit(PHONE_SUFFIX))
    )


def tokens(text: Column | str) -> Column:
    """Distinct lower-cased runs of non-white-space characters (Unicode white space)."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(text), r"(?U)\s+")
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def matches(text: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; false for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(pattern), F.lit(False))


def strict_amount(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal value of a plain amount text, null when it is not one or overflows."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(matches(text, AMOUNT_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def strict_decimal(text: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Decimal value of a plain decimal-number text, null otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def strict_int(text: Column | str, kind: str = "int") -> Column:
    """Integer value of a plain integer text, null when it is not one or overflows."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast(kind))


def try_decimal(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal value of any number text Spark can cast, null otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast(f"decimal({precision},{scale})")
