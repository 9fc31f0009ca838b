"""UTC calendar columns from epoch milliseconds.

Dates and hours are derived arithmetically, so the result does not depend on
the session time zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def utc_date(ms: Column | str) -> Column:
    """'yyyy-MM-dd' of an epoch-millisecond instant in UTC."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int")).cast("string")


def utc_hour(ms: Column | str) -> Column:
    """Two-digit UTC hour '00'..'23' of an epoch-millisecond instant."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.lpad(F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("string"), 2, "0")


def full_years(since: Column | str, until: Column | str) -> Column:
    """Full years between two 'yyyy-MM-dd' texts, null unless both are dates."""
    def date(text: Column | str) -> Column:
        text = F.col(text) if isinstance(text, str) else text
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))

    a, b = date(since), date(until)
    before = F.month(b) * 100 + F.day(b) < F.month(a) * 100 + F.day(a)
    return F.year(b) - F.year(a) - before.cast("int")


def check_date(value: str) -> str:
    """Validate a 'yyyy-MM-dd' argument; a malformed date is an error."""
    import datetime

    if not isinstance(value, str) or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"date must be 'yyyy-MM-dd', got {value!r}")
    try:
        datetime.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"date must be 'yyyy-MM-dd', got {value!r}") from exc
    return value


def date_ms(value: str) -> int:
    """Epoch milliseconds at which a 'yyyy-MM-dd' date begins in UTC."""
    import datetime

    return (datetime.date.fromisoformat(check_date(value)) - datetime.date(1970, 1, 1)).days * DAY_MS


def previous_date(value: str) -> str:
    """The calendar day before a 'yyyy-MM-dd' date (leap days included)."""
    import datetime

    return (datetime.date.fromisoformat(check_date(value)) - datetime.timedelta(days=1)).isoformat()
