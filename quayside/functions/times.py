"""Time helpers that do not depend on the session time zone.

Days are UTC days and ISO-8601 text without a zone is read as UTC, whatever
``spark.sql.session.timeZone`` the job runs under.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp (epoch arithmetic, no zone lookup)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_utc_timestamp(text: str | Column) -> Column:
    """Read ISO-8601 text as a timestamp; text without a zone is UTC; unreadable text gives null."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    zoned = t.rlike(r"(Z|z|[+-]\d\d(:?\d\d)?)$")
    return F.try_to_timestamp(F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))))
