"""Name normalisation shared by every identity comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(col: str | Column) -> Column:
    """Trim white space and lower-case, as names and emails are compared and output."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(" \t\n\r\f\v")))


def is_log_path(path: str | Column) -> Column:
    """True for paths with a ``_delta_log`` segment (transaction-log files)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.array_contains(F.split(c, "/"), "_delta_log")
