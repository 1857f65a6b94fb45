"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as the decimal value reads.

    A mean such as 10.275 may come out of floating-point arithmetic as
    10.274999999999999; rounding first to 10 places removes that noise, so
    the half is decided on the value the numbers denote.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.round(col, 10), places)
