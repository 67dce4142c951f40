"""Year arithmetic used by the decade reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decade_index(year: Column | str) -> Column:
    """Decade-of-century index of a year: 2000 -> 1, 1915 -> 2, 2019 -> 2, 1999 -> 10.

    The integer part of ``(year mod 100) / 10 + 1``; the century is ignored.
    """
    y = F.col(year) if isinstance(year, str) else year
    return ((y % 100) / 10 + 1).cast("int")


def calendar_decade(year: Column | str) -> Column:
    """First year of the calendar decade: 1915 -> 1910, 2000 -> 2000."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - y % 10).cast("int")
