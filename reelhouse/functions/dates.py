"""Log dates: strict parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit month 01-12, two-digit day, four-digit year.
_STRICT_MDY = "^(0[1-9]|1[0-2])-[0-9]{2}-[0-9]{4}\\z"


def parse_log_date(text: Column | str, fmt: str = "MM-dd-yyyy") -> Column:
    """The date a ``MM-dd-yyyy`` text denotes, NULL for any other text.

    The shape is checked first so unpadded or ISO text gives NULL, and
    ``try_to_date`` turns impossible dates such as ``02-30-2021`` into NULL
    without failing under ANSI mode.
    """
    text = F.col(text) if isinstance(text, str) else text
    shaped = text.rlike(_STRICT_MDY) if fmt == "MM-dd-yyyy" else F.lit(True)
    return F.when(shaped, F.try_to_date(text, fmt))


def season(date: Column | str) -> Column:
    """Meteorological season; any other month and a NULL date give 'Fall'."""
    m = F.month(F.col(date) if isinstance(date, str) else date)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def date_parts(date: Column | str) -> list[Column]:
    """``day``, ``month`` and ``year`` as integers (NULL for a NULL date)."""
    d = F.col(date) if isinstance(date, str) else date
    return [
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
    ]


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "month")
