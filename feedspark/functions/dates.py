"""Business-date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def julian_to_date(yyyyddd) -> Column:
    """A seven-digit ``yyyyddd`` number as a date; NULL unless ddd is 1 to the year's length."""
    d = F.col(yyyyddd) if isinstance(yyyyddd, str) else yyyyddd
    year = F.floor(d / 1000).cast("int")
    day = (d % 1000).cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    length = F.when(leap, 366).otherwise(365)
    valid = d.isNotNull() & (d >= 1000) & (year <= 9999) & (day >= 1) & (day <= length)
    return F.when(valid, F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1))
