"""Duration arithmetic and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end`` (timestamps), exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1_000_000.0)


def format_duration(seconds) -> Column:
    """Render seconds as ``H:MM:SS.ss``: whole hours (not wrapped at 24, not
    padded), minutes of the remaining hour as two digits, then the remaining
    seconds with two decimals padded to five characters.  NULL stays NULL.
    3723.5 -> '1:02:03.50'."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    hours = F.floor(s / 3600)
    minutes = F.floor(F.pmod(s, F.lit(3600.0)) / 60)
    rest = F.pmod(s, F.lit(60.0))
    return F.when(s.isNotNull(), F.format_string("%d:%02d:%05.2f", hours, minutes, rest))
