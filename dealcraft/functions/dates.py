"""Day-first deal dates.

Exports write dates as ``d/M/yyyy`` (day first, one- or two-digit day and month,
four-digit year). Anything else, such as ISO dates, blanks, impossible days like
31 February or ``n.d.``, is treated as missing rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates in the exports are moved this many days later (eight years, two of them leap).
DATE_SHIFT_DAYS = 2922

DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def parse_day_first(col: Column | str) -> Column:
    """Parse ``d/M/yyyy`` text to a date; any other text, or a non-existent day, is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def shifted_day_first(col: Column | str, shift_days: int = DATE_SHIFT_DAYS) -> Column:
    """Parse a day-first date and move it ``shift_days`` later."""
    return F.date_add(parse_day_first(col), shift_days)


def year_month(col: Column | str) -> Column:
    """``yyyy-MM`` month key of a date; null for a null date."""
    return F.date_format(col, "yyyy-MM")
