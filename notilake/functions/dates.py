"""Day-first dates, completed years of age and epidemiological weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notilake.functions.text import clean_text

# Accepted shape of a day/month/year date: one or two digits for day and
# month, four for the year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first_date(col: Column | str, cleaned: bool = False) -> Column:
    """Parse ``d/M/yyyy`` text; impossible dates and other formats give NULL.

    Calendar year (``yyyy``), never the week-based year, and no legacy
    parser, so ``31/02/2020`` is NULL rather than a shifted date.
    ``cleaned=True`` skips trimming for text already cleaned.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c if cleaned else clean_text(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def completed_years(birth: Column | str, on: Column | str) -> Column:
    """Completed years from ``birth`` to ``on``; the birthday counts on its date.

    Works on ``yyyyMMdd`` integers, so someone born on 29 February
    completes a year on 1 March in other years.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    o = F.col(on) if isinstance(on, str) else on
    bi, oi = [F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d) for d in (b, o)]
    return F.floor((oi - bi) / F.lit(10000)).cast("int")


def age_band(birth: Column | str, on: Column | str, width: int = 10) -> Column:
    """``floor(age / width) * width``; NULL for a missing date or negative age."""
    age = completed_years(birth, on)
    return F.when(age >= 0, (F.floor(age / F.lit(width)) * F.lit(width)).cast("int"))


def week_start_sunday(day: Column | str) -> Column:
    """The Sunday on or before ``day`` (weeks run Sunday to Saturday)."""
    d = F.col(day) if isinstance(day, str) else day
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))
