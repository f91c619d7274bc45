"""Match rows in time: the latest event before a day, and the latest stay that covers it.

Both reduce each side to its distinct days per key first.  What follows is then
bounded by the calendar, however many rows one key has, and no pairs of rows are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Blocks of up to 2^21 days reach over all years that a date can have.
MAX_LEVEL = 21


def latest_before(rows: DataFrame, events: DataFrame, key: str, day: str, max_days: int, found: str) -> DataFrame:
    """``rows`` with ``found``, the latest day of an event of the same key that lies 1 to ``max_days`` days earlier.

    ``rows`` and ``events`` both have ``key`` and ``day``.  NULL where there is no such event, or no key or day.
    """
    asked = rows.select(key, day).distinct().withColumn("event", F.lit(None).cast("date"))
    days = asked.union(events.select(key, day, F.col(day))).where(F.col(key).isNotNull() & F.col(day).isNotNull())
    earlier = Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(-max_days, -1)
    matched = days.groupBy(key, day).agg(F.max("event").alias("event")).withColumn(found, F.max("event").over(earlier))
    return rows.join(matched.drop("event"), [key, day], "left")


def _days_in(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), level)


def _blocks(first: Column, stop: Column) -> Column:
    """The fewest blocks that make up the days from ``first`` to before ``stop``: (level, block).

    A block of level k covers 2^k days and begins at a multiple of that.
    """

    def of_level(level: Column) -> Column:
        size = _days_in(level)
        low, high = F.ceil(first / size), F.floor(stop / size)
        ends = F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1))
        inside = F.filter(F.array_distinct(ends), lambda b: b.isNotNull() & (low < high))
        return F.transform(inside, lambda b: F.struct(level.alias("level"), b.cast("long").alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MAX_LEVEL)), of_level))


def latest_covering(rows: DataFrame, stays: DataFrame, key: str, day: str, first: str, last: str, found: str) -> DataFrame:
    """``rows`` with ``found``, the latest ``first`` day of a stay of the same key that covers ``day``.

    A stay covers its first and last day and those between.  It is stored as few blocks of days,
    and a day looks up the blocks it lies in, so long stays cost little more than short ones.
    NULL where no stay covers the day, or key or day are missing.
    """
    whole = stays.where(F.col(key).isNotNull() & (F.col(first) <= F.col(last))).select(
        key, first, F.inline(_blocks(F.unix_date(first), F.unix_date(last) + 1)))
    latest = whole.groupBy(key, "level", "block").agg(F.max(first).alias(found))
    levels = F.sequence(F.lit(0), F.lit(MAX_LEVEL))
    around = F.transform(levels, lambda k: F.struct(
        k.alias("level"), F.floor(F.unix_date(day) / _days_in(k)).cast("long").alias("block")))
    days = rows.select(key, day).distinct().where(F.col(key).isNotNull() & F.col(day).isNotNull())
    matched = days.select(key, day, F.inline(around)).join(latest, [key, "level", "block"]).groupBy(key, day).agg(
        F.max(found).alias(found))
    return rows.join(matched, [key, day], "left")
