"""Find texts that differ in a few characters, without comparing all with all.

If at most k edits turn one text into another, leaving out up to k characters of
each gives a text they have in common.  Such shortened texts are the join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, most: int) -> Column:
    """Hashes of the text and of all texts that leave out up to ``most`` of its characters."""

    def one_less(t: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                          lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        return F.concat(F.array(t), cut)

    found = reduce(lambda a, _: F.array_distinct(F.flatten(F.transform(a, one_less))), range(most), F.array(text))
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def nearest_texts(names: DataFrame, targets: DataFrame, within: str, text: str, max_distance: int) -> DataFrame:
    """For each (``within``, ``text``) of ``names`` the nearest texts of ``targets`` in the same group.

    Returns (within, text, nearest, distance) for all targets at a name's least number of
    edits, if that is at most ``max_distance``.
    """

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(within, F.col(text).alias(name)).distinct().select(
            within, name, F.explode(shortened(F.col(name), max_distance)).alias("key"))

    pairs = keyed(names, text).join(keyed(targets, "nearest"), [within, "key"]).select(within, text, "nearest").distinct()
    close = pairs.withColumn("distance", F.levenshtein(text, "nearest", max_distance)).where("distance >= 0")
    least = close.groupBy(within, text).agg(F.min("distance").alias("distance"))
    return close.join(least, [within, text, "distance"])
