"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_surrogate_id(df: DataFrame, name: str = "notification_id") -> DataFrame:
    """A unique 64-bit id per row, with gaps; identical rows get different ids.

    The value depends on the physical split of the input, so materialise
    the result (write it) before using the id to join tables.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def row_digest(columns: list[str]) -> Column:
    """The SHA-256 digest, 32 bytes, of a row's text values; NULL and empty text differ.

    It stands for the whole row where rows are compared, so that no shuffle
    carries their values.  The lengths come first, so different rows never
    spell the same text.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(c), F.lit(-1)) for c in cols])
    return F.unhex(F.sha2(F.concat_ws("", lengths, F.lit(":"), *cols), 256))


def preview_rows(df: DataFrame, n: int = 5, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_true(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.count_if(F.coalesce(c, F.lit(False)))


def count_known(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.count(c)


def flagged_summary(flag: str = "fl_covid19") -> list[Column]:
    """n_notifications, n_flagged, n_known and flagged_rate of a group."""
    n_flagged = count_true(flag)
    n_known = count_known(flag)
    return [
        F.count(F.lit(1)).alias("n_notifications"),
        n_flagged.alias("n_flagged"),
        n_known.alias("n_known"),
        ratio(n_flagged, n_known).alias("flagged_rate"),
    ]
