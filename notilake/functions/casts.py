"""Lenient casts that turn junk into NULL instead of failing the job.

Source codes arrive as text such as ``23.0``, ``00015`` or ``12(1)``.
The integer rule reads the text as a decimal number and truncates toward
zero; anything else, or a value outside the int range, is NULL.  Both
casts are ``try_cast`` expressions, so they work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notilake.functions.text import clean_text

# Text shapes that can pass the casts.  Casting other text is left out
# altogether: a failing cast costs far more than a pattern test.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_int(col: Column | str, numeric: bool = False, cleaned: bool = False) -> Column:
    """Integer rule: decimal text truncated toward zero, else NULL.

    ``numeric=True`` is for a column that is already a number (such as a
    double state code); ``cleaned=True`` for text already trimmed with
    empty as NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if numeric:
        return c.try_cast("int")
    text = c if cleaned else clean_text(c)
    # Plain integers take the cheap cast; other numbers go through a decimal.
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")).when(
        text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)").try_cast("int")
    )


def lenient_float(col: Column | str, numeric: bool = False) -> Column:
    """32-bit float from a number or decimal text, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if numeric:
        return c.try_cast("float")
    text = clean_text(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double").try_cast("float"))


def lenient_cast(col: Column | str, dtype: str, numeric: bool = False) -> Column:
    """``lenient_int`` or ``lenient_float`` by target type name (``int`` or ``float``)."""
    if dtype == "int":
        return lenient_int(col, numeric=numeric)
    if dtype == "float":
        return lenient_float(col, numeric=numeric)
    raise ValueError(f"lenient casts go to int or float, not {dtype}")
