"""Column functions: text cleaning, city keys, lenient casts, dates, flags.

Each takes and returns a ``pyspark.sql.Column``, maps NULL to NULL and
compiles to built-in Spark expressions, so it stays inside whole-stage
code generation.
"""

from notilake.functions.casts import lenient_cast, lenient_float, lenient_int
from notilake.functions.dates import (
    age_band,
    completed_years,
    parse_day_first_date,
    week_start_sunday,
)
from notilake.functions.flags import FLAG_SOURCES, SYMPTOM_FLAGS, decode_yes_no
from notilake.functions.text import (
    city_key_folded,
    city_key_letters,
    city_key_state_name,
    clean_text,
    fold_accents,
    letters_only,
    notification_city_key,
)

__all__ = [
    "FLAG_SOURCES",
    "SYMPTOM_FLAGS",
    "age_band",
    "city_key_folded",
    "city_key_letters",
    "city_key_state_name",
    "clean_text",
    "completed_years",
    "decode_yes_no",
    "fold_accents",
    "lenient_cast",
    "lenient_float",
    "lenient_int",
    "letters_only",
    "notification_city_key",
    "parse_day_first_date",
    "week_start_sunday",
]
