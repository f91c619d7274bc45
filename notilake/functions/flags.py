"""Yes/no clinical flags.

Sources code flags as 1 (yes), 2 (no) and 9 (unknown), sometimes as
``1.0`` or as letters.  Only 1 and 2 decode; everything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notilake.functions.casts import lenient_int
from notilake.functions.text import clean_text

# The fifteen flag columns of the illness table and the source column each
# decodes, in table order.
FLAG_SOURCES: list[tuple[str, str]] = [
    ("fl_covid19", "SURTO_SG"),
    ("fl_fever", "FEBRE"),
    ("fl_dyspnoea", "DISPNEIA"),
    ("fl_breath_probl", "DESC_RESP"),
    ("fl_o2_sat", "SATURACAO"),
    ("fl_diarr", "DIARREIA"),
    ("fl_vomit", "VOMITO"),
    ("fl_abd_pain", "DOR_ABD"),
    ("fl_fatig", "FADIGA"),
    ("fl_smell_loss", "PERD_OLFT"),
    ("fl_taste_loss", "PERD_PALA"),
    ("fl_risc", "FATOR_RISC"),
    ("fl_hospitalized", "HOSPITAL"),
    ("fl_icu", "UTI"),
    ("fl_int_trip", "HISTO_VGM"),
]

# The ten symptom flags, a subset of the above.
SYMPTOM_FLAGS: list[str] = [
    "fl_fever",
    "fl_dyspnoea",
    "fl_breath_probl",
    "fl_o2_sat",
    "fl_diarr",
    "fl_vomit",
    "fl_abd_pain",
    "fl_fatig",
    "fl_smell_loss",
    "fl_taste_loss",
]


def decode_yes_no(col: Column | str, cleaned: bool = False) -> Column:
    """True when the integer rule gives 1, false when 2, else NULL."""
    return flag_from_code(lenient_int(col, cleaned=cleaned))


def short_code_text(col: Column | str) -> Column:
    """``clean_text`` for columns of yes/no codes, where most values are a single digit and need no trimming."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin("1", "2", "9"), c).otherwise(clean_text(c))


def flag_from_text(text: Column | str) -> Column:
    """``decode_yes_no`` of cleaned text; only codes not spelled as a single digit take the integer rule."""
    t = F.col(text) if isinstance(text, str) else text
    # Picked by position (code 1 true, 2 false, none elsewhere), so the code is worked out once.
    picked = F.get(F.array(F.lit(None).cast("boolean"), F.lit(True), F.lit(False)), lenient_int(t, cleaned=True))
    return F.when(t == "1", F.lit(True)).when(t == "2", F.lit(False)).when(t != "9", picked)


def flag_from_code(code: Column | str) -> Column:
    """True for code 1, false for 2, else NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 1, F.lit(True)).when(c == 2, F.lit(False))
