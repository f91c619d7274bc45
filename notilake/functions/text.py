"""Text cleaning and the city match keys.

Sources spell places differently (accents, case, hyphens, stray spaces),
so cities are matched on keys derived from the names:

* ``key``   = lower(letters of state initials || city): accents, spaces
  and punctuation deleted (``São Paulo``, ``SP`` -> ``spsopaulo``);
* ``key_2`` = lower(letters of state name || letters of city);
* ``key_3`` = lower(state initials || accent-folded city): spaces and
  punctuation kept (``spsao paulo``);
* ``key_city_not`` = lower(reported state || reported city), accents
  untouched, joined against ``key_3``.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed from every text value: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def clean_text(col: Column | str) -> Column:
    """Trim outer white space; empty text becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def letters_only(col: Column | str) -> Column:
    """Keep only the ASCII letters A-Z and a-z (``São Paulo`` -> ``SoPaulo``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[^A-Za-z]", "")


@functools.lru_cache(maxsize=1)
def _fold_map() -> tuple[str, str]:
    """Pairs (precomposed character, base character) derived from Unicode.

    A character belongs to the map when its canonical decomposition, with
    combining marks removed, is a single different character, for example
    ``ã`` -> ``a``.  Built once per process from the running Python's
    Unicode database rather than written out by hand.
    """
    src, dst = [], []
    for cp in range(0xC0, min(sys.maxunicode, 0xFFFF) + 1):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(col: Column | str) -> Column:
    """Strip accents: decompose, drop combining marks, keep case and punctuation.

    Decomposed input loses its marks through the regular expression and
    precomposed letters are mapped to their base letter with ``translate``,
    so both spellings of ``São`` give ``Sao``.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _fold_map()
    return F.translate(F.regexp_replace(c, r"\p{M}", ""), src, dst)


def city_key_letters(uf: Column | str, city: Column | str) -> Column:
    """``key``: lower-cased ASCII letters of state initials followed by city."""
    u = F.col(uf) if isinstance(uf, str) else uf
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(letters_only(F.concat(u, c)))


def city_key_state_name(uf_name: Column | str, city: Column | str) -> Column:
    """``key_2``: lower-cased letters of the state name, then of the city."""
    u = F.col(uf_name) if isinstance(uf_name, str) else uf_name
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.concat(letters_only(u), letters_only(c)))


def city_key_folded(uf: Column | str, city: Column | str) -> Column:
    """``key_3``: lower(state initials || accent-folded city), spaces kept."""
    u = F.col(uf) if isinstance(uf, str) else uf
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.concat(u, fold_accents(c)))


def notification_city_key(uf: Column | str, city: Column | str, fold: bool = False) -> Column:
    """``key_city_not``: lower(reported state || reported city).

    Accents are kept by default, as the place dimension's ``key_3`` is
    folded and unfolded reports therefore miss it; ``fold=True`` folds the
    reported city as well.
    """
    u = F.col(uf) if isinstance(uf, str) else uf
    c = F.col(city) if isinstance(city, str) else city
    if fold:
        c = fold_accents(c)
    return F.lower(F.concat(u, c))
