"""Property tests: the integer rule against Python's Decimal, and fact invariants."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notilake.functions import decode_yes_no, lenient_int
from notilake.plans.model import Lake

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def int_rule(text):
    """Decimal text truncated toward zero, else None (the rule, written plainly)."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not t or "_" in t:
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    v = int(d)
    return v if INT_MIN <= v <= INT_MAX else None


numeric_text = st.text(alphabet="0123456789.+-eE ", min_size=0, max_size=8)
mixed_text = st.one_of(numeric_text, st.sampled_from(["S", "N", "1.0", " 2 ", "9", "", "0x1", "1,5", "2147483648"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(mixed_text, min_size=1, max_size=40))
def test_integer_rule_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [int_rule(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(mixed_text, min_size=1, max_size=40))
def test_flags_closed_domain(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decode_yes_no("v")).collect()]
    assert got == [{1: True, 2: False}.get(int_rule(v)) for v in values]


def test_grouped_counts_add_up(spark, small_root):
    facts = Lake(spark, small_root).characteristics
    total = facts.count()
    for keys in (["nm_fed_unit_not"], ["cod_sex"], ["qrt_pregnant", "cod_schooling"]):
        assert facts.groupBy(*keys).count().agg(F.sum("count")).first()[0] == total
