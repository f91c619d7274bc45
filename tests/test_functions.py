"""Scalar column functions, each checked on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from notilake.functions import (
    age_band,
    city_key_folded,
    city_key_letters,
    city_key_state_name,
    clean_text,
    completed_years,
    decode_yes_no,
    fold_accents,
    lenient_int,
    letters_only,
    notification_city_key,
    parse_day_first_date,
    week_start_sunday,
)
from notilake.functions.flags import flag_from_text, short_code_text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_letters_only(spark):
    assert one_col(spark, ["São Paulo", "Mogi-Guaçu", "123", None], letters_only) == [
        "SoPaulo", "MogiGuau", "", None]


def test_letters_only_decomposed(spark):
    assert one_col(spark, ["São Paulo"], letters_only) == ["SaoPaulo"]


def test_fold_accents(spark):
    got = one_col(spark, ["São Paulo", "São Paulo", "Santa Bárbara d'Oeste", "ßæ", None], fold_accents)
    assert got == ["Sao Paulo", "Sao Paulo", "Santa Barbara d'Oeste", "ßæ", None]


def test_clean_text(spark):
    assert one_col(spark, ["  a b ", "", "   ", "x\r", None], clean_text) == ["a b", None, None, "x", None]


def test_keys(spark):
    df = spark.createDataFrame(
        [("SP", "São Paulo", "São Paulo"), ("CE", "Aracati", "Ceará"), (None, "X", "Y")],
        "uf string, city string, uf_name string",
    )
    got = df.select(
        city_key_letters("uf", "city"), city_key_folded("uf", "city"),
        city_key_state_name("uf_name", "city"), notification_city_key("uf", "city"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("spsopaulo", "spsao paulo", "sopaulosopaulo", "spsão paulo"),
        ("cearacati", "cearacati", "ceararacati", "cearacati"),
        (None, None, "yx", None),
    ]


def test_notification_key_fold(spark):
    df = spark.createDataFrame([("SP", "SÃO PAULO")], "uf string, city string")
    assert df.select(notification_city_key("uf", "city", fold=True)).first()[0] == "spsao paulo"


def test_lenient_int(spark):
    values = ["23.0", "00015", "-1.7", "12(1)", "99999999999", " 7 ", "", "abc", None]
    assert one_col(spark, values, lenient_int) == [23, 15, -1, None, None, 7, None, None, None]


def test_decode_yes_no(spark):
    values = ["1", "1.0", "2", "9", "S", "", None, " 2 "]
    assert one_col(spark, values, decode_yes_no) == [True, True, False, None, None, None, None, False]


def test_parse_day_first_date(spark):
    values = ["15/07/2020", "1/2/2020", "31/02/2020", "2020-07-15", "00/00/0000", "1/7/20", " 3/4/2020 ", None]
    assert one_col(spark, values, parse_day_first_date) == [
        dt.date(2020, 7, 15), dt.date(2020, 2, 1), None, None, None, None, dt.date(2020, 4, 3), None]


def test_completed_years_and_band(spark):
    df = spark.createDataFrame(
        [(dt.date(2010, 7, 15), dt.date(2020, 7, 14)), (dt.date(2010, 7, 15), dt.date(2020, 7, 15)),
         (dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(2021, 1, 1), dt.date(2020, 1, 1)), (None, dt.date(2020, 1, 1))],
        "b date, n date",
    )
    got = [tuple(r) for r in df.select(completed_years("b", "n"), age_band("b", "n")).collect()]
    assert got == [(9, 0), (10, 10), (20, 20), (21, 20), (-1, None), (None, None)]


def test_ages_are_worked_out_without_text(spark):
    df = spark.sql("SELECT id, date_add(DATE'2000-02-29', CAST(id AS INT)) AS b, DATE'2021-02-28' AS n FROM range(3)")
    ages = df.select("id", completed_years("b", "n").alias("age"))
    assert [r.age for r in ages.orderBy("id").collect()] == [20, 20, 20]
    assert "date_format" not in ages._jdf.queryExecution().analyzed().toString()


def test_week_start_sunday(spark):
    days = [dt.date(2020, 7, 12), dt.date(2020, 7, 15), dt.date(2020, 7, 18)]
    got = one_col(spark, days, week_start_sunday, "date")
    assert got == [dt.date(2020, 7, 12)] * 3


def test_flags_from_cleaned_text_follow_the_integer_rule(spark):
    texts = ["1", "2", "9", " 1", "2 ", "1.0", "2.9", "1e0", "01", "+2", "-1", "0", "3", "12", "S", "", " ", None,
             "-2147483648", "2147483648"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", decode_yes_no("t").alias("want"), flag_from_text(short_code_text("t")).alias("got")).collect()
    assert [r for r in found if r.want is not r.got] == []
    assert sum(r.want is True for r in found) == 5 and sum(r.want is False for r in found) == 4
