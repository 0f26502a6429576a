"""Scalar rules: price text, bale rounding, currency text, labels, dates."""

import datetime as dt

from pyspark.sql import functions as F

from restock.functions.dates import iso_date_prefix, parse_day_month_year
from restock.functions.numeric import round2_exact, round_half_even
from restock.functions.text import currency_text, first_match_number, quote_label, sold_at_full_price


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_price_text(spark):
    texts = ["$12.50", "$10", "$5.5", "$0.95", "$.95", "$1,250.00", "-12.50", "12 for $30.00", "123456.78",
             "$5", "POA", "", None]
    want = [12.5, 10.0, 5.5, 0.0, 95.0, 250.0, 12.5, 12.0, 123456.0, None, None, None, None]
    assert _one(spark, first_match_number(F.col("t")), [(t,) for t in texts], "t string") == want


def test_bale_price_rounds_from_binary_value(spark):
    got = _one(spark, round2_exact(F.col("w") * 0.75), [(0.02,), (10.02,), (12.5,), (0.0,)], "w double")
    assert got == [0.01, 7.51, 9.38, 0.0]


def test_half_even(spark):
    got = _one(spark, round_half_even(F.col("x")), [(2.5,), (3.5,), (12.5,), (-0.4,), (-2.5,)], "x double")
    assert got == [2.0, 4.0, 12.0, 0.0, -2.0]
    assert str(got[3]) == "0.0"


def test_currency_text(spark):
    got = _one(spark, currency_text(F.col("x")), [(12.5,), (0.0,), (65.85,), (None,)], "x double")
    assert got == ["$12.5", "$0.0", "$65.85", None]


def test_quote_label_null_part(spark):
    rows = [("A", "B", "C", "D", "E"), ("A", "B", "C", None, "E")]
    got = _one(spark, quote_label(*[F.col(c) for c in "abcde"]), rows, "a string, b string, c string, d string, e string")
    assert got == ["A\n Ordr Dt:B\n ETA:C\n ETD:D\n Cont. SizeE", None]


def test_full_price_items(spark):
    rows = [("23-1 PACK P", "x"), ("23-2", "Plant Standard"), ("23-3", None), ("23-4", "stand")]
    got = _one(spark, sold_at_full_price(F.col("n"), F.col("m")), rows, "n string, m string")
    assert got == [True, True, False, False]


def test_history_dates(spark):
    texts = ["01/02/2021", "31/02/2022", "00/00/0000", "TBA", " 7/3/2021", "2022-03-04", "", None, "29/02/2024"]
    got = _one(spark, parse_day_month_year(F.col("t")), [(t,) for t in texts], "t string")
    assert got == [dt.datetime(2021, 2, 1), None, None, None, None, None, None, None, dt.datetime(2024, 2, 29)]


def test_eta_prefix(spark):
    texts = ["2024-11-08T00:00:00", "2024-13-01", "soon", None, "2024-1-5"]
    got = _one(spark, iso_date_prefix(F.col("t")), [(t,) for t in texts], "t string")
    assert got == [dt.date(2024, 11, 8), None, None, None, None]
