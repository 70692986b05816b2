"""Typing of date and value text, with the literal cases the parsers must honour."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratelab.functions.typing import parse_date_text, parse_value_text


def _parse(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_dates(spark):
    got = _parse(spark, parse_date_text, ["01/02/2020", "31/02/2020", "1/2/2020", "2020-02-01", "", None,
                                          "01/02/2020 ", " 01/02/2020", "29/02/2020", "29/02/2021", "32/05/2010",
                                          "01/02/2020\n", "01/01/0000"])
    assert got == [dt.date(2020, 2, 1), None, None, None, None, None, None, None, dt.date(2020, 2, 29),
                   None, None, None, None]


def test_values(spark):
    got = _parse(spark, parse_value_text, ["0,5", " 0.5 ", "1e-2", "0.123456785", "-0.123456785", "1,234",
                                           "1.234,56", "NaN", "Infinity", "", None, "12345678901", "4.5509e-02",
                                           "+0.5", "0.0455130000000000000000001", "１２", "1.5E+3"])
    assert got == [Decimal("0.5"), Decimal("0.5"), Decimal("0.01"), Decimal("0.12345679"), Decimal("-0.12345679"),
                   Decimal("1.234"), None, None, None, None, None, None, Decimal("0.045509"), Decimal("0.5"),
                   Decimal("0.045513"), None, Decimal("1500")]


def test_values_with_any_exponent(spark):
    zeros = ["1e-999999999", "1e-99999999999", "-1e-10000000", "0e999999999", "0.00E+99999999999", "9" * 30 + "e-39"]
    kept = {"1000e-3": "1", "0." + "0" * 40 + "5e41": "5", "5e-9": "0.00000001", "4e-9": "0", "1e9": "1000000000",
            "1" + "0" * 60 + "e-60": "1", " 1e0000000000000001 ": "10"}
    nulls = ["1e999999999", "1e10", "1e99999999999", "e5", "1e", "1e5.5"]
    got = _parse(spark, parse_value_text, [*zeros, *kept, *nulls])
    assert got == [Decimal(0)] * len(zeros) + [Decimal(v) for v in kept.values()] + [None] * len(nulls)


def test_typing_is_codegen_only(spark):
    df = spark.createDataFrame([("01/02/2020", "0,5")], "data string, valor string")
    plan = df.select(parse_date_text("data"), parse_value_text("valor"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert df.select(F.lit(1)).count() == 1
