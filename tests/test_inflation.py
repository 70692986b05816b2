"""Nowcasts, rate decisions and restated amounts, against plain arithmetic."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelab.plans import inflation
from ratelab.queries import amount_restatement, rate_decisions, real_rate_nowcast
from ratelab.sources.tables import Tables, read_table

TYPED = "series_name string, reference_date date, value_pct decimal(18,8)"
CATALOG = "series_id long, series_name string, entity_id long, kind string, frequency string, deflator_id long"


@pytest.fixture
def catalog(spark):
    rows = [(1, "R", 1, "rate", "daily", 3), (2, "Q", 1, "rate", "daily", None), (3, "I", 1, "inflation", "monthly", None)]
    return spark.createDataFrame(rows, CATALOG)


def month(k):
    return dt.date(2018 + k // 12, k % 12 + 1, 1)


def typed(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(v)) for s, d, v in rows], TYPED)


def test_nowcast_beats_the_latest_value(spark, data_root):
    found = real_rate_nowcast(spark, f"{data_root}/sf0.1")
    catalog = read_table(spark, f"{data_root}/sf0.1", "series_catalog")
    names = catalog.select("series_name", "deflator_id").join(catalog.selectExpr("series_id AS deflator_id", "series_name AS deflator"), "deflator_id")
    rows = found.join(names, "series_name").select("deflator", "reference_month", "published_pct", "expected_pct").distinct().toPandas()
    assert not rows.duplicated(["deflator", "reference_month"]).any() and rows.expected_pct.notna().all()
    known = rows.dropna().sort_values(["deflator", "reference_month"])
    published = known.published_pct.astype(float)
    error, plain = (published - known.expected_pct).abs(), (published - published.groupby(known.deflator).shift()).abs()
    assert len(known) >= 200 and error[plain.notna()].mean() < 0.95 * plain.mean()


def test_nowcast_uses_earlier_months_only(spark, catalog):
    chance = np.random.default_rng(1)
    prices = [("I", month(k), f"{v:.4f}") for k, v in enumerate(chance.normal(0.5, 0.3, 40))]
    rates = [("R", month(k), "0.9") for k in range(44)]
    rows = {r.reference_month: r for r in inflation.real_rate_nowcast(typed(spark, rates + prices), catalog).collect()}
    assert min(rows) == month(24) and max(rows) == month(43)
    cut = inflation.real_rate_nowcast(typed(spark, rates + prices[:30]), catalog).where(F.col("reference_month") == month(30)).first()
    assert cut.published_pct is None and cut.expected_pct == rows[month(30)].expected_pct
    assert cut.expected_real_pct == pytest.approx((1.009 / (1 + cut.expected_pct / 100) - 1) * 100)
    mean = np.mean([float(v) for _, _, v in prices])
    assert abs(rows[month(43)].expected_pct - mean) <= abs(rows[month(40)].expected_pct - mean)
    flat = typed(spark, rates + [("I", month(k), "0.5") for k in range(30)])
    assert {r.expected_pct for r in inflation.real_rate_nowcast(flat, catalog).collect()} == {0.5}
    with pytest.raises(Exception, match="two inflation values"):
        inflation.real_rate_nowcast(typed(spark, rates + prices + [("I", dt.date(2020, 6, 9), "1")]), catalog).collect()


def test_decisions_with_inflation_around_them(spark, catalog):
    prices = [("I", month(k), f"0.{k + 10}") for k in range(40) if k != 30] + [("I", dt.date(2018, 3, 9), "1")]
    changes = [(0, "5"), (14, "5"), (15, "6"), (16, "6.5"), (20, "6.5"), (27, "5")]
    rows = [("R", month(k), v) for k, v in changes] + [("Q", month(k), v) for k, v in changes[:3]] + [("Q", month(2), "5")]
    found = {(r.series_name, r.changed_on): r for r in inflation.rate_decisions(typed(spark, rows + prices), catalog).collect()}
    assert set(found) == {("R", month(15)), ("R", month(16)), ("R", month(27)), ("Q", month(15))}

    def compounded(first):
        return (math.prod(1 + (k + 10) / 10000 for k in range(first, first + 12)) - 1) * 100

    first = found["R", month(15)]
    assert (first.old_pct, first.new_pct) == (5, 6) and first.inflation_before_pct == pytest.approx(compounded(3))
    assert first.inflation_after_pct == pytest.approx(compounded(16))
    assert found["R", month(16)].inflation_before_pct == pytest.approx(compounded(4))
    assert found["R", month(27)].inflation_after_pct is None  # a month is missing
    assert found["Q", month(15)].inflation_before_pct is None  # no deflator


def test_a_month_with_two_rows_gives_no_inflation(spark, catalog):
    prices = [("I", month(k), "0.1") for k in range(40)] + [("I", dt.date(2018, 3, 9), "1")]
    rows = [("R", month(13), "5"), ("R", month(14), "6"), ("R", month(15), "7")]
    found = {r.changed_on: r.inflation_before_pct for r in inflation.rate_decisions(typed(spark, rows + prices), catalog).collect()}
    assert found[month(14)] is None and found[month(15)] is not None


def test_decisions_of_the_given_tables(spark, sf_dir):
    t = Tables(spark, sf_dir)
    rows = t.proposed_observations.join(t.series_catalog.where("kind = 'rate'"), "series_name", "left_semi")
    rows = rows.toPandas().sort_values(["series_name", "reference_date"])
    before = rows.groupby("series_name").value_pct.shift()
    assert rate_decisions(spark, sf_dir).count() == (before.notna() & (before != rows.value_pct)).sum()


def test_restated_amounts(spark):
    rates = [("R", dt.date(2018, 1, 10), "1"), ("R", dt.date(2018, 1, 12), "2"), ("R", dt.date(2018, 3, 1), "-50"), ("R", dt.date(2018, 4, 5), "9")]
    prices = [("I", month(k), f"{k + 1}") for k in (0, 2, 3, 4)]
    until = dt.date(2018, 4, 1)
    growth = inflation.growth_until(typed(spark, rates + prices), "R", "I", until)
    days = [dt.date(2018, 1, 9), dt.date(2018, 1, 10), dt.date(2018, 1, 11), dt.date(2018, 3, 1), dt.date(2018, 3, 31), until, None]
    debts = spark.createDataFrame([(k, d, 100.0) for k, d in enumerate(days)] + [(9, days[3], None), (10, days[3], 0.0)], "k long, due_on date, amount double")
    rows = {r.k: tuple(r)[3:] for r in inflation.restate_amounts(debts, growth, ["k"]).collect()}
    nothing = (None, None, None)
    assert rows[0] == rows[1] == rows[2] == rows[5] == rows[6] == rows[9] == nothing  # February has no inflation
    assert rows[3] == pytest.approx((50, 103, (50 / 103 - 1) * 100)) and rows[4] == pytest.approx((100, 103, (100 / 103 - 1) * 100))
    assert rows[10] == (0, 0, None)

    whole = inflation.growth_until(typed(spark, rates + prices + [("I", month(1), "2")]), "R", "I", dt.date(2018, 4, 6))
    rows = {r.k: tuple(r)[3:5] for r in inflation.restate_amounts(debts, whole, ["k"]).collect()}
    assert rows[1] == pytest.approx((100 * 1.01 * 1.02 * 0.5 * 1.09, 100 * 1.01 * 1.02 * 1.03))
    assert rows[2] == pytest.approx((100 * 1.02 * 0.5 * 1.09, 100 * 1.01 * 1.02 * 1.03)) and rows[5] == pytest.approx((109, 100))


def test_every_order_is_restated(spark, sf_dir):
    found = amount_restatement(spark, sf_dir)
    assert found.count() == read_table(spark, sf_dir, "orders").count() and found.where("real_gain_pct IS NOT NULL").count() > 100
