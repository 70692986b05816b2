"""Vintages of real rates: at any instant they are the rates of the values known by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelab.plans import observations, rates, vintages
from ratelab.sources.tables import Tables

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RAW = "series_name string, data string, valor string, source_file string, ingested_at timestamp, item_no int"
CATALOG = "series_id long, series_name string, entity_id long, kind string, frequency string, deflator_id long"


def at_instant(found, instant):
    valid = (F.col("valid_from") <= F.lit(instant)) & F.coalesce(F.col("valid_to") > F.lit(instant), F.lit(True))
    return sorted(tuple(r) for r in found.where(valid).drop("valid_from", "valid_to").collect())


def gold_at(raw, catalog, instant):
    known = observations.as_of_values(raw, instant)
    return sorted(tuple(r) for r in rates.real_rate_by_series(known, catalog).collect())


def test_vintages_are_gold_at_every_instant(spark, sf_dir):
    t = Tables(spark, sf_dir)
    found = vintages.real_rate_vintages(t.landed_observations, t.series_catalog).cache()
    instants = sorted(r[0] for r in found.select("valid_from").distinct().collect())
    assert len(instants) > 10
    for instant in instants[:: len(instants) // 4] + [instants[-1], instants[5] - dt.timedelta(microseconds=1)]:
        assert at_instant(found, instant) == gold_at(t.landed_observations, t.series_catalog, instant)


def rows_of(spark, loads):
    rows = [
        (series, f"01/{month:02d}/2020", value, f"/{hour}.json", NOW + dt.timedelta(hours=hour), k)
        for hour, items in loads
        for k, (series, month, value) in enumerate(items)
    ]
    return spark.createDataFrame(rows, RAW)


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([(1, "R", 1, "rate", "daily", 2), (2, "I", 1, "inflation", "monthly", None)], CATALOG)


def test_a_correction_revises_later_months_and_a_return_is_a_row_of_its_own(spark, catalog):
    months = range(1, 13)
    first = [(s, m, v) for m in months for s, v in (("R", "1"), ("I", "0.2"))]
    loads = [(0, first), (1, [("R", 3, "2")]), (2, first), (3, [("R", 3, "1")]), (4, [("I", 5, "x")])]
    found = vintages.real_rate_vintages(rows_of(spark, loads), catalog).collect()
    spans = {}
    for r in sorted(found, key=lambda r: r.valid_from):
        spans.setdefault(r.reference_month.month, []).append((r.nominal_pct, r.real_12m_pct, r.valid_from, r.valid_to))
    assert [len(spans[m]) for m in months] == [1, 1] + [3] * 10  # 1 %, then 2 %, then 1 % again
    assert spans[12][0][1] == spans[12][2][1] != spans[12][1][1] and spans[12][0][0] == spans[12][1][0]
    assert all(a[3] == b[2] for rows in spans.values() for a, b in zip(rows, rows[1:])) and spans[12][2][3] is None


def test_two_deflator_dates_in_a_month_fail(spark, catalog):
    rows = rows_of(spark, [(0, [("R", 1, "1"), ("I", 1, "1")])])
    second = rows.where("series_name = 'I'").withColumn("data", F.lit("02/01/2020"))
    with pytest.raises(Exception, match="two rates in one month for R"):
        vintages.real_rate_vintages(rows.unionByName(second), catalog).collect()
