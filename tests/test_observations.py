"""Raw-row plans checked against brute-force pandas answers on rows built here.

The rows are made up for the test: repeated keys, re-reads with changed values,
bad text and nulls.
"""

import datetime as dt
from decimal import Decimal

import pandas as pd

from ratelab.plans import observations as O
from ratelab.plans import series as S

RAW = "series_name string, data string, valor string, source_file string, ingested_at timestamp, item_no int"
T0 = dt.datetime(2021, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2021, 6, 1, 10, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2022, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def raw_rows(spark):
    rows = [
        ("S", "01/02/2021", "0.5", "/a/S.json", T0, 0),
        ("S", "01/02/2021", "0,50", "/b/S.json", T1, 0),
        ("S", "01/02/2021", "0.7", "/c/S.json", T2, 3),
        ("S", "02/02/2021", "0.1", "/a/S.json", T0, 1),
        ("S", "02/02/2021", "0.1", "/a/S.json", T0, 1),
        ("S", "02/02/2021", "0.2", "/a/S.json", T1, 1),
        ("S", "1/2/2021", "0.1", "/a/S.json", T0, 2),
        ("S", "03/02/2021", "NaN", "/a/S.json", T0, 3),
        ("S", None, None, "/a/S.json", T0, 4),
        ("M", "01/01/2021", "-0.31", "/m/M.json", T2, 0),
    ]
    return spark.createDataFrame(rows, RAW)


def test_split_puts_every_row_in_one_side(spark):
    raw = raw_rows(spark)
    good, bad = O.split_typed(raw)
    assert good.count() + bad.count() == raw.count()
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_date", "bad_date_and_value", "bad_value"]


def test_latest_wins_matches_brute_force(spark):
    raw = raw_rows(spark)
    got = {(r.series_name, r.reference_date): (r.value_pct, r.source_file)
           for r in O.as_of_values(raw, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    good = O.typed_good_rows(raw).toPandas()
    expect = {}
    for key, grp in good.groupby(["series_name", "reference_date"]):
        top = grp.sort_values(["ingested_at", "source_file", "item_no"]).iloc[-1]
        expect[key] = (top.value_pct, top.source_file)
    assert got == expect
    early = O.as_of_values(raw, T0).collect()
    assert {r.reference_date for r in early} == {dt.date(2021, 2, 1), dt.date(2021, 2, 2)}


def test_revisions_and_conflicts(spark):
    raw = raw_rows(spark)
    revs = [(r.reference_date.day, r.revision_no, r.value_pct) for r in O.value_revisions(raw).collect()
            if r.series_name == "S"]
    assert sorted(revs) == [(1, 1, Decimal("0.5")), (1, 2, Decimal("0.7")), (2, 1, Decimal("0.1")), (2, 2, Decimal("0.2"))]
    conflicts = {r.reference_date.day: (r.distinct_values, r.files) for r in O.conflicting_observations(raw).collect()}
    assert conflicts == {1: (2, 3), 2: (2, 1)}


def test_duplicates_corrections_and_repeated_keys(spark):
    raw = raw_rows(spark)
    dups = O.exact_duplicate_rows(raw).collect()
    assert len(dups) == 1 and dups[0].copies == 2
    corr = O.ignored_corrections(raw).collect()
    assert [(r.item_no, r.first_valor, r.last_valor, r.reads) for r in corr] == [(1, "0.1", "0.2", 2)]
    keys = {(r.data, r.source_file): r.n for r in O.repeated_keys(raw).collect()}
    assert keys == {("02/02/2021", "/a/S.json"): 3}


def test_failure_report_and_late_arrivals(spark):
    raw = raw_rows(spark)
    rep = {r.series_name: (r.rows, r.bad_date, r.bad_value, r.bad_any) for r in O.parse_failure_report(raw).collect()}
    assert rep == {"S": (9, 2, 2, 3), "M": (1, 0, 0, 0)}
    late = {r.series_name: (r.typed_rows, r.late_rows, r.max_lag_days) for r in O.late_arrivals(raw, 30).collect()}
    pdf = O.typed_good_rows(raw).toPandas()
    assert late["M"] == (1, 1, (dt.date(2022, 1, 1) - dt.date(2021, 1, 1)).days)
    assert late["S"][0] == 7 and pdf.shape[0] >= 5


def test_daily_gap_report_matches_day_by_day_count(spark):
    dates = [dt.date(2021, 1, 4), dt.date(2021, 1, 5), dt.date(2021, 1, 12), dt.date(2021, 1, 15), dt.date(2021, 2, 1)]
    typed = spark.createDataFrame([("D", d, Decimal("1")) for d in dates],
                                  "series_name string, reference_date date, value_pct decimal(18,8)")
    catalog = spark.createDataFrame([("D", "daily")], "series_name string, frequency string")
    got = [(r.gap_start, r.gap_end, r.weekdays_missing) for r in S.daily_gap_report(typed, catalog, 3).orderBy("gap_start").collect()]
    expect = []
    for a, b in zip(dates, dates[1:]):
        days = [a + dt.timedelta(k) for k in range(1, (b - a).days) if (a + dt.timedelta(k)).weekday() < 5]
        if len(days) > 3:
            expect.append((days[0], days[-1], len(days)))
    assert got == expect


def test_month_gaps_and_multi_date_months(spark):
    typed = spark.createDataFrame(
        [("M", dt.date(2021, 1, 1), Decimal("1")), ("M", dt.date(2021, 4, 1), Decimal("1")),
         ("M", dt.date(2021, 4, 15), Decimal("2"))],
        "series_name string, reference_date date, value_pct decimal(18,8)")
    catalog = spark.createDataFrame([("M", "monthly")], "series_name string, frequency string")
    gaps = sorted(r.missing_month for r in S.month_gaps(typed).collect())
    assert gaps == [dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    multi = S.multi_date_months(typed, catalog).collect()
    assert [(r.rows, list(r.dates)) for r in multi] == [(2, [dt.date(2021, 4, 1), dt.date(2021, 4, 15)])]
    assert pd is not None
