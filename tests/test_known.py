"""What was known when, against plain lookups in the load history."""

import datetime as dt

from pyspark.sql import functions as F

from ratelab.plans import known, observations, vintages
from ratelab.sources.tables import Tables

NOON = dt.datetime(2024, 1, 10, 12)
HOUR = dt.timedelta(hours=1)
RAW = "series_name string, data string, valor string, source_file string, ingested_at timestamp, item_no int"


def latest_known(rows, series, at):
    """The latest date that had begun and been loaded, with the value that the last load gave it."""
    seen = [r for r in rows if r.series_name == series and r.ingested_at <= at]
    seen = [r for r in seen if dt.datetime.combine(r.reference_date, dt.time()) <= at]
    best = max(seen, key=lambda r: (r.reference_date, r.ingested_at, r.source_file, r.item_no), default=None)
    return best and (best.reference_date, best.value_pct, best.ingested_at, best.source_file)


def assert_known(raw, moments):
    rows = observations.typed_good_rows(raw).collect()
    found = known.known_at(moments, known.latest_known_steps(raw)).collect()
    assert len(found) == moments.count()
    for r in found:
        expected = r.at and latest_known(rows, r.series_name, r.at)
        assert (r.reference_date, r.value_pct, r.known_since, r.source_file) == (expected or (None,) * 4), r
    return found


def test_moments_see_only_what_was_loaded_by_then(spark):
    loads = [  # made up: a correction, a date ahead of its load, a late old date, a load at midnight, a bad value
        ("A", "09/01/2024", "1", "/a", NOON, 0),
        ("A", "09/01/2024", "2", "/b", NOON + HOUR, 0),
        ("A", "12/01/2024", "3", "/b", NOON + HOUR, 1),
        ("A", "01/01/2024", "4", "/c", NOON + 2 * HOUR, 0),
        ("A", "11/01/2024", "5", "/d", dt.datetime(2024, 1, 11), 0),
        ("A", "13/01/2024", "?", "/e", NOON + 80 * HOUR, 0),
        ("B", "08/01/2024", "6", "/f", NOON, 0),
        ("B", "08/01/2024", "6", "/f", NOON, 0),
    ]
    tick = dt.timedelta(microseconds=1)
    edges = [l[4] for l in loads] + [dt.datetime(2024, 1, d) for d in (11, 12, 13)] + [dt.datetime(2030, 1, 1)]
    times = [None, *(e + step for e in edges for step in (-tick, 0 * tick, tick))]
    moments = spark.createDataFrame([(k, s, t) for k, t in enumerate(times) for s in "ABC"], "day int, series_name string, at timestamp")
    found = assert_known(spark.createDataFrame(loads, RAW), moments)
    assert {int(r.value_pct) for r in found if r.value_pct} == {1, 2, 3, 5, 6}


def test_moments_over_the_whole_load_history(spark, sf_dir):
    raw = Tables(spark, sf_dir).landed_observations
    times = raw.select(F.explode(F.sequence(F.lit(0), F.lit(40))).alias("k")).distinct()
    at = F.timestamp_seconds(F.lit(1_609_459_200) + F.col("k") * 3_333_333)
    names = raw.select("series_name").distinct().orderBy("series_name").limit(3)
    found = assert_known(raw.join(names, "series_name", "left_semi"), names.join(F.broadcast(times)).select("series_name", at.alias("at")))
    assert sum(r.value_pct is not None for r in found) > 20


def test_no_moments_and_no_rows(spark):
    none = spark.createDataFrame([], RAW)
    moment = spark.createDataFrame([("A", NOON)], "series_name string, at timestamp")
    assert known.known_at(moment, known.latest_known_steps(none)).first().value_pct is None
    assert known.known_at(moment.limit(0), known.latest_known_steps(none)).isEmpty()


def test_exposed_rates_are_those_computed_from_the_corrected_value(spark, sf_dir):
    t = Tables(spark, sf_dir)
    found = known.correction_exposure(t.landed_observations, t.series_catalog).collect()
    assert len(found) > 10
    rates = vintages.real_rate_vintages(t.landed_observations, t.series_catalog).collect()
    loads = observations.typed_good_rows(t.landed_observations).collect()
    by_date = {}
    for r in loads:
        by_date.setdefault((r.series_name, r.reference_date), []).append((r.ingested_at, r.source_file, r.item_no, r.value_pct))
    for e in found[:: max(1, len(found) // 200)]:
        reads = by_date[e.corrected_series, e.reference_date]
        assert max(r for r in reads if r[0] <= e.exposed_from)[3] == e.old_pct != e.new_pct
        assert e.reference_date.replace(day=1) == e.reference_month
        stood = [
            r.real_pct
            for r in rates
            if (r.series_name, r.reference_month) == (e.series_name, e.reference_month)
            and r.valid_from <= e.exposed_from
            and (r.valid_to is None or e.exposed_to <= r.valid_to)
        ]
        assert stood and e.published_pct in stood


def test_a_corrected_deflator_exposes_every_rate_it_deflates(spark):
    catalog = spark.createDataFrame(
        [(1, "R", 1, "rate", "daily", 3), (2, "S", 1, "rate", "daily", 3), (3, "I", 1, "inflation", "monthly", None)],
        "series_id long, series_name string, entity_id long, kind string, frequency string, deflator_id long",
    )
    loads = [  # made up: S is first published after the deflator's first value was corrected
        ("R", "02/01/2024", "1", "/r", NOON, 0),
        ("I", "01/01/2024", "0", "/i", NOON - HOUR, 0),
        ("I", "01/01/2024", "1", "/j", NOON + HOUR, 0),
        ("S", "02/01/2024", "1", "/s", NOON + 2 * HOUR, 0),
        ("I", "01/01/2024", "1", "/k", NOON + 3 * HOUR, 0),
        ("I", "01/01/2024", "0", "/l", NOON + 4 * HOUR, 0),
    ]
    found = known.correction_exposure(spark.createDataFrame(loads, RAW), catalog).collect()
    spans = {(r.series_name, int(r.old_pct), int(r.new_pct), r.exposed_from, r.exposed_to, int(r.published_pct)) for r in found}
    assert spans == {
        ("R", 0, 1, NOON, NOON + HOUR, 1),
        ("R", 1, 0, NOON + HOUR, NOON + 4 * HOUR, 0),
        ("S", 1, 0, NOON + 2 * HOUR, NOON + 4 * HOUR, 0),
    }
    assert len(found) == 3 and {int(r.latest_pct) for r in found} == {1}
