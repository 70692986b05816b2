"""Reports over small tables made up here, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ratelab.functions.payload import inspect, inspect_payload
from ratelab.operators import approx, checks
from ratelab.plans import landing, observations, rates, series

D = dt.date
T1, T2 = dt.datetime(2021, 1, 5, 12), dt.datetime(2021, 3, 1, 12)
RAW = "series_name string, data string, valor string, source_file string, ingested_at timestamp, item_no int"
TYPED = "series_name string, reference_date date, value_pct decimal(18,8), source_file string, updated_at timestamp"
CATALOG = "series_id long, series_name string, entity_id long, kind string, frequency string, deflator_id long"


def raw(spark):
    rows = [
        ("A", "01/01/2021", "1", "/a", T1, 0),
        ("A", "04/01/2021", "2", "/a", T1, 1),
        ("A", "01/01/2021", "3", "/a", T2, 0),
        ("A", "04/01/2021", "2", "/a", T2, 1),
        ("B", "bad", "x", "/b", T1, 0),
    ]
    return spark.createDataFrame(rows, RAW)


def typed(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(v), f, u) for s, d, v, f, u in rows], TYPED)


def catalog(spark):
    rows = [(1, "A", 7, "rate", "daily", 2), (2, "I", 7, "inflation", "monthly", None), (3, "X", 7, "rate", "daily", 9), (4, "Y", 7, "rate", "daily", 1), (5, "Z", 7, "rate", "daily", None)]
    return spark.createDataFrame(rows, CATALOG)


def rows_of(table, *columns):
    return sorted((tuple(r[c] for c in columns) for r in table.collect()), key=str)


def test_a_lone_surrogate_leaves_the_job_running(spark):
    content = rb'[{"data": "01/01/2021", "valor": "\ud800", "k\udc00": 0.10}]'
    found = inspect_payload(content)
    assert found["items"][0]["valor"] == "�" and found["extra_keys"] == ["k�"]
    files = spark.createDataFrame([("/A.json", bytearray(content))], "path string, content binary")
    assert files.select(inspect("content").alias("p")).first().p["items"][0]["valor"] == "�"
    plan = landing.json_ingest(files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_raw_row_reports(spark):
    table = raw(spark)
    fresh = observations.series_freshness(table, catalog(spark))
    assert rows_of(fresh.where("series_name IN ('A', 'I')"), "series_name", "last_reference_date", "last_ingested_at") == [("A", D(2021, 1, 4), T2), ("I", None, None)]
    files = observations.file_lineage_summary(table)
    assert rows_of(files, "source_file", "reads", "rows", "min_date") == [("/a", 2, 4, D(2021, 1, 1)), ("/b", 1, 1, None)]
    listed = spark.createDataFrame([("/b",)], "path string")
    assert rows_of(observations.landing_retention_audit(table, listed), "source_file", "rows") == [("/a", 4)]
    changed = observations.ignored_corrections(table)
    assert rows_of(changed, "source_file", "item_no", "first_valor", "last_valor", "reads") == [("/a", 0, "1", "3", 2)]
    conflicts = observations.conflicting_observations(table)
    assert rows_of(conflicts, "reference_date", "distinct_values", "files", "min_value") == [(D(2021, 1, 1), 2, 1, Decimal(1))]


def test_series_reports(spark):
    table = typed(spark, [("A", D(2021, 1, 1), "1", "/a", T1), ("A", D(2021, 1, 1), "5", "/b", T2), ("A", D(2021, 1, 9), "3", "/a", T1), ("B", D(2020, 1, 1), "2", "/a", T1)])
    stats = series.monthly_rate_stats(table)
    assert rows_of(stats, "series_name", "days", "min_pct", "max_pct", "mean_pct", "first_pct", "last_pct") == [
        ("A", 3, 1, 5, 3, 5, 3),
        ("B", 1, 2, 2, 2, 2, 2),
    ]
    assert rows_of(series.latest_value_per_series(table), "series_name", "value_pct") == [("A", 3), ("B", 2)]
    assert rows_of(series.deflator_integrity(catalog(spark)), "series_name", "status") == [("A", "ok"), ("X", "unknown"), ("Y", "wrong_kind"), ("Z", "no_deflator")]


def test_an_extreme_rate_is_null_in_its_own_series_only(spark):
    months = [D(2021, m, 1) for m in (1, 2, 3)]
    rows = [(s, m, v, "/f", T1) for m in months for s, v in (("A", "0.02"), ("X", "900000000"), ("I", "0.21"))]
    names = catalog(spark).where("series_name IN ('A', 'I')").unionByName(spark.createDataFrame([(3, "X", 7, "rate", "daily", 2)], CATALOG))
    found = rates.real_rate_by_series(typed(spark, rows), names)
    assert {str(r.real_pct) for r in found.where("series_name = 'A'").collect()} == {"-0.18960184"}
    assert found.where("series_name = 'X' AND real_12m_pct IS NULL").count() >= 1
    entities = spark.createDataFrame([(7, "AAA")], "entity_id long, entity_code string")
    summary = rates.entity_real_rate_summary(found.where("series_name = 'A'"), names, entities).first()
    assert (summary.entity_code, summary.year, summary.series_count, summary.months) == ("AAA", 2021, 1, 3)


def test_rates_are_traced_to_their_files(spark):
    rows = [("A", D(2021, 1, 4), "0.01", "/b", T1), ("A", D(2021, 1, 5), "0.03", "/a", T1), ("I", D(2021, 1, 2), "0.21", "/i", T1), ("I", D(2021, 2, 1), "1", "/i", T1)]
    found = rates.rate_lineage(typed(spark, rows), catalog(spark)).collect()
    assert len(found) == 1 and found[0].nominal_files == ["/a", "/b"] and str(found[0].real_pct) == "-0.18960184"
    assert (found[0].series_id, found[0].inflation_series, found[0].inflation_date, found[0].inflation_file) == (1, "I", D(2021, 1, 2), "/i")


def test_snapshots_compare_by_value(spark):
    old = typed(spark, [("A", D(2021, 1, d), v, "/o", T1) for d, v in ((1, "1"), (2, "2"), (3, "3"))])
    new = typed(spark, [("A", D(2021, 1, d), v, "/n", T2) for d, v in ((2, "2"), (3, "4"), (4, "5"))])
    assert [r[1] for r in rows_of(observations.snapshot_diff(old, new), "reference_date", "status")] == ["removed", "unchanged", "changed", "added"]
    assert {r.status for r in observations.snapshot_diff(old, old).collect()} == {"unchanged"}


def test_sketches_stay_within_their_error(spark):
    table = spark.range(20_000).selectExpr("IF(id % 100 = 0, 'rare', 'common') s", "CAST(id AS DOUBLE) v", "date_add(DATE'1990-01-01', CAST(id % 9000 AS INT)) d")
    half = {r.s: r.p50 for r in approx.value_quantiles(table, "s", "v").collect()}
    assert abs(half["common"] - 10_000) < 20
    dates = {r.s: r["distinct"] for r in approx.distinct_estimate(table, "s", "d").collect()}
    assert abs(dates["common"] - table.where("s = 'common'").select("d").distinct().count()) < 200
    assert [tuple(r) for r in approx.heavy_groups(table, "s", 0.02).collect()] == [("common", 19_800)]


def test_every_delivered_row_is_accounted_for(spark):
    manifest = spark.createDataFrame([("/a",), ("/c",)], "expected_path string")
    listed = spark.createDataFrame([("/b",), ("/d",)], "path string")
    copies = raw(spark).unionByName(raw(spark).where("source_file = '/a' AND item_no = 1"))
    found = observations.delivery_reconciliation(manifest, listed, copies)
    assert rows_of(found, "path", "expected", "present", "rows_read", "rows_untypable", "rows_superseded", "rows_live") == [
        ("/a", True, False, 6, 0, 4, 2),
        ("/b", False, True, 1, 1, 0, 0),
        ("/c", True, False, 0, 0, 0, 0),
        ("/d", False, True, 0, 0, 0, 0),
    ]


def test_a_correction_revises_its_month_and_later_windows(spark):
    months = [D(2021, m, 1) for m in (1, 2, 3)]
    old = [(s, m, v, "/f", T1) for m in months for s, v in (("A", "0.02"), ("I", "0.21"))]
    new = [(s, m, "0.05" if (s, m) == ("A", months[1]) else v, f, u) for s, m, v, f, u in old]
    found = rates.revised_rates(typed(spark, old), typed(spark, new), catalog(spark)).orderBy("reference_month").collect()
    assert [r.reference_month for r in found] == months[1:]
    assert found[0].old_real_pct != found[0].new_real_pct and found[1].old_real_pct == found[1].new_real_pct
    assert rates.revised_rates(typed(spark, old), typed(spark, old), catalog(spark)).count() == 0
    gone = rates.revised_rates(typed(spark, old), typed(spark, old[2:]), catalog(spark)).orderBy("reference_month").first()
    assert gone.reference_month == months[0] and gone.new_real_pct is None
    with pytest.raises(Exception, match="two rates in one month"):
        twice = [*old, ("I", D(2021, 1, 9), "0.3", "/f", T1)]
        rates.revised_rates(typed(spark, twice), typed(spark, old), catalog(spark)).collect()


def _deepest_nodes(df):
    """Names of a plan's aggregates and exchanges, from the input upwards."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    return [n for line in reversed(lines) for n in ("SortAggregate", "HashAggregate", "Exchange", "Repartition") if n in line]


def test_reports_of_files_sort_only_counted_rows(spark):
    # Made-up raw rows: one file read twice, and one that names two series.
    at = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
    rows = [("A", "01/02/2020", "1", "/a.json", at[0], 0), ("A", "03/02/2020", "1", "/a.json", at[1], 0),
            ("A", "x", "1", "/b.json", at[0], 0), ("B", None, "1", "/b.json", at[0], 1)]
    raw = spark.createDataFrame(rows, RAW)
    landing = spark.createDataFrame([("/a.json",)], "path string")
    files, gone = observations.file_lineage_summary(raw), observations.landing_retention_audit(raw, landing)
    found = {r.source_file: (r.series_name, r.reads, r.rows, r.min_date, r.max_date) for r in files.collect()}
    assert found == {"/a.json": ("A", 2, 2, dt.date(2020, 2, 1), dt.date(2020, 2, 3)), "/b.json": ("B", 1, 2, None, None)}
    assert [(r.source_file, r.series_name, r.rows) for r in gone.collect()] == [("/b.json", "B", 2)]
    for report in (files, gone):
        assert next(n for n in _deepest_nodes(report) if n.endswith("Aggregate")) == "HashAggregate"


def test_keys_are_dealt_to_tasks_before_they_are_counted(spark):
    raw = spark.createDataFrame([("A", None), ("A", None), ("B", "x")], "series_name string, data string")
    keys = ["series_name", "data"]
    assert [tuple(r) for r in observations.repeated_keys(raw, keys).collect()] == [("A", None, 2)]
    for counts in (observations.repeated_keys(raw, keys), checks.gate_summary(raw, "raw", keys, keys)):
        assert _deepest_nodes(counts)[0] in ("Exchange", "Repartition")
