"""Gates and reports over whole folders of tables with known faults, and the late-row monitor."""

import datetime as dt
from decimal import Decimal

import pytest

from ratelab import queries
from ratelab.errors import DataQualityError
from ratelab.operators.merges import upsert_into
from ratelab.plans.landing import catalog_coverage
from ratelab.queries import layer_paths, seed_layer
from ratelab.sources.layers import GOLD, read_layer

NOW = dt.datetime(2024, 3, 1, 12, 30, tzinfo=dt.timezone.utc)
RAW = "series_name string, data string, valor string, source_file string, ingested_at timestamp, item_no int"
TYPED = "series_name string, reference_date date, value_pct decimal(18,8), source_file string, updated_at timestamp"


def folder(spark, path, raw_keys, typed_days, names):
    tables = {
        "landed_observations": spark.createDataFrame([(s, d, "1", f, NOW, k) for k, (s, d, f) in enumerate(raw_keys)], RAW),
        "typed_observations": spark.createDataFrame([(s, dt.date(2024, 1, d), Decimal(1), "/f", NOW) for s, d in typed_days], TYPED),
        "series_catalog": spark.createDataFrame([(n,) for n in names], "series_name string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_repeated_keys_are_reported_and_fail_the_idempotency_report(spark, tmp_path, capsys):
    raw = [("a", "d1", "/f"), ("a", "d1", "/f"), ("a", "d1", "/f"), ("a", "d1", "/g"), ("b", None, "/f"), ("b", None, "/f")]
    tables = folder(spark, tmp_path / "t", raw, [("a", 1), ("a", 2), ("a", 2)], ["a"])
    found = {r.table_name: r.duplicate_key_count for r in queries.duplicate_key_audit(spark, tables).collect()}
    assert found == {"bronze": 2, "silver": 1}
    with pytest.raises(DataQualityError, match="bronze"):
        queries.idempotency_report(spark, tables)
    printed = capsys.readouterr().out
    assert "bronze: rows=6 duplicate_keys=2" in printed and "silver: rows=3 duplicate_keys=1" in printed
    clean = folder(spark, tmp_path / "u", raw[2:5], [("a", 1)], ["a"])
    assert [tuple(r) for r in queries.idempotency_report(spark, clean).collect()] == [("bronze", 3, 0), ("silver", 1, 0)]


def test_a_series_without_rows_fails_by_name(spark, tmp_path):
    tables = folder(spark, tmp_path / "t", [("a", "d", "/f"), ("a", "e", "/f"), ("B", "d", "/f")], [("a", 1)], ["a", "b"])
    with pytest.raises(DataQualityError) as caught:
        queries.check_non_empty(spark, tables)
    assert caught.value.failures == {"b": 0}
    tables = folder(spark, tmp_path / "u", [("a", "d", "/f"), ("a", "e", "/f")], [("a", 1)], ["a"])
    assert [tuple(r) for r in queries.check_non_empty(spark, tables).collect()] == [("a", 2, True)]


def test_coverage_counts_each_name_everywhere(spark):
    one = spark.createDataFrame([("a",), ("b",)], "series_name string")
    manifest = spark.createDataFrame([("a",), ("a",), ("c",)], "series_name string")
    landing = spark.createDataFrame([("/x/a.json",), ("/y/a.json",), ("/d.json",), ("/a.tmp",)], "path string")
    raw = spark.createDataFrame([("a",)] * 3 + [("e",)], "series_name string")
    rows = {r[0]: tuple(r)[1:] for r in catalog_coverage(one, manifest, landing, raw).collect()}
    assert rows == {"a": (True, 2, 2, 3), "b": (True, 0, 0, 0), "c": (False, 1, 0, 0), "d": (False, 0, 1, 0), "e": (False, 0, 0, 1)}


def test_metrics_are_replaced_by_series_and_month(spark):
    def metrics(rows, stamp):
        return spark.createDataFrame([(s, dt.date(2024, m, 1), *[Decimal(v)] * 4, stamp) for s, m, v in rows], GOLD.schema)

    paths, later = layer_paths(spark, "metrics"), NOW + dt.timedelta(days=1)
    seed_layer(spark, metrics([("a", 1, 1), ("a", 2, 1), ("b", 1, 1)], NOW), paths.gold, GOLD)
    upsert_into(spark, paths.gold, GOLD, metrics([("a", 2, 5), ("a", 3, 5)], later), paths.staging("rebuilt"))
    rows = {(r.series_name, r.reference_month.month): (int(r.real_12m_pct), r.updated_at.day) for r in read_layer(spark, paths.gold, GOLD).collect()}
    assert rows == {("a", 1): (1, 1), ("a", 2): (5, 2), ("a", 3): (5, 2), ("b", 1): (1, 1)}
