"""Merges and gates: replays change nothing, untouched keys survive, gates see both outcomes."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratelab.errors import DataQualityError
from ratelab.operators import checks
from ratelab.operators.merges import append_first_rows, append_new_rows, insert_new, upsert, upsert_into
from ratelab.session import shared_dir
from ratelab.sources.layers import BRONZE, SILVER, read_layer

RAW = "series_name string, data string, valor string, source_file string, ingested_at timestamp"
TYPED = "series_name string, reference_date date, value_pct decimal(18,8), source_file string, updated_at timestamp"
T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def fresh(spark, name):
    return os.path.join(shared_dir(spark), "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def test_insert_new_with_null_key_parts(spark):
    target = spark.createDataFrame([("S", "d1", "1", "f", T0), ("S", None, "1", "f", T0)], RAW)
    source = spark.createDataFrame([("S", "d1", "9", "f", T1), ("S", None, "2", "f", T1), ("S", "d2", "3", "f", T1),
                                    ("S", "d2", "3", "f", T1)], RAW)
    got = sorted((r.data or "", r.valor) for r in insert_new(target, source, BRONZE.keys).collect())
    assert got == [("", "2"), ("d2", "3"), ("d2", "3")]


def test_upsert_replaces_matched_and_keeps_untouched(spark):
    target = spark.createDataFrame([("S", dt.date(2020, 1, 1), Decimal("1"), "a", T0),
                                    ("S", dt.date(2020, 1, 2), Decimal("2"), "a", T0)], TYPED)
    source = spark.createDataFrame([("S", dt.date(2020, 1, 2), Decimal("5"), "b", T1),
                                    ("S", dt.date(2020, 1, 3), Decimal("6"), "b", T1)], TYPED)
    once = upsert(target, source, SILVER.keys)
    twice = upsert(once, source, SILVER.keys)
    rows = sorted((r.reference_date.day, r.value_pct, r.source_file) for r in twice.collect())
    assert rows == [(1, Decimal("1"), "a"), (2, Decimal("5"), "b"), (3, Decimal("6"), "b")]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_stored_insert_only_rerun_adds_nothing(spark):
    path = fresh(spark, "bronze")
    batch = spark.createDataFrame([("S", "01/01/2020", "1", "/x/S.json", T0), ("T", "01/01/2020", "2", "/x/T.json", T0)], RAW)
    assert append_new_rows(spark, path, BRONZE, batch, ("series_name", "source_file")) == 2
    changed = batch.withColumn("valor", F.lit("9")).withColumn("ingested_at", F.lit(T1))
    assert append_new_rows(spark, path, BRONZE, changed, ("series_name", "source_file")) == 0
    assert sorted(r.valor for r in read_layer(spark, path, BRONZE).collect()) == ["1", "2"]


def test_batch_with_repeated_keys_stores_the_first_row_of_each_new_key(spark):
    path = fresh(spark, "bronze")
    rows = [("S", "01/01/2020", "2", "/x/S.json", T1, 0), ("S", "01/01/2020", "1", "/x/S.json", T0, 5),
            ("S", "01/01/2020", "3", "/x/S.json", T0, 6), ("T", "01/01/2020", "4", "/x/T.json", T0, 0)]
    batch = spark.createDataFrame(rows, RAW + ", item_no int")
    later = spark.createDataFrame([("S", "01/01/2020", "0", "/x/S.json", T0, 0), ("S", "02/01/2020", "5", "/x/S.json", T1, 1)],
                                  batch.schema)
    for each in (batch, later, batch):
        append_first_rows(spark, path, BRONZE, each, ("ingested_at", "item_no"), ("series_name", "source_file"))
    assert sorted(r.valor for r in read_layer(spark, path, BRONZE).collect()) == ["1", "4", "5"]


def test_stored_upsert_rewrites_only_touched_partitions(spark):
    path = fresh(spark, "silver")
    first = spark.createDataFrame([("S", dt.date(2019, 5, 1), Decimal("1"), "a", T0),
                                   ("S", dt.date(2020, 5, 1), Decimal("2"), "a", T0),
                                   ("U", dt.date(2020, 5, 1), Decimal("3"), "a", T0)], TYPED)
    upsert_into(spark, path, SILVER, first, fresh(spark, "stage"))
    batch = spark.createDataFrame([("S", dt.date(2020, 5, 1), Decimal("7"), "b", T1),
                                   ("S", dt.date(2020, 6, 1), Decimal("8"), "b", T1)], TYPED)
    for _ in range(2):
        upsert_into(spark, path, SILVER, batch, fresh(spark, "stage"))
    got = sorted((r.series_name, str(r.reference_date), r.value_pct) for r in read_layer(spark, path, SILVER).collect())
    assert got == [("S", "2019-05-01", Decimal("1")), ("S", "2020-05-01", Decimal("7")),
                   ("S", "2020-06-01", Decimal("8")), ("U", "2020-05-01", Decimal("3"))]


def test_gate_summary_and_enforce(spark):
    ok = spark.createDataFrame([("S", "d1", "1", "f", T0)], RAW)
    bad = spark.createDataFrame([("S", "d1", "1", "f", T0), ("S", "d1", None, "f", T0), ("S", "d1", "1", "f", T0)], RAW)
    good = checks.materialize_report(checks.gate_summary(ok, "b", BRONZE.required, BRONZE.keys))
    assert checks.enforce_gate_summary(good, "b") is good
    rep = {r.rule: r.failing_count for r in checks.gate_summary(bad, "b", BRONZE.required, BRONZE.keys).collect()}
    assert rep == {"non_empty": 0, "no_nulls": 1, "unique_key": 1}
    empty = spark.createDataFrame([], RAW)
    rep = {r.rule: r.failing_count for r in checks.gate_summary(empty, "b", BRONZE.required, BRONZE.keys).collect()}
    assert rep == {"non_empty": 1, "no_nulls": 0, "unique_key": 0}
    with pytest.raises(DataQualityError) as err:
        checks.enforce_gate_summary(checks.gate_summary(bad, "b", BRONZE.required, BRONZE.keys), "b")
    assert err.value.failures == {"no_nulls": 1, "unique_key": 1}


def test_null_counts_and_unique_key_counting(spark):
    df = spark.createDataFrame([("S", None, "", "f", T0), ("S", None, "NaN", "f", T0), ("S", None, "NaN", "f", T0),
                                (None, "x", "1", None, T0), (None, "x", "1", None, T0)], RAW)
    nulls = {r.column_name: r.null_count for r in checks.null_count_report(df, ["data", "valor"]).collect()}
    assert nulls == {"data": 3, "valor": 0}
    assert checks.null_count_report(df, []).count() == 0
    rep = checks.unique_key_report(df, BRONZE.keys).collect()[0]
    assert (rep.rows, rep.repeated_keys) == (5, 2)
