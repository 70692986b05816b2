"""Whole runs from landing files to gold, on clean files made up here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ratelab.errors import DataQualityError
from ratelab.operators import merges
from ratelab.plans import commit, layers, observations, rates, rollback
from ratelab.queries import check_row_count, layer_paths, real_rate_monthly, seed_layer
from ratelab.sources.landing import scan_landing_directory
from ratelab.sources.layers import BRONZE, BUCKETS_SETTING, GOLD, SILVER, as_stored, conform, read_layer

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MONTHS = [f"{m:02d}/2020" for m in range(1, 13)] + ["01/2021"]
CATALOG = "series_id long, series_name string, entity_id long, kind string, frequency string, deflator_id long"


def payload(days, value):
    return json.dumps([{"data": f"{d}/{m}", "valor": value} for m in MONTHS for d in days]).encode()


def landing(spark, files):
    rows = [(path, NOW + dt.timedelta(hours=k), len(c), bytearray(c)) for k, (path, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([(1, "R", 1, "rate", "daily", 2), (2, "I", 1, "inflation", "monthly", None)], CATALOG)


CLEAN = [("/initial/R.json", payload(["01", "15"], "0,02")), ("/initial/I.json", payload(["01"], "0.21"))]


def keyed(spark, path, layer, columns):
    return sorted(tuple(r) for r in read_layer(spark, path, layer).select(*layer.keys, *columns).collect())


def test_two_runs_give_the_same_tables_and_a_backfill_stops_at_silver(spark, catalog, capsys):
    paths = layer_paths(spark, "runs")
    report, stopped = layers.run_layers(spark, landing(spark, CLEAN), catalog, paths, NOW, expected_months=13)
    assert stopped is None
    assert [tuple(r) for r in report.collect()] == [("bronze", 39, 0), ("silver", 39, 0), ("gold", 13, 0)]
    first = [keyed(spark, paths.silver, SILVER, ["value_pct"]), keyed(spark, paths.gold, GOLD, ["real_pct", "real_12m_pct"])]
    assert [str(v) for v in first[1][0][2:]] == ["-0.18960184", "-0.18960180"]

    later = NOW + dt.timedelta(days=1)
    again, stopped = layers.run_layers(spark, landing(spark, CLEAN), catalog, paths, later, expected_months=13)
    assert stopped is None and again.collect() == report.collect()
    assert first == [keyed(spark, paths.silver, SILVER, ["value_pct"]), keyed(spark, paths.gold, GOLD, ["real_pct", "real_12m_pct"])]

    backfill = [("/backfill/R.json", payload(["01"], "0.03"))]
    report, stopped = layers.run_layers(spark, landing(spark, backfill), catalog, paths, later)
    assert stopped.failures == {"unique_key": 13} and [r.table_name for r in report.collect()] == ["bronze"]
    layers.enforce_layer_report(report, stopped)
    assert "unique_key=13" in capsys.readouterr().out


def test_a_missing_month_fails_the_gold_gate(spark, catalog):
    paths = layer_paths(spark, "runs")
    report, stopped = layers.run_layers(spark, landing(spark, CLEAN), catalog, paths, NOW, expected_months=12)
    assert stopped.failures == {"R": 13} and [r.table_name for r in report.collect()] == ["bronze", "silver"]


def test_a_commit_publishes_the_file_written_last(spark, catalog):
    root = layer_paths(spark, "commit").root
    files = [*CLEAN, ("/backfill/R.json", payload(["01"], "0.05"))]
    commit.commit_run(spark, landing(spark, files), catalog, root)
    silver = commit.committed_layers(spark, root)["silver"].where("series_name = 'R' AND day(reference_date) = 1")
    assert {str(r.value_pct) for r in silver.collect()} == {"0.05000000"}
    commit.commit_run(spark, landing(spark, files), catalog, root)
    assert [r.duplicate_key_count for r in commit.committed_report(spark, root).collect()] == [0, 0, 0]


def test_merges_prune_to_the_partitions_they_touch(spark):
    rows = spark.createDataFrame([("R", "01/01/2020", "1", "/a.json", NOW)], BRONZE.schema)
    path = layer_paths(spark, "prune").bronze
    assert merges.append_new_rows(spark, path, BRONZE, rows) == 1 and merges.append_new_rows(spark, path, BRONZE, rows) == 0
    stored = read_layer(spark, path, BRONZE, with_partitions=True).where(BRONZE.touched_by(rows))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "(bucket#" in plan.split("PartitionFilters")[1].split("]")[0]
    assert stored.count() == 1


def test_directory_scan_tells_missing_from_empty(spark, tmp_path):
    files = {"good": CLEAN[0][1], "empty": b"", "broken": b"[{", "_hidden": b"[]"}
    for name, content in files.items():
        (tmp_path / f"{name}.json").write_bytes(content)
    wanted = [(k, n, f"/{n}.json") for k, n in enumerate([*files, "absent"])]
    manifest = spark.createDataFrame(wanted, "run_id long, series_name string, expected_path string")
    found = {r.series_name: (r.status, r.detail) for r in scan_landing_directory(spark, f"file://{tmp_path}", manifest).collect()}
    assert found == {
        "good": ("ok", None),
        "empty": ("zero_byte", None),
        "broken": ("unreadable", "invalid_json"),
        "_hidden": ("unreadable", "hidden"),
        "absent": ("missing", None),
    }


def test_the_default_series_has_rates(spark, data_root):
    assert real_rate_monthly(spark, f"{data_root}/sf0.1").count() > 0
    assert real_rate_monthly(spark, f"{data_root}/sf0.001", silver="proposed_observations").count() > 0


def test_gates_count_what_fails(spark):
    rows = conform(spark.createDataFrame([("R", None, "1", "/a", NOW), ("R", "x", "1", "/a", NOW), ("R", "x", "2", "/a", NOW)], BRONZE.schema), BRONZE)
    with pytest.raises(DataQualityError) as error:
        layers.gate(rows, BRONZE, "made-up rows")
    assert error.value.failures == {"no_nulls": 1, "unique_key": 1}
    layers.gate(rows.where(F.col("valor") == "2"), BRONZE, "made-up rows")


def reads_of(spark, files):
    """The rows of ``files`` as a load an hour after the one before read them."""
    rows = [
        (path.split("/")[-1][:-5], i["data"], i["valor"], path, NOW + dt.timedelta(hours=k), n)
        for k, (path, content) in enumerate(files)
        for n, i in enumerate(json.loads(content))
    ]
    return spark.createDataFrame(rows, rollback.BRONZE_READS.schema)


def layers_over(spark, reads, catalog):
    """Bronze, silver and gold stored as the loads of ``reads`` leave them."""
    paths = layer_paths(spark, "rollback")
    seed_layer(spark, reads, paths.bronze, rollback.BRONZE_READS)
    silver = observations.latest_typed_values(observations.typed_good_rows(reads))
    seed_layer(spark, silver.withColumnRenamed("ingested_at", "updated_at"), paths.silver, SILVER)
    gold = rates.real_rate_by_series(read_layer(spark, paths.silver, SILVER), catalog)
    seed_layer(spark, gold.withColumn("updated_at", F.lit(NOW)), paths.gold, GOLD)
    return paths


def stored_values(spark, paths):
    return [
        keyed(spark, paths.bronze, rollback.BRONZE_READS, ["valor", "item_no"]),
        keyed(spark, paths.silver, SILVER, ["value_pct", "source_file"]),
        keyed(spark, paths.gold, GOLD, ["nominal_pct", "real_pct", "real_12m_pct"]),
    ]


def test_a_backfill_is_withdrawn_from_all_layers(spark, catalog):
    # Made up: the backfill corrects one day, repeats another's value, adds a day and a series of its own.
    fill = [("15/03/2020", "0,09"), ("15/04/2020", "0,02"), ("20/04/2020", "1"), ("x", "1")]
    backfill = [
        ("/backfill/R.json", json.dumps([{"data": d, "valor": v} for d, v in fill]).encode()),
        ("/backfill/S.json", payload(["01"], "1")),
    ]
    more = spark.createDataFrame([(3, "S", 1, "rate", "daily", 2)], CATALOG)
    paths = layers_over(spark, reads_of(spark, CLEAN + backfill), catalog.unionByName(more))
    assert read_layer(spark, paths.gold, GOLD).where("series_name = 'S'").count() == 13

    report = rollback.roll_back(spark, "/backfill/", catalog.unionByName(more), paths, NOW)
    found = [tuple(map(str, r)) for r in report.where("series_name = 'R'").orderBy("reference_date").collect()]
    assert found == [
        ("R", "2020-03-15", "0.09000000", "0.02000000", "/initial/R.json"),
        ("R", "2020-04-15", "0.02000000", "0.02000000", "/initial/R.json"),
        ("R", "2020-04-20", "1.00000000", "None", "None"),
    ]
    assert report.count() == 3 + 13
    assert stored_values(spark, paths) == stored_values(spark, layers_over(spark, reads_of(spark, CLEAN), catalog))

    again = layers.LayerPaths(paths.root, paths.run_dir + "-again")
    before = stored_values(spark, paths)
    assert rollback.roll_back(spark, "/backfill/", catalog, again, NOW).count() == 0
    assert stored_values(spark, paths) == before


def test_a_table_keeps_the_number_of_buckets_it_was_created_with(spark):
    path = layer_paths(spark, "buckets").bronze
    rows = spark.createDataFrame([("R", "d", "1", f"/{k}.json", NOW) for k in range(200)], BRONZE.schema)
    spark.conf.set(BUCKETS_SETTING, "40")
    try:
        merges.append_new_rows(spark, path, BRONZE, rows.limit(100))
    finally:
        spark.conf.unset(BUCKETS_SETTING)
    merges.append_new_rows(spark, path, BRONZE, rows)
    assert as_stored(spark, path, BRONZE).buckets == 40
    stored = read_layer(spark, path, BRONZE, with_partitions=True)
    assert stored.count() == 200 and stored.agg(F.max("bucket")).first()[0] > 16


def test_commits_keep_series_without_new_files(spark, catalog):
    root = layer_paths(spark, "commit").root
    first = commit.commit_run(spark, landing(spark, CLEAN), catalog, root)
    assert commit.commit_run(spark, landing(spark, CLEAN), catalog, root) == first
    commit.commit_run(spark, landing(spark, [("/backfill/R.json", payload(["01"], "0.05"))]), catalog, root)
    layer = commit.committed_layers(spark, root)
    assert [layer[name].count() for name in ("bronze", "silver", "gold")] == [39 + 13, 39, 13]
    stamps = layer["silver"].groupBy("series_name").agg(F.min("updated_at").alias("at")).orderBy("at").collect()
    assert [r.series_name for r in stamps] == ["I", "R"] and stamps[0]["at"] < stamps[1]["at"]
    written = spark.read.parquet(f"{root}/silver").groupBy("run_id", "series_name").count().collect()
    assert sorted((r.series_name, r["count"]) for r in written) == [("I", 13), ("R", 26), ("R", 26)]


def test_a_commit_that_fails_leaves_the_last_one_in_force(spark, catalog):
    root = layer_paths(spark, "commit").root
    untypable = [("/initial/R.json", payload(["01"], "none"))]
    with pytest.raises(DataQualityError):
        commit.commit_run(spark, landing(spark, untypable), catalog, root)
    assert commit.committed_layers(spark, root)["silver"].isEmpty()
    first = commit.commit_run(spark, landing(spark, CLEAN), catalog, root)
    silver = sorted(commit.committed_layers(spark, root)["silver"].collect())
    # An inflation of -100 % leaves no real rate, so the gold gate stops this run after silver is written.
    with pytest.raises(DataQualityError):
        commit.commit_run(spark, landing(spark, [("/worse/I.json", payload(["01"], "-100"))]), catalog, root)
    after = commit.committed_layers(spark, root)
    assert after["run_id"] == first and sorted(after["silver"].collect()) == silver and len(silver) == 39
    assert commit.commit_run(spark, landing(spark, [("/new/S.json", payload(["01"], "none"))]), catalog, root) != first
    assert sorted(commit.committed_layers(spark, root)["silver"].collect()) == silver


def test_row_counts_cover_series_without_rates(spark, catalog, tmp_path):
    more = spark.createDataFrame([(3, "S", 1, "rate", "daily", 2), (4, "T", 1, "rate", "daily", None)], CATALOG)
    catalog.unionByName(more).write.parquet(f"{tmp_path}/series_catalog.parquet")
    silver = observations.latest_typed_values(observations.typed_good_rows(reads_of(spark, CLEAN)))
    silver.withColumnRenamed("ingested_at", "updated_at").write.parquet(f"{tmp_path}/typed_observations.parquet")
    with pytest.raises(DataQualityError) as error:
        check_row_count(spark, str(tmp_path), 13)
    assert error.value.failures == {"S": 0}
    with pytest.raises(DataQualityError) as error:
        check_row_count(spark, str(tmp_path), 0)
    assert error.value.failures == {"R": 13}
