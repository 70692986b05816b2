"""Landing plans on a small landing zone built here.

All payloads are made up for the test, including the deliberately broken ones.
"""

import datetime as dt

from pyspark.sql import functions as F

from ratelab.plans import landing as L
from ratelab.plans.layers import file_rejections

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FILES = [
    ("/l/run=1/A.json", b'[{"data":"01/02/2020","valor":"0.10"},{"data":"02/02/2020","valor":0.10}]'),
    ("/l/run=1/B.json", b""),
    ("/l/run=1/C.json", b"\xef\xbb\xbf[]"),
    ("/l/run=1/D.json", b"[]"),
    ("/l/run=1/E.json", b'[{"data":"01/02/2020","valor":null}]'),
    ("/l/run=1/F.json", b'[{"data":"01/02/2020","valor":"1"},{"data":"01/02/2020","valor":"2"}]'),
    ("/l/run=1/G.json", b'[{"data":"01/02/2020","valor":"1","fonte":"x"}]'),
    ("/l/run=1/_SUCCESS", b""),
]
MANIFEST = [(1, "A", "/l/run=1/A.json"), (2, "B", "/l/run=1/B.json"), (3, "C", "/l/run=1/C.json"),
            (4, "D", "/l/run=1/D.json"), (5, "H", "/l/run=1/H.json"), (6, "G", "/l/run=1/G.json")]


def landing(spark):
    return spark.createDataFrame([(p, T, len(c), bytearray(c)) for p, c in FILES],
                                 "path string, modified_at timestamp, length bigint, content binary")


def manifest(spark):
    return spark.createDataFrame([(r, s, p, T) for r, s, p in MANIFEST],
                                 "run_id bigint, series_name string, expected_path string, scheduled_at timestamp")


def test_landing_audit_verdicts(spark):
    got = {r.run_id: r.verdict for r in L.landing_audit(manifest(spark), landing(spark)).collect()}
    assert got == {1: "ok", 2: "empty_file", 3: "invalid_json", 4: "not_a_non_empty_list", 5: "missing", 6: "ok"}


def test_json_ingest_keeps_text_and_positions(spark):
    rows = L.json_ingest(landing(spark)).where(F.col("series_name") == "A").orderBy("item_no").collect()
    assert [(r.data, r.valor, r.item_no) for r in rows] == [("01/02/2020", "0.10", 0), ("02/02/2020", "0.10", 1)]
    assert L.json_ingest(landing(spark)).where(F.col("series_name").isin("B", "C", "D")).count() == 0


def test_bronze_file_rejections(spark):
    got = {r.path.split("/")[-1]: r.reason for r in file_rejections(landing(spark)).collect()}
    assert got == {"A.json": None, "B.json": "blank", "C.json": "invalid_json", "D.json": "empty_list",
                   "E.json": "null_field", "F.json": "repeated_date", "G.json": None}


def test_drift_and_unexpected_objects(spark):
    drift = {r.path.split("/")[-1]: (list(r.extra_keys), r.non_string_items) for r in L.schema_drift_report(landing(spark)).collect()}
    assert drift == {"A.json": ([], 1), "G.json": (["fonte"], 0)}
    unexpected = sorted((r.path.split("/")[-1], r.is_data_file) for r in L.unexpected_landing_objects(landing(spark), manifest(spark)).collect())
    assert unexpected == [("E.json", True), ("F.json", True), ("_SUCCESS", False)]


def test_multi_series_lineage_uses_manifest_series(spark):
    rows = L.multi_series_lineage(manifest(spark), landing(spark), T, run_ids=[1, 6]).collect()
    assert sorted({r.series_name for r in rows}) == ["A", "G"]
    assert {r.ingested_at for r in rows} == {T.replace(tzinfo=None)} or len({r.ingested_at for r in rows}) == 1
