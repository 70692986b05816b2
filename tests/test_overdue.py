"""Alerts for overdue deliveries, over small streams of files made up here."""

import datetime as dt
import time

from ratelab.streaming import overdue

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MANIFEST = "run_id long, series_name string, expected_path string, scheduled_at timestamp"
LANDING = "path string, modified_at timestamp, length long"


class Feed:
    """Two growing folders and a job that is started anew for each look at them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.add(), self.notes()

    def add(self, runs=(), files=()):
        runs = [(k, "s", path, START + dt.timedelta(minutes=m)) for k, path, m in runs]
        files = [(path, START + dt.timedelta(minutes=m), 0) for path, m in files]
        self.spark.createDataFrame(runs, MANIFEST).write.mode("append").parquet(f"{self.folder}/manifest")
        self.spark.createDataFrame(files, LANDING).write.mode("append").parquet(f"{self.folder}/landing")

    def notes(self, **options):
        self.start(**options)
        return self.written()

    def start(self, **options):
        streams = [self.spark.readStream.schema(s).parquet(f"{self.folder}/{n}") for n, s in (("manifest", MANIFEST), ("landing", LANDING))]
        return overdue.overdue_deliveries_stream(*streams, f"{self.folder}/notes", f"{self.folder}/progress", **options)

    def written(self):
        rows = self.spark.read.schema(overdue.NOTES).parquet(f"{self.folder}/notes").collect()
        return sorted((r.run_id, r.note) for r in rows)

    def overdue(self):
        minutes = [(r.run_id, r.arrived_at and r.arrived_at.replace(tzinfo=dt.timezone.utc)) for r in overdue.overdue_deliveries(self.spark, f"{self.folder}/notes").collect()]
        return {k: at and (at - START) // dt.timedelta(minutes=1) for k, at in minutes}


def test_alerts_come_before_the_file_and_survive_restarts(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add(runs=[(1, "/a", 0), (2, "/b", 0), (3, "/c", 0), (4, "/a", 60)], files=[("/b", 30), ("/x", 5)])
    alerts = [(1, "overdue"), (3, "overdue"), (4, "overdue")]
    assert feed.notes() == alerts and feed.notes() == alerts  # a restart repeats none
    feed.add(files=[("/a", 50), ("/c", -90)])  # after one deadline of /a and before the other; /c was in time
    assert feed.notes() == sorted(alerts + [(1, "arrived"), (3, "withdrawn"), (4, "withdrawn")])
    assert feed.overdue() == {1: 50}
    feed.add(runs=[(5, "/a", 10), (6, "/a", 30)])  # expectations read after their file
    feed.notes()
    assert feed.overdue() == {1: 50, 5: 50}


def test_a_deadline_ahead_gives_its_alert_once_it_has_passed(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add(runs=[(1, "/a", 0)])
    grace = dt.datetime.now(dt.timezone.utc) - START + dt.timedelta(seconds=20)
    assert feed.notes(grace=grace) == []
    running = feed.start(grace=grace, until_done=False)
    feed.add(files=[("/x", 5)])  # sets the restarted stream going
    end = time.monotonic() + 90
    while not feed.written() and time.monotonic() < end:
        time.sleep(1)
    running.stop()
    assert feed.written() == [(1, "overdue")] and dt.datetime.now(dt.timezone.utc) > START + grace
