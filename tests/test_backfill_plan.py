"""Backfill plans against a plain walk through each series' expected dates."""

import datetime as dt
import random
from itertools import groupby

from ratelab.plans.backfill import backfill_plan

DAY = dt.date(2024, 1, 1)


def plain_plan(catalog, held, offered):
    plan = set()
    for name, frequency, listed in catalog:
        alike = {n for n, f, _ in catalog if f == frequency}
        expected = sorted({d for n, d in held | offered if n in alike and d >= listed})
        action = {d: None if (name, d) in held else "load" if (name, d) in offered else "request" for d in expected}
        for kind, run in groupby(expected, key=action.get):
            if kind:
                run = list(run)
                plan.add((name, run[0], run[-1], kind, len(run)))
    return plan


def planned(spark, catalog, held, offered):
    raw = "series_name string, data string, valor string, source_file string, item_no int"
    series = spark.createDataFrame(catalog, "series_name string, frequency string, listed_on date")
    tables = [
        spark.createDataFrame([(n, f"{d:%d/%m/%Y}", "1", "/f", 0) for n, d in dates] + [("s0", "x", "1", "/f", 0)], raw)
        for dates in (held, offered)
    ]
    rows = [tuple(r) for r in backfill_plan(series, *tables).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_plan_equals_a_plain_walk(spark):
    chance = random.Random(4)
    days = [DAY + dt.timedelta(days=k) for k in range(60)]
    catalog = [(f"s{k}", "daily" if k % 3 else "monthly", days[chance.randrange(0, 30)]) for k in range(12)]
    catalog += [("without rows", "daily", days[7]), ("listed later", "daily", days[-1] + dt.timedelta(days=9))]
    for density in (0.05, 0.5, 0.97):
        held, offered = (
            {(f"s{k}", d) for k in range(14) for d in days if chance.random() < share} for share in (density, 0.3)
        )
        assert planned(spark, catalog, held, offered) == plain_plan(catalog, held, offered)


def test_nothing_to_plan(spark):
    catalog = [("s0", "daily", DAY), ("m", "monthly", DAY)]
    assert planned(spark, catalog, {("s0", DAY)}, {("s0", DAY)}) == set()
    assert planned(spark, catalog, set(), {("unlisted", DAY)}) == set()


def test_dates_are_dealt_to_tasks_before_repeats_are_dropped(spark):
    raw = "series_name string, data string, valor string, source_file string, item_no int"
    rows = spark.createDataFrame([("s0", f"{DAY:%d/%m/%Y}", "1", "/f", 0)], raw)
    series = spark.createDataFrame([("s0", "daily", DAY)], "series_name string, frequency string, listed_on date")
    plan = backfill_plan(series, rows, rows)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    typed = [k for k, line in enumerate(plan) if "RepartitionByExpression" in line]
    assert typed and all("Aggregate [series_name" in plan[k - 1] for k in typed)
