"""Loose column names, as-of rates and dollar reports on small made-up rows, against plain Python."""

import datetime as dt

import numpy as np
import pytest

from spotlight.operators.asof import last_known
from spotlight.sources.conform import column_report, conform, conform_all, match_columns

SCHEMA = "id bigint, spend double, brand string, seen date"


def test_columns_are_found_by_loose_name():
    wanted = {"spend": ["spend", "cost"], "brand": ["brand"], "id": ["id", ""]}
    assert match_columns([" SPEND ", "cost"], wanted) == {"spend": (0, "name"), "brand": None, "id": None}
    assert match_columns(["spend_note", "Cost"], wanted)["spend"] == (1, "name")
    assert match_columns(["total cost", "my spend", "brands", "brand "], wanted) == {
        "spend": (1, "part of name"), "brand": (3, "name"), "id": None,
    }


def test_deliveries_take_the_declared_schema(spark):
    first = spark.createDataFrame([("7", "1.5", "x", "n"), ("z", None, "y", "n")], ["ID ", "Cost.Total", "Brand", "note"])
    second = spark.createDataFrame([(3, "b", "c")], "`a id` long, brand string, BRANDS string")
    synonyms = {"spend": ["cost"]}
    deliveries = {"one": first, "two": second}
    both = conform_all(deliveries, SCHEMA, synonyms)
    assert [tuple(r) for r in both.collect()] == [(7, 1.5, "x", None), (None, None, "y", None), (3, None, "b", None)]
    assert both.schema.simpleString() == "struct<id:bigint,spend:double,brand:string,seen:date>"
    assert conform(second, SCHEMA, fill={"spend": 0, "brand": "none"}).first().spend == 0.0
    report = {(r.delivery, r.column): (r.served_by, r.found) for r in column_report(spark, deliveries, SCHEMA, synonyms).collect()}
    assert report["one", "spend"] == ("Cost.Total", "part of name") and report["two", "spend"] == (None, "absent")
    assert report["one", "id"] == ("ID ", "name") and len(report) == 8


def test_last_known_carries_values_forward(spark):
    rng = np.random.default_rng(1)
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(int(k))
    known = {(k, day(d)): float(d) for k in "ab" for d in rng.choice(60, 9, False)}
    asked = [(k, day(d)) for k in "abc" for d in rng.integers(0, 70, 40)] + [("a", None)]
    got = last_known(
        spark.createDataFrame(asked, "k string, day date"),
        spark.createDataFrame([(*k, v) for k, v in known.items()], "k string, day date, value double"), ["k"],
    ).collect()
    want = {(k, d): known.get((k, max((e for j, e in known if j == k and e <= d), default=None))) for k, d in asked if d}
    assert {(r.k, r.day): r.value for r in got} == want and len(got) == len(want)
