import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spotlight.plans import fx
from spotlight.sources import files


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_listing_reads_metadata_only(spark, tmp_path):
    _write(tmp_path / "a.csv", b"x\n1\n")
    _write(tmp_path / "b.txt", b"y")
    got = files.list_files(spark, str(tmp_path), "*.csv").collect()
    assert [(r.file_name, r.length) for r in got] == [("a.csv", 4)]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame([("007", "a,b"), ("1.50", None)], "code string, note string")
    path = files.write_snapshot(df, str(tmp_path), dt.date(2025, 1, 1), fmt="csv")
    back = files.read_csv_strings(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("007", "a,b"), ("1.50", None)], key=str)


def test_json_payloads_round_trip(spark, sf001, tmp_path):
    p = fx.payloads(spark, sf001)
    path = str(tmp_path / "payloads")
    p.select(F.to_json(F.struct(*p.columns)).alias("value")).write.text(path)
    with open(os.path.join(path, "bad.json"), "w") as fh:
        fh.write("{not json\n")  # made-up broken line for the test
    back = files.read_json_payloads(spark, path)
    assert back.where("_corrupt_record is not null").select("payload_id", "_corrupt_record").collect()[0].payload_id is None
    ok = back.where("_corrupt_record is null").drop("_corrupt_record")
    a = fx.flatten_quotes(ok).drop("utc_date")
    b = fx.flatten_quotes(p).drop("utc_date")
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
