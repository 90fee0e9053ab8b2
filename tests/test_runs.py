import datetime as dt
import os

import pytest

from spotlight.plans import brands, runs, titles


@pytest.fixture(scope="module")
def small():
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_brand_resolution_writes_round_trip(spark, small, tmp_path):
    paths = runs.run_brand_resolution(spark, small, str(tmp_path))
    assert _same(spark.read.parquet(paths["mapping"]), brands.brand_match_cascade(spark, small))
    excluded = spark.read.parquet(paths["excluded"]).count()
    assert excluded == brands.excluded_placeholder_rows(spark, small).count()
    assert spark.read.parquet(paths["assistant_input"]).count() > 0
    m = spark.read.parquet(paths["master"])
    assert m.count() == m.select("alias_key").distinct().count()


def test_title_mapping_run_publishes_and_fills(spark, small, tmp_path):
    dests = [str(tmp_path / "a"), str(tmp_path / "b")]
    out = runs.run_title_mapping(spark, small, dests, str(tmp_path / "snap"), str(tmp_path / "state"), dt.date(2025, 1, 2))
    a, b = spark.read.parquet(dests[0]), spark.read.parquet(dests[1])
    assert _same(a, b)
    assert a.count() == titles.title_id_mapping(spark, small).count()
    assert os.path.isdir(str(tmp_path / "snap" / "snapshot_date=2025-01-02"))
    exp = titles.title_id_backfill(spark, small).where("title_id is not null").count()
    assert a.where("title_id is not null").count() == exp


def test_streaming_backfill_export(spark, small, tmp_path):
    paths = runs.run_streaming_backfill(spark, small, str(tmp_path / "state"), str(tmp_path / "exp"), dt.datetime(2025, 1, 1))
    got = spark.read.parquet(paths["export"])
    assert _same(got, titles.streaming_id_backfill(spark, small))


def test_deliveries_and_their_columns(spark, small, tmp_path):
    rows = spark.read.parquet(os.path.join(small, "ad_observations.parquet"))
    rows.where("media = 'TV'").withColumnRenamed("spend", "Total cost").write.parquet(str(tmp_path / "tv"))
    rows.where("media = 'Radio'").drop("spots").write.parquet(str(tmp_path / "radio"))
    paths = runs.run_deliveries(spark, {"tv": str(tmp_path / "tv"), "radio": str(tmp_path / "radio")}, str(tmp_path / "out"), synonyms={"spend": ["cost"]})
    loaded = spark.read.parquet(paths["rows"])
    assert loaded.where("media = 'TV'").agg({"spend": "sum"}).first() == rows.where("media = 'TV'").agg({"spend": "sum"}).first()
    assert loaded.where("media = 'Radio' and spots is not null").count() == 0
    absent = spark.read.parquet(paths["columns"]).where("found = 'absent'").collect()
    assert [(r.delivery, r.column) for r in absent] == [("radio", "spots")]
