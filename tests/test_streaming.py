import os

import pytest
from pyspark.sql import functions as F

from spotlight.plans import brands, fx
from spotlight.streaming import jobs


def _split_copy(spark, src_base, dst_base, names, parts=4, order_col=None):
    """Copy tables into folders of several files, so a stream sees several batches."""
    for n in names:
        df = spark.read.parquet(os.path.join(src_base, f"{n}.parquet"))
        if order_col and order_col.get(n):
            df = df.repartitionByRange(parts, F.col(order_col[n]).desc())
        else:
            df = df.repartition(parts)
        df.write.mode("overwrite").parquet(os.path.join(dst_base, f"{n}.parquet"))
    for n in os.listdir(src_base):
        dst = os.path.join(dst_base, n)
        if not os.path.exists(dst):
            os.symlink(os.path.join(src_base, n), dst)


@pytest.fixture(scope="module")
def split_odd(spark, tmp_path_factory):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    src = os.path.join(root, "odd")
    dst = str(tmp_path_factory.mktemp("split"))
    # late-loaded rows first, so first values change as older rows arrive
    _split_copy(spark, src, dst, ["ad_observations", "fx_payloads", "report_rows"],
                order_col={"ad_observations": "loaded_at", "fx_payloads": "received_at"})
    return dst


def _rows(df, cols):
    return sorted(map(str, df.select(*cols).collect()))


def test_fx_latest_stream_equals_batch(spark, split_odd, tmp_path):
    got = jobs.latest_rates_stream(spark, split_odd, str(tmp_path / "s"), max_files_per_trigger=1)
    q = fx.flatten_quotes(fx.payloads(spark, split_odd))
    exp = q.groupBy("currency").agg(
        F.max_by(F.struct("rate", "ts_utc", "payload_id"), F.struct(F.col("ts_utc"), -F.col("payload_id"))).alias("q")
    ).select("currency", "q.*")
    assert _rows(got, got.columns) == _rows(exp, got.columns)


def test_cascade_stream_equals_batch_and_resumes(spark, split_odd, tmp_path):
    root = str(tmp_path / "s")
    first = jobs.cascade_stream(spark, split_odd, root, max_files_per_trigger=1)
    again = jobs.cascade_stream(spark, split_odd, root, max_files_per_trigger=1)
    exp = brands.brand_match_cascade(spark, split_odd)
    cols = list(jobs.MAPPING_COLUMNS)
    assert _rows(first, cols) == _rows(exp, cols)
    assert _rows(again, cols) == _rows(exp, cols)
