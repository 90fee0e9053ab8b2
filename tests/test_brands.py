import os
import random

import pandas as pd
import pytest
from spotlight.plans import brands as B


def _tables(base):
    feed = pd.read_parquet(os.path.join(base, "ad_observations.parquet"))
    master = pd.read_parquet(os.path.join(base, "brand_master.parquet"))
    return feed, master


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_collapse_computes_keys_after_the_aggregation(spark, sf0001):
    collapsed = B.collapse_partials(B.feed(spark, sf0001))
    plan = collapsed._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" in plan
    assert "translate(" not in plan[plan.rindex("Aggregate") :]
