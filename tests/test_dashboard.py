import datetime as dt
from functools import partial

import pytest

from spotlight.plans import dashboard as d
from spotlight.plans import dashboard_sql as q
from tests.conftest import assert_same_rows, duck

NATIONS = [f"NATION_{k}" for k in (0, 1, 2, 3, 21, 22, 23, 24)]
WINDOW = {"date_from": dt.date(1995, 1, 1), "date_to": dt.date(1995, 1, 31)}
SHIP_MODE = {"ship_mode_col": "l_linestatus"}

CASES = [
    (d.orders_customers, q.ORDERS_CUSTOMERS_SQL),
    (d.returns_by_shipdate_supplier, q.RETURNS_BY_SHIPDATE_SUPPLIER_SQL),
    (d.supplier_count, q.SUPPLIER_COUNT_SQL),
    (partial(d.lines_by_priority_mode_date, **SHIP_MODE), q.LINES_BY_PRIORITY_MODE_DATE_SQL),
    (partial(d.revenue_by_nation_date, nations=NATIONS), q.REVENUE_BY_NATION_DATE_SQL),
    (partial(d.order_value_by_day_priority, **WINDOW), q.ORDER_VALUE_BY_DAY_PRIORITY_SQL),
    (d.valuable_customers, q.VALUABLE_CUSTOMERS_SQL),
    (d.unique_suppliers, q.UNIQUE_SUPPLIERS_SQL),
    (d.unique_customers, q.UNIQUE_CUSTOMERS_SQL),
    (partial(d.revenue_by_priority, **WINDOW), q.REVENUE_BY_PRIORITY_SQL),
    (partial(d.yearly_revenue_by_nation, nations=NATIONS), q.YEARLY_REVENUE_BY_NATION_SQL),
    (partial(d.priority_mode_matrix, **SHIP_MODE), q.PRIORITY_MODE_MATRIX_SQL),
    (partial(d.daily_revenue_by_priority, **WINDOW), q.DAILY_REVENUE_BY_PRIORITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(job, "func", job).__name__ for job, _ in CASES])
def test_dashboard_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


def test_dashboard_on_odd_tables(spark, odd):
    for job, sql in CASES:
        assert_same_rows(job(spark, odd), duck(odd, sql))


def test_parameters_never_follow_the_data(spark, sf001):
    assert d.revenue_by_nation_date(spark, sf001, nations=NATIONS).count() > 0
    assert d.revenue_by_nation_date(spark, sf001).count() == 0
    assert d.order_value_by_day_priority(spark, sf001, **WINDOW).count() > 0
    assert d.order_value_by_day_priority(spark, sf001).count() == 0


def test_band_boundaries(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0.0,), (1500000.0,), (1500000.5,), (1500001.0,), (3000001.0,), (6e6,)], "r double")
    got = [r.c for r in df.select(d.revenue_band_colour(F.col("r")).alias("c")).collect()]
    assert got == ["88BFE0", "88BFE0", "CACFD3", "FCED9F", "ED9A93", "CACFD3"]


def test_approx_distinct_exact_when_small(spark, sf001):
    exact = d.unique_customers(spark, sf001).first()[0]
    est = d.unique_customers_approx(spark, sf001).first()[0]
    assert est == float(exact)


def test_date_filter_counts(spark, sf001):
    out = d.date_filter_counts(spark, sf001, dt.date(1996, 1, 1), dt.date(1996, 12, 31), **SHIP_MODE)
    names = {r.dataset for r in out.select("dataset").distinct().collect()}
    assert "orders_customers" in names and "lines_by_priority_mode_date" in names
    bad = out.where("passing > rows or date < '1996-01-01' or date > '1996-12-31'").count()
    assert bad == 0
