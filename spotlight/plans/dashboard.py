"""Retail revenue and supply-chain dashboard over TPC-H style tables.

Datasets are plain DataFrames; widgets re-aggregate a dataset. The whole chain
``widget(date_filter(dataset(tables)))`` stays one Catalyst plan: joins are left to the
optimizer (broadcast for the small dimensions, sort-merge for orders and lineitem), and
every aggregation is partial-then-final, so only pre-aggregated rows cross the shuffle.
Money is summed as decimal so totals do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.sources import read_table

# The eight nations the revenue charts show, as the dashboard names them.
DEFAULT_NATIONS = (
    "ARGENTINA", "UNITED KINGDOM", "FRANCE", "BRAZIL", "CHINA", "UNITED STATES", "JAPAN", "JORDAN",
)
DEFAULT_FROM = dt.date(1994, 1, 1)
DEFAULT_TO = dt.date(1994, 1, 31)
DEFAULT_SHIP_MODE = "l_shipmode"
MONEY = "decimal(38,2)"

# Revenue bands of the customer table, as (upper bound inclusive, background colour).
REVENUE_BANDS = ((1500000, "88BFE0"), (3000000, "FCED9F"), (5000000, "ED9A93"))
OTHER_BAND = "CACFD3"


def _money_sum(col: str) -> Column:
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def _between_exclusive(col: Column, date_from: dt.date, date_to: dt.date) -> Column:
    lo = F.lit(dt.datetime.combine(date_from, dt.time())).cast("timestamp")
    hi = F.lit(dt.datetime.combine(date_to, dt.time())).cast("timestamp")
    return (col > lo) & (col < hi)


# ---------------------------------------------------------------- datasets


def orders_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order date and customer of every order."""
    return read_table(spark, base_dir, "orders").select("o_orderdate", "o_custkey")


def returns_by_shipdate_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count and returned-line count per ship date and supplier."""
    return (
        read_table(spark, base_dir, "lineitem")
        .groupBy("l_shipdate", "l_suppkey")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("l_returnflag") == "R").alias("return_count"),
        )
    )


def supplier_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct suppliers in the supplier table."""
    return read_table(spark, base_dir, "supplier").agg(F.count_distinct("s_suppkey").alias("num_suppliers"))


def lines_by_priority_mode_date(
    spark: SparkSession, base_dir: str, ship_mode_col: str = DEFAULT_SHIP_MODE
) -> DataFrame:
    """Joined line count per order priority, ship mode and order date."""
    lineitem = read_table(spark, base_dir, "lineitem").select("l_orderkey", ship_mode_col)
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_orderpriority", "o_orderdate")
    return (
        orders.join(lineitem, F.col("o_orderkey") == F.col("l_orderkey"))
        .groupBy(F.col("o_orderpriority").alias("priority"), F.col(ship_mode_col).alias("ship_mode"), "o_orderdate")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def revenue_by_nation_date(
    spark: SparkSession, base_dir: str, nations: Sequence[str] = DEFAULT_NATIONS
) -> DataFrame:
    """Weighted revenue per order date for the chosen nations.

    The nation filter is applied to the nation dimension before the joins, so it prunes
    customers and then orders through the join keys.
    """
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_name").where(F.col("n_name").isin(*nations))
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_nationkey")
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    lineitem = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    joined = (
        customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(orders, F.col("c_custkey") == F.col("o_custkey"))
        .join(lineitem, F.col("l_orderkey") == F.col("o_orderkey"))
    )
    weight = F.length("n_name") / F.lit(100.0) + (F.year("o_orderdate") - F.lit(1993)) / F.lit(100.0)
    return joined.groupBy("o_orderdate", F.col("n_name").alias("nation")).agg(
        F.sum(F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")) * weight).alias("revenue")
    )


def order_value_by_day_priority(
    spark: SparkSession, base_dir: str, date_from: dt.date = DEFAULT_FROM, date_to: dt.date = DEFAULT_TO
) -> DataFrame:
    """Total order value per order date and priority strictly between two dates."""
    return (
        read_table(spark, base_dir, "orders")
        .where(_between_exclusive(F.col("o_orderdate"), date_from, date_to))
        .groupBy(F.col("o_orderdate").alias("Date"), F.col("o_orderpriority").alias("Priority"))
        .agg(_money_sum("o_totalprice").alias("total_price"))
    )


def revenue_band_colour(revenue: Column) -> Column:
    expr = None
    lower = F.lit(0)
    for upper, colour in REVENUE_BANDS:
        cond = (revenue >= lower) & (revenue <= F.lit(upper))
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
        lower = F.lit(upper + 1)
    return expr.otherwise(F.lit(OTHER_BAND))


def valuable_customers(spark: SparkSession, base_dir: str, limit: int | None = 400) -> DataFrame:
    """Customer revenue with segment and a colour-banded HTML cell, first ``limit`` by id.

    The region join uses the nation key as written in the dashboard, so only customers
    whose nation key is also a region key remain. The limit is the widget's page size;
    the order-then-limit becomes a top-k, not a global sort.
    """
    revenue = (
        read_table(spark, base_dir, "orders")
        .groupBy("o_custkey")
        .agg(F.sum(F.col("o_totalprice").cast(MONEY)).alias("total_revenue"))
        .where(F.col("total_revenue") > 0)
    )
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    region = read_table(spark, base_dir, "region").select("r_regionkey")
    joined = revenue.join(customer, F.col("o_custkey") == F.col("c_custkey")).join(
        F.broadcast(region), F.col("c_nationkey") == F.col("r_regionkey")
    )
    cell = F.concat(
        F.lit('<div style="background-color:#'),
        revenue_band_colour(F.col("total_revenue")),
        F.lit('; text-align:center;"> $'),
        F.format_number(F.col("total_revenue"), 0),
        F.lit("</div>"),
    )
    out = joined.select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_mktsegment").alias("customer_segment"),
        cell.alias("total_customer_revenue"),
    ).orderBy("customer_id")
    return out.limit(limit) if limit is not None else out


# ---------------------------------------------------------------- widgets


def unique_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct suppliers that shipped lines, over the returns dataset."""
    return returns_by_shipdate_supplier(spark, base_dir).agg(F.count_distinct("l_suppkey").alias("unique_suppliers"))


def unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers that placed orders."""
    return orders_customers(spark, base_dir).agg(F.count_distinct("o_custkey").alias("unique_customers"))


def unique_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct ordering customers from one theta sketch.

    The sketch keeps up to 16,384 hashes: fewer customers are counted exactly, more within
    about one percent, in one pass whatever their number.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("o_custkey", 14))
    return orders_customers(spark, base_dir).agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("unique_customers_estimate"))


def revenue_by_priority(
    spark: SparkSession, base_dir: str, date_from: dt.date = DEFAULT_FROM, date_to: dt.date = DEFAULT_TO
) -> DataFrame:
    """Total order value per priority strictly between two dates."""
    return order_value_by_day_priority(spark, base_dir, date_from, date_to).groupBy("Priority").agg(
        _money_sum("total_price").alias("total_price")
    )


def yearly_revenue_by_nation(spark: SparkSession, base_dir: str, nations: Sequence[str] = DEFAULT_NATIONS) -> DataFrame:
    """Weighted revenue per year and nation for the chosen nations."""
    return (
        revenue_by_nation_date(spark, base_dir, nations)
        .groupBy(F.trunc(F.to_date("o_orderdate"), "year").alias("year_start"), "nation")
        .agg(F.sum("revenue").alias("revenue"))
    )


def priority_mode_matrix(spark: SparkSession, base_dir: str, ship_mode_col: str = DEFAULT_SHIP_MODE) -> DataFrame:
    """Joined line count as a priority by ship-mode matrix (long form)."""
    return (
        lines_by_priority_mode_date(spark, base_dir, ship_mode_col)
        .groupBy("priority", "ship_mode")
        .agg(F.sum("order_count").cast("bigint").alias("order_count"))
    )


def daily_revenue_by_priority(
    spark: SparkSession, base_dir: str, date_from: dt.date = DEFAULT_FROM, date_to: dt.date = DEFAULT_TO
) -> DataFrame:
    """Daily order value per priority strictly between two dates."""
    return (
        order_value_by_day_priority(spark, base_dir, date_from, date_to)
        .groupBy(F.to_date("Date").alias("day"), "Priority")
        .agg(_money_sum("total_price").alias("total_price"))
    )


def _default_predicates() -> dict[str, Callable[[DataFrame], Column]]:
    return {
        "orders_customers": lambda df: F.col("o_custkey").isNotNull(),
        "returns_by_shipdate_supplier": lambda df: F.col("return_count") > 0,
        "lines_by_priority_mode_date": lambda df: F.col("order_count") > 0,
        "revenue_by_nation_date": lambda df: F.col("revenue") > 0,
        "order_value_by_day_priority": lambda df: F.col("total_price") > 0,
    }


def date_filter_counts(
    spark: SparkSession,
    base_dir: str,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    predicates: dict[str, Callable[[DataFrame], Column]] | None = None,
    nations: Sequence[str] = DEFAULT_NATIONS,
    ship_mode_col: str = DEFAULT_SHIP_MODE,
    order_window: tuple[dt.date, dt.date] = (DEFAULT_FROM, DEFAULT_TO),
) -> DataFrame:
    """One dashboard-wide date range applied to five datasets.

    Each dataset binds one date field; rows with that date in ``[from, to]`` (inclusive,
    as the dashboard's range picker is) are counted per date, together with the rows
    that pass the dataset's filter predicate. Without a range, the whole span of the
    order dates is used. The last three parameters are those of the datasets. Output: dataset, date, rows, passing.
    """
    datasets = {
        "orders_customers": (orders_customers(spark, base_dir), "o_orderdate"),
        "returns_by_shipdate_supplier": (returns_by_shipdate_supplier(spark, base_dir), "l_shipdate"),
        "lines_by_priority_mode_date": (lines_by_priority_mode_date(spark, base_dir, ship_mode_col), "o_orderdate"),
        "revenue_by_nation_date": (revenue_by_nation_date(spark, base_dir, nations), "o_orderdate"),
        "order_value_by_day_priority": (order_value_by_day_priority(spark, base_dir, *order_window), "Date"),
    }
    preds = {**_default_predicates(), **(predicates or {})}
    parts = []
    for name, (df, date_col) in datasets.items():
        day = F.to_date(F.col(date_col))
        cond = F.lit(True)
        if date_from is not None:
            cond = cond & (day >= F.lit(date_from))
        if date_to is not None:
            cond = cond & (day <= F.lit(date_to))
        parts.append(
            df.where(cond)
            .groupBy(F.lit(name).alias("dataset"), day.alias("date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.coalesce(preds[name](df), F.lit(False))).alias("passing"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
