"""Reference SQL for the dashboard jobs, in DuckDB's dialect.

Each constant states what one job returns, over the input tables registered as views
under their own names; the tests run both and compare. The jobs get the same parameters:
the nations and dates below, and l_linestatus as the ship mode.
"""

CHOSEN_NATIONS_CTE = """
chosen (n_name) AS (
  VALUES ('NATION_0'), ('NATION_1'), ('NATION_2'), ('NATION_3'), ('NATION_21'), ('NATION_22'), ('NATION_23'), ('NATION_24')
)
"""

ORDER_WINDOW_CTE = """
order_value AS (
  SELECT o_orderdate AS "Date", o_orderpriority AS "Priority",
         CAST(sum(CAST(o_totalprice AS DECIMAL(38, 2))) AS DOUBLE) AS total_price
  FROM orders
  WHERE o_orderdate > TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1995-01-31 00:00:00'
  GROUP BY 1, 2
)
"""

ORDERS_CUSTOMERS_SQL = "SELECT o_orderdate, o_custkey FROM orders"

RETURNS_BY_SHIPDATE_SUPPLIER_SQL = """
SELECT l_shipdate, l_suppkey, count(*) AS total_orders,
       count(*) FILTER (WHERE l_returnflag = 'R') AS return_count
FROM lineitem GROUP BY 1, 2
"""

SUPPLIER_COUNT_SQL = "SELECT count(DISTINCT s_suppkey) AS num_suppliers FROM supplier"

LINES_BY_PRIORITY_MODE_DATE_SQL = """
SELECT o_orderpriority AS priority, l_linestatus AS ship_mode, o_orderdate, count(*) AS order_count
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
GROUP BY 1, 2, 3
"""

REVENUE_BY_NATION_DATE_SQL = f"""
WITH {CHOSEN_NATIONS_CTE}
SELECT o_orderdate, n_name AS nation,
       sum(l_extendedprice * (1 - l_discount) * (length(n_name) / 100.0 + (year(o_orderdate) - 1993) / 100.0)) AS revenue
FROM customer
JOIN orders ON c_custkey = o_custkey
JOIN lineitem ON l_orderkey = o_orderkey
JOIN nation ON c_nationkey = n_nationkey
WHERE n_name IN (SELECT n_name FROM chosen)
GROUP BY 1, 2
"""

ORDER_VALUE_BY_DAY_PRIORITY_SQL = f"WITH {ORDER_WINDOW_CTE} SELECT * FROM order_value"

VALUABLE_CUSTOMERS_SQL = """
WITH rev AS (
  SELECT o_custkey, sum(CAST(o_totalprice AS DECIMAL(38, 2))) AS total_revenue
  FROM orders GROUP BY 1 HAVING sum(CAST(o_totalprice AS DECIMAL(38, 2))) > 0
)
SELECT c_custkey AS customer_id, c_mktsegment AS customer_segment,
       '<div style="background-color:#' ||
       CASE WHEN total_revenue BETWEEN 0 AND 1500000 THEN '88BFE0'
            WHEN total_revenue BETWEEN 1500001 AND 3000000 THEN 'FCED9F'
            WHEN total_revenue BETWEEN 3000001 AND 5000000 THEN 'ED9A93'
            ELSE 'CACFD3' END ||
       '; text-align:center;"> $' ||
       format('{:,}', CAST(round_even(total_revenue, 0) AS HUGEINT)) || '</div>' AS total_customer_revenue
FROM rev JOIN customer ON o_custkey = c_custkey JOIN region ON c_nationkey = r_regionkey
ORDER BY customer_id LIMIT 400
"""

UNIQUE_SUPPLIERS_SQL = "SELECT count(DISTINCT l_suppkey) AS unique_suppliers FROM lineitem"

UNIQUE_CUSTOMERS_SQL = "SELECT count(DISTINCT o_custkey) AS unique_customers FROM orders"

REVENUE_BY_PRIORITY_SQL = f"""
WITH {ORDER_WINDOW_CTE}
SELECT "Priority", CAST(sum(CAST(total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_price
FROM order_value GROUP BY 1
"""

YEARLY_REVENUE_BY_NATION_SQL = f"""
WITH {CHOSEN_NATIONS_CTE},
by_date AS ({REVENUE_BY_NATION_DATE_SQL.replace(f"WITH {CHOSEN_NATIONS_CTE}", "")})
SELECT CAST(date_trunc('year', o_orderdate) AS DATE) AS year_start, nation, sum(revenue) AS revenue
FROM by_date GROUP BY 1, 2
"""

PRIORITY_MODE_MATRIX_SQL = """
SELECT o_orderpriority AS priority, l_linestatus AS ship_mode, count(*) AS order_count
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
GROUP BY 1, 2
"""

DAILY_REVENUE_BY_PRIORITY_SQL = f"""
WITH {ORDER_WINDOW_CTE}
SELECT CAST("Date" AS DATE) AS day, "Priority", CAST(sum(CAST(total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_price
FROM order_value GROUP BY 1, 2
"""
