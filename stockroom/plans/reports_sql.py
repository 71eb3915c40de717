"""Expected-result SQL (DuckDB dialect) for the sales reports, over the export tables as views."""

from stockroom.plans.marts_sql import over_obt

DISTINCT_CATEGORIES_SQL = over_obt(
    "SELECT DISTINCT product_category_name FROM obt_sales")

MONTHLY_SALES_SQL = over_obt("""
SELECT CAST(date_trunc('month', date_day) AS DATE) AS month, sum(revenue) AS sales_usd,
       product_category_name AS category
FROM obt_sales
WHERE product_category_name LIKE '%' AND strftime(date_day, '%Y') LIKE '2024'
GROUP BY ALL ORDER BY sales_usd DESC
""")

REVENUE_BREAKDOWN_SQL = over_obt("""
SELECT product_category_name, product_subcategory_name, order_status_name, country_name,
       sum(revenue) AS revenue, count(*) AS lines, count(DISTINCT salesorderid) AS orders
FROM obt_sales WHERE year(date_day) = 2024
GROUP BY ALL
""")

ANNUAL_REVENUE_SQL = over_obt("""
SELECT CASE WHEN grouping(product_category_name) = 0 THEN 'product' WHEN grouping(customerid) = 0 THEN 'customer'
            WHEN grouping(order_status_name) = 0 THEN 'status' ELSE 'place' END AS breakdown,
       product_category_name, product_subcategory_name, customerid, fullname, storename, order_status_name,
       country_name, state_name, city_name, sum(revenue) AS revenue
FROM obt_sales WHERE year(date_day) = 2024
GROUP BY GROUPING SETS ((product_category_name, product_subcategory_name), (customerid, fullname, storename),
                        (order_status_name), (country_name, state_name, city_name))
""")

_PRODUCT_MONTH = """
pm AS (SELECT CAST(date_trunc('month', date_day) AS DATE) AS period, productid,
              sum(revenue) AS sales
       FROM obt_sales WHERE date_day IS NOT NULL GROUP BY ALL)
"""

TOP_PRODUCTS_SQL = over_obt(f"""
, {_PRODUCT_MONTH.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY sales DESC, productid) AS rn,
             sum(sales) OVER (PARTITION BY period) AS total FROM pm)
SELECT period,
  max(CASE WHEN rn = 1 THEN productid END) AS top_1_product_id,
  max(CASE WHEN rn = 1 THEN sales END) AS top_1_sales,
  max(CASE WHEN rn = 1 THEN CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END) AS top_1_sales_pct,
  max(CASE WHEN rn = 2 THEN productid END) AS top_2_product_id,
  max(CASE WHEN rn = 2 THEN sales END) AS top_2_sales,
  max(CASE WHEN rn = 2 THEN CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END) AS top_2_sales_pct,
  max(CASE WHEN rn = 3 THEN productid END) AS top_3_product_id,
  max(CASE WHEN rn = 3 THEN sales END) AS top_3_sales,
  max(CASE WHEN rn = 3 THEN CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END) AS top_3_sales_pct
FROM r GROUP BY period
""").replace(")\n, pm AS", "), pm AS")

RANK_IN_PERIOD_SQL = over_obt(f"""
, {_PRODUCT_MONTH.strip()}
SELECT period AS month, CAST(rn AS INTEGER) AS sales_rank, productid, sales AS revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY sales DESC, productid) AS rn FROM pm)
WHERE rn <= 5
""")

SHARE_OF_TOTAL_SQL = over_obt(f"""
, {_PRODUCT_MONTH.strip()}
SELECT period AS month, productid, sales AS revenue,
       CASE WHEN sum(sales) OVER (PARTITION BY period) <> 0 THEN
         CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY period) AS DOUBLE) END AS share
FROM pm
""")

PERIOD_ROLLUP_SQL = over_obt("""
, p AS (
  SELECT 'week' AS period_type, CAST(date_trunc('week', date_day) AS DATE) AS period_start_date, *
  FROM obt_sales WHERE date_day IS NOT NULL
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', date_day) AS DATE), * FROM obt_sales
  WHERE date_day IS NOT NULL
  UNION ALL
  SELECT 'quarter', CAST(date_trunc('quarter', date_day) AS DATE), * FROM obt_sales
  WHERE date_day IS NOT NULL)
SELECT period_type, period_start_date, sum(revenue) AS revenue,
       count(DISTINCT salesorderid) AS orders, count(*) AS lines,
       count(DISTINCT customerid) AS customers
FROM p GROUP BY ALL
""")

MOVING_AVERAGE_SQL = over_obt("""
, y AS (SELECT country_name, CAST(year(date_day) AS INTEGER) AS year, sum(revenue) AS revenue
        FROM obt_sales WHERE country_name IS NOT NULL AND date_day IS NOT NULL GROUP BY ALL)
SELECT country_name, year, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY country_name ORDER BY year
                                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM y
""")

ORDER_ROLLUP_SQL = """
SELECT h.salesorderid, h.customerid, h.status, count(d.salesorderid) AS lines,
       sum(d.unitprice * d.orderqty) AS total_revenue, max(d.unitprice) AS max_unitprice,
       avg(d.orderqty) AS avg_orderqty,
       coalesce(h.shipdate, h.duedate, h.orderdate + INTERVAL 7 DAY) AS settled_date
FROM order_headers h LEFT JOIN order_details d ON d.salesorderid = h.salesorderid
GROUP BY h.salesorderid, h.customerid, h.status, h.shipdate, h.duedate, h.orderdate
"""

SORT_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY totaldue DESC, salesorderid) AS INTEGER) AS position,
       salesorderid, customerid, orderdate, totaldue
FROM order_headers ORDER BY totaldue DESC, salesorderid LIMIT 10
"""

UNION_ALL_SQL = """
SELECT 'rating' AS kind, userid, movieid, rated_at AS at FROM rating_rows
UNION ALL
SELECT 'tag', userid, movieid, tagged_at FROM tag_rows
"""

SEQUENCE_KEY_SQL = """
SELECT customerid, row_number() OVER (ORDER BY customerid) AS customer_seq,
       CAST(territoryid AS VARCHAR) || '-' || CAST(customerid AS VARCHAR) AS natural_key
FROM shoppers
"""
