"""Expected-result SQL (DuckDB dialect) for the order reports and audits, over the export tables as views."""

from stockroom.plans.weather_sql import FLATTEN_OBSERVATIONS_SQL

CUSTOMER_COHORTS_SQL = """
WITH lines AS (
  SELECT customerid, CAST(date_trunc('month', orderdate) AS DATE) AS month, unitprice * orderqty AS revenue
  FROM order_details JOIN order_headers USING (salesorderid)),
firsts AS (SELECT customerid, min(month) AS cohort_month FROM lines GROUP BY customerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customerid) AS active_customers, count(DISTINCT customerid) / cohort_size AS retention,
       sum(revenue) AS revenue
FROM lines JOIN firsts USING (customerid) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

MISSING_REFERENCES_SQL = """
SELECT 'order_details' AS table_name, 'salesorderid' AS column_name, 'order_headers' AS refers_to,
       salesorderid AS missing_id, count(*) AS row_count
FROM order_details WHERE salesorderid NOT IN (SELECT salesorderid FROM order_headers) GROUP BY ALL
UNION ALL SELECT 'order_details', 'productid', 'products', productid, count(*)
FROM order_details WHERE productid NOT IN (SELECT productid FROM products) GROUP BY ALL
UNION ALL SELECT 'order_headers', 'customerid', 'shoppers', customerid, count(*)
FROM order_headers WHERE customerid NOT IN (SELECT customerid FROM shoppers) GROUP BY ALL
UNION ALL SELECT 'order_headers', 'billtoaddressid', 'addresses', billtoaddressid, count(*)
FROM order_headers WHERE billtoaddressid NOT IN (SELECT addressid FROM addresses) GROUP BY ALL
UNION ALL SELECT 'order_headers', 'shiptoaddressid', 'addresses', shiptoaddressid, count(*)
FROM order_headers WHERE shiptoaddressid NOT IN (SELECT addressid FROM addresses) GROUP BY ALL
UNION ALL SELECT 'order_headers', 'creditcardid', 'credit_cards', creditcardid, count(*)
FROM order_headers WHERE creditcardid NOT IN (SELECT creditcardid FROM credit_cards) GROUP BY ALL
UNION ALL SELECT 'products', 'productsubcategoryid', 'product_subcategories', productsubcategoryid, count(*)
FROM products WHERE productsubcategoryid NOT IN (SELECT productsubcategoryid FROM product_subcategories) GROUP BY ALL
UNION ALL SELECT 'addresses', 'stateprovinceid', 'provinces', stateprovinceid, count(*)
FROM addresses WHERE stateprovinceid NOT IN (SELECT stateprovinceid FROM provinces) GROUP BY ALL
"""

ORDER_WEATHER_SQL = f"""
WITH observed AS ({FLATTEN_OBSERVATIONS_SQL})
SELECT salesorderid, CAST(orderdate AS DATE) AS order_day, a.city AS city_name,
       (SELECT sum(unitprice * orderqty) FROM order_details d WHERE d.salesorderid = h.salesorderid) AS total_revenue,
       count(o.request_id) AS observations, avg(o.temperature) AS mean_temperature, avg(o.wind_speed) AS mean_wind_speed
FROM order_headers h
LEFT JOIN addresses a ON a.addressid = h.shiptoaddressid
LEFT JOIN observed o ON lower(trim(o.city, ' ')) = lower(trim(a.city, ' ')) AND CAST(o.time AS DATE) = CAST(h.orderdate AS DATE)
GROUP BY ALL
"""
