"""Expected-result SQL (DuckDB dialect) for the star schema, over the export tables as views.

Used by the test suite as an independent statement of what each model returns.
"""


def key_sql(*exprs: str) -> str:
    """The hashed surrogate key in SQL: MD5 of the parts' text joined by '-'."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"
                      for e in exprs)
    return f"md5(concat_ws('-', {parts}))"


DIM_PRODUCT_SQL = f"""
SELECT {key_sql('p.productid')} AS product_key, p.productid, p.name AS product_name,
       p.productnumber, p.color, p.class, s.name AS product_subcategory_name,
       s.category_name AS product_category_name
FROM products p LEFT JOIN product_subcategories s
  ON p.productsubcategoryid = s.productsubcategoryid
"""

DIM_ADDRESS_SQL = f"""
SELECT {key_sql('a.addressid')} AS address_key, a.addressid, a.city AS city_name,
       s.name AS state_name, s.country_name
FROM addresses a LEFT JOIN provinces s ON a.stateprovinceid = s.stateprovinceid
"""

DIM_CUSTOMER_SQL = f"""
SELECT {key_sql('customerid')} AS customer_key, customerid, personid AS businessentityid,
       CASE WHEN personid IS NOT NULL THEN coalesce(firstname, '') || ' ' ||
            coalesce(middlename, '') || ' ' || coalesce(lastname, '') END AS fullname,
       storeid AS storebusinessentityid,
       CASE WHEN storeid IS NOT NULL THEN storename END AS storename
FROM shoppers
"""

DIM_CREDIT_CARD_SQL = f"""
SELECT {key_sql('u.creditcardid')} AS creditcard_key, u.creditcardid, c.cardtype
FROM (SELECT DISTINCT creditcardid FROM order_headers WHERE creditcardid IS NOT NULL) u
LEFT JOIN credit_cards c ON u.creditcardid = c.creditcardid
"""

DIM_ORDER_STATUS_SQL = f"""
SELECT {key_sql('status')} AS order_status_key, status AS order_status,
       CASE status WHEN 1 THEN 'in_process' WHEN 2 THEN 'approved' WHEN 3 THEN 'backordered'
                   WHEN 4 THEN 'rejected' WHEN 5 THEN 'shipped' WHEN 6 THEN 'cancelled'
                   ELSE 'no_status' END AS order_status_name
FROM (SELECT DISTINCT status FROM order_headers)
"""

DIM_DATE_SQL = f"""
SELECT {key_sql('date_day')} AS date_key, date_day,
       CAST(date_day - INTERVAL 1 DAY AS DATE) AS prior_date_day,
       CAST(date_day + INTERVAL 1 DAY AS DATE) AS next_date_day,
       CAST(date_day - INTERVAL 12 MONTH AS DATE) AS prior_year_date_day,
       CAST(date_day - INTERVAL 364 DAY AS DATE) AS prior_year_over_year_date_day,
       CAST(isodow(date_day) AS INTEGER) AS day_of_week, dayname(date_day) AS day_of_week_name,
       CAST(dayofmonth(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year
FROM (SELECT CAST(range AS DATE) AS date_day FROM range(
        (SELECT date_trunc('year', min(orderdate)) FROM order_headers),
        (SELECT date_trunc('year', max(orderdate)) + INTERVAL 1 YEAR FROM order_headers),
        INTERVAL 1 DAY))
"""

FCT_SALES_SQL = f"""
SELECT {key_sql('d.salesorderid', 'd.salesorderdetailid')} AS sales_key,
       {key_sql('d.productid')} AS product_key, {key_sql('h.customerid')} AS customer_key,
       {key_sql('h.creditcardid')} AS creditcard_key,
       {key_sql('h.shiptoaddressid')} AS ship_address_key,
       {key_sql('h.status')} AS order_status_key,
       {key_sql('CAST(h.orderdate AS DATE)')} AS order_date_key,
       d.salesorderid, d.salesorderdetailid, d.unitprice, d.orderqty,
       d.unitprice * d.orderqty AS revenue
FROM order_details d JOIN order_headers h ON d.salesorderid = h.salesorderid
"""

OBT_SALES_SQL = f"""
WITH f AS ({FCT_SALES_SQL}), p AS ({DIM_PRODUCT_SQL}), c AS ({DIM_CUSTOMER_SQL}),
     cc AS ({DIM_CREDIT_CARD_SQL}), a AS ({DIM_ADDRESS_SQL}), s AS ({DIM_ORDER_STATUS_SQL}),
     dd AS ({DIM_DATE_SQL})
SELECT f.sales_key, f.salesorderid, f.salesorderdetailid, f.unitprice, f.orderqty, f.revenue,
       p.productid, p.product_name, p.productnumber, p.color, p.class,
       p.product_subcategory_name, p.product_category_name,
       c.customerid, c.businessentityid, c.fullname, c.storebusinessentityid, c.storename,
       cc.creditcardid, cc.cardtype, a.addressid, a.city_name, a.state_name, a.country_name,
       s.order_status, s.order_status_name,
       dd.date_day, dd.prior_date_day, dd.next_date_day, dd.prior_year_date_day,
       dd.prior_year_over_year_date_day, dd.day_of_week, dd.day_of_week_name, dd.day_of_month,
       dd.day_of_year
FROM f
LEFT JOIN p ON f.product_key = p.product_key
LEFT JOIN c ON f.customer_key = c.customer_key
LEFT JOIN cc ON f.creditcard_key = cc.creditcard_key
LEFT JOIN a ON f.ship_address_key = a.address_key
LEFT JOIN s ON f.order_status_key = s.order_status_key
LEFT JOIN dd ON f.order_date_key = dd.date_key
"""


def over_obt(select: str) -> str:
    """A report query over the wide table, with the wide table as a CTE."""
    return f"WITH obt_sales AS ({OBT_SALES_SQL})\n{select}"


_MODEL_SQL = {
    "dim_product": DIM_PRODUCT_SQL, "dim_address": DIM_ADDRESS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL, "dim_credit_card": DIM_CREDIT_CARD_SQL,
    "dim_order_status": DIM_ORDER_STATUS_SQL, "dim_date": DIM_DATE_SQL,
    "fct_sales": FCT_SALES_SQL, "obt_sales": OBT_SALES_SQL,
}

# The declared column tests: model -> (unique and not null, not null only).
_TESTS = {
    "dim_product": (["product_key", "productid"], ["product_name"]),
    "dim_address": (["address_key", "addressid"], []),
    "dim_customer": (["customer_key", "customerid"], []),
    "dim_credit_card": (["creditcardid"], ["creditcard_key", "cardtype"]),
    "dim_order_status": (["order_status_key", "order_status"], []),
    "dim_date": (["date_key", "date_day"], []),
    "fct_sales": (["sales_key"], ["product_key", "customer_key", "creditcard_key",
                                  "ship_address_key", "order_status_key", "order_date_key",
                                  "salesorderid", "salesorderdetailid", "unitprice", "orderqty"]),
    "obt_sales": (["sales_key"], ["salesorderid", "salesorderdetailid", "unitprice", "orderqty"]),
}


def _warehouse_tests_sql() -> str:
    parts = []
    for model, (unique, not_null) in _TESTS.items():
        for col in unique + not_null:
            parts.append(f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS test, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {model}")
        for col in unique:
            parts.append(f"SELECT '{model}', '{col}', 'unique', count(*) FROM (SELECT {col} FROM "
                         f"{model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")
    ctes = ",\n".join(f"{m} AS ({sql})" for m, sql in _MODEL_SQL.items())
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


WAREHOUSE_TESTS_SQL = _warehouse_tests_sql()
