"""The sales star schema: six dimensions, the order-line fact and one wide table.

Dimensions are keyed by hashed natural keys (see ``surrogate_key``), so the fact computes
its foreign keys from its own columns and never looks them up. Small fixed reference
dimensions (products, statuses, calendar days) are broadcast; dimensions that grow with
the data (customers, addresses, cards) are left to adaptive execution, which broadcasts
them only when their measured size is under the threshold.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.keys import surrogate_key
from stockroom.operators.store import KeyedTable, Merged
from stockroom.sources.tables import sales_tables

ORDER_STATUS_NAMES = {
    1: "in_process",
    2: "approved",
    3: "backordered",
    4: "rejected",
    5: "shipped",
    6: "cancelled",
}
NO_STATUS = "no_status"


def dim_product(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """One row per product with its subcategory and category names (NULL when unknown)."""
    sub = subcategories.select(
        F.col("productsubcategoryid"),
        F.col("name").alias("product_subcategory_name"),
        F.col("category_name").alias("product_category_name"))
    return (products.join(F.broadcast(sub), "productsubcategoryid", "left")
            .select(surrogate_key("productid").alias("product_key"),
                    "productid",
                    F.col("name").alias("product_name"),
                    "productnumber", "color", "class",
                    "product_subcategory_name", "product_category_name"))


def dim_address(addresses: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per address with city, state and country names; the city is kept as stored."""
    prov = provinces.select("stateprovinceid", F.col("name").alias("state_name"), "country_name")
    return (addresses.join(F.broadcast(prov), "stateprovinceid", "left")
            .select(surrogate_key("addressid").alias("address_key"), "addressid",
                    F.col("city").alias("city_name"), "state_name", "country_name"))


def full_name(first: str, middle: str, last: str) -> Column:
    """first, middle and last joined by single spaces with NULL parts as empty text, so a
    missing middle name leaves two spaces."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "),
                    F.coalesce(F.col(middle), F.lit("")), F.lit(" "),
                    F.coalesce(F.col(last), F.lit("")))


def dim_customer(shoppers: DataFrame) -> DataFrame:
    """One row per customer with the person's full name and the store's name."""
    return shoppers.select(
        surrogate_key("customerid").alias("customer_key"),
        "customerid",
        F.col("personid").alias("businessentityid"),
        F.when(F.col("personid").isNotNull(), full_name("firstname", "middlename", "lastname"))
        .alias("fullname"),
        F.col("storeid").alias("storebusinessentityid"),
        F.when(F.col("storeid").isNotNull(), F.col("storename")).alias("storename"))


def dim_credit_card(order_headers: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """One row per card that some order used, with its card type (NULL if not on file)."""
    used = (order_headers.select("creditcardid").where(F.col("creditcardid").isNotNull())
            .distinct())
    return (used.join(credit_cards.select("creditcardid", "cardtype"), "creditcardid", "left")
            .select(surrogate_key("creditcardid").alias("creditcard_key"), "creditcardid",
                    "cardtype"))


def order_status_name(status: str | Column) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    out = None
    for code, label in ORDER_STATUS_NAMES.items():
        out = (F.when(s == code, F.lit(label)) if out is None
               else out.when(s == code, F.lit(label)))
    return out.otherwise(F.lit(NO_STATUS))


def dim_order_status(order_headers: DataFrame) -> DataFrame:
    """One row per distinct status, NULL counting as one, with its label."""
    return (order_headers.select(F.col("status").alias("order_status")).distinct()
            .select(surrogate_key("order_status").alias("order_status_key"), "order_status",
                    order_status_name("order_status").alias("order_status_name")))


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Calendar table from ``start`` to ``end`` inclusive (yyyy-MM-dd).

    day_of_week runs 1 = Monday to 7 = Sunday; the prior-year day is twelve months
    earlier, the prior-year-over-year day 364 days earlier (same weekday).
    """
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)),
                                                      F.to_date(F.lit(end)))).alias("date_day"))
    return calendar_columns(days)


CALENDAR_COLS = ["date_day", "prior_date_day", "next_date_day", "prior_year_date_day",
                 "prior_year_over_year_date_day", "day_of_week", "day_of_week_name",
                 "day_of_month", "day_of_year"]


def calendar_columns(days: DataFrame) -> DataFrame:
    """The calendar attributes of each ``date_day``."""
    return _with_calendar(days.select("date_day")).select(*CALENDAR_COLS)


def order_calendar(order_headers: DataFrame) -> DataFrame:
    """Calendar covering whole years from the first to the last order date.

    Built inside the plan from one aggregate row, so no value passes through the driver;
    its size is bounded by the number of calendar days in the order span.
    """
    span = order_headers.agg(F.min("orderdate").alias("lo"), F.max("orderdate").alias("hi"))
    days = span.select(F.explode(F.sequence(
        F.trunc(F.to_date("lo"), "year"),
        F.date_sub(F.add_months(F.trunc(F.to_date("hi"), "year"), 12), 1))).alias("date_day"))
    return calendar_columns(days)


def dim_date(calendar: DataFrame) -> DataFrame:
    """The calendar with its hashed ``date_key`` in front."""
    return calendar.select(surrogate_key("date_day").alias("date_key"), "*")


def fct_sales(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """The sales fact at order-line grain.

    Lines without a header and headers without lines drop out (inner join). Revenue is
    unit price times quantity, exact decimal, ignoring the discount. The order timestamp
    is cast to its date before hashing, and a NULL card or status still gets the key of
    NULL, which matches no dimension row.
    """
    h = order_headers.select("salesorderid", "customerid", "creditcardid", "shiptoaddressid",
                             "status", "orderdate")
    d = order_details.select("salesorderid", "salesorderdetailid", "productid", "unitprice",
                             "orderqty")
    return d.join(h, "salesorderid", "inner").select(*fact_columns())


def fact_columns() -> list[Column]:
    """The columns of the fact, computed from those of an order line and its order."""
    key, *measures = fact_measures()
    return [key,
            surrogate_key("productid").alias("product_key"),
            surrogate_key("customerid").alias("customer_key"),
            surrogate_key("creditcardid").alias("creditcard_key"),
            surrogate_key("shiptoaddressid").alias("ship_address_key"),
            surrogate_key("status").alias("order_status_key"),
            surrogate_key(F.to_date("orderdate")).alias("order_date_key"),
            *measures]


def fact_measures() -> list[Column]:
    """The fact's key and its columns that refer to no dimension."""
    return [surrogate_key("salesorderid", "salesorderdetailid").alias("sales_key"),
            *[F.col(c) for c in ("salesorderid", "salesorderdetailid", "unitprice", "orderqty")],
            (F.col("unitprice") * F.col("orderqty")).alias("revenue")]


FACT_MEASURES = ["sales_key", "salesorderid", "salesorderdetailid", "unitprice", "orderqty",
                 "revenue"]

# dimension name -> (fact foreign key, dimension key, broadcast: fixed small size)
STAR = {
    "product": ("product_key", "product_key", True),
    "customer": ("customer_key", "customer_key", False),
    "credit_card": ("creditcard_key", "creditcard_key", False),
    "address": ("ship_address_key", "address_key", False),
    "order_status": ("order_status_key", "order_status_key", True),
    "date": ("order_date_key", "date_key", True),
}

# dimension name -> the id that its key is hashed from
NATURAL_IDS = {"product": "productid", "customer": "customerid", "credit_card": "creditcardid", "address": "addressid",
               "order_status": "order_status", "date": "date_day"}


def obt_sales(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The wide sales table: every fact row with the attributes of the named dimensions.

    Dimensions are joined left on their hashed keys, so a missing match leaves NULLs and
    no fact row is lost or repeated (each dimension is unique on its key). Callers that
    need only some attributes pass only those dimensions; an unused left join would
    otherwise still run.
    """
    from stockroom.operators.merge import star_except
    used = [name for name in STAR if name in dims]
    attrs = [c for name in used for c in dims[name].columns if c != STAR[name][1]]
    # Keys travel as the 16 bytes that their 32 hex digits stand for.
    keys = [fk for fk, _, _ in STAR.values()]
    out = fact.withColumns({k: F.unhex(k) for k in ["sales_key", *keys]})
    # Joins that may shuffle the fact come first, those that add the fewest columns leading, while its rows are narrow.
    for name in sorted(used, key=lambda n: (STAR[n][2], len(dims[n].columns))):
        fk, dk, small = STAR[name]
        dim = dims[name].withColumnRenamed(dk, fk).withColumn(fk, F.unhex(fk))
        out = out.join(F.broadcast(dim) if small else dim, fk, "left")
    # Fact columns first, then each dimension's attributes; surrogate keys other than
    # sales_key are dropped.
    return star_except(out.withColumn("sales_key", F.lower(F.hex("sales_key"))).select(*fact.columns, *attrs), *keys)


def order_attributes(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orders with the attributes of their customer, card and ship-to address, found by natural ids."""
    for name, own in (("credit_card", "creditcardid"), ("address", "shiptoaddressid"), ("customer", "customerid")):
        orders = _with_dimension(orders, name, own, dims[name])
    return orders


def line_attributes(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Order lines with the attributes of their product, status and order date, found by natural ids."""
    for name, own in (("product", "productid"), ("order_status", "status"), ("date", F.to_date("orderdate"))):
        lines = _with_dimension(lines, name, own, F.broadcast(dims[name]))
    return lines


def _with_dimension(rows: DataFrame, name: str, own: str | Column, dim: DataFrame) -> DataFrame:
    """Rows with a dimension's columns, each named ``dimension.column``. Ids match where their hashed keys would: null
    equals null."""
    own = rows[own] if isinstance(own, str) else own
    dim = dim.select(*[F.col(c).alias(f"{name}.{c}") for c in dim.columns if c != STAR[name][1]])
    return rows.join(dim, own.eqNullSafe(F.col(f"`{name}.{NATURAL_IDS[name]}`")), "left")


def wide_columns(dims: dict[str, DataFrame]) -> list[Column]:
    """The columns of ``obt_sales``, taken from order lines with all attributes."""
    attrs = [(name, c) for name in STAR for c in dims[name].columns if c != STAR[name][1]]
    return [*fact_measures(), *[F.col(f"`{name}.{c}`").alias(c) for name, c in attrs]]


def star_dimensions(t: dict[str, DataFrame], names=tuple(STAR)) -> dict[str, DataFrame]:
    """Build the requested dimensions from the export tables."""
    makers = {
        "product": lambda: dim_product(t["products"], t["product_subcategories"]),
        "customer": lambda: dim_customer(t["shoppers"]),
        "credit_card": lambda: dim_credit_card(t["order_headers"], t["credit_cards"]),
        "address": lambda: dim_address(t["addresses"], t["provinces"]),
        "order_status": lambda: dim_order_status(t["order_headers"]),
        "date": lambda: dim_date(order_calendar(t["order_headers"])),
    }
    return {n: makers[n]() for n in names}


def order_year(year: int) -> Column:
    """Orders whose order date falls in ``year``, as a range the Parquet scan can use to
    skip row groups (the calendar day of an order is its order date)."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("orderdate") >= lo) & (F.col("orderdate") < hi)


def sales_wide(spark: SparkSession, data_dir: str, dims=tuple(STAR),
               orders_where: Column | None = None) -> DataFrame:
    """The wide sales table from the export in ``data_dir``, with the named dimensions.

    ``orders_where`` restricts the fact to some orders before any join (dimensions are
    still built from all rows), so a report on one year reads and joins only that year.
    """
    t = sales_tables(spark, data_dir)
    headers = t["order_headers"] if orders_where is None else t["order_headers"].where(orders_where)
    return obt_sales(fct_sales(headers, t["order_details"]), star_dimensions(t, dims))


def run_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = sales_tables(spark, data_dir)
    return dim_product(t["products"], t["product_subcategories"])


def run_dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    t = sales_tables(spark, data_dir)
    return dim_address(t["addresses"], t["provinces"])


def run_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_customer(sales_tables(spark, data_dir)["shoppers"])


def run_dim_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    t = sales_tables(spark, data_dir)
    return dim_credit_card(t["order_headers"], t["credit_cards"])


def run_dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_order_status(sales_tables(spark, data_dir)["order_headers"])


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_date(order_calendar(sales_tables(spark, data_dir)["order_headers"]))


def run_fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = sales_tables(spark, data_dir)
    return fct_sales(t["order_headers"], t["order_details"])


def run_obt_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_wide(spark, data_dir)


# Declared column tests: model -> (columns tested unique and not null, not-null only).
WAREHOUSE_TESTS = {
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


def model_tests(model: str, df: DataFrame) -> list[DataFrame]:
    from stockroom.operators.quality import check_not_null, check_unique
    unique, not_null = WAREHOUSE_TESTS[model]
    tests = [check_not_null(df, model, unique + not_null)]
    tests += [check_unique(df, model, [c]) for c in unique]
    return tests


def build_warehouse(spark: SparkSession, data_dir: str, warehouse_root: str,
                    schema: str = "marts") -> DataFrame:
    """Build and store every model in dependency order, then run all declared tests.

    Dimensions and the fact are stored first; the wide table is built from the stored
    models. Every test runs even when others fail, and failures are reported as rows
    (model, column_name, test, failures) rather than raised.
    """
    from stockroom.operators.quality import run_tests
    from stockroom.operators.store import materialize
    t = sales_tables(spark, data_dir)
    dims = star_dimensions(t)
    names = {"product": "dim_product", "customer": "dim_customer",
             "credit_card": "dim_credit_card", "address": "dim_address",
             "order_status": "dim_order_status", "date": "dim_date"}
    from concurrent.futures import ThreadPoolExecutor

    # The dimensions and the fact depend only on the export, so they are stored as
    # concurrent jobs; the wide table waits for all of them.
    models = {names[n]: df for n, df in dims.items()}
    models["fct_sales"] = fct_sales(t["order_headers"], t["order_details"])
    with ThreadPoolExecutor(max_workers=4) as pool:
        done = dict(zip(models, pool.map(
            lambda name: materialize(models[name], warehouse_root, name, "table", schema), models)))
    stored = {n: done[names[n]] for n in dims}
    fact = done["fct_sales"]
    wide = materialize(obt_sales(fact, stored), warehouse_root, "obt_sales", "table", schema)
    models = {names[n]: df for n, df in stored.items()} | {"fct_sales": fact, "obt_sales": wide}
    tests = [t for m in WAREHOUSE_TESTS for t in model_tests(m, models[m])]
    return run_tests(tests)


def run_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from stockroom import session
    return build_warehouse(spark, data_dir, session.scratch_dir(spark, "warehouse"))


def run_obt_sales_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sales table, stored as a table and read back."""
    from stockroom import session
    from stockroom.operators.store import materialize
    return materialize(sales_wide(spark, data_dir), session.scratch_dir(spark, "obt"),
                       "obt_sales", "table", "marts")


def incremental_fact(spark: SparkSession, order_headers: DataFrame, order_details: DataFrame,
                     table_root: str, state_path: str, upper: str | None = None) -> Merged | None:
    """Transform only orders changed since the last run and upsert them by sales_key.

    Orders with modifieddate at or after the recorded high-water mark (and before
    ``upper`` when given) are transformed with their lines and upserted. The new mark
    (``upper``, or the newest change seen) is recorded after the write. Orders changed at
    exactly that time are read again by the next run, as more of them may still arrive;
    rows already stored change nothing. Returns what the merge did, if there were orders.
    """
    from stockroom import session
    state = session.read_text_file(spark, state_path)
    mark = json.loads(state)["mark"] if state else None
    changed = order_headers
    if mark is not None:
        changed = changed.where(F.col("modifieddate") >= F.lit(mark).cast("timestamp_ntz"))
    if upper is not None:
        changed = changed.where(F.col("modifieddate") < F.lit(upper).cast("timestamp_ntz"))
    newest = changed.agg(F.max("modifieddate").alias("m")).first()["m"]
    if newest is None:
        return None
    merged = KeyedTable(spark, table_root, ["sales_key"]).upsert(fct_sales(changed, order_details), [F.lit(0)])
    session.write_text_file(spark, state_path, json.dumps({"mark": upper or newest.isoformat(sep=" ")}))
    return merged


def run_incremental_fct_sales(spark: SparkSession, data_dir: str,
                              first_upper: str = "2024-07-01 00:00:00") -> DataFrame:
    """First run: orders changed before ``first_upper``; second run: everything since."""
    from stockroom import session
    t = sales_tables(spark, data_dir)
    work = session.scratch_dir(spark, "incremental_fct_sales")
    root, state = f"{work}/fct_sales", f"{work}/state/high_water_mark.json"
    incremental_fact(spark, t["order_headers"], t["order_details"], root, state, first_upper)
    incremental_fact(spark, t["order_headers"], t["order_details"], root, state)
    return KeyedTable(spark, root, ["sales_key"]).read()


def sales_lines(spark: SparkSession, data_dir: str, dims=tuple(STAR),
                orders_where: Column | None = None) -> DataFrame:
    """The rows of the wide sales table, joined on natural ids instead of hashed keys.

    Each surrogate key is a one-to-one hash of its natural id, so joining on the id finds
    the same dimension row while hashing nothing per line and comparing 8-byte ids
    instead of 32-character strings. Statuses join null-safe, because a NULL status has
    a dimension row of its own (the key of NULL). The date attributes are computed from
    the order date, since the calendar spans every order date by construction. Columns
    are named as in ``obt_sales``; attributes of a missing dimension row are NULL.
    """
    t = sales_tables(spark, data_dir)
    headers = t["order_headers"] if orders_where is None else t["order_headers"].where(orders_where)
    h = headers.select("salesorderid", F.col("customerid").alias("_customerid"),
                       F.col("creditcardid").alias("_creditcardid"),
                       F.col("shiptoaddressid").alias("_addressid"),
                       F.col("status").alias("_status"), "orderdate")
    d = t["order_details"].select("salesorderid", "salesorderdetailid",
                                  F.col("productid").alias("_productid"), "unitprice", "orderqty")
    out = (d.join(h, "salesorderid", "inner")
           .withColumn("revenue", F.col("unitprice") * F.col("orderqty")))
    if "product" in dims:
        p = dim_product(t["products"], t["product_subcategories"]).drop("product_key")
        out = out.join(F.broadcast(p), out["_productid"] == p["productid"], "left")
    if "customer" in dims:
        c = dim_customer(t["shoppers"]).drop("customer_key")
        out = out.join(c, out["_customerid"] == c["customerid"], "left")
    if "credit_card" in dims:
        cc = dim_credit_card(t["order_headers"], t["credit_cards"]).drop("creditcard_key")
        out = out.join(cc, out["_creditcardid"] == cc["creditcardid"], "left")
    if "address" in dims:
        a = dim_address(t["addresses"], t["provinces"]).drop("address_key")
        out = out.join(a, out["_addressid"] == a["addressid"], "left")
    if "order_status" in dims:
        s = dim_order_status(t["order_headers"]).drop("order_status_key")
        out = out.join(F.broadcast(s), out["_status"].eqNullSafe(s["order_status"]), "left")
    if "date" in dims:
        out = _with_calendar(out.withColumn("date_day", F.to_date("orderdate")))
    return out.drop("_productid", "_customerid", "_creditcardid", "_addressid", "_status",
                    "orderdate")


def _with_calendar(df: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return (df.withColumn("prior_date_day", F.date_sub(d, 1))
            .withColumn("next_date_day", F.date_add(d, 1))
            .withColumn("prior_year_date_day", F.add_months(d, -12))
            .withColumn("prior_year_over_year_date_day", F.date_sub(d, 364))
            .withColumn("day_of_week", (F.dayofweek(d) + 5) % 7 + 1)
            .withColumn("day_of_week_name", F.date_format(d, "EEEE"))
            .withColumn("day_of_month", F.dayofmonth(d))
            .withColumn("day_of_year", F.dayofyear(d)))
