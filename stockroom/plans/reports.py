"""Sales reports over the wide sales table, and report-style queries over the export.

Each report takes its parameters as values (never spliced into SQL text) and returns a
DataFrame; money is summed as exact decimal and shares are computed in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import period_start
from stockroom.functions.keys import natural_key, sequence_key
from stockroom.functions.text import like
import re

from stockroom.plans.marts import order_year, sales_lines
from stockroom.sources.tables import read_table


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, NULL counting as one (a report's filter menu)."""
    return df.select(col).distinct()


def monthly_sales(obt: DataFrame, category: str = "%", year: str = "%") -> DataFrame:
    """Sales per month and category for categories and years matching LIKE patterns,
    largest first. A NULL category never matches, not even '%'."""
    day = F.col("date_day")
    return (obt.where(like("product_category_name", category)
                      & like(F.date_format(day, "yyyy"), year))
            .groupBy(F.trunc(day, "month").alias("month"),
                     F.col("product_category_name").alias("category"))
            .agg(F.sum("revenue").alias("sales_usd"))
            .select("month", "sales_usd", "category")
            .orderBy(F.col("sales_usd").desc_nulls_last(), "month", "category"))


def revenue_breakdown(obt: DataFrame, year: int) -> DataFrame:
    """One year's revenue by category, subcategory, order status and ship-to country."""
    dims = ["product_category_name", "product_subcategory_name", "order_status_name",
            "country_name"]
    return (obt.where(F.year("date_day") == year)
            .groupBy(*dims)
            .agg(F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("salesorderid").alias("orders")))


# The ways in which a year's revenue is broken down, each with its columns.
BREAKDOWNS = {
    "product": ("product_category_name", "product_subcategory_name"),
    "customer": ("customerid", "fullname", "storename"),
    "status": ("order_status_name",),
    "place": ("country_name", "state_name", "city_name"),
}


def annual_revenue_report(obt: DataFrame, year: int) -> DataFrame:
    """One year's revenue broken down by product, by customer, by order status and by place.

    Each breakdown sums to the year's revenue, as missing names form groups of their own.
    Columns of the other breakdowns are NULL. One scan feeds all breakdowns.
    """
    cols = [c for names in BREAKDOWNS.values() for c in names]
    sets = [[F.col(c) for c in names] for names in BREAKDOWNS.values()]
    first = {name: names[0] for name, names in BREAKDOWNS.items()}
    which = F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(name)) for name, c in first.items()])
    return (obt.where(F.year("date_day") == year).groupingSets(sets, *[F.col(c) for c in cols])
            .agg(which.alias("breakdown"), F.sum("revenue").alias("revenue"))
            .select("breakdown", *cols, "revenue"))


def product_period_sales(obt: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per (period start, product)."""
    return (obt.where(F.col("date_day").isNotNull())
            .groupBy(period_start(grain, "date_day").alias("period"), "productid")
            .agg(F.sum("revenue").alias("sales")))


def _by_sales(partition: str) -> Window:
    # Ties in sales are broken by the smaller product id, so ranks are repeatable.
    return Window.partitionBy(partition).orderBy(F.col("sales").desc(), F.col("productid").asc())


def share_of_total(obt: DataFrame, grain: str = "month") -> DataFrame:
    """Each product's share of its period's sales (NULL when the period sums to zero)."""
    sales = product_period_sales(obt, grain)
    total = F.sum("sales").over(Window.partitionBy("period"))
    share = F.when(total != 0, F.col("sales").cast("double") / total.cast("double"))
    return sales.select(F.col("period").alias("month"), "productid",
                        F.col("sales").alias("revenue"), share.alias("share"))


def rank_in_period(obt: DataFrame, top_n: int = 5, grain: str = "month") -> DataFrame:
    """The ``top_n`` best-selling products of each period, numbered 1..n."""
    rn = F.row_number().over(_by_sales("period"))
    return (product_period_sales(obt, grain).withColumn("sales_rank", rn)
            .where(F.col("sales_rank") <= top_n)
            .select(F.col("period").alias("month"), "sales_rank", "productid",
                    F.col("sales").alias("revenue")))


def top_products_report(obt: DataFrame, time_grain: str = "month", top_n: int = 3) -> DataFrame:
    """One row per period: the top products' ids, sales and share of all sales.

    The share divides by the sales of all products in the period, not just the top ones.
    Ranks a period cannot fill are NULL.
    """
    sales = product_period_sales(obt, time_grain)
    totals = sales.groupBy("period").agg(F.sum("sales").alias("total"))
    ranked = (sales.withColumn("r", F.row_number().over(_by_sales("period")))
              .where(F.col("r") <= top_n)
              .join(totals, "period"))
    pct = F.when(F.col("total") != 0,
                 F.col("sales").cast("double") / F.col("total").cast("double"))
    aggs = []
    for i in range(1, top_n + 1):
        hit = F.col("r") == i
        aggs += [F.max(F.when(hit, F.col("productid"))).alias(f"top_{i}_product_id"),
                 F.max(F.when(hit, F.col("sales"))).alias(f"top_{i}_sales"),
                 F.max(F.when(hit, pct)).alias(f"top_{i}_sales_pct")]
    return ranked.groupBy("period").agg(*aggs)


def period_rollup(obt: DataFrame) -> DataFrame:
    """Weekly, monthly and quarterly metrics in one table keyed by (period_type, start).

    Lines are first summed to order grain (an order falls on one day and has one
    customer), then each order is placed in its three periods and summed again, so the
    second shuffle carries one row per order and period rather than one per line. Order
    ids are unique among headers, so counting the order-grain rows counts distinct
    orders, and only the customer count needs a distinct aggregate.
    """
    per_order = (obt.where(F.col("date_day").isNotNull())
                 .groupBy("date_day", "salesorderid", "customerid")
                 .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    periods = F.array(*[F.struct(F.lit(g).alias("period_type"),
                                 period_start(g, "date_day").alias("period_start_date"))
                        for g in ("week", "month", "quarter")])
    return (per_order.select(F.explode(periods).alias("p"), "salesorderid", "customerid",
                             "revenue", "lines")
            .groupBy("p.period_type", "p.period_start_date")
            # The order-grain sums add up to the same exact total as summing the lines.
            .agg(F.sum("revenue").cast("decimal(35,4)").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.countDistinct("customerid").alias("customers")))


def moving_average(df: DataFrame, group: str, order: str, value: str, rows: int = 3,
                   name: str = "moving_avg") -> DataFrame:
    """Trailing mean over the row and the ``rows`` - 1 rows before it in each group.

    Rows, not time units: a gap in ``order`` is skipped, and the first rows use a
    shorter frame. NULL values are ignored by the mean.
    """
    w = Window.partitionBy(group).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, F.avg(F.col(value).cast("double")).over(w))


def country_growth(obt: DataFrame) -> DataFrame:
    """Yearly revenue per ship-to country with its trailing three-row moving average."""
    yearly = (obt.where(F.col("country_name").isNotNull() & F.col("date_day").isNotNull())
              .groupBy("country_name", F.year("date_day").alias("year"))
              .agg(F.sum("revenue").alias("revenue")))
    return moving_average(yearly, "country_name", "year", "revenue")


def order_rollup(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Order lines summarised to order grain and attached to every header.

    The lines are aggregated before the join, so the join sees one row per order; the
    aggregate's hash partitioning on the order id is reused by the join. settled_date is
    the ship date, else the due date, else the order date plus seven days.
    """
    per_order = (order_details.groupBy("salesorderid")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(F.col("unitprice") * F.col("orderqty")).alias("total_revenue"),
                      F.max("unitprice").alias("max_unitprice"),
                      F.avg("orderqty").alias("avg_orderqty")))
    settled = F.coalesce(F.col("shipdate"), F.col("duedate"),
                         F.col("orderdate") + F.expr("INTERVAL 7 DAYS"))
    return (order_headers.select("salesorderid", "customerid", "status", "shipdate", "duedate",
                                 "orderdate")
            .join(per_order, "salesorderid", "left")
            .select("salesorderid", "customerid", "status",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    "total_revenue", "max_unitprice", "avg_orderqty",
                    settled.alias("settled_date")))


def sort_limit(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position (a top-k report).

    Spark plans this as a per-partition top-k followed by one merge of n rows per
    partition, so the sort never sees the whole table.
    """
    top = df.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order))
    return top.select(pos.alias("position"), *columns)


def union_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Ratings and tags as one activity list; every row kept, duplicates included."""
    r = ratings.select(F.lit("rating").alias("kind"), "userid", "movieid",
                       F.col("rated_at").alias("at"))
    t = tags.select(F.lit("tag").alias("kind"), "userid", "movieid",
                    F.col("tagged_at").alias("at"))
    return r.unionByName(t)


def customer_keys(shoppers: DataFrame) -> DataFrame:
    """Gap-free incrementing customer keys and a territory-customer natural key."""
    seq = sequence_key(shoppers.select("customerid", "territoryid"), ["customerid"],
                       "customer_seq")
    return seq.select("customerid", "customer_seq",
                      natural_key("territoryid", "customerid").alias("natural_key"))


# Jobs over a data folder holding the export tables.

def run_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(sales_lines(spark, data_dir, ("product",)), "product_category_name")


def exact_year(pattern: str) -> int | None:
    """The year a LIKE pattern names when it holds no wildcard, else None."""
    return int(pattern) if re.fullmatch(r"\d{4}", pattern) else None


def run_monthly_sales(spark: SparkSession, data_dir: str, category: str = "%",
                      year: str = "2024") -> DataFrame:
    y = exact_year(year)
    obt = sales_lines(spark, data_dir, ("product", "date"),
                     order_year(y) if y is not None else None)
    return monthly_sales(obt, category, year)


def run_revenue_breakdown(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    obt = sales_lines(spark, data_dir, ("product", "address", "order_status", "date"),
                     order_year(year))
    return revenue_breakdown(obt, year)


def run_annual_revenue_report(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    obt = sales_lines(spark, data_dir, ("product", "customer", "address", "order_status", "date"),
                      order_year(year))
    return annual_revenue_report(obt, year)


def run_top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_report(sales_lines(spark, data_dir, ("product", "date")), "month", 3)


def run_rank_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_in_period(sales_lines(spark, data_dir, ("product", "date")), 5)


def run_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_of_total(sales_lines(spark, data_dir, ("product", "date")))


def run_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_rollup(sales_lines(spark, data_dir, ("customer", "date")))


def run_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_growth(sales_lines(spark, data_dir, ("address", "date")))


def run_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rollup(read_table(spark, data_dir, "order_headers"),
                        read_table(spark, data_dir, "order_details"))


def run_sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "order_headers")
    return sort_limit(orders, [F.col("totaldue").desc(), F.col("salesorderid").asc()], 10,
                      ["salesorderid", "customerid", "orderdate", "totaldue"])


def run_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_activity(read_table(spark, data_dir, "rating_rows"),
                          read_table(spark, data_dir, "tag_rows"))


def run_sequence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_keys(read_table(spark, data_dir, "shoppers"))
