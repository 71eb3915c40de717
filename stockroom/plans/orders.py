"""Reports and audits at order grain: customer cohorts, references to missing rows and the weather of each order.

Order lines are summed to orders before any join, so an order, customer or city that holds a large share
of all rows costs one small row for each of its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.sources.tables import read_table, sales_tables
from stockroom.sources.weather import flatten_observations

MONEY = "decimal(35,4)"
#: The columns of each table that refer to rows of another, and the table referred to.
REFERENCES = {
    "order_details": {"salesorderid": "order_headers", "productid": "products"},
    "order_headers": {"customerid": "shoppers", "billtoaddressid": "addresses", "shiptoaddressid": "addresses",
                      "creditcardid": "credit_cards"},
    "products": {"productsubcategoryid": "product_subcategories"},
    "addresses": {"stateprovinceid": "provinces"},
}
#: The column that identifies a row of each table referred to.
ROW_IDS = {"order_headers": "salesorderid", "products": "productid", "shoppers": "customerid", "addresses": "addressid",
           "credit_cards": "creditcardid", "product_subcategories": "productsubcategoryid",
           "provinces": "stateprovinceid"}


def order_revenue(order_details: DataFrame) -> DataFrame:
    """The revenue of each order that has lines: unit price times quantity, as in the sales fact."""
    return order_details.groupBy("salesorderid").agg(
        F.sum(F.col("unitprice") * F.col("orderqty")).cast(MONEY).alias("revenue"))


def customer_cohorts(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """How many of each month's new customers bought in that month and in later ones, and for how much.

    A customer belongs to the month of their first order with lines. Orders without lines don't count.
    """
    month = F.trunc("orderdate", "month")
    bought = (order_headers.select("salesorderid", "customerid", month.alias("month"))
              .join(order_revenue(order_details), "salesorderid")
              .groupBy("customerid", "month").agg(F.sum("revenue").alias("revenue")))
    cohorts = (bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerid")))
               .groupBy("cohort_month", "month")
               .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast(MONEY).alias("revenue")))
    # Everyone in a cohort buys in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def missing_references(tables: dict[str, DataFrame], references: dict[str, dict[str, str]] = REFERENCES,
                       row_ids: dict[str, str] = ROW_IDS) -> DataFrame:
    """Each id that refers to a row which its table lacks, with the number of rows that hold it.

    Every table is read once for all of its references, and counts are taken before ids are compared.
    NULL refers to nothing.
    """
    held, known = None, None
    for table, columns in references.items():
        cells = F.explode(F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("refers_to"),
                                             F.col(column).cast("bigint").alias("missing_id"))
                                    for column, target in columns.items()]))
        counts = (tables[table].select(cells.alias("cell")).select("cell.*").where("missing_id is not null")
                  .groupBy("column_name", "refers_to", "missing_id").agg(F.count("*").alias("row_count"))
                  .select(F.lit(table).alias("table_name"), "*"))
        held = counts if held is None else held.union(counts)
    for table in sorted({target for columns in references.values() for target in columns.values()}):
        ids = tables[table].select(F.lit(table).alias("refers_to"), F.col(row_ids[table]).cast("bigint").alias("missing_id"))
        known = ids if known is None else known.union(ids)
    return held.join(known, ["refers_to", "missing_id"], "left_anti").select(
        "table_name", "column_name", "refers_to", "missing_id", "row_count")


def order_weather(order_headers: DataFrame, order_details: DataFrame, addresses: DataFrame,
                  observations: DataFrame) -> DataFrame:
    """Every order with the mean weather of its ship-to city on the order day.

    Cities match by name, whatever its capitals and surrounding spaces. Orders without an address,
    lines or weather are kept, with NULL for what is missing.
    """
    weather = (observations.groupBy(F.lower(F.trim("city")).alias("place"), F.to_date("time").alias("order_day"))
               .agg(F.count("*").alias("observations"), F.avg("temperature").alias("mean_temperature"),
                    F.avg("wind_speed").alias("mean_wind_speed")))
    cities = addresses.select(F.col("addressid").alias("shiptoaddressid"), F.col("city").alias("city_name"))
    orders = (order_headers.select("salesorderid", "shiptoaddressid", F.to_date("orderdate").alias("order_day"))
              .join(order_revenue(order_details), "salesorderid", "left").join(cities, "shiptoaddressid", "left"))
    return orders.withColumn("place", F.lower(F.trim("city_name"))).join(weather, ["place", "order_day"], "left").select(
        "salesorderid", "order_day", "city_name", F.col("revenue").alias("total_revenue"),
        F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"), "mean_temperature", "mean_wind_speed")


# Jobs over a data folder holding the export tables and weather payloads.

def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, data_dir, "order_headers"), read_table(spark, data_dir, "order_details"))


def run_missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_references(sales_tables(spark, data_dir))


def run_order_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["order_headers", "order_details", "addresses"]
    return order_weather(*[read_table(spark, data_dir, n) for n in names],
                         flatten_observations(read_table(spark, data_dir, "weather_payloads")))
