"""Stored tables: one Parquet dataset per table name below a data folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The sales database export, keyed by table name."""
    names = ["order_headers", "order_details", "products", "product_subcategories",
             "provinces", "addresses", "shoppers", "credit_cards"]
    return {n: read_table(spark, data_dir, n) for n in names}


def scan(spark: SparkSession, source: str) -> DataFrame:
    """Read a stored model by name, a Parquet path, or the result of a SQL query."""
    text = source.lstrip().lower()
    if text.startswith(("select ", "with ")):
        return spark.sql(source)
    if re.fullmatch(r"[A-Za-z_][\w.]*", source) and spark.catalog.tableExists(source):
        return spark.table(source)
    return spark.read.parquet(source)
