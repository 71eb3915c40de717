"""Bulk reads and writes of warehouse tables through JDBC, in parallel.

Reads split a numeric column's range into ``num_partitions`` slices, one query per task;
writes go out from every partition with batched inserts. The database, its driver and
its URL are the caller's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, properties: dict[str, str] | None = None,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``partition_column``.

    Without ``bounds`` the column's minimum and maximum are fetched first with one small
    pushed-down aggregate query.
    """
    props = dict(properties or {})
    if bounds is None:
        q = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1] + 1, numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               num_partitions: int | None = None, batch_size: int = 10000,
               properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table`` from ``num_partitions`` parallel connections."""
    out = df if num_partitions is None else df.repartition(num_partitions)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))
