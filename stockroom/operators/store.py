"""Table storage on Parquet: keyed tables, dated snapshots and materialized models."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import session
from stockroom.operators.merge import dedupe_last_wins, evolve_columns, require_columns, stored_spelling

#: Folders of a new keyed table. A merge rewrites those that its changed keys fall into, so a large
#: table wants many: about one for each 256 MB.
PARTS = 32
PART = "_part"
LAYOUT = "_layout.json"


class Merged(NamedTuple):
    """What a merge did: folders written, rows inserted and rows changed."""

    folders: int
    inserted: int
    changed: int


class KeyedTable:
    """A table with one row for each key, kept in folders by a hash of the key.

    A merge compares the new rows with the folders that their keys belong to, and rewrites only
    folders in which something changes, with Spark's dynamic partition overwrite. Until Spark
    commits that write the old files stay in place, so a stopped merge leaves the table readable;
    running it again completes it. The columns and the number of folders are kept in a small file
    beside them. One writer at a time is assumed, and rows read before a merge must be read again.

    A new table can keep rows with one value of the column ``near`` together, if a key never changes
    its value there. Rows dealt out by that column with ``deal`` can then be merged without moving.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str] | tuple[str, ...], parts: int = PARTS,
                 near: str | None = None):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        layout = session.read_text_file(spark, f"{self.root}/{LAYOUT}")
        layout = json.loads(layout) if layout else {"parts": parts, "schema": None}
        self.parts, self.near = layout["parts"], layout.get("near") if layout["schema"] else near
        self.schema = layout["schema"] and T.StructType.fromJson(layout["schema"])

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField(PART, T.IntegerType())])).parquet(self.root)

    def read(self) -> DataFrame | None:
        """All rows, or None before the first load."""
        return self._rows().drop(PART) if self.schema else None

    def _placed(self, rows: DataFrame) -> DataFrame:
        if self.near:
            near = F.col(self.near).cast((self.schema or rows.schema)[self.near].dataType)
            return rows.withColumn(PART, F.pmod(F.hash(near), F.lit(self.parts)))
        text = [F.col(f"`{k}`").cast("string") for k in self.keys]
        return rows.withColumn(PART, F.pmod(F.xxhash64(*text), F.lit(self.parts)).cast("int"))

    def _write(self, rows: DataFrame, schema: T.StructType, dealt: bool = False) -> None:
        if schema != self.schema:  # columns without values yet do no harm if the write stops
            self.schema = schema
            session.write_text_file(self.spark, f"{self.root}/{LAYOUT}",
                                    json.dumps({"parts": self.parts, "near": self.near, "schema": schema.jsonValue()}))
        rows = rows if dealt else rows.hint("rebalance", PART)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.root))

    def _whole(self, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """Rows with all columns of ``schema``, those that they lack being null."""
        return rows.select(*[(F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).cast(f.dataType)
                             .alias(f.name) for f in schema], PART)

    def _evolved(self, batch: DataFrame, auto_add_columns: bool) -> tuple[DataFrame, T.StructType]:
        """The batch as the table spells its columns, and the table's columns after it."""
        batch = stored_spelling(batch, self.schema.names)
        kinds = {f.name: f.dataType for f in [*batch.schema, *self.schema]}
        names = evolve_columns(self.schema.names, batch.columns, auto_add_columns)
        return batch, T.StructType([T.StructField(n, kinds[n]) for n in names])

    def _first_load(self, rows: DataFrame, dealt: bool = False) -> Merged:
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        counted = Observation()
        self._write(self._placed(rows).observe(counted, F.count(F.lit(1)).alias("rows")), schema, dealt)
        return Merged(self.parts, counted.get["rows"], 0)

    def upsert(self, batch: DataFrame, order: list, auto_add_columns: bool = True, newest: bool = False,
               changes: str | None = None) -> Merged:
        """Insert new keys and replace the whole row of existing ones.

        Of several rows with one key the last in ``order`` counts. Order columns given by name are not
        stored, unless ``newest`` is set: then they are, and a row replaces a stored one only if it comes
        later in that order, whatever order the batches arrive in. Rows equal to stored ones change
        nothing. The keys of inserted and changed rows are written to the folder ``changes``.
        """
        require_columns(batch, self.keys)
        latest = dedupe_last_wins(batch, self.keys, order)
        if not newest:
            latest = latest.drop(*[c for c in order if isinstance(c, str)])
        if self.schema is None:
            merged = self._first_load(latest)
            if changes:
                self.read().select(*self.keys).write.parquet(changes)
            return merged
        latest, schema = self._evolved(latest, auto_add_columns)
        latest = self._whole(self._placed(latest), schema).persist()
        stored = self._whole(self._rows().where(F.col(PART).isin(self._parts_of(latest))), schema)
        row = F.struct(*[F.col(f"`{n}`") for n in (order if newest else schema.names)])
        differs = row > F.col("_held") if newest else row != F.col("_held")
        new = F.col("_held").isNull()
        changed = (latest.join(stored.select(*self.keys, row.alias("_held")), self.keys, "left")
                   .where(new | differs).select(*latest.columns, new.alias("_new")).persist())
        counts = changed.groupBy(PART).agg(F.count_if("_new").alias("new"), F.count("*").alias("all")).collect()
        if changes:
            changed.select(*self.keys).write.parquet(changes)
        if counts:
            kept = stored.where(F.col(PART).isin([r[PART] for r in counts])).join(
                changed.select(*self.keys), self.keys, "left_anti")
            self._write(kept.unionByName(changed.drop("_new")), schema)
        changed.unpersist()
        latest.unpersist()
        inserted = sum(r["new"] for r in counts)
        return Merged(len(counts), inserted, sum(r["all"] for r in counts) - inserted)

    def deal(self, rows: DataFrame, column: str) -> DataFrame:
        """Rows shuffled by ``column`` into a multiple of the number of folders.

        Spark deals rows out by the same hash that places them in folders, so all rows of a task
        belong to one folder.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(-(-tasks // self.parts) * self.parts, column)

    def upsert_dealt(self, batch: DataFrame, near: str) -> Merged:
        """Insert and replace rows like ``upsert``, for a batch that may be as large as the table.

        The batch has been dealt out by the column ``near`` and has one row for each key. Stored rows are
        shuffled once, to meet it; nothing is shuffled to be written if the table keeps rows together by ``near``.
        """
        require_columns(batch, [*self.keys, near])
        dealt = self.near == near  # else a task's rows belong to many folders
        if self.schema is None:
            return self._first_load(batch, dealt)
        batch, schema = self._evolved(batch, True)
        row = F.struct(*[F.col(f"`{n}`") for n in schema.names])
        both = (self.deal(self._whole(self._rows(), schema), near).withColumn("_new", F.lit(False))
                .unionByName(self._whole(self._placed(batch), schema).withColumn("_new", F.lit(True))))
        versions = Window.partitionBy(near, *self.keys).orderBy(F.desc("_new"))
        merged = (both.withColumns({"_at": F.row_number().over(versions), "_held": F.lead(row).over(versions)})
                  .where("_at = 1")
                  .withColumn("_did", F.when(F.col("_new") & F.col("_held").isNull(), "inserted")
                              .when(F.col("_new") & (row != F.col("_held")), "changed"))
                  .drop("_new", "_at", "_held").persist())
        counts = merged.groupBy(PART).agg(*[F.count_if(F.col("_did") == d).alias(d) for d in ("inserted", "changed")]).where(
            "inserted + changed > 0").collect()
        if counts:
            self._write(merged.where(F.col(PART).isin([r[PART] for r in counts])).drop("_did"), schema, dealt)
        merged.unpersist()
        return Merged(len(counts), sum(r["inserted"] for r in counts), sum(r["changed"] for r in counts))

    def replace(self, batch: DataFrame) -> None:
        """Put the batch's rows in place of all stored rows with their keys; here a key may have several rows."""
        require_columns(batch, self.keys)
        if self.schema is None:
            self._first_load(batch)
            return
        batch, schema = self._evolved(batch, True)
        batch = self._whole(self._placed(batch), schema).persist()
        stored = self._whole(self._rows().where(F.col(PART).isin(self._parts_of(batch))), schema)
        kept = stored.join(batch.select(*self.keys).distinct(), self.keys, "left_anti")
        self._write(kept.unionByName(batch), schema)
        batch.unpersist()

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(PART).distinct().collect()]


def snapshot_table(df: DataFrame, root: str, date: str, name: str) -> str:
    """Export a whole table to ``<root>/<yyyyMMdd>/<name>``; a same-day rerun replaces it."""
    if not re.fullmatch(r"\d{8}", date):
        raise ValueError(f"snapshot date must be yyyyMMdd: {date}")
    path = f"{root.rstrip('/')}/{date}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(df: DataFrame, root: str, name: str, kind: str = "table",
                schema: str | None = None) -> DataFrame:
    """Store a model as a table (Parquet under ``root/schema/name``) or a view, and
    register it under its name for SQL. Returns the stored model."""
    spark = df.sparkSession
    view = name if schema is None else f"{schema.strip()}_{name}"
    if kind == "view":
        df.createOrReplaceTempView(view)
        return df
    if kind != "table":
        raise ValueError(f"unknown materialization: {kind}")
    folder = f"{root.rstrip('/')}/{(schema or 'default').strip()}/{name}"
    df.write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    stored.createOrReplaceTempView(view)
    return stored
