"""Ingestion from a landing folder tree: land drop files as batches, validate and
promote them, and load every valid batch into keyed text tables.

A tree holds ``drop/namespace=N/table=T/*.csv`` (files waiting to be landed) and
``landing/namespace=N/table=T/run_date=D/batch_id=B/{manifest.json,parts/*}`` (landed
batches). Only file metadata and batch identities pass through the driver; records are
read, merged and written by the executors.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import session
from stockroom.functions.text import data_row_count
from stockroom.operators.landing import (BATCH_COLS, batch_files, is_csv_part, is_part, loadable, resolve_batch,
                                         valid_batches, validate_batches)
from stockroom.operators.merge import dedupe_last_wins, drop_null_keys, upsert
from stockroom.operators.store import KeyedTable, snapshot_table
from stockroom.sources.csv import HeaderError, data_columns, header_frame, read_csv_text, repair_records
from stockroom.sources.files import write_files

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """How one landed table loads: its key, encoding, preamble lines and load mode.

    In ``upsert`` mode a row replaces the stored row with its key. In ``replace`` mode a batch
    replaces all rows that share ``replace_keys`` with one of its rows.
    """
    namespace: str
    table: str
    key: tuple[str, ...]
    encoding: str = "utf-8"
    skip_rows: int = 0
    mode: str = "upsert"
    replace_keys: tuple[str, ...] = ()

    def __post_init__(self):
        if self.mode not in ("upsert", "replace"):
            raise ValueError(f"unknown load mode: {self.mode}")
        if self.mode == "replace" and not self.replace_keys:
            raise ValueError(f"{self.namespace}.{self.table}: replace mode needs replace keys")


# The tables of the landing zone and their keys (key parts as named in the CSV headers).
TABLE_SPECS = [
    TableSpec("cinema", "ratings", ("userId", "movieId")),
    TableSpec("cinema", "tags", ("userId", "movieId", "timestamp")),
    TableSpec("cinema", "links", ("movieId",)),
    TableSpec("cinema", "movies", ("movieId",)),
    TableSpec("partner", "titles_jp", ("movieId",), "cp932", 2),
]


def spec_for(namespace: str, table: str) -> TableSpec:
    for s in TABLE_SPECS:
        if (s.namespace, s.table) == (namespace, table):
            return s
    raise LookupError(f"no table spec for {namespace}.{table}")


def list_tree(spark: SparkSession, root: str, spec: TableSpec | None = None) -> DataFrame:
    """Files of a landing tree, or of one table's batches, as (path, size, modified_at, content);
    content is read for manifests only, straight from the files, and is NULL for the rest."""
    base = session.qualify(spark, root).rstrip("/") + "/"
    table = f"landing/namespace={spec.namespace}/table={spec.table}" if spec else "landing/namespace=*/table=*"
    below = f"{table}/" if spec else ""
    rows = [(below + rel, size, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None))
            for rel, size, ms in session.list_tree_meta(spark, f"{root.rstrip('/')}/{below}")]
    listing = spark.createDataFrame(rows, "path string, size bigint, modified_at timestamp_ntz")
    if not any(r[0].endswith("/manifest.json") for r in rows):
        return listing.withColumn("content", F.lit(None).cast("binary"))
    # One glob for all manifests, so the read lists folders once instead of per path.
    pattern = f"{root.rstrip('/')}/{table}/run_date=*/batch_id=*/manifest.json"
    content = (spark.read.format("binaryFile").load(pattern)
               .select(F.expr(f"substring(path, {len(base) + 1})").alias("path"), "content"))
    return listing.join(content, "path", "left")


def batch_parts(files: DataFrame, batches: DataFrame) -> DataFrame:
    """The CSV part files (.csv and .csv.gz) of the given batches."""
    return (batch_files(files.select("path")).where(is_csv_part())
            .join(batches.select(*BATCH_COLS), BATCH_COLS, "left_semi"))


def read_batches(spark: SparkSession, root: str, parts: list[str], spec: TableSpec,
                 keep_raw: bool = False) -> DataFrame:
    """Records of landed part files with load-order lineage: run date, batch id, the
    file name without .gz, and the position within the file."""
    paths = [f"{root.rstrip('/')}/{p}" for p in sorted(parts)]
    df = read_csv_text(spark, paths, root, encoding=spec.encoding, skip_rows=spec.skip_rows,
                       keep_raw=keep_raw, record_numbers=keep_raw)
    rx = r"run_date=([^/]*)/batch_id=([^/]*)/parts/(.*?)(\.gz)?$"
    return (df.withColumn("_run_date", F.regexp_extract("source_file", rx, 1))
            .withColumn("_batch_id", F.regexp_extract("source_file", rx, 2))
            .withColumn("_name", F.regexp_extract("source_file", rx, 3)))


LOAD_ORDER = ["_run_date", "_batch_id", "_name", "_blk", "_mid"]


def keyed_rows(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The records with a whole key, as their data columns and their place in load order."""
    cols = data_columns(records)
    missing = [k for k in (*spec.key, *spec.replace_keys) if k not in cols]
    if missing:
        raise HeaderError(f"{spec.namespace}.{spec.table}: key columns {missing} not in {cols}")
    return drop_null_keys(records, list(spec.key)).select(*cols, *LOAD_ORDER)


def last_replacements(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """What is left after each batch in turn has replaced all rows that share its replace keys.

    Each replace key keeps the rows of the last batch that has any, so one pass finds them.
    """
    batch = F.struct("_run_date", "_batch_id")
    last = rows.groupBy(*spec.replace_keys).agg(F.max(batch).alias("_last"))
    return dedupe_last_wins(rows.join(last, list(spec.replace_keys)).where(batch == F.col("_last")).drop("_last"),
                            list(spec.key), LOAD_ORDER).drop(*LOAD_ORDER)


def stored_table(spark: SparkSession, spec: TableSpec, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, spec.replace_keys or spec.key)


def load_records(records: DataFrame, spec: TableSpec, table_root: str | None = None,
                 auto_add_columns: bool = True) -> DataFrame:
    """Load records into the stored table, or into an empty one that is not stored."""
    rows = keyed_rows(records, spec)
    if spec.mode == "replace":
        rows = last_replacements(rows, spec)
        if table_root is None:
            return rows
        table = stored_table(records.sparkSession, spec, table_root)
        table.replace(rows)
        return table.read()
    if table_root is None:
        return upsert(None, rows, list(spec.key), LOAD_ORDER)
    table = stored_table(records.sparkSession, spec, table_root)
    table.upsert(rows, LOAD_ORDER, auto_add_columns)
    return table.read()


def valid_table_batches(files: DataFrame, spec: TableSpec) -> DataFrame:
    return valid_batches(files).where((F.col("namespace") == spec.namespace)
                                      & (F.col("table_name") == spec.table))


def skipped_batches(files: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Batch folders (of one table, or of all) that are not loaded, with the reason."""
    b = batch_files(files.select("path")).select(*BATCH_COLS).distinct()
    if spec is not None:
        b = b.where((F.col("namespace") == spec.namespace) & (F.col("table_name") == spec.table))
    problems = validate_batches(files).groupBy(*BATCH_COLS).agg(
        F.concat_ws("; ", F.sort_array(F.collect_set("problem"))).alias("problems"))
    reason = (F.when(F.col("batch_id").endswith(".tmp"), F.lit("unfinished (.tmp)"))
              .when(F.col("batch_id").endswith(".bak"), F.lit("superseded (.bak)"))
              .otherwise(F.col("problems")))
    return (b.join(problems, BATCH_COLS, "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select(*BATCH_COLS, "reason"))


def load_landed(spark: SparkSession, root: str, spec: TableSpec, table_root: str | None = None,
                snapshot_root: str | None = None, snapshot_date: str | None = None,
                since: str | None = None) -> DataFrame:
    """Load every valid landed batch of one table into a keyed text table.

    Unfinished (.tmp), superseded (.bak) and invalid batches are skipped and logged;
    .csv and .csv.gz parts read alike; headers are unioned by name. With ``since`` only
    batches with run_date >= since (as text) are read: a replay, upserted in one merge
    into the stored table, which is not emptied first. With ``table_root`` the result is
    stored as a new table version and optionally snapshotted.
    """
    # The listing is one small row per file (contents only for manifests); it is kept in
    # memory while the batch checks below run over it several times.
    files = list_tree(spark, root, spec).persist()
    try:
        for r in skipped_batches(files, spec).collect():
            log.warning("skipping batch %s/%s: %s", r["run_date"], r["batch_id"], r["reason"])
        chosen = valid_table_batches(files, spec)
        if since is not None:
            chosen = chosen.where(F.col("run_date") >= since)
        parts = [r["path"] for r in batch_parts(files, chosen).collect()]
    finally:
        files.unpersist()
    return load_parts(spark, root, spec, parts, table_root, snapshot_root, snapshot_date)


def load_parts(spark: SparkSession, root: str, spec: TableSpec, parts: list[str], table_root: str | None = None,
               snapshot_root: str | None = None, snapshot_date: str | None = None) -> DataFrame:
    """Load the given part files. Without any, the table stays as it is; one not yet stored has no rows."""
    if parts:
        stored = load_records(read_batches(spark, root, parts, spec), spec, table_root)
    else:
        stored = stored_table(spark, spec, table_root).read() if table_root else None
        if stored is None:
            return spark.createDataFrame([], ", ".join(f"`{k}` string" for k in spec.key))
    if snapshot_root:
        snapshot_table(stored, snapshot_root,
                       snapshot_date or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d"),
                       spec.table)
    return stored


def named_parts(spark: SparkSession, root: str, spec: TableSpec, run_date: str | None = None,
                batch_id: str | None = None) -> tuple[str, str, list[str]]:
    """Run date, id and part files of the named batch, else of the greatest one that fits. None is an error."""
    files = list_tree(spark, root, spec).persist()
    try:
        run_date, batch_id = resolve_batch(files, spec.namespace, spec.table, run_date, batch_id)
        this = (F.col("run_date") == run_date) & (F.col("batch_id") == batch_id)
        parts = batch_files(files.select("path")).where(this & is_csv_part()).collect()
        return run_date, batch_id, sorted(r["path"] for r in parts)
    finally:
        files.unpersist()


def load_named_batch(spark: SparkSession, root: str, spec: TableSpec, table_root: str, run_date: str,
                     batch_id: str | None = None) -> DataFrame:
    """Load one landed batch again into the stored table, as when an earlier delivery is restored.

    Its rows replace stored ones with their keys, also those of later batches. Without ``batch_id``
    the run date's greatest is taken; a batch that does not exist is an error.
    """
    return load_parts(spark, root, spec, named_parts(spark, root, spec, run_date, batch_id)[2], table_root)


def promoted_rows(spark: SparkSession, root: str, spec: TableSpec, run_date: str | None = None,
                  batch_id: str | None = None) -> DataFrame:
    """Records of the batch a load should read (the named one, else the greatest run date
    and batch id), with lineage: run_date, batch_id, source_file and source_row. A batch
    that does not exist is an error."""
    rd, bid, parts = named_parts(spark, root, spec, run_date, batch_id)
    paths = [f"{root.rstrip('/')}/{p}" for p in parts]
    df = read_csv_text(spark, paths, root, encoding=spec.encoding, skip_rows=spec.skip_rows,
                       record_numbers=True)
    return df.select(F.lit(rd).alias("run_date"), F.lit(bid).alias("batch_id"), "source_file",
                     "source_row", *data_columns(df))


def evolve_schema(spark: SparkSession, root: str, spec: TableSpec,
                  auto_add_columns: bool = True) -> DataFrame:
    """How the table's column list grows over its valid batches: each column with its
    position and the batch that first brought it.

    Batches are taken in (run date, batch id) order and files in name order; a column's
    place is its first appearance in that order, then its position in that header. With
    ``auto_add_columns`` off, only the first header's columns are kept and the others
    are reported in a warning.
    """
    files = list_tree(spark, root, spec).persist()
    try:
        parts = batch_parts(files, valid_table_batches(files, spec)).collect()
    finally:
        files.unpersist()
    base = root.rstrip("/")
    meta = spark.createDataFrame(
        [(f"{base}/{r['path']}", r["run_date"], r["batch_id"], r["rel"].removesuffix(".gz"))
         for r in parts], "path string, run_date string, batch_id string, name string")
    heads = header_frame(spark, [f"{base}/{r['path']}" for r in parts], spec.encoding,
                         spec.skip_rows) if parts else None
    if heads is None:
        return spark.createDataFrame([], "column_name string, position int, first_batch_id string")
    cols = (heads.join(meta, "path").select("run_date", "batch_id", "name",
                                            F.posexplode("header").alias("pos", "column_name")))
    first = (cols.groupBy("column_name")
             .agg(F.min(F.struct("run_date", "batch_id", "name", "pos")).alias("f")))
    if not auto_add_columns:
        opening = first.agg(F.min(F.struct("f.run_date", "f.batch_id", "f.name")).alias("o")).first()["o"]
        keep = ((F.col("f.run_date") == opening["run_date"]) & (F.col("f.batch_id") == opening["batch_id"])
                & (F.col("f.name") == opening["name"]))
        dropped = [r["column_name"] for r in first.where(~keep).select("column_name").collect()]
        if dropped:
            log.warning("ignoring new columns %s (auto_add_columns is off)", dropped)
        first = first.where(keep)
    # One row per distinct column name: a window over them all is small by construction.
    order = Window.orderBy("f.run_date", "f.batch_id", "f.name", "f.pos")
    return first.select("column_name", F.row_number().over(order).alias("position"),
                        F.col("f.batch_id").alias("first_batch_id"))


def new_batch_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%SZ") + "_" + uuid.uuid4().hex[:8]


def drop_folders(spark: SparkSession, drop_root: str,
                 only: tuple[str, str] | None = None) -> DataFrame:
    """Drop files (path, namespace, table_name, name, size, content) below ``drop/``.

    The listing comes from the file system, so empty files are included; contents are
    read by the executors.
    """
    base = session.qualify(spark, drop_root).rstrip("/") + "/"
    rx = r"^drop/namespace=([^/]*)/table=([^/]*)/([^/]+)$"
    ns, tb = only if only is not None else ("*", "*")
    found = session.glob_files(spark, f"{drop_root.rstrip('/')}/drop/namespace={ns}/table={tb}/*")
    listing = spark.createDataFrame([(p[len(base):],) for p in found], "path string")
    if not found:
        return listing.select("path", *[F.lit(None).cast(t).alias(c) for c, t in
                                        [("namespace", "string"), ("table_name", "string"),
                                         ("name", "string"), ("size", "bigint"),
                                         ("content", "binary")]])
    rel = F.expr(f"substring(path, {len(base) + 1})")
    content = spark.read.format("binaryFile").load(found).select(rel.alias("path"), "content")
    return (listing.join(content, "path", "left")
            .withColumn("content", F.coalesce("content", F.lit(b"").cast("binary")))
            .where(F.col("path").rlike(rx))
            .select("path", F.regexp_extract("path", rx, 1).alias("namespace"),
                    F.regexp_extract("path", rx, 2).alias("table_name"),
                    F.regexp_extract("path", rx, 3).alias("name"),
                    F.octet_length("content").cast("bigint").alias("size"), "content"))


def landed_checksums(spark: SparkSession, landing_root: str) -> DataFrame | None:
    """(namespace, table_name, name, md5) of every file listed in a landed manifest."""
    found = session.glob_files(
        spark, f"{landing_root.rstrip('/')}/landing/namespace=*/table=*/run_date=*/batch_id=*/manifest.json")
    if not found:
        return None
    rx = r"/landing/namespace=([^/]*)/table=([^/]*)/run_date=[^/]*/batch_id=[^/]*/manifest.json$"
    docs = spark.read.format("binaryFile").load(found).select(
        F.regexp_extract("path", rx, 1).alias("namespace"),
        F.regexp_extract("path", rx, 2).alias("table_name"),
        F.from_json(F.col("content").cast("string"),
                    "struct<files: array<struct<path: string, md5: string>>>").alias("m"))
    return (docs.select("namespace", "table_name", F.explode("m.files").alias("e"))
            .select("namespace", "table_name",
                    F.regexp_replace("e.path", r"^parts/", "").alias("name"),
                    F.col("e.md5").alias("md5")).distinct())


def land_drop_files(spark: SparkSession, drop_root: str, landing_root: str, run_date: str,
                    now: dt.datetime | None = None, dry_run: bool = False,
                    source: str = "manual", skip_landed: bool = False,
                    parallel: int = 4, only: tuple[str, str] | None = None) -> DataFrame:
    """Land each drop folder's files byte for byte as a new batch with a manifest.

    Files are copied by the executors into ``batch_id=<id>.tmp/parts/``; the manifest
    (sizes, MD5s, data-row counts, sorted by path) is written last, and the folder is
    then published under its final name by one rename, so a partial batch is never
    loadable. A dry run returns the same summary and writes nothing. Landing the same
    source again makes another batch.
    """
    drops = drop_folders(spark, drop_root, only).withColumn("md5", F.md5("content"))
    already = landed_checksums(spark, landing_root) if skip_landed else None
    if already is not None:
        drops = drops.join(already, ["namespace", "table_name", "name", "md5"], "left_anti")
    entries = drops.select("namespace", "table_name", "name", "size",
                           "md5", data_row_count("content").alias("rows"))
    summary = (entries.groupBy("namespace", "table_name")
               .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
                    F.sum("rows").alias("rows"),
                    F.sort_array(F.collect_list(F.struct(
                        F.concat(F.lit("parts/"), F.col("name")).alias("path"), "size", "md5",
                        "rows"))).alias("entries"))
               .collect())
    def land(r):
        bid = new_batch_id(now)
        row = (r["namespace"], r["table_name"], run_date, bid, r["files"], r["bytes"], r["rows"])
        if dry_run:
            return row
        folder = (f"landing/namespace={r['namespace']}/table={r['table_name']}/"
                  f"run_date={run_date}/batch_id={bid}")
        tmp = f"{landing_root.rstrip('/')}/{folder}.tmp"
        write_files(folder_copies(spark, drop_root, r["namespace"], r["table_name"],
                                  [e["path"] for e in r["entries"]], [e["size"] for e in r["entries"]]),
                    tmp).count()
        manifest = {"namespace": r["namespace"], "table": r["table_name"], "run_date": run_date,
                    "batch_id": bid, "source": source,
                    "extracted_at": (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "encoding": spec_encoding(r["namespace"], r["table_name"]),
                    "files": [e.asDict() for e in r["entries"]], "notes": "landed from drop folder"}
        session.write_text_file(spark, f"{tmp}/manifest.json", json.dumps(manifest, indent=2))
        session.rename(spark, tmp, f"{landing_root.rstrip('/')}/{folder}")
        return row

    # Folders are independent batches: copy up to ``parallel`` of them at once.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(summary)))) as pool:
        out = list(pool.map(land, summary))
    return spark.createDataFrame(out, "namespace string, table_name string, run_date string, "
                                      "batch_id string, files bigint, bytes bigint, rows bigint")


def folder_copies(spark: SparkSession, drop_root: str, namespace: str, table: str,
                  parts: list[str], sizes: list[int]) -> DataFrame:
    """(path under the batch folder, content) for one drop folder's files, reading only
    those files; empty files, which the binary reader skips, are added as empty content."""
    folder = f"{drop_root.rstrip('/')}/drop/namespace={namespace}/table={table}"
    names = [p[len("parts/"):] for p in parts]
    base = session.qualify(spark, folder).rstrip("/") + "/"
    full = [f"{folder}/{n}" for n, size in zip(names, sizes) if size > 0]
    empty = spark.createDataFrame([(f"parts/{n}", bytearray()) for n, size in zip(names, sizes)
                                   if size == 0], "path string, content binary")
    if not full:
        return empty
    read = spark.read.format("binaryFile").load(full).select(
        F.concat(F.lit("parts/"), F.expr(f"substring(path, {len(base) + 1})")).alias("path"),
        "content")
    return read.unionByName(empty)


def spec_encoding(namespace: str, table: str) -> str:
    try:
        return spec_for(namespace, table).encoding
    except LookupError:
        return "utf-8"


def split_wide(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records cut back to header width where the surplus is empty, records still too
    wide to load, which are set aside)."""
    r = repair_records(records)
    return r.where(~F.col("too_wide")), r.where(F.col("too_wide"))


def rejected(wide: DataFrame) -> DataFrame:
    """Records set aside as too wide: file, record number, the header's fields and the record's, uncut."""
    return wide.select("source_file", "source_row", F.col("_width").alias("header_fields"), F.col("_fields").alias("fields"))


def rejected_records(spark: SparkSession, drop_root: str, quarantine: str,
                     specs: list[TableSpec] = TABLE_SPECS) -> DataFrame:
    """Every record of the drop folders that is still wider than its header after the repair.

    The records are written below ``quarantine`` and read back. Columns are taken by position, so
    folders whose headers cannot be loaded are looked through as well.
    """
    known = {(s.namespace, s.table): s for s in specs}
    found = session.glob_files(spark, f"{drop_root.rstrip('/')}/drop/namespace=*/table=*/*.csv")
    folders: dict[tuple[str, str], list[str]] = {}
    for path in found:
        namespace, table = (part.split("=", 1)[1] for part in path.split("/")[-3:-1])
        folders.setdefault((namespace, table), []).append(path)
    for (namespace, table), paths in folders.items():
        spec = known.get((namespace, table), TableSpec(namespace, table, ()))
        records = read_csv_text(spark, paths, None, spec.encoding, spec.skip_rows, record_numbers=True, keep_raw=True,
                                by_name=False)
        if "_width" in records.columns:
            rejected(split_wide(records)[1]).select(
                F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"),
                F.element_at(F.split("source_file", "/"), -1).alias("source_file"), "source_row", "header_fields",
                "fields").write.mode("append").parquet(quarantine)
    schema = ("namespace string, table_name string, source_file string, source_row bigint, header_fields int, "
              "fields array<string>")
    return spark.read.schema(schema).parquet(quarantine) if folders else spark.createDataFrame([], schema)


def load_repaired(spark: SparkSession, landing_root: str, parts: list[str], spec: TableSpec, table_root: str,
                  quarantine: str) -> DataFrame:
    """Load landed part files after the trailing-comma repair; records still too wide go to ``quarantine``.

    Returns all records read, those set aside included.
    """
    records = read_batches(spark, landing_root, parts, spec, keep_raw=True)
    good, wide = split_wide(records)
    good = good.drop("fields", "changed", "too_wide", "_fields", "_m")
    keyed_rows(good, spec)  # nothing is set aside for a table that cannot load
    rejected(wide).write.mode("overwrite").parquet(quarantine)
    load_records(good, spec, table_root)
    return records


def run_ingest_flow(spark: SparkSession, drop_root: str, landing_root: str, table_root: str,
                    spec: TableSpec, run_date: str, snapshot_root: str | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Land the drop folder of one table as a batch, validate it (stop on any problem,
    leaving the table unchanged), promote it, upsert it and snapshot the table.

    Records still wider than their header are set aside under ``table_root/_rejected``.
    With no drop files the flow does nothing and returns the current table.
    """
    table = stored_table(spark, spec, table_root)
    landed = land_drop_files(spark, drop_root, landing_root, run_date, now,
                             only=(spec.namespace, spec.table)).collect()
    if not landed:
        return table.read()
    bid = landed[0]["batch_id"]
    files = list_tree(spark, landing_root, spec)
    this = (F.col("run_date") == run_date) & (F.col("batch_id") == bid)
    problems = validate_batches(files).where(this).collect()
    if problems:
        log.error("batch %s failed validation: %s", bid, [p["problem"] for p in problems])
        return table.read()
    parts = [r["path"] for r in batch_files(files.select("path")).where(this & is_csv_part()).collect()]
    load_repaired(spark, landing_root, parts, spec, table_root, f"{table.root}/_rejected/batch_id={bid}")
    stored = stored_table(spark, spec, table_root).read()
    if snapshot_root:
        snapshot_table(stored, snapshot_root, run_date, spec.table)
    return stored


def loaded_batches(spark: SparkSession, tables_root: str) -> set[str]:
    """Ids of the landed batches that earlier sweeps have loaded, from one small file for each."""
    return {path.rsplit("/", 1)[1] for path in session.glob_files(spark, f"{tables_root.rstrip('/')}/_loaded/*/*/*")}


def sweep_drop_folders(spark: SparkSession, drop_root: str, landing_root: str, tables_root: str,
                       run_date: str, now: dt.datetime | None = None,
                       specs: list[TableSpec] = TABLE_SPECS, parallel: int = 4) -> DataFrame:
    """Land and load every drop folder that holds files, each into its own table.

    Files already landed with the same name and checksum are not landed again. Then every landed
    batch that no sweep has loaded yet is upserted, oldest first, and noted as loaded; so a sweep
    that stopped between the two steps is made good by the next one. Per folder with batches to
    load: their files, data records (after preamble and header), distinct keys loaded, and 'ok', or
    'failed' when it fails validation or lacks a key column. One folder's failure does not stop the
    others, and its batches stay due. Records still wider than their header are set aside under
    ``tables_root/_rejected``. Up to ``parallel`` folders are loaded at once.
    """
    land_drop_files(spark, drop_root, landing_root, run_date, now, skip_landed=True, parallel=parallel)
    done, tables = loaded_batches(spark, tables_root), tables_root.rstrip("/")
    files = list_tree(spark, landing_root).persist()
    try:
        failed = {r["batch_id"] for r in validate_batches(files).select("batch_id").distinct().collect()}
        landed = batch_files(files.select("path")).where(loadable() & is_part()).select(
            *BATCH_COLS, "path", is_csv_part().alias("csv")).collect()
    finally:
        files.unpersist()
    due: dict[tuple[str, str], list] = {}
    for r in landed:
        if r["batch_id"] not in done:
            due.setdefault((r["namespace"], r["table_name"]), []).append(r)
    known = {(s.namespace, s.table): s for s in specs}

    def one(folder: tuple[str, str]) -> tuple:
        rows, spec, name = due[folder], known.get(folder), "/".join(folder)
        batches = sorted({(r["run_date"], r["batch_id"]) for r in rows})
        try:
            if spec is None:
                raise ValueError("no table spec")
            if failed & {b for _, b in batches}:
                raise ValueError("a batch failed validation")
            records = load_repaired(spark, landing_root, [r["path"] for r in rows if r["csv"]], spec,
                                    f"{tables}/{name}", f"{tables}/_rejected/{name}/batch_id={batches[-1][1]}")
            good = split_wide(records)[0]
            keys = F.count_distinct(*[F.when(good[k] != "", good[k]) for k in spec.key])
            counts = good.agg(keys.alias("keys")).first()["keys"], records.count()
            for _, batch_id in batches:
                session.write_text_file(spark, f"{tables}/_loaded/{name}/{batch_id}", "")
            return (*folder, len(rows), counts[1], counts[0], "ok")
        except (HeaderError, ValueError) as e:
            log.error("folder %s failed: %s", name, e)
            return (*folder, len(rows), None, None, "failed")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(due)))) as pool:
        out = list(pool.map(one, sorted(due)))
    return spark.createDataFrame(out, "namespace string, table_name string, files bigint, "
                                      "records bigint, keys bigint, status string")
