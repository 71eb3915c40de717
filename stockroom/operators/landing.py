"""Landing-zone jobs over a DataFrame of files (see ``stockroom.sources.files``).

Landed batches live at ``landing/namespace=N/table=T/run_date=D/batch_id=B/`` with a
``manifest.json`` and ``parts/*.csv`` or ``parts/*.csv.gz``. A batch's identity comes from
its folder path; folders ending ``.tmp`` (unfinished) or ``.bak`` (superseded) are never
loadable. Every job here is an aggregation over file rows, so the work is spread over the
cluster and only one row per batch or file comes out; retention jobs return a plan and
move or delete nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import data_row_count
from stockroom.sources.files import uncompressed

BATCH_PATH = r"^landing/namespace=([^/]*)/table=([^/]*)/run_date=([^/]*)/batch_id=([^/]*)/(.+)$"
BATCH_COLS = ["namespace", "table_name", "run_date", "batch_id"]
MANIFEST_KEYS = ["namespace", "table", "run_date", "batch_id", "files"]
MANIFEST_FILES = "struct<files: array<struct<path: string, size: bigint, md5: string, rows: bigint>>>"


def batch_files(files: DataFrame) -> DataFrame:
    """File rows below a batch folder, with the batch identity and ``rel``, the path
    inside the batch folder."""
    p = F.col("path")
    out = files.where(p.rlike(BATCH_PATH))
    for i, name in enumerate(BATCH_COLS + ["rel"], start=1):
        out = out.withColumn(name, F.regexp_extract(p, BATCH_PATH, i))
    return out


def loadable(batch_id: str | Column = "batch_id") -> Column:
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return ~(b.endswith(".tmp") | b.endswith(".bak"))


def is_part(rel: str = "rel") -> Column:
    return F.col(rel).startswith("parts/")


def is_csv_part(rel: str = "rel") -> Column:
    r = F.col(rel)
    return is_part(rel) & (r.endswith(".csv") | r.endswith(".csv.gz"))


def batch_catalog(files: DataFrame) -> DataFrame:
    """One row per batch folder: identity, loadable, manifest present, part files and bytes."""
    return (batch_files(files.select("path", "size"))
            .groupBy(*BATCH_COLS)
            .agg(F.max(F.col("rel") == "manifest.json").alias("has_manifest"),
                 F.count_if(is_part()).alias("part_files"),
                 F.coalesce(F.sum(F.when(is_part(), F.col("size"))), F.lit(0)).alias("part_bytes"))
            .select(*BATCH_COLS, loadable().alias("loadable"), "has_manifest",
                    F.col("part_files").cast("bigint"), F.col("part_bytes").cast("bigint")))


def _manifests(files: DataFrame) -> DataFrame:
    m = batch_files(files).where(F.col("rel") == "manifest.json")
    return m.select(*BATCH_COLS, F.col("content").cast("string").alias("manifest"),
                    F.is_valid_utf8(F.col("content").cast("string")).alias("utf8"))


def validate_batches(files: DataFrame) -> DataFrame:
    """One row per problem found in a batch folder; a clean batch has none.

    Checks run in order and the first three stop the batch's checks: no manifest, no
    part files, manifest not valid UTF-8 JSON. Otherwise each absent top-level manifest
    key is a problem (a key holding null is present; a JSON value that is not an object
    lacks all keys), and so is the absence of any .csv or .csv.gz part.
    """
    shape = (batch_files(files.select("path"))
             .groupBy(*BATCH_COLS)
             .agg(F.max(F.col("rel") == "manifest.json").alias("has_manifest"),
                  F.max(is_part()).alias("has_parts"),
                  F.max(is_csv_part()).alias("has_csv")))
    m = _manifests(files)
    both = shape.join(m, BATCH_COLS, "left")
    parsed_ok = F.col("utf8") & (
        F.try_parse_json("manifest").isNotNull() | F.json_object_keys("manifest").isNotNull())  # keys may repeat
    keys = F.coalesce(F.json_object_keys("manifest"), F.array().cast("array<string>"))
    missing = F.transform(F.array_except(F.array(*[F.lit(k) for k in MANIFEST_KEYS]), keys),
                          lambda k: F.concat(F.lit("missing key: "), k))
    content_problems = F.concat(missing, F.when(F.col("has_csv"), F.array())
                                .otherwise(F.array(F.lit("no csv"))).cast("array<string>"))
    problems = (F.when(~F.col("has_manifest"), F.array(F.lit("missing manifest")))
                .when(~F.col("has_parts"), F.array(F.lit("missing parts")))
                .when(~F.coalesce(parsed_ok, F.lit(False)), F.array(F.lit("broken manifest")))
                .otherwise(content_problems))
    return both.select(*BATCH_COLS, F.explode(problems).alias("problem"))


def valid_batches(files: DataFrame) -> DataFrame:
    """Loadable batch folders with no problem at all."""
    cat = batch_catalog(files).where("loadable").select(*BATCH_COLS)
    return cat.join(validate_batches(files).select(*BATCH_COLS).distinct(), BATCH_COLS, "left_anti")


def promote_batch(files: DataFrame) -> DataFrame:
    """Per (namespace, table): the loadable batch with part files and the greatest run
    date, then batch id (as text), with its number of CSV parts."""
    per_batch = (batch_files(files.select("path"))
                 .where(loadable())
                 .groupBy(*BATCH_COLS)
                 .agg(F.count_if(is_part()).alias("parts"),
                      F.count_if(is_csv_part()).alias("part_files"))
                 .where(F.col("parts") > 0))
    best = (per_batch.groupBy("namespace", "table_name")
            .agg(F.max(F.struct("run_date", "batch_id", "part_files")).alias("b")))
    return best.select("namespace", "table_name", "b.run_date", "b.batch_id",
                       F.col("b.part_files").cast("bigint").alias("part_files"))


def resolve_batch(files: DataFrame, namespace: str, table: str, run_date: str | None = None,
                  batch_id: str | None = None) -> tuple[str, str]:
    """The batch a load should read: the named one, else the greatest batch id of the
    given run date, else the promoted batch. A batch that does not exist is an error."""
    cands = (batch_catalog(files)
             .where((F.col("namespace") == namespace) & (F.col("table_name") == table)
                    & F.col("loadable") & (F.col("part_files") > 0)))
    if run_date is not None:
        cands = cands.where(F.col("run_date") == run_date)
    if batch_id is not None:
        cands = cands.where(F.col("batch_id") == batch_id)
    top = cands.agg(F.max(F.struct("run_date", "batch_id")).alias("b")).first()
    if top is None or top["b"] is None:
        raise LookupError(f"no landed batch for {namespace}.{table} "
                          f"run_date={run_date} batch_id={batch_id}")
    return top["b"]["run_date"], top["b"]["batch_id"]


def landing_retention(files: DataFrame, as_of: dt.datetime, keep: int = 3,
                      compress_after_days: int = 60, delete_after_days: int = 90) -> DataFrame:
    """Clean-up plan per batch folder: protected, compress, delete.

    The newest ``keep`` folders of each table (by folder path text, .tmp and .bak
    included) are protected. A folder is marked for compression when its run date (at
    midnight) is before ``as_of`` minus ``compress_after_days`` and it holds a .csv part,
    protected or not; for deletion when unprotected and before ``as_of`` minus
    ``delete_after_days``. An unparseable run date is never marked but still ranks.
    """
    per_batch = (batch_files(files.select("path"))
                 .groupBy(*BATCH_COLS)
                 .agg(F.max(is_part() & F.col("rel").endswith(".csv")).alias("has_csv")))
    folder = F.concat(F.lit("run_date="), F.col("run_date"), F.lit("/batch_id="), F.col("batch_id"))
    rank = F.row_number().over(Window.partitionBy("namespace", "table_name")
                               .orderBy(folder.desc()))
    day = F.try_to_date(F.col("run_date"), "yyyyMMdd").cast("timestamp_ntz")
    compress_before = F.lit(as_of - dt.timedelta(days=compress_after_days)).cast("timestamp_ntz")
    delete_before = F.lit(as_of - dt.timedelta(days=delete_after_days)).cast("timestamp_ntz")
    ranked = per_batch.withColumn("protected", rank <= keep).withColumn("_day", day)
    return ranked.select(
        *BATCH_COLS, "protected",
        F.coalesce((F.col("_day") < compress_before) & F.col("has_csv"), F.lit(False)).alias("compress"),
        F.coalesce(~F.col("protected") & (F.col("_day") < delete_before), F.lit(False)).alias("delete"))


def file_retention(files: DataFrame, as_of: dt.datetime, retention_days: int = 60,
                   archive_root: str | None = "archive/") -> DataFrame:
    """Plan for exported CSVs (csv/<folder>/.../*.csv) not modified within the retention
    period: archive under ``archive_root`` with the same relative path, or delete when no
    archive root is given. A dry run is the default: nothing is moved here."""
    p = F.col("path")
    old = files.where(p.rlike(r"^csv/.+/[^/]+$") & p.endswith(".csv")
                      & (F.col("modified_at") < F.lit(as_of - dt.timedelta(days=retention_days))
                         .cast("timestamp_ntz")))
    if archive_root is None:
        return old.select("path", F.lit("delete").alias("action"),
                          F.lit(None).cast("string").alias("destination"))
    return old.select("path", F.lit("archive").alias("action"),
                      F.concat(F.lit(archive_root), F.expr("substring(path, 5)")).alias("destination"))


def file_entries(files: DataFrame) -> DataFrame:
    """Size, lower-case hex MD5 and data-row count (physical lines minus one) per file."""
    return files.select("path", F.octet_length("content").cast("bigint").alias("size"),
                        F.md5("content").alias("md5"), data_row_count("content").alias("rows"))


def build_manifest(files: DataFrame, prefixes: tuple[str, ...] = ("drop/", "csv/")) -> DataFrame:
    """Manifest entries for every file below the given top-level folders."""
    cond = F.lit(False)
    for pre in prefixes:
        cond = cond | F.col("path").startswith(pre)
    return file_entries(files.where(cond))


def manifest_documents(entries: DataFrame, folder: Column) -> DataFrame:
    """One manifest JSON per folder: a ``files`` array of entries sorted by path.

    The array holds one small struct per file of the folder, the unit a manifest describes.
    """
    return (entries.withColumn("folder", folder)
            .groupBy("folder")
            .agg(F.sort_array(F.collect_list(F.struct("path", "size", "md5", "rows"))).alias("files"))
            .select("folder", F.to_json(F.struct("files")).alias("manifest")))


def verify_manifests(files: DataFrame) -> DataFrame:
    """Reconcile each batch's manifest with the files in its parts folder.

    One row per file listed or present ('parts/x.csv' matches x.csv or x.csv.gz). For
    files both listed and present, size, MD5 and row count of the uncompressed bytes are
    compared with the entry; otherwise those checks are NULL.
    """
    m = _manifests(files).withColumn("_m", F.from_json("manifest", MANIFEST_FILES))
    m = m.where(F.col("_m.files").isNotNull())
    listed = (m.select(*BATCH_COLS, F.explode("_m.files").alias("e"))
              .select(*BATCH_COLS, F.regexp_replace("e.path", r"^parts/", "").alias("file"),
                      F.col("e.size").alias("l_size"), F.col("e.md5").alias("l_md5"),
                      F.col("e.rows").alias("l_rows"))
              .dropDuplicates(BATCH_COLS + ["file"]))
    parts = batch_files(files).where(is_part()).join(m.select(*BATCH_COLS), BATCH_COLS, "left_semi")
    present = (file_entries(uncompressed(parts.select("path", "content")))
               .join(parts.select("path", *BATCH_COLS, "rel"), "path")
               .select(*BATCH_COLS,
                       F.regexp_replace(F.regexp_replace("rel", r"^parts/", ""), r"\.gz$", "").alias("file"),
                       "size", "md5", "rows")
               .dropDuplicates(BATCH_COLS + ["file"]))
    both = (listed.withColumn("listed", F.lit(True))
            .join(present.withColumn("present", F.lit(True)), BATCH_COLS + ["file"], "full"))
    lp = F.coalesce("listed", F.lit(False)) & F.coalesce("present", F.lit(False))
    return both.select(
        *BATCH_COLS, "file",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("present", F.lit(False)).alias("present"),
        F.when(lp, F.coalesce(F.col("l_size") == F.col("size"), F.lit(False))).alias("size_ok"),
        F.when(lp, F.coalesce(F.col("l_md5") == F.col("md5"), F.lit(False))).alias("md5_ok"),
        F.when(lp, F.coalesce(F.col("l_rows") == F.col("rows"), F.lit(False))).alias("rows_ok"))


def compress_batches(files: DataFrame, marks: DataFrame, out_root: str) -> DataFrame:
    """Write gzip copies of the .csv parts of batches marked for compression.

    For each part P ending .csv of a marked batch: when P.gz already exists nothing is
    written; otherwise P.gz, holding P's bytes, is written below ``out_root`` (a new
    location; nothing is removed in place). The check reads every gzip copy back and
    reports the MD5 of its decompressed bytes next to the original's size and MD5.
    Loads read .csv and .csv.gz alike, ordering files by the name without .gz.
    """
    from stockroom.sources.files import gzip_files

    marked = marks.where(F.col("compress")).select(*BATCH_COLS)
    parts = (batch_files(files).where(is_part() & F.col("rel").endswith(".csv"))
             .join(marked, BATCH_COLS, "left_semi").select("path", "content"))
    gz = files.where(F.col("path").endswith(".gz")).select(
        F.col("path").alias("gz_path"), F.col("content").alias("gz_content"))
    both = parts.withColumn("gz_path", F.concat("path", F.lit(".gz"))).join(gz, "gz_path", "left")
    base = both.select("path", "gz_path", F.octet_length("content").cast("bigint").alias("size"),
                       F.md5("content").alias("md5"), "content", "gz_content")
    existing = (base.where(F.col("gz_content").isNotNull())
                .withColumn("content", F.col("gz_content")))
    from stockroom.sources.files import gunzip
    kept = existing.select("path", "gz_path", F.lit(False).alias("written"), "size", "md5",
                           F.md5(gunzip("content")).alias("gz_md5"))
    fresh = gzip_files(base.where(F.col("gz_content").isNull()).select("path", "content"), out_root)
    new = (base.where(F.col("gz_content").isNull()).select("path", "gz_path", "size", "md5")
           .join(fresh, "path")
           .select("path", "gz_path", F.lit(True).alias("written"), "size", "md5", "gz_md5"))
    return kept.unionByName(new)
