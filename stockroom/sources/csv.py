"""Reading raw CSV files as text tables.

Every column loads as text: an empty field is NULL, ``NA`` stays text and nothing is
trimmed. Quoted fields may hold commas, doubled quotes and line breaks; a UTF-8 byte
order mark is dropped and CRLF equals LF.

Files may disagree on their headers (order, extra columns, repeated names), so values
must bind by name. Headers are read first, on the executors, from the first bytes of
each file only. The files are then grouped by header and each group is scanned once
with Spark's CSV reader and its own column names; the groups are unioned by name. A
name repeated up to k times in some file becomes name_1..name_k everywhere.

Lineage: ``source_file`` (path relative to the root) and the scan position
(``_blk``, ``_mid``), which orders records within a file. When asked, ``source_row`` is
the 1-based record number after the header, computed from one small per-file aggregate
(no window over the data). Records wider or narrower than their header keep their raw
text in ``_raw`` when ``keep_raw`` is set, for repair or setting aside.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import session

# Spark (JVM) names of the encodings we read; cp932 must be Windows-31J, whose table
# decodes characters such as ① that the JVM's plain cp932 garbles.
JAVA_CHARSETS = {"utf-8": "UTF-8", "utf8": "UTF-8", "cp932": "windows-31j",
                 "windows-31j": "windows-31j", "ms932": "windows-31j",
                 "shift_jis": "Shift_JIS", "sjis": "Shift_JIS", "latin-1": "ISO-8859-1",
                 "iso-8859-1": "ISO-8859-1"}
PY_CODECS = {"windows-31j": "cp932", "ms932": "cp932"}

# One field of a record that has a comma put before it. The possessive quantifiers never step
# back, so a record of any width takes linear time and constant stack.
FIELD = ',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# A line with its end; only carriage returns and line feeds end one.
LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")
# Bytes read first when looking for a header; more follow until the header record ends.
HEADER_BYTES = 1 << 16
# Fields that a record may have at most. Spark's reader sets room aside for them, so small files get less.
MOST_FIELDS = 1 << 20
# Columns that readers and loaders add beside the data.
LINEAGE = frozenset(("source_file", "source_row", "_file", "_blk", "_mid", "_first", "_width", "_pos", "_raw",
                     "_rec", "_run_date", "_batch_id", "_name"))


class HeaderError(ValueError):
    pass


def _open_bytes(path: str, limit: int) -> bytes:
    import gzip

    import pyarrow.fs as pafs
    if "://" in path and not path.startswith("file:"):
        fs, p = pafs.FileSystem.from_uri(path)
    else:
        fs, p = pafs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path
    with fs.open_input_stream(p, compression=None) as raw:
        if path.endswith(".gz"):
            with gzip.GzipFile(fileobj=raw) as g:
                return g.read(limit)
        return raw.read(limit)


def data_columns(df: DataFrame) -> list[str]:
    """The columns that came from the files' headers."""
    return [c for c in df.columns if c not in LINEAGE]


def parse_header(text: str, skip_rows: int) -> tuple[list[str] | None, int, bool]:
    """The header after ``skip_rows`` preamble lines, the records up to and with it as a CSV
    reader counts them (blank lines are none), and whether more text follows it."""
    lines = LINE.findall(text.removeprefix("\ufeff"))
    preamble = sum(1 for record in csv.reader(lines[:skip_rows]) if record)
    rest = csv.reader(lines[skip_rows:])
    for record in rest:
        if record:
            record[0] = record[0].removeprefix("\ufeff")
            return record, preamble + 1, skip_rows + rest.line_num < len(lines)
    return None, preamble, False


def header_frame(spark: SparkSession, paths: list[str], encoding: str = "utf-8",
                 skip_rows: int = 0) -> DataFrame:
    """(path, header, records, most) of every file, read by executor tasks from each file's first bytes.

    ``records`` counts the records up to the header. The header is null in a file without one.
    No record of the file has more than ``most`` fields.
    """
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4))
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(n)
    codec = PY_CODECS.get(encoding.lower(), encoding)

    def head(path: str) -> tuple[list[str] | None, int, int]:
        limit = HEADER_BYTES
        while True:
            data = _open_bytes(path, limit)
            header, records, more = parse_header(data.decode(codec, errors="replace"), skip_rows)
            if more or len(data) < limit:
                return header, records, min(len(data) + 1, MOST_FIELDS) if len(data) < limit else MOST_FIELDS
            limit *= 4

    def heads(batches):
        for pdf in batches:
            found = [head(p) for p in pdf["path"]]
            yield pd.DataFrame({"path": pdf["path"]} | {
                name: [f[i] for f in found] for i, name in enumerate(("header", "records", "most"))})

    return listing.mapInPandas(heads, "path string, header array<string>, records long, most int")


def header_groups(heads: DataFrame) -> DataFrame:
    """One row for each distinct header: its columns, records before the data, most fields and files.

    A column has the name it gets in the result, where any file repeats it with its number, and
    ``place``: the file and position that first had it.
    """
    cells = heads.select("path", "records", "most", F.posexplode("header").alias("at", "name"))
    named = Window.partitionBy("name")
    cells = (cells.withColumn("copy", F.row_number().over(Window.partitionBy("path", "name").orderBy("at")))
             .withColumn("copies", F.max("copy").over(named))
             .withColumn("place", F.min(F.struct("path", "at")).over(named)))
    name = F.when(F.col("copies") > 1, F.concat_ws("_", "name", "copy")).otherwise(F.col("name"))
    files = cells.groupBy("path", "records", "most").agg(
        F.sort_array(F.collect_list(F.struct("at", "place", "copy", name.alias("name")))).alias("columns"))
    return files.groupBy("columns", "records").agg(F.max("most").alias("most"),
                                                   F.sort_array(F.collect_list("path")).alias("paths"))


def all_columns(groups: list) -> list[str]:
    """The columns of all headers together, each where it was first seen."""
    columns = [name for _, name in sorted({((*c.place, c.copy), c.name) for g in groups for c in g["columns"]})]
    taken = [c for c in columns if c in LINEAGE]
    if taken:
        raise HeaderError(f"header names {taken} are those of lineage columns")
    seen = Counter(c.lower() for c in columns)
    if len(seen) < len(columns):
        raise HeaderError(f"column names collide: {[c for c in columns if seen[c.lower()] > 1]}")
    return columns


def java_charset(encoding: str) -> str:
    return JAVA_CHARSETS.get(encoding.lower(), encoding)


def _scan(spark: SparkSession, paths: list[str], names: list[str], encoding: str,
          header: bool, keep_raw: bool, multi_line: bool, most: int) -> DataFrame:
    fields = [T.StructField(n, T.StringType()) for n in names]
    if keep_raw:
        fields.append(T.StructField("_raw", T.StringType()))
    reader = (spark.read.schema(T.StructType(fields))
              .option("header", header).option("multiLine", multi_line)
              .option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE")
              .option("maxColumns", max(most, len(names) + 1))
              .option("encoding", java_charset(encoding)))
    if keep_raw:
        reader = reader.option("columnNameOfCorruptRecord", "_raw")
    df = reader.csv(paths)
    # The scan position is taken straight off the scan, before any filter.
    out = df.select("*", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_blk"),
                    F.monotonically_increasing_id().alias("_mid"),
                    F.col(f"`{names[0]}`").alias("_first"))
    if keep_raw:
        out = out.withColumn("_width", F.lit(len(names))).withColumn(
            "_pos", F.array(*[F.coalesce(F.col(f"`{n}`"), F.lit("")) for n in names]))
    return out


def add_record_numbers(df: DataFrame, name: str = "_rec") -> DataFrame:
    """1-based record number within each file, from the scan position.

    Records of one file split are consecutive in one task, so the number is the offset of
    the split within the file plus the distance from the split's first record. Only one
    row per file split is aggregated and joined back.
    """
    splits = (df.groupBy("_file", "_blk")
              .agg(F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (df.join(splits.select("_file", "_blk", "_m0", "_off"), ["_file", "_blk"])
            .withColumn(name, (F.col("_mid") - F.col("_m0") + F.col("_off") + 1).cast("bigint"))
            .drop("_m0", "_off"))


def empty_frame(spark: SparkSession, columns: list[str], record_numbers: bool) -> DataFrame:
    fields = [T.StructField("source_file", T.StringType())]
    if record_numbers:
        fields.append(T.StructField("source_row", T.LongType()))
    fields += [T.StructField(c, T.StringType()) for c in columns]
    fields += [T.StructField("_file", T.StringType()), T.StructField("_blk", T.LongType()),
               T.StructField("_mid", T.LongType()), T.StructField("_first", T.StringType())]
    return spark.createDataFrame([], T.StructType(fields))


def read_csv_text(spark: SparkSession, paths: list[str], root: str | None = None,
                  encoding: str = "utf-8", skip_rows: int = 0, record_numbers: bool = False,
                  keep_raw: bool = False, multi_line: bool = True,
                  columns: list[str] | None = None, by_name: bool = True) -> DataFrame:
    """Read CSV files (``.csv`` and ``.csv.gz`` alike) into one all-text DataFrame.

    Output: ``source_file`` (relative to ``root`` when given), ``source_row`` when
    ``record_numbers`` (or preamble lines must be skipped), the unified columns in
    first-seen order, the lineage columns ``_file``, ``_blk``, ``_mid``, and ``_first``
    (the record's value in its own file's first column). With
    ``keep_raw``, also ``_width`` (the file's header width), ``_pos`` (the fields in file
    order) and ``_raw`` (raw text of records whose width differs from the header). Unless ``by_name``,
    columns are called c0, c1 and so on by their place in each file, whatever the headers say.
    """
    if encoding.lower() not in ("utf-8", "utf8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    groups = []
    if paths:
        heads = header_frame(spark, paths, encoding, skip_rows)
        if not by_name:
            heads = heads.withColumn("header", F.transform("header", lambda _, at: F.concat(F.lit("c"), at)))
        groups = header_groups(heads).collect()
    found = all_columns(groups)
    cols = found if columns is None else columns
    number = record_numbers or skip_rows > 0
    if not groups:
        return empty_frame(spark, cols, number)
    scans = [_scan(spark, g["paths"], [c.name for c in g["columns"]], encoding, skip_rows == 0, keep_raw, multi_line,
                   g["most"]).withColumn("_before", F.lit(g["records"])) for g in groups]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if number:
        df = add_record_numbers(df)
        # With preamble lines the header is a record too: skip both.
        drop = F.col("_before") if skip_rows > 0 else F.lit(0)
        df = df.where(F.col("_rec") > drop).withColumn("source_row", F.col("_rec") - drop)
    base = session.qualify(spark, root).rstrip("/") + "/" if root else None
    src = F.expr(f"substring(_file, {len(base) + 1})") if base else F.col("_file")
    df = df.withColumn("source_file", src)
    lead = ["source_file"] + (["source_row"] if number else [])
    extra = ["_width", "_pos", "_raw"] if keep_raw else []
    return df.select(*lead, *[F.col(f"`{c}`") for c in cols], "_file", "_blk", "_mid", "_first",
                     *extra)


def record_fields(df: DataFrame) -> DataFrame:
    """Add ``_fields`` (every field of the record, empty ones as '') and ``_m`` (their count).

    Records whose width matches the header take the parsed values; the rest are split
    from their raw text on commas outside quotes.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("_raw")), F.lit(FIELD), F.lit(1))
    values = F.transform(tokens, _unquote_field)
    fields = F.when(F.col("_raw").isNull(), F.col("_pos")).otherwise(values)
    return df.withColumn("_fields", fields).withColumn("_m", F.size("_fields"))


def _unquote_field(t: Column) -> Column:
    """A raw CSV field as its value: outer quotes removed, doubled quotes undone."""
    is_quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = t.substr(F.lit(2), F.length(t) - 2)
    return F.when(is_quoted, F.regexp_replace(inner, '""', '"')).otherwise(t)


def repair_records(df: DataFrame) -> DataFrame:
    """Cut records back to header width when every surplus field is empty.

    Adds ``fields`` (after repair), ``changed`` (cut) and ``too_wide`` (still wider than
    the header). Shorter records and records with a non-empty surplus are unchanged.
    """
    df = record_fields(df)
    n, m = F.col("_width"), F.col("_m")
    surplus = F.slice(F.col("_fields"), n + 1, F.greatest(m - n, F.lit(1)))
    all_empty = F.forall(surplus, lambda x: x == F.lit(""))
    changed = (m > n) & all_empty
    return (df.withColumn("changed", changed)
            .withColumn("too_wide", (m > n) & ~all_empty)
            .withColumn("fields", F.when(changed, F.slice(F.col("_fields"), 1, n))
                        .otherwise(F.col("_fields"))))
