import gzip
import hashlib
import json
import re

import duckdb
import pytest


def py_rows(data: bytes) -> int:
    lines = len(re.findall(rb"\r\n|\r|\n", data))
    if data and data[-1:] not in (b"\n", b"\r"):
        lines += 1
    return max(lines - 1, 0)


def table_files(data_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT path, content FROM '{data_dir}/landing_files.parquet'").fetchall()


def brute_verify(data_dir):
    rx = re.compile(r"^(landing/namespace=([^/]*)/table=([^/]*)/run_date=([^/]*)/batch_id=([^/]*))/(.+)$")
    batches = {}
    for p, c in table_files(data_dir):
        m = rx.match(p)
        if m:
            batches.setdefault(m.groups()[1:5], {})[m.group(6)] = c
    out = []
    for b, files in batches.items():
        raw = files.get("manifest.json")
        try:
            doc = json.loads(raw.decode("utf-8")) if raw is not None else None
        except (UnicodeDecodeError, json.JSONDecodeError):
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("files"), list):
            continue
        listed = {}
        for e in doc["files"]:
            listed.setdefault(re.sub(r"^parts/", "", e["path"]), e)
        present = {}
        for rel, c in sorted(files.items()):
            if rel.startswith("parts/"):
                name = re.sub(r"\.gz$", "", rel[len("parts/"):])
                present.setdefault(name, gzip.decompress(c) if rel.endswith(".gz") else c)
        for name in set(listed) | set(present):
            e, c = listed.get(name), present.get(name)
            both = e is not None and c is not None
            out.append((*b, name, e is not None, c is not None,
                        (e["size"] == len(c)) if both else None,
                        (e["md5"] == hashlib.md5(c).hexdigest()) if both else None,
                        (e["rows"] == py_rows(c)) if both else None))
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


def test_compressed_copies_hold_the_same_bytes(spark, tmp_path):
    from stockroom.operators.landing import compress_batches
    folder = "landing/namespace=n/table=t/run_date={0}/batch_id=b{0}/parts/"
    old, new = folder.format("20250101"), folder.format("20250102")
    contents = {f"{old}a.csv": b"k\n1\n", f"{old}b.csv": b"k\n2\n", f"{old}b.csv.gz": gzip.compress(b"k\n3\n"),
                f"{old}empty.csv": b"", f"{old}note.txt": b"x", f"{new}a.csv": b"k\n4\n"}
    files = spark.createDataFrame([(p, len(c), None, bytearray(c)) for p, c in contents.items()],
                                  "path string, size bigint, modified_at timestamp_ntz, content binary")
    marks = spark.createDataFrame([("n", "t", "20250101", "b20250101", True), ("n", "t", "20250102", "b20250102", False)],
                                  "namespace string, table_name string, run_date string, batch_id string, compress boolean")
    found = {r.path: tuple(r)[1:] for r in compress_batches(files, marks, str(tmp_path)).collect()}
    md5 = {text: hashlib.md5(text).hexdigest() for text in (b"k\n1\n", b"k\n2\n", b"k\n3\n", b"")}
    assert found == {f"{old}a.csv": (f"{old}a.csv.gz", True, 4, md5[b"k\n1\n"], md5[b"k\n1\n"]),
                     f"{old}b.csv": (f"{old}b.csv.gz", False, 4, md5[b"k\n2\n"], md5[b"k\n3\n"]),
                     f"{old}empty.csv": (f"{old}empty.csv.gz", True, 0, md5[b""], md5[b""])}
    written = {str(p.relative_to(tmp_path)): gzip.decompress(p.read_bytes()) for p in tmp_path.rglob("*.gz")}
    assert written == {f"{old}a.csv.gz": b"k\n1\n", f"{old}empty.csv.gz": b""}
