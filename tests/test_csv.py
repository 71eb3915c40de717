"""CSV reading against Python's csv module on small files the tests write."""

import csv
import gzip
import io

import pytest
from stockroom.sources.csv import HeaderError, read_csv_text
from tests.helpers import rows_of


def write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return path


def py_records(data: bytes, encoding="utf-8", skip_rows=0):
    text = data.decode(encoding)
    text = text[1:] if text.startswith("﻿") else text
    lines = text.splitlines(keepends=True)
    rows = [r for r in csv.reader(io.StringIO("".join(lines[skip_rows:]), newline="")) if r]
    return rows[0], rows[1:]


@pytest.fixture()
def tree(tmp_path):
    root = tmp_path / "tree"
    # Made-up files with deliberately awkward text: a byte-order mark, CRLF, a quoted line
    # break, tripled quotes, a repeated header name, surplus fields, no final newline.
    write(root / "in/a.csv",
          b'\xef\xbb\xbfk,a,a\r\n1,"x\nsecond",y\r\n2,"""artsy""",\r\n3,NA,"q,r"\r\n4,,z,,\r\n5')
    write(root / "in/b.csv", b"b,a,k\nB1,A1,6\nB2,,7")
    write(root / "in/c.csv.gz", gzip.compress(b"k,b\n8,B8\n"))
    write(root / "in/d_empty.csv", b"")
    write(root / "in/e_header.csv", b"k,a\n")
    return root


def test_records_match_python_csv(spark, tree):
    df = read_csv_text(spark, [str(tree / "in/a.csv")], str(tree), record_numbers=True)
    header, recs = py_records((tree / "in/a.csv").read_bytes())
    want = sorted((i + 1, r[0], (r[1] or None) if len(r) > 1 else None)
                  for i, r in enumerate(recs))
    assert sorted(rows_of(df.select("source_row", "k", "a_1"))) == want


@pytest.mark.parametrize("headers", [["a,a", "a_1"], ["Id", "id"]])
def test_headers_whose_columns_collide_are_an_error(spark, tmp_path, headers):
    for i, header in enumerate(headers):
        (tmp_path / f"{i}.csv").write_text(header + "\n1,2\n")
    with pytest.raises(HeaderError):
        read_csv_text(spark, [str(tmp_path / f"{i}.csv") for i in range(2)])


def test_repeated_names_are_numbered_where_first_seen(spark, tmp_path):
    (tmp_path / "1.csv").write_text("k,a,a\n1,2,3\n")
    (tmp_path / "2.csv").write_text("b,a,k\n4,5,6\n")
    found = read_csv_text(spark, [str(tmp_path / "1.csv"), str(tmp_path / "2.csv")]).select("k", "a_1", "a_2", "b", "_first")
    assert sorted(map(tuple, found.collect())) == [("1", "2", "3", None, "1"), ("6", "5", None, "4", "4")]
    columns = read_csv_text(spark, [str(tmp_path / "1.csv"), str(tmp_path / "2.csv")]).columns
    assert columns[1:5] == ["k", "a_1", "a_2", "b"]


def test_record_numbers_across_file_splits(spark, tmp_path):
    root = tmp_path / "split"
    write(root / "big.csv", ("k,v\n" + "".join(f"{j},{j * 2}\n" for j in range(2000))).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_csv_text(spark, [str(root / "big.csv")], str(root), record_numbers=True,
                           multi_line=False)
        assert df.rdd.getNumPartitions() > 1
        got = rows_of(df.select("source_row", "k"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(j + 1, str(j)) for j in range(2000)]
