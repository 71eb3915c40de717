"""Landing flows on small trees the tests write: land, validate, load, sweep, ingest."""

import datetime as dt
import gzip
import json

import numpy as np
import pytest

from stockroom.plans import landed
from stockroom.sources.csv import HeaderError
from tests.helpers import rows_of

NOW = dt.datetime(2026, 1, 5, 9, 30, tzinfo=dt.timezone.utc)


def write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def batch(root, table, run_date, bid, parts: dict, manifest=True):
    folder = root / f"landing/namespace=cinema/table={table}/run_date={run_date}/batch_id={bid}"
    for name, data in parts.items():
        write(folder / "parts" / name, data)
    if manifest:
        doc = {"namespace": "cinema", "table": table, "run_date": run_date, "batch_id": bid,
               "files": [{"path": f"parts/{n}", "size": len(d), "md5": "", "rows": 0}
                         for n, d in parts.items()]}
        write(folder / "manifest.json", json.dumps(doc).encode())


def test_load_landed_last_row_wins_and_skips_bad_batches(spark, tmp_path):
    root = tmp_path / "tree"
    batch(root, "links", "20250101", "20250101T000000Z_aaaaaaaa",
          {"l1.csv": b"movieId,imdbId,tmdbId\n1,11,100.0\n2,22,200.0\n"})
    batch(root, "links", "20250102", "20250102T000000Z_bbbbbbbb",
          {"l1.csv": b"tmdbId,movieId,imdbId\n,1,111\n"})
    batch(root, "links", "20250103", "20250103T000000Z_cccccccc.tmp",
          {"l1.csv": b"movieId,imdbId,tmdbId\n2,99,999\n"})
    batch(root, "links", "20250104", "20250104T000000Z_dddddddd",
          {"l1.csv": b"movieId,imdbId,tmdbId\n2,98,998\n"}, manifest=False)
    out = landed.load_landed(spark, str(root), landed.spec_for("cinema", "links"))
    assert rows_of(out.select("movieId", "imdbId", "tmdbId")) == [("1", "111", None),
                                                                  ("2", "22", "200.0")]


def test_land_then_ingest_flow_and_rerun(spark, tmp_path):
    drop = tmp_path / "drop_root"
    # Made-up drop file with one all-empty surplus field and one too-wide record.
    write(drop / "drop/namespace=cinema/table=links/a.csv",
          b"movieId,imdbId,tmdbId\r\n5,55,500.0\r\n6,66,600.0,\r\n7,77,700.0,x\r\n")
    land = tmp_path / "landing"
    table = tmp_path / "table"
    spec = landed.spec_for("cinema", "links")
    out = landed.run_ingest_flow(spark, str(drop), str(land), str(table), spec, "20260105",
                                 str(tmp_path / "snap"), NOW)
    # The record with a non-empty surplus field is set aside; the all-empty one is cut.
    assert rows_of(out.select("movieId", "imdbId", "tmdbId")) == [("5", "55", "500.0"),
                                                                  ("6", "66", "600.0")]
    assert (tmp_path / "snap/20260105/links").exists()
    batches = list((land / "landing/namespace=cinema/table=links/run_date=20260105").iterdir())
    assert len(batches) == 1 and not batches[0].name.endswith(".tmp")
    assert (batches[0] / "manifest.json").exists()


def test_sweep_reports_each_folder_and_does_not_reland(spark, tmp_path):
    drop = tmp_path / "drop_root"
    write(drop / "drop/namespace=cinema/table=links/a.csv", b"movieId,imdbId\n1,2\n1,3\n4,5\n")
    write(drop / "drop/namespace=cinema/table=tags/t.csv",
          b"userId,movieId,tag,timestamp,timestamp\n1,2,x,3,3\n")
    land, tables = str(tmp_path / "landing"), str(tmp_path / "tables")
    got = {(r.table_name): (r.files, r.records, r.keys, r.status)
           for r in landed.sweep_drop_folders(spark, str(drop), land, tables, "20260105", NOW).collect()}
    assert got == {"links": (1, 3, 2, "ok"), "tags": (1, None, None, "failed")}
    again = landed.sweep_drop_folders(spark, str(drop), land, tables, "20260105", NOW).collect()
    assert [(r.table_name, r.files, r.status) for r in again] == [("tags", 1, "failed")]  # still due
    assert len(list((tmp_path / "landing").rglob("manifest.json"))) == 2
    # New files add to the table, whether landed by this sweep or by one that stopped before loading.
    write(drop / "drop/namespace=cinema/table=links/b.csv", b"movieId,imdbId\n4,6\n7,8\n")
    landed.land_drop_files(spark, str(drop), land, "20260106", NOW, skip_landed=True)
    write(drop / "drop/namespace=cinema/table=links/c.csv", b"movieId,imdbId\n9,9\n,1\n")
    third = landed.sweep_drop_folders(spark, str(drop), land, tables, "20260107", NOW).collect()
    assert [tuple(r) for r in third if r.status == "ok"] == [("cinema", "links", 2, 4, 3, "ok")]
    stored = landed.stored_table(spark, landed.spec_for("cinema", "links"), f"{tables}/cinema/links").read()
    assert rows_of(stored) == [("1", "3"), ("4", "6"), ("7", "8"), ("9", "9")]


def test_dry_run_writes_nothing(spark, tmp_path):
    drop = tmp_path / "drop_root"
    write(drop / "drop/namespace=cinema/table=links/a.csv", b"movieId\n1\n2")
    write(drop / "drop/namespace=cinema/table=links/b.csv", b"")
    out = landed.land_drop_files(spark, str(drop), str(tmp_path / "landing"), "20260105", NOW,
                                 dry_run=True).collect()
    assert [(r.files, r.bytes, r.rows) for r in out] == [(2, 11, 2)]
    assert not (tmp_path / "landing").exists()


def test_replay_since_equals_loading_everything(spark, tmp_path):
    root = tmp_path / "tree"
    batch(root, "links", "20250101", "20250101T000000Z_aaaaaaaa",
          {"l1.csv": b"movieId,imdbId,tmdbId\n1,11,100.0\n2,22,200.0\n"})
    batch(root, "links", "20250201", "20250201T000000Z_bbbbbbbb",
          {"l1.csv": b"movieId,imdbId,tmdbId\n1,12,\n3,33,300.0\n"})
    spec = landed.spec_for("cinema", "links")
    full = landed.load_landed(spark, str(root), spec)
    table = str(tmp_path / "t")
    landed.load_landed(spark, str(root), spec, table)
    again = landed.load_landed(spark, str(root), spec, table, since="20250201")
    assert rows_of(again) == rows_of(full)
    assert rows_of(landed.load_landed(spark, str(root), spec, table, since="20250201")) == rows_of(full)
    assert rows_of(landed.load_landed(spark, str(root), spec, table, since="20990101")) == rows_of(full)
    assert landed.load_landed(spark, str(root), spec, since="20990101").count() == 0
    # An earlier delivery restored: its rows replace later ones, all others stay.
    restored = landed.load_named_batch(spark, str(root), spec, table, "20250101")
    assert rows_of(restored) == [("1", "11", "100.0"), ("2", "22", "200.0"), ("3", "33", "300.0")]
    with pytest.raises(LookupError):
        landed.load_named_batch(spark, str(root), spec, table, "20250102")


def test_evolve_schema_appends_new_columns_in_first_seen_order(spark, tmp_path):
    root = tmp_path / "tree"
    batch(root, "ratings", "20250101", "20250101T000000Z_aaaaaaaa",
          {"r1.csv": b"userId,movieId\n1,2\n", "r2.csv": b"movieId,userId,rating\n2,1,3.0\n"})
    batch(root, "ratings", "20250102", "20250102T000000Z_bbbbbbbb",
          {"r1.csv.gz": gzip.compress(b"channel,userId,movieId\nweb,1,2\n")})
    spec = landed.spec_for("cinema", "ratings")
    got = rows_of(landed.evolve_schema(spark, str(root), spec))
    assert sorted(got, key=lambda r: r[1]) == [
        ("userId", 1, "20250101T000000Z_aaaaaaaa"), ("movieId", 2, "20250101T000000Z_aaaaaaaa"),
        ("rating", 3, "20250101T000000Z_aaaaaaaa"), ("channel", 4, "20250102T000000Z_bbbbbbbb")]
    fixed = rows_of(landed.evolve_schema(spark, str(root), spec, auto_add_columns=False))
    assert sorted(r[0] for r in fixed) == ["movieId", "userId"]


def test_landing_copies_bytes_including_empty_files(spark, tmp_path):
    drop = tmp_path / "drop_root"
    data = b"\xef\xbb\xbfmovieId,title\r\n1,\"A, The\"\r\n"
    write(drop / "drop/namespace=cinema/table=movies/a.csv", data)
    write(drop / "drop/namespace=cinema/table=movies/b.csv", b"")
    land = tmp_path / "landing"
    out = landed.land_drop_files(spark, str(drop), str(land), "20260105", NOW).collect()
    folder = land / f"landing/namespace=cinema/table=movies/run_date=20260105/batch_id={out[0].batch_id}"
    assert (folder / "parts/a.csv").read_bytes() == data
    assert (folder / "parts/b.csv").read_bytes() == b""
    manifest = json.loads((folder / "manifest.json").read_text())
    assert [(f["path"], f["size"], f["rows"]) for f in manifest["files"]] == [
        ("parts/a.csv", len(data), 1), ("parts/b.csv", 0, 0)]


def test_promoted_rows_and_missing_batch(spark, tmp_path):
    import pytest
    root = tmp_path / "tree"
    batch(root, "links", "20250101", "20250101T000000Z_aaaaaaaa", {"l1.csv": b"movieId\n1\n"})
    batch(root, "links", "20250102", "20250102T000000Z_bbbbbbbb", {"l1.csv": b"movieId\n2\n3\n"})
    spec = landed.spec_for("cinema", "links")
    got = rows_of(landed.promoted_rows(spark, str(root), spec))
    folder = "landing/namespace=cinema/table=links/run_date=20250102/batch_id=20250102T000000Z_bbbbbbbb"
    assert got == [("20250102", "20250102T000000Z_bbbbbbbb", f"{folder}/parts/l1.csv", 1, "2"),
                   ("20250102", "20250102T000000Z_bbbbbbbb", f"{folder}/parts/l1.csv", 2, "3")]
    with pytest.raises(LookupError):
        landed.promoted_rows(spark, str(root), spec, batch_id="nope")


def test_ingest_flow_stops_on_a_bad_batch(spark, tmp_path):
    root = tmp_path / "tree"
    batch(root, "links", "20250101", "20250101T000000Z_aaaaaaaa", {"l1.csv": b"movieId,imdbId\n1,11\n"})
    spec = landed.spec_for("cinema", "links")
    table = str(tmp_path / "t")
    before = rows_of(landed.load_landed(spark, str(root), spec, table))
    drop = tmp_path / "drop_root"
    write(drop / "drop/namespace=cinema/table=links/readme.txt", b"not a csv\n")
    out = landed.run_ingest_flow(spark, str(drop), str(tmp_path / "landing"), table, spec,
                                 "20260105", None, NOW)
    assert rows_of(out) == before


def test_replace_mode_equals_a_batch_by_batch_loop(spark, tmp_path):
    rng, want = np.random.default_rng(6), []
    root, spec = tmp_path / "tree", landed.TableSpec("cinema", "tags", ("userId", "movieId"), mode="replace",
                                                     replace_keys=("userId",))
    for day in range(1, 6):
        rows = [(str(rng.integers(1, 7)), str(rng.choice(["", "1", "2", "3"])), f"{day}-{i}") for i in range(4)]
        batch(root, "tags", f"2025010{day}", f"2025010{day}T000000Z_aaaaaaaa",
              {"t.csv": "".join(f"{u},{m},{t}\n" for u, m, t in [("userId", "movieId", "tag"), *rows]).encode()})
        last = {(u, m): (u, m, t) for u, m, t in rows if m}
        want = [r for r in want if r[0] not in {u for u, _ in last}] + list(last.values())
    assert rows_of(landed.load_landed(spark, str(root), spec)) == sorted(want)
    table = str(tmp_path / "t")
    for _ in range(2):
        assert rows_of(landed.load_landed(spark, str(root), spec, table)) == sorted(want)
    assert rows_of(landed.load_landed(spark, str(root), spec, table, since="20250105")) == sorted(want)
    with pytest.raises(ValueError):
        landed.TableSpec("cinema", "tags", ("userId",), mode="replace")
    with pytest.raises(HeaderError):
        landed.load_landed(spark, str(root), landed.TableSpec("cinema", "tags", ("userId",), mode="replace",
                                                              replace_keys=("name",)))


def test_rejected_records_keep_all_their_fields(spark, tmp_path):
    # Made-up drop files with surplus fields; the second folder's headers collide, so it cannot be loaded.
    write(tmp_path / "drop/namespace=cinema/table=links/a.csv", b'\xef\xbb\xbfa,b\r\n1,2,,\r\n"x, ""y""",, ,z\r\n1,2, \r\n')
    write(tmp_path / "drop/namespace=cinema/table=other/a.csv", b"id,Id,id\n1,2,3,4\n1\n\n\"p\nq\",,,,r\n")
    found = landed.rejected_records(spark, str(tmp_path), str(tmp_path / "quarantine"))
    assert rows_of(found) == [("cinema", "links", "a.csv", 2, 2, ('x, "y"', "", " ", "z")),
                              ("cinema", "links", "a.csv", 3, 2, ("1", "2", " ")),
                              ("cinema", "other", "a.csv", 1, 3, ("1", "2", "3", "4")),
                              ("cinema", "other", "a.csv", 3, 3, ("p\nq", "", "", "", "r"))]
