"""Exports written by hand are read back whole, however their files are split."""

from __future__ import annotations

from lodestar.plans.messages import messages_csv_ingest
from lodestar.sources.text_files import read_segment_files


def test_segment_files_keep_the_order_of_lines(spark, tmp_path, monkeypatch):
    files = {"seg_1": range(3000), "a%2Fb c": [5], "x+y": [-1, -1, 7], "empty": [], "%5Fü": range(500, 0, -1)}
    for name, values in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["acoustic_data", *map(str, values)]) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("1000", old):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = read_segment_files(spark, str(tmp_path)).collect()
        got: dict = {}
        for r in sorted(rows, key=lambda r: r["pos"]):
            got.setdefault(r["seg_id"], []).append((r["pos"], r["acoustic_data"]))
        names = {"seg_1": "seg_1", "a%2Fb c": "a/b c", "x+y": "x+y", "%5Fü": "_ü"}
        assert got == {id_: list(enumerate(files[name])) for name, id_ in names.items()}


def test_broken_records_are_kept_apart(spark, tmp_path):
    # Made-up messages with everything that CSV has to quote, and records that don't fit.
    text = ('4,1,"Mon, 6",NO_QUERY,"a ""b""","first, line\nsecond\r\n  "\n' '0,2\n' '0,2\n' 'polarity,msg_id,posted,query,user_name,text\n'
            '0,3,x,y,z,""\n' '0,4,x,y,z,\n' '0,5,x,y,z,t,more\n' '0,six,x,y,z,t\n' '2,7,x,y,z," \\ é"\n')
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(text.encode())
    rows = messages_csv_ingest(spark, str(tmp_path / "in"), quarantine=str(tmp_path / "out")).collect()
    bad = sorted(r["rejected"] for r in rows if r["rejected"] is not None)
    assert bad == sorted(["0,2", "0,2", "polarity,msg_id,posted,query,user_name,text", "0,5,x,y,z,t,more", "0,six,x,y,z,t"])
    assert all(set(r[:6]) == {None} for r in rows if r["rejected"] is not None)
    assert sorted(r["rejected"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == bad
    assert sorted(tuple(r)[:6] for r in rows if r["rejected"] is None) == [
        (0, 3, "x", "y", "z", ""), (0, 4, "x", "y", "z", ""), (2, 7, "x", "y", "z", " \\ é"),
        (4, 1, "Mon, 6", "NO_QUERY", 'a "b"', "first, line\nsecond\r\n  ")]
