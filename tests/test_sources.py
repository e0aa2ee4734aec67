import datetime as dt

import pytest

from fundlens.schemas import CAMPAIGN_SCHEMA, RAW_TEXT_COLUMNS
from fundlens.sources.csv import malformed_records, read_campaign_csv, write_campaign_csv
from fundlens.sources.sinks import write_parquet
from fundlens.sources.text_files import read_text_folder


def _row(pid, **fields):
    values = {c: None for c in RAW_TEXT_COLUMNS}
    values.update(project_id=pid, **fields)
    return tuple(values[c] for c in RAW_TEXT_COLUMNS) + (dt.datetime(2014, 5, 1, 12, 0, 0, 123456),)


def test_csv_round_trip_keeps_quotes_breaks_and_empties(spark, tmp_path):
    # Made-up campaign rows with awkward text.
    rows = [_row("cf1", name='say "hi", then', desc="line one\nline two", goal=" 12 "),
            _row("cf2", name="", desc=None, keywords="  spaced  "),
            _row("cf3", name="Ünïcode ΣΟΦΟΣ", goal="1,000")]
    df = spark.createDataFrame(rows, CAMPAIGN_SCHEMA)
    path = str(tmp_path / "csv")
    write_campaign_csv(df, path)
    back = read_campaign_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_malformed_records_are_reported(spark, tmp_path):
    header = ",".join(f.name for f in CAMPAIGN_SCHEMA.fields)
    good = "cf1" + "," * 14 + "2014-05-01T12:00:00.000001"
    bad = "cf2" + "," * 14 + "not-a-time"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.csv").write_text(f"{header}\n{good}\n{bad}\n")
    assert [r.project_id for r in read_campaign_csv(spark, str(tmp_path / "in")).collect()] == ["cf1"]
    assert read_campaign_csv(spark, str(tmp_path / "in")).count() == 1
    assert [r.project_id for r in malformed_records(spark, str(tmp_path / "in")).collect()] == ["cf2"]


def test_text_folder_lines_and_names(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "x y+z.txt").write_bytes("one\r\ntwo\rthree\n\n  four\t\n".encode())
    (tmp_path / "top.txt").write_bytes("ünï\n".encode())
    got = sorted(tuple(r) for r in read_text_folder(spark, str(tmp_path)).collect())
    assert got == sorted([("a/b/x y+z.txt", v) for v in ["one", "two", "three", "", "  four\t"]]
                         + [("top.txt", "ünï")])


def test_parquet_sink_refuses_existing_path(spark, tmp_path):
    df = spark.range(3)
    write_parquet(df, str(tmp_path / "t"))
    with pytest.raises(Exception):
        write_parquet(df, str(tmp_path / "t"))


def test_generic_csv_infers_types_or_uses_a_schema(spark, tmp_path):
    from fundlens.sources.csv import read_csv
    (tmp_path / "g").mkdir()
    # Made-up rows: one integer column, one text column with a quoted comma.
    (tmp_path / "g" / "a.csv").write_text('goal,name\n100,"a, b"\n250,c\n')
    inferred = read_csv(spark, str(tmp_path / "g"))
    assert dict(inferred.dtypes) == {"goal": "int", "name": "string"}
    assert sorted(tuple(r) for r in inferred.collect()) == [(100, "a, b"), (250, "c")]
    declared = read_csv(spark, str(tmp_path / "g"), schema="goal string, name string")
    assert sorted(tuple(r) for r in declared.collect()) == [("100", "a, b"), ("250", "c")]
