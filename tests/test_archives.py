"""Zipped CSV exports: exact values, restarts and malformed files. All rows are made up for the test."""

import csv
import datetime as dt
import decimal
import io
import zipfile

import pytest
from pyspark.sql import types as T

from churnlens.sources import archives

SCHEMA = (T.StructType().add("id", T.StringType()).add("note", T.StringType()).add("paid", T.DecimalType(18, 2))
          .add("open", T.BooleanType()).add("at", T.TimestampNTZType()))
ROWS = [
    ("1", None, None, None, None),
    ("2", "", decimal.Decimal("0.10"), True, dt.datetime(2024, 2, 29, 23, 59, 59, 123456)),
    ("3", ' two\r\nlines, "quoted" é\U0001f600 \r', decimal.Decimal("-5.00"), False, dt.datetime(2024, 1, 1)),
    ("3", "x" * 200_000, None, False, None),
    ("3", "x" * 200_000, None, False, None),
]


def export(path, rows, header=SCHEMA.fieldNames()):
    text = io.StringIO(newline="")
    w = csv.writer(text, quoting=csv.QUOTE_NOTNULL)
    w.writerow(header)
    w.writerows([[None if v is None else str(v) for v in r] for r in rows])
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("export.csv", text.getvalue())


def key(row):
    return tuple(map(str, row))


def load(spark, tmp_path, **options):
    return archives.load_archives(spark, str(tmp_path / "in"), "t", SCHEMA, str(tmp_path / "raw"), **options)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_values_come_back_exactly(spark, tmp_path, folder):
    export(folder / "a.zip", ROWS[:2])
    export(folder / "b.zip", ROWS[2:])
    export(folder / "c.zip", [])
    table = load(spark, tmp_path)
    assert table.schema == SCHEMA
    assert sorted(map(tuple, table.collect()), key=key) == sorted(ROWS, key=key)


def test_a_stopped_load_resumes_without_loss_or_repeats(spark, tmp_path, folder, monkeypatch):
    for i, row in enumerate(ROWS[:3]):
        export(folder / f"{i}.zip", [row])
    real, calls = archives.write_marker, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        real(*args)

    monkeypatch.setattr(archives, "write_marker", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        load(spark, tmp_path, archives_per_group=1)
    assert archives.loaded_table(spark, str(tmp_path / "raw"), "t", SCHEMA).count() == 1
    for _ in range(2):
        assert sorted(r.id for r in load(spark, tmp_path).collect()) == ["1", "2", "3"]


@pytest.mark.parametrize("row", [("1", "a", "1.00", "true"), ("1", "a", "much", "true", None)], ids=["short", "untyped"])
def test_a_malformed_record_fails_the_load(spark, tmp_path, folder, row):
    export(folder / "a.zip", [row])
    with pytest.raises(Exception, match="4 fields instead of 5|paid is not decimal"):
        load(spark, tmp_path)
    assert archives.loaded_table(spark, str(tmp_path / "raw"), "t", SCHEMA).count() == 0


def test_no_archives_give_an_empty_table(spark, tmp_path, folder):
    assert load(spark, tmp_path).count() == 0


def test_archives_arrive_as_a_stream(spark, tmp_path, folder):
    """Two runs of the stream; one archive is cut off half-way, and one has a changed byte."""
    root, checkpoint = str(tmp_path / "raw"), str(tmp_path / "checkpoint")

    def run():
        archives.run_archive_stream(spark, str(folder), "t", SCHEMA, root, checkpoint).awaitTermination()
        return sorted(((r["archive"], *r[:-1]) for r in archives.streamed_table(spark, root, "t", SCHEMA).collect()), key=key)

    export(folder / "b.zip", ROWS[:3])
    whole = (folder / "b.zip").read_bytes()
    (folder / "cut.zip").write_bytes(whole[:len(whole) // 2])
    assert run() == sorted([("b.zip", *r) for r in ROWS[:3]], key=key)
    export(folder / "a.zip", ROWS[3:])
    (folder / "odd.zip").write_bytes(whole.replace(b"quoted", b"Quoted"))
    for _ in range(2):
        assert run() == sorted([("b.zip", *r) for r in ROWS[:3]] + [("a.zip", *r) for r in ROWS[3:]], key=key)
    assert sorted(r["archive"] for r in archives.damaged_archives(spark, root, "t").collect()) == ["cut.zip", "odd.zip"]
