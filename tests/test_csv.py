"""CSV export parsing: record splitting, strict typing, rejects, and the file reader."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os

import duckdb
import pytest
from pyspark.sql import types as T

from duoscore.functions.typing import typed_field
from duoscore.schema import CSV_RECORDS_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA
from duoscore.sources.csv_files import read_csv
from duoscore.sources.csv_records import checked_records, split_record, typed_records, typing_rejects

HEADER = ",".join(f"h{i}" for i in range(19))


def _records(spark, lines: list[str], export_id: int = 1):
    rows = [(export_id, 0, HEADER)] + [(export_id, i + 1, r) for i, r in enumerate(lines)]
    return spark.createDataFrame(rows, CSV_RECORDS_SCHEMA)


def _row(**fields) -> str:
    """A 19-field record with the given raw field texts."""
    return ",".join(fields.get(c, "") for c in LISTING_COLUMNS)


def test_split_handles_quotes_commas_and_line_breaks(spark):
    cases = {
        "a,b": ["a", "b"],
        ",x": ["", "x"],
        "x,": ["x", ""],
        "": [""],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi"", ok",z': ['say "hi", ok', "z"],
        '"two\nlines",z': ["two\nlines", "z"],
        '"",z': ["", "z"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: list(r.f) for r in df.select("r", split_record("r").alias("f")).collect()}
    assert got == cases


@pytest.mark.parametrize(
    "text,dtype,expected",
    [
        ("85", T.IntegerType(), 85),
        ("+5", T.IntegerType(), 5),
        ("-7", T.IntegerType(), -7),
        ("85.0", T.IntegerType(), None),
        ("12,345", T.IntegerType(), None),
        (" 5", T.IntegerType(), None),
        ("2147483648", T.IntegerType(), None),
        ("7.5", T.DoubleType(), 7.5),
        (".5", T.DoubleType(), 0.5),
        ("tbd", T.DoubleType(), None),
        ("1e3", T.DoubleType(), None),
        ("2019-03-04", T.DateType(), dt.date(2019, 3, 4)),
        ("2019", T.DateType(), dt.date(2019, 1, 1)),
        ("2019-02-30", T.DateType(), None),
        ("Mar 4, 2019", T.DateType(), None),
        ("TBA", T.DateType(), None),
        ("", T.StringType(), None),
        (" padded ", T.StringType(), " padded "),
    ],
)
def test_strict_typing(spark, text, dtype, expected):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([(text,)], "t string").select(typed_field(F.col("t"), dtype).alias("v")).first().v
    assert got == expected


def test_nan_user_score_is_kept(spark):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([("NaN",)], "t string").select(typed_field(F.col("t"), T.DoubleType())).first()[0]
    assert math.isnan(got)


def test_rejects_name_lost_columns_and_odd_field_counts(spark):
    good = _row(link="/g/1", metascore="80", user_score="7.5", release_date="2020-01-02")
    lossy = _row(link="/g/2", metascore="85.0", user_score="tbd", release_date='"Mar 4, 2019"')
    short = ",".join(["/g/3"] * 5)
    wide = good + ",x,y"
    recs = _records(spark, [good, lossy, short, wide])
    got = sorted((r.record_no, r.num_fields, list(r.bad_columns)) for r in typing_rejects(checked_records(recs)).collect())
    assert got == [
        (2, 19, ["release_date", "metascore", "user_score"]),
        (3, 5, []),
        (4, 21, []),
    ]
    typed = typed_records(recs).collect()
    assert len(typed) == 4  # a bad field never drops its record
    assert typed[2]["developer"] == "/g/3" and typed[2]["metascore"] is None


def _python_typed(record: str) -> tuple:
    import re

    fields = next(csv.reader(io.StringIO(record))) if record else [""]
    out = []
    for i, f in enumerate(LISTING_SCHEMA.fields):
        v = fields[i] if i < len(fields) else None
        if v in (None, ""):
            out.append(None)
        elif isinstance(f.dataType, T.StringType):
            out.append(v)
        elif isinstance(f.dataType, T.IntegerType):
            ok = re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31
            out.append(int(v) if ok else None)
        elif isinstance(f.dataType, T.DoubleType):
            num = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v)
            out.append("NaN" if v == "NaN" else (float(v) if num else None))
        else:
            try:
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    out.append(dt.date.fromisoformat(v))
                elif re.fullmatch(r"[0-9]{4}", v):
                    out.append(dt.date(int(v), 1, 1))
                else:
                    out.append(None)
            except ValueError:
                out.append(None)
    return tuple(out)


def _nan_as_text(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_parser_matches_python_csv_on_whole_table(spark, folder):
    from conftest import data_root

    path = os.path.join(data_root(), folder, "listing_csv_records.parquet")
    recs = duckdb.sql(f"SELECT record FROM '{path}' WHERE record_no <> 0").fetchall()
    expected = sorted((_python_typed(r[0]) for r in recs), key=str)
    df = spark.read.parquet(path)
    got = sorted((_nan_as_text(tuple(r)) for r in typed_records(df).collect()), key=str)
    assert got == expected


def test_file_reader_matches_record_parser(spark, tmp_path):
    lines = [
        _row(link="/g/1", name='Quote "q", here', summary="line one\nline two", metascore="70", user_score="NaN"),
        _row(link="/g/2", name=" spaced ", metascore="+9", release_date="2019"),
        ",".join(["/g/3"] * 4),
    ]
    records = []
    for line in lines:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(next(csv.reader(io.StringIO(line))))
        records.append(buf.getvalue())
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "export-1.csv").write_text("\n".join([HEADER] + records) + "\n")
    from_files = sorted((_nan_as_text(tuple(r)) for r in read_csv(spark, str(folder)).collect()), key=str)
    from_records = sorted(
        (_nan_as_text(tuple(r)) for r in typed_records(_records(spark, records)).collect()), key=str
    )
    assert from_files == from_records
    assert len(from_files) == 3
