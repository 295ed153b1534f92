"""CSV exports read back as typed tables."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import types as T

from timelines.sources.tables import read_csv

SCHEMA = (T.StructType().add("id", T.LongType()).add("code", T.StringType()).add("at", T.TimestampNTZType())
          .add("amount", T.DoubleType()))


def test_records_quotes_nulls_and_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'id,code,at,amount\n1,0017,2150-01-02 03:04:05,1.5\n2,"a ""b"", c\nline two\r\nthree ",2150-01-02 03:04:05.25,\n'
        '3,,,x\n4,"",,-2\n'.encode())
    with gzip.open(tmp_path / "b.csv.gz", "wb") as out:
        out.write('﻿extra,amount,"code",id,at\nz,7, sp ,5,\n"y\n",8,"é",6,2150-01-02 00:00:00\n'.encode())
    (tmp_path / "_hidden").write_text("not,read\n")
    rows = {r.id: tuple(r)[1:] for r in read_csv(spark, str(tmp_path), SCHEMA).collect()}
    assert rows == {
        1: ("0017", dt.datetime(2150, 1, 2, 3, 4, 5), 1.5),
        2: ('a "b", c\nline two\r\nthree ', dt.datetime(2150, 1, 2, 3, 4, 5, 250_000), None),
        3: (None, None, None), 4: ("", None, -2.0), 5: (" sp ", None, 7.0),
        6: ("é", dt.datetime(2150, 1, 2), 8.0)}


def test_other_header_names_and_missing_columns(spark, tmp_path):
    (tmp_path / "x.csv").write_text("ID,CODE,at,amount\n1,a,,2\n")
    got = read_csv(spark, str(tmp_path / "x.csv"), SCHEMA, {"id": "ID", "code": "CODE"}).first()
    assert tuple(got) == (1, "a", None, 2.0)
    with pytest.raises(ValueError, match="no column id, code"):
        read_csv(spark, str(tmp_path / "x.csv"), SCHEMA)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "none*"), SCHEMA)
