"""Refreshes from CSV files, by command, against the same rows refreshed as a table."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from riskgrain import __main__ as command
from riskgrain.plans import layers
from riskgrain.schema import LOAN_SCHEMA
from riskgrain.sources.csv_files import read_csv_files

# Made-up files: other column orders, a byte-order mark, line breaks and quotes in text, missing and unknown columns.
FIRST = ('﻿loan_id,officer_notes,loan_grade,application_ts,loan_int_rate,person_age,loan_amnt,loan_status,extra\n'
         '1," two\nlines, ""quoted"" ",A,2024-01-01 10:00:00.123456,13.45,30,1000,1,x\n'
         '2,"",,2024-01-01T10:00:00,NaN,30.0,2000,0,\n').encode()
SECOND = b'loan_grade,loan_id,person_age,loan_amnt,loan_intent\r\nA,3,40,500,MEDICAL\r\n" b",4,many,,\r\n'


@pytest.fixture
def folder(tmp_path):
    source = tmp_path / "source"
    (source / "more").mkdir(parents=True)
    (source / "a.csv").write_bytes(FIRST)
    (source / "more" / "b.csv").write_bytes(SECOND)
    (source / "notes.txt").write_text("not a table")
    return source


def test_columns_go_by_header(spark, folder):
    got = {r.loan_id: r.asDict() for r in read_csv_files(spark, str(folder), LOAN_SCHEMA).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    utc = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
    assert got[1]["officer_notes"] == ' two\nlines, "quoted" ' and got[1]["application_ts"].timestamp() == utc.timestamp() + 0.123456
    assert got[2]["officer_notes"] == "" and got[2]["loan_grade"] is None and got[2]["application_ts"].timestamp() == utc.timestamp()
    assert (got[2]["person_age"], got[2]["loan_int_rate"], got[3]["loan_intent"], got[3]["officer_notes"]) == (30, None, "MEDICAL", None)
    assert (got[4]["loan_grade"], got[4]["person_age"], got[4]["loan_amnt"]) == (" b", None, None)


def test_stages_give_what_the_refresh_gives(spark, folder, tmp_path, capsys):
    lake, single = tmp_path / "lake", tmp_path / "single"
    command.main(["refresh", str(folder), str(lake)])
    assert dict(line.split("\t") for line in capsys.readouterr().out.splitlines()) == {"raw": "4", "cleaned": "3", "gold": "3", "export": "3"}
    steps = ["raw", "silver", "gold", "export"]
    for stage, source, target in zip(["land", "clean", "summarize", "export"], [folder, *(single / s for s in steps)], steps, strict=False):
        command.main([stage, str(source), str(single / target)])
    before = layers.read_gold(spark, str(lake / "gold")).collect()
    assert sorted(map(repr, before)) == sorted(map(repr, layers.read_gold(spark, str(single / "gold")).collect()))
    assert [p.read_text() for p in (lake / "export").glob("*.csv")] == [p.read_text() for p in (single / "export").glob("*.csv")]

    with pytest.raises(AnalysisException):
        command.main(["refresh", str(tmp_path / "nowhere"), str(lake)])
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        command.main(["refresh", str(tmp_path / "empty"), str(lake)])
    assert sorted(map(repr, layers.read_gold(spark, str(lake / "gold")).collect())) == sorted(map(repr, before))
