"""Importing delimited extracts: every value survives, and unreadable input stops the import."""

from __future__ import annotations

import pytest

from cohortlens.sources.extracts import import_extract
from cohortlens.sources.tables import MissingColumnError

COLUMNS = "id bigint, person_id bigint, day date, amount double, note string"


def write(folder, text):
    with open(folder + "/part.csv", "w", newline="") as f:
        f.write(text)
    return folder


def test_round_trip(spark, scratch, tmp_path):
    # Invented notes with delimiters, quotes, line breaks, blanks at the ends and great length.
    notes = ['take "one"; daily', "  two\nlines ", "carriage\r\nreturn", "back\\slash", "x" * 300_000, None, "é, 漢"]
    lines = []
    for i, note in enumerate(notes):
        cell = "" if note is None else '"%s"' % note.replace('"', '""')
        lines.append("%s;%s;2020-02-%02d;%d;%d" % (cell, "" if i % 2 else 0.1 + i, i + 1, i // 2, i))
    src = write(str(tmp_path), "note;amount;day;person_id;id\n" + "\n".join(lines) + "\n")
    got = import_extract(spark, src, scratch + "/table", COLUMNS).orderBy("id").collect()
    assert [r["note"] for r in got] == notes
    assert [r["amount"] for r in got] == [None if i % 2 else 0.1 + i for i in range(len(notes))]
    assert [r["person_id"] for r in got] == [i // 2 for i in range(len(notes))]
    assert str(got[3]["day"]) == "2020-02-04"


def test_delimiter_and_line_ending(spark, scratch, tmp_path):
    src = write(str(tmp_path), "id|person_id|day|amount|note\r\n1|2||3.5|a;b\r\n")
    got = import_extract(spark, src, scratch + "/table", COLUMNS, sep="|", line_end="\r\n").collect()
    assert [tuple(r) for r in got] == [(1, 2, None, 3.5, "a;b")]


@pytest.mark.parametrize("person", ["", " ", "n/a"])
def test_unreadable_person_stops_the_import(spark, scratch, tmp_path, person):
    src = write(str(tmp_path), "id;person_id;day;amount;note\n1;%s;;;\n" % person)
    with pytest.raises(Exception, match="unreadable person_id"):
        import_extract(spark, src, scratch + "/table", COLUMNS)


def test_missing_column_stops_the_import(spark, scratch, tmp_path):
    src = write(str(tmp_path), "id;day;amount;note\n1;;;\n")
    with pytest.raises(MissingColumnError, match="person_id"):
        import_extract(spark, src, scratch + "/table", COLUMNS)
