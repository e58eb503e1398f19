"""Records with line breaks in quoted cells, found in parallel, against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from cohortlens.sources.records import TextLayout, numbered_lines, read_quoted_text


@pytest.fixture()
def small_blocks(spark):
    """Blocks of 1,000 bytes, as if the files were large."""
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_match_a_plain_reader(spark, tmp_path, small_blocks, line_end):
    rng = random.Random(6)
    # Invented cells with delimiters, quotes, line breaks and one that spans many blocks.
    cells = ["plain", "", 'say "hi"', "a;b", "two\nlines", 'x"\r\n"y', '"', "\n\n", " blank ", "é\n漢"]
    expected = []
    for file in range(3):
        rows = [[str(i), rng.choice(cells), rng.choice(cells)] for i in range(400)]
        rows[200][1] = "long;\n\"" * 900
        expected += rows
        out = io.StringIO()
        writer = csv.writer(out, delimiter=";", lineterminator=line_end)
        writer.writerows([["n", "first", "second"], *rows])
        (tmp_path / ("%d.csv" % file)).write_bytes(out.getvalue().encode())
    assert numbered_lines(spark, str(tmp_path), line_end).rdd.getNumPartitions() > 20
    got = read_quoted_text(spark, str(tmp_path), TextLayout(";", line_end))
    assert got.columns == ["n", "first", "second"]
    assert sorted([c or "" for c in r] for r in got.collect()) == sorted(expected)


@pytest.mark.parametrize("row", ["1;2;3", "1"])
def test_malformed_rows_stop_the_job(spark, tmp_path, row):
    (tmp_path / "x.csv").write_text("a;b\n1;2\n%s\n" % row)
    with pytest.raises(Exception, match="MALFORMED"):
        read_quoted_text(spark, str(tmp_path), TextLayout(";", "\n")).collect()
