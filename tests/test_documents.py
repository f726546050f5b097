"""Tests for number formatting and report rendering."""

import re
from pathlib import Path

import pytest
from starcast.sources import documents
from starcast.sources.documents import MARKUPS, Chapter, ReportTable, label, render
from starcast.sources.tables import create_local_df
from tests.helpers import collect_tuples


def test_label_rounds_half_to_even(spark):
    df = create_local_df(
        spark, [[3.0625], [3.1875], [2.5], [3.5], [-1234.5], [None]], "x double"
    )
    expected = [
        ("3.062", "3"),
        ("3.188", "3"),
        ("2.500", "2"),
        ("3.500", "4"),
        ("-1,234.500", "-1,234"),
        (None, None),
    ]
    assert collect_tuples(df.select(label("x", 3), label("x"))) == expected


def test_render_escapes_markdown_and_html(spark):
    df = create_local_df(
        spark, [("<b>|x\n*y*", 1_500), (None, 2)], "name string, n int"
    )
    report_table = ReportTable(
        "t", "Counts", df, {"Name": "name", "N": label("n")}, ["n"]
    )
    chapters = [Chapter("c", "A & B", "Text.", [report_table])]
    lines_by_format = {
        fmt: [line for _, line in render(spark, "T", chapters, MARKUPS[fmt]) if line]
        for fmt in MARKUPS
    }
    table_lines = [
        "| Name | N |",
        "| --- | ---: |",
        "| n/a | 2 |",
        r"| \<b\>\|x \*y\* | 1,500 |",
    ]
    assert lines_by_format["md"] == [
        "# T",
        r"## A \& B",
        "Text.",
        "**Table 1. Counts**",
        *table_lines,
    ]
    assert (
        lines_by_format["html"][-2]
        == '<tr><td align="left">&lt;b&gt;|x *y*</td><td align="right">1,500</td></tr>'
    )


def test_table_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(documents, "MAX_ROWS", 3)
    with pytest.raises(ValueError, match="too many"):
        ReportTable("ids", "Ids", spark.range(4), {"Id": "id"}, ["id"]).cells()


def parse_report_table(report, section):
    rows = [
        line for _, name, line in report if name == section and line.startswith("|")
    ]
    return [row[2:-2].split(" | ") for row in rows[2:]]
