"""Render result tables as a human-readable Markdown or HTML report."""

import html
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, coalesce, format_number, lit, make_valid_utf8

from starcast.functions.columns import ColumnOrName, as_column
from starcast.sources.scratch import run_concurrently

# Report tables are collected to the driver. The limit allows one row per four-digit year; larger tables are rejected.
MAX_ROWS = 20_000

NO_VALUE = "n/a"

_MARKDOWN_SIGNS = re.compile(r"[\\`*_\[\]<>|&~]")
_NUMBER = re.compile(rf"-?[0-9][0-9,.]*|{NO_VALUE}")

Cells = list[tuple[str, ...]]


def label(number: ColumnOrName, decimals: int = 0) -> Column:
    """Format a number with thousands separators, rounded half-to-even to ``decimals`` places."""
    return format_number(bround(as_column(number), decimals), decimals)


@dataclass(frozen=True)
class ReportTable:
    """A captioned table. ``columns`` maps each heading to a column expression, and ``order`` lists the sort keys."""

    name: str
    caption: str
    table: DataFrame
    columns: Mapping[str, ColumnOrName]
    order: Sequence[ColumnOrName]

    def cells(self) -> Cells:
        """Collect the sorted rows as tuples of strings."""
        text_cols = (
            coalesce(as_column(column).cast("string"), lit(NO_VALUE))
            for column in self.columns.values()
        )
        rows = (
            self.table.orderBy(*self.order)
            .select(*map(make_valid_utf8, text_cols))
            .take(MAX_ROWS + 1)
        )
        if len(rows) > MAX_ROWS:
            raise ValueError(
                f"{self.name} has over {MAX_ROWS} rows, too many for a document"
            )
        return [tuple(" ".join(cell.split()) for cell in row) for row in rows]


@dataclass(frozen=True)
class Chapter:
    """A report section with a heading, a paragraph and optional tables."""

    name: str
    heading: str
    text: str
    exhibits: Sequence[ReportTable] = ()


def _detect_numeric_columns(headings: Sequence[str], cells: Cells) -> list[bool]:
    return [
        all(_NUMBER.fullmatch(row[index]) for row in cells)
        for index in range(len(headings))
    ]


def _escape_markdown(text: str) -> str:
    return _MARKDOWN_SIGNS.sub(r"\\\g<0>", text)


def _render_markdown_table(
    caption: str, headings: Sequence[str], cells: Cells
) -> Iterator[str]:
    delimiter_row = [
        "---:" if is_numeric else "---"
        for is_numeric in _detect_numeric_columns(headings, cells)
    ]
    yield from (f"**{_escape_markdown(caption)}**", "")
    yield from (
        f"| {' | '.join(map(_escape_markdown, row))} |"
        for row in [headings, delimiter_row, *cells]
    )


def _render_html_table(
    caption: str, headings: Sequence[str], cells: Cells
) -> Iterator[str]:
    alignments = [
        "right" if is_numeric else "left"
        for is_numeric in _detect_numeric_columns(headings, cells)
    ]
    yield f'<table border="1" cellpadding="4" cellspacing="0"><caption>{html.escape(caption)}</caption>'
    for tag, row in [("th", headings), *(("td", row) for row in cells)]:
        html_cells = (
            f'<{tag} align="{align}">{html.escape(cell)}</{tag}>'
            for align, cell in zip(alignments, row, strict=True)
        )
        yield f"<tr>{''.join(html_cells)}</tr>"
    yield "</table>"


@dataclass(frozen=True)
class MarkupFormat:
    """The escape function, text templates and table renderer of an output format."""

    escape: Callable[[str], str]
    title: str
    heading: str
    paragraph: str
    table: Callable[[str, Sequence[str], Cells], Iterator[str]]


_HTML_TITLE = '<!DOCTYPE html><meta charset="utf-8"><title>{0}</title><h1>{0}</h1>'
MARKUPS = {
    "md": MarkupFormat(_escape_markdown, "# {}", "## {}", "{}", _render_markdown_table),
    "html": MarkupFormat(
        html.escape, _HTML_TITLE, "<h2>{}</h2>", "<p>{}</p>", _render_html_table
    ),
}


def render(
    spark: SparkSession, title: str, chapters: Sequence[Chapter], markup: MarkupFormat
) -> list[tuple[str, str]]:
    """Render the report as (chapter or table name, line) pairs. The tables are collected concurrently."""
    tables = [table for chapter in chapters for table in chapter.exhibits]
    numbered_cells = enumerate(
        run_concurrently(spark, [table.cells for table in tables]), start=1
    )
    blocks = [("title", [markup.title.format(markup.escape(title))])]
    for chapter in chapters:
        blocks.append(
            (chapter.name, [markup.heading.format(markup.escape(chapter.heading))])
        )
        blocks.append(
            (chapter.name, [markup.paragraph.format(markup.escape(chapter.text))])
        )
        for table, (number, cells) in zip(chapter.exhibits, numbered_cells):
            caption = f"Table {number}. {table.caption}"
            blocks.append(
                (table.name, markup.table(caption, list(table.columns), cells))
            )
    return [(name, line) for name, lines in blocks for line in (*lines, "")]
