"""Column expressions for parsing the delimited, optionally quoted lines of export files."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

from wattloom.columns import HEADERS, SOURCES
from wattloom.functions.cells import marker_to_null


@dataclass(frozen=True)
class ExportFormat:
    """Options for parsing export files and interpreting their rows.

    The ``encoding`` must use ASCII-compatible line endings. Rows are kept only if the ``required``
    column has a value. Each row reports power for the ``measures`` over ``interval_minutes``.

    If ``quote`` is set, cells that start with it may contain separators and doubled quotes.
    Multiline cells are not supported, because large files are split on line boundaries. An
    unclosed quote is treated as literal text.
    """

    separator: str = "\t"
    encoding: str = "ISO-8859-1"
    required: str = HEADERS["load_mw"]
    measures: tuple[str, ...] = tuple(HEADERS[name] for name in SOURCES)
    interval_minutes: float = 30
    quote: str | None = None

    def __post_init__(self) -> None:
        if self.quote and (
            len(self.quote + self.separator) != 2 or self.quote == self.separator
        ):
            raise ValueError(
                "The quote and the separator must be two different characters."
            )


def is_blank(line: Column, form: ExportFormat = ExportFormat()) -> Column:
    """Check whether every cell in a line is empty or contains only spaces and tabs."""
    blank_chars = rf" \t{re.escape(form.separator)}"
    if not form.quote:
        return ~line.rlike(f"[^{blank_chars}]")
    quote = re.escape(form.quote)
    return line.rlike(rf"\A(?:[{blank_chars}]|{quote}[ \t]*+{quote}(?!{quote}))*+\z")


def split_cells(line: Column, form: ExportFormat = ExportFormat()) -> Column:
    """Split a line into unquoted cells, preserving whitespace and trailing empty cells."""
    separator = re.escape(form.separator)
    simple_split = split(line, separator)
    if not form.quote:
        return simple_split

    # Spark's CSV functions need the column count up front, but it varies between files.
    quote = re.escape(form.quote)
    quoted_pattern = f"(?:{quote}((?:[^{quote}]++|{quote}{quote})*+){quote})?+"
    terminated_line = concat(line, lit(form.separator))
    cells = regexp_extract_all(
        terminated_line, lit(f"({quoted_pattern}[^{separator}]*+){separator}"), 1
    )

    def unquote(cell: Column) -> Column:
        content, suffix = (
            regexp_extract(cell, f"(?s){quoted_pattern}(.*)", group) for group in (1, 2)
        )
        unescaped = replace(content, lit(2 * form.quote), lit(form.quote))
        return when(cell.startswith(form.quote), concat(unescaped, suffix)).otherwise(
            cell
        )

    return when(line.contains(form.quote), transform(cells, unquote)).otherwise(
        simple_split
    )


def to_tab_separated(line: Column, form: ExportFormat) -> Column:
    """Convert a line to unquoted, tab-separated text, replacing tabs within cells with spaces."""
    if form.separator == ExportFormat.separator and not form.quote:
        return line
    cells = transform(split_cells(line, form), lambda cell: translate(cell, "\t", " "))
    return array_join(cells, ExportFormat.separator)


def cell_index(headers: Column, header: Column | str) -> Column:
    """Return the zero-based index of ``header`` in ``headers``, or -1 if it is not found."""
    return (array_position(headers, header) - 1).cast("int")


def cell_at(cells: Column, index: Column) -> Column:
    """Return the cell at ``index``; null if out of bounds or a missing-value marker."""
    return marker_to_null(get(cells, index))


def name_matches(file_name: Column, pattern: str) -> Column:
    """Check whether a full file name matches a glob pattern with ``*`` and ``?`` wildcards."""
    regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
    return file_name.rlike(rf"(?s)\A{regex}\z")
