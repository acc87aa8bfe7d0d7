"""Parse CSV file contents stored in a string column. Multiline fields are not supported.

`from_csv` needs the field count up front and silently pads short rows, so it cannot be used to
inspect an unknown header or detect rows with the wrong number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

_LINE_END = r"\r?\n"
# Matches an optional byte-order mark, any blank lines, and the header (the only capture group).
_HEADER_PATTERN = rf"(?s)\A\uFEFF?+(?: *+{_LINE_END})*+(.*?)(?:{_LINE_END}|\z)"
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def extract_header_line(content_column: str) -> Column:
    """Return the first non-blank line without its byte-order mark, or null if there is none."""
    line = regexp_extract(content_column, _HEADER_PATTERN, 1)
    return when(trim(line) != "", line)


def data_lines(content_column: str) -> Column:
    """Return the non-blank lines after the header."""
    lines = split(regexp_replace(content_column, _HEADER_PATTERN, ""), _LINE_END)
    return F.filter(lines, lambda line: trim(line) != "")


def split_csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Commas inside quotes are not delimiters."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        field
    )
