"""Parse dates found in text, and format other dates in the same format."""

from __future__ import annotations

import re
from datetime import date

# English month names. The first three letters of each form its abbreviation.
_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_SHORT_MONTHS = tuple(name[:3] for name in _MONTHS)

MONTH_NAME = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ANY_DATE = "|".join(
    [
        ISO_DATE,
        r"[0-9]{4}/[0-9]{2}/[0-9]{2}",
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
        r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
        r"[0-9]{1,2} " + MONTH_NAME + r" [0-9]{4}",
        MONTH_NAME + r" [0-9]{1,2}, [0-9]{4}",
    ]
)

_FIELD = re.compile(r"\w+")


def infer_date_format(date_str: str) -> list[tuple[str, int]]:
    """Return the name and width of each of the three fields in an `ANY_DATE` match.

    Slash-separated dates are treated as month-first unless the first number is too large for a month.
    """
    fields = _FIELD.findall(date_str)
    first_field = fields[0]
    if first_field.isalpha() or (
        "/" in date_str and len(first_field) < 4 and int(first_field) <= 12
    ):
        order = ("month", "day", "year")
    else:
        order = (
            ("year", "month", "day")
            if len(first_field) == 4
            else ("day", "month", "year")
        )
    return list(zip(order, map(len, fields)))


def read(date_str: str) -> date | None:
    """Parse an `ANY_DATE` match, returning None if it is not a valid calendar date."""
    date_parts = {
        name: _SHORT_MONTHS.index(field[:3]) + 1 if field.isalpha() else int(field)
        for (name, _), field in zip(
            infer_date_format(date_str), _FIELD.findall(date_str)
        )
    }
    try:
        return date(**date_parts)
    except ValueError:
        return None


def write(value: date, like: str) -> str:
    """Format a date with the field order and separators of `like`, widening fields as needed."""
    fields = iter(infer_date_format(like))

    def format_field(match: re.Match) -> str:
        name, width = next(fields)
        if match[0].isalpha():
            return (_SHORT_MONTHS if width == 3 else _MONTHS)[value.month - 1]
        return f"{getattr(value, name):0{width}}"

    return _FIELD.sub(format_field, like)
