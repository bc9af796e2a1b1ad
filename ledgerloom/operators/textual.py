"""Exact conversion of text columns to declared types.

Each function returns the converted value and whether the text is invalid.
Spaces around a value are ignored and an empty text is NULL, which is valid.
Nothing is rounded through a double, and a value that does not fit its type
is invalid instead of an error or a NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _given(column: str) -> Column:
    return F.nullif(F.trim(F.col(column)), F.lit(""))


def whole_number(column: str) -> tuple[Column, Column]:
    """A bigint from up to 18 plain digits."""
    text = _given(column)
    valid = text.rlike(r"\A[0-9]{1,18}\z")
    return F.when(valid, text.try_cast("bigint")), ~valid


def iso_date(column: str) -> tuple[Column, Column]:
    """A date from ``YYYY-MM-DD``: an existing day in the years 0001 to 9999."""
    text = _given(column)
    day = F.when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    return day, text.isNotNull() & day.isNull()


def money(column: str, digits: int = 13) -> tuple[Column, Column]:
    """A decimal with two places from an optional sign, digits and optional
    decimals, rounded half away from zero. Invalid beyond ``digits`` digits
    before the point, leading zeros aside.

    Only the third decimal decides the rounding, so texts may have any length.
    """
    text = _given(column)
    parts = r"\A[+-]?0*([0-9]*?)(?:\.([0-9]{1,3})[0-9]*)?\z"
    valid = text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z")
    whole, places = F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 2)
    short = valid & (F.length(whole) <= digits)
    exact = F.concat(F.lit("0"), whole, F.lit("."), F.rpad(places, 3, "0"))
    size = F.round(F.when(short, exact.try_cast(f"decimal({digits + 4},3)")), 2)
    signed = F.when(text.startswith("-"), -size).otherwise(size)
    value = F.when(size < F.lit(10**digits), signed.cast(f"decimal({digits + 2},2)"))
    return value, text.isNotNull() & value.isNull()


def one_of(column: str, allowed: tuple[str, ...]) -> tuple[Column, Column]:
    """A text that is exactly one of ``allowed``; blanks count."""
    text = F.nullif(F.col(column), F.lit(""))
    return text, ~text.isin(*allowed)
