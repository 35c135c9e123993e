"""Parsing the scraped day label, such as ``Sat, Jan 5``.

The label holds a weekday name, a comma, a month name and a day number, with
any white space (or none) around the parts. Names are three-letter English
abbreviations compared ignoring case. Each part is read on its own, so an
unreadable part gives NULL without losing the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month abbreviations, January first (month 1 ... 12).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Three-letter English weekday abbreviations, Monday first (1 = Mon ... 7 = Sun).
WEEKDAY_ABBREVIATIONS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

_WEEKDAY_PART = r"(?U)^\s*([A-Za-z]+)\s*,"
_MONTH_PART = r"(?U)^[^,]*,\s*([A-Za-z]+)"
_DAY_PART = r"(?U)^[^,]*,\s*[A-Za-z]*\s*([0-9]+)\s*$"


def _name_lookup(names: tuple[str, ...]) -> Column:
    pairs = []
    for number, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def _name_number(text: Column, pattern: str, names: tuple[str, ...]) -> Column:
    part = F.lower(F.regexp_extract(text, pattern, 1))
    return F.try_element_at(_name_lookup(names), part).cast("int")


def date_text_weekday(text: Column) -> Column:
    """1 = Monday ... 7 = Sunday, from the name before the comma; NULL if unknown."""
    return _name_number(text, _WEEKDAY_PART, WEEKDAY_ABBREVIATIONS)


def date_text_month(text: Column) -> Column:
    """1 ... 12 from the month name after the comma; NULL if unknown."""
    return _name_number(text, _MONTH_PART, MONTH_ABBREVIATIONS)


def date_text_day(text: Column) -> Column:
    """The day number that ends the label; NULL if missing or not numeric."""
    digits = F.regexp_extract(text, _DAY_PART, 1)
    return F.when(digits != "", digits.try_cast("int"))
