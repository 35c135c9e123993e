"""Column expressions shared by the operators: all JVM-side, codegen-friendly."""

from contrail.functions.clock import departure_band, hhmm_difference
from contrail.functions.flags import is_completed
from contrail.functions.dates import (
    MONTH_ABBREVIATIONS,
    WEEKDAY_ABBREVIATIONS,
    date_text_day,
    date_text_month,
    date_text_weekday,
)
from contrail.functions.numbers import WHOLE_NUMBER_PATTERN, is_whole_number, whole_int

__all__ = [
    "MONTH_ABBREVIATIONS",
    "WEEKDAY_ABBREVIATIONS",
    "WHOLE_NUMBER_PATTERN",
    "date_text_day",
    "date_text_month",
    "date_text_weekday",
    "departure_band",
    "hhmm_difference",
    "is_completed",
    "is_whole_number",
    "whole_int",
]
