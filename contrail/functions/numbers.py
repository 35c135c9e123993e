"""Reading numbers that the landed files hold as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed run of decimal digits, with nothing around it.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def is_whole_number(c: Column) -> Column:
    """True when the text is an optionally signed whole number."""
    return c.rlike(WHOLE_NUMBER_PATTERN)


def whole_int(c: Column, data_type: T.DataType | None = None) -> Column:
    """Read a column as an int.

    Text that is an optionally signed whole number becomes that number; ``NA``,
    empty text, padded text, decimals and numbers outside the int range become
    NULL. Integral columns pass through. ``try_cast`` keeps this safe under ANSI
    mode, where a plain cast of ``NA`` would fail the job.
    """
    if data_type is not None and isinstance(data_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("int")
    if data_type is not None and isinstance(data_type, T.LongType):
        return c.try_cast("int")
    text = c.cast("string")
    return F.when(is_whole_number(text), text.try_cast("int"))
