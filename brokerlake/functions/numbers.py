"""Number and date parsing for export text.

Exports write numbers with a decimal comma or point and may group thousands with spaces or
no-break spaces. Text is normalized first and then parsed into a wide decimal, so a value that is
merely too large for its column can be told apart from text that is not a number at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerlake.functions.text import trim_space

# An optional minus, digits, and at most one decimal mark followed by digits.
NUMBER_PATTERN = r"^-?[0-9]+(?:[.,][0-9]+)?\z"
_NUMBER = NUMBER_PATTERN
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WIDE = "decimal(38,16)"


def number_text(c: Column) -> Column:
    """Drop spaces and no-break spaces anywhere in the text."""
    return F.replace(F.replace(c, F.lit(" "), F.lit("")), F.lit("\u00a0"), F.lit(""))


def parsed_number(text: Column) -> Column:
    """The wide decimal that a number's text names; NULL if it is too large."""
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(WIDE)


def wide_number(c: Column) -> Column:
    """Parse to decimal(38,16); NULL for text that is not a number."""
    t = number_text(c)
    return F.when(t.rlike(_NUMBER), parsed_number(t))


def too_wide(c: Column) -> Column:
    """A number with more than 22 integer digits, too large for any column."""
    t = number_text(c)
    return t.rlike(_NUMBER) & parsed_number(t).isNull()


def rounded(c: Column, scale: int) -> Column:
    """Round half away from zero to `scale` decimals."""
    return F.round(wide_number(c), scale)


def parse_date(c: Column) -> Column:
    """A trimmed yyyy-MM-dd text that names a real calendar day, else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))
