"""Typing of raw observation text into dates and decimal percents.

Both parsers are pure column expressions, so they stay inside whole-stage codegen
and run wherever the rows are; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelab.functions.util import as_col

# Dates arrive day first: two-digit day, two-digit month, four-digit year.
DATE_TEXT_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# A decimal number with optional sign and an exponent of up to four digits, ASCII digits only.
NUMBER_TEXT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?0*[0-9]{1,4})?\z"
# With any other exponent, these are zero: a zero, and a number with a negative exponent.
ZERO_TEXT_PATTERN = r"\A[+-]?((0+\.?0*|\.0+)[eE][+-]?|([0-9]+\.?[0-9]*|\.[0-9]+)[eE]-)[0-9]+\z"
# Every stored rate is a percent with eight decimal places.
PERCENT_TYPE = "decimal(18,8)"


def parse_date_text(data) -> Column:
    """Date denoted by ``dd/MM/yyyy`` text, or null.

    The text must be exactly two digits, a slash, two digits, a slash and four
    digits, and name a real calendar day: ``1/2/2020``, ``2020-02-01``,
    ``31/02/2020`` and text with surrounding space all give null.
    """
    c = as_col(data)
    shaped = c.rlike(DATE_TEXT_PATTERN) & (F.substring(c, 7, 4) != F.lit("0000"))
    # A cast of ISO text is faster than a date format.
    iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(shaped, iso.try_cast("date"))


def clean_value_text(valor) -> Column:
    """Value text with surrounding white space removed and every comma made a dot."""
    trimmed = F.regexp_replace(as_col(valor), r"(?U)\A\s+|\s+\z", "")
    return F.translate(trimmed, ",", ".")


def parse_value_text(valor) -> Column:
    """Decimal percent denoted by value text, rounded half away from zero to 8 places.

    ``0,5`` and `` 0.5 `` give 0.5, ``1e-2`` gives 0.01, ``1,234`` gives 1.234, and
    ``1e-999999999`` gives 0. ``NaN``, infinity, empty text, ``1.234,56`` and magnitudes
    of 10^10 or more give null (the last because they overflow DECIMAL(18,8)).
    """
    # Most text has no space around it, which saves the trimming. Larger exponents settle the
    # result alone (only ten thousand digits could outweigh one); a cast of them fails or takes long.
    plain, trimmed = F.translate(as_col(valor), ",", "."), clean_value_text(valor)
    return (
        F.when(plain.rlike(NUMBER_TEXT_PATTERN), plain.try_cast(PERCENT_TYPE))
        .when(trimmed.rlike(NUMBER_TEXT_PATTERN), trimmed.try_cast(PERCENT_TYPE))
        .when(trimmed.rlike(ZERO_TEXT_PATTERN), F.lit(0).cast(PERCENT_TYPE))
    )


def with_typed_columns(raw, date_col: str = "data", value_col: str = "valor"):
    """Add ``reference_date`` and ``value_pct`` typed from the raw text columns."""
    return raw.withColumns(
        {"reference_date": parse_date_text(date_col), "value_pct": parse_value_text(value_col)}
    )
