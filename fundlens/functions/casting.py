"""Lenient text-to-integer conversion.

Raw exports hold numbers as text with stray spaces, fractions and junk.  The
conversion trims spaces, accepts an optional sign followed by digits with an
optional decimal point (at least one digit in all), truncates toward zero and
returns NULL for anything else or for a value outside the target type.  It
never fails, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a fraction alone:
# at least one digit in all.  \z, unlike $, does not accept a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# The signed integer part of a well-formed number ("-12" of "-12.7", "" of ".5").
INTEGER_PART = r"^([+-]?[0-9]*)"


def lenient_integer(col: Column | str, type_name: str = "int") -> Column:
    """Convert text to ``int`` or ``bigint`` leniently (see module doc).

    The integer part is cast directly, never through a double, so long
    values keep every digit and out-of-range values become NULL.  Two
    regular expressions per value: one to validate, one to extract.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    whole = F.regexp_extract(text, INTEGER_PART, 1)
    no_digits = whole.isin("", "+", "-")
    return F.when(text.rlike(NUMBER_PATTERN),
                  F.when(no_digits, F.lit(0).cast(type_name)).otherwise(whole.try_cast(type_name)))
