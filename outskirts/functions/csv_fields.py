"""Parsing and validation of numeric CSV fields, with reject reasons for invalid lines."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal in ASCII digits with optional sign, decimal point and exponent. The value may be padded
# with spaces and then enclosed in one pair of double quotes.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER_FIELD = rf'\A("?+) *+{DECIMAL} *+\1\z'
EMPTY_FIELD = r'\A("?+) *+\1\z'


def parse_number(field: Column) -> Column:
    """Parse a field that passes :func:`is_number` to the nearest double."""
    return F.replace(field, F.lit('"')).try_cast("double")


def is_number(field: Column) -> Column:
    """Return true if the field is a decimal that does not overflow a double.

    A plain cast would also accept literals such as ``NaN``, hexadecimals and suffixes like ``5d``.
    """
    return field.rlike(NUMBER_FIELD) & (F.abs(parse_number(field)) < math.inf)


def reject_reason(x: Column, y: Column) -> Column:
    """Return the reject reason for a line's first two fields (null if valid). ``y`` may be null."""
    return (
        F.when(is_number(x) & is_number(y), None)
        .when(y.isNull(), F.when(F.trim(x) == "", "blank").otherwise("one_field"))
        .when(x.rlike(EMPTY_FIELD) | y.rlike(EMPTY_FIELD), "empty_field")
        .otherwise("not_a_number")
    )
