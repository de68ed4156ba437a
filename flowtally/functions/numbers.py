"""Numeric parsing and exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def _parse_decimal(text: Column) -> Column:
    # On its own, the cast would also accept forms such as NaN, 1d and 0x1p3.
    return F.when(~text.rlike("[^0-9eE.+ -]"), text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse an optionally space-padded ASCII decimal string to a finite double; null if invalid."""
    return finite_or_null(_parse_decimal(text))


def parse_int(text: Column) -> Column:
    """Parse a decimal string to a 32-bit int, truncating toward zero; null if invalid or out of range."""
    return _parse_decimal(text).try_cast("int")


def parse_whole(text: Column) -> Column:
    """Parse an optionally space-padded string such as ``3`` or ``3.0`` to an exact 64-bit integer."""
    return F.regexp_extract(text, r"\A *([+-]?[0-9]+)(?:\.0*)? *\z", 1).try_cast("long")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to two decimal places.

    Integer arithmetic avoids floating-point error: as a double, 201 / 200 is just below 1.005.
    """
    abs_numerator = F.abs(numerator.cast("long"))
    quotient = F.call_function("div", abs_numerator, denominator)
    hundredths = F.call_function(
        "div", abs_numerator % denominator * 200 + denominator, denominator * 2
    )
    return (
        F.when(numerator < 0, -1).otherwise(1) * (quotient * 100 + hundredths) / 100.0
    )
