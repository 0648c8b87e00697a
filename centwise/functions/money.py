"""Exact money: statement text to integer cents and cents to units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centwise.functions.text import is_missing
from centwise.schemas import UNITS_TYPE

# An optionally signed decimal number, exponent allowed: 19.99, +25.00, 1.0E4.
MONEY_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Wide enough for every bigint cent amount and 20 decimals of input, so
# multiplying by 100 never rounds before the truncation below.
_EXACT = "decimal(38,20)"
# What stands up to the second decimal of a longer number; the rest is less than a cent.
_WHOLE_CENTS = r"^([+-]?[0-9]*\.[0-9]{2})[0-9]+\z"


def text_to_cents(c: Column) -> Column:
    """Cents of a money text, truncated toward zero; null unless well formed.

    19.99 -> 1999, 1.239 -> 123, -1.239 -> -123, -0.005 -> 0. Text is parsed
    straight to decimal, never through a float, so no cent is lost; surplus
    decimals are cut from the text first, as the decimal type would round them.
    Numbers with an exponent are exact to 20 decimals.
    """
    cut = F.when(F.length(c) > 20, F.regexp_replace(c, _WHOLE_CENTS, "$1")).otherwise(c)
    exact = F.when(c.rlike(MONEY_SHAPE), cut.try_cast(_EXACT))
    return (exact * F.lit(100)).try_cast("bigint")


def cents_status(c: Column) -> Column:
    """``ok``, ``missing`` or ``malformed`` for a money text."""
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(text_to_cents(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def to_units(cents: Column) -> Column:
    """Integer cents as currency units with exactly two decimals."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(UNITS_TYPE)
