"""Text predicates and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that statement exports use for "no value" in date and money fields.
MISSING_TOKENS = ("N/A", "n/a", "NA", "null", "NULL", "NaN", "nan", "None")


def is_blank_or_null(c: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return c.isNull() | c.rlike(r"^\s*$")


def is_missing(c: Column) -> Column:
    """True when a date or money field holds no value.

    Missing is null, empty or blank text, or exactly one of
    ``MISSING_TOKENS``. Anything else is a value, possibly malformed.
    """
    return is_blank_or_null(c) | c.isin(*MISSING_TOKENS)


def normalise_description(c: Column) -> Column:
    """Trim, collapse runs of Unicode white space to one space, lower case.

    Two descriptions that differ only in case or spacing normalise equal.
    """
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def payee_name(description: Column) -> Column:
    """The words of a description in lower case: letters and combining marks, single spaces between.

    Payments to one payee compare equal whatever their case, punctuation and reference numbers.
    """
    return F.trim(F.regexp_replace(F.lower(description), r"[^\p{L}\p{M}]+", " "))
