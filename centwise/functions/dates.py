"""Day-first statement dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centwise.functions.text import is_missing

# d/m/yyyy: one or two digit day and month, four digit year.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_PATTERN = "d/M/yyyy"
# dd/mm/yyyy, the form that the ledger export writes.
PADDED_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_day_first(c: Column) -> Column:
    """The date named by ``d/m/yyyy`` text, or null when it names no real day."""
    return F.when(c.rlike(DAY_FIRST_SHAPE), F.try_to_date(c, DAY_FIRST_PATTERN))


def date_status(c: Column) -> Column:
    """``ok``, ``missing`` or ``malformed`` for day-first date text."""
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(parse_day_first(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
