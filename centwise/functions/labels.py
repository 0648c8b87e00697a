"""Chart-style labels for daily series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(d: Column) -> Column:
    """Three-letter English month; in January also the year on a new line."""
    short = F.date_format(d, "MMM")
    return F.when(F.month(d) == 1, F.concat(short, F.lit(" \n "), F.date_format(d, "yyyy"))).otherwise(
        short
    )


def day_label(d: Column) -> Column:
    """Day of month as two digits."""
    return F.date_format(d, "dd")


def amount_label(units: Column) -> Column:
    """'$' then the amount with two decimals and no separators: $-12.00."""
    return F.concat(F.lit("$"), units.cast("decimal(20,2)").cast("string"))
