"""Column expressions: text checks, day-first dates, exact money, labels.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from centwise.functions.dates import date_status, parse_day_first
from centwise.functions.labels import amount_label, day_label, month_label
from centwise.functions.money import cents_status, text_to_cents, to_units
from centwise.functions.text import is_blank_or_null, is_missing, normalise_description, payee_name

__all__ = [
    "amount_label",
    "cents_status",
    "date_status",
    "day_label",
    "is_blank_or_null",
    "is_missing",
    "month_label",
    "normalise_description",
    "parse_day_first",
    "payee_name",
    "text_to_cents",
    "to_units",
]
