"""Column layouts and types shared by every job.

Money is always ``bigint`` cents; dates are ``date``; upload times are
zone-less wall-clock timestamps.
"""

from pyspark.sql import types as T

# The six values that identify a ledger transaction when deduplicating.
TXN_KEY = [
    "txn_date",
    "amount_cents",
    "description",
    "balance_cents",
    "account_name",
    "account_type",
]

LEDGER_COLUMNS = ["entry_seq", *TXN_KEY, "upload_id", "line_no"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_seq", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("balance_cents", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

# Raw statement lines: four positional text fields plus their origin.
STATEMENT_FIELDS = ["date_text", "amount_text", "description", "balance_text"]

STATEMENT_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in STATEMENT_FIELDS]
)

# Stored layouts the jobs expect, in stored column order.
MASTER_RECORD_COLUMNS = [
    "file_row",
    "date_text",
    "amount_cents",
    "description",
    "balance_cents",
    "account_name",
    "account_type",
]
ACCOUNTS_COLUMNS = ["account_name", "account_type", "last_updated", "owner_id"]

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("owner_id", T.LongType()),
    ]
)

# Header line of the legacy ledger CSV layout.
LEDGER_CSV_HEADER = ["Date", "Amount", "Desc", "Balance", "Account Name", "Account Type"]

# Money shown in currency units keeps exactly two decimals.
UNITS_TYPE = T.DecimalType(20, 2)
