import datetime as dt

STATEMENT_DDL = "upload_id bigint, line_no bigint, date_text string, amount_text string, description string, balance_text string"
UPLOADS_DDL = "upload_id bigint, file_name string, account_name string, account_type string, owner_id bigint, uploaded_at timestamp_ntz"
MASTER_DDL = (
    "file_row bigint, date_text string, amount_cents bigint, description string, balance_cents bigint, "
    "account_name string, account_type string"
)
ACCOUNTS_DDL = "account_name string, account_type string, last_updated timestamp_ntz, owner_id bigint"
LEDGER_DDL = (
    "entry_seq bigint, txn_date date, amount_cents bigint, description string, balance_cents bigint, "
    "account_name string, account_type string, upload_id bigint, line_no bigint"
)


def day(text):
    return dt.datetime.strptime(text, "%d/%m/%Y").date()


def at(hour):
    return dt.datetime(2024, 5, 1, hour, 0, 0)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else sorted(tuple(r) for r in df.collect())
