"""From raw statement lines to clean, typed rows in cents.

A statement line carries four positional text fields. Every line is
parsed once (``parse_lines``); the other operators are filters and
aggregates over that parse, so the text is never re-read.

Rules:

* a date, amount or balance is *missing* when null, blank or one of the
  usual "no value" spellings; lines missing any of the three are dropped;
* a remaining line with a malformed date, amount or balance, or a null or
  empty description, rejects its whole file (a header line is malformed
  in all three typed fields, so it rejects its file too);
* the rows of accepted files are numbered oldest first; within one day
  the bank's export order (newest first) is reversed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.functions import cents_status, date_status, is_missing, parse_day_first, text_to_cents
from centwise.operators.ordering import number_within

# Lines per bucket when numbering inside one file; see operators.ordering.
LINE_BUCKET = 4096


# Columns that parse_lines adds to raw statement lines.
PARSED_COLUMNS = [
    "txn_date",
    "amount_cents",
    "balance_cents",
    "date_status",
    "amount_status",
    "balance_status",
    "description_missing",
]


def _status(missing: str, value: str) -> Column:
    return (
        F.when(F.col(missing), F.lit("missing"))
        .when(F.col(value).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed values and per-field statuses to raw statement lines.

    Values are parsed once in one projection and the statuses derived from
    them in the next, so no date or decimal parse runs twice per line.
    Lines that already carry the parsed columns are returned as they are.
    """
    if set(PARSED_COLUMNS) <= set(lines.columns):
        return lines
    values = lines.withColumns(
        {
            "txn_date": parse_day_first(F.col("date_text")),
            "amount_cents": text_to_cents(F.col("amount_text")),
            "balance_cents": text_to_cents(F.col("balance_text")),
            "_date_missing": is_missing(F.col("date_text")),
            "_amount_missing": is_missing(F.col("amount_text")),
            "_balance_missing": is_missing(F.col("balance_text")),
        }
    )
    return values.withColumns(
        {
            "date_status": _status("_date_missing", "txn_date"),
            "amount_status": _status("_amount_missing", "amount_cents"),
            "balance_status": _status("_balance_missing", "balance_cents"),
            "description_missing": F.col("description").isNull() | (F.col("description") == ""),
        }
    ).drop("_date_missing", "_amount_missing", "_balance_missing")


def incomplete() -> Column:
    """True for a parsed line missing its date, amount or balance."""
    return (
        (F.col("date_status") == "missing")
        | (F.col("amount_status") == "missing")
        | (F.col("balance_status") == "missing")
    )


def breaks_file() -> Column:
    """True for a kept line that rejects its file."""
    return (
        (F.col("date_status") == "malformed")
        | (F.col("amount_status") == "malformed")
        | (F.col("balance_status") == "malformed")
        | F.col("description_missing")
    )


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Lines whose date, amount and balance are all present, text unchanged."""
    parsed = parse_lines(lines)
    raw = [c for c in lines.columns if c not in PARSED_COLUMNS]
    return parsed.filter(~incomplete()).select(*raw)


def rejected_uploads(parsed: DataFrame) -> DataFrame:
    """``upload_id`` of every file that clean_statement rejects."""
    return parsed.filter(~incomplete() & breaks_file()).select("upload_id").distinct()


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Kept lines of files that pass validation."""
    kept = parsed.filter(~incomplete())
    return kept.join(rejected_uploads(parsed), "upload_id", "left_anti")


def with_statement_seq(rows: DataFrame, name: str = "seq") -> DataFrame:
    """Number each upload's rows 1..n by date ascending, then line descending."""
    return number_within(
        rows,
        by=["upload_id"],
        order=[F.col("line_no").desc()],
        buckets=[
            ("_day", F.col("txn_date"), True),
            ("_block", F.floor(F.col("line_no") / LINE_BUCKET), False),
        ],
        name=name,
    )


def clean_statement(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted statement file, oldest first per file."""
    rows = accepted_lines(parse_lines(lines)).select(
        "upload_id", "line_no", "txn_date", "amount_cents", "description", "balance_cents"
    )
    return with_statement_seq(rows).select(
        "upload_id",
        "line_no",
        "seq",
        "txn_date",
        "amount_cents",
        "description",
        "balance_cents",
    )


def transaction_order(lines: DataFrame) -> DataFrame:
    """Number each file's kept lines 1..n in export order (line_no ascending)."""
    kept = drop_incomplete(lines).select("upload_id", "line_no")
    return number_within(
        kept,
        by=["upload_id"],
        order=[F.col("line_no").asc()],
        buckets=[("_block", F.floor(F.col("line_no") / LINE_BUCKET), True)],
        name="txn_order",
    )


def chronological_order(lines: DataFrame) -> DataFrame:
    """Each accepted file's rows with their oldest-first position ``seq``."""
    return clean_statement(lines).select("upload_id", "line_no", "txn_date", "seq")


def parse_dates(lines: DataFrame) -> DataFrame:
    """Per line: the parsed date and whether it was ok, missing or malformed."""
    return lines.select(
        "upload_id",
        "line_no",
        parse_day_first(F.col("date_text")).alias("txn_date"),
        date_status(F.col("date_text")).alias("date_status"),
    )


def to_cents(lines: DataFrame) -> DataFrame:
    """Per line: amount and balance in cents, each with its status."""
    return lines.select(
        "upload_id",
        "line_no",
        F.when(cents_status(F.col("amount_text")) == "ok", text_to_cents(F.col("amount_text"))).alias(
            "amount_cents"
        ),
        cents_status(F.col("amount_text")).alias("amount_status"),
        F.when(
            cents_status(F.col("balance_text")) == "ok", text_to_cents(F.col("balance_text"))
        ).alias("balance_cents"),
        cents_status(F.col("balance_text")).alias("balance_status"),
    )
