"""Named queries over one folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
parquet tables (``statement_lines``, ``uploads``, ``accounts``,
``master_record``, ``txn_labels``, ``categories``) and returns a lazy
DataFrame. Queries over the ledger build it from the inputs with
``operators.ledger``, numbered only where the order of all rows counts; the writing jobs put their tables under
a fresh folder of the session's shared work folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.functions import amount_label, day_label, month_label
from centwise.operators import accounts as acc
from centwise.operators import (
    audits,
    balances,
    cleaning,
    corrections,
    flows,
    forecast,
    ledger,
    payments,
    reports,
    transfers,
)
from centwise.schemas import LEDGER_COLUMNS, TXN_KEY
from centwise.session import fresh_folder
from centwise.sources import tables as t


class Inputs:
    """The input tables of one folder, each read once per query.

    Statement lines are parsed once; every branch of a query reads the result.
    """

    def __init__(self, spark: SparkSession, d: str):
        self.spark = spark
        self.folder = d

    @cached_property
    def lines(self) -> DataFrame:
        return t.parsed_once(cleaning.parse_lines(t.statement_lines(self.spark, self.folder)))

    @cached_property
    def uploads(self) -> DataFrame:
        return t.uploads(self.spark, self.folder)

    @cached_property
    def accounts(self) -> DataFrame:
        return t.accounts(self.spark, self.folder)

    @cached_property
    def master(self) -> DataFrame:
        return t.master_record(self.spark, self.folder)

    @cached_property
    def labels(self) -> DataFrame:
        return t.txn_labels(self.spark, self.folder)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.build_ledger(self.master, self.uploads, self.lines)

    @cached_property
    def entries(self) -> DataFrame:
        """The ledger's rows without their global numbers."""
        return ledger.unnumbered_ledger(self.master, self.uploads, self.lines)

    @cached_property
    def rejected(self) -> DataFrame:
        return cleaning.rejected_uploads(cleaning.parse_lines(self.lines))

    @cached_property
    def owners(self) -> DataFrame:
        return acc.account_owners(self.uploads, self.accounts)


def _ledger(spark: SparkSession, d: str) -> DataFrame:
    return Inputs(spark, d).ledger


# Statement lines -------------------------------------------------------------


def parse_dates(spark: SparkSession, d: str) -> DataFrame:
    """Day-first dates of every line, telling missing from malformed."""
    i = Inputs(spark, d)
    return cleaning.parse_dates(i.lines)


def to_cents(spark: SparkSession, d: str) -> DataFrame:
    """Amount and balance of every line in exact cents, with statuses."""
    i = Inputs(spark, d)
    return cleaning.to_cents(i.lines)


def drop_incomplete(spark: SparkSession, d: str) -> DataFrame:
    """Lines that have a date, an amount and a balance."""
    i = Inputs(spark, d)
    return cleaning.drop_incomplete(i.lines).select(
        "upload_id", "line_no", "date_text", "amount_text", "description", "balance_text"
    )


def transaction_order(spark: SparkSession, d: str) -> DataFrame:
    """Each file's kept lines numbered in export order."""
    i = Inputs(spark, d)
    return cleaning.transaction_order(i.lines)


def chronological_order(spark: SparkSession, d: str) -> DataFrame:
    """Each accepted file's rows numbered oldest first."""
    i = Inputs(spark, d)
    return cleaning.chronological_order(i.lines)


def statement_summary(spark: SparkSession, d: str) -> DataFrame:
    """Period, opening and closing balance and reconciliation per accepted file."""
    i = Inputs(spark, d)
    return audits.statement_summary(cleaning.clean_statement(i.lines))


# Uploads and registry ----------------------------------------------------------


def tag_account(spark: SparkSession, d: str) -> DataFrame:
    """Clean rows with their upload's account name and type."""
    i = Inputs(spark, d)
    return ledger.tag_account(i.lines, i.uploads).select(
        "upload_id", "line_no", *TXN_KEY
    )


def accounts_scan(spark: SparkSession, d: str) -> DataFrame:
    """The account registry with its declared types."""
    i = Inputs(spark, d)
    return i.accounts.select("account_name", "account_type", "last_updated", "owner_id")


def account_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Each upload's chosen account resolved against the registry."""
    i = Inputs(spark, d)
    return acc.account_lookup(i.uploads, i.accounts)


def upload_report(spark: SparkSession, d: str) -> DataFrame:
    """Per upload: status and how many lines were read, dropped, cleaned and added."""
    i = Inputs(spark, d)
    return audits.upload_report(i.uploads, i.lines, i.entries)


def duplicate_uploads(spark: SparkSession, d: str) -> DataFrame:
    """Uploads whose file exactly copies an earlier upload's file."""
    i = Inputs(spark, d)
    return audits.duplicate_uploads(i.uploads, i.lines)


def late_uploads(spark: SparkSession, d: str) -> DataFrame:
    """Ingested uploads whose period ends before an earlier one of the same account."""
    i = Inputs(spark, d)
    lines = i.lines
    uploads = i.uploads
    return audits.late_uploads(uploads, cleaning.clean_statement(lines), audits.upload_status(uploads, lines))


def _upload_periods(i: Inputs) -> DataFrame:
    """First and last day of every ingested upload that has clean rows."""
    days = F.min("txn_date").alias("start"), F.max("txn_date").alias("end")
    rows = ledger.tag_account(i.lines, i.uploads)
    return rows.groupBy("upload_id", "account_name", "uploaded_at").agg(*days)


def _stored_periods(i: Inputs) -> DataFrame:
    """First and last day of every account in the stored ledger."""
    days = F.min("txn_date").alias("start"), F.max("txn_date").alias("end")
    return ledger.stored_rows(i.master).groupBy("account_name").agg(*days).filter(F.col("start").isNotNull())


def statement_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Date ranges inside each account's history that no statement covers."""
    i = Inputs(spark, d)
    return audits.statement_gaps(
        _upload_periods(i).select("account_name", "start", "end").unionByName(_stored_periods(i))
    )


def upload_overlap_days(spark: SparkSession, d: str) -> DataFrame:
    """Per upload: days covered before it, by uploads or the stored ledger, and rows dropped as repeats."""
    i = Inputs(spark, d)
    report = audits.upload_report(i.uploads, i.lines, i.entries)
    removed = report.select("upload_id", (F.col("n_clean") - F.col("n_added")).alias("n_removed"))
    return audits.upload_overlap(_upload_periods(i), _stored_periods(i)).join(removed, "upload_id")


# Ledger -----------------------------------------------------------------------


def ledger_scan(spark: SparkSession, d: str) -> DataFrame:
    """The stored ledger with declared types, numbered by file_row."""
    i = Inputs(spark, d)
    return ledger.ledger_import(i.master)


def new_transactions(spark: SparkSession, d: str) -> DataFrame:
    """Uploaded rows the ledger has not seen: exactly what ingesting appends."""
    i = Inputs(spark, d)
    return ledger.new_transactions(i.master, i.uploads, i.lines)


def ledger_union(spark: SparkSession, d: str) -> DataFrame:
    """Bag union of stored rows and newly accepted rows."""
    i = Inputs(spark, d)
    stored = ledger.ledger_import(i.master)
    return ledger.ledger_union(stored, new_transactions(spark, d))


def expense_rows(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows that are money out."""
    i = Inputs(spark, d)
    return flows.expense_rows(i.ledger)


def income_rows(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows that are money in."""
    i = Inputs(spark, d)
    return flows.income_rows(i.ledger)


def to_units(spark: SparkSession, d: str) -> DataFrame:
    """Ledger money in currency units."""
    i = Inputs(spark, d)
    return flows.ledger_in_units(i.ledger)


def ledger_repeats(spark: SparkSession, d: str) -> DataFrame:
    """Transactions recorded more than once with identical values."""
    i = Inputs(spark, d)
    return audits.ledger_repeats(i.ledger)


def balance_breaks(spark: SparkSession, d: str) -> DataFrame:
    """Rows whose balance does not follow from the previous balance and the amount."""
    i = Inputs(spark, d)
    return audits.balance_breaks(i.ledger)


def account_overview(spark: SparkSession, d: str) -> DataFrame:
    """One summary row per account."""
    i = Inputs(spark, d)
    return audits.account_overview(i.ledger)


# Balances and net worth ---------------------------------------------------------


def closing_balance(spark: SparkSession, d: str) -> DataFrame:
    """Each account's last reported balance on each day it has rows."""
    i = Inputs(spark, d)
    return balances.closing_balance(i.entries)


def net_worth(spark: SparkSession, d: str) -> DataFrame:
    """Daily net worth on every day with transactions."""
    i = Inputs(spark, d)
    return balances.net_worth(i.entries)


def balance_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Closing balances as a table of days and accounts."""
    i = Inputs(spark, d)
    return balances.balance_matrix(i.entries)


def balance_forward_fill(spark: SparkSession, d: str) -> DataFrame:
    """Every account's carried balance on every ledger day after its first."""
    i = Inputs(spark, d)
    return balances.balance_forward_fill(i.entries)


def calendar_balances(spark: SparkSession, d: str) -> DataFrame:
    """Every account's balance on every calendar day to the ledger's end."""
    i = Inputs(spark, d)
    return balances.calendar_balances(i.entries)


def calendar_net_worth(spark: SparkSession, d: str) -> DataFrame:
    """Net worth on every calendar day."""
    i = Inputs(spark, d)
    return balances.calendar_net_worth(i.entries)


def month_end_net_worth(spark: SparkSession, d: str) -> DataFrame:
    """Net worth at each month's last ledger day and its monthly change."""
    i = Inputs(spark, d)
    return balances.month_end_net_worth(i.entries)


def net_worth_by_owner(spark: SparkSession, d: str) -> DataFrame:
    """Daily net worth per customer."""
    i = Inputs(spark, d)
    return balances.net_worth_by_group(i.entries, i.owners, "owner_id")


def series_labels(spark: SparkSession, d: str) -> DataFrame:
    """Net-worth dates and values labelled as the charts show them."""
    i = Inputs(spark, d)
    worth = balances.net_worth(i.entries)
    return worth.select(
        "txn_date",
        month_label(F.col("txn_date")).alias("month_label"),
        day_label(F.col("txn_date")).alias("day_label"),
        amount_label(F.col("net_worth")).alias("amount_label"),
    )


def balance_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Straight-line forecast of each account's closing balance."""
    i = Inputs(spark, d)
    closing = balances.closing_balance(i.entries)
    return forecast.linear_forecast(closing, ["account_name"], "balance_cents")


def net_worth_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Straight-line forecast of total net worth."""
    i = Inputs(spark, d)
    worth = balances.net_worth(i.entries)
    return forecast.linear_forecast(worth, [], "net_worth_cents")


def forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    """How far forecasts made at each past month end missed the balance six months later."""
    i = Inputs(spark, d)
    return forecast.forecast_backtest(balances.closing_balance(i.entries))


# Corrections --------------------------------------------------------------------


def ledger_cleanup(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows that repeat another source's in a different spelling; the ledger without them is written."""
    i = Inputs(spark, d)
    book = fresh_folder(spark, "book")
    corrections.spelling_duplicates(i.ledger).write.parquet(f"{book}/duplicates")
    found = spark.read.parquet(f"{book}/duplicates")
    i.ledger.join(found.where("duplicate_of is not null"), "entry_seq", "left_anti").write.parquet(f"{book}/ledger")
    return found


def withdraw_uploads(spark: SparkSession, d: str) -> DataFrame:
    """What changes in the ledger when every tenth upload is taken back; the ledger after it is written."""
    i = Inputs(spark, d)
    book = fresh_folder(spark, "book")
    withdrawn = i.uploads.where("upload_id % 10 = 0")
    corrections.withdrawal_changes(i.ledger, i.uploads, i.lines, withdrawn).write.parquet(f"{book}/changes")
    changes = spark.read.parquet(f"{book}/changes")
    corrections.ledger_after_withdrawal(i.ledger, i.uploads, changes).write.parquet(f"{book}/ledger")
    return changes


# Flows ------------------------------------------------------------------------


def account_daily_flow(spark: SparkSession, d: str) -> DataFrame:
    """Net amount and rows per account and day."""
    i = Inputs(spark, d)
    return flows.account_daily_flow(i.entries)


def sum_across_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Daily total of the per-account flows."""
    i = Inputs(spark, d)
    return flows.sum_across_accounts(flows.account_daily_flow(i.entries))


def daily_expenses(spark: SparkSession, d: str) -> DataFrame:
    """Money spent per day across all accounts."""
    i = Inputs(spark, d)
    return flows.daily_expenses(i.entries)


def daily_income(spark: SparkSession, d: str) -> DataFrame:
    """Money received per day across all accounts."""
    i = Inputs(spark, d)
    return flows.daily_income(i.entries)


def monthly_cashflow(spark: SparkSession, d: str) -> DataFrame:
    """Money in, out and net per account and month."""
    i = Inputs(spark, d)
    return flows.monthly_cashflow(i.entries)


def rolling_expenses_30d(spark: SparkSession, d: str) -> DataFrame:
    """Each account's spending over the 30 days ending on each of its days."""
    i = Inputs(spark, d)
    return flows.rolling_expenses_30d(i.entries)


def top_expenses(spark: SparkSession, d: str) -> DataFrame:
    """The ten largest expenses of each month."""
    i = Inputs(spark, d)
    return flows.top_expenses(i.ledger)


def spend_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile expense per month."""
    i = Inputs(spark, d)
    return flows.spend_quantiles(i.entries)


def active_accounts_approx(spark: SparkSession, d: str) -> DataFrame:
    """Rows and approximate distinct active accounts per day."""
    i = Inputs(spark, d)
    return flows.active_accounts_approx(i.entries)


def owner_daily_flow(spark: SparkSession, d: str) -> DataFrame:
    """Daily income and spending per customer."""
    i = Inputs(spark, d)
    return flows.daily_flow_by_group(i.entries, i.owners, "owner_id")


def _transfers(i: Inputs) -> DataFrame:
    return transfers.internal_transfers(i.ledger, i.owners)


def internal_transfers(spark: SparkSession, d: str) -> DataFrame:
    """Same-day opposite movements between two accounts of one customer."""
    return _transfers(Inputs(spark, d))


def expenses_excluding_transfers(spark: SparkSession, d: str) -> DataFrame:
    """Daily spending without transfers between a customer's own accounts."""
    i = Inputs(spark, d)
    return flows.daily_expenses(transfers.amounts_without_transfers(i.ledger, _transfers(i)))


def income_excluding_transfers(spark: SparkSession, d: str) -> DataFrame:
    """Daily income without transfers between a customer's own accounts."""
    i = Inputs(spark, d)
    return flows.daily_income(transfers.amounts_without_transfers(i.ledger, _transfers(i)))


def transfer_candidates_unpaired(spark: SparkSession, d: str) -> DataFrame:
    """Rows that could be one side of a transfer but were left over after pairing."""
    i = Inputs(spark, d)
    return transfers.unpaired_candidates(i.ledger, i.owners, _transfers(i))


def _payments(i: Inputs) -> DataFrame:
    """Money out, without transfers between a customer's own accounts."""
    paid = _transfers(i).select(F.col("debit_entry").alias("entry_seq"))
    return i.ledger.where("amount_cents < 0").join(paid, "entry_seq", "left_anti")


def recurring_payments(spark: SparkSession, d: str) -> DataFrame:
    """Payments that an account makes monthly, such as subscriptions and bills."""
    return payments.recurring_payments(_payments(Inputs(spark, d)))


def payments_ahead(spark: SparkSession, d: str) -> DataFrame:
    """Every account's next recurring payments and the balance that they leave."""
    i = Inputs(spark, d)
    return payments.payments_ahead(_payments(i), balances.closing_balance(i.ledger))


# Customers ----------------------------------------------------------------------


def customer_monthly_report(spark: SparkSession, d: str) -> DataFrame:
    """Income, spending and month-end net worth of every customer."""
    i = Inputs(spark, d)
    return reports.customer_monthly_report(i.ledger, i.owners, _transfers(i))


def net_worth_changes(spark: SparkSession, d: str) -> DataFrame:
    """Every customer's change in net worth by month, explained."""
    i = Inputs(spark, d)
    report = reports.customer_monthly_report(i.ledger, i.owners, _transfers(i))
    return reports.net_worth_changes(i.ledger, i.owners, report)


# Stored tables ------------------------------------------------------------------


def account_type_canonical(spark: SparkSession, d: str) -> DataFrame:
    """Every spelling of an account type with the kind it stands for."""
    i = Inputs(spark, d)
    return acc.canonical_types(i.accounts, i.uploads, i.master)


# Categories ---------------------------------------------------------------------
