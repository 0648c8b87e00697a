"""Recurring payments: payees that an account pays once a month, and what they take next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.functions import payee_name


def _monthly_runs(expenses: DataFrame, least: int) -> DataFrame:
    """``recurring_payments`` with the day and sum of each run's last month."""
    paid = expenses.select(
        "account_name",
        payee_name(F.col("description")).alias("payee"),
        F.trunc("txn_date", "month").alias("month"),
        "txn_date",
        "amount_cents",
    ).where("payee != ''")
    monthly = paid.groupBy("account_name", "payee", "month").agg(
        F.min("txn_date").alias("_first"), F.max("txn_date").alias("_last"), F.sum("amount_cents").alias("_cents")
    )
    series = Window.partitionBy("account_name", "payee").orderBy("month")
    runs = monthly.where("_first = _last").withColumn("_run", F.add_months("month", -F.row_number().over(series)))
    return (
        runs.groupBy("account_name", "payee", "_run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("n_months"),
            F.sum("_cents").alias("total_cents"),
            F.max("_last").alias("last_date"),
            F.max_by("_cents", "month").alias("last_cents"),
        )
        .where(F.col("n_months") >= least)
        .drop("_run")
    )


def recurring_payments(expenses: DataFrame, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` months in a row in which an account paid a payee on one day each.

    ``expenses`` are ledger rows. A payee is a description without case, digits and
    punctuation (``functions.payee_name``); rows without one are left out. Rows are
    first reduced to one per account, payee and month, so busy payees cost no more
    than others. Counted from a month's place in its series, all months of one run
    point back to the same month.
    """
    return _monthly_runs(expenses, least).drop("last_date", "last_cents")


def payments_ahead(expenses: DataFrame, closing: DataFrame, least: int = 3) -> DataFrame:
    """Each account's next recurring payments and the balance that they leave.

    ``closing`` are the accounts' closing balances. A payment is expected a month after
    the last one of its run, on the same day of the month or the month's last day, if
    that run reaches the account's latest month or the one before. Payments due up to
    the account's last day were missed and are left out. No income is assumed, and
    payments due on one day leave the same balance.
    """
    latest = closing.groupBy("account_name").agg(
        F.max("txn_date").alias("_day"), F.max_by("balance_cents", "txn_date").alias("_balance")
    )
    due = _monthly_runs(expenses, least).select(
        "account_name", "payee", F.add_months("last_date", 1).alias("due_date"), F.col("last_cents").alias("amount_cents"), "last_month"
    )
    current = F.col("last_month") >= F.add_months(F.trunc("_day", "month"), -1)
    ahead = due.join(latest, "account_name").where(current & (F.col("due_date") > F.col("_day")))
    so_far = F.sum("amount_cents").over(Window.partitionBy("account_name").orderBy("due_date"))
    return ahead.select("account_name", "payee", "due_date", "amount_cents", (F.col("_balance") + so_far).alias("balance_after_cents"))
