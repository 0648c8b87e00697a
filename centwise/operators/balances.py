"""Balances over the ledger: closing balances, net worth and filled grids.

An *account* here is an ``account_name``; its type text is ignored. The
closing balance of an account on a day is the balance of its row that was
appended last that day, so a later upload wins a day even when its rows
happened earlier.

Net worth avoids the date x account matrix: each account's closing
balances become *changes* (balance minus the account's previous closing
balance), changes are summed per day, and a running sum over days adds them
up. The changes telescope to each account's latest balance, so the running
sum is exactly the sum of carried-forward balances. Every step after the
first aggregate works on one row per account and day, and the only
unpartitioned window runs over one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.functions import to_units
from centwise.session import work_dir


def closing_balance(ledger: DataFrame) -> DataFrame:
    """One row per account and day with rows: the day's last reported balance.

    A numbered ledger orders rows by ``entry_seq``. Without that column, the last
    row of each upload is found first, then the last upload (see
    ``operators.ledger.unnumbered_ledger``).
    """
    day = ["txn_date", "account_name"]
    if "entry_seq" in ledger.columns:
        return ledger.groupBy(*day).agg(F.max_by("balance_cents", "entry_seq").alias("balance_cents"))
    per_upload = ledger.groupBy(*day, "uploaded_at", "upload_id").agg(F.max_by("balance_cents", "place").alias("balance_cents"))
    latest = F.max_by("balance_cents", F.struct("uploaded_at", "upload_id"))
    return per_upload.groupBy(*day).agg(latest.alias("balance_cents"))


def _stored_closing(ledger: DataFrame) -> DataFrame:
    """Closing balances, computed once for the several steps that read them."""
    work_dir(ledger.sparkSession)
    return closing_balance(ledger).checkpoint()


def balance_changes(closing: DataFrame) -> DataFrame:
    """Each closing balance minus the account's previous closing balance."""
    per_account = Window.partitionBy("account_name").orderBy("txn_date")
    return closing.withColumn(
        "change_cents",
        F.col("balance_cents") - F.coalesce(F.lag("balance_cents").over(per_account), F.lit(0)),
    )


def _running(daily: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    ordered = Window.partitionBy(*by).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(name, F.sum(value).over(ordered))


def net_worth(ledger: DataFrame) -> DataFrame:
    """Per day with rows: the sum of every account's latest closing balance."""
    changes = balance_changes(closing_balance(ledger))
    daily = changes.groupBy("txn_date").agg(F.sum("change_cents").alias("_change"))
    return (
        _running(daily, [], "_change", "net_worth_cents")
        .select(
            "txn_date",
            F.col("net_worth_cents").cast("bigint").alias("net_worth_cents"),
            to_units(F.col("net_worth_cents")).alias("net_worth"),
        )
    )


def net_worth_by_group(ledger: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Net worth per group of accounts (``groups``: account_name -> group).

    The same telescoping sum as ``net_worth``, with the running sum
    partitioned by group: one row per group and day.
    """
    changes = balance_changes(closing_balance(ledger)).join(groups, "account_name", "left")
    daily = changes.groupBy(group, "txn_date").agg(F.sum("change_cents").alias("_change"))
    return _running(daily, [group], "_change", "net_worth_cents").select(
        group, "txn_date", F.col("net_worth_cents").cast("bigint").alias("net_worth_cents")
    )


def balance_matrix(ledger: DataFrame, accounts: list[str] | None = None, most: int = 5000) -> DataFrame:
    """Wide closing balances: one row per day, one column per account name.

    Without ``accounts``, all accounts of the ledger are shown, in name order. A table
    can't be wider than some thousand columns: accounts after the first ``most`` share
    a last column ``other_accounts``, which maps account names to the day's balances
    (null on days when none of them has one). Cells of days without rows are null. Column names ignore case, so an account whose name is taken by an earlier
    column has its number among such names added, as in ``savings (2)``.
    """
    closing, others = closing_balance(ledger), None
    if accounts is None:
        named = ledger.where("account_name is not null").select("account_name").distinct()
        accounts = [row.account_name for row in named.orderBy("account_name").limit(most + 1).collect()]
        if len(accounts) > most:
            beyond = closing.where(F.col("account_name") >= accounts.pop())
            entries = F.collect_list(F.struct("account_name", "balance_cents"))
            others = beyond.groupBy(F.col("txn_date").alias("_day")).agg(F.map_from_entries(entries).alias("other_accounts"))
    accounts, taken, columns = sorted(set(accounts)), {"txn_date", "other_accounts" if others else "txn_date"}, []
    for account in accounts:
        name, n = account, 1
        while name.lower() in taken:
            n += 1
            name = f"{account} ({n})"
        taken.add(name.lower())
        columns.append(name)
    cells = closing.where(F.col("account_name").isin(accounts)).groupBy("txn_date").pivot("account_name", accounts)
    table = cells.agg(F.first("balance_cents")).toDF("txn_date", *columns)
    if others is None:
        return table
    days = table.withColumnRenamed("txn_date", "_date").join(others, F.col("_date").eqNullSafe(F.col("_day")), "full")
    return days.withColumn("_date", F.coalesce("_date", "_day")).drop("_day").withColumnRenamed("_date", "txn_date")


def _spans(closing: DataFrame, end) -> DataFrame:
    """Each closing balance with the last day it holds before the next one."""
    per_account = Window.partitionBy("account_name").orderBy("txn_date")
    return closing.withColumn(
        "_until", F.coalesce(F.date_sub(F.lead("txn_date").over(per_account), 1), F.lit(end))
    )


def ledger_end(ledger: DataFrame):
    """The last transaction date of the ledger (one scalar)."""
    return ledger.agg(F.max("txn_date")).first()[0]


def calendar_balances(ledger: DataFrame) -> DataFrame:
    """Every account's balance on every calendar day from its first day to the ledger's end.

    Each closing balance is spread over the days until the account's next
    closing day (``sequence`` + ``explode``), so the output is produced
    directly, without any join between accounts and dates.
    """
    return _every_day(_stored_closing(ledger))


def _every_day(closing: DataFrame) -> DataFrame:
    spans = _spans(closing, ledger_end(closing))
    return spans.select(
        "account_name",
        F.explode(F.sequence("txn_date", "_until")).alias("day"),
        "txn_date",
        "balance_cents",
    ).select(
        "account_name",
        F.col("day").alias("txn_date"),
        "balance_cents",
        (F.col("day") == F.col("txn_date")).alias("observed"),
    )


def balance_forward_fill(ledger: DataFrame) -> DataFrame:
    """Every account's carried balance on every ledger day after its first.

    The calendar spread of ``calendar_balances`` is kept only on days that
    have ledger rows; the set of ledger days has at most one row per
    calendar day, so the semi join is a broadcast.
    """
    closing = _stored_closing(ledger)
    days = closing.select("txn_date").distinct()
    return _every_day(closing).join(F.broadcast(days), "txn_date", "left_semi")


def calendar_net_worth(ledger: DataFrame) -> DataFrame:
    """Net worth on every calendar day from the ledger's first day to its last."""
    worth = net_worth(ledger)
    per_day = Window.orderBy("txn_date")
    spans = worth.withColumn(
        "_until", F.coalesce(F.date_sub(F.lead("txn_date").over(per_day), 1), F.col("txn_date"))
    )
    return spans.select(
        F.explode(F.sequence("txn_date", "_until")).alias("day"), "net_worth_cents"
    ).select(
        F.col("day").alias("txn_date"),
        "net_worth_cents",
        to_units(F.col("net_worth_cents")).alias("net_worth"),
    )


def month_end_net_worth(ledger: DataFrame) -> DataFrame:
    """Net worth on the last ledger day of each month and its change from the month before."""
    worth = net_worth(ledger).withColumn("month", F.trunc("txn_date", "month"))
    monthly = worth.groupBy("month").agg(
        F.max("txn_date").alias("last_date"),
        F.max_by("net_worth_cents", "txn_date").alias("net_worth_cents"),
    )
    return monthly.withColumn(
        "change_cents",
        F.col("net_worth_cents") - F.lag("net_worth_cents").over(Window.orderBy("month")),
    ).select("month", "last_date", "net_worth_cents", "change_cents")
