"""Money flows over the ledger: daily, monthly and rolling totals.

All of these are aggregates over ledger rows, so Spark combines them
map-side before the shuffle; a hot account or day costs one partial
aggregate per task, never one task holding the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.functions import to_units
from centwise.schemas import LEDGER_COLUMNS



def _money_out():
    return F.col("amount_cents") < 0


def _money_in():
    return F.col("amount_cents") > 0


def expense_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that are money out; zero amounts are neither in nor out."""
    return ledger.filter(_money_out()).select(*LEDGER_COLUMNS)


def income_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that are money in."""
    return ledger.filter(_money_in()).select(*LEDGER_COLUMNS)


def ledger_in_units(ledger: DataFrame) -> DataFrame:
    """Amount and balance of every row in currency units."""
    return ledger.select(
        "entry_seq",
        to_units(F.col("amount_cents")).alias("amount"),
        to_units(F.col("balance_cents")).alias("balance"),
    )


def account_daily_flow(ledger: DataFrame) -> DataFrame:
    """Net amount and row count per account and day."""
    return ledger.groupBy("txn_date", "account_name").agg(
        F.sum("amount_cents").alias("amount_cents"), F.count(F.lit(1)).alias("n_rows")
    )


def sum_across_accounts(flows: DataFrame) -> DataFrame:
    """Per day, the sum of per-account flows and the number of accounts."""
    return flows.groupBy("txn_date").agg(
        F.sum("amount_cents").alias("total_cents"), F.count(F.lit(1)).alias("n_accounts")
    )


def _daily_total(rows: DataFrame, name: str) -> DataFrame:
    cents = F.col("amount_cents") * F.col("n_rows") if "n_rows" in rows.columns else F.col("amount_cents")
    daily = rows.groupBy("txn_date").agg(F.sum(cents).alias(f"{name}_cents"))
    return daily.withColumn(name, to_units(F.col(f"{name}_cents")))


def daily_expenses(ledger: DataFrame) -> DataFrame:
    """Money spent per day across all accounts, as negative amounts; ``n_rows``, if any, says how often a row counts."""
    return _daily_total(ledger.filter(_money_out()), "expenses")


def daily_income(ledger: DataFrame) -> DataFrame:
    """Money received per day across all accounts; ``n_rows`` as in ``daily_expenses``."""
    return _daily_total(ledger.filter(_money_in()), "income")


def _in_and_out(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(_money_in(), F.col("amount_cents"))), F.lit(0)).alias("income_cents"),
        F.coalesce(F.sum(F.when(_money_out(), F.col("amount_cents"))), F.lit(0)).alias("expenses_cents"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def monthly_cashflow(ledger: DataFrame) -> DataFrame:
    """Money in, money out, net change and rows per account and month."""
    months = ledger.withColumn("month", F.trunc("txn_date", "month"))
    return _in_and_out(months, ["account_name", "month"]).select(
        "account_name",
        "month",
        "income_cents",
        "expenses_cents",
        (F.col("income_cents") + F.col("expenses_cents")).alias("net_cents"),
        "n_rows",
    )


def daily_flow(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Income and spending per key and day, over days with a non-zero amount."""
    moving = rows.filter(F.col("amount_cents") != 0)
    return _in_and_out(moving, [*keys, "txn_date"]).select(*keys, "txn_date", "income_cents", "expenses_cents")


def daily_flow_by_group(ledger: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``daily_flow`` per group of accounts (``groups``: account_name -> group).

    Accounts are summed per day before the join, so a busy account brings one row a day to it.
    """
    per_account = daily_flow(ledger, ["account_name"]).join(groups, "account_name", "left")
    return per_account.groupBy(group, "txn_date").agg(
        F.sum("income_cents").alias("income_cents"), F.sum("expenses_cents").alias("expenses_cents")
    )


def rolling_expenses_30d(ledger: DataFrame) -> DataFrame:
    """Per account and day with rows: spending over the 30 days ending that day.

    Rows are first reduced to one per account and day; the range window
    then runs over at most one row per calendar day of each account.
    """
    per_day = ledger.groupBy("account_name", "txn_date").agg(
        F.coalesce(F.sum(F.when(_money_out(), F.col("amount_cents"))), F.lit(0)).alias("_spent"),
        F.count_if(_money_out()).alias("_n"),
    )
    last_30 = (
        Window.partitionBy("account_name")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-29, 0)
    )
    return per_day.select(
        "account_name",
        "txn_date",
        F.sum("_spent").over(last_30).cast("bigint").alias("expenses_30d_cents"),
        F.sum("_n").over(last_30).cast("bigint").alias("n_expenses"),
    )


def top_expenses(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k largest single expenses of each month across all accounts.

    ``row_number() <= k`` over a window lets Spark keep only the top k of
    each month inside every task before the shuffle (a group-limit), so a
    busy month never reaches one task whole.
    """
    spends = ledger.filter(_money_out()).withColumn("month", F.trunc("txn_date", "month"))
    ranked = Window.partitionBy("month").orderBy(F.col("amount_cents").asc(), F.col("entry_seq").asc())
    return (
        spends.withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select(
            "month",
            F.col("rank").cast("int").alias("rank"),
            "entry_seq",
            "txn_date",
            "account_name",
            "amount_cents",
            "description",
        )
    )


def spend_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile expense size per month.

    ``percentile_approx`` keeps a mergeable sketch per month; with the
    default accuracy the rank error is at most 1/10000 of the month's count.
    """
    spends = ledger.filter(_money_out()).select(
        F.trunc("txn_date", "month").alias("month"), (-F.col("amount_cents")).alias("_size")
    )
    return spends.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_expenses"),
        F.percentile_approx("_size", 0.5, accuracy).alias("p50_cents"),
        F.percentile_approx("_size", 0.9, accuracy).alias("p90_cents"),
    )


def active_accounts_approx(ledger: DataFrame, log_registers: int = 14) -> DataFrame:
    """Rows and approximate distinct accounts per day.

    The sketch lists the values of small days one by one, so their counts are exact.
    """
    return ledger.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_name", log_registers)).alias("active_accounts"),
    )
