"""Monthly reports per customer.

A customer is an ``owner_id``; accounts without an owner form one group, whose
``owner_id`` is null. Reports cover months without rows too: those rows are added
as zeros to the union that is summed per owner and month, so no join has to match
null owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.operators.audits import balance_breaks
from centwise.operators.balances import closing_balance
from centwise.operators.transfers import without_transfers


def _every_month(rows: DataFrame) -> DataFrame:
    """One ``owner_id, month`` row for every month from an owner's first to its last one in ``rows``."""
    spans = rows.groupBy("owner_id").agg(F.min("month").alias("_from"), F.max("month").alias("_to"))
    months = F.sequence("_from", "_to", F.expr("interval 1 month"))
    return spans.select("owner_id", F.explode(months).alias("month"))


def _owned(rows: DataFrame, owners: DataFrame) -> DataFrame:
    return rows.join(owners.select("account_name", "owner_id"), "account_name", "left").drop("account_name")


def customer_monthly_report(ledger: DataFrame, owners: DataFrame, transfers: DataFrame) -> DataFrame:
    """Income, spending, net worth and number of accounts per owner and month.

    ``owners`` maps account_name to owner_id; ``transfers`` are pairs as
    ``transfers.internal_transfers`` returns them, left out of income and
    spending. An account's month-end balance is its latest closing balance; its
    change from the account's month before adds up to net worth over the owner's
    months, as does 1 for each account's first month to the number of accounts.
    """
    month = F.trunc("txn_date", "month").alias("month")
    ends = closing_balance(ledger).groupBy("account_name", month).agg(F.max_by("balance_cents", "txn_date").alias("_end"))
    before = F.lag("_end").over(Window.partitionBy("account_name").orderBy("month"))
    changes = ends.select(
        "account_name",
        "month",
        (F.col("_end") - F.coalesce(before, F.lit(0))).alias("_change"),
        before.isNull().cast("bigint").alias("_opened"),
    )
    amount = F.col("amount_cents")
    flows = without_transfers(ledger, transfers).groupBy("account_name", month).agg(
        F.sum(F.when(amount > 0, amount).otherwise(0)).alias("income_cents"),
        F.sum(F.when(amount < 0, amount).otherwise(0)).alias("expenses_cents"),
    )
    owned = _owned(changes, owners)
    parts = owned.unionByName(_owned(flows, owners), allowMissingColumns=True).unionByName(
        _every_month(owned), allowMissingColumns=True
    )
    sums = ["income_cents", "expenses_cents", "_change", "_opened"]
    monthly = parts.groupBy("owner_id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    so_far = Window.partitionBy("owner_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "owner_id",
        "month",
        "income_cents",
        "expenses_cents",
        F.sum("_change").over(so_far).alias("net_worth_cents"),
        F.sum("_opened").over(so_far).alias("n_accounts"),
    )


def net_worth_changes(ledger: DataFrame, owners: DataFrame, report: DataFrame) -> DataFrame:
    """What changed each owner's net worth from month to month.

    ``report`` is the owners' ``customer_monthly_report`` over the same ledger. Income
    and spending come from it. ``opened_cents`` is what accounts first seen in the
    month held before their first row, ``gap_cents`` what balances changed by without
    a transaction. The four add up to the change from ``start_cents`` to ``end_cents``.
    """
    order = F.struct("txn_date", "entry_seq")
    firsts = ledger.groupBy("account_name").agg(
        F.trunc(F.min("txn_date"), "month").alias("month"),
        F.min_by(F.col("balance_cents") - F.col("amount_cents"), order).alias("opened_cents"),
    )
    gaps = balance_breaks(ledger).groupBy("account_name", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("gap_cents").alias("gap_cents")
    )
    parts = report.unionByName(_owned(firsts, owners), allowMissingColumns=True).unionByName(
        _owned(gaps, owners), allowMissingColumns=True
    )
    sums = ["income_cents", "expenses_cents", "opened_cents", "gap_cents", "net_worth_cents"]
    monthly = parts.groupBy("owner_id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    before = F.lag("net_worth_cents", 1, 0).over(Window.partitionBy("owner_id").orderBy("month"))
    return monthly.select(
        "owner_id",
        "month",
        before.alias("start_cents"),
        "income_cents",
        "expenses_cents",
        "opened_cents",
        "gap_cents",
        F.col("net_worth_cents").alias("end_cents"),
    )


def category_monthly_budget(ledger: DataFrame, owners: DataFrame, categorised: DataFrame, months: int = 3) -> DataFrame:
    """Spending per owner, category and month against the average of the ``months`` before.

    ``categorised`` gives rows a category as ``categories.categorise`` does; only
    accepted ones count, the others form the null category. Each month's sum also
    stands in the ``months`` after it, so one aggregate gives both figures, for
    months without spending too. The average is null while the owner's history is
    shorter than it.
    """
    accepted = categorised.where("status = 'accepted'").select("entry_seq", "category")
    dated = ledger.select("entry_seq", "account_name", F.trunc("txn_date", "month").alias("month"), "amount_cents")
    spans = _owned(dated.groupBy("account_name").agg(F.min("month").alias("_from"), F.max("month").alias("_to")), owners)
    spans = spans.groupBy("owner_id").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    spent = dated.where("amount_cents < 0").join(accepted, "entry_seq", "left")
    spent = _owned(spent.groupBy("account_name", "category", "month").agg(F.sum("amount_cents").alias("_cents")), owners)
    later = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("_later")
    moved = spent.select("owner_id", "category", "month", "_cents", later).withColumn("month", F.add_months("month", F.col("_later")))
    now, zero = F.col("_later") == 0, F.lit(0)
    sums = moved.groupBy("owner_id", "category", "month").agg(
        F.coalesce(F.sum(F.when(now, F.col("_cents"))), zero).alias("expenses_cents"),
        F.coalesce(F.sum(F.when(~now, F.col("_cents"))), zero).alias("_before"),
    )
    s, o = sums.alias("s"), spans.alias("o")
    known = s.join(o, F.col("s.owner_id").eqNullSafe(F.col("o.owner_id")) & (F.col("month") <= F.col("_to")))
    average = F.when(F.col("_from") <= F.add_months("month", -months), F.col("_before") / F.lit(float(months)))
    return known.select(
        "s.owner_id", "month", "category", "expenses_cents", average.alias("average_cents")
    ).withColumn("over_average", F.col("expenses_cents") < F.col("average_cents"))
