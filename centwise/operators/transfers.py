"""Money moved between two accounts of the same customer.

On one day, a debit and a credit of the same absolute amount in two
accounts of one owner are a transfer. Within a group (owner, day, amount)
the k-th debit pairs with the k-th credit, both counted by ``entry_seq``.
Counting and pairing share one shuffle by (owner, day, amount).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _movements(ledger: DataFrame, owners: DataFrame, *further: str) -> DataFrame:
    """What pairing needs of every row that moves money of a known owner, and ``further`` columns.

    ``amount_cents`` is without sign.
    """
    return (
        ledger.filter(F.col("amount_cents") != 0)
        .join(owners, "account_name")
        .filter(F.col("owner_id").isNotNull())
        .select(
            "owner_id",
            "txn_date",
            F.abs("amount_cents").alias("amount_cents"),
            (F.col("amount_cents") < 0).alias("_debit"),
            "entry_seq",
            "account_name",
            *further,
        )
    )


def internal_transfers(ledger: DataFrame, owners: DataFrame) -> DataFrame:
    """Pairs of opposite rows of one owner, day and amount, in different accounts."""
    rows = _movements(ledger, owners)
    group = ["owner_id", "txn_date", "amount_cents"]
    out, into = F.col("_debit"), ~F.col("_debit")
    so_far = Window.partitionBy(*group).orderBy("entry_seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("_k", F.when(out, F.count_if(out).over(so_far)).otherwise(F.count_if(into).over(so_far)))
    pairs = numbered.groupBy(*group, "_k").agg(
        F.max(F.when(out, F.col("entry_seq"))).alias("debit_entry"),
        F.max(F.when(into, F.col("entry_seq"))).alias("credit_entry"),
        F.max(F.when(out, F.col("account_name"))).alias("from_account"),
        F.max(F.when(into, F.col("account_name"))).alias("to_account"),
    )
    return (
        pairs.filter(F.col("from_account") != F.col("to_account"))
        .select("owner_id", "txn_date", "amount_cents", "debit_entry", "credit_entry", "from_account", "to_account")
    )


def without_transfers(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Ledger rows that are neither side of a transfer pair."""
    sides = transfers.select(F.explode(F.array("debit_entry", "credit_entry")).alias("entry_seq"))
    return ledger.join(sides, "entry_seq", "left_anti")


def amounts_without_transfers(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per day and amount, how often the ledger holds it outside transfers.

    ``txn_date, amount_cents, n_rows`` as ``without_transfers`` would leave them. Both
    sides of the transfers are counted off instead of looked up, so rows are combined
    before the shuffle and the ledger isn't joined with the transfers.
    """
    day, cents = F.col("txn_date"), F.col("amount_cents")
    sides = transfers.select(day, F.explode(F.array(cents, -cents)).alias("amount_cents"), F.lit(-1).alias("_n"))
    rows = ledger.select(day, cents, F.lit(1).alias("_n")).unionByName(sides)
    return rows.groupBy("txn_date", "amount_cents").agg(F.sum("_n").alias("n_rows")).where("n_rows > 0")


def unpaired_candidates(ledger: DataFrame, owners: DataFrame, transfers: DataFrame) -> DataFrame:
    """Rows outside all ``transfers`` that another account of their owner could match.

    That is, on the same day it has a row of the same size and opposite sign. Of each
    side of a group only its first and last account name are needed to tell whether
    one differs from a row's own, so no rows are compared in pairs. The ledger is
    shuffled once for this; only rows that could be matched meet the transfers.
    """
    group = Window.partitionBy("owner_id", "txn_date", "amount_cents")
    out, name = F.col("_debit"), F.col("account_name")

    def other(edge) -> Column:
        """The first or last account name of the group's opposite side."""
        return F.when(out, edge(F.when(~out, name)).over(group)).otherwise(edge(F.when(out, name)).over(group))

    edges = _movements(ledger, owners, "description").withColumns({"_low": other(F.min), "_high": other(F.max)})
    could = edges.where(F.col("txn_date").isNotNull() & ((F.col("_low") != name) | (F.col("_high") != name)))
    signed = F.when(out, -F.col("amount_cents")).otherwise(F.col("amount_cents")).alias("amount_cents")
    return without_transfers(could, transfers).select("entry_seq", "owner_id", "txn_date", "account_name", signed, "description")
