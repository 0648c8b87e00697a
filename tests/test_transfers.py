"""Transfers between a customer's own accounts, on entries made up for the test."""

from datetime import date

from pyspark.sql import functions as F

from centwise.operators.flows import daily_expenses, daily_income
from centwise.operators.transfers import amounts_without_transfers, internal_transfers, unpaired_candidates, without_transfers

DAY = date(2024, 3, 5)


def _book(spark, entries):
    rows = [(n, DAY, cents, account) for n, cents, account in entries]
    return spark.createDataFrame(rows, "entry_seq bigint, txn_date date, amount_cents bigint, account_name string")


def _pairs(spark, entries):
    owners = spark.createDataFrame([("A", 1), ("B", 1), ("C", 1), ("D", 2)], "account_name string, owner_id bigint")
    book = _book(spark, entries)
    found = internal_transfers(book, owners)
    left = sorted(r.entry_seq for r in without_transfers(book, found).collect())
    return sorted((r.debit_entry, r.credit_entry, r.from_account, r.to_account) for r in found.collect()), left


def test_a_second_debit_without_credit_stays_an_expense(spark):
    assert _pairs(spark, [(1, -100, "A"), (2, -100, "A"), (3, 100, "B"), (4, 100, "D")]) == ([(1, 3, "A", "B")], [2, 4])


def test_both_sides_in_one_account_are_no_transfer(spark):
    assert _pairs(spark, [(1, -200, "A"), (2, 200, "A")]) == ([], [1, 2])


def test_three_accounts_pair_in_ledger_order(spark):
    entries = [(1, -300, "A"), (2, -300, "B"), (3, 300, "C"), (4, 300, "A")]
    assert _pairs(spark, entries) == ([(1, 3, "A", "C"), (2, 4, "B", "A")], [])


def test_pairing_moves_rows_once(spark, capsys):
    ledger = _book(spark, [(1, -500, "a"), (2, 500, "b"), (3, -500, "b"), (4, 500, "a")])
    owners = spark.createDataFrame([("a", 1), ("b", 1)], "account_name string, owner_id bigint")
    pairs = internal_transfers(ledger, F.broadcast(owners))
    pairs.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted((r.debit_entry, r.credit_entry) for r in pairs.collect()) == [(1, 2), (3, 4)]


def test_open_candidates_move_whole_rows_once(spark, capsys):
    entries = [(1, -500, "a"), (2, 500, "b"), (3, -500, "b"), (4, -70, "a"), (5, 70, "a")]
    ledger = _book(spark, entries).withColumn("description", F.concat(F.lit("made up "), "entry_seq"))
    owners = F.broadcast(spark.createDataFrame([("a", 1), ("b", 1)], "account_name string, owner_id bigint"))
    found = unpaired_candidates(ledger, owners, internal_transfers(ledger, owners))
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(owner_id") == 2  # one pairs, one finds candidates
    assert found.collect() == []
    found = unpaired_candidates(ledger, owners, internal_transfers(ledger.where("entry_seq > 9"), owners))
    assert sorted((r.entry_seq, r.amount_cents, r.description) for r in found.collect()) == [(1, -500, "made up 1"), (2, 500, "made up 2")]


def test_daily_series_do_not_look_up_each_row(spark, capsys):
    entries = [(1, -500, "a"), (2, 500, "b"), (3, -500, "a"), (4, -70, "a"), (5, -70, "b"), (6, 90, "b")]
    ledger = _book(spark, entries)
    owners = F.broadcast(spark.createDataFrame([("a", 1), ("b", 1)], "account_name string, owner_id bigint"))
    left = amounts_without_transfers(ledger, internal_transfers(ledger, owners))
    spent, received = daily_expenses(left), daily_income(left)
    spent.explain()
    assert "Exchange hashpartitioning(entry_seq" not in capsys.readouterr().out
    assert [r.expenses_cents for r in spent.collect()] == [-640]
    assert [r.income_cents for r in received.collect()] == [90]
