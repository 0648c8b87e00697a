"""Reports over small ledgers worked out by hand. All names and amounts are made up."""

import datetime as dt

import pytest

from centwise.operators import accounts, audits, balances, payments, reports, transfers

from helpers import LEDGER_DDL, at, rows

OWNERS = "account_name string, owner_id bigint"
PAIRS = "debit_entry bigint, credit_entry bigint"


def date(text):
    return dt.date.fromisoformat(text)


def book(spark, *entries):
    """A ledger of (day, account, amount, balance, description), numbered in this order."""
    full = [
        (i + 1, date(day), amount, text, balance, account, "current", 1, i + 1)
        for i, (day, account, amount, balance, text) in enumerate(entries)
    ]
    return spark.createDataFrame(full, LEDGER_DDL)


def test_payee_with_two_runs(spark):
    months = ["2023-01", "2023-02", "2023-03", "2023-05", "2023-06", "2023-07", "2023-08", "2023-10"]
    gym = [(f"{m}-0{i % 3 + 1}", "A", -1000, 0, f"GYM,  Ref {i}") for i, m in enumerate(months)]
    twice = [(f"2023-0{m}-{d}", "A", -5, 0, "Shop") for m in (1, 2, 3, 4) for d in ("03", "04")]
    repeated = [("2023-02-02", "A", -1000, 0, "gym ref")]  # the same day again does no harm
    nameless = [(f"2023-0{m}-01", "A", -7, 0, "12/34") for m in (1, 2, 3)]
    other = [(f"2023-0{m}-01", "B", -9, 0, "Gym ref") for m in (1, 2)]
    found = payments.recurring_payments(book(spark, *gym, *twice, *repeated, *nameless, *other))
    assert rows(found) == [
        ("A", "gym ref", date("2023-01-01"), date("2023-03-01"), 3, -4000),
        ("A", "gym ref", date("2023-05-01"), date("2023-08-01"), 4, -4000),
    ]


def test_days_covered_by_earlier_uploads_count_once(spark):
    periods = [
        (1, "A", at(9), "2024-01-01", "2024-01-10"),
        (2, "A", at(10), "2024-01-05", "2024-01-12"),
        (3, "A", at(11), "2024-01-01", "2024-01-20"),  # days of both earlier uploads, each once
        (4, "A", at(12), "2024-01-05", "2024-01-12"),  # the second file again
        (5, "B", at(8), "2024-01-05", "2024-01-05"),
    ]
    periods = [(i, name, when, date(a), date(b)) for i, name, when, a, b in periods]
    ddl = "upload_id bigint, account_name string, uploaded_at timestamp_ntz, start date, end date"
    stored = spark.createDataFrame([("A", date("2023-12-01"), date("2024-01-02"))], "account_name string, start date, end date")
    found = audits.upload_overlap(spark.createDataFrame(periods, ddl), stored)
    assert rows(found) == [(1, "A", 10, 0, 2), (2, "A", 8, 6, 0), (3, "A", 20, 12, 0), (4, "A", 8, 8, 0), (5, "B", 1, 0, 0)]


def test_monthly_report_and_what_changed_net_worth(spark):
    ledger = book(
        spark,
        ("2024-01-05", "A", -100, 900, "rent"),
        ("2024-01-06", "A", -300, 600, "to savings"),
        ("2024-01-06", "S", 300, 300, "from current"),
        ("2024-04-01", "A", 50, 700, "pay"),  # 50 more than the amounts explain
        ("2024-02-01", "X", 10, 10, "nobody's"),
    )
    owners = spark.createDataFrame([("A", 1), ("S", 1), ("X", None)], OWNERS)
    pairs = spark.createDataFrame([(2, 3)], PAIRS)
    report = reports.customer_monthly_report(ledger, owners, pairs)
    months = [date(f"2024-0{m}-01") for m in (1, 2, 3, 4)]
    assert sorted(map(tuple, report.where("owner_id = 1").collect())) == [
        (1, months[0], 0, -100, 900, 2),
        (1, months[1], 0, 0, 900, 2),
        (1, months[2], 0, 0, 900, 2),
        (1, months[3], 50, 0, 1000, 2),
    ]
    assert [tuple(r) for r in report.where("owner_id is null").collect()] == [(None, months[1], 10, 0, 10, 1)]
    changes = reports.net_worth_changes(ledger, owners, report)
    got = {(r.owner_id, r.month): tuple(r)[2:] for r in changes.collect()}
    assert got[1, months[0]] == (0, 0, -100, 1000, 0, 900)
    assert got[1, months[3]] == (900, 50, 0, 0, 50, 1000)
    assert all(start + sum(parts) == end for start, *parts, end in got.values())


def test_budget_averages_count_months_without_spending(spark):
    ledger = book(
        spark,
        ("2024-01-05", "A", -300, 0, "food"),
        ("2024-03-05", "A", -60, 0, "food"),
        ("2024-04-05", "A", -200, 0, "food"),
        ("2024-05-05", "A", -7, 0, "unclear"),
        ("2024-06-05", "A", 5, 0, "pay"),
    )
    made = [(i, "food" if i < 4 else "fun", "accepted" if i < 4 else "review") for i in range(1, 5)]
    categorised = spark.createDataFrame(made, "entry_seq bigint, category string, status string")
    found = reports.category_monthly_budget(ledger, spark.createDataFrame([("A", 1)], OWNERS), categorised)
    got = {(r.category, r.month.month): (r.expenses_cents, r.average_cents, r.over_average) for r in found.collect()}
    assert got == {
        ("food", 1): (-300, None, None),
        ("food", 2): (0, None, None),
        ("food", 3): (-60, None, None),
        ("food", 4): (-200, -120.0, True),
        ("food", 5): (0, pytest.approx(-260 / 3), False),
        ("food", 6): (0, pytest.approx(-260 / 3), False),
        (None, 5): (-7, 0.0, True),
        (None, 6): (0, pytest.approx(-7 / 3), False),
    }


def test_balance_matrix_of_two_accounts_and_three_days(spark):
    ledger = book(
        spark,
        ("2024-01-01", "Main", -1, 10, "x"),
        ("2024-01-01", "Main", -1, 9, "x"),
        ("2024-01-02", "main", 5, 5, "x"),
        ("2024-01-03", "Main", 1, 10, "x"),
        ("2024-01-03", "main", 1, 6, "x"),
    )
    found = balances.balance_matrix(ledger)
    assert found.columns == ["txn_date", "Main", "main (2)"]
    days = [date(f"2024-01-0{d}") for d in (1, 2, 3)]
    assert [tuple(r) for r in found.orderBy("txn_date").collect()] == [(days[0], 9, None), (days[1], None, 5), (days[2], 10, 6)]
    assert balances.balance_matrix(ledger, ["main"]).columns == ["txn_date", "main"]
    narrow = balances.balance_matrix(ledger, most=1)
    assert narrow.columns == ["txn_date", "Main", "other_accounts"]
    rows = [tuple(r) for r in narrow.orderBy("txn_date").collect()]
    assert rows == [(days[0], 9, None), (days[1], None, {"main": 5}), (days[2], 10, {"main": 6})]


def test_left_over_sides_of_transfers(spark):
    ledger = book(
        spark,
        ("2024-01-01", "A", -5, 0, "paired"),
        ("2024-01-01", "B", 5, 0, "paired"),
        ("2024-01-01", "A", -5, 0, "surplus"),
        ("2024-01-01", "C", -9, 0, "bought"),
        ("2024-01-01", "C", 9, 0, "refund in the same account"),
    )
    owners = spark.createDataFrame([("A", 1), ("B", 1), ("C", 1)], OWNERS)
    pairs = transfers.internal_transfers(ledger, owners)
    assert [r.description for r in transfers.unpaired_candidates(ledger, owners, pairs).collect()] == ["surplus"]


def test_account_types_of_one_kind(spark):
    ddl = "account_type string"
    registry = spark.createDataFrame([("Current ",), ("Current ",), ("saving",), ("--",), (None,)], ddl)
    found = accounts.canonical_types(registry, spark.createDataFrame([("CREDIT-card",), ("Current ",)], ddl))
    assert sorted(map(tuple, found.collect())) == [
        ("--", None, 1),
        ("CREDIT-card", "credit card", 0),
        ("Current ", "current", 2),
        ("saving", "savings", 1),
    ]
