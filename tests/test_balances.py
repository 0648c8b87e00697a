import datetime as dt
from decimal import Decimal

from centwise.operators import balances, flows
from centwise.plans import queries

from helpers import LEDGER_DDL


def _ledger(spark, data):
    """(entry_seq, day-of-January, amount, balance, account) rows."""
    full = [(s, dt.date(2024, 1, d), a, "x", b, acct, "current", None, None) for s, d, a, b, acct in data]
    return spark.createDataFrame(full, LEDGER_DDL)


def test_closing_balance_is_last_entry_of_the_day(spark):
    book = _ledger(spark, [(1, 1, -100, 1000, "A"), (2, 1, -100, 900, "A")])
    assert [r.balance_cents for r in balances.closing_balance(book).collect()] == [900]


def test_later_upload_wins_an_earlier_day(spark):
    book = _ledger(spark, [(5, 1, 0, 700, "A"), (2, 1, 0, 1000, "A")])
    assert [r.balance_cents for r in balances.closing_balance(book).collect()] == [700]


def test_net_worth_carries_balances_forward(spark):
    book = _ledger(spark, [(1, 1, 0, 1000, "A"), (2, 4, -300, 700, "A"), (3, 2, 500, 500, "B")])
    got = [(r.txn_date.day, r.net_worth_cents, r.net_worth) for r in balances.net_worth(book).orderBy("txn_date").collect()]
    assert got == [(1, 1000, Decimal("10.00")), (2, 1500, Decimal("15.00")), (4, 1200, Decimal("12.00"))]
    cal = [(r.txn_date.day, r.net_worth_cents) for r in balances.calendar_net_worth(book).orderBy("txn_date").collect()]
    assert cal == [(1, 1000), (2, 1500), (3, 1500), (4, 1200)]


def test_forward_fill_sums_to_net_worth(spark):
    book = _ledger(spark, [(1, 1, 0, 1000, "A"), (2, 4, -300, 700, "A"), (3, 2, 500, 500, "B"), (4, 6, 1, -50, "C")])
    fill = balances.balance_forward_fill(book)
    per_day = {r[0].day: r[1] for r in fill.groupBy("txn_date").sum("balance_cents").collect()}
    worth = {r.txn_date.day: r.net_worth_cents for r in balances.net_worth(book).collect()}
    assert per_day == worth
    observed = {(r.account_name, r.txn_date.day): r.observed for r in fill.collect()}
    assert observed[("A", 2)] is False and observed[("A", 4)] is True and ("B", 1) not in observed


def test_expense_and_income_signs(spark):
    book = _ledger(spark, [(1, 3, -300, 0, "A"), (2, 3, 0, 0, "A"), (3, 3, 200, 0, "B")])
    assert [(r.expenses_cents, r.expenses) for r in flows.daily_expenses(book).collect()] == [(-300, Decimal("-3.00"))]
    assert [(r.income_cents, r.income) for r in flows.daily_income(book).collect()] == [(200, Decimal("2.00"))]
    assert flows.expense_rows(book).count() == 1 and flows.income_rows(book).count() == 1


def test_rolling_30_days_window(spark):
    book = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), -100, "x", 0, "A", "t", None, None),
            (2, dt.date(2024, 1, 30), -10, "x", 0, "A", "t", None, None),
            (3, dt.date(2024, 1, 31), 5, "x", 0, "A", "t", None, None),
        ],
        LEDGER_DDL,
    )
    got = [(r.txn_date.day, r.expenses_30d_cents, r.n_expenses) for r in flows.rolling_expenses_30d(book).orderBy("txn_date").collect()]
    assert got == [(1, -100, 1), (30, -110, 2), (31, -10, 1)]


def test_top_expenses_breaks_ties_by_entry(spark):
    data = [(i, 1 + i % 28, -100 if i < 12 else -5, 0, "A") for i in range(1, 16)]
    ranked = flows.top_expenses(_ledger(spark, data)).orderBy("rank").collect()
    assert [r.entry_seq for r in ranked] == list(range(1, 11))


def test_balance_breaks_across_blocks_and_days(spark):
    from centwise.operators import audits

    # Made-up history: one account, 9000 rows on two days, one wrong balance
    # right after a block boundary and one at the first row of day two.
    data, balance = [], 0
    for seq in range(1, 9001):
        day_of_month = 1 if seq <= 5000 else 2
        balance += 10
        reported = balance + (7 if seq in (4097, 5001) else 0)
        data.append((seq, day_of_month, 10, reported, "A"))
        balance = reported
    breaks = audits.balance_breaks(_ledger(spark, data)).orderBy("entry_seq").collect()
    assert [(r.entry_seq, r.gap_cents) for r in breaks] == [(4097, 7), (5001, 7)]


def test_closing_balances_need_no_numbered_ledger(spark, sf001):
    inputs = queries.Inputs(spark, sf001)
    numbered, plain = balances.closing_balance(inputs.ledger), balances.closing_balance(inputs.entries)
    assert "entry_seq" not in inputs.entries.columns
    assert numbered.count() == plain.count() > 0
    assert numbered.exceptAll(plain).isEmpty()
