"""Corrections, label checks and payment forecasts on small cases worked out by hand. All names and amounts are made up."""

import datetime as dt

from centwise.operators import corrections, forecast, ledger, payments

from helpers import LEDGER_DDL, MASTER_DDL, STATEMENT_DDL, UPLOADS_DDL, at, rows


def date(text):
    return dt.date.fromisoformat(text)


def book(spark, *entries):
    """A ledger of (day, amount, balance, description, upload_id) in account A, numbered in this order."""
    full = [(i + 1, date(d), cents, text, left, "A", "current", up, up and i + 1) for i, (d, cents, left, text, up) in enumerate(entries)]
    return spark.createDataFrame(full, LEDGER_DDL)


def test_spelling_duplicates_keep_the_first_source_with_its_repeats(spark):
    found = corrections.spelling_duplicates(
        book(
            spark,
            ("2024-01-01", -5, 10, "Corner  Shop", None),
            ("2024-01-01", -5, 10, "corner shop", None),  # a repeat within the imported ledger
            ("2024-01-01", -5, 10, "CORNER SHOP ", 1),
            ("2024-01-01", -5, 10, "Corner Shop", 2),
            ("2024-01-01", -5, 11, "Corner Shop", 2),  # another balance: another transaction
            ("2024-01-02", -5, 10, None, 2),
            ("2024-01-02", -5, 10, None, 3),
        )
    )
    assert rows(found, "entry_seq") == [(1, None), (2, None), (3, 1), (4, 1), (5, None), (6, None), (7, 6)]


def test_withdrawal_leaves_the_ledger_that_the_other_uploads_make(spark):
    master = spark.createDataFrame([(1, "01/01/2024", 100, "pay", 100, "A", "current")], MASTER_DDL)
    uploads = [(i, f"{i}.csv", "A", "current", 1, at(8 + i)) for i in (1, 2, 3)]
    uploads = spark.createDataFrame(uploads, UPLOADS_DDL)
    lines = [
        (1, 1, "03/01/2024", "-2.00", "tea", "0.00"),
        (1, 2, "02/01/2024", "-1.00", "bun", "0.00"),
        (2, 1, "03/01/2024", "-2.00", "tea", "0.00"),
        (2, 2, "03/01/2024", "-2.00", "tea", "0.00"),
        (2, 3, "01/01/2024", "1.00", "pay", "1.00"),  # imported already: stays out
        (3, 1, "03/01/2024", "-2.00", "tea", "0.00"),  # the second upload has it first
        (3, 2, "04/01/2024", "-3.00", "jam", "0.00"),
    ]
    lines = spark.createDataFrame(lines, STATEMENT_DDL)
    before = ledger.build_ledger(master, uploads, lines)
    changes = corrections.withdrawal_changes(before, uploads, lines, uploads.where("upload_id = 1"))
    assert rows(changes.select("upload_id", "line_no", "change")) == [
        (1, 1, "removed"), (1, 2, "removed"), (2, 1, "restored"), (2, 2, "restored"),
    ]
    after = corrections.ledger_after_withdrawal(before, uploads, changes)
    assert rows(after, "entry_seq") == rows(ledger.build_ledger(master, uploads.where("upload_id > 1"), lines), "entry_seq")
    again = corrections.withdrawal_changes(after, uploads, lines, uploads.where("upload_id = 1"))
    assert again.isEmpty()


def test_withdrawal_sorts_only_uploads_that_get_rows_back(spark, monkeypatch):
    uploads = [(i, f"{i}.csv", "A", "current", 1, at(8 + i)) for i in (1, 2, 3)]
    uploads = spark.createDataFrame(uploads, UPLOADS_DDL)
    entries = book(
        spark,
        ("2024-01-01", 9, 9, "pay", None),
        ("2024-01-02", -1, 8, "bun", 1),
        ("2024-01-02", -2, 6, "tea", 2),
        ("2024-01-03", -2, 4, "jam", 2),  # taken out by hand below, which leaves a gap
        ("2024-01-04", -2, 2, "oil", 2),
        ("2024-01-05", -1, 1, "fig", 3),
        ("2024-01-06", -1, 0, "nut", 3),
    ).where("description != 'jam'")
    bun = (date("2024-01-02"), -1, "bun", 8, "A", "current")
    changes = [(1, 2, "removed", *bun), (2, 9, "restored", *bun)]
    columns = "upload_id bigint, line_no bigint, change string, txn_date date, amount_cents bigint, description string, balance_cents bigint, account_name string, account_type string"
    ranked, number = [], corrections.number_globally

    def counted(found, *args, **kwargs):
        ranked.append(found.count())
        return number(found, *args, **kwargs)

    monkeypatch.setattr(corrections, "number_globally", counted)
    after = corrections.ledger_after_withdrawal(entries, uploads, spark.createDataFrame(changes, columns))
    assert rows(after.select("entry_seq", "description"), "entry_seq") == [(1, "pay"), (2, "bun"), (3, "tea"), (4, "oil"), (5, "fig"), (6, "nut")]
    assert ranked == [3]


def test_next_payments_and_the_balance_they_leave(spark):
    rent = [(f"2023-{m}-{d}", -50, 0, "Rent", 1) for m, d in (("11", "30"), ("12", "31"))] + [("2024-01-31", -60, 0, "Rent", 1)]
    gym = [(f"2023-{m}-29", -10, 0, "Gym", 1) for m in ("10", "11", "12")]  # due on 29 January: missed
    over = [(f"2023-0{m}-05", -7, 0, "Old club", 1) for m in (1, 2, 3)]
    closing = spark.createDataFrame([("A", date("2024-01-30"), 500), ("A", date("2024-01-31"), 40)], "account_name string, txn_date date, balance_cents bigint")
    found = payments.payments_ahead(book(spark, *rent, *gym, *over), closing)
    assert rows(found) == [("A", "rent", date("2024-02-29"), -60, -20)]


def test_backtest_ignores_what_came_later(spark):
    points = [("A", date("2024-01-01"), 100), ("A", date("2024-01-11"), 200), ("A", date("2024-08-01"), 5)]
    found = forecast.forecast_backtest(spark.createDataFrame(points, "account_name string, txn_date date, balance_cents bigint"))
    (only,) = rows(found)  # 31 July lies 212 days after the first point, at 10 cents a day
    assert (*only[:3], round(only[3], 6), *only[4:]) == ("A", date("2024-01-01"), 2, 2220.0, 200, 200)
