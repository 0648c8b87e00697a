"""Which uploaded transactions reach the ledger, and in what order."""

import datetime as dt

import pytest

from centwise.operators.ledger import build_ledger, ledger_union, new_transactions

from helpers import MASTER_DDL, STATEMENT_DDL, UPLOADS_DDL, at


class Bank:
    """Made-up statement files of a chess club, written as ``day text amount`` lines, newest first."""

    def __init__(self, spark):
        self.spark, self.stored, self.lines, self.files = spark, [], [], []

    @staticmethod
    def fields(line):
        day, text, amount = line.split()
        return f"{int(day):02}/11/2022", text.replace("_", " "), amount, f"{int(day) * 10}.00"

    def keep(self, *lines):
        """Put lines into the ledger as it was before all uploads."""
        for line in lines:
            date, text, amount, balance = self.fields(line)
            cents = [int(money.replace(".", "")) for money in (amount, balance)]
            self.stored.append((len(self.stored) + 1, date, cents[0], text, cents[1], "Chess club", "savings"))

    def upload(self, number, hour, *lines, account="Chess club", kind="savings"):
        self.files.append((number, "export.csv", account, kind, 7, at(hour)))
        for place, line in enumerate(lines, 1):
            date, text, amount, balance = self.fields(line)
            self.lines.append((number, place, date, amount, text, balance))

    def tables(self):
        make = self.spark.createDataFrame
        return make(self.stored, MASTER_DDL), make(self.files, UPLOADS_DDL), make(self.lines, STATEMENT_DDL)

    def new(self):
        return sorted((r.upload_id, r.line_no, r.description) for r in new_transactions(*self.tables()).collect())


@pytest.fixture
def bank(spark):
    made = Bank(spark)
    made.keep("2 Hall_rent -40.00", "2 Hall_rent -40.00", "3 Fees 12.00")
    return made


def test_one_upload_of_stored_repeated_and_differently_spelt_rows(bank):
    bank.upload(1, 9, "4 Clocks -9.50", "4 Clocks -9.50", "3 FEES 12.00", "3 Fees 12.00", "2 Hall_rent -40.00")
    assert bank.new() == [(1, 1, "Clocks"), (1, 2, "Clocks"), (1, 3, "FEES")]


def test_every_one_of_the_six_values_counts(bank):
    bank.upload(1, 9, "3 Fees 12.00", kind="Savings")
    bank.upload(2, 9, "3 Fees 12.00", account="Chess Club")
    bank.upload(3, 9, "3 Fees 12.01", "4 Fees 12.00", "3 Fees_ 12.00")
    assert [row[:2] for row in bank.new()] == [(1, 1), (2, 1), (3, 1), (3, 2), (3, 3)]


def test_the_earliest_upload_by_time_adds_a_row_for_all(bank):
    bank.upload(1, 11, "5 Boards -30.00")
    bank.upload(2, 8, "5 Boards -30.00", "5 Boards -30.00")
    bank.upload(3, 8, "5 Boards -30.00")
    assert [row[:2] for row in bank.new()] == [(2, 1), (2, 2)]


def test_abandoned_upload_adds_nothing_and_hides_nothing(bank):
    bank.upload(1, 8, "5 Boards -30.00", account=None)
    bank.upload(2, 9, "5 Boards -30.00")
    assert [row[:2] for row in bank.new()] == [(2, 1)]


def test_ledger_numbers_stored_rows_then_uploads_oldest_first(bank):
    bank.upload(5, 12, "8 Tea 3.00", "7 Cake 4.00")
    bank.upload(3, 10, "9 Prize -50.00")
    master, uploads, lines = bank.tables()
    book = build_ledger(master, uploads, lines)
    got = [(r.entry_seq, r.description, r.upload_id) for r in book.orderBy("entry_seq").collect()]
    assert got == [
        (1, "Hall rent", None),
        (2, "Hall rent", None),
        (3, "Fees", None),
        (4, "Prize", 3),
        (5, "Cake", 5),
        (6, "Tea", 5),
    ]
    assert book.where("entry_seq = 4").first().txn_date == dt.date(2022, 11, 9)
    union = ledger_union(book.where("upload_id is null"), book.where("upload_id is not null"))
    assert sorted(r.source for r in union.collect()) == ["new"] * 3 + ["stored"] * 3
