import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from centwise.functions import (
    amount_label,
    cents_status,
    date_status,
    day_label,
    is_missing,
    month_label,
    normalise_description,
    parse_day_first,
    text_to_cents,
    to_units,
)


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_cents_truncate_toward_zero(spark):
    values = ["19.99", "0.29", "1.239", "-1.239", "-0.005", "+25.00", "1.0E4", "12.", "-15.00", "0"]
    df = _one_column(spark, values).select("v", text_to_cents(F.col("v")).alias("c"))
    got = dict((r.v, r.c) for r in df.collect())
    assert got == {
        "19.99": 1999,
        "0.29": 29,
        "1.239": 123,
        "-1.239": -123,
        "-0.005": 0,
        "+25.00": 2500,
        "1.0E4": 1000000,
        "12.": 1200,
        "-15.00": -1500,
        "0": 0,
    }


def test_cents_of_many_digits_are_cut_not_rounded(spark):
    values = {
        "0.00999999999999999999999": 0,
        "-1.99999999999999999999999999": -199,
        "12.3456e1": 12345,
        "-.5E-1": -5,
        "000000000000000000000000000001.10": 110,
        "1e30": None,
        "92233720368547758.07": 2**63 - 1,
        "92233720368547758.08": None,
        "1.50\n": None,
    }
    df = _one_column(spark, list(values)).select("v", text_to_cents(F.col("v")).alias("c"))
    assert {r.v: r.c for r in df.collect()} == values


def test_money_statuses(spark):
    values = ["$1.00", "1,204.10", "12.3O", "--5.00", "N/A", "", "   ", None, "nan", "None", "1.50", " 1.50", "n/a"]
    df = _one_column(spark, values).select("v", cents_status(F.col("v")).alias("s"))
    got = [(r.v, r.s) for r in df.collect()]
    assert got == [
        ("$1.00", "malformed"),
        ("1,204.10", "malformed"),
        ("12.3O", "malformed"),
        ("--5.00", "malformed"),
        ("N/A", "missing"),
        ("", "missing"),
        ("   ", "missing"),
        (None, "missing"),
        ("nan", "missing"),
        ("None", "missing"),
        ("1.50", "ok"),
        (" 1.50", "malformed"),
        ("n/a", "missing"),
    ]


def test_day_first_dates(spark):
    values = ["1/2/2024", "01/02/2024", "31/02/2024", "2024-02-01", "1/2/24", "29/02/2024", "Date", None, "NA"]
    df = _one_column(spark, values).select(
        "v", parse_day_first(F.col("v")).alias("d"), date_status(F.col("v")).alias("s")
    )
    got = [(r.v, r.d, r.s) for r in df.collect()]
    assert got == [
        ("1/2/2024", dt.date(2024, 2, 1), "ok"),
        ("01/02/2024", dt.date(2024, 2, 1), "ok"),
        ("31/02/2024", None, "malformed"),
        ("2024-02-01", None, "malformed"),
        ("1/2/24", None, "malformed"),
        ("29/02/2024", dt.date(2024, 2, 29), "ok"),
        ("Date", None, "malformed"),
        (None, None, "missing"),
        ("NA", None, "missing"),
    ]


def test_missing_is_exact_token(spark):
    df = _one_column(spark, ["NA", " NA", "na", "NULL", "\t"]).select("v", is_missing(F.col("v")).alias("m"))
    assert [r.m for r in df.collect()] == [True, False, False, True, True]


def test_units_are_exact(spark):
    df = spark.createDataFrame([(-1999,), (5,), (123456789012,)], "c bigint").select(to_units(F.col("c")).alias("u"))
    assert [r.u for r in df.collect()] == [Decimal("-19.99"), Decimal("0.05"), Decimal("1234567890.12")]


def test_chart_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 5), Decimal("1234.5")), (dt.date(2024, 3, 15), Decimal("-12"))],
        "d date, v decimal(20,2)",
    ).select(month_label(F.col("d")).alias("m"), day_label(F.col("d")).alias("dd"), amount_label(F.col("v")).alias("a"))
    assert [tuple(r) for r in df.collect()] == [("Jan \n 2024", "05", "$1234.50"), ("Mar", "15", "$-12.00")]


def test_description_normalisation(spark):
    df = _one_column(spark, ["  Coles   SUPERMARKET ", "coles supermarket", "Café Noir"]).select(
        normalise_description(F.col("v")).alias("n")
    )
    assert [r.n for r in df.collect()] == ["coles supermarket", "coles supermarket", "café noir"]
