from centwise.operators import cleaning

from helpers import STATEMENT_DDL, day, rows


def _lines(spark, data):
    return spark.createDataFrame(data, STATEMENT_DDL)


def test_drops_incomplete_and_converts_to_cents(spark):
    # Lines of an invented account: a pending payment, a line without amount, one without date, two whole ones.
    lines = _lines(
        spark,
        [
            (7, 1, "19/08/2022", "-7.35", "Ferry ticket (pending)", "n/a"),
            (7, 2, "18/08/2022", "+640.119", "Choir fees", "702.4"),
            (7, 3, "18/08/2022", "", "Balance note", "62.29"),
            (7, 4, "NaN", "-11.00", "Sheet music", "62.29"),
            (7, 5, "3/8/2022", "-0.01", "Rounding", "73.29"),
        ],
    )
    clean = cleaning.clean_statement(lines)
    assert rows(clean) == [
        (7, 2, 2, day("18/08/2022"), 64011, "Choir fees", 70240),
        (7, 5, 1, day("03/08/2022"), -1, "Rounding", 7329),
    ]


def test_oldest_first_keeps_bank_order_within_a_day(spark):
    lines = _lines(
        spark,
        [
            (7, 1, "02/01/2024", "-3.00", "c", "94.00"),
            (7, 2, "01/01/2024", "-2.00", "b", "97.00"),
            (7, 3, "01/01/2024", "-1.00", "a", "99.00"),
            (7, 4, "01/01/2024", "NaN", "pending", "99.00"),
        ],
    )
    seq = rows(cleaning.chronological_order(lines), "seq")
    assert [(r[1], r[3]) for r in seq] == [(3, 1), (2, 2), (1, 3)]
    order = rows(cleaning.transaction_order(lines), "line_no")
    assert [r[2] for r in order] == [1, 2, 3]


def test_repeats_inside_a_file_stay(spark):
    lines = _lines(
        spark,
        [(1, 1, "01/01/2024", "-1.00", "Same", "9.00"), (1, 2, "01/01/2024", "-1.00", "Same", "9.00")],
    )
    assert cleaning.clean_statement(lines).count() == 2
