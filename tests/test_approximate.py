"""Approximate queries checked against exact answers, and laws between queries."""

import math

import duckdb
import pytest

from centwise.plans import duckdb_sql as S
from centwise.plans import queries as q


@pytest.fixture(scope="module")
def exact(sf001):
    con = duckdb.connect()
    for name in ["statement_lines", "uploads", "accounts", "master_record"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    con.execute(f"CREATE TABLE ledger_rows AS {S.INGESTED_LEDGER_SQL}")
    return con


def test_spend_quantiles_within_one_percent_of_rank(spark, sf001, exact):
    got = {r.month: r for r in q.spend_quantiles(spark, sf001).collect()}
    sizes = {}
    for month, size in exact.execute(
        "SELECT CAST(date_trunc('month', txn_date) AS DATE), -amount_cents FROM ledger_rows WHERE amount_cents < 0"
    ).fetchall():
        sizes.setdefault(month, []).append(size)
    assert set(got) == set(sizes)
    for month, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.n_expenses == n
        slack = max(1, math.floor(0.01 * n))
        for quantile, value in [(0.5, row.p50_cents), (0.9, row.p90_cents)]:
            target = math.ceil(quantile * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_active_accounts_within_five_percent(spark, sf001, exact):
    truth = dict(
        (d, (rows, accounts))
        for d, rows, accounts in exact.execute(
            "SELECT txn_date, COUNT(*), COUNT(DISTINCT account_name) FROM ledger_rows GROUP BY txn_date"
        ).fetchall()
    )
    got = {r.txn_date: (r.n_rows, r.active_accounts) for r in q.active_accounts_approx(spark, sf001).collect()}
    assert set(got) == set(truth)
    for day, (rows, accounts) in truth.items():
        assert got[day][0] == rows
        if accounts < 20:
            assert got[day][1] == accounts
        else:
            assert abs(got[day][1] - accounts) <= round(0.05 * accounts)
