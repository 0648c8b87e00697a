"""Straight-line forecasts of balances by ordinary least squares.

x is days since ``ORIGIN``; the fit is Spark's ``regr_slope`` and
``regr_intercept`` aggregates, so each series is one partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORIGIN = dt.date(2021, 1, 1)
HORIZON = dt.date(2026, 6, 30)


def linear_forecast(points: DataFrame, keys: list[str], value: str, horizon: dt.date = HORIZON) -> DataFrame:
    """Per key: points used, slope, intercept and the line's value at ``horizon``."""
    x = F.datediff(F.col("txn_date"), F.lit(ORIGIN)).cast("double")
    y = F.col(value).cast("double")
    at = float((horizon - ORIGIN).days)
    fit = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
    )
    enough = F.col("n_points") >= 2
    return fit.select(
        *keys,
        "n_points",
        F.when(enough, F.col("_slope")).alias("slope"),
        F.when(enough, F.col("_intercept")).alias("intercept"),
        F.when(enough, F.col("_intercept") + F.col("_slope") * F.lit(at)).alias("forecast_cents"),
    )


def forecast_backtest(closing: DataFrame, months: int = 6) -> DataFrame:
    """What straight-line forecasts made at past month ends said about ``months`` later, and what came.

    ``closing`` are closing balances per account. Every month end after an account's
    second point has a row, if the account's points reach the day forecast. The fit uses
    the points up to that month end alone: sums per month, added up over the months,
    in exact decimals. So an account costs one row per month, not one fit per month.
    """
    x = F.datediff("txn_date", F.lit(ORIGIN)).cast("decimal(6,0)")
    y = F.col("balance_cents").cast("decimal(19,0)")
    sums = {"_n": F.count(F.lit(1)), "_x": F.sum(x), "_y": F.sum(y), "_xx": F.sum(x * x), "_xy": F.sum(x * y)}
    monthly = closing.groupBy("account_name", F.trunc("txn_date", "month").alias("month")).agg(
        *[total.alias(name) for name, total in sums.items()], F.max_by("balance_cents", "txn_date").alias("_balance")
    )
    spans = closing.groupBy("account_name").agg(F.min("txn_date").alias("_from"), F.max("txn_date").alias("_to"))
    every = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("interval 1 month"))
    spine = spans.select("account_name", "_to", F.explode(every).alias("month"))
    order = Window.partitionBy("account_name").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = spine.join(monthly, ["account_name", "month"], "left").select(
        "account_name",
        "month",
        "_to",
        *[F.sum(name).over(so_far).cast("decimal(38,0)" if name != "_n" else "bigint").alias(name) for name in sums],
        F.last("_balance", ignorenulls=True).over(so_far).alias("unchanged_cents"),
    )
    known = known.withColumn("actual_cents", F.lead("unchanged_cents", months).over(order))
    day = F.last_day(F.add_months("month", months))
    n, at = F.col("_n").cast("decimal(10,0)"), F.datediff(day, F.lit(ORIGIN)).cast("double")
    slope = (n * F.col("_xy") - F.col("_x") * F.col("_y")).cast("double") / (n * F.col("_xx") - F.col("_x") * F.col("_x")).cast("double")
    mean_x, mean_y = (F.col(name).cast("double") / F.col("_n") for name in ("_x", "_y"))
    return known.where((F.col("_n") >= 2) & (day <= F.col("_to"))).select(
        "account_name",
        "month",
        F.col("_n").alias("n_points"),
        (mean_y + slope * (at - mean_x)).alias("forecast_cents"),
        "actual_cents",
        "unchanged_cents",
    )
