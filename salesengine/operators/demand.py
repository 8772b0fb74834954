"""Demand forecasts per product from a model that is fitted to the ledger's own past.

A product's level is its mean daily demand, with older days counting less. The forecast may also follow the share
by which all sales rose or fell over the same days a year before. Which half-life suits a horizon, and how far to
follow last year, is decided by how well each choice would have done in the months before.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import ratio
from salesengine.session import save

HORIZONS = (7, 30, 90)
WINDOW = 90
#: Days after which demand counts half. None is the plain mean of the last ``WINDOW`` days.
HALF_LIVES = (None, 30, 90)
#: How far the forecast follows last year's rise or fall.
FOLLOWED = (0.0, 0.5, 1.0)
#: Choices are compared on the days that lie so far back.
CHECKED = (90, 120, 150, 180)
YEAR = 364  # whole weeks


class Choice(NamedTuple):
    """A half-life, and the factor on the level, for one horizon."""

    half_life: int | None
    followed: float


#: The first one is the plain mean.
CHOICES = [Choice(half_life, followed) for half_life in HALF_LIVES for followed in FOLLOWED]


class History:
    """Daily demand per product, with the total of every calendar day at hand on the driver."""

    def __init__(self, sales: DataFrame) -> None:
        days = sales.where("product_id is not null and date is not null").groupBy("product_id", "date")
        self.days, _ = save(days.agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")), "daily-demand")
        self.totals = {r["date"]: r["units"] for r in self.days.groupBy("date").agg(F.sum("units").alias("units")).collect()}
        self.latest = max(self.totals, default=None)

    def total(self, after: dt.date, days: int) -> float:
        return sum(self.totals.get(after + dt.timedelta(d), 0) for d in range(1, days + 1))

    def factor(self, anchor: dt.date, horizon: int, followed: float) -> float:
        """How much demand changed over the horizon a year before, for all products together."""
        then = anchor - dt.timedelta(YEAR)
        before = self.total(then - dt.timedelta(WINDOW), WINDOW) / WINDOW
        if min(self.totals) > then - dt.timedelta(WINDOW) or before <= 0:
            return 1.0
        change = self.total(then, horizon) / horizon / before
        return min(max(change, 0.5), 2.0) ** followed

    def levels(self, anchor: dt.date) -> DataFrame:
        """Each product's daily level by every half-life, from days up to ``anchor``."""
        age = F.datediff(F.lit(anchor), "date")
        span = (anchor - min(self.totals)).days + 1
        levels = []
        for half_life in HALF_LIVES:
            if half_life is None:
                level = F.sum(F.when(age < WINDOW, F.col("units")).otherwise(0)) / WINDOW
            else:
                fade = 0.5 ** (1 / half_life)
                level = F.sum(F.col("units") * F.pow(F.lit(fade), age)) * ((1 - fade) / (1 - fade**span))
            levels.append(F.greatest(level, F.lit(0.0)).alias(f"level_{half_life}"))
        return self.days.where(F.col("date") <= F.lit(anchor)).groupBy("product_id").agg(*levels)

    def actual(self, anchor: dt.date) -> DataFrame:
        """The units that were sold over each horizon after ``anchor``."""
        ahead = F.datediff("date", F.lit(anchor))
        within = [F.sum(F.when(ahead.between(1, h), F.col("units")).otherwise(0)).alias(f"actual_{h}") for h in HORIZONS]
        return self.days.groupBy("product_id").agg(*within)

    def forecast(self, anchor: dt.date, horizon: int, choice: Choice) -> Column:
        return F.col(f"level_{choice.half_life}") * (horizon * self.factor(anchor, horizon, choice.followed))

    def errors(self, anchor: dt.date) -> np.ndarray:
        """The summed absolute error of every choice (columns) for every horizon (rows) after ``anchor``, against the plain one."""
        known = self.levels(anchor).join(self.actual(anchor), "product_id")
        errors = [F.sum(F.abs(self.forecast(anchor, h, c) - F.col(f"actual_{h}"))).alias(f"e_{h}_{i}") for h in HORIZONS for i, c in enumerate(CHOICES)]
        found = np.array(known.agg(*errors).first(), dtype=np.float64).reshape(len(HORIZONS), -1)
        return (found + 1e-9) / (found[:, :1] + 1e-9)

    def fitted(self, anchor: dt.date) -> dict[int, Choice]:
        """For each horizon the choice that would have been best from several earlier days on.

        A choice must beat the plain mean by more than its own ups and downs, so a small shop keeps the plain one.
        """
        days = [anchor - dt.timedelta(back) for back in CHECKED if anchor - dt.timedelta(back + WINDOW) >= min(self.totals)]
        if len(days) < 3:
            return dict.fromkeys(HORIZONS, CHOICES[0])
        errors = np.stack([self.errors(day) for day in days])
        doubt = errors.mean(axis=0) + errors.std(axis=0, ddof=1)
        return {h: CHOICES[int(row.argmin())] for h, row in zip(HORIZONS, doubt, strict=True)}

    def predicted(self, anchor: dt.date, name: str) -> DataFrame:
        choices = self.fitted(anchor)
        return self.levels(anchor).select(
            "product_id",
            *[self.forecast(anchor, h, choices[h]).alias(f"{name}_{h}") for h in HORIZONS],
            *[(F.col("level_None") * h).alias(f"plain_{name}_{h}") for h in HORIZONS],
        )


COLUMNS = "product_id string, horizon_days int, forecast_units double, backtest_units double, actual_units bigint, plain_units double"


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Units per product over the next 7, 30 and 90 days, and how the same model did over the last 90.

    ``backtest_units`` is what the model forecast from sales up to 90 days before the latest date, ``actual_units`` what was then
    sold, and ``plain_units`` a forecast by the mean of the 90 days before. Both forecasts are null for products that were not sold by then.
    """
    history = History(sales)
    if history.latest is None:
        return sales.sparkSession.createDataFrame([], COLUMNS)
    cut = history.latest - dt.timedelta(WINDOW)
    ahead = history.predicted(history.latest, "forecast").join(history.actual(cut), "product_id")
    if cut >= min(history.totals):
        ahead = ahead.join(history.predicted(cut, "backtest"), "product_id", "left")
    else:
        ahead = ahead.withColumns({f"{plain}backtest_{h}": F.lit(None).cast("double") for plain in ("", "plain_") for h in HORIZONS})
    rows = [
        F.struct(
            F.lit(h).alias("horizon_days"), F.col(f"forecast_{h}").alias("forecast_units"), F.col(f"backtest_{h}").alias("backtest_units"),
            F.col(f"actual_{h}").cast("bigint").alias("actual_units"), F.col(f"plain_backtest_{h}").alias("plain_units"),
        )
        for h in HORIZONS
    ]
    return ahead.select("product_id", F.explode(F.array(*rows)).alias("row")).select("product_id", "row.*")


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """The summed absolute error of the backtest per horizon, and its ratio to that of the plain forecast."""
    error, plain = (F.sum(F.abs(F.col(c) - F.col("actual_units"))) for c in ("backtest_units", "plain_units"))
    found = forecast.groupBy("horizon_days").agg(error.alias("error"), plain.alias("plain_error"), F.sum("actual_units").alias("actual_units"))
    return found.withColumn("against_plain", ratio("error", "plain_error"))
