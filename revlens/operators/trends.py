"""Rating levels over time, and one table of all subtotals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_DIMENSIONS = ("bank_name", "rating", "sentiment_label", "month")


def best_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where periods start when days are divided at the least total cost.

    `n`, `total` and `squares` are each day's number, sum and sum of squares of ratings. A
    period costs its squared differences from its mean, and `penalty` times the variance
    times the logarithm of all ratings. Costs that agree to 9 digits are equal; fewer periods
    win, then the earlier boundary.
    """
    before = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, squares)]
    spread = lambda n, total, squares: np.maximum(0.0, squares - total * total / n)
    per_period = penalty * spread(*(b[-1] for b in before)) / before[0][-1] * np.log(before[0][-1])
    days = len(n)
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for start in range(days - 1, -1, -1):
        inside = spread(*(b[start + 1 :] - b[start] for b in before))
        costs = inside + per_period + cost[start + 1 :]
        equal = np.flatnonzero(costs <= costs.min() * (1 + 1e-9) + 1e-12)
        chosen = equal[np.argmin(periods[start + 1 :][equal])]
        cost[start], periods[start], following[start] = costs[chosen], periods[start + 1 + chosen] + 1, start + 1 + chosen
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = following[at]
    return starts


def rating_shifts(facts: DataFrame, banks: DataFrame, penalty: float = 3.0) -> DataFrame:
    """The periods in which each bank's rating level was steady: one row per bank and period.

    Reviews are summed per bank and day before they are shuffled, so that one task takes a
    bank's days, of which a year has 366 at most, and never its reviews. See `best_periods`
    for the division. Facts without a date or a known bank are left out.
    """
    if penalty < 0:
        raise ValueError("penalty must not be negative")
    # Distances from 3 stars keep the sums small and exact.
    centred = (F.col("rating") - 3).cast("long")
    daily = facts.where(F.col("review_date").isNotNull()).groupBy("bank_id", "review_date")
    daily = daily.agg(F.count("*").alias("n"), F.sum(centred).alias("total"), F.sum(centred * centred).alias("squares"))
    daily = daily.join(banks.select("bank_id", "bank_name"), "bank_id")

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("review_date")
        starts = best_periods(*(days[c].to_numpy(float) for c in ("n", "total", "squares")), penalty)
        number = np.searchsorted(starts, np.arange(len(days)), side="right")
        found = days.groupby(number).agg(
            bank_name=("bank_name", "first"), from_date=("review_date", "first"), to_date=("review_date", "last"),
            n_reviews=("n", "sum"), total=("total", "sum"),
        )
        found["avg_rating"] = (found["total"] + 3 * found["n_reviews"]) / found["n_reviews"]
        found["change"] = found["avg_rating"].diff()
        return found.rename_axis("period_no").reset_index().drop(columns="total")

    schema = "bank_name string, period_no int, from_date date, to_date date, n_reviews long, avg_rating double, change double"
    found = daily.groupBy("bank_id").applyInPandas(divide, schema)
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))


def review_cube(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Counts and means for every combination of bank, rating, label and month, with all subtotals.

    `level` names the dimensions that a row is broken down by. Reviews are summed once at the
    finest level; the subtotals add up those few rows instead of reading the reviews 16 times.
    """
    known = facts.join(banks.select("bank_id", "bank_name"), "bank_id")
    month = F.trunc("review_date", "month").alias("month")
    finest = known.groupBy("bank_name", F.col("rating").cast("int").alias("rating"), "sentiment_label", month).agg(
        F.count("*").alias("n"),
        F.count("sentiment_score").alias("scored"),
        F.sum(F.col("sentiment_score").cast("decimal(20,4)")).alias("scores"),
    )
    # Copies keep the ratings to be summed apart from the dimension of that name.
    cube = finest.withColumn("stars", F.col("rating") * F.col("n")).cube(*_DIMENSIONS).agg(
        F.grouping_id().alias("left_out"),
        F.sum("n").alias("n_reviews"),
        (F.sum("stars") / F.sum("n")).alias("avg_rating"),
        F.try_divide(F.sum("scores").cast("double"), F.sum("scored")).alias("avg_score"),
    )
    used = [F.when(F.col("left_out").bitwiseAND(8 >> i) == 0, F.lit(name)) for i, name in enumerate(_DIMENSIONS)]
    rows = cube.where("n_reviews > 0")
    return rows.select(F.concat_ws(",", *used).alias("level"), *_DIMENSIONS, "n_reviews", "avg_rating", "avg_score")
