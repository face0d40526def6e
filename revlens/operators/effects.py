"""What moves ratings, and how sure comparisons of banks are."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.metrics import rank_banks

#: Relative size below which a direction of the fit counts as undetermined.
_TINY = 1e-9


def fitted_effects(products: np.ndarray, answers: np.ndarray, squares: float) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares effects and their standard errors from sums over all rows.

    `products` holds the sums of products of each two inputs, the constant first, `answers`
    those of each input and the outcome, `squares` the outcome's squares. An effect that
    equally good fits give different values is NaN, as is an error without spare rows.
    """
    # Inputs of one scale make the limit below mean the same for rare and common ones.
    scale = np.sqrt(np.diag(products))
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    used = values > _TINY * max(1.0, values.max())
    inverse = (vectors[:, used] / values[used]) @ vectors[:, used].T
    effects = inverse @ (answers / scale) / scale
    determined = np.abs((vectors[:, used] ** 2).sum(axis=1) - 1) < 1e-6
    spare = products[0, 0] - used.sum()
    left = squares - effects @ answers
    left = 0.0 if left < _TINY * max(1.0, squares) else left
    errors = np.sqrt(np.maximum(0.0, np.diag(inverse)) * left / spare) / scale if spare > 0 else np.full(len(scale), np.nan)
    return np.where(determined, effects, np.nan), np.where(determined, errors, np.nan)


def theme_effects(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """The stars that each theme adds or costs a bank, its other themes held equal.

    The fit needs only counts of themes and of pairs of them, which one pass over the facts
    sums before the shuffle. Facts without a theme list or a known bank are left out; null
    and repeated elements of a list are ignored. A bank's themes must fit one task in pairs.
    """
    themes = F.array_sort(F.array_distinct(F.array_compact("themes")))
    rows = facts.where(F.col("themes").isNotNull()).select("bank_id", (F.col("rating") - 3).alias("y"), themes.alias("t"))
    # The constant stands first, as a null.
    inputs = F.concat(F.array(F.lit(None).cast("string")), "t")
    pairs = rows.select("bank_id", "y", inputs.alias("t")).select("bank_id", "y", "t", F.posexplode("t").alias("i", "one"))
    pairs = pairs.select("bank_id", "y", "one", F.explode(F.slice("t", F.col("i") + 1, F.size("t"))).alias("two"))
    sums = pairs.groupBy("bank_id", "one", "two").agg(
        F.count("*").alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("squares")
    )
    sums = sums.join(banks.select("bank_id", "bank_name"), "bank_id")

    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        constant = sums[sums["one"].isna() & sums["two"].isna()].iloc[0]
        alone = sums[sums["one"].isna() & sums["two"].notna()].sort_values("two")
        names = alone["two"].tolist()
        place = {name: i for i, name in enumerate(names, 1)}
        products, answers = np.zeros((len(names) + 1,) * 2), np.array([constant["y"], *alone["y"]], float)
        for one, two, n in zip(sums["one"], sums["two"], sums["n"], strict=True):
            a, b = place.get(one, 0), place.get(two, 0)
            products[a, b] = products[b, a] = n
        effects, errors = fitted_effects(products, answers, float(constant["squares"]))
        rows = zip(names, alone["n"], effects[1:], errors[1:], strict=True)
        return pd.DataFrame([(constant["bank_name"], *r) for r in rows], columns=["bank_name", "theme", "n_reviews", "effect", "std_error"])

    found = sums.groupBy("bank_id").applyInPandas(fit, "bank_name string, theme string, n_reviews long, effect double, std_error double")
    known = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return found.select("bank_name", "theme", "n_reviews", known("effect"), known("std_error"))


def rank_confidence(stage: DataFrame, draws: int = 4000, seed: int = 7) -> DataFrame:
    """A range for each bank's mean rating and the chance that it is truly best or worst.

    Every bank's ratings are redrawn `draws` times with replacement. The counts of each star
    say all that is needed for it, so the reviews are read once and only counts are
    shuffled. A bank's draws depend on its name and the seed alone. Rows without a rating
    count for nothing.
    """
    stars = stage.where(F.col("rating").isNotNull()).groupBy("bank", "rating").agg(F.count("*").alias("n"))

    def redraw(stars: pd.DataFrame) -> pd.DataFrame:
        stars = stars.sort_values("rating")
        bank, n, total = stars["bank"].iloc[0], stars["n"].to_numpy(), int(stars["n"].sum())
        made = np.random.default_rng([seed, zlib.crc32((bank or "").encode())])
        means = made.multinomial(total, n / total, size=draws) @ stars["rating"].to_numpy(float) / total
        return pd.DataFrame({"bank": pd.Series([bank] * draws, dtype=object), "draw": np.arange(draws), "mean": means, "n": total})

    drawn = stars.groupBy("bank").applyInPandas(redraw, "bank string, draw int, mean double, n long")
    draw = Window.partitionBy("draw")
    drawn = drawn.withColumns({"best": F.max("mean").over(draw), "worst": F.min("mean").over(draw)})
    share = lambda end: F.avg((F.col("mean") == F.col(end)).cast("double")).alias(f"p_{end}")
    ranges = drawn.groupBy(F.col("bank").alias("_bank")).agg(
        F.max("n").alias("n_reviews"), F.percentile("mean", F.lit(0.025)).alias("low"),
        F.percentile("mean", F.lit(0.975)).alias("high"), share("best"), share("worst"),
    )
    ranked = rank_banks(stage).join(ranges, F.col("bank").eqNullSafe(F.col("_bank")))
    return ranked.select("bank", "n_reviews", "avg_rating", "rank", "low", "high", "p_best", "p_worst")
